"""Connected components of a link table, as repeated DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamfeatures.config import reliable_checkpoint


def _point_to_smallest(links: DataFrame) -> DataFrame:
    """Large-star step: every larger neighbour of a node links to the node's
    smallest neighbour (or to the node itself if that is smaller)."""
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    hubs = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("hub"))
    hubs = reliable_checkpoint(hubs.select("node", F.least("node", "hub").alias("hub")))
    return (
        both.where("low > high")
        .join(hubs, F.col("high") == F.col("node"))
        .select(F.col("low").alias("high"), F.col("hub").alias("low"))
        .distinct()
    )


def _join_smaller(links: DataFrame) -> DataFrame:
    """Small-star step: a node and its smaller neighbours link to the smallest of them."""
    hubs = reliable_checkpoint(links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("hub")))
    moved = links.join(hubs, F.col("high") == F.col("node")).where("low <> hub")
    return moved.select(F.col("low").alias("high"), F.col("hub").alias("low")).union(
        hubs.select(F.col("node").alias("high"), F.col("hub").alias("low"))
    ).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Label the nodes that ``links`` connects with the smallest node of their component.

    Returns (node, root), one row for each linked node that is not a root
    itself. Nulls and links of a node to itself are left out. Each round
    writes its links under ``spark.checkpoint.dir`` and the number of rounds
    grows with the logarithm of a component's size, so a long chain or a hub
    with very many links needs no large task: the smallest neighbours are stored
    before the joins, which adaptive execution can then split.
    """
    a, b = F.col(left), F.col(right)
    current = reliable_checkpoint(
        links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    )
    state = None
    while True:
        found = current.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))"), F.expr("bit_xor(hash(low, high))")).first()
        if found == state or found[0] == 0:
            return current.select(F.col("high").alias("node"), F.col("low").alias("root"))
        state = found
        current = reliable_checkpoint(_join_smaller(_point_to_smallest(current)))
