"""Exact k-means of integer vectors, sharded by dimension.

Vectors are cut into tiles: some vectors by one block of columns, the shard. A
task sees only tiles, and only the slice of each centroid that belongs to the
tile's shard. It computes exact partial distances; those of one vector are
added up over its shards, and the nearest centroid is sent back to each shard,
which averages its own slice. Tiles are stored once, in buckets, so a round
moves only partial distances and cluster numbers, never vectors.

Everything is integer arithmetic: results do not depend on partitions, on the
number of shards or on the order of sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfeatures.config import reliable_checkpoint
from streamfeatures.sources.tables import read_table
from streamfeatures.streaming.sinks import SHUFFLE_PARTITIONS, Workspace

DIMENSIONS = 64
SCALE = 1024
CLUSTERS = 8
ROUNDS = 10
SEED = 3
SHARD_COLUMNS = 32
TILE_VECTORS = 128

Slices = dict[int, np.ndarray]


def usable(vector: Column, dimensions: int) -> Column:
    """Whether a vector has exactly that many components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce((F.size(vector) == dimensions) & finite, F.lit(False))


def to_integers(values: np.ndarray, scale: int, dimensions: int) -> np.ndarray:
    """floor(scale * value) of each component, refused if a squared distance could pass 64 bits."""
    scaled = np.floor(values.astype(np.float64) * scale)
    if scaled.size and 4 * dimensions * np.abs(scaled).max() ** 2 >= 2.0**63:
        raise ValueError("vector components are too large for exact 64-bit distances")
    return scaled.astype(np.int32)


def shards_of(dimensions: int) -> list[slice]:
    return [slice(start, min(start + SHARD_COLUMNS, dimensions)) for start in range(0, dimensions, SHARD_COLUMNS)]


def store_tiles(vectors: DataFrame, scale: int, dimensions: int) -> DataFrame:
    """Store (id, vector) rows as a table of tiles, bucketed by shard and tile.

    Its columns are tile, shard, cells (32-bit integers) and ids, which only
    the first shard carries.
    """
    shards = shards_of(dimensions)

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            ids = np.asarray(batch.column(0).to_numpy(zero_copy_only=False), dtype=np.int64)
            cells = to_integers(batch.column(1).flatten().to_numpy(), scale, dimensions).reshape(-1, dimensions)
            rows = []
            for start in range(0, len(ids), TILE_VECTORS):
                part = slice(start, start + TILE_VECTORS)
                for shard, columns in enumerate(shards):
                    own_ids = None if shard else ids[part].tobytes()
                    rows.append({"tile": number, "shard": shard, "cells": cells[part, columns].tobytes(), "ids": own_ids})
                number += 1
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("tile", pa.int64()), ("shard", pa.int32()), ("cells", pa.binary()), ("ids", pa.binary())])
    spark = vectors.sparkSession
    buckets = int(spark.conf.get(SHUFFLE_PARTITIONS))
    table = Workspace(spark, "vector_clusters").table("tiles")
    made = vectors.mapInArrow(tiles, "tile long, shard int, cells binary, ids binary")
    grouped = made.repartition(buckets, "shard", "tile")
    grouped.write.format("parquet").bucketBy(buckets, "shard", "tile").saveAsTable(table)
    return spark.table(table)


def cells_of(packed: bytes, shard_width: int) -> np.ndarray:
    return np.frombuffer(packed, dtype=np.int32).reshape(-1, shard_width).astype(np.int64)


def partial_distances(shard: Column, cells: Column, slices: Slices) -> Column:
    """Squared distances of a tile's vectors to every centroid over the tile's
    own columns, packed in the narrowest type that holds them."""

    @F.arrow_udf("binary")
    def distances(shards: pa.Array, tiles: pa.Array) -> pa.Array:
        packed = []
        for number, tile in zip(shards.to_pylist(), tiles.to_pylist()):
            centroids = slices[number]
            own = cells_of(tile, centroids.shape[1])
            found = np.stack([((own - c) ** 2).sum(axis=1) for c in centroids], axis=1)
            packed.append(found.astype(np.uint32 if found.max() < 1 << 32 else np.uint64).tobytes())
        return pa.array(packed, pa.binary())

    return distances(shard, cells)


def nearest(parts: Column, sizes: Column, clusters: int) -> Column:
    """Add up a tile's partial distances and take the nearest centroid of each
    vector, the one with the smaller number of equals."""

    @F.arrow_udf("clusters binary, distances binary")
    def choose(tiles: pa.Array, lengths: pa.Array) -> pa.Array:
        chosen, distances = [], []
        for tile, vectors in zip(tiles.to_pylist(), lengths.to_pylist()):
            total = np.zeros(vectors * clusters, dtype=np.int64)
            for part in tile:
                total += np.frombuffer(part, dtype=np.uint32 if len(part) == 4 * len(total) else np.uint64).astype(np.int64)
            total = total.reshape(vectors, clusters)
            best = total.argmin(axis=1)
            chosen.append(best.astype(np.int32).tobytes())
            distances.append(total[np.arange(vectors), best].tobytes())
        return pa.StructArray.from_arrays([pa.array(chosen, pa.binary()), pa.array(distances, pa.binary())], ["clusters", "distances"])

    return choose(parts, sizes)


def assign(tiles: DataFrame, slices: Slices) -> DataFrame:
    """(tile, clusters, distances): the nearest centroid of every vector."""
    widths = F.array(*[F.lit(4 * slices[shard].shape[1]) for shard in sorted(slices)])
    vectors = (F.octet_length("cells") / F.element_at(widths, F.col("shard") + 1)).cast("int")
    parts = tiles.select("tile", vectors.alias("vectors"), partial_distances(F.col("shard"), F.col("cells"), slices).alias("part"))
    # One part per shard, so these lists are short whatever the number of vectors.
    added = parts.groupBy("tile").agg(F.collect_list("part").alias("parts"), F.first("vectors").alias("vectors"))
    return added.select("tile", nearest(F.col("parts"), F.col("vectors"), len(slices[0])).alias("found")).select("tile", "found.*")


def with_clusters(tiles: DataFrame, assigned: DataFrame, shards: list[int]) -> DataFrame:
    """Send the cluster numbers to each shard's stored tiles, which stay where they are."""
    per_shard = assigned.select("tile", "clusters", F.explode(F.array(*[F.lit(s) for s in shards])).alias("shard"))
    return tiles.select("tile", "shard", "cells").join(per_shard.hint("shuffle_hash"), ["shard", "tile"])


def move_centroids(tiles: DataFrame, assigned: DataFrame, slices: Slices) -> Slices:
    """Each shard replaces its slice of every non-empty centroid by the floor of its vectors' mean."""
    shapes = {shard: s.shape for shard, s in slices.items()}

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {shard: (np.zeros(shape, np.int64), np.zeros(shape[0], np.int64)) for shard, shape in shapes.items()}
        for batch in batches:
            for shard, tile, packed in zip(*(column.to_pylist() for column in batch.columns)):
                total, counts = totals[shard]
                clusters = np.frombuffer(packed, dtype=np.int32)
                np.add.at(total, clusters, cells_of(tile, total.shape[1]))
                counts += np.bincount(clusters, minlength=len(counts))
        rows = [
            {"shard": shard, "cluster": cluster, "place": place, "total": int(value), "vectors": int(counts[cluster])}
            for shard, (total, counts) in totals.items()
            for cluster in np.flatnonzero(counts).tolist()
            for place, value in enumerate(total[cluster])
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)

    whole = ["shard", "cluster", "place", "total", "vectors"]
    schema = pa.schema([(name, pa.int64()) for name in whole])
    partial = with_clusters(tiles, assigned, list(shapes)).select("shard", "cells", "clusters").mapInArrow(sums, ", ".join(f"{name} long" for name in whole))
    means = partial.groupBy("shard", "cluster", "place").agg(F.sum("total").alias("total"), F.sum("vectors").alias("vectors"))
    mean = F.expr("(total - pmod(total, vectors)) div vectors")
    moved = {shard: s.copy() for shard, s in slices.items()}
    # As many rows as the centroids have components.
    for row in means.select("shard", "cluster", "place", mean.alias("mean")).collect():
        moved[row.shard][row.cluster, row.place] = row["mean"]
    return moved


def first_centroids(vectors: DataFrame, clusters: int, seed: int, scale: int, dimensions: int) -> Slices:
    """The vectors whose hash of seed and id comes first; of repeated ids, the smaller vector."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), vectors["id"].cast("string")), 256)
    rows = vectors.select(order.alias("place"), "vector").orderBy("place", "vector").limit(clusters).collect()
    start = to_integers(np.array([r.vector for r in rows], dtype=np.float64), scale, dimensions).astype(np.int64).reshape(-1, dimensions)
    return {shard: start[:, columns] for shard, columns in enumerate(shards_of(dimensions))}


def cluster_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    seed: int = SEED,
    scale: int = SCALE,
    dimensions: int = DIMENSIONS,
) -> tuple[DataFrame, np.ndarray]:
    """Cluster vectors by Lloyd's algorithm; returns (assignments, centroids).

    Components become floor(scale * x). Vectors of another length, and those
    with a null, infinite or undefined component, are left out, as are rows
    without an id. Other columns are ignored, repeated rows all take part, and
    with fewer vectors than ``clusters`` there are fewer centroids. Assignments
    have the id, ``cluster`` and the squared ``distance``; without any usable
    vector there are none. An empty cluster keeps its centroid. Rounds end
    early once no centroid moves, as further ones would change nothing.
    """
    ids, values = vectors[id_column], vectors[vector_column]
    kept = vectors.where(ids.isNotNull() & usable(values, dimensions)).select(ids.cast("long").alias("id"), values.cast("array<double>").alias("vector"))
    slices = first_centroids(kept, clusters, seed, scale, dimensions)
    if not len(slices[0]):
        return kept.select(F.col("id").alias(id_column), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.empty((0, dimensions), np.int64)
    tiles = store_tiles(kept, scale, dimensions)
    for _ in range(rounds):
        moved = move_centroids(tiles, assign(tiles, slices), slices)
        still = all(np.array_equal(moved[shard], slices[shard]) for shard in slices)
        slices = moved
        if still:
            break
    found = assign(tiles, slices).join(tiles.where("shard = 0").select("tile", "ids"), "tile")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in zip(*(column.to_pylist() for column in batch.columns)):
                columns = [np.frombuffer(p, dtype) for p, dtype in zip(packed, (np.int64, np.int32, np.int64))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [id_column, "cluster", "distance"])

    assigned = found.select("ids", "clusters", "distances").mapInArrow(rows, f"`{id_column}` long, cluster int, distance long")
    return assigned, np.concatenate([slices[shard] for shard in sorted(slices)], axis=1)


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding with its cluster, and how tight the clusters are.

    Columns: vec_id, cluster, distance (squared), cluster_inertia and inertia
    (distances summed over the cluster and over all), and centroid_sha256 of
    the centroid's components joined by commas.
    """
    assigned, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    assigned = reliable_checkpoint(assigned)
    digests = [(i, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centroids)]
    named = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = assigned.agg(F.sum("distance").alias("inertia")).scalar()
    # One row per cluster.
    described = F.broadcast(sums.join(named, "cluster").withColumn("inertia", total))
    return assigned.join(described, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
