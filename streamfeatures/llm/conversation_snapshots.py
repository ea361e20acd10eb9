"""Collapse of cumulative conversation logs to their final state.

A chat service often logs a conversation anew after each turn, so most logged
conversations are beginnings of longer ones. Each conversation gets rolling
hashes over its turns; one whose complete hash is a prefix hash of a longer
conversation is dropped by an anti-join, and of equal conversations one stays.
Only DataFrame operations are used, and no step gathers a whole conversation
in one row or task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfeatures.config import reliable_checkpoint
from streamfeatures.sources.tables import read_table

BLOCK_TURNS = 256
TURN_TEMPLATE = "<|%s|>\n%s\n"


def _turn_digests(turns: DataFrame) -> DataFrame:
    """Turns with two 64-bit hashes (a, b) of role and text, which stand for them."""
    told = F.struct("role", "text", F.col("role").isNull(), F.col("text").isNull())
    return turns.where("conv_id is not null").select(
        "conv_id", "turn", "role", "text", F.xxhash64(told, F.lit(1)).alias("a"), F.xxhash64(F.lit(2), told).alias("b")
    )


def _prefix_hashes(digests: DataFrame) -> DataFrame:
    """Distinct turns with their number of copies, their position from 1, and two
    hashes (h1, h2) of the conversation up to them.

    Positions and hashes are summed within blocks of turn numbers first and
    then over the blocks, so that a very long conversation is spread over many
    tasks. No role or text is needed here.
    """
    block = F.floor(F.coalesce(F.col("turn"), F.lit(-1)) / BLOCK_TURNS).alias("block")
    rows = digests.groupBy("conv_id", block, "turn", "a", "b").agg(F.count("*").alias("copies"))
    rows = rows.withColumn("n", F.row_number().over(Window.partitionBy("conv_id", "block").orderBy(F.col("turn").asc_nulls_first(), "a", "b")))
    blocks = rows.groupBy("conv_id", "block").agg(F.count("*").alias("turns"))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "conv_id",
        "block",
        F.coalesce(F.sum("turns").over(before), F.lit(0)).alias("earlier"),
        F.sum("turns").over(Window.partitionBy("conv_id")).alias("length"),
    )
    placed = rows.join(blocks, ["conv_id", "block"]).withColumn("position", F.col("n") + F.col("earlier")).drop("n", "earlier")
    parts = placed.withColumns({"p1": F.xxhash64("position", "a", "b"), "p2": F.xxhash64("b", "position", "a")})
    parts = reliable_checkpoint(parts)
    running = Window.partitionBy("conv_id", "block").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    sums = parts.groupBy("conv_id", "block").agg(*[_exact_sum(c).alias(c) for c in ("p1", "p2")])
    offsets = sums.select(
        "conv_id", "block", *[F.coalesce(_exact_sum(c, before), F.lit(0).cast("decimal(28,0)")).alias(f"{c}_before") for c in ("p1", "p2")]
    )
    within = parts.withColumns({c: _exact_sum(c, running) for c in ("p1", "p2")})
    return within.join(offsets, ["conv_id", "block"]).select(
        *["conv_id", "turn", "a", "b", "copies", "position", "length"],
        (F.col("p1") + F.col("p1_before")).alias("h1"),
        (F.col("p2") + F.col("p2_before")).alias("h2"),
    )


def _exact_sum(column: str, window: Window | None = None) -> Column:
    """An exact sum of 64-bit hashes, which a bigint could not hold."""
    total = F.sum(F.col(column).cast("decimal(28,0)"))
    return (total.over(window) if window is not None else total).cast("decimal(28,0)")


def final_conversations(turns: DataFrame) -> DataFrame:
    """Turns of the conversations that no longer one begins with.

    ``turns`` has the columns conv_id, turn, role and text; others are ignored.
    Returns conv_id, position (from 1), length, role and text. Repeated rows
    count once and rows without a conv_id are left out; a null turn number
    comes first, a null role or text equals only another null. Different turns
    of one number come in an order that depends only on their role and text.
    Of conversations with the same turns, the one with the smallest id stays.

    Turns are compared by digests; only at the end are the texts of the
    conversations that stay joined to them.
    """
    digests = _turn_digests(turns)
    hashes = reliable_checkpoint(_prefix_hashes(digests))
    keys = ["position", "h1", "h2"]
    whole = hashes.where("position = length").groupBy(*keys).agg(F.min("conv_id").alias("conv_id"))
    begun = hashes.where("position < length").select(*keys).distinct()
    kept = whole.join(begun, keys, "left_anti").select("conv_id")
    places = hashes.join(kept, "conv_id", "left_semi").select("conv_id", "turn", "a", "b", "copies", "position", "length")
    places = reliable_checkpoint(places)

    def told(of: DataFrame) -> DataFrame:
        p = of.alias("p")
        same = [F.col(f"t.{c}").eqNullSafe(F.col(f"p.{c}")) for c in ("conv_id", "turn", "a", "b")]
        return digests.alias("t").join(p, same).select("p.conv_id", "position", "length", "role", "text")

    repeated = places.where("copies > 1")
    once = told(places.where("copies = 1"))
    return once if repeated.isEmpty() else once.union(told(repeated).dropDuplicates(["conv_id", "position"]))


def render(turns: DataFrame, part_turns: int = BLOCK_TURNS) -> DataFrame:
    """Chat-formatted text of conversations: conv_id, part, first_turn, turns, text.

    A conversation of more than ``part_turns`` turns is rendered in several
    parts, whose texts joined in order are the whole; null roles and texts are
    rendered as empty.
    """
    part = F.floor((F.col("position") - 1) / part_turns).cast("int")
    piece = F.format_string(TURN_TEMPLATE, F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    pieces = F.array_sort(F.collect_list(F.struct("position", piece.alias("piece"))))
    rendered = turns.groupBy("conv_id", part.alias("part")).agg(pieces.alias("pieces"))
    return rendered.select(
        "conv_id",
        "part",
        F.col("pieces")[0]["position"].cast("long").alias("first_turn"),
        F.size("pieces").cast("long").alias("turns"),
        F.array_join(F.transform("pieces", lambda p: p["piece"]), "").alias("text"),
    )


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All final conversations in chat format."""
    return render(final_conversations(read_table(spark, data_dir, "conversations")))
