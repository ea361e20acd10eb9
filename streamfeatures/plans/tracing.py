"""Where each ride record was lost on its way to the bias features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfeatures.config import reliable_checkpoint
from streamfeatures.functions.payloads import END_FIELDS, START_FIELDS, typed_columns
from streamfeatures.operators.temporal import interval_join
from streamfeatures.plans import records as rec
from streamfeatures.plans import rides
from streamfeatures.plans.arrivals import with_failed_rule
from streamfeatures.sources import tables

PLACE = ["shard_id", "sequence_number"]
REACHED = "features"


def readable_rows(records: DataFrame, fields: dict, reason, lenient: bool) -> DataFrame:
    """Each record once with its parsed values, null where it is ``unreadable``.

    The lenient parser only gives nulls for fields of a wrong type.
    """
    views = rec.with_payload_views(records.dropDuplicates(PLACE), fields).withColumn("problem", reason)
    refused = F.col("problem").isNotNull() & (F.col("problem") != "bad_type") if lenient else F.col("problem").isNotNull()
    unreadable = (F.coalesce(F.length("data"), F.lit(0)) == 0) | refused
    values = F.when(~unreadable, F.struct(*typed_columns(F.col("_object"), fields)))
    return views.select(*PLACE, unreadable.alias("unreadable"), values.alias("row")).select(*PLACE, "unreadable", "row.*")


def trace(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """The fate of every start and end record, from readable_rows() of both.

    A record in several pairs has the fate of the one that gets furthest.
    """
    names = [rule.name for rule in rides.drop_rules("raw")] + [REACHED]
    left = starts.select(*rides.START_COLUMNS, F.struct(*PLACE).alias("start_place"))
    right = ends.select(*rides.END_COLUMNS, F.struct(*PLACE).alias("end_place"))
    pairs = interval_join(left, right, ["ride_id"], "start_ts", "end_ts", rides.JOIN_BOUND)
    step = F.array_position(F.array(*map(F.lit, names)), F.coalesce("failed", F.lit(REACHED)))
    steps = reliable_checkpoint(with_failed_rule(pairs).select("start_place", "end_place", step.alias("step")))
    traced = []
    for stream, rows in [("start", starts), ("end", ends)]:
        best = steps.groupBy(F.col(f"{stream}_place").alias("place")).agg(F.max("step").cast("int").alias("step"))
        fate = (
            F.when(F.col("unreadable"), "unreadable").when(F.col("ride_id").isNull(), "no_ride_id")
            .when(F.col("step").isNull(), "unpaired").otherwise(F.element_at(F.array(*map(F.lit, names)), F.col("step")))
        )
        joined = rows.join(best.select("place.*", "step"), PLACE, "left")
        traced.append(joined.select(F.lit(stream).alias("stream"), *PLACE, "ride_id", fate.alias("fate")))
    return traced[0].union(traced[1])


def trace_ride_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct record of both streams: unreadable, without id, unpaired, the rule it broke, or ``features``."""
    starts = readable_rows(tables.start_records(spark, data_dir), START_FIELDS, rec.start_violation_reason(), lenient=False)
    ends = readable_rows(tables.end_records(spark, data_dir), END_FIELDS, rec.end_quarantine_reason(), lenient=True)
    # Stored, as both the pairs and the report read them and parsing is dear.
    return trace(reliable_checkpoint(starts), reliable_checkpoint(ends))
