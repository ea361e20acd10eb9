"""Monitoring jobs over the raw record streams: hot keys, shard load,
throughput, late arrivals and arrival lag."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfeatures.config import reliable_checkpoint
from streamfeatures.functions.measures import bucket_index, truncate_to
from streamfeatures.operators.temporal import to_micros
from streamfeatures.plans.records import load_records, parse_ends, parse_starts
from streamfeatures.sources import tables

MINUTE_US = 60_000_000
HOUR_US = 3_600_000_000
LATENESS = timedelta(seconds=10)


def hot_partition_keys(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The partition keys carrying the most start records, with their share.

    Counting is one partially aggregated shuffle; the top-k is taken per
    partition and merged (no global sort of all keys).
    """
    records = tables.start_records(spark, data_dir)
    total = records.agg(F.count(F.lit(1))).scalar()
    counts = records.groupBy("partition_key").agg(F.count(F.lit(1)).alias("records"))
    ranked = counts.orderBy(F.desc("records"), F.asc("partition_key")).limit(top)
    return ranked.select("partition_key", "records", (F.col("records") / total).alias("share"))


def shard_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, payload bytes and arrival span per stream and shard."""
    return load_records(spark, data_dir).groupBy("stream", "shard_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.length("data")).cast("bigint").alias("payload_bytes"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )


def throughput_per_minute(records: DataFrame) -> DataFrame:
    return records.groupBy("stream", "shard_id", truncate_to("arrival_ts", MINUTE_US).alias("minute")).agg(
        F.count(F.lit(1)).alias("records")
    )


def shard_throughput_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per stream, shard and arrival minute."""
    return throughput_per_minute(load_records(spark, data_dir))


def event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both streams with their parsed event time (start strictly, end leniently)."""
    where = ["shard_id", "sequence_number", "arrival_ts"]
    start = parse_starts(tables.start_records(spark, data_dir), carry=where)
    end = parse_ends(tables.end_records(spark, data_dir), carry=where)
    return start.select(F.lit("start").alias("stream"), *where, F.col("start_ts").alias("event_ts")).unionByName(
        end.select(F.lit("end").alias("stream"), *where, F.col("end_ts").alias("event_ts"))
    )


def prior_max(
    df: DataFrame,
    part: str,
    order: list[str],
    value: str,
    bucket_width: timedelta = timedelta(seconds=1),
    bucket: Column | None = None,
    carry: list[Column] | None = None,
) -> DataFrame:
    """For each distinct ``order`` key within ``part``, the greatest ``value``
    among rows with a strictly smaller key (NULL when none).

    A distributed prefix maximum: rows are grouped into buckets of the first
    order column (epoch-aligned ``bucket_width`` buckets of a timestamp, or
    the ``bucket`` expression, which must not decrease along the order); a
    running maximum runs inside each bucket, and a second running maximum
    runs over the per-bucket maxima, which is one row per bucket. No step
    holds more than one bucket of rows or the bucket summary. ``carry`` adds
    aggregates of the rows sharing an order key (for example the list of
    those rows) to the output.
    """
    ties = df.groupBy(part, *order).agg(F.max(value).alias("_tie_max"), *(carry or []))
    if bucket is None:
        bucket = bucket_index(order[0], to_micros(bucket_width))
    ties = ties.withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(part, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ties = ties.withColumn("_bucket_prior", F.max("_tie_max").over(in_bucket))
    buckets = ties.groupBy(part, "_bucket").agg(F.max("_tie_max").alias("_bucket_max"))
    earlier = Window.partitionBy(part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_earlier_max", F.max("_bucket_max").over(earlier)).select(
        part, "_bucket", "_earlier_max"
    )
    joined = ties.join(buckets, [part, "_bucket"])
    return joined.withColumn("max_seen", F.greatest("_bucket_prior", "_earlier_max")).drop(
        "_tie_max", "_bucket", "_bucket_prior", "_earlier_max"
    )


def late_ride_records(spark: SparkSession, data_dir: str, lateness: timedelta = LATENESS) -> DataFrame:
    """Records whose event time is more than ``lateness`` behind the newest
    event time seen earlier on the same stream (by arrival, then sequence).

    The parsed event times are stored once (a narrow table), so payloads are
    parsed once although the table feeds the running maxima and the final
    join. Records sharing arrival time and sequence number (re-delivered
    copies) get one running maximum, joined back to each copy; a key with
    very many copies is a skewed join partition that adaptive execution
    splits, never one collected list.
    """
    records = reliable_checkpoint(event_times(spark, data_dir))
    seen = prior_max(records, "stream", ["arrival_ts", "sequence_number"], "event_ts")
    joined = records.join(seen, ["stream", "arrival_ts", "sequence_number"])
    lag_us = F.unix_micros("max_seen") - F.unix_micros("event_ts")
    return joined.filter(lag_us > F.lit(to_micros(lateness))).select(
        "stream", "shard_id", "sequence_number", "event_ts", "max_seen", (lag_us / F.lit(1e6)).alias("lag_secs")
    )


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p95/p99 of start-record arrival lag per arrival hour."""
    records = event_times(spark, data_dir).filter((F.col("stream") == "start") & F.col("event_ts").isNotNull())
    lag = (F.unix_micros("arrival_ts") - F.unix_micros("event_ts")) / F.lit(1e6)
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], 10_000)
    out = records.groupBy(truncate_to("arrival_ts", HOUR_US).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"), q.alias("q")
    )
    return out.select("hour", "records", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p95", "p99"])])


# SQL statements (DuckDB dialect) over views named like the tables.
SHARD_LOAD_SQL = """
WITH r AS (SELECT 'start' AS stream, * FROM start_records UNION ALL SELECT 'end', * FROM end_records)
SELECT stream, shard_id, count(*) AS records, sum(octet_length(data)) AS payload_bytes,
       timezone('UTC', min(arrival_ts)) AS first_arrival, timezone('UTC', max(arrival_ts)) AS last_arrival
FROM r GROUP BY 1, 2
"""
SHARD_THROUGHPUT_PER_MINUTE_SQL = """
WITH r AS (SELECT 'start' AS stream, * FROM start_records UNION ALL SELECT 'end', * FROM end_records)
SELECT stream, shard_id, make_timestamp((epoch_us(arrival_ts) // 60000000) * 60000000) AS minute,
       count(*) AS records
FROM r GROUP BY 1, 2, 3
"""
HOT_PARTITION_KEYS_SQL = """
SELECT partition_key, count(*) AS records,
       count(*) / (SELECT count(*) FROM start_records)::DOUBLE AS share
FROM start_records GROUP BY 1 ORDER BY records DESC, partition_key ASC LIMIT 20
"""
