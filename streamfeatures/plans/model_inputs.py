"""The table an arrival-time model learns from: rides beside what was known at their start."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfeatures.config import reliable_checkpoint
from streamfeatures.functions.measures import scaled_error
from streamfeatures.operators.temporal import totals_so_far
from streamfeatures.plans import rides

RECENT = timedelta(minutes=30)
OPEN_AT_MOST = rides.JOIN_BOUND
INSTANT = timedelta(microseconds=1)
TOTALS = ["rides", "error_secs", "secs", "open"]


def _changes(at: str, sign: int, counted: DataFrame) -> DataFrame:
    """What finished rides add to their city's totals (or take away) at a time."""
    return counted.select("city", F.col(at).alias("at"), *[(F.col(c) * sign).alias(c) for c in TOTALS])


def with_city_state(kept: DataFrame, starts: DataFrame, ends: DataFrame) -> DataFrame:
    """Add to each kept ride the state of its city at the moment it started.

    ``kept`` has ride_id, start_ts, end_ts, city, estimate_mins and duration_secs,
    none null. Adds recent_rides (that ended in the last 30 minutes), their mean
    error in minutes and length in seconds (null if there are none), and open_rides
    (started within the last hour and not ended yet, whether kept later or not).

    A ride changes its city's totals when it starts, ends and grows old, so one
    running total over these changes answers for every ride at once. Only changes
    up to a ride's start count: later starts and ends never alter its row.
    """
    ended = kept.select(
        "city", "end_ts", (F.col("end_ts") + F.lit(RECENT)).alias("old_ts"),
        F.lit(1).cast("bigint").alias("rides"), scaled_error("estimate_mins", "duration_secs", "minutes").alias("error_secs"),
        F.col("duration_secs").alias("secs"), F.lit(0).cast("bigint").alias("open"),
    )
    first_ends = ends.where("ride_id is not null and end_ts is not null").groupBy("ride_id").agg(F.min("end_ts").alias("first_end"))
    started = starts.where("ride_id is not null and start_ts is not null and city is not null").join(first_ends, "ride_id", "left")
    closes = F.least(F.col("start_ts") + F.lit(OPEN_AT_MOST), "first_end")
    opened = started.where(closes > F.col("start_ts")).select(
        "city", (F.col("start_ts") + F.lit(INSTANT)).alias("open_ts"), closes.alias("close_ts"),
        *[F.lit(0).cast("bigint").alias(c) for c in TOTALS[:3]], F.lit(1).cast("bigint").alias("open"),
    )
    asked = kept.select("city", F.col("start_ts").alias("at"), F.struct("ride_id", "estimate_mins", "duration_secs").alias("ride"))
    changes = _changes("end_ts", 1, ended).union(_changes("old_ts", -1, ended)).union(_changes("open_ts", 1, opened)).union(_changes("close_ts", -1, opened))
    state = totals_so_far(changes.unionByName(asked, allowMissingColumns=True), ["city"], "at", TOTALS).where("ride is not null")
    some = F.when(F.col("rides") > 0, F.col("rides"))
    return state.select(
        "ride.ride_id",
        F.col("at").alias("start_ts"),
        "city",
        "ride.estimate_mins",
        F.col("rides").alias("recent_rides"),
        (F.col("error_secs") / (some * 60)).alias("recent_bias"),
        (F.col("secs") / some).alias("recent_secs"),
        F.col("open").alias("open_rides"),
        "ride.duration_secs",
    )


def eta_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept ride with its length as label and its city's state at its start."""
    starts, ends = rides.load(spark, data_dir)
    kept = rides.kept_pairs(starts, ends, "minutes")
    kept = reliable_checkpoint(kept.select("ride_id", "start_ts", "end_ts", "city", "estimate_mins", "duration_secs"))
    return with_city_state(kept, starts, ends)


# SQL statement (DuckDB dialect) over views named ride_starts and ride_ends.
ETA_MODEL_FEATURES_SQL = rides.kept_sql(
    60,
    """, asked AS (SELECT DISTINCT city, start_ts AS t FROM kept),
recent AS (
  SELECT a.city, a.t, count(*) AS n, avg(k.scaled_error) / 60 AS bias, avg(k.duration_secs) AS secs
  FROM asked a JOIN kept k ON k.city = a.city AND k.end_ts <= a.t AND k.end_ts > a.t - INTERVAL 30 MINUTES GROUP BY 1, 2),
first_ends AS (SELECT ride_id, min(end_ts) AS end_ts FROM ride_ends GROUP BY 1),
open AS (
  SELECT a.city, a.t, count(*) AS n
  FROM asked a JOIN (SELECT s.*, f.end_ts FROM ride_starts s LEFT JOIN first_ends f USING (ride_id) WHERE s.ride_id IS NOT NULL) s
    ON s.city = a.city AND s.start_ts < a.t AND s.start_ts > a.t - INTERVAL 1 HOUR AND (s.end_ts IS NULL OR s.end_ts > a.t) GROUP BY 1, 2)
SELECT k.ride_id, timezone('UTC', k.start_ts) AS start_ts, k.city, k.estimate_mins, coalesce(r.n, 0) AS recent_rides,
  r.bias AS recent_bias, r.secs AS recent_secs, coalesce(o.n, 0) AS open_rides, k.duration_secs
FROM kept k LEFT JOIN recent r ON r.city = k.city AND r.t = k.start_ts LEFT JOIN open o ON o.city = k.city AND o.t = k.start_ts""",
)
