"""Estimates corrected by the bias that was known when a ride started."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfeatures.config import reliable_checkpoint
from streamfeatures.functions.measures import truncate_to
from streamfeatures.plans import rides
from streamfeatures.sources import tables

MINUTE_US = 60_000_000


def with_known_bias(starts: DataFrame, windows: DataFrame) -> DataFrame:
    """Add to each start its city's newest window ending at or before it.

    ``starts`` has start_ts and city, ``windows`` city, window_end (a whole
    minute) and bias. Adds feature_ts and bias, null where no window had ended
    or start_ts or city is null. Windows end on whole minutes, so the search
    runs over one row per city and minute and the starts join its result on
    equality: a city with much of the data is spread over its minutes.
    """
    timed = starts.withColumn("_minute", truncate_to("start_ts", MINUTE_US))
    asked = timed.select("city", "_minute", F.lit(None).cast("timestamp").alias("feature_ts"), F.lit(None).cast("double").alias("bias"))
    ended = windows.select("city", F.col("window_end").alias("_minute"), F.col("window_end").alias("feature_ts"), "bias")
    minutes = asked.distinct().unionByName(ended).groupBy("city", "_minute").agg(
        F.max("feature_ts").alias("feature_ts"), F.max("bias").alias("bias")
    )
    so_far = Window.partitionBy("city").orderBy("_minute").rowsBetween(Window.unboundedPreceding, 0)
    known = F.last(F.when(F.col("feature_ts").isNotNull(), F.struct("feature_ts", "bias")), ignorenulls=True).over(so_far)
    found = minutes.select("city", "_minute", known.alias("_known")).where("_known is not null")
    return timed.join(found, ["city", "_minute"], "left").select(*starts.columns, "_known.feature_ts", "_known.bias")


def corrected_minutes() -> Column:
    """The estimate less the known bias: a positive bias means overestimated rides."""
    return F.col("estimate_mins") - F.coalesce(F.col("bias"), F.lit(0.0))


def bias_corrected_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ride start with its estimate corrected by the bias known at that time."""
    starts = tables.ride_starts(spark, data_dir).select("ride_id", "start_ts", "city", "estimate_mins")
    known = with_known_bias(starts, rides.city_bias_windows_minutes(spark, data_dir))
    return known.withColumn("corrected_mins", corrected_minutes())


def bias_correction_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, the mean absolute error of estimates before and after correction.

    Only rides with a known bias count, so that both means cover the same rides.
    """
    pairs = rides.kept_pairs(*rides.load(spark, data_dir), "minutes")
    pairs = reliable_checkpoint(pairs.select("start_ts", "end_ts", "city", "estimate_mins", "duration_secs"))
    known = with_known_bias(pairs.drop("end_ts"), rides.bias_windows(pairs, "minutes")).where("bias is not null")
    actual = F.col("duration_secs") / 60
    return known.groupBy("city").agg(
        F.count(F.lit(1)).alias("rides"),
        F.avg(F.abs(F.col("estimate_mins") - actual)).alias("mae_before"),
        F.avg(F.abs(corrected_minutes() - actual)).alias("mae_after"),
    )


# SQL statements (DuckDB dialect) over views named ride_starts and ride_ends.
BIAS_CORRECTED_ESTIMATES_SQL = rides.kept_sql(
    60,
    "SELECT s.ride_id, timezone('UTC', s.start_ts) AS start_ts, s.city, s.estimate_mins, c.window_end AS feature_ts, c.bias, "
    "s.estimate_mins - coalesce(c.bias, 0) AS corrected_mins "
    "FROM ride_starts s ASOF LEFT JOIN closed c ON s.city = c.city AND timezone('UTC', s.start_ts) >= c.window_end",
)
BIAS_CORRECTION_BACKTEST_SQL = rides.kept_sql(
    60,
    "SELECT k.city, count(*) AS rides, avg(abs(k.estimate_mins - k.duration_secs / 60.0)) AS mae_before, "
    "avg(abs(k.estimate_mins - c.bias - k.duration_secs / 60.0)) AS mae_after "
    "FROM kept k ASOF JOIN closed c ON k.city = c.city AND timezone('UTC', k.start_ts) >= c.window_end GROUP BY k.city",
)
