"""The ETA-bias job: ride starts and ends to per-city bias features.

Stages, each a DataFrame -> DataFrame step guarded by a named rule:

=================  ==================================================  ======
stage              what it adds                                        tier
=================  ==================================================  ======
rides              start/end pairs on ride_id, end <= start + 1 hour   bronze
ride_epochs        whole epoch seconds; end second after start second  silver
ride_durations     duration_secs = end_epoch - start_epoch, > 0        silver
ride_errors        estimate minus duration, within +-60 units          silver
city_bias_windows  mean error per city, 30-min windows by 1 minute     silver
city_bias_latest   bias of each city's newest closed window            gold
=================  ==================================================  ======

The error unit is explicit. ``unit='raw'`` subtracts the duration in seconds from
the estimate in minutes without converting, the unit the published bias has
always carried; ``unit='minutes'`` converts the duration
to minutes first. Sums are carried as exact integers and divided once.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfeatures.config import reliable_checkpoint
from streamfeatures.functions.measures import ERROR_UNITS, epoch_seconds, prediction_error, scaled_error
from streamfeatures.operators.quality import KEEP, Rule, all_not_null, enforce
from streamfeatures.operators.temporal import (
    closed_windows,
    closing_point,
    interval_join,
    latest_per_key,
    pane_aggregate,
    slide_panes,
    sliding_window_sums,
    tumbling_sums,
)
from streamfeatures.sources import tables

JOIN_BOUND = timedelta(hours=1)
WINDOW_SIZE = timedelta(minutes=30)
WINDOW_SLIDE = timedelta(minutes=1)
ERROR_LIMIT = 60

START_COLUMNS = ["start_ts", "ride_id", "estimate_mins", "city"]
END_COLUMNS = ["end_ts", "ride_id"]
RIDE_COLUMNS = ["start_ts", "end_ts", "ride_id", "estimate_mins", "city"]
EPOCH_COLUMNS = ["end_ts", "end_epoch", "start_epoch", "estimate_mins", "ride_id", "city"]
DURATION_COLUMNS = EPOCH_COLUMNS + ["duration_secs"]
ERROR_COLUMNS = DURATION_COLUMNS + ["error"]


# The job's named rules, in pipeline order.
def null_columns_rule() -> Rule:
    return Rule("null_columns", "rides", all_not_null(*RIDE_COLUMNS))


def timestamps_in_order_rule() -> Rule:
    return Rule("timestamps_in_order", "ride_epochs", F.col("end_epoch") > F.col("start_epoch"))


def valid_ride_length_rule() -> Rule:
    return Rule("valid_ride_length", "ride_durations", F.col("duration_secs") > 0)


def reasonable_difference_rule(unit: str) -> Rule:
    limit = ERROR_LIMIT * ERROR_UNITS[unit]
    scaled = scaled_error("estimate_mins", "duration_secs", unit)
    return Rule("reasonable_difference", "ride_errors", scaled.between(-limit, limit))


def null_value_rule() -> Rule:
    return Rule("null_value", "city_bias_windows", all_not_null("city", "bias", "window_end"), KEEP)


def drop_rules(unit: str) -> list[Rule]:
    return [
        null_columns_rule(),
        timestamps_in_order_rule(),
        valid_ride_length_rule(),
        reasonable_difference_rule(unit),
    ]


# Stage builders.
def pair_rides(starts: DataFrame, ends: DataFrame, lower: timedelta | None = None) -> DataFrame:
    """Every start paired with every end of the same ride_id ending at most an
    hour after it (and, with ``lower``, no earlier than ``start + lower``)."""
    pairs = interval_join(
        starts.select(*START_COLUMNS), ends.select(*END_COLUMNS), ["ride_id"], "start_ts", "end_ts", JOIN_BOUND, lower
    )
    return pairs.select(*RIDE_COLUMNS)


def with_epochs(rides: DataFrame) -> DataFrame:
    return rides.select(
        "end_ts",
        epoch_seconds("end_ts").alias("end_epoch"),
        epoch_seconds("start_ts").alias("start_epoch"),
        "estimate_mins",
        "ride_id",
        "city",
    )


def with_duration(epochs: DataFrame) -> DataFrame:
    return epochs.withColumn("duration_secs", F.col("end_epoch") - F.col("start_epoch"))


def with_error(durations: DataFrame, unit: str) -> DataFrame:
    return durations.withColumn("error", prediction_error("estimate_mins", "duration_secs", unit))


def matched(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """Bronze: complete start/end pairs."""
    return enforce(pair_rides(starts, ends), [null_columns_rule()])


def epochs_stage(rides: DataFrame) -> DataFrame:
    return enforce(with_epochs(rides), [timestamps_in_order_rule()])


def durations_stage(epochs: DataFrame) -> DataFrame:
    return enforce(with_duration(epochs), [valid_ride_length_rule()])


def errors_stage(durations: DataFrame, unit: str) -> DataFrame:
    return enforce(with_error(durations, unit), [reasonable_difference_rule(unit)])


def kept_rides(starts: DataFrame, ends: DataFrame, unit: str) -> DataFrame:
    """Pairs that pass all four drop rules, with epochs, duration and error."""
    return errors_stage(durations_stage(epochs_stage(matched(starts, ends))), unit)


def kept_pairs(starts: DataFrame, ends: DataFrame, unit: str) -> DataFrame:
    """Like :func:`kept_rides` but keeping start_ts beside the derived columns."""
    pairs = matched(starts, ends)
    staged = (
        pairs.withColumn("end_epoch", epoch_seconds("end_ts"))
        .withColumn("start_epoch", epoch_seconds("start_ts"))
        .withColumn("duration_secs", F.col("end_epoch") - F.col("start_epoch"))
    )
    kept = enforce(staged, [timestamps_in_order_rule(), valid_ride_length_rule(), reasonable_difference_rule(unit)])
    return kept.withColumn("error", prediction_error("estimate_mins", "duration_secs", unit))


def window_sums(errors: DataFrame, unit: str, keys: list[str] | None = None) -> DataFrame:
    """Exact error sums and pair counts per key and sliding window."""
    return sliding_window_sums(
        errors,
        "end_ts",
        keys or ["city"],
        WINDOW_SIZE,
        WINDOW_SLIDE,
        {"error_sum": scaled_error("estimate_mins", "duration_secs", unit)},
        count_name="rides",
    )


def error_panes(errors: DataFrame, unit: str, keys: list[str] | None = None) -> DataFrame:
    """Per key and minute: exact error sum, pair count and greatest end_ts."""
    return pane_aggregate(
        errors,
        "end_ts",
        keys or ["city"],
        WINDOW_SLIDE,
        {"error_sum": scaled_error("estimate_mins", "duration_secs", unit)},
        count_name="rides",
        max_time_name="max_end_ts",
    )


def bias_from_sums(windows: DataFrame, unit: str) -> DataFrame:
    scale = float(ERROR_UNITS[unit])
    return windows.withColumn("bias", F.col("error_sum") / (F.col("rides") * F.lit(scale)))


def stored_panes(errors: DataFrame, unit: str, keys: list[str] | None = None) -> DataFrame:
    """The pane aggregate, written once because both the windows and the global
    cutoff read it. It holds one row per key and minute however many rides come
    in, so the join runs once. Unlike a cached plan, which Spark finds again by
    folder, each call reads the rides that are there at that time."""
    return reliable_checkpoint(error_panes(errors, unit, keys))


def windows_from_panes(panes: DataFrame, unit: str, keys: list[str] | None = None) -> DataFrame:
    return bias_from_sums(
        slide_panes(panes, keys or ["city"], WINDOW_SIZE, WINDOW_SLIDE, ["error_sum"], count_name="rides"), unit
    )


def closed_bias_windows(
    errors: DataFrame, unit: str, delay: timedelta = timedelta(0), keys: list[str] | None = None
) -> tuple[DataFrame, Column]:
    """Closed windows and the cutoff that closed them (a scalar subquery)."""
    panes = stored_panes(errors, unit, keys)
    cutoff = closing_point(panes, "max_end_ts", delay)
    return closed_windows(windows_from_panes(panes, unit, keys), "window_end", cutoff), cutoff


def bias_windows(errors: DataFrame, unit: str, delay: timedelta = timedelta(0), keys: list[str] | None = None) -> DataFrame:
    """Closed sliding windows with their mean error, plus the pair count.

    A window is closed when its end is at or before the greatest end_ts among
    kept pairs minus ``delay``: the point a streaming watermark reaches once
    all input is in. The cutoff is a scalar subquery, one global value, over
    the same stored pane aggregate as the windows.
    """
    return closed_bias_windows(errors, unit, delay, keys)[0]


def latest_bias(windows: DataFrame) -> DataFrame:
    """Gold: the bias of each city's newest closed window."""
    return latest_per_key(windows, ["city"], "bias", "window_end", "latest_bias")


def load(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.ride_starts(spark, data_dir), tables.ride_ends(spark, data_dir)


# Query entry points: (spark, data_dir) -> DataFrame.
def matched_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete start/end pairs within the one-hour bound (bronze)."""
    return matched(*load(spark, data_dir))


def ride_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs with whole epoch seconds, end second after start second."""
    return epochs_stage(matched(*load(spark, data_dir))).select(*EPOCH_COLUMNS)


def ride_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs with their positive length in whole seconds."""
    return durations_stage(epochs_stage(matched(*load(spark, data_dir)))).select(*DURATION_COLUMNS)


def ride_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept pairs with the raw-unit error (estimate minus seconds)."""
    return kept_rides(*load(spark, data_dir), "raw").select(*ERROR_COLUMNS)


def ride_errors_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept pairs with the error in minutes."""
    return kept_rides(*load(spark, data_dir), "minutes").select(*ERROR_COLUMNS)


def city_bias_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed 30-minute/1-minute sliding windows of mean raw-unit error per city."""
    return bias_windows(kept_rides(*load(spark, data_dir), "raw"), "raw").select("city", "window_end", "bias")


def city_bias_windows_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed sliding windows of mean error in minutes per city."""
    return bias_windows(kept_rides(*load(spark, data_dir), "minutes"), "minutes").select("city", "window_end", "bias")


def city_bias_windows_delayed(spark: SparkSession, data_dir: str, delay: timedelta = timedelta(seconds=10)) -> DataFrame:
    """Raw-unit windows closed only once a watermark delay has passed."""
    errors = kept_rides(*load(spark, data_dir), "raw")
    return bias_windows(errors, "raw", delay).select("city", "window_end", "bias")


def city_bias_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest closed-window raw-unit bias per city."""
    return latest_bias(bias_windows(kept_rides(*load(spark, data_dir), "raw"), "raw"))


def city_bias_latest_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest closed-window bias in minutes per city."""
    return latest_bias(bias_windows(kept_rides(*load(spark, data_dir), "minutes"), "minutes"))


def city_ride_volume_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept pairs per city in each closed minute-unit window."""
    windows = bias_windows(kept_rides(*load(spark, data_dir), "minutes"), "minutes")
    return windows.select("city", "window_end", "rides")


def feature_staleness_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of each city's newest closed window, relative to the closing point."""
    windows, cutoff = closed_bias_windows(kept_rides(*load(spark, data_dir), "raw"), "raw")
    last = windows.groupBy("city").agg(F.max("window_end").alias("last_window_end"))
    stale = F.floor((F.unix_micros(cutoff) - F.unix_micros("last_window_end")) / F.lit(1_000_000)).cast("bigint")
    return last.select("city", "last_window_end", F.greatest(stale, F.lit(0).cast("bigint")).alias("stale_secs"))


def city_bias_tumbling_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean error in minutes per city per UTC clock hour of ride end."""
    errors = kept_rides(*load(spark, data_dir), "minutes")
    hours = tumbling_sums(
        errors,
        "end_ts",
        ["city"],
        timedelta(hours=1),
        {"error_sum": scaled_error("estimate_mins", "duration_secs", "minutes")},
        count_name="rides",
        start_name="hour_start",
    )
    return hours.select("city", "hour_start", "rides", (F.col("error_sum") / (F.col("rides") * F.lit(60.0))).alias("bias"))


def error_histogram_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept pairs per city and whole-minute error bucket (floor of the error)."""
    errors = kept_rides(*load(spark, data_dir), "minutes")
    scaled = scaled_error("estimate_mins", "duration_secs", "minutes")
    bucket = ((scaled - F.pmod(scaled, F.lit(60))) / F.lit(60)).cast("int")
    return errors.groupBy("city", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rides"))


def expectation_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows each named rule rejects in one batch run (raw unit).

    Each rule sees only rows that passed the earlier ones. One pass over the
    joined pairs: every pair is tagged with the first rule it fails, and the
    pane aggregate (per city and minute) carries both the per-rule counts and
    the kept pairs' sums, so the join runs once for the counts and the
    windows. The window rule is checked on closed windows and only counted.
    """
    from streamfeatures.operators.quality import first_failed_rule

    starts, ends = load(spark, data_dir)
    staged = pair_rides(starts, ends).select(
        *RIDE_COLUMNS,
        epoch_seconds("end_ts").alias("end_epoch"),
        epoch_seconds("start_ts").alias("start_epoch"),
    ).withColumn("duration_secs", F.col("end_epoch") - F.col("start_epoch"))
    rules = drop_rules("raw")
    tagged = staged.withColumn("_failed", first_failed_rule(rules))
    kept = F.col("_failed").isNull()
    panes = reliable_checkpoint(
        pane_aggregate(
            tagged,
            "end_ts",
            ["city"],
            WINDOW_SLIDE,
            {
                "error_sum": F.when(kept, scaled_error("estimate_mins", "duration_secs", "raw")),
                **{f"_v_{r.name}": (F.col("_failed") == F.lit(r.name)).cast("bigint") for r in rules},
                "_kept": kept.cast("bigint"),
            },
            count_name="_pairs",
            maxes={"max_end_ts": F.when(kept, F.col("end_ts"))},
        )
    )
    kept_panes = panes.filter(F.col("_kept") > 0).select("city", "pane", "error_sum", F.col("_kept").alias("rides"))
    windows = closed_windows(windows_from_panes(kept_panes, "raw"), "window_end", closing_point(panes, "max_end_ts"))
    null_value = windows.agg(F.count_if(null_value_rule().fails())).scalar()
    counts = panes.agg(*[F.sum(f"_v_{r.name}").alias(r.name) for r in rules]).withColumn("null_value", null_value)
    all_rules = rules + [null_value_rule()]
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(r.name).alias("rule"),
                        F.lit(r.stage).alias("stage"),
                        F.lit(r.action).alias("action"),
                        F.coalesce(F.col(r.name), F.lit(0)).cast("bigint").alias("violations"),
                    )
                    for r in all_rules
                ]
            )
        )
    )


def rejected_ride_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every joined pair the minute-unit job drops, tagged with its first failed rule."""
    from streamfeatures.operators.quality import first_failed_rule

    pairs = pair_rides(*load(spark, data_dir))
    staged = (
        pairs.select(
            *RIDE_COLUMNS,
            epoch_seconds("end_ts").alias("end_epoch"),
            epoch_seconds("start_ts").alias("start_epoch"),
        )
        .withColumn("duration_secs", F.col("end_epoch") - F.col("start_epoch"))
    )
    rule = first_failed_rule(drop_rules("minutes"))
    return staged.select(*RIDE_COLUMNS, rule.alias("rule")).filter(F.col("rule").isNotNull())


def canonical_city_bias_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute-unit windows grouped by canonical city spelling.

    Panes are aggregated by the stored spelling first, so the Python
    normaliser runs once per (spelling, minute) rather than once per ride;
    merging panes of equal canonical form is exact. The cutoff does not
    depend on the spelling and reads the same cached panes.
    """
    from streamfeatures.functions.text import canonical_text

    panes = stored_panes(kept_rides(*load(spark, data_dir), "minutes"), "minutes")
    cutoff = closing_point(panes, "max_end_ts")
    canon = panes.withColumn("city", canonical_text(F.col("city")))
    windows = windows_from_panes(canon, "minutes")
    return closed_windows(windows, "window_end", cutoff).select("city", "window_end", "rides", "bias")


def dedup_city_bias_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute-unit windows after removing exact repeated landing rows."""
    starts, ends = load(spark, data_dir)
    errors = kept_rides(starts.distinct(), ends.distinct(), "minutes")
    return bias_windows(errors, "minutes").select("city", "window_end", "rides", "bias")


def feature_key_violations(
    spark: SparkSession, data_dir: str, key: tuple[str, ...] = ("window_end",)
) -> DataFrame:
    """Key values of the bias feature table that are null or repeated."""
    from streamfeatures.plans.features import key_violations

    windows = city_bias_windows(spark, data_dir)
    bad = key_violations(windows, list(key))
    city = F.col("city") if "city" in key else F.lit(None).cast("string")
    return bad.select(city.alias("city"), "window_end", "rows")


# SQL statements (DuckDB dialect) stating what the ride queries return, over
# views named ride_starts and ride_ends. Timestamps come out as naive UTC.
# $SCALE is 1 for the raw unit and 60 for minutes.
_KEPT_PAIRS_SQL = """
WITH pairs AS (
  SELECT s.start_ts, e.end_ts, s.ride_id, s.estimate_mins, s.city
  FROM ride_starts s JOIN ride_ends e
    ON s.ride_id = e.ride_id AND e.end_ts <= s.start_ts + INTERVAL 1 HOUR),
rides AS (
  SELECT * FROM pairs
  WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL AND ride_id IS NOT NULL
    AND estimate_mins IS NOT NULL AND city IS NOT NULL),
epochs AS (
  SELECT start_ts, end_ts, epoch_us(end_ts) // 1000000 AS end_epoch,
         epoch_us(start_ts) // 1000000 AS start_epoch, estimate_mins, ride_id, city
  FROM rides WHERE epoch_us(end_ts) // 1000000 > epoch_us(start_ts) // 1000000),
durations AS (
  SELECT *, end_epoch - start_epoch AS duration_secs FROM epochs WHERE end_epoch - start_epoch > 0),
kept AS (
  SELECT *, CAST(estimate_mins AS BIGINT) * $SCALE - duration_secs AS scaled_error
  FROM durations
  WHERE CAST(estimate_mins AS BIGINT) * $SCALE - duration_secs BETWEEN -60 * $SCALE AND 60 * $SCALE),
windows AS (
  SELECT city, make_timestamp((epoch_us(end_ts) // 60000000 + k) * 60000000) AS window_end,
         count(*) AS rides, CAST(sum(scaled_error) AS DOUBLE) / (count(*) * $SCALE) AS bias
  FROM kept, range(1, 31) r(k) GROUP BY 1, 2),
closed AS (
  SELECT * FROM windows WHERE window_end <= (SELECT timezone('UTC', max(end_ts)) FROM kept))
"""


def kept_sql(scale: int, tail: str) -> str:
    return _KEPT_PAIRS_SQL.replace("$SCALE", str(scale)) + tail


MATCHED_RIDES_SQL = kept_sql(
    1,
    "SELECT timezone('UTC', start_ts) AS start_ts, timezone('UTC', end_ts) AS end_ts, "
    "ride_id, estimate_mins, city FROM rides",
)
RIDE_EPOCHS_SQL = kept_sql(
    1, "SELECT timezone('UTC', end_ts) AS end_ts, end_epoch, start_epoch, estimate_mins, ride_id, city FROM epochs"
)
RIDE_DURATIONS_SQL = kept_sql(
    1,
    "SELECT timezone('UTC', end_ts) AS end_ts, end_epoch, start_epoch, estimate_mins, ride_id, city, "
    "duration_secs FROM durations",
)
RIDE_ERRORS_SQL = kept_sql(
    1,
    "SELECT timezone('UTC', end_ts) AS end_ts, end_epoch, start_epoch, estimate_mins, ride_id, city, "
    "duration_secs, scaled_error AS error FROM kept",
)
RIDE_ERRORS_MINUTES_SQL = kept_sql(
    60,
    "SELECT timezone('UTC', end_ts) AS end_ts, end_epoch, start_epoch, estimate_mins, ride_id, city, "
    "duration_secs, scaled_error / 60.0 AS error FROM kept",
)
CITY_BIAS_WINDOWS_SQL = kept_sql(1, "SELECT city, window_end, bias FROM closed")
CITY_BIAS_WINDOWS_MINUTES_SQL = kept_sql(60, "SELECT city, window_end, bias FROM closed")
CITY_BIAS_LATEST_SQL = kept_sql(1, "SELECT city, arg_max(bias, window_end) AS latest_bias FROM closed GROUP BY city")
CITY_BIAS_LATEST_MINUTES_SQL = kept_sql(
    60, "SELECT city, arg_max(bias, window_end) AS latest_bias FROM closed GROUP BY city"
)
CITY_RIDE_VOLUME_WINDOWS_SQL = kept_sql(60, "SELECT city, window_end, rides FROM closed")
CITY_BIAS_WINDOWS_DELAYED_SQL = kept_sql(
    1,
    "SELECT city, window_end, bias FROM windows "
    "WHERE window_end <= (SELECT timezone('UTC', max(end_ts)) - INTERVAL 10 SECOND FROM kept)",
)
FEATURE_STALENESS_PER_CITY_SQL = kept_sql(
    1,
    "SELECT city, max(window_end) AS last_window_end, "
    "greatest((epoch_us((SELECT timezone('UTC', max(end_ts)) FROM kept)) - epoch_us(max(window_end))) // 1000000, 0) "
    "AS stale_secs FROM closed GROUP BY city",
)
CITY_BIAS_TUMBLING_HOURLY_SQL = kept_sql(
    60,
    "SELECT city, make_timestamp((epoch_us(end_ts) // 3600000000) * 3600000000) AS hour_start, "
    "count(*) AS rides, CAST(sum(scaled_error) AS DOUBLE) / (count(*) * 60) AS bias FROM kept GROUP BY 1, 2",
)
ERROR_HISTOGRAM_PER_CITY_SQL = kept_sql(
    60, "SELECT city, CAST(floor(scaled_error / 60.0) AS INTEGER) AS bucket, count(*) AS rides FROM kept GROUP BY 1, 2"
)
DEDUP_CITY_BIAS_WINDOWS_SQL = (
    _KEPT_PAIRS_SQL.replace("$SCALE", "60")
    .replace("FROM ride_starts s JOIN ride_ends e", "FROM (SELECT DISTINCT * FROM ride_starts) s JOIN (SELECT DISTINCT * FROM ride_ends) e")
    + "SELECT city, window_end, rides, bias FROM closed"
)
REJECTED_RIDE_PAIRS_SQL = """
WITH pairs AS (
  SELECT s.start_ts, e.end_ts, s.ride_id, s.estimate_mins, s.city,
         epoch_us(e.end_ts) // 1000000 - epoch_us(s.start_ts) // 1000000 AS d
  FROM ride_starts s JOIN ride_ends e
    ON s.ride_id = e.ride_id AND e.end_ts <= s.start_ts + INTERVAL 1 HOUR)
SELECT timezone('UTC', start_ts) AS start_ts, timezone('UTC', end_ts) AS end_ts, ride_id, estimate_mins, city,
       CASE WHEN start_ts IS NULL OR end_ts IS NULL OR ride_id IS NULL OR estimate_mins IS NULL OR city IS NULL
              THEN 'null_columns'
            WHEN NOT d > 0 THEN 'timestamps_in_order'
            WHEN NOT (CAST(estimate_mins AS BIGINT) * 60 - d BETWEEN -3600 AND 3600) THEN 'reasonable_difference'
       END AS rule
FROM pairs
WHERE start_ts IS NULL OR end_ts IS NULL OR ride_id IS NULL OR estimate_mins IS NULL OR city IS NULL
   OR NOT d > 0 OR NOT (CAST(estimate_mins AS BIGINT) * 60 - d BETWEEN -3600 AND 3600)
"""
EXPECTATION_VIOLATIONS_SQL = """
WITH pairs AS (
  SELECT s.start_ts, e.end_ts, s.ride_id, s.estimate_mins, s.city
  FROM ride_starts s JOIN ride_ends e
    ON s.ride_id = e.ride_id AND e.end_ts <= s.start_ts + INTERVAL 1 HOUR),
rides AS (SELECT * FROM pairs WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL AND ride_id IS NOT NULL
            AND estimate_mins IS NOT NULL AND city IS NOT NULL),
timed AS (SELECT *, epoch_us(end_ts) // 1000000 - epoch_us(start_ts) // 1000000 AS d FROM rides),
kept AS (SELECT * FROM timed WHERE d > 0 AND CAST(estimate_mins AS BIGINT) - d BETWEEN -60 AND 60)
SELECT 'null_columns' AS rule, 'rides' AS stage, 'drop' AS action,
       (SELECT count(*) FROM pairs) - (SELECT count(*) FROM rides) AS violations
UNION ALL SELECT 'timestamps_in_order', 'ride_epochs', 'drop', (SELECT count(*) FROM timed WHERE NOT d > 0)
UNION ALL SELECT 'valid_ride_length', 'ride_durations', 'drop', 0
UNION ALL SELECT 'reasonable_difference', 'ride_errors', 'drop',
       (SELECT count(*) FROM timed WHERE d > 0) - (SELECT count(*) FROM kept)
UNION ALL SELECT 'null_value', 'city_bias_windows', 'keep', 0
"""
FEATURE_KEY_VIOLATIONS_SQL = kept_sql(
    1, "SELECT CAST(NULL AS VARCHAR) AS city, window_end, count(*) AS rows FROM closed GROUP BY window_end HAVING count(*) > 1"
)


def bias_over_records_sql(windows_sql: str, starts_sql: str, ends_sql: str) -> str:
    """A ride statement rewritten to read parsed record streams instead of the landing tables."""
    head = f"WITH ride_starts AS ({starts_sql}), ride_ends AS ({ends_sql}),"
    return windows_sql.replace("WITH pairs AS (", head + "\npairs AS (", 1)
