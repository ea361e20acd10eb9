"""What the bias windows hold when rides are taken up in the order of their arrival.

Rides arrive in periods. A pair of a start and its end belongs to the period in
which the later of the two arrived. After each period, every window that ends by
the greatest end time of the pairs kept so far closes, for all cities: it is
emitted once, and pairs that arrive afterwards no longer enter it.

The functions here take up any number of periods in one plan, together with
what earlier ones left: the windows still open and the point up to which windows
are closed. All rows are first summed per period, city and minute.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamfeatures.functions.measures import bucket_index, epoch_seconds, floor_div, scaled_error, truncate_to
from streamfeatures.operators.quality import first_failed_rule
from streamfeatures.operators.temporal import interval_join, to_micros
from streamfeatures.plans import rides

PERIOD = timedelta(hours=6)
MINUTE = to_micros(rides.WINDOW_SLIDE)
MINUTES_A_DAY = 24 * 60
NOT_LATE = "not_late"

PAIRS = "batch_start timestamp, start_ts timestamp, end_ts timestamp, ride_id bigint, estimate_mins int, city string"
OPEN_WINDOWS = "city string, minute bigint, error_sum bigint, rides bigint"
CLOSED = "closed_at timestamp"
WINDOW_BATCHES = "batch_start timestamp, city string, window_end timestamp, bias double, late_pairs bigint"
RULE_BATCHES = "batch_start timestamp, rule string, checked bigint, violations bigint"
VERSIONS = "version bigint, batch_start timestamp, city string, window_end timestamp, latest_bias double"


def pair_arrivals(starts: DataFrame, ends: DataFrame, period: timedelta = PERIOD) -> DataFrame:
    """Pairs of starts and ends, with the period that the later row arrived in (``batch_start``)."""
    pairs = interval_join(
        starts.select("arrival_ts", *rides.START_COLUMNS),
        ends.select(F.col("arrival_ts").alias("end_arrival_ts"), *rides.END_COLUMNS),
        ["ride_id"], "start_ts", "end_ts", rides.JOIN_BOUND,
    )
    arrived = F.greatest("arrival_ts", "end_arrival_ts")
    return pairs.select(truncate_to(arrived, to_micros(period)).alias("batch_start"), *rides.RIDE_COLUMNS)


def with_failed_rule(pairs: DataFrame) -> DataFrame:
    """Add each pair's length and the first rule of the bias job that it breaks (raw unit)."""
    timed = pairs.withColumns({"end_epoch": epoch_seconds("end_ts"), "start_epoch": epoch_seconds("start_ts")})
    timed = timed.withColumn("duration_secs", F.col("end_epoch") - F.col("start_epoch"))
    return timed.withColumn("failed", first_failed_rule(rides.drop_rules("raw")))


def closing_periods(sums: DataFrame, closed_at: DataFrame) -> DataFrame:
    """Up to where windows are closed before and after each period.

    ``sums`` has batch_start and ``max_end_ts``, the greatest end of kept
    pairs. There is one row per period, so one task can put them in order.
    """
    periods = sums.groupBy("batch_start").agg(F.max("max_end_ts").alias("max_end_ts"))
    before = Window.orderBy("batch_start").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.greatest(F.max("max_end_ts").over(before), closed_at.agg(F.max("closed_at")).scalar())
    marked = periods.select("batch_start", earlier.alias("closed_before"), "max_end_ts")
    return marked.withColumn("closed_after", F.greatest("closed_before", "max_end_ts")).drop("max_end_ts")


def last_minute(ts: str) -> Column:
    """The last whole minute at or before a time; windows end on whole minutes."""
    return bucket_index(ts, MINUTE)


def kept_minutes(pairs: DataFrame) -> DataFrame:
    """Kept pairs summed per period, city and minute of their end."""
    kept = with_failed_rule(pairs).where("failed is null")
    return kept.groupBy("batch_start", "city", bucket_index("end_ts", MINUTE).alias("pane")).agg(
        F.sum(scaled_error("estimate_mins", "duration_secs", "raw")).alias("error_sum"),
        F.count("*").alias("rides"),
        F.max("end_ts").alias("max_end_ts"),
    )


def take_up_windows(minutes: DataFrame, open_windows: DataFrame, closed_at: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bring new pairs into the windows; returns (all windows that hold pairs, late pairs).

    The first has ``batch_start``, the period in which a window closes, or null
    while it stays open. The second counts the pairs that came too late for a
    closed window, by period, city and window. ``minutes`` are kept_minutes().
    """
    periods = closing_periods(minutes, closed_at)
    per_pane = to_micros(rides.WINDOW_SIZE) // MINUTE
    reached = F.explode(F.sequence(F.col("pane") + 1, F.col("pane") + per_pane)).alias("minute")
    # One row per period of arrival: small, whatever the number of rides.
    entered = minutes.join(F.broadcast(periods), "batch_start").select("batch_start", "city", "error_sum", "rides", "closed_before", reached)
    is_late = F.coalesce(F.col("minute") <= last_minute("closed_before"), F.lit(False))
    late = entered.where(is_late).groupBy("batch_start", "city", "minute").agg(F.sum("rides").alias("late_pairs"))
    held = entered.where(~is_late).select("city", "minute", "error_sum", "rides").union(open_windows)
    windows = held.groupBy("city", "minute").agg(F.sum("error_sum").alias("error_sum"), F.sum("rides").alias("rides"))
    # A period closes the minutes after closed_before up to closed_after. They
    # are looked up by day, which keeps this an equality join.
    first = minutes.agg(F.min("pane")).scalar()
    since = F.coalesce(last_minute("closed_before"), first)
    closing = periods.where("closed_after > closed_before or closed_before is null and closed_after is not null").select(
        "batch_start", since.alias("after"), last_minute("closed_after").alias("until")
    )
    day = floor_div(F.col("minute"), MINUTES_A_DAY)
    days = F.sequence(floor_div(F.col("after"), MINUTES_A_DAY), floor_div(F.col("until"), MINUTES_A_DAY))
    by_day = closing.select("batch_start", "after", "until", F.explode(days).alias("day"))
    within = (day == F.col("day")) & (F.col("minute") > F.col("after")) & (F.col("minute") <= F.col("until"))
    return windows.join(by_day, within, "left").select("batch_start", "city", "minute", "error_sum", "rides"), late


def window_batches(windows: DataFrame, late: DataFrame) -> DataFrame:
    """One row per period, city and window that was emitted or lost pairs in that period."""
    end = F.timestamp_micros(F.col("minute") * MINUTE).alias("window_end")
    emitted = windows.where("batch_start is not null").select(
        "batch_start", "city", end, (F.col("error_sum") / F.col("rides")).alias("bias"), F.lit(0).cast("long").alias("late_pairs")
    )
    return emitted.union(late.select("batch_start", "city", end, F.lit(None).cast("double"), "late_pairs"))


def rule_batches(pairs: DataFrame, closed_at: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(counts of checked and failing pairs per period and rule, the new closing point)."""
    counted = with_failed_rule(pairs).groupBy("batch_start", "failed", bucket_index("end_ts", MINUTE).alias("pane")).agg(
        F.count("*").alias("pairs"), F.max(F.when(F.col("failed").isNull(), F.col("end_ts"))).alias("max_end_ts")
    )
    periods = closing_periods(counted, closed_at)
    late = F.col("failed").isNull() & (F.col("pane") + 1 <= last_minute("closed_before"))
    named = counted.join(F.broadcast(periods), "batch_start").withColumn("failed", F.when(late, F.lit(NOT_LATE)).otherwise(F.col("failed")))
    names = [rule.name for rule in rides.drop_rules("raw")] + [NOT_LATE]
    failing = [F.coalesce(F.sum(F.when(F.col("failed") == name, F.col("pairs"))), F.lit(0)).alias(name) for name in names]
    totals = named.groupBy("batch_start").agg(F.sum("pairs").alias("pairs"), *failing)
    rows, checked = [], F.col("pairs")
    for name in names:
        rows.append(F.struct(F.lit(name).alias("rule"), checked.alias("checked"), F.col(name).alias("violations")))
        checked = checked - F.col(name)
    return totals.select("batch_start", F.inline(F.array(*rows))), periods.agg(F.max("closed_after").alias("closed_at"))


def next_versions(emitted: DataFrame, current: DataFrame) -> DataFrame:
    """A numbered version of the current bias per city for each period that emitted windows.

    ``current`` is the version before these periods, if there is one. A version
    holds every city that ever had a window, with the newest one emitted.
    """
    newest = emitted.groupBy("batch_start", "city").agg(F.max(F.struct("window_end", "bias")).alias("newest"))
    known = current.agg(F.coalesce(F.max("version"), F.lit(0))).scalar()
    # One row per period.
    periods = newest.select("batch_start").distinct()
    periods = periods.withColumn("version", F.row_number().over(Window.orderBy("batch_start")) + known)
    changes = newest.join(F.broadcast(periods), "batch_start").select("version", "city", "newest")
    earlier = current.select("version", "city", F.struct("window_end", F.col("latest_bias").alias("bias")).alias("newest"))
    changes = changes.union(earlier)
    in_order = Window.partitionBy("city").orderBy("version")
    last = periods.agg(F.max("version")).scalar()
    lasting = changes.select(
        "city",
        F.max("newest").over(in_order).alias("newest"),
        F.greatest(F.col("version"), known + 1).alias("since"),
        F.coalesce(F.lead("version").over(in_order) - 1, last).alias("until"),
    ).where("since <= until")
    filled = lasting.select("city", "newest", F.explode(F.sequence("since", "until")).alias("version"))
    return filled.join(F.broadcast(periods), "version").select(
        F.col("version").cast("long"), "batch_start", "city", "newest.window_end", F.col("newest.bias").alias("latest_bias")
    )
