"""Event-time operators: interval joins, sliding and tumbling windows,
closed-window cutoffs and the latest value per key.

All of them are compositions of built-in DataFrame operations, so they run
inside whole-stage codegen, use partial (map-side) aggregation and work on
batch DataFrames; the join and the window aggregate also run on streams.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamfeatures.functions.measures import bucket_index, truncate_to

MICROS = 1_000_000


def to_micros(d: timedelta | int | float) -> int:
    """A duration as whole microseconds; numbers are read as seconds."""
    if isinstance(d, timedelta):
        return (d.days * 86_400 + d.seconds) * MICROS + d.microseconds
    return int(round(d * MICROS))


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    upper: timedelta,
    lower: timedelta | None = None,
) -> DataFrame:
    """Inner equi-join with a time bound: ``right_time <= left_time + upper``
    and, when given, ``right_time >= left_time + lower``.

    Rows with a NULL key never match, and repeated keys multiply pairs, as in
    SQL. Keeping the key equality lets Spark plan a sort-merge (or, for a
    checked small side, broadcast) join instead of a nested loop; on streams it
    becomes a symmetric hash join whose state is bounded once both sides carry
    watermarks and ``lower`` is set. The output holds every left column and the
    right columns other than the keys.
    """
    lt, rt = left.alias("l"), right.alias("r")
    cond = None
    for k in keys:
        eq = F.col(f"l.{k}") == F.col(f"r.{k}")
        cond = eq if cond is None else cond & eq
    cond = cond & (F.col(f"r.{right_time}") <= F.col(f"l.{left_time}") + F.lit(upper))
    if lower is not None:
        cond = cond & (F.col(f"r.{right_time}") >= F.col(f"l.{left_time}") + F.lit(lower))
    right_cols = [F.col(f"r.{c}") for c in right.columns if c not in keys]
    return lt.join(rt, cond, "inner").select(*[F.col(f"l.{c}") for c in left.columns], *right_cols)


def pane_aggregate(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str],
    slide: timedelta,
    sums: Mapping[str, Column],
    count_name: str = "rows",
    max_time_name: str | None = None,
    maxes: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate rows into epoch-aligned panes one slide wide.

    Output: keys, ``pane`` (bucket index), one sum per entry of ``sums``, the
    row count, optionally the greatest event time and one maximum per entry
    of ``maxes``. Partial aggregation runs map-side, so a hot key only grows
    the pre-shuffle hash map, not a task.
    """
    step = to_micros(slide)
    aggs = [F.sum(c).alias(n) for n, c in sums.items()]
    aggs.append(F.count(F.lit(1)).alias(count_name))
    if max_time_name:
        aggs.append(F.max(time_col).alias(max_time_name))
    aggs += [F.max(c).alias(n) for n, c in (maxes or {}).items()]
    return df.groupBy(*keys, bucket_index(time_col, step).alias("pane")).agg(*aggs)


def slide_panes(
    panes: DataFrame,
    keys: Sequence[str],
    size: timedelta,
    slide: timedelta,
    sum_names: Sequence[str],
    count_name: str = "rows",
    end_name: str = "window_end",
) -> DataFrame:
    """Combine panes into windows of ``size`` sliding by ``slide``.

    A pane starting at ``p * slide`` lies in the ``size / slide`` half-open
    windows ending at ``(p + 1) * slide`` ... ``(p + size/slide) * slide`` -
    the windows ``window(ts, size, slide)`` assigns its rows to. Fanning out
    panes instead of rows (the pane method of Li et al., "No Pane, No Gain",
    SIGMOD Record 2005) multiplies the already aggregated panes rather than
    every input row. A window with no rows yields no output row.
    """
    size_us, slide_us = to_micros(size), to_micros(slide)
    if size_us % slide_us:
        raise ValueError("window size must be a whole number of slides")
    per_pane = size_us // slide_us
    ends = F.explode(F.sequence(F.col("pane") + F.lit(1), F.col("pane") + F.lit(per_pane)))
    fanned = panes.select(*keys, *sum_names, count_name, ends.alias("_end_index"))
    aggs = [F.sum(n).alias(n) for n in sum_names] + [F.sum(count_name).alias(count_name)]
    return fanned.groupBy(*keys, "_end_index").agg(*aggs).select(
        *keys,
        F.timestamp_micros(F.col("_end_index") * F.lit(slide_us)).alias(end_name),
        *sum_names,
        count_name,
    )


def sliding_window_sums(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str],
    size: timedelta,
    slide: timedelta,
    sums: Mapping[str, Column],
    count_name: str = "rows",
    end_name: str = "window_end",
) -> DataFrame:
    """Sums and counts per key over sliding windows, labelled by window end."""
    panes = pane_aggregate(df, time_col, keys, slide, sums, count_name)
    return slide_panes(panes, keys, size, slide, list(sums), count_name, end_name)


def closing_point(df: DataFrame, time_col: str, delay: timedelta = timedelta(0)) -> Column:
    """Scalar subquery: the batch watermark, ``max(time_col) - delay``.

    This is where a streaming watermark with that delay stands once every row
    has been seen; windows ending at or before it are closed.
    """
    return df.agg((F.max(time_col) - F.lit(delay)).alias("cutoff")).scalar()


def closed_windows(windows: DataFrame, end_col: str, cutoff: Column) -> DataFrame:
    """Keep windows whose end is at or before the cutoff."""
    return windows.filter(F.col(end_col) <= cutoff)


def latest_per_key(df: DataFrame, keys: Sequence[str], value: str, order: str, name: str) -> DataFrame:
    """Value at the greatest ``order`` per key (one partial aggregate)."""
    return df.groupBy(*keys).agg(F.max_by(value, order).alias(name))


def tumbling_sums(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str],
    width: timedelta,
    sums: Mapping[str, Column],
    count_name: str = "rows",
    start_name: str = "window_start",
) -> DataFrame:
    """Sums and counts per key over epoch-aligned tumbling windows."""
    width_us = to_micros(width)
    panes = pane_aggregate(df, time_col, keys, width, sums, count_name)
    return panes.select(
        *keys,
        F.timestamp_micros(F.col("pane") * F.lit(width_us)).alias(start_name),
        *sums.keys(),
        count_name,
    )


def streaming_window_sums(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str],
    size: timedelta,
    slide: timedelta,
    delay: timedelta,
    sums: Mapping[str, Column],
    count_name: str = "rows",
    end_name: str = "window_end",
) -> DataFrame:
    """Sums and counts per key over sliding windows, for a stream in append mode.

    Uses ``window()`` with a watermark of ``delay``: Spark keeps one state row
    per open window and key, emits each window once when the watermark passes
    its end, and drops a row from every window that has already closed (it
    still counts in the windows that are open). Panes are not used here,
    because a late row must be dropped window by window.
    """
    size_us, slide_us, delay_us = to_micros(size), to_micros(slide), to_micros(delay)
    grouped = df.withWatermark(time_col, f"{delay_us} microseconds").groupBy(
        F.window(time_col, f"{size_us} microseconds", f"{slide_us} microseconds"), *keys
    )
    aggs = [F.sum(c).alias(n) for n, c in sums.items()] + [F.count(F.lit(1)).alias(count_name)]
    return grouped.agg(*aggs).select(*keys, F.col("window.end").alias(end_name), *sums.keys(), count_name)


def totals_so_far(rows: DataFrame, keys: Sequence[str], time_col: str, sums: Sequence[str], step: timedelta = timedelta(minutes=1)) -> DataFrame:
    """Replace each column of ``sums`` by its total over the key's rows up to that time.

    Rows of the same time count for each other; nulls count as 0. Totals are taken
    within steps of time first and then over the steps, so that a key with much of
    the data is spread over many tasks.
    """
    rows = rows.withColumn("_step", truncate_to(time_col, to_micros(step)))
    by_step = [*keys, "_step"]
    before = Window.partitionBy(*keys).orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*by_step).orderBy(time_col).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    steps = rows.groupBy(*by_step).agg(*[F.sum(c).alias(f"_{c}") for c in sums])
    earlier = steps.select(*by_step, *[F.sum(f"_{c}").over(before).alias(f"_{c}") for c in sums])
    totals = {c: F.coalesce(F.sum(c).over(within), F.lit(0)) for c in sums}
    joined = rows.withColumns(totals).join(earlier, by_step)
    return joined.withColumns({c: F.col(c) + F.coalesce(f"_{c}", F.lit(0)) for c in sums}).drop("_step", *[f"_{c}" for c in sums])
