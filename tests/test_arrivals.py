"""Windows, rule counts and versions by period of arrival, against a row-by-row run."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from functools import cache

import pytest
from pyspark.sql import functions as F

from streamfeatures.functions.measures import truncate_to
from streamfeatures.plans import rides
from streamfeatures.streaming import arrivals
from streamfeatures.streaming.batches import BatchTable
from streamfeatures.streaming.sinks import Workspace
from tests import bruteforce as bf
from tests.conftest import data_dir, odd_dir

RULES = ["null_columns", "timestamps_in_order", "valid_ride_length", "reasonable_difference", "not_late"]


def second(ts: datetime) -> int:
    return (ts - datetime(1970, 1, 1)) // timedelta(seconds=1)


def arrived_pairs(folder):
    """{period: [(start, end, estimate, city)]} for pairs within the hour."""
    ends = defaultdict(list)
    for e in bf.table(folder, "ride_end_arrivals"):
        if e["ride_id"] is not None and e["end_ts"] is not None:
            ends[e["ride_id"]].append((bf.naive(e["arrival_ts"]), bf.naive(e["end_ts"])))
    pairs = defaultdict(list)
    for s in bf.table(folder, "ride_start_arrivals"):
        start = bf.naive(s["start_ts"])
        for arrival, end in ends.get(s["ride_id"], []) if start else []:
            if end <= start + timedelta(hours=1):
                last = max(arrival, bf.naive(s["arrival_ts"]))
                pairs[last.replace(hour=last.hour // 6 * 6, minute=0, second=0, microsecond=0)].append((start, end, s["estimate_mins"], s["city"]))
    return pairs


def broken_rule(start, end, estimate, city):
    if estimate is None or city is None:
        return "null_columns"
    length = second(end) - second(start)
    if length <= 0:
        return "timestamps_in_order"
    return None if -60 <= estimate - length <= 60 else "reasonable_difference"


@cache
def run(folder):
    """(window rows, rule rows, version rows) of one pass over the periods."""
    closed, open_windows, newest, versions = datetime.min, {}, {}, 0
    windows, counts, published = [], [], []
    for period, pairs in sorted(arrived_pairs(folder).items()):
        late, failed, latest = defaultdict(int), defaultdict(int), closed
        for start, end, estimate, city in pairs:
            rule = broken_rule(start, end, estimate, city)
            minute = end.replace(second=0, microsecond=0)
            if rule is None and minute + timedelta(minutes=1) <= closed:
                failed["not_late"] += 1
            if rule:
                failed[rule] += 1
                continue
            latest = max(latest, end)
            for n in range(1, 31):
                window = city, minute + timedelta(minutes=n)
                if window[1] <= closed:
                    late[window] += 1
                else:
                    total, held = open_windows.get(window, (0, 0))
                    open_windows[window] = total + estimate - second(end) + second(start), held + 1
        closed, checked = latest, len(pairs)
        for rule in RULES:
            counts.append((period, rule, checked, failed[rule]))
            checked -= failed[rule]
        emitted = [w for w in open_windows if w[1] <= closed]
        for city, window_end in sorted(emitted):
            total, held = open_windows.pop((city, window_end))
            windows.append((period, city, window_end, round(total / held, 6), 0))
            newest[city] = window_end, round(total / held, 6)
        windows += [(period, *window, None, n) for window, n in late.items()]
        if emitted:
            versions += 1
            published += [(versions, period, city, *value) for city, value in newest.items()]
    return windows, counts, published


def rows_of(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in df.collect()), key=str)


@pytest.mark.parametrize("folder", [data_dir("sf0.01"), odd_dir()])
@pytest.mark.parametrize("job", [arrivals.window_batches, arrivals.quality_journal, arrivals.city_bias_versions])
def test_jobs_equal_the_row_by_row_run(spark, folder, job):
    part = [arrivals.window_batches, arrivals.quality_journal, arrivals.city_bias_versions].index(job)
    assert rows_of(job(spark, folder)) == sorted(run(folder)[part], key=str)


def test_restarts_between_periods_change_nothing(spark):
    """The arrivals come in three parts, and each restart reads the next one."""
    folder, ws = data_dir("sf0.01"), Workspace(spark, "arrival_restarts")
    journal_ws = Workspace(spark, "journal_restarts")
    cuts = ["2000-01-01", "2024-03-06 12:00:00", "2024-03-10 06:00:00", "2100-01-01"]
    for since, until in zip(cuts, cuts[1:]):
        for name in (arrivals.START_ARRIVALS, arrivals.END_ARRIVALS):
            rows = spark.read.parquet(f"{folder}/{name}.parquet")
            period = truncate_to("arrival_ts", 6 * 3600 * 1_000_000)
            part = rows.where((period >= F.lit(since).cast("timestamp")) & (period < F.lit(until).cast("timestamp")))
            part.write.mode("append").parquet(f"{ws.root}/in/{name}.parquet")
        versions = arrivals.publish_versions(spark, f"{ws.root}/in", ws)
        counts = arrivals.journal_rules(spark, f"{ws.root}/in", journal_ws)
    windows, expected_counts, published = run(folder)
    emitted = BatchTable(spark, f"{ws.root}/window_batches", "batch_start timestamp, city string, window_end timestamp, bias double, late_pairs bigint")
    assert rows_of(emitted.read()) == sorted(windows, key=str)
    assert rows_of(counts.read()) == sorted(expected_counts, key=str)
    assert rows_of(versions.read()) == sorted(published, key=str)
    current = rows_of(spark.table(ws.table("city_bias_latest")).select("version", "batch_start", "city", "window_end", "latest_bias"))
    assert current == sorted((p for p in published if p[0] == published[-1][0]), key=str)


def test_a_failed_update_leaves_the_former_version(spark):
    table = BatchTable(spark, f"{Workspace(spark, 'half').root}/t", "n long")
    table.publish(spark.range(3).toDF("n"), 0)
    broken = spark.range(100).select(F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error(F.lit("made-up failure"))).alias("n"))
    with pytest.raises(Exception, match="made-up failure"):
        table.publish(broken, 1)
    assert table.newest().count() == table.read().count() == 3
    table.publish(spark.range(5).toDF("n"), 0)  # repeated after a restart
    assert table.read().count() == 3
    table.replace(spark.range(5).toDF("n"))
    assert table.newest().count() == 5


def test_late_windows_are_those_of_the_stream(spark):
    folder = data_dir("sf0.01")
    late = defaultdict(int)
    for _, city, window_end, _, pairs in run(folder)[0]:
        late[city, window_end] += pairs
    every = {(r.city, r.window_end): r.rides for r in rides.bias_windows(rides.kept_rides(*rides.load(spark, folder), "raw"), "raw").collect()}
    got = {(r.city, r.window_end): (r.rides, r.late_rides, r.dropped) for r in arrivals.late_window_drops(spark, folder).collect()}
    assert got and {k: v[1] for k, v in got.items()} == {k: n for k, n in late.items() if n}
    assert all(n == every[k] and (late_pairs == n) == dropped for k, (n, late_pairs, dropped) in got.items())
