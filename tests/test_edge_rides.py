"""Hand-sized rides that sit on every rule boundary of the bias job."""

from __future__ import annotations

from datetime import datetime

import pytest

from streamfeatures.plans import rides


def t(hms: str) -> datetime:
    return datetime.strptime("2024-01-01 " + hms, "%Y-%m-%d %H:%M:%S.%f" if "." in hms else "%Y-%m-%d %H:%M:%S")


# Rides made up for the test, one per rule boundary. Start rows are
# (start_ts, ride_id, estimate_mins, city); end rows are (end_ts, ride_id).
STARTS = [
    (t("10:00:00"), 1, 12, "SF"),
    (t("10:00:00"), 2, 15, "SF"),
    (t("10:00:00"), 3, 15, "SF"),
    (t("10:00:00"), 4, 10, "LA"),
    (t("10:00:00"), 5, 10, "LA"),
    (t("10:00:00"), 6, 10, "LA"),
    (t("10:00:00.1"), 7, 10, "LA"),
    (t("10:00:00"), 8, 10, None),
    (t("10:00:00"), 9, 10, "LA"),
    (t("10:00:00"), 11, 11, "NYC"),
    (t("10:00:00"), 12, 70, "NYC"),
    (t("10:00:00"), None, 10, "LA"),
]
ENDS = [
    (t("10:00:10"), 1),
    (t("10:01:15"), 2),
    (t("10:01:16"), 3),
    (t("11:00:00"), 4),
    (t("11:00:01"), 5),
    (t("09:59:00"), 6),
    (t("10:00:00.9"), 7),
    (t("10:00:10"), 8),
    (t("10:00:10"), 10),
    (t("10:01:00"), 11),
    (t("10:01:00"), 11),
    (t("10:00:10"), 12),
    (t("10:00:10"), None),
]


@pytest.fixture()
def frames(spark):
    s = spark.createDataFrame(STARTS, "start_ts timestamp, ride_id bigint, estimate_mins int, city string")
    e = spark.createDataFrame(ENDS, "end_ts timestamp, ride_id bigint")
    return s, e


@pytest.mark.parametrize(
    "unit,counts,latest",
    [
        ("raw", (10, 9, 7, 5, 2), {"NYC": 60.0, "SF": 2.0}),
        ("minutes", (10, 9, 7, 6, 61), {"NYC": 10.0, "SF": 13.7417}),
    ],
)
def test_stage_counts_and_latest(frames, unit, counts, latest):
    s, e = frames
    pairs = rides.pair_rides(s, e)
    complete = rides.matched(s, e)
    timed = rides.durations_stage(rides.epochs_stage(complete))
    scored = rides.errors_stage(timed, unit)
    closed = rides.bias_windows(scored, unit)
    assert (pairs.count(), complete.count(), timed.count(), scored.count(), closed.count()) == counts
    got = {r.city: round(r.latest_bias, 4) for r in rides.latest_bias(closed).collect()}
    assert got == latest


def test_raw_windows_of_one_ride_each(frames):
    s, e = frames
    scored = rides.errors_stage(rides.durations_stage(rides.epochs_stage(rides.matched(s, e))), "raw")
    windows = {(r.city, r.window_end): r.bias for r in rides.bias_from_sums(rides.window_sums(scored, "raw"), "raw").collect()}
    assert len(windows) == 62
    assert windows[("SF", t("10:01:00"))] == 2
    assert windows[("SF", t("10:15:00"))] == -29
    assert windows[("SF", t("10:31:00"))] == -60
    assert round(windows[("NYC", t("10:02:00"))], 4) == -12.6667
    assert windows[("NYC", t("10:31:00"))] == -49


def test_rejected_pairs_are_tagged_once(frames, spark):
    s, e = frames
    from streamfeatures.operators.quality import first_failed_rule
    from pyspark.sql import functions as F

    pairs = rides.pair_rides(s, e)
    staged = pairs.withColumn("end_epoch", F.unix_seconds("end_ts")).withColumn(
        "start_epoch", F.unix_seconds("start_ts")
    ).withColumn("duration_secs", F.col("end_epoch") - F.col("start_epoch"))
    tags = {r.ride_id: r.rule for r in staged.select("ride_id", first_failed_rule(rides.drop_rules("minutes")).alias("rule")).collect()}
    assert tags[8] == "null_columns"
    assert tags[6] == "timestamps_in_order"
    assert tags[7] == "timestamps_in_order"
    assert tags[12] == "reasonable_difference"
    assert tags[1] is None and tags[4] is None
