"""Property tests over generated rows (made up for the tests by Hypothesis)."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamfeatures.operators.temporal import sliding_window_sums
from streamfeatures.plans import produce, records, rides

BASE = datetime(2024, 3, 4)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

timestamps = st.integers(0, 6 * 3600 * 1_000_000).map(lambda us: BASE + timedelta(microseconds=us))
cities = st.one_of(
    st.none(),
    st.sampled_from(["SF", " LA", "Åsterval", "Åsterval", 'quote"d', "back\\slash", "tab\tcity", "ünï"]),
    st.text(max_size=8),
)
start_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), timestamps),
        st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1)),
        st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
        cities,
    ),
    max_size=25,
)
START_SCHEMA = "start_ts timestamp, ride_id bigint, estimate_mins int, city string"


@SETTINGS
@given(rows=start_rows)
def test_start_records_round_trip(spark, rows):
    df = spark.createDataFrame(rows, START_SCHEMA)
    back = records.parse_starts(produce.to_records(df, produce.START_WIRE))
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in df.collect())


events = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), timestamps, st.integers(-100, 100)), min_size=1, max_size=40
)


@SETTINGS
@given(rows=events)
def test_panes_equal_direct_windows(spark, rows):
    df = spark.createDataFrame(rows, "k string, t timestamp, v bigint")
    size, slide = timedelta(minutes=30), timedelta(minutes=1)
    panes = sliding_window_sums(df, "t", ["k"], size, slide, {"s": F.col("v")})
    direct = df.groupBy("k", F.window("t", "30 minutes", "1 minute").alias("w")).agg(
        F.sum("v").alias("s"), F.count(F.lit(1)).alias("rows")
    )
    got = sorted(tuple(r) for r in panes.select("k", "window_end", "s", "rows").collect())
    want = sorted(tuple(r) for r in direct.select("k", F.col("w.end"), "s", "rows").collect())
    assert got == want


pairs_input = st.tuples(
    st.lists(
        st.tuples(timestamps, st.integers(1, 6), st.one_of(st.none(), st.integers(-5, 90)), st.sampled_from(["SF", None])),
        max_size=20,
    ),
    st.lists(st.tuples(timestamps, st.integers(1, 6)), max_size=20),
)


@SETTINGS
@given(data=pairs_input)
def test_kept_plus_rejected_equals_pairs(spark, data):
    starts = spark.createDataFrame(data[0], START_SCHEMA)
    ends = spark.createDataFrame(data[1], "end_ts timestamp, ride_id bigint")
    pairs = rides.pair_rides(starts, ends).count()
    kept = rides.kept_rides(starts, ends, "minutes").count()
    staged = rides.pair_rides(starts, ends).select(
        *rides.RIDE_COLUMNS,
        F.unix_seconds("end_ts").alias("end_epoch"),
        F.unix_seconds("start_ts").alias("start_epoch"),
    ).withColumn("duration_secs", F.col("end_epoch") - F.col("start_epoch"))
    from streamfeatures.operators.quality import first_failed_rule

    rejected = staged.filter(first_failed_rule(rides.drop_rules("minutes")).isNotNull()).count()
    assert pairs == kept + rejected
