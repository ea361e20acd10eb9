"""The stored stages of the bias job: their rows, and what the catalog says of each."""

from __future__ import annotations

import pytest

from streamfeatures.plans import job, records, rides
from streamfeatures.sources import tables
from streamfeatures.streaming.sinks import Workspace
from tests.conftest import assert_same, data_dir, odd_dir, rows_of

STORED = [
    (job.store_rides, rides.matched_rides),
    (job.store_ride_epochs, rides.ride_epochs),
    (job.store_ride_durations, rides.ride_durations),
    (job.store_ride_errors, rides.ride_errors),
    (job.store_ride_errors_minutes, rides.ride_errors_minutes),
    (job.store_bias_windows, rides.city_bias_windows),
    (job.store_bias_windows_minutes, rides.city_bias_windows_minutes),
    (job.store_latest_bias, rides.city_bias_latest),
    (job.store_latest_bias_minutes, rides.city_bias_latest_minutes),
    (job.store_expectation_counts, rides.expectation_violations),
    (job.store_rejected_pairs, rides.rejected_ride_pairs),
]


@pytest.mark.parametrize("stored,lazy", STORED, ids=[s.__name__ for s, _ in STORED])
def test_stored_rows_equal_the_lazy_plan(spark, stored, lazy):
    assert_same(rows_of(stored(spark, odd_dir())), rows_of(lazy(spark, odd_dir())))


def properties(spark, table):
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}


def test_catalog_describes_each_stage(spark):
    path = data_dir("sf0.001")
    run = job.run_city_bias_job(spark, *rides.load(spark, path), Workspace(spark, "test_stages"), "raw")
    failed = {r.rule: (r.stage, r.violations) for r in rides.expectation_violations(spark, path).collect()}
    assert failed["null_columns"][1] > 0
    for rule, (stage, rows) in failed.items():
        assert properties(spark, run.tables[stage])[job.FAILED_PROPERTY + rule] == str(rows)
    for name, tier, partition, _ in job.STAGES:
        assert properties(spark, run.tables[name])["quality"] == tier
        assert spark.catalog.getTable(run.tables[name]).description
        assert [c.name for c in spark.catalog.listColumns(run.tables[name]) if c.isPartition] == [partition] * bool(partition)


def test_a_run_stops_at_the_named_stage(spark):
    starts, ends = rides.load(spark, data_dir("sf0.001"))
    run = job.run_city_bias_job(spark, starts, ends, Workspace(spark, "test_until"), until="ride_epochs")
    assert list(run.tables) == ["rides", "ride_epochs"]


def test_good_end_records_land_beside_the_quarantine(spark):
    ws = Workspace(spark, "test_quarantine")
    ends = tables.end_records(spark, odd_dir())
    records.split_end_records(ends, ws.table("bad"), ws.table("good"))
    bad, good = spark.table(ws.table("bad")).count(), spark.table(ws.table("good")).count()
    assert bad and good and bad + good == ends.count()
