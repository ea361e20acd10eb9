"""Streaming jobs: stream equals batch, restarts add nothing, replays refuse reuse."""

from __future__ import annotations

import os
from collections import Counter
from datetime import timedelta
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from streamfeatures.plans import records, rides
from streamfeatures.sources import tables
from streamfeatures.sources.streams import read_record_stream, read_table_stream
from streamfeatures.streaming import jobs
from streamfeatures.streaming.sinks import Workspace, append_table, drain, replay_into
from tests.conftest import assert_same, data_dir, odd_dir, rows_of

FOLDERS = ["sf0.01", "odd"]


def path_of(folder):
    return odd_dir() if folder == "odd" else data_dir(folder)


@pytest.mark.parametrize("folder", FOLDERS)
def test_stream_join_equals_batch(spark, folder):
    path = path_of(folder)
    assert_same(rows_of(jobs.stream_matched_rides(spark, path)), rows_of(rides.matched_rides(spark, path)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_bounded_stream_join_equals_batch_with_lower_bound(spark, folder):
    path = path_of(folder)
    want = rides.matched_rides(spark, path).filter(F.col("end_ts") >= F.col("start_ts"))
    assert_same(rows_of(jobs.stream_matched_rides_bounded(spark, path)), rows_of(want))


@pytest.mark.parametrize("folder", FOLDERS)
def test_stream_windows_and_state_equal_batch(spark, folder):
    path = path_of(folder)
    assert_same(rows_of(jobs.stream_city_bias_windows(spark, path)), rows_of(rides.city_bias_windows(spark, path)))
    assert_same(rows_of(jobs.city_bias_current_state(spark, path)), rows_of(rides.city_bias_latest(spark, path)))


def test_ingest_restart_adds_no_rows(spark):
    path = data_dir("sf0.01")
    ws = Workspace(spark, "test_restart")
    source = f"{path}/start_records.parquet"
    for _ in range(2):
        stream = records.parse_starts(read_record_stream(spark, source))
        drain(append_table(stream, ws.table("starts"), ws.checkpoint("starts")))
    got = Counter(tuple(r) for r in spark.table(ws.table("starts")).collect())
    want = Counter(tuple(r) for r in records.parse_starts(tables.start_records(spark, path)).collect())
    assert got == want


def test_restart_ride_ingest_equals_one_run(spark):
    path = data_dir("sf0.01")
    got = Counter(tuple(r) for r in jobs.restart_ride_ingest(spark, path, stops=2, files=4).collect())
    want = Counter(tuple(r) for r in records.parse_starts(tables.start_records(spark, path)).collect())
    assert got == want


def test_restarted_ingest_reads_every_part_of_a_large_table_with_several_tasks(spark, tmp_path):
    # Made-up records in so many files that Spark reads them in several partitions.
    made_up = spark.range(0, 320, 1, 16).selectExpr(
        "lpad(id, 4, '0') AS sequence_number", "'s' AS shard_id", "'k' AS partition_key",
        "timestamp_seconds(1700000000 + id) AS arrival_ts", """encode('{"RideID": ' || id || '}', 'UTF-8') AS data""",
    )
    for name in (tables.START_RECORDS, tables.END_RECORDS):
        made_up.write.parquet(f"{tmp_path}/{name}.parquet")
    landed = jobs.restart_ride_ingest(spark, str(tmp_path), stops=1, files=2)
    assert sorted(r.ride_id for r in landed.collect()) == list(range(320))
    files = [urlparse(f).path for f in landed.inputFiles()]
    batches = [b for b in os.listdir(f"{os.path.dirname(files[0])}/_spark_metadata") if b.isdigit()]
    assert len(batches) == 2
    assert len(files) >= 2 * len(batches)  # each task writes one file


def test_replay_refuses_used_target_and_checkpoint(spark):
    path = data_dir("sf0.01")
    ws = Workspace(spark, "test_replay")
    def stream():
        return records.parse_starts(read_record_stream(spark, f"{path}/start_records.parquet"))

    drain(replay_into(spark, stream(), ws.table("starts"), ws.checkpoint("starts")))
    assert spark.table(ws.table("starts")).count() == tables.start_records(spark, path).count()
    with pytest.raises(ValueError):
        replay_into(spark, stream(), ws.table("starts"), ws.checkpoint("other"))
    with pytest.raises(ValueError):
        replay_into(spark, stream(), ws.table("fresh"), ws.checkpoint("starts"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_and_scan_equal_batch(spark, folder):
    path = path_of(folder)
    assert_same(rows_of(jobs.ingest_end_records(spark, path)), rows_of(records.parse_ends(tables.end_records(spark, path))))
    assert_same(rows_of(jobs.watermarked_landing_scan(spark, path)), rows_of(tables.ride_starts(spark, path)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_record_monitors_as_streams_equal_batch(spark, folder):
    from streamfeatures.plans import monitoring

    path = path_of(folder)
    assert_same(rows_of(jobs.stream_dedup_start_records(spark, path)), rows_of(records.dedup_start_records(spark, path)))
    assert_same(rows_of(jobs.stream_shard_throughput(spark, path)), rows_of(monitoring.shard_throughput_per_minute(spark, path)))


def test_stage_tables_carry_tiers(spark):
    meta = {r.table_name: r for r in jobs.stage_table_metadata(spark, data_dir("sf0.001")).collect()}
    tiers = {n: r.quality_tier for n, r in meta.items()}
    assert tiers == {
        "rides": "bronze",
        "ride_epochs": "silver",
        "ride_durations": "silver",
        "ride_errors": "silver",
        "city_bias_windows": "silver",
        "city_bias_latest": "gold",
    }
    assert meta["rides"].partition_column == "city"
    assert all(r.partition_column is None for n, r in meta.items() if n != "rides")
    assert all(r.description for r in meta.values())


def test_job_rule_counts_equal_the_report(spark):
    from streamfeatures.plans.job import run_city_bias_job

    path = data_dir("sf0.01")
    ws = Workspace(spark, "test_job_counts")
    run = run_city_bias_job(spark, *rides.load(spark, path), ws, "raw")
    report = {r.rule: r.violations for r in rides.expectation_violations(spark, path).collect()}
    assert run.violations == report
    assert_same(rows_of(spark.table(run.tables["city_bias_features"])), rows_of(rides.city_bias_windows(spark, path)))
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {run.tables['city_bias_features']}").collect()}
    assert props["primary_key"] == "city,window_end"


def test_join_over_many_batches_equals_batch_and_restart_adds_nothing(spark):
    path = data_dir("sf0.01")
    ws = Workspace(spark, "test_batches")
    starts, ends = rides.load(spark, path)
    # Ends arrive in a different order from starts: split by end time and by id.
    s_log = jobs.land_log(starts, f"{ws.root}/logs/starts", 5, ["start_ts"])
    e_log = jobs.land_log(ends, f"{ws.root}/logs/ends", 7, ["ride_id"])
    for _ in range(2):
        table, _ = jobs.run_matched_rides(spark, path, ws, max_files_per_trigger=1, starts_path=s_log, ends_path=e_log)
    assert_same(rows_of(spark.table(table).select(*rides.RIDE_COLUMNS)), rows_of(rides.matched_rides(spark, path)))


def test_windows_over_many_batches_never_exceed_batch(spark):
    path = data_dir("sf0.01")
    ws = Workspace(spark, "test_window_batches")
    starts, ends = rides.load(spark, path)
    s_log = jobs.land_log(starts, f"{ws.root}/logs/starts", 4, ["start_ts"])
    e_log = jobs.land_log(ends, f"{ws.root}/logs/ends", 4, ["end_ts"])
    table, _ = jobs.run_matched_rides(spark, path, ws, max_files_per_trigger=1, starts_path=s_log, ends_path=e_log)
    stored = spark.readStream.option("maxFilesPerTrigger", "3").table(table)
    drain(append_table(jobs.window_stream(stored, "raw", timedelta(0)), ws.table("w"), ws.checkpoint("w")))
    streamed = {(r.city, r.window_end): r for r in spark.table(ws.table("w")).collect()}
    batch = {(r.city, r.window_end): r for r in rides.bias_windows(rides.kept_rides(starts, ends, "raw"), "raw").collect()}
    assert streamed and set(streamed) <= set(batch)
    assert all(streamed[k].rides <= batch[k].rides for k in streamed)
    exact = sum(1 for k in streamed if streamed[k].rides == batch[k].rides and abs(streamed[k].bias - batch[k].bias) < 1e-9)
    assert exact >= 0.9 * len(streamed)


def test_current_state_update_is_idempotent(spark):
    from streamfeatures.streaming.batches import current_state_table

    path = data_dir("sf0.01")
    ws = Workspace(spark, "test_state")
    windows_table, _ = jobs.run_city_bias_stream(spark, path, ws)
    def latest():
        return read_table_stream(spark, windows_table).groupBy("city").agg(
            F.max_by("bias", "window_end").alias("latest_bias")
        )

    target = f"{ws.root}/state/latest"
    first = rows_of(current_state_table(latest(), target, ws.checkpoint("latest")).newest())
    # The same input again, from a fresh checkpoint: the table is rewritten, not appended to.
    assert rows_of(current_state_table(latest(), target, ws.checkpoint("latest_again")).newest()) == first
    assert_same(first, rows_of(rides.city_bias_latest(spark, path)))


def test_derived_table_with_rocksdb_state(spark):
    from streamfeatures.config import use_rocksdb_state_store
    from streamfeatures.streaming.sinks import derive_table

    path = data_dir("sf0.01")
    ws = Workspace(spark, "test_derive")
    drain(append_table(jobs.read_file_stream(spark, f"{path}/start_records.parquet"), ws.table("raw"), ws.checkpoint("raw")))
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    use_rocksdb_state_store(spark)
    try:
        query = derive_table(spark, ws.table("raw"), jobs.dedup_record_stream, ws.table("dedup"), ws.checkpoint("dedup"))
        drain(query)
    finally:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", before)
    assert_same(rows_of(spark.table(ws.table("dedup"))), rows_of(records.dedup_start_records(spark, path)))


def test_violation_counts_report(spark):
    from streamfeatures.operators.quality import violation_counts

    pairs = rides.pair_rides(*rides.load(spark, data_dir("sf0.01")))
    report = {r.rule: r.violations for r in violation_counts(pairs, [rides.null_columns_rule()]).collect()}
    assert report == {"null_columns": pairs.count() - rides.matched_rides(spark, data_dir("sf0.01")).count()}


def test_late_rows_are_recorded_on_the_tables(spark):
    path = data_dir("sf0.01")
    ws = Workspace(spark, "test_late_property")
    windows_table, late = jobs.run_city_bias_stream(spark, path, ws)
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {windows_table}").collect()}
    assert props["rows_dropped_as_late"] == str(late)
    assert props["quality"] == "silver"
