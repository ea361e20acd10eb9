"""Tables stored as folders of part files, new files in a live session, and
records that arrive out of order over several batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from streamfeatures.config import new_run_dir
from streamfeatures.plans import models, records, rides
from streamfeatures.sources import tables
from streamfeatures.sources.streams import read_record_stream
from streamfeatures.streaming import jobs
from streamfeatures.streaming.sinks import Workspace, append_table, drain
from tests.conftest import data_dir, rows_of

NAMES = [tables.RIDE_STARTS, tables.RIDE_ENDS, tables.START_RECORDS, tables.END_RECORDS]


@pytest.fixture(scope="module")
def folders(spark):
    path = new_run_dir(spark, "folder_tables")
    for name in NAMES:
        tables.read_table(spark, data_dir("sf0.001"), name).repartition(3).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("job", [jobs.ingest_start_records, jobs.stream_matched_rides, jobs.watermarked_landing_scan, jobs.city_bias_current_state, jobs.stream_shard_throughput, jobs.stream_dedup_start_records])
def test_folder_and_file_give_the_same_rows(spark, folders, job):
    found = rows_of(job(spark, folders))
    assert found and found == rows_of(job(spark, data_dir("sf0.001")))


def test_windows_include_rides_that_land_later(spark, folders):
    path = new_run_dir(spark, "growing_tables")
    starts, ends = rides.load(spark, folders)
    for part in (starts.where("ride_id % 2 = 0"), starts.where("ride_id % 2 = 1")):
        part.write.mode("append").parquet(f"{path}/ride_starts.parquet")
        ends.write.mode("ignore").parquet(f"{path}/ride_ends.parquet")
        found = rows_of(rides.city_bias_windows(spark, path))
    assert found == rows_of(rides.city_bias_windows(spark, data_dir("sf0.001")))


def test_deduplication_over_shuffled_batches(spark):
    ws = Workspace(spark, "dedup_batches")
    source = tables.start_records(spark, data_dir("sf0.001"))
    source.repartition(5, "shard_id", F.rand(3)).write.parquet(f"{ws.root}/log")
    stream = jobs.dedup_record_stream(read_record_stream(spark, f"{ws.root}/log", max_files_per_trigger=1))
    drain(append_table(stream, ws.table("dedup"), ws.checkpoint("dedup")), 300)
    assert rows_of(spark.table(ws.table("dedup"))) == rows_of(records.dedup_start_records(spark, data_dir("sf0.001")))


def test_a_shift_is_flagged_in_small_and_large_cities(spark):
    """Made-up rides: the last hour is 15 minutes off in every city."""
    path = new_run_dir(spark, "drift")
    ride = spark.range(24 * 600).select(
        F.col("id").alias("ride_id"), (F.col("id") % 24).alias("hour"), F.when(F.col("id") % 600 < 576, "large").otherwise("small").alias("city")
    )
    start = F.timestamp_seconds(F.lit(1709510400) + F.col("hour") * 3600)
    shift = F.when(F.col("hour") == 23, 900).otherwise(0)
    ride.select(start.alias("start_ts"), "ride_id", F.lit(20).alias("estimate_mins"), "city").write.parquet(f"{path}/ride_starts.parquet")
    length = F.lit(1200) + shift + (F.xxhash64("ride_id") % 300)
    ride.select(F.timestamp_seconds(F.lit(1709510400) + F.col("hour") * 3600 + length).alias("end_ts"), "ride_id").write.parquet(f"{path}/ride_ends.parquet")
    drifts = models.bias_drift_detection(spark, path).where("drift").collect()
    assert {r["city"] for r in drifts} == {"large", "small"} and {r["hour_start"].hour for r in drifts} == {23}
