"""Rides published and generated as streams."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from streamfeatures.plans import produce, records
from streamfeatures.sources import tables
from streamfeatures.sources.streams import read_file_stream
from streamfeatures.streaming.sinks import Workspace
from tests.conftest import assert_same, odd_dir, rows_of


def test_published_records_give_back_the_rides(spark, tmp_path):
    published = produce.stream_publish_ride_records(spark, odd_dir())
    starts, ends = published.where("stream = 'start'"), published.where("stream = 'end'")
    assert_same(rows_of(records.parse_starts(starts)), rows_of(tables.ride_starts(spark, odd_dir())))
    assert_same(rows_of(records.parse_ends(ends)), rows_of(tables.ride_ends(spark, odd_dir())))
    assert published.select("stream", "shard_id", "sequence_number").distinct().count() == published.count()
    assert published.where("arrival_ts is null or partition_key is null").isEmpty()
    # The nested copy agrees with the fields, nulls and time zones included.
    starts.drop("stream").write.parquet(f"{tmp_path}/start_records.parquet")
    assert records.payload_copy_mismatches(spark, str(tmp_path)).isEmpty()
    assert starts.where(F.get_json_object(F.col("data").cast("string"), "$.json").isNull()).isEmpty()


def test_restart_publishes_nothing_twice(spark):
    ws = Workspace(spark, "test_publish")
    for _ in range(2):
        rows = read_file_stream(spark, f"{odd_dir()}/ride_ends.parquet")
        produce.publish_record_stream(produce.to_records(rows, produce.END_WIRE), f"{ws.root}/ends", ws.checkpoint("ends"))
        assert spark.read.parquet(f"{ws.root}/ends").count() == tables.ride_ends(spark, odd_dir()).count()


def test_records_reach_a_foreach_writer(spark, tmp_path):
    folder = str(tmp_path)

    class Writer:
        def open(self, partition_id, epoch_id):
            self.file = open(os.path.join(folder, f"{epoch_id}-{partition_id}"), "w")
            return True

        def process(self, row):
            self.file.write(f"{row.shard_id} {row.partition_key}\n")

        def close(self, error):
            self.file.close()

    ws = Workspace(spark, "test_foreach")
    rows = read_file_stream(spark, f"{odd_dir()}/ride_ends.parquet")
    produce.publish_record_stream(produce.to_records(rows, produce.END_WIRE), "", ws.checkpoint("ends"), writer=Writer())
    sent = [line for name in os.listdir(folder) for line in open(os.path.join(folder, name))]
    assert len(sent) == tables.ride_ends(spark, odd_dir()).count()


def test_streamed_rides_equal_generated_ones(spark):
    streamed = produce.stream_generate_rides(spark, odd_dir())
    n = tables.ride_starts(spark, odd_dir()).count()
    starts = produce.generate_starts(spark, tables.ride_starts(spark, odd_dir()), rows=n)
    ends = produce.generate_ends(spark, tables.ride_ends(spark, odd_dir()), rows=n)
    found = streamed.where("stream = 'start'").select("event_ts", "ride_id", "estimate_mins", "city")
    assert_same(rows_of(found), rows_of(starts))
    assert_same(rows_of(streamed.where("stream = 'end'").select("event_ts", "ride_id")), rows_of(ends))
