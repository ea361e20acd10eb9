"""Tables that are kept up to date: refreshed features, the stream chain, buckets, produced and resumed records."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from streamfeatures.plans import clustered, produce, refresh, rides
from streamfeatures.plans import records as rec
from streamfeatures.sources import tables
from streamfeatures.streaming import resume
from streamfeatures.streaming.sinks import Workspace
from tests.conftest import data_dir, odd_dir, rows_of


def features_by_key(df):
    return {(r.city, r.window_end): (r.rides, round(r.bias, 6)) for r in df.collect()}


def test_joins_of_clustered_tables_move_no_rows(spark):
    folder, ws = odd_dir(), Workspace(spark, "clustered")
    starts, ends = clustered.cluster_landing(spark, folder, ws, 6)
    extra = starts.limit(20).collect()
    clustered.store_clustered(spark.createDataFrame(extra, starts.schema), ws.table("ride_starts"), 6)
    starts = spark.table(ws.table("ride_starts"))
    places = starts.select(clustered.bucket_of("ride_id", 6).alias("bucket"), F.regexp_extract("_metadata.file_name", r"_(\d{5})\.", 1).cast("int").alias("stored"))
    assert places.where("bucket <> stored").isEmpty()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = rides.matched(starts, ends)
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        loaded, loaded_ends = rides.load(spark, folder)
        plain = rides.matched(loaded.select(*rides.START_COLUMNS).union(spark.createDataFrame(extra, starts.schema)), loaded_ends)
        assert rows_of(joined) == rows_of(plain)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_clustering_keeps_every_row_whatever_the_buckets(spark):
    columns = ["stream", "ride_id", "event_ts", "estimate_mins", "city"]
    few, many = (clustered.cluster_landing_tables(spark, odd_dir(), n) for n in (2, 9))
    starts, ends = rides.load(spark, odd_dir())
    assert rows_of(few.select(*columns)) == rows_of(many.select(*columns))
    assert few.count() == starts.count() + ends.count()
    assert {r.bucket for r in many.select("bucket").distinct().collect()} == set(range(9))


def test_produced_records_are_the_generated_rides(spark):
    folder = data_dir("sf0.001")
    produced = produce.stream_produce_rides(spark, folder)
    count = tables.ride_starts(spark, folder).count()
    assert produced.count() == 2 * count == produced.select("stream", "shard_id", "sequence_number").distinct().count()
    generated = produce.stream_generate_rides(spark, folder)
    starts = rec.parse_starts(produced.where("stream = 'start'"))
    assert rows_of(starts) == rows_of(generated.where("stream = 'start'").selectExpr("event_ts AS start_ts", "ride_id", "estimate_mins", "city"))
    ends = rec.parse_ends(produced.where("stream = 'end'"))
    assert rows_of(ends) == rows_of(generated.where("stream = 'end'").selectExpr("event_ts AS end_ts", "ride_id"))


def test_resumed_ingest_reads_exactly_the_later_records(spark):
    folder = odd_dir()
    got = [tuple(r) for r in resume.resume_from_shard_positions(spark, folder).select("stream", "shard_id", "sequence_number").collect()]
    expected = set()
    for stream, name in [("start", "start_records"), ("end", "end_records")]:
        records = spark.read.parquet(f"{folder}/{name}.parquet").select("shard_id", "sequence_number", F.unix_micros("arrival_ts").alias("at")).collect()
        positions = {}
        for r in records:
            if r.at < int(resume.STOP.timestamp()) * 1_000_000:
                positions[r.shard_id] = max(positions.get(r.shard_id, ""), r.sequence_number)
        expected |= {(stream, r.shard_id, r.sequence_number) for r in records if r.sequence_number > positions.get(r.shard_id, "")}
    assert Counter(got) == Counter(expected)


def test_only_later_malformed_records_stop_a_resumed_ingest(spark, tmp_path):
    """Made-up records; the second one is cut off."""
    at = datetime(2024, 3, 14, tzinfo=timezone.utc)
    rows = [(f"{n}", "shard-0", "k", at + timedelta(days=n), b'{"RideID": 1}' if n != 1 else b'{"RideID"') for n in range(3)]
    schema = "sequence_number string, shard_id string, partition_key string, arrival_ts timestamp, data binary"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/start_records.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/end_records.parquet")
    after = resume.resume_from_shard_positions(spark, str(tmp_path), at + timedelta(days=1, hours=1))
    assert [(r.sequence_number, r.ride_id) for r in after.collect()] == [("2", 1)]
    with pytest.raises(Exception, match="malformed"):
        resume.resume_from_shard_positions(spark, str(tmp_path), at)
