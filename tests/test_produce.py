"""Producers and generators: lossless round trips and partition independence."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from streamfeatures.plans import produce, records, rides
from streamfeatures.sources import tables
from streamfeatures.streaming import jobs
from tests.conftest import assert_same, data_dir, odd_dir, rows_of


def test_start_records_round_trip(spark):
    for path in [data_dir("sf0.01"), odd_dir()]:
        published = produce.produce_start_records(spark, path)
        back = records.parse_starts(published)
        assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in tables.ride_starts(spark, path).collect())
        assert published.filter("partition_key IS NULL OR partition_key = ''").count() == 0


def test_end_records_round_trip(spark):
    for path in [data_dir("sf0.01"), odd_dir()]:
        back = records.parse_ends(produce.produce_end_records(spark, path))
        assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in tables.ride_ends(spark, path).collect())


def test_generated_starts_follow_the_specs(spark):
    like = tables.ride_starts(spark, data_dir("sf0.001"))
    a = produce.generate_starts(spark, like, rows=5000, partitions=20)
    b = produce.generate_starts(spark, like, rows=5000, partitions=3)
    assert rows_of(a) == rows_of(b)
    assert [(f.name, f.dataType) for f in a.schema] == [(f.name, f.dataType) for f in like.schema]
    begin = datetime(2023, 1, 2, 0, 9)
    for r in a.collect():
        assert 10 <= r.estimate_mins <= 15
        assert r.city == produce.CITIES[r.ride_id % 7]
        assert r.start_ts == begin + timedelta(minutes=5 * r.ride_id)
    counts = Counter(r.estimate_mins for r in a.collect())
    assert set(counts) == set(range(10, 16)) and min(counts.values()) > 700


def test_generated_chain_equals_direct_bias(spark):
    path = data_dir("sf0.001")
    chained = jobs.generated_rides_city_bias(spark, path)
    starts = produce.generate_ride_starts(spark, path)
    ends = produce.generate_ride_ends(spark, path)
    direct = rides.latest_bias(rides.bias_windows(rides.kept_rides(starts, ends, "raw"), "raw"))
    assert_same(rows_of(chained), rows_of(direct))
    assert chained.count() == 7


def test_stream_generator_equals_table(spark):
    from streamfeatures.sources.generate import generate_stream, generate_table

    specs = produce.start_specs()
    stream = generate_stream(spark, specs, rows_per_batch=50, seed=7)
    query = stream.writeStream.format("memory").queryName("generated_stream_rows").trigger(availableNow=True).start()
    query.awaitTermination(120)
    if query.isActive:
        query.processAllAvailable()
        query.stop()
    got = spark.table("generated_stream_rows")
    n = got.count()
    assert n > 0
    want = generate_table(spark, specs, n, 4, seed=7)
    assert rows_of(got) == rows_of(want)


def test_nested_copy_is_ignored_by_the_parser(spark):
    path = data_dir("sf0.001")
    starts = tables.ride_starts(spark, path)
    with_copy = produce.to_records(starts, produce.START_WIRE, include_copy=True)
    assert with_copy.filter(F.col("data").cast("string").contains('"json":{')).count() == starts.count()
    back = records.parse_starts(with_copy)
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in starts.collect())


def test_python_decoder_matches_native(spark):
    path = data_dir("sf0.001")
    recs = tables.end_records(spark, path)
    assert rows_of(records.parse_ends(recs, decoder=lambda b: bytes(b).decode("utf-8"))) == rows_of(records.parse_ends(recs))


def test_publish_record_stream_to_folder(spark):
    import tempfile

    from streamfeatures.sources.streams import read_file_stream

    folder = tempfile.mkdtemp(prefix="publish-")
    path = data_dir("sf0.001")
    stream = read_file_stream(spark, f"{path}/ride_ends.parquet")
    q = produce.publish_record_stream(produce.to_records(stream, produce.END_WIRE), f"{folder}/out", f"{folder}/cp")
    q.awaitTermination(300)
    back = records.parse_ends(spark.read.parquet(f"{folder}/out"))
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in tables.ride_ends(spark, path).collect())
