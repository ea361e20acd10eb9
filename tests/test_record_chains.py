"""Record-to-feature chains against DuckDB's own JSON parsing, and hand-made payloads."""

from __future__ import annotations



import pytest
from pyspark.sql import functions as F

from streamfeatures.plans import records, rides
from streamfeatures.sources import tables
from streamfeatures.streaming import jobs
from tests.conftest import assert_same, data_dir, duck, odd_dir, rows_of, sql_rows

# DuckDB views that parse the record streams the way the ingest jobs do:
# strict starts (the data promises well-typed start payloads), lenient ends
# where only a JSON integer RideID counts, or also a quoted decimal string.
STARTS_FROM_RECORDS = """
CREATE VIEW ride_starts AS
SELECT timezone('UTC', CAST(json_extract_string(t, '$.Ride_start_time_stamp') AS TIMESTAMP)) AS start_ts,
       CAST(json_extract(t, '$.RideID') AS BIGINT) AS ride_id,
       CAST(json_extract(t, '$.Ride_length_estimate_mins') AS INTEGER) AS estimate_mins,
       json_extract_string(t, '$.City') AS city
FROM (SELECT decode(data) AS t FROM start_records)
"""
ENDS_FROM_RECORDS = """
CREATE VIEW ride_ends AS
SELECT timezone('UTC', TRY_CAST(json_extract_string(t, '$.Ride_end_time_stamp') AS TIMESTAMP)) AS end_ts,
       CASE WHEN json_type(t, '$.RideID') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(t, '$.RideID') AS BIGINT)
            {quoted} END AS ride_id
FROM (SELECT CASE WHEN json_valid(decode(data)) AND json_type(decode(data)) = 'OBJECT' THEN decode(data) END AS t
      FROM end_records)
"""
QUOTED = "WHEN json_type(t, '$.RideID') = 'VARCHAR' AND regexp_full_match(json_extract_string(t, '$.RideID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(t, '$.RideID') AS BIGINT)"


def record_duck(folder, quoted):
    con = duck(folder)
    con.execute("DROP VIEW ride_starts")
    con.execute("DROP VIEW ride_ends")
    con.execute(STARTS_FROM_RECORDS)
    con.execute(ENDS_FROM_RECORDS.format(quoted=QUOTED if quoted else ""))
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_records_to_city_bias(spark, folder):
    path = odd_dir() if folder == "odd" else data_dir(folder)
    want = sql_rows(record_duck(path, quoted=False), rides.CITY_BIAS_WINDOWS_SQL)
    assert_same(rows_of(jobs.records_to_city_bias(spark, path)), want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_records_to_city_bias_minutes(spark, folder):
    path = odd_dir() if folder == "odd" else data_dir(folder)
    want = sql_rows(record_duck(path, quoted=True), rides.CITY_BIAS_WINDOWS_MINUTES_SQL)
    assert_same(rows_of(jobs.records_to_city_bias_minutes(spark, path)), want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quoted_ids_kept(spark, folder):
    path = odd_dir() if folder == "odd" else data_dir(folder)
    want = sql_rows(record_duck(path, quoted=True), "SELECT timezone('UTC', end_ts), ride_id FROM ride_ends")
    got = rows_of(jobs.ingest_end_records_quoted_ids(spark, path))
    assert_same(got, want)
    plain = rows_of(records.parse_ends(tables.end_records(spark, path)))
    assert sum(1 for r in got if r[1] is not None) > sum(1 for r in plain if r[1] is not None)


# Payloads made up for the test: one per class of each check.
PAYLOADS = [
    (b'{"Ride_end_time_stamp":"2020-01-01 00:00:05","RideID":7,"x":{"a":"b"}}', None, None),
    (b'{"RideID":7}', None, None),
    (b'{"Ride_end_time_stamp":"2020-01-01 00:00:05","RideID":"7"}', "bad_type", 7),
    (b'{"Ride_end_time_stamp":"2020-01-01 00:00:05","RideID":" 7"}', "bad_type", None),
    (b'{"Ride_end_time_stamp":"soon","RideID":7}', "bad_type", 7),
    (b'{"Ride_end_time_stamp":null,"RideID":null}', None, None),
    (b"{oops", "malformed", None),
    (b'{"Ride_end_time_stamp":"2020-01-01 00:0', "malformed", None),
    # A repeated name: the parser keeps the last value, so the record is usable.
    (b'{"RideID":"7","RideID":7}', None, 7),
    (b"", "empty", None),
    (b"a\xff", "not_utf8", None),
]


def test_end_payload_classes(spark):
    rows = [(f"{i:04d}", "shard-0", "k", None, bytearray(p)) for i, (p, _, _) in enumerate(PAYLOADS)]
    df = spark.createDataFrame(rows, "sequence_number string, shard_id string, partition_key string, arrival_ts timestamp, data binary")
    views = records.with_payload_views(df, records.END_FIELDS)
    reasons = {r.sequence_number: r.reason for r in views.select("sequence_number", records.end_quarantine_reason().alias("reason")).collect()}
    assert [reasons[f"{i:04d}"] for i in range(len(PAYLOADS))] == [r for _, r, _ in PAYLOADS]
    valid = df.filter("sequence_number <> '0010'").orderBy("sequence_number").coalesce(1)
    ids = [r.ride_id for r in records.parse_ends_quoted_ids(valid).collect()]
    assert ids == [7, 7, 7, None, 7, None, None, None, 7, None]
    repeated = df.filter("sequence_number = '0008'")
    assert [r.ride_id for r in records.parse_ends(repeated).collect()] == [7]
    with pytest.raises(Exception):
        records.parse_ends(df).collect()


def test_start_violation_classes(spark):
    # Made-up start payloads: valid, mistyped and broken.
    payloads = [
        (b'{"Ride_start_time_stamp":"2020-01-01 00:00:05","RideID":1,"Ride_length_estimate_mins":3,"City":"X"}', None),
        (b"", None),
        (b'{"RideID":"1"}', "bad_type"),
        (b'{"Ride_length_estimate_mins":3000000000}', "bad_type"),
        (b'{"City":5}', "bad_type"),
        (b'{"City":"A","City":"B","RideID":"x"}', "bad_type"),
        (b'{"City":"A","City":"B","RideID":5}', None),
        (b'{"Ride_start_time_stamp":1700000000}', "bad_type"),
        (b'{"Ride_start_time_stamp":"2020-01-01 25:00:00"}', "bad_type"),
        (b'{"RideID":7.0}', "bad_type"),
        (b'{"RideID":{"a":1,"a":2}}', "bad_type"),
        (b'{"RideID":null,"City":null}', None),
        (b"[1,2]", "malformed"),
        (b"null", "malformed"),
        (b"   ", "malformed"),
        (b"{'RideID':7}", "malformed"),
        (b'{"RideID":7} xyz', "malformed"),
        (b'{"RideID":7}] xyz', "malformed"),
        (b'{"RideID":7},{"RideID":8}', "malformed"),
        (b"\xc3\x28", "not_utf8"),
    ]
    df = spark.createDataFrame([(bytearray(p),) for p, _ in payloads], "data binary")
    views = records.with_payload_views(df.withColumn("i", F.monotonically_increasing_id()), records.START_FIELDS)
    got = [r.reason for r in views.orderBy("i").select(records.start_violation_reason().alias("reason")).collect()]
    assert got == [r for _, r in payloads]
    # The strict ingest fails on exactly the records that are listed.
    for payload, reason in payloads:
        one = records.parse_starts(spark.createDataFrame([(bytearray(payload),)], "data binary"))
        if reason is None:
            assert len(one.collect()) == 1
        else:
            with pytest.raises(Exception):
                one.collect()


def test_lenient_ends_give_nulls(spark):
    # Made-up end payloads that are broken or mistyped.
    payloads = [b'{"Ride_end_time_stamp":1700000000,"RideID":7} xyz', b"{'RideID':7}", b" ", b'{"RideID":"7\\n"}', b'{"Ride_end_time_stamp":5}']
    df = spark.createDataFrame([(bytearray(p),) for p in payloads], "data binary")
    for parse in [records.parse_ends, records.parse_ends_quoted_ids]:
        assert [tuple(r) for r in parse(df).collect()] == [(None, None)] * len(payloads)
