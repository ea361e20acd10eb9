"""Record-stream jobs: parse, check and inventory the raw ride records.

A record table has ``sequence_number, shard_id, partition_key, arrival_ts,
data``; ``data`` holds one JSON payload. Start records are parsed strictly
(a bad record fails the run), end records leniently (bad fields become NULL).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamfeatures.config import reliable_checkpoint
from streamfeatures.functions.payloads import (
    END_FIELDS,
    START_FIELDS,
    as_variant,
    decimal_text_to_long,
    decode_utf8,
    field_text,
    has_misfit,
    is_json_object,
    json_field_text,
    json_type_of,
    parse_fields,
    parse_object,
    try_decode_utf8,
    typed_columns,
    typed_value,
)
from streamfeatures.sources import tables
from streamfeatures.streaming.sinks import Workspace

START_COLUMNS = ["start_ts", "ride_id", "estimate_mins", "city"]
END_COLUMNS = ["end_ts", "ride_id"]
RECORD_COLUMNS = ["sequence_number", "shard_id", "partition_key", "arrival_ts", "data"]


def payload_text(decoder: Callable[[bytes], str] | None = None) -> Column:
    """The payload as text: native UTF-8 decoding (failing on invalid bytes),
    or a caller's Python ``decoder`` run as a UDF - the slow path, for
    payload encodings Spark cannot decode itself."""
    if decoder is None:
        return decode_utf8(F.col("data"))
    return F.udf(decoder, T.StringType())(F.col("data"))


def _with_object(records: DataFrame, text: Column, fields: dict) -> DataFrame:
    """Add ``_text`` and ``_object``, staged as columns so that each payload is parsed once."""
    return records.withColumn("_text", text).withColumn("_object", parse_object(F.col("_text"), fields))


def parse_starts(
    records: DataFrame, decoder: Callable[[bytes], str] | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """Typed start rows, one per record; an empty payload gives nulls.

    The query fails on exactly the records that ``start_record_violations`` lists.
    ``carry`` names columns of ``records`` to keep beside the parsed ones.
    """
    views = _with_object(records, payload_text(decoder), START_FIELDS)
    reason = _object_problem(START_FIELDS)
    refused = F.raise_error(F.concat(F.lit("start record refused as "), reason, F.lit(": "), F.col("_text")))
    row = F.when((F.col("_text") != "") & reason.isNotNull(), refused).otherwise(
        F.struct(*typed_columns(F.col("_object"), START_FIELDS))
    )
    return views.select(*carry, row.alias("_row")).select(*carry, "_row.*")


def parse_ends(
    records: DataFrame, decoder: Callable[[bytes], str] | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """Typed end rows, one per record; mistyped fields and broken JSON give NULLs.

    A quoted RideID is a mistyped field and so gives a NULL ride_id.
    """
    views = _with_object(records, payload_text(decoder), END_FIELDS)
    return views.select(*carry, *typed_columns(F.col("_object"), END_FIELDS))


def parse_ends_quoted_ids(records: DataFrame) -> DataFrame:
    """Typed end rows with one shared schema: RideID may be a JSON integer or
    a JSON string of decimal digits (optional minus) within 64 bits."""
    ride_id = F.col("_object.RideID")
    quoted = decimal_text_to_long(typed_value(ride_id, T.StringType()))
    return _with_object(records, payload_text(), END_FIELDS).select(
        typed_value(F.col("_object.Ride_end_time_stamp"), T.TimestampType()).alias("end_ts"),
        F.coalesce(typed_value(ride_id, T.LongType()), quoted).alias("ride_id"),
    )


def labelled(start: DataFrame, end: DataFrame) -> DataFrame:
    """Both record streams in one frame, with a ``stream`` label."""
    return start.select(F.lit("start").alias("stream"), *RECORD_COLUMNS).unionByName(
        end.select(F.lit("end").alias("stream"), *RECORD_COLUMNS)
    )


def load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled(tables.start_records(spark, data_dir), tables.end_records(spark, data_dir))


# Checks that say why a record cannot be used, instead of failing the run. They
# read the same parsed object as the ingest, so both agree on every record.
def with_payload_views(records: DataFrame, fields: dict) -> DataFrame:
    """Add ``_text`` (decoded or NULL) and ``_object`` (its fields, or NULL)."""
    return _with_object(records, try_decode_utf8(F.col("data")), fields)


def _object_problem(fields: dict) -> Column:
    """Why a payload that is not empty cannot be fully used, or NULL."""
    parsed = F.col("_object")
    return F.when(parsed.isNull(), F.lit("malformed")).when(has_misfit(parsed, F.col("_text"), fields), F.lit("bad_type"))


def start_violation_reason() -> Column:
    """Why the strict start parser would reject a record, or NULL (reads the payload views)."""
    return (
        F.when(F.col("_text").isNull(), F.lit("not_utf8"))
        .when(F.length("data") == 0, F.lit(None))
        .otherwise(_object_problem(START_FIELDS))
    )


def end_quarantine_reason() -> Column:
    """Why an end record cannot be fully used by the lenient parser, or NULL (reads the payload views)."""
    return (
        F.when(F.col("_text").isNull(), F.lit("not_utf8"))
        .when(F.length("data") == 0, F.lit("empty"))
        .otherwise(_object_problem(END_FIELDS))
    )


# Query entry points.
def decode_record_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payload of both streams as text; fails on invalid UTF-8."""
    return load_records(spark, data_dir).select(
        "stream", "shard_id", "sequence_number", decode_utf8(F.col("data")).alias("payload")
    )


def _rows_with_reason(views: DataFrame, stream: str, reason: Column) -> DataFrame:
    """One output row per record with a non-null reason.

    The row is emitted by exploding a one-element array (empty when there is
    no reason) rather than by a filter: a filter on the reason would be pushed
    below the staged payload views with the whole check inlined, parsing
    every payload again for each reference.
    """
    hit = F.when(reason.isNotNull(), F.array(F.struct(reason.alias("reason"), F.col("_text").alias("payload"))))
    return views.select(F.lit(stream).alias("stream"), "shard_id", "sequence_number", F.explode(hit).alias("r")).select(
        "stream", "shard_id", "sequence_number", "r.reason", "r.payload"
    )


def split_end_records(records: DataFrame, quarantine: str, landing: str) -> None:
    """Write end records that cannot be fully used to the table ``quarantine``
    with the reason, and the typed rows of all others to ``landing``."""
    views = with_payload_views(records, END_FIELDS)
    reason = end_quarantine_reason()
    # Stored once, so that both tables come from one parse; the payload is kept only where it is wanted.
    checked = reliable_checkpoint(
        views.select("shard_id", "sequence_number", reason.alias("reason"), "_text", *typed_columns(F.col("_object"), END_FIELDS))
        .withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("_text")))
        .drop("_text")
    )
    bad = checked.where("reason is not null").select(F.lit("end").alias("stream"), "shard_id", "sequence_number", "reason", "payload")
    bad.write.format("parquet").saveAsTable(quarantine)
    checked.where("reason is null").select(*END_COLUMNS).write.format("parquet").saveAsTable(landing)


def quarantine_end_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The side table of end records that cannot be fully used; the others land as rides."""
    ws = Workspace(spark, "end_quarantine")
    split_end_records(tables.end_records(spark, data_dir), ws.table("quarantine"), ws.table("ends"))
    return spark.table(ws.table("quarantine"))


def start_record_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start records the strict parser would reject, with the reason."""
    views = with_payload_views(tables.start_records(spark, data_dir), START_FIELDS)
    return _rows_with_reason(views, "start", start_violation_reason())


COPIED_FIELDS = ["Ride_start_time_stamp", "RideID", "Ride_length_estimate_mins", "City"]


def payload_copy_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start records whose nested ``json`` copy disagrees with the top-level fields.

    Values compare as text: strings unescaped, integers in decimal, a missing
    or null value as NULL (equal only to NULL).
    """
    records = tables.start_records(spark, data_dir)
    parsed = records.select("shard_id", "sequence_number", try_decode_utf8(F.col("data")).alias("t")).withColumn(
        "v", as_variant(F.col("t"))
    )
    v, t = F.col("v"), F.col("t")
    copy_is_object = F.when(v.isNotNull(), json_type_of(v, "json").startswith("OBJECT")).otherwise(
        is_json_object(json_field_text(t, "$.json"))
    )
    copy_keys = F.when(v.isNull(), F.json_object_keys(json_field_text(t, "$.json")))

    def in_copy(f: str) -> Column:
        return F.when(v.isNotNull(), F.try_variant_get(v, f"$.json.{f}", "variant").isNotNull()).otherwise(
            F.array_contains(copy_keys, F.lit(f))
        )

    checks = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                field_text(v, t, f"$.{f}").alias("top_value"),
                field_text(v, t, f"$.json.{f}").alias("copy_value"),
                in_copy(f).alias("in_copy"),
            )
            for f in COPIED_FIELDS
        ]
    )
    # Records without a nested object get a NULL array, which explodes to no
    # rows (a filter here would be pushed below the parse and repeat it).
    exploded = parsed.select("shard_id", "sequence_number", F.explode(F.when(copy_is_object, checks)).alias("c")).select(
        "shard_id", "sequence_number", "c.*"
    )
    return exploded.filter(F.col("in_copy") & ~F.col("top_value").eqNullSafe(F.col("copy_value"))).select(
        "shard_id", "sequence_number", "field", "top_value", "copy_value"
    )


def payload_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level JSON field names per stream: records holding each, and null values.

    Of a name repeated within one object the first value counts. Payloads that
    are not JSON objects add nothing.
    """
    parsed = load_records(spark, data_dir).select("stream", parse_fields(try_decode_utf8(F.col("data"))).alias("_fields"))
    # A map finds the first value of a repeated name.
    described = F.transform(
        F.array_distinct(F.map_keys("_fields")),
        lambda name: F.struct(name.alias("field"), F.col("_fields")[name].isNull().alias("is_null")),
    )
    return parsed.select("stream", F.inline(described)).groupBy("stream", "field").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("is_null").alias("null_values")
    )


def duplicate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads sent under more than one (shard_id, sequence_number).

    Payloads are grouped by their SHA-256 digest and length, so the shuffles
    move 32-byte digests instead of payload bytes. Re-delivered copies of one
    record (equal shard and sequence number) collapse in the first, map-side
    combined aggregate.
    """
    records = load_records(spark, data_dir).filter(F.length("data") > 0)
    keyed = records.select(
        "stream", F.sha2(F.col("data"), 256).alias("digest"), F.length("data").alias("size"), "shard_id", "sequence_number"
    )
    distinct_records = keyed.distinct()
    per_payload = distinct_records.groupBy("stream", "digest", "size").agg(
        F.count(F.lit(1)).alias("copies"), F.min("sequence_number").alias("first_sequence_number")
    )
    return per_payload.filter(F.col("copies") > 1).select("stream", "first_sequence_number", "copies")


def dedup_records(records: DataFrame) -> DataFrame:
    """One row per (shard_id, sequence_number); re-delivered copies are equal."""
    return records.dropDuplicates(["shard_id", "sequence_number"]).select(*RECORD_COLUMNS)


def dedup_start_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_records(tables.start_records(spark, data_dir))


def dedup_end_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_records(tables.end_records(spark, data_dir))


# SQL statements (DuckDB dialect) over views named start_records and
# end_records: the record streams parsed as the ingest jobs parse them
# (strict starts, whose payloads are promised well typed; lenient ends, where
# only a JSON integer RideID counts, or also a quoted decimal string).
PARSED_STARTS_SQL = """
SELECT timezone('UTC', CAST(json_extract_string(t, '$.Ride_start_time_stamp') AS TIMESTAMP)) AS start_ts,
       CAST(json_extract(t, '$.RideID') AS BIGINT) AS ride_id,
       CAST(json_extract(t, '$.Ride_length_estimate_mins') AS INTEGER) AS estimate_mins,
       json_extract_string(t, '$.City') AS city
FROM (SELECT decode(data) AS t FROM start_records)
"""
_PARSED_ENDS_SQL = """
SELECT timezone('UTC', TRY_CAST(json_extract_string(t, '$.Ride_end_time_stamp') AS TIMESTAMP)) AS end_ts,
       CASE WHEN json_type(t, '$.RideID') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(t, '$.RideID') AS BIGINT)
            $QUOTED END AS ride_id
FROM (SELECT CASE WHEN json_valid(decode(data)) AND json_type(decode(data)) = 'OBJECT' THEN decode(data) END AS t
      FROM end_records)
"""
PARSED_ENDS_SQL = _PARSED_ENDS_SQL.replace("$QUOTED", "")
PARSED_ENDS_QUOTED_IDS_SQL = _PARSED_ENDS_SQL.replace(
    "$QUOTED",
    "WHEN json_type(t, '$.RideID') = 'VARCHAR' AND regexp_full_match(json_extract_string(t, '$.RideID'), '-?[0-9]+') "
    "THEN TRY_CAST(json_extract_string(t, '$.RideID') AS BIGINT)",
)


def _naive_times(sql: str, columns: str) -> str:
    return f"SELECT {columns} FROM ({sql})"


INGEST_START_RECORDS_SQL = _naive_times(
    PARSED_STARTS_SQL, "timezone('UTC', start_ts) AS start_ts, ride_id, estimate_mins, city"
)
INGEST_END_RECORDS_SQL = _naive_times(PARSED_ENDS_SQL, "timezone('UTC', end_ts) AS end_ts, ride_id")
INGEST_END_RECORDS_QUOTED_IDS_SQL = _naive_times(PARSED_ENDS_QUOTED_IDS_SQL, "timezone('UTC', end_ts) AS end_ts, ride_id")
DECODE_RECORD_PAYLOADS_SQL = """
SELECT 'start' AS stream, shard_id, sequence_number, decode(data) AS payload FROM start_records
UNION ALL
SELECT 'end', shard_id, sequence_number, decode(data) FROM end_records
"""
DEDUP_START_RECORDS_SQL = """
SELECT DISTINCT sequence_number, shard_id, partition_key, timezone('UTC', arrival_ts) AS arrival_ts, data FROM start_records
"""
DEDUP_END_RECORDS_SQL = """
SELECT DISTINCT sequence_number, shard_id, partition_key, timezone('UTC', arrival_ts) AS arrival_ts, data FROM end_records
"""
