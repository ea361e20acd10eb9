"""Record payload codecs: UTF-8 decoding, JSON parsing and JSON encoding.

A record's ``data`` is the UTF-8 text of one JSON object. Field names on the
wire differ from the typed column names; the mappings below pair them.
Everything here is a native Spark expression (no Python per row).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Wire field -> typed column, and the column types, for each record stream.
START_FIELDS = {
    "Ride_start_time_stamp": ("start_ts", T.TimestampType()),
    "RideID": ("ride_id", T.LongType()),
    "Ride_length_estimate_mins": ("estimate_mins", T.IntegerType()),
    "City": ("city", T.StringType()),
}
END_FIELDS = {
    "Ride_end_time_stamp": ("end_ts", T.TimestampType()),
    "RideID": ("ride_id", T.LongType()),
}

# Timestamps travel as zone-less UTC wall-clock text with microseconds.
WIRE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?\z"
# Quoted ride ids accepted by the shared-schema end parser: optional minus, digits.
DECIMAL_ID_PATTERN = r"^-?[0-9]+\z"

# Standard JSON only; by default Spark also reads single quotes and NaN.
STANDARD_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END_MARK = "_end"


def decode_utf8(data: Column) -> Column:
    """Bytes to text; the query fails on bytes that are not valid UTF-8."""
    return F.validate_utf8(data.cast("string"))


def try_decode_utf8(data: Column) -> Column:
    """Bytes to text, NULL when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(data.cast("string"))


def _exactly_one(text: Column, kind: T.DataType) -> Column:
    """The text read as one JSON object, NULL if it is anything else.

    Spark's JSON reader ignores what follows the first value. So the text is
    read as the first element of an array whose second holds a hash of the
    text: only a text that is exactly one value leaves that hash in its place.
    """
    mark = F.xxhash64(text).cast("string")
    array = F.concat(F.lit("["), text, F.lit(f',{{"{END_MARK}":"'), mark, F.lit('"}]'))
    parsed = F.from_json(array, T.ArrayType(kind), STANDARD_JSON)
    # The lambda names the parsed array, so that it is parsed once.
    whole = lambda p: F.when((F.size(p) == 2) & (F.get(p, F.lit(1))[END_MARK] == mark), F.get(p, F.lit(0)))
    return F.get(F.transform(F.array(parsed), whole), F.lit(0))


def parse_object(text: Column, fields: Iterable[str]) -> Column:
    """The named top-level fields of a payload, each as a variant in a struct.

    NULL unless the text is exactly one JSON object. A missing field is NULL and
    a JSON null a variant null; of a repeated name the last value counts.
    """
    members = [T.StructField(name, T.VariantType()) for name in fields]
    return _exactly_one(text, T.StructType([*members, T.StructField(END_MARK, T.StringType())]))


def parse_fields(text: Column) -> Column:
    """All top-level fields of a payload as a map to text; NULL unless it is exactly one JSON object."""
    return _exactly_one(text, T.MapType(T.StringType(), T.StringType()))


def typed_value(value: Column, dtype: T.DataType) -> Column:
    """A variant as ``dtype``, NULL unless its JSON type fits.

    Numbers must be JSON integers within range, text a JSON string, and
    timestamps text read as UTC whatever the session time zone.
    """
    json_type = F.schema_of_variant(value)
    if isinstance(dtype, T.IntegralType):
        return F.when(json_type == "BIGINT", F.try_variant_get(value, "$", dtype.simpleString()))
    text = F.when(json_type == "STRING", F.try_variant_get(value, "$", "string"))
    if isinstance(dtype, T.TimestampType):
        return F.when(text.rlike(TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp"))
    return text


def typed_columns(parsed: Column, fields: Mapping[str, tuple[str, T.DataType]]) -> list[Column]:
    """The fields of :func:`parse_object` as typed, renamed columns."""
    return [typed_value(parsed[wire], dtype).alias(name) for wire, (name, dtype) in fields.items()]


def has_misfit(parsed: Column, text: Column, fields: Mapping[str, tuple[str, T.DataType]]) -> Column:
    """TRUE when a field holds a value, other than null, that does not fit its column type."""

    def misfit(wire: str, dtype: T.DataType) -> Column:
        value = parsed[wire]
        # An object that repeats a name has no variant: it reads as missing, but the text has it.
        present = F.when(value.isNull(), json_field_text(text, f"$.{wire}").isNotNull()).otherwise(~F.is_variant_null(value))
        return present & typed_value(value, dtype).isNull()

    return reduce(lambda a, b: a | b, [misfit(wire, dtype) for wire, (_, dtype) in fields.items()])


def decimal_text_to_long(text: Column) -> Column:
    """A decimal integer written as text (optional minus, digits) within 64 bits, else NULL."""
    return F.when(text.rlike(DECIMAL_ID_PATTERN), text.try_cast("bigint"))


def json_field_text(text: Column, path: str) -> Column:
    """The text of a JSON field: strings unescaped, other values as written, NULL if missing or null."""
    return F.get_json_object(text, path)


def is_json_object(text: Column) -> Column:
    """TRUE when the text parses as one JSON object."""
    return F.json_object_keys(text).isNotNull()


def encode_json(columns: Mapping[str, Column]) -> Column:
    """One JSON object per row with the given wire field names.

    Nulls are written as ``null`` (not left out) and timestamps as zone-less
    UTC text with all six fractional digits, so parsing the text back with the
    same field types returns the row exactly.
    """
    struct = F.struct(*[c.alias(name) for name, c in columns.items()])
    return F.to_json(
        struct,
        {"ignoreNullFields": "false", "timestampFormat": WIRE_TIMESTAMP_FORMAT, "timeZone": "UTC"},
    )


def text_copy(encoded: Column) -> Column:
    """The fields of an encoded payload as a ``map<string,string>``: each value as
    the payload writes it, nulls as null."""
    return F.from_json(encoded, T.MapType(T.StringType(), T.StringType()))


# One-parse access to a payload's top-level fields. ``v`` is the payload
# parsed once into a variant (NULL when the text is not JSON, or is an object
# that repeats a name); ``t`` is the text, read again only for those rare
# objects with repeated names.
def as_variant(text: Column) -> Column:
    return F.try_parse_json(text)


def field_of(v: Column, name: str) -> Column:
    """The field as a variant: SQL NULL when missing, a variant null for JSON null."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def field_text(v: Column, text: Column, path: str) -> Column:
    """The field as text: strings unescaped, numbers in decimal, NULL when missing or null."""
    return F.when(v.isNotNull(), F.try_variant_get(v, path, "string")).otherwise(json_field_text(text, path))


def json_type_of(v: Column, name: str) -> Column:
    """The field's JSON type as Spark names it (STRING, BIGINT, DECIMAL(p,s), OBJECT<...>, ...)."""
    return F.schema_of_variant(field_of(v, name))
