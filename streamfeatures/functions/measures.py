"""Time measures on timestamp columns, independent of the session time zone.

Every expression works on the microsecond instant a ``TimestampType`` holds, so
results do not change with ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

# Units an estimate error can be reported in, as seconds per unit. "raw" keeps
# the published bias's arithmetic, which subtracts a duration in seconds from an
# estimate in minutes without converting; "minutes" converts both to minutes.
ERROR_UNITS = {"raw": 1, "minutes": 60}


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 UTC, rounded down (bigint)."""
    return F.unix_seconds(col_of(ts))


def floor_div(value: Column, step: int) -> Column:
    """Exact integer floor division of a bigint column by a positive step."""
    return ((value - F.pmod(value, F.lit(step))) / F.lit(step)).cast("bigint")


def bucket_index(ts: str | Column, step_micros: int) -> Column:
    """Index of the epoch-aligned bucket of ``step_micros`` that holds ``ts``."""
    return floor_div(F.unix_micros(col_of(ts)), step_micros)


def bucket_start(index: Column, step_micros: int) -> Column:
    """Timestamp at which bucket ``index`` of width ``step_micros`` starts."""
    return F.timestamp_micros(index * F.lit(step_micros))


def truncate_to(ts: str | Column, step_micros: int) -> Column:
    """Round a timestamp down to an epoch-aligned step (minute, hour, ...)."""
    return bucket_start(bucket_index(ts, step_micros), step_micros)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of the instant in UTC."""
    return F.date_from_unix_date(floor_div(epoch_seconds(ts), 86_400).cast("int"))


def utc_hour_of_day(ts: str | Column) -> Column:
    """Hour of day, 0-23, in UTC."""
    return F.pmod(floor_div(epoch_seconds(ts), 3_600), F.lit(24)).cast("int")


def utc_day_of_week(ts: str | Column) -> Column:
    """Day of week in UTC, 1 = Sunday ... 7 = Saturday (Spark's convention)."""
    return F.dayofweek(utc_date(ts))


def duration_secs(start_epoch: str | Column, end_epoch: str | Column) -> Column:
    """Length in whole seconds between two epoch-second columns."""
    return col_of(end_epoch) - col_of(start_epoch)


def scaled_error(estimate: str | Column, duration: str | Column, unit: str) -> Column:
    """Estimate minus actual length, as an exact integer in 1/scale units.

    With ``unit='raw'`` this is ``estimate - duration`` (the published bias's
    mix of minutes and seconds); with ``unit='minutes'`` it is
    ``estimate * 60 - duration``, the error in seconds, which divided by 60 is
    the error in minutes. Keeping it integral lets sums stay exact.
    """
    scale = ERROR_UNITS[unit]
    return col_of(estimate).cast("bigint") * F.lit(scale) - col_of(duration)


def prediction_error(estimate: str | Column, duration: str | Column, unit: str) -> Column:
    """Estimate error in the requested unit; positive means overestimated."""
    scaled = scaled_error(estimate, duration, unit)
    if unit == "raw":
        return scaled
    return scaled / F.lit(float(ERROR_UNITS[unit]))
