"""Synthetic rows from column specs, as a table or as a rate-limited stream.

Row ``i`` depends only on ``i`` and the seed - never on the partitioning -
so any partition count gives the same rows. Random-looking values come from
a seeded 64-bit hash of the row index, not from ``rand()``, whose output
depends on how rows fall into partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamfeatures.operators.temporal import to_micros


@dataclass(frozen=True)
class RowIndex:
    """The row number itself, in the column's type."""

    name: str
    dtype: T.DataType = T.LongType()

    def column(self, i: Column, seed: int) -> Column:
        return i.cast(self.dtype).alias(self.name)


@dataclass(frozen=True)
class TimeSteps:
    """``begin + (i mod S) * step`` with ``S = floor((end - begin) / step) + 1``:
    sequential steps that wrap after the last one at or before ``end``."""

    name: str
    begin: datetime
    end: datetime
    step: timedelta

    def column(self, i: Column, seed: int) -> Column:
        step = to_micros(self.step)
        steps = to_micros(self.end - self.begin) // step + 1
        begin = int(self.begin.timestamp() * 1_000_000)
        return F.timestamp_micros(F.lit(begin) + F.pmod(i, F.lit(steps)) * F.lit(step)).alias(self.name)


@dataclass(frozen=True)
class UniformInt:
    """An integer from ``low`` to ``high`` inclusive, a seeded hash of ``i``."""

    name: str
    low: int
    high: int
    dtype: T.DataType = T.IntegerType()

    def column(self, i: Column, seed: int) -> Column:
        width = self.high - self.low + 1
        return (F.lit(self.low) + F.pmod(F.xxhash64(F.lit(seed), F.lit(self.name), i), F.lit(width))).cast(
            self.dtype
        ).alias(self.name)


@dataclass(frozen=True)
class CycleValues:
    """Element ``i mod n`` of a list of values, counting from 0."""

    name: str
    values: Sequence[str]

    def column(self, i: Column, seed: int) -> Column:
        n = len(self.values)
        return F.element_at(F.array(*[F.lit(v) for v in self.values]), (F.pmod(i, F.lit(n)) + 1).cast("int")).alias(
            self.name
        )


def generate_table(spark: SparkSession, specs: Sequence, rows: int, partitions: int, seed: int = 0) -> DataFrame:
    """``rows`` rows in ``partitions`` partitions, one column per spec."""
    ids = spark.range(0, rows, 1, partitions)
    return ids.select(*[s.column(F.col("id"), seed) for s in specs])


def generate_stream(
    spark: SparkSession,
    specs: Sequence,
    rows_per_batch: int = 1,
    seed: int = 0,
    start_time_ms: int = 0,
    rows_per_second: int | None = None,
) -> DataFrame:
    """The same specs as an unbounded stream.

    By default the repeatable ``rate-micro-batch`` source emits
    ``rows_per_batch`` rows per micro-batch; with ``rows_per_second`` the
    wall-clock ``rate`` source paces rows in real time instead, as a live
    demo feed does. Either way the source's ``value`` column is the row
    index, so streamed rows equal generated table rows.
    """
    if rows_per_second:
        source = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()
    else:
        source = (
            spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", str(rows_per_batch))
            .option("startTimestamp", str(start_time_ms))
            .load()
        )
    return source.select(*[s.column(F.col("value"), seed) for s in specs])
