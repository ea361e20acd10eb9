"""Streaming sinks: append to named tables with checkpoints, replay a source,
and attach table metadata.

Every table a job run writes lives in a schema created under a fresh folder
below ``spark.checkpoint.dir`` (shared storage on a cluster), next to the
run's checkpoints.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamfeatures.config import ROCKSDB_PROVIDER, STATE_STORE, new_run_dir

DEFAULT_FORMAT = "parquet"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
WRITE_SPLITS = 16
TIER_PROPERTY = "quality"


class Workspace:
    """A schema and checkpoint folder for one job run."""

    def __init__(self, spark: SparkSession, job: str, root: str | None = None, schema: str | None = None):
        self.spark = spark
        self.root = root or new_run_dir(spark, job)
        self.schema = schema or f"{job}_{uuid.uuid4().hex[:10]}"
        create_namespace(spark, self.schema, f"{self.root}/tables")

    def table(self, name: str) -> str:
        return f"{self.schema}.{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


def cluster_for_partitioned_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows by the partition columns before a partitioned write.

    Without it every task writes one file into every partition directory it
    meets (tasks x directories small files). The ``rebalance`` hint shuffles
    by the partition columns; in batch, adaptive execution then splits a
    partition that holds much of the data (a hot city) into advisory-sized
    pieces and merges small ones, without a sampling pass over the input. A
    stream has no adaptive execution, so there each partition is spread over up
    to WRITE_SPLITS tasks by a hash of the row.
    """
    if df.isStreaming:
        return df.repartition(*partition_by, F.pmod(F.xxhash64(*df.columns), F.lit(WRITE_SPLITS)))
    return df.hint("rebalance", *partition_by)


def create_namespace(spark: SparkSession, schema: str, location: str | None = None) -> None:
    """Create the target schema if it is missing."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}{where}")


def default_state_partitions(spark: SparkSession) -> int:
    """State partitions for a new streaming query: what the session sets as
    ``spark.sql.shuffle.partitions``, or the cluster's parallelism where that is
    left at Spark's own default."""
    configured = int(spark.conf.get(SHUFFLE_PARTITIONS))
    if configured != 200 or spark.sparkContext.getConf().contains(SHUFFLE_PARTITIONS):
        return configured
    return max(1, min(configured, spark.sparkContext.defaultParallelism))


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None):
    """Start queries with ``partitions`` shuffle and state partitions, and with
    their state in RocksDB rather than on the JVM heap.

    A query copies the session's settings when it starts and its checkpoint
    keeps both from the first start on, so the session's own settings are
    changed only around ``start()`` and then restored.
    """
    wanted = {SHUFFLE_PARTITIONS: str(partitions or default_state_partitions(spark)), STATE_STORE: ROCKSDB_PROVIDER}
    before = {key: spark.conf.get(key) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def append_table(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    partition_by: Sequence[str] = (),
    fmt: str = DEFAULT_FORMAT,
    query_name: str | None = None,
    available_now: bool = True,
    trigger_interval: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Append a stream to a named table; a restart resumes from the checkpoint.

    The file sink commits each micro-batch exactly once, so stopping and
    restarting on the same checkpoint neither loses nor repeats rows.
    ``partitions`` sets the state partitions of a new query (see
    :func:`state_partitions`).
    """
    writer = stream.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_interval:
        writer = writer.trigger(processingTime=trigger_interval)
    with state_partitions(stream.sparkSession, partitions):
        return writer.toTable(table)


def drain(query: StreamingQuery, timeout_secs: int | None = None) -> StreamingQuery:
    """Wait for an available-now query to finish, however long it takes; with
    ``timeout_secs``, stop it and fail after that time."""
    if timeout_secs is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_secs):
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in {timeout_secs}s")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")
    return query


def derive_table(
    spark: SparkSession,
    source: str,
    transform,
    target: str,
    checkpoint: str,
    partition_by: Sequence[str] = (),
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``target`` up to date from the rows appended to ``source``:
    read the source table as a stream, apply ``transform`` and append."""
    return append_table(
        transform(spark.readStream.table(source)), target, checkpoint, partition_by, available_now=available_now
    )


def set_table_metadata(spark: SparkSession, table: str, tier: str, description: str) -> None:
    """Attach a quality tier and a one-line description to a table."""
    text = description.replace("'", "\\'")
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{TIER_PROPERTY}' = '{tier}', 'comment' = '{text}')")


LATE_ROWS_PROPERTY = "rows_dropped_as_late"


def record_late_rows(spark: SparkSession, table: str, rows: int) -> None:
    """Record how many rows the query feeding ``table`` has dropped as late so far."""
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{LATE_ROWS_PROPERTY}' = '{rows}')")


def table_is_empty(spark: SparkSession, table: str) -> bool:
    return not spark.catalog.tableExists(table) or spark.table(table).isEmpty()


def checkpoint_used(spark: SparkSession, checkpoint: str) -> bool:
    """TRUE when a streaming query has already logged offsets in this checkpoint."""
    try:
        return not spark.read.text(f"{checkpoint}/offsets").isEmpty()
    except AnalysisException:
        return False


def replay_into(
    spark: SparkSession, stream: DataFrame, table: str, checkpoint: str, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    """Reprocess a source from its oldest record into a new table.

    Refuses a target table that already holds rows and a checkpoint that was
    already used: a new checkpoint over an old table repeats rows, and an old
    checkpoint skips them.
    """
    if not table_is_empty(spark, table):
        raise ValueError(f"replay target {table} already holds rows")
    if checkpoint_used(spark, checkpoint):
        raise ValueError(f"checkpoint {checkpoint} was already used")
    return append_table(stream, table, checkpoint, partition_by)
