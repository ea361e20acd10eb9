"""The ride jobs as Structured Streaming queries.

Each job runs in its own :class:`Workspace` (tables and checkpoints under
``spark.checkpoint.dir``), drains its queries with available-now triggers and
returns the resulting table as a DataFrame. Queries are kept separate, with a
stored table between the join and the window aggregate, so each stateful
operator has its own checkpoint and the window watermark follows the stored
pairs (a fused query closes windows later).
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfeatures.functions.measures import ERROR_UNITS, scaled_error
from streamfeatures.operators.temporal import streaming_window_sums
from streamfeatures.plans import records as rec
from streamfeatures.plans import rides
from streamfeatures.sources import tables
from streamfeatures.sources.streams import read_file_stream, read_record_stream, read_table_stream
from streamfeatures.streaming.batches import current_state_table
from streamfeatures.streaming.progress import ProgressJournal
from streamfeatures.streaming.sinks import (
    Workspace,
    append_table,
    cluster_for_partitioned_write,
    drain,
    record_late_rows,
    replay_into,
    set_table_metadata,
)

SCAN_DELAY = timedelta(seconds=10)


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _delay(d: timedelta) -> str:
    return f"{int(d.total_seconds() * 1_000_000)} microseconds"


# Ingest: record streams to landing tables.
def ingest(
    spark: SparkSession,
    records: DataFrame,
    parse,
    ws: Workspace,
    table: str,
) -> str:
    """Parse a record stream and append it to ``table`` in the workspace."""
    target = ws.table(table)
    drain(append_table(parse(records), target, ws.checkpoint(table)))
    return target


def ingest_start_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parsed start records appended to a landing table."""
    ws = Workspace(spark, "ingest_starts")
    stream = read_record_stream(spark, _path(data_dir, tables.START_RECORDS))
    return spark.table(ingest(spark, stream, rec.parse_starts, ws, "starts"))


def ingest_end_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leniently parsed end records appended to a landing table."""
    ws = Workspace(spark, "ingest_ends")
    stream = read_record_stream(spark, _path(data_dir, tables.END_RECORDS))
    return spark.table(ingest(spark, stream, rec.parse_ends, ws, "ends"))


def ingest_end_records_quoted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """End records parsed with the shared schema (quoted decimal ids kept)."""
    ws = Workspace(spark, "ingest_ends_quoted")
    stream = read_record_stream(spark, _path(data_dir, tables.END_RECORDS))
    return spark.table(ingest(spark, stream, rec.parse_ends_quoted_ids, ws, "ends"))


def replay_start_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess start records from the oldest into a new, empty landing table."""
    ws = Workspace(spark, "replay_starts")
    stream = rec.parse_starts(read_record_stream(spark, _path(data_dir, tables.START_RECORDS)))
    target = ws.table("starts_replay")
    drain(replay_into(spark, stream, target, ws.checkpoint("starts_replay")))
    return spark.table(target)


# Stream-stream join.
def stream_pairs(
    spark: SparkSession,
    data_dir: str,
    delay: timedelta | None = None,
    max_files_per_trigger: int | None = None,
    starts_path: str | None = None,
    ends_path: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Both landing tables as streams (by default the tables in ``data_dir``)."""
    starts = read_file_stream(
        spark, starts_path or _path(data_dir, tables.RIDE_STARTS), max_files_per_trigger=max_files_per_trigger
    )
    ends = read_file_stream(
        spark, ends_path or _path(data_dir, tables.RIDE_ENDS), max_files_per_trigger=max_files_per_trigger
    )
    if delay is not None:
        starts = starts.withWatermark("start_ts", _delay(delay))
        ends = ends.withWatermark("end_ts", _delay(delay))
    return starts, ends


def run_matched_rides(
    spark: SparkSession,
    data_dir: str,
    ws: Workspace,
    bounded: bool = False,
    max_files_per_trigger: int | None = None,
    starts_path: str | None = None,
    ends_path: str | None = None,
) -> tuple[str, int]:
    """Stream-stream interval join into the bronze ``rides`` table (partitioned by city).

    Unbounded (the default): no watermark, so join state grows with the
    input. Bounded: a lower bound ``end_ts >= start_ts`` plus 10-second
    watermarks on both sides let Spark evict join state.
    """
    delay = SCAN_DELAY if bounded else None
    lower = timedelta(0) if bounded else None
    starts, ends = stream_pairs(spark, data_dir, delay, max_files_per_trigger, starts_path, ends_path)
    pairs = rides.enforce(rides.pair_rides(starts, ends, lower), [rides.null_columns_rule()])
    pairs = cluster_for_partitioned_write(pairs, ["city"])
    table = ws.table("rides")
    with ProgressJournal(spark, f"{ws.root}/progress") as journal:
        query = journal.drain(append_table(pairs, table, ws.checkpoint("rides"), partition_by=["city"]))
    late = journal.late_rows(query)
    set_table_metadata(spark, table, "bronze", "complete pairs of a ride's start and its end, stored by city")
    record_late_rows(spark, table, late)
    return table, late


def stream_matched_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched rides computed by a stream-stream join and appended to a table."""
    ws = Workspace(spark, "stream_rides")
    table, _ = run_matched_rides(spark, data_dir, ws)
    return spark.table(table).select(*rides.RIDE_COLUMNS)


def stream_matched_rides_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream-stream join with both time bounds and watermarks (bounded state)."""
    ws = Workspace(spark, "stream_rides_bounded")
    table, _ = run_matched_rides(spark, data_dir, ws, bounded=True)
    return spark.table(table).select(*rides.RIDE_COLUMNS)


# Windows over the stored pairs.
def window_stream(stored_rides: DataFrame, unit: str, delay: timedelta) -> DataFrame:
    """Stages and the sliding-window mean over a stream of stored pairs.

    Each window is emitted once, in append mode, when the watermark passes
    its end; pairs reaching an already closed window are dropped from it.
    """
    kept = rides.errors_stage(rides.durations_stage(rides.epochs_stage(stored_rides)), unit)
    scale = float(ERROR_UNITS[unit])
    windows = streaming_window_sums(
        kept,
        "end_ts",
        ["city"],
        rides.WINDOW_SIZE,
        rides.WINDOW_SLIDE,
        delay,
        {"error_sum": scaled_error("estimate_mins", "duration_secs", unit)},
        count_name="rides",
    )
    return windows.select(
        "city", "window_end", (F.col("error_sum") / (F.col("rides") * F.lit(scale))).alias("bias"), "rides"
    )


def run_city_bias_stream(
    spark: SparkSession, data_dir: str, ws: Workspace, unit: str = "raw", delay: timedelta = timedelta(0)
) -> tuple[str, int]:
    """The join query, then the window query reading the stored pairs."""
    rides_table, _ = run_matched_rides(spark, data_dir, ws)
    stored = read_table_stream(spark, rides_table)
    table = ws.table("city_bias_windows")
    with ProgressJournal(spark, f"{ws.root}/progress") as journal:
        query = journal.drain(append_table(window_stream(stored, unit, delay), table, ws.checkpoint("city_bias_windows")))
    late = journal.late_rows(query)
    set_table_metadata(spark, table, "silver", "mean estimate error of each city's closed 30-minute windows")
    record_late_rows(spark, table, late)
    return table, late


def stream_city_bias_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed windows emitted by the streaming bias job (raw unit, zero delay)."""
    ws = Workspace(spark, "stream_bias")
    table, _ = run_city_bias_stream(spark, data_dir, ws)
    return spark.table(table).select("city", "window_end", "bias")


def city_bias_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """A table holding each city's newest closed-window bias, fed by the window stream."""
    ws = Workspace(spark, "bias_state")
    windows_table, _ = run_city_bias_stream(spark, data_dir, ws)
    latest = read_table_stream(spark, windows_table).groupBy("city").agg(
        F.max_by("bias", "window_end").alias("latest_bias")
    )
    return current_state_table(latest, f"{ws.root}/state/city_bias_latest", ws.checkpoint("city_bias_latest")).newest()


def watermarked_landing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """ride_starts read as a stream with a 10-second watermark, stored as is.

    The scan keeps no state, so the watermark drops nothing.
    """
    ws = Workspace(spark, "landing_scan")
    stream = read_file_stream(spark, _path(data_dir, tables.RIDE_STARTS)).withWatermark(
        "start_ts", _delay(SCAN_DELAY)
    )
    table = ws.table("starts_scan")
    drain(append_table(stream.select(*rides.START_COLUMNS), table, ws.checkpoint("starts_scan")))
    return spark.table(table)


# Whole chains.
def ingest_pair(
    spark: SparkSession, start_source: str, end_source: str, ws: Workspace, quoted_ids: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Ingest both record streams into ``starts`` and ``ends`` landing tables.

    The two queries are independent, so both start before either is drained.
    """
    parse_end = rec.parse_ends_quoted_ids if quoted_ids else rec.parse_ends
    queries = [
        append_table(rec.parse_starts(read_record_stream(spark, start_source)), ws.table("starts"), ws.checkpoint("starts")),
        append_table(parse_end(read_record_stream(spark, end_source)), ws.table("ends"), ws.checkpoint("ends")),
    ]
    for query in queries:
        drain(query)
    return spark.table(ws.table("starts")), spark.table(ws.table("ends"))


def _ingest_both(spark: SparkSession, data_dir: str, ws: Workspace, quoted_ids: bool) -> tuple[DataFrame, DataFrame]:
    return ingest_pair(
        spark, _path(data_dir, tables.START_RECORDS), _path(data_dir, tables.END_RECORDS), ws, quoted_ids
    )


def records_to_city_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record streams -> landing tables -> stored stages -> published windows (raw unit)."""
    from streamfeatures.plans.job import run_city_bias_job

    ws = Workspace(spark, "records_bias")
    starts, ends = _ingest_both(spark, data_dir, ws, quoted_ids=False)
    run = run_city_bias_job(spark, starts, ends, ws, "raw")
    return spark.table(run.tables["city_bias_features"])


def records_to_city_bias_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same chain in minutes, with quoted end ids kept."""
    from streamfeatures.plans.job import run_city_bias_job

    ws = Workspace(spark, "records_bias_minutes")
    starts, ends = _ingest_both(spark, data_dir, ws, quoted_ids=True)
    run = run_city_bias_job(spark, starts, ends, ws, "minutes")
    return spark.table(run.tables["city_bias_features"])


def publish_city_bias_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-unit windows published as a feature table keyed by (city, window_end)."""
    from streamfeatures.plans.features import CITY_BIAS_DESCRIPTION, publish_features

    ws = Workspace(spark, "publish_bias")
    windows = rides.city_bias_windows(spark, data_dir)
    return publish_features(spark, windows, ws.table("city_bias_features"), ["city", "window_end"], CITY_BIAS_DESCRIPTION)


def stage_table_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier, partition column and description of every stored stage of one run."""
    from streamfeatures.plans.job import run_city_bias_job, table_metadata

    ws = Workspace(spark, "stage_metadata")
    starts, ends = rides.load(spark, data_dir)
    run = run_city_bias_job(spark, starts, ends, ws, "raw", publish=False)
    return table_metadata(spark, run)


def generated_rides_city_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate, publish, ingest and run the bias job end to end on synthetic rides."""
    from streamfeatures.plans import produce
    from streamfeatures.plans.job import run_city_bias_job

    ws = Workspace(spark, "generated_bias")
    starts = produce.generate_starts(spark, tables.ride_starts(spark, data_dir))
    ends = produce.generate_ends(spark, tables.ride_ends(spark, data_dir))
    produce.publish_records(produce.to_records(starts, produce.START_WIRE), f"{ws.root}/start_records")
    produce.publish_records(produce.to_records(ends, produce.END_WIRE), f"{ws.root}/end_records")
    landed_starts, landed_ends = ingest_pair(spark, f"{ws.root}/start_records", f"{ws.root}/end_records", ws)
    run = run_city_bias_job(spark, landed_starts, landed_ends, ws, "raw", publish=False)
    return spark.table(run.tables["city_bias_latest"])


def land_log(df: DataFrame, path: str, files: int, order: list[str]) -> str:
    """Write a table as a log of ``files`` files (more if it is read in more
    partitions) split along ``order``, the way a stream hands a consumer
    successive segments."""
    files = max(files, df.rdd.getNumPartitions())
    df.repartitionByRange(files, *order).write.mode("errorifexists").parquet(path)
    return path


def land_record_log(records: DataFrame, path: str, parts: int) -> str:
    """A record table as a log split by arrival order, to be read in ``parts``
    micro-batches. A small table gets one file for each of them, a large one as
    many as the cluster has cores, so that every micro-batch runs on all of them."""
    cores = records.sparkSession.sparkContext.defaultParallelism
    width = max(1, min(records.rdd.getNumPartitions(), cores))
    return land_log(records, path, parts * width, ["arrival_ts", "sequence_number"])


def ingest_with_restarts(
    spark: SparkSession, source: str, parse, ws: Workspace, table: str, stops: int, parts: int, timeout_secs: int = 600
) -> str:
    """Ingest a log in ``parts`` micro-batches of equally many files, stopping the
    query after each of the first ``stops`` batches and restarting it on the same
    checkpoint; a last run drains the rest. The file sink's commit log makes the
    result equal to one uninterrupted run."""
    import time

    target, checkpoint = ws.table(table), ws.checkpoint(table)
    batch_files = math.ceil(len(spark.read.parquet(source).inputFiles()) / parts)
    for stop in range(stops):
        stream = parse(read_record_stream(spark, source, max_files_per_trigger=batch_files))
        query = append_table(stream, target, checkpoint, available_now=False, trigger_interval="0 seconds")
        deadline = time.monotonic() + timeout_secs
        start_batches = len(query.recentProgress)
        while query.isActive and len(query.recentProgress) <= start_batches and time.monotonic() < deadline:
            query.awaitTermination(0.2)
        query.stop()
    stream = parse(read_record_stream(spark, source, max_files_per_trigger=batch_files))
    drain(append_table(stream, target, checkpoint))
    return target


def restart_ride_ingest(spark: SparkSession, data_dir: str, stops: int = 3, files: int = 8) -> DataFrame:
    """Both record streams ingested with stops and restarts; returns the starts table.

    Each stream is read in ``files`` micro-batches, of one file each if its table is small.
    """
    ws = Workspace(spark, "restart_ingest")
    starts_log = land_record_log(tables.start_records(spark, data_dir), f"{ws.root}/logs/start_records", files)
    ends_log = land_record_log(tables.end_records(spark, data_dir), f"{ws.root}/logs/end_records", files)
    starts = ingest_with_restarts(spark, starts_log, rec.parse_starts, ws, "starts", stops, files)
    ingest_with_restarts(spark, ends_log, rec.parse_ends, ws, "ends", stops, files)
    return spark.table(starts)


# Record-stream monitors as streams.
def dedup_record_stream(stream: DataFrame) -> DataFrame:
    """Drop re-delivered copies (equal shard and sequence number) from a record stream.

    Records may arrive in any order, so there is no watermark: one would drop
    records that were never seen. The state holds the key of every record.
    """
    return stream.dropDuplicates(["shard_id", "sequence_number"]).select(*rec.RECORD_COLUMNS)


def stream_dedup_start_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start records without re-delivered copies, computed as a stream."""
    ws = Workspace(spark, "dedup_start_records")
    stream = dedup_record_stream(read_record_stream(spark, _path(data_dir, tables.START_RECORDS)))
    table = ws.table("start_records_dedup")
    drain(append_table(stream, table, ws.checkpoint("start_records_dedup")))
    return spark.table(table)


def stream_shard_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per stream, shard and arrival minute, kept current by a stream.

    A complete-mode aggregate rewrites the table each micro-batch, so the
    newest (still open) minute is present too; the state holds one row per
    stream, shard and minute.
    """
    from streamfeatures.plans.monitoring import throughput_per_minute

    ws = Workspace(spark, "shard_throughput")
    start = read_record_stream(spark, _path(data_dir, tables.START_RECORDS)).withColumn("stream", F.lit("start"))
    end = read_record_stream(spark, _path(data_dir, tables.END_RECORDS)).withColumn("stream", F.lit("end"))
    counts = throughput_per_minute(start.unionByName(end))
    return current_state_table(counts, f"{ws.root}/state/shard_throughput", ws.checkpoint("shard_throughput")).newest()
