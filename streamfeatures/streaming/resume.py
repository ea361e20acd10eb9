"""Resume the ingest of record streams from saved shard positions.

A streaming checkpoint remembers which files were read. Where it is lost, the
greatest sequence number of each shard says as much: a new query with a new
checkpoint skips every record up to its shard's position.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfeatures.plans import records as rec
from streamfeatures.sources import tables
from streamfeatures.sources.streams import read_record_stream
from streamfeatures.streaming.batches import BatchTable
from streamfeatures.streaming.sinks import Workspace, append_table, drain

STOP = datetime(2024, 3, 15, tzinfo=timezone.utc)
POSITIONS = "stream string, shard_id string, position string"
PLACE = ["shard_id", "sequence_number"]


def shard_positions(records: DataFrame) -> DataFrame:
    """The greatest sequence number of each stream and shard, compared as text."""
    return records.groupBy("stream", "shard_id").agg(F.max("sequence_number").alias("position"))


def after_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records beyond their shard's position, each once; a shard without a
    position is read from its oldest record. ``positions`` has one row per shard."""
    later = F.col("position").isNull() | (F.col("sequence_number") > F.col("position"))
    return records.join(positions.select("shard_id", "position"), "shard_id", "left").where(later).dropDuplicates(PLACE)


def resume_ingest(spark: SparkSession, data_dir: str, ws: Workspace, positions: DataFrame) -> tuple[str, str]:
    """Append the records after ``positions`` to the landing tables ``starts`` and ``ends``."""
    queries = []
    for stream, name, table, parse in [
        ("start", tables.START_RECORDS, "starts", rec.parse_starts), ("end", tables.END_RECORDS, "ends", rec.parse_ends)
    ]:
        records = read_record_stream(spark, f"{data_dir.rstrip('/')}/{name}.parquet")
        # Parsed last: a malformed record up to its shard's position was dealt with before.
        rows = parse(after_positions(records, positions.where(positions.stream == stream)), carry=PLACE)
        queries.append(append_table(rows, ws.table(table), ws.checkpoint(table)))
    for query in queries:
        drain(query)
    return ws.table("starts"), ws.table("ends")


def resume_from_shard_positions(spark: SparkSession, data_dir: str, stop: datetime = STOP) -> DataFrame:
    """Parsed records of both streams that lie after the positions saved at ``stop``."""
    ws = Workspace(spark, "resume")
    saved = BatchTable(spark, f"{ws.root}/positions", POSITIONS)
    saved.replace(shard_positions(rec.load_records(spark, data_dir).where(F.col("arrival_ts") < F.lit(stop))))
    starts, ends = resume_ingest(spark, data_dir, ws, saved.newest())
    return spark.table(starts).select(F.lit("start").alias("stream"), *PLACE, F.col("start_ts").alias("event_ts"), "ride_id", "estimate_mins", "city").unionByName(
        spark.table(ends).select(F.lit("end").alias("stream"), *PLACE, F.col("end_ts").alias("event_ts"), "ride_id"), allowMissingColumns=True
    )
