"""Producers: synthetic ride starts and ends, and publishing rows as records.

The default generator parameters are the demo feed's settings: 100,000 rows
in 20 partitions, five-minute steps, estimates from 10 to 15 and seven cities
in turn. Publishing writes one JSON record per row keyed by ride id.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamfeatures.functions.payloads import encode_json, text_copy
from streamfeatures.plans.records import RECORD_COLUMNS
from streamfeatures.sources import tables
from streamfeatures.sources.generate import CycleValues, RowIndex, TimeSteps, UniformInt, generate_stream, generate_table
from streamfeatures.sources.streams import read_file_stream
from streamfeatures.streaming.sinks import Workspace, append_table, drain, state_partitions

ROWS = 100_000
PARTITIONS = 20
STEP = timedelta(minutes=5)
START_BEGIN = datetime(2023, 1, 2, 0, 9, 0, tzinfo=timezone.utc)
START_END = datetime(2023, 12, 31, 0, 0, 0, tzinfo=timezone.utc)
END_BEGIN = datetime(2023, 1, 2, 0, 9, 10, tzinfo=timezone.utc)
END_END = datetime(2026, 12, 31, 0, 0, 0, tzinfo=timezone.utc)
ESTIMATE_RANGE = (10, 15)
# The seven cities the demo start feed cycles through, in this order.
CITIES = ["SF", "LA", "NYC", "Miami", "Austin", "Chicago", "Detroit"]
SEED = 42
SHARDS = 8
NULL_KEY_SPREAD = 16


def start_specs() -> list:
    return [
        TimeSteps("start_ts", START_BEGIN, START_END, STEP),
        RowIndex("ride_id"),
        UniformInt("estimate_mins", *ESTIMATE_RANGE),
        CycleValues("city", CITIES),
    ]


def end_specs() -> list:
    return [TimeSteps("end_ts", END_BEGIN, END_END, STEP), RowIndex("ride_id")]


def conform(df: DataFrame, like: DataFrame) -> DataFrame:
    """Cast and order ``df``'s columns to ``like``'s schema."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in like.schema.fields])


def generate_starts(spark: SparkSession, like: DataFrame, rows: int = ROWS, partitions: int = PARTITIONS, seed: int = SEED) -> DataFrame:
    return conform(generate_table(spark, start_specs(), rows, partitions, seed), like)


def generate_ends(spark: SparkSession, like: DataFrame, rows: int = ROWS, partitions: int = PARTITIONS) -> DataFrame:
    return conform(generate_table(spark, end_specs(), rows, partitions), like)


def generate_ride_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic starts with the default generator parameters, in ride_starts' schema."""
    return generate_starts(spark, tables.ride_starts(spark, data_dir))


def generate_ride_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic ends with the default generator parameters, in ride_ends' schema."""
    return generate_ends(spark, tables.ride_ends(spark, data_dir))


# Wire field names of each row type, paired with the typed column.
START_WIRE = {"Ride_start_time_stamp": "start_ts", "RideID": "ride_id", "Ride_length_estimate_mins": "estimate_mins", "City": "city"}
END_WIRE = {"Ride_end_time_stamp": "end_ts", "RideID": "ride_id"}


def to_records(rows: DataFrame, wire: dict[str, str], key: str = "ride_id", include_copy: bool = False) -> DataFrame:
    """One record per row: ``partition_key`` is the key as decimal text and
    ``data`` the row as UTF-8 JSON. Rows with a NULL key are spread over a few
    fixed keys by a hash of the payload, so they do not make one hot key.

    ``include_copy`` adds a nested ``json`` object holding every field again,
    as text, as some producers send it. Consumers ignore it, so it is off by
    default.
    """
    fields = {w: F.col(c) for w, c in wire.items()}
    if include_copy:
        fields["json"] = text_copy(encode_json(fields))
    data = encode_json(fields)
    with_data = rows.select(F.col(key).cast("string").alias("_key"), data.alias("_json"))
    spread = F.concat(F.lit("no-key-"), F.pmod(F.xxhash64("_json"), F.lit(NULL_KEY_SPREAD)).cast("string"))
    return with_data.select(
        F.coalesce(F.col("_key"), spread).alias("partition_key"), F.encode("_json", "UTF-8").alias("data")
    )


RECORD_SCHEMA = "sequence_number string, shard_id string, partition_key string, arrival_ts timestamp, data binary"


def shard_of(key: str, shards: int) -> Column:
    """The shard that holds a partition key."""
    return F.concat(F.lit("shard-"), F.pmod(F.xxhash64(key), F.lit(shards)).cast("string"))


def publish_record_stream(records: DataFrame, path: str, checkpoint: str, shards: int = SHARDS, writer=None) -> StreamingQuery:
    """Publish a stream of records and stop when its input is used up.

    Records go to a folder with one subfolder per micro-batch, with their shard,
    sequence number and arrival time. A batch repeated after a failure replaces
    its own subfolder, so no record is lost or written twice. With ``writer``
    they go to an external stream service instead, at least once: an object with
    ``open(partition_id, epoch_id)``, ``process(row)`` and ``close(error)``.
    """
    spark = records.sparkSession
    routed = records.withColumn("shard_id", shard_of("partition_key", shards))

    def accept(batch: DataFrame, batch_id: int) -> None:
        place = F.lpad(F.monotonically_increasing_id().cast("string"), 19, "0")
        numbered = batch.withColumn("sequence_number", F.concat(F.lit(f"{batch_id:010d}"), place))
        accepted = numbered.withColumn("arrival_ts", F.current_timestamp())
        accepted.select("sequence_number", "shard_id", "partition_key", "arrival_ts", "data").write.mode("overwrite").parquet(
            f"{path}/batch={batch_id}"
        )

    if writer is None:
        # Readers find the folder even if no record ever comes in.
        spark.createDataFrame([], RECORD_SCHEMA).write.mode("ignore").parquet(f"{path}/batch=-1")
        out = routed.writeStream.foreachBatch(accept)
    else:
        out = routed.writeStream.foreach(writer)
    with state_partitions(spark, None):
        return drain(out.option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def publish_records(records: DataFrame, path: str, shards: int = SHARDS) -> DataFrame:
    """Route records to shards by a hash of the partition key and append them
    to a record folder. Adaptive execution splits a large shard over many tasks
    and merges small ones."""
    routed = records.withColumn("shard_id", shard_of("partition_key", shards)).hint("rebalance", "shard_id")
    routed.write.mode("append").parquet(path)
    return records


def produce(spark: SparkSession, rows: DataFrame, wire: dict[str, str], job: str) -> DataFrame:
    ws = Workspace(spark, job)
    path = f"{ws.root}/records"
    publish_records(to_records(rows, wire), path)
    return spark.read.parquet(path).select("partition_key", "data")


def produce_start_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ride start published as a JSON record keyed by ride id."""
    return produce(spark, tables.ride_starts(spark, data_dir), START_WIRE, "produce_starts")


def produce_end_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ride end published as a JSON record keyed by ride id (integer RideID)."""
    return produce(spark, tables.ride_ends(spark, data_dir), END_WIRE, "produce_ends")


def stream_publish_ride_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride starts and ends read as streams and published as complete records."""
    ws = Workspace(spark, "publish_records")
    published = []
    for stream, name, wire in [("start", tables.RIDE_STARTS, START_WIRE), ("end", tables.RIDE_ENDS, END_WIRE)]:
        rows = read_file_stream(spark, f"{data_dir.rstrip('/')}/{name}.parquet")
        path = f"{ws.root}/{stream}_records"
        publish_record_stream(to_records(rows, wire, include_copy=True), path, ws.checkpoint(stream))
        published.append(spark.read.parquet(path).select(F.lit(stream).alias("stream"), *RECORD_COLUMNS))
    return published[0].unionByName(published[1]).select(
        "stream", "shard_id", "sequence_number", "partition_key", "arrival_ts", "data"
    )


def land_generated(
    spark: SparkSession, specs: list, rows: int, ws: Workspace, name: str, batches: int = 2, publish=lambda rides: rides
) -> DataFrame:
    """Generate ``rows`` rides as a stream and land them in a table, in ``batches`` parts.

    Each run adds the part after the last one in the checkpoint, so a stopped
    job continues where it was. ``publish`` turns the rides into what is stored.
    """
    table, size = ws.table(name), max(1, -(-rows // batches))
    while True:
        stream = generate_stream(spark, specs, rows_per_batch=size, seed=SEED).where(F.col("ride_id") < rows)
        drain(append_table(publish(stream), table, ws.checkpoint(name)))
        if spark.table(table).count() >= rows:
            return spark.table(table)


def stream_generate_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many generated rides as the landing history has starts, streamed into landing tables."""
    ws = Workspace(spark, "generated_rides")
    rows = tables.ride_starts(spark, data_dir).count()
    starts = land_generated(spark, start_specs(), rows, ws, "starts")
    ends = land_generated(spark, end_specs(), rows, ws, "ends")
    return starts.select(F.lit("start").alias("stream"), "ride_id", F.col("start_ts").alias("event_ts"), "estimate_mins", "city").unionByName(
        ends.select(F.lit("end").alias("stream"), "ride_id", F.col("end_ts").alias("event_ts")), allowMissingColumns=True
    )


def generated_records(wire: dict[str, str], shards: int = SHARDS):
    """A step that turns generated rides into complete records.

    The sequence number is that of the ride, so a task that runs again gives
    the same records, and the table's commit log shows readers a batch as a whole.
    """

    def publish(rides: DataFrame) -> DataFrame:
        records = to_records(rides, wire, include_copy=True)
        return records.select(
            F.lpad("partition_key", 19, "0").alias("sequence_number"),
            shard_of("partition_key", shards).alias("shard_id"),
            "partition_key",
            F.current_timestamp().alias("arrival_ts"),
            "data",
        )

    return publish


def stream_produce_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many generated starts and ends as the landing history has starts, streamed straight into record tables."""
    ws = Workspace(spark, "produced_rides")
    rows = tables.ride_starts(spark, data_dir).count()
    produced = [
        land_generated(spark, specs, rows, ws, f"{stream}_records", publish=generated_records(wire)).withColumn("stream", F.lit(stream))
        for stream, specs, wire in [("start", start_specs(), START_WIRE), ("end", end_specs(), END_WIRE)]
    ]
    return produced[0].unionByName(produced[1]).select(
        "stream", "shard_id", "sequence_number", "partition_key", "arrival_ts", "data"
    )
