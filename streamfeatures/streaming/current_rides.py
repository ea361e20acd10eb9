"""One current row per ride, from starts, corrections and ends as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfeatures.sources.streams import read_file_stream
from streamfeatures.streaming.arrivals import END_ARRIVALS, START_ARRIVALS
from streamfeatures.streaming.batches import BatchTable, for_each_batch
from streamfeatures.streaming.sinks import Workspace

START = ["arrival_ts", "start_ts", "estimate_mins", "city"]
END = ["arrival_ts", "end_ts"]
UPDATES = (
    "ride_id bigint, newest_start struct<arrival_ts: timestamp, start_ts: timestamp, estimate_mins: int, city: string>, "
    "newest_end struct<arrival_ts: timestamp, end_ts: timestamp>"
)


def ride_events(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """Starts and ends in one frame, each as a struct that sorts by arrival."""
    started = starts.select("ride_id", F.struct(*START).alias("newest_start"))
    ended = ends.select("ride_id", F.struct(*END).alias("newest_end"))
    return started.unionByName(ended, allowMissingColumns=True).where("ride_id is not null")


def newest_events(events: DataFrame) -> DataFrame:
    """The newest start and end of each ride. Of events that arrived together the
    one with the greater values counts, so neither the order of rows nor
    repeating them matters."""
    return events.groupBy("ride_id").agg(F.max("newest_start").alias("newest_start"), F.max("newest_end").alias("newest_end"))


def current_rides(updates: DataFrame) -> DataFrame:
    """One row per ride from any number of updates."""
    updated = F.greatest("newest_start.arrival_ts", "newest_end.arrival_ts").alias("updated_ts")
    return newest_events(updates).select("ride_id", *[f"newest_start.{c}" for c in START[1:]], "newest_end.end_ts", updated)


def update_rides(spark: SparkSession, data_dir: str, ws: Workspace) -> BatchTable:
    """Store what each batch of arrivals changes; only its own rides are written.

    SQL readers find the merged rows in the view ``current_rides``.
    """
    updates = BatchTable(spark, f"{ws.root}/ride_updates", UPDATES)
    spark.sql(
        f"CREATE OR REPLACE VIEW {ws.table('current_rides')} COMMENT 'the newest start and end of each ride' AS "
        f"SELECT ride_id, max(newest_start) AS newest_start, max(newest_end) AS newest_end FROM parquet.`{updates.path}` GROUP BY ride_id"
    )
    starts, ends = (read_file_stream(spark, f"{data_dir.rstrip('/')}/{name}.parquet") for name in (START_ARRIVALS, END_ARRIVALS))
    publish = lambda events, batch_id: updates.publish(newest_events(events), batch_id)
    for_each_batch(ride_events(starts, ends), ws.checkpoint("ride_updates"), publish)
    return updates


def stream_current_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ride's newest start and end once all arrivals are taken up."""
    return current_rides(update_rides(spark, data_dir, Workspace(spark, "current_rides")).read())
