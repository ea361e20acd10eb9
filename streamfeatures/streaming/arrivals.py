"""The bias windows as a stream over rides in the order of their arrival.

Two streams follow each other, each with its checkpoint: the first pairs starts
and ends and stores the pairs, the second takes the stored pairs into the
windows and keeps what is still open beside its results, batch by batch. Stop
them between two periods of arrival, and a restart goes on where they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfeatures.config import reliable_checkpoint
from streamfeatures.plans import arrivals, rides
from streamfeatures.sources.streams import read_file_stream, read_table_stream
from streamfeatures.streaming.batches import BatchTable, for_each_batch
from streamfeatures.streaming.sinks import Workspace, append_table, drain

START_ARRIVALS = "ride_start_arrivals"
END_ARRIVALS = "ride_end_arrivals"


def store_pairs(spark: SparkSession, data_dir: str, ws: Workspace) -> DataFrame:
    """Store pairs of arrived starts and ends; returns them as a stream."""
    starts, ends = (read_file_stream(spark, f"{data_dir.rstrip('/')}/{name}.parquet") for name in (START_ARRIVALS, END_ARRIVALS))
    table = ws.table("ride_pairs")
    drain(append_table(arrivals.pair_arrivals(starts, ends), table, ws.checkpoint("ride_pairs")))
    return read_table_stream(spark, table)


def emit_windows(spark: SparkSession, data_dir: str, ws: Workspace) -> BatchTable:
    """Bring arrived rides into the windows; returns the table of emitted windows and late pairs."""
    rows = BatchTable(spark, f"{ws.root}/window_batches", arrivals.WINDOW_BATCHES)
    still_open = BatchTable(spark, f"{ws.root}/open_windows", arrivals.OPEN_WINDOWS)
    closed = BatchTable(spark, f"{ws.root}/closed", arrivals.CLOSED)

    def take_up(pairs: DataFrame, batch_id: int) -> None:
        minutes = reliable_checkpoint(arrivals.kept_minutes(pairs))
        closed_at = closed.newest(before=batch_id)
        windows, late = arrivals.take_up_windows(minutes, still_open.newest(before=batch_id), closed_at)
        windows = reliable_checkpoint(windows)
        still_open.publish(windows.where("batch_start is null").drop("batch_start"), batch_id)
        closed.publish(minutes.selectExpr("max_end_ts AS closed_at").union(closed_at).selectExpr("max(closed_at) AS closed_at"), batch_id)
        # The results come last: a batch that has them is complete.
        rows.publish(arrivals.window_batches(windows, late), batch_id)

    for_each_batch(store_pairs(spark, data_dir, ws), ws.checkpoint("window_batches"), take_up)
    return rows


def window_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows emitted in each period of arrival, and the pairs that came too late for them."""
    return emit_windows(spark, data_dir, Workspace(spark, "late_batches")).read()


def late_window_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows that lost rides because they arrived after the window was emitted.

    Compares what the stream did with the windows over the whole landing
    history. Columns: city, window_end, rides and bias (of all kept rides),
    late_rides, streamed_rides, streamed_bias (null if nothing was emitted)
    and dropped (whether the stream never emitted the window).
    """
    streamed = window_batches(spark, data_dir).groupBy("city", "window_end").agg(
        F.sum("late_pairs").alias("late_rides"), F.max("bias").alias("streamed_bias")
    )
    windows = rides.bias_windows(rides.kept_rides(*rides.load(spark, data_dir), "raw"), "raw")
    return windows.join(streamed.where("late_rides > 0"), ["city", "window_end"]).select(
        "city", "window_end", "rides", "late_rides", (F.col("rides") - F.col("late_rides")).alias("streamed_rides"),
        "bias", "streamed_bias", F.col("streamed_bias").isNull().alias("dropped"),
    )


def journal_rules(spark: SparkSession, data_dir: str, ws: Workspace) -> BatchTable:
    """Count, for each period of arrival, the pairs that each rule and the closing of windows reject."""
    counts = BatchTable(spark, f"{ws.root}/rule_batches", arrivals.RULE_BATCHES)
    closed = BatchTable(spark, f"{ws.root}/closed", arrivals.CLOSED)

    def count(pairs: DataFrame, batch_id: int) -> None:
        before = closed.newest(before=batch_id)
        rows, closed_at = arrivals.rule_batches(pairs, before)
        closed.publish(closed_at.union(before).selectExpr("max(closed_at) AS closed_at"), batch_id)
        counts.publish(rows, batch_id)

    for_each_batch(store_pairs(spark, data_dir, ws), ws.checkpoint("rule_batches"), count)
    return counts


def quality_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checked and rejected pairs per period of arrival and rule."""
    return journal_rules(spark, data_dir, Workspace(spark, "quality_journal")).read()


def publish_versions(spark: SparkSession, data_dir: str, ws: Workspace) -> BatchTable:
    """Publish the bias per city anew for each period that emits windows.

    SQL readers find the newest version in the view ``city_bias_latest``.
    """
    versions = BatchTable(spark, f"{ws.root}/city_bias_versions", arrivals.VERSIONS)
    stored = f"parquet.`{versions.path}`"
    spark.sql(
        f"CREATE OR REPLACE VIEW {ws.table('city_bias_latest')} COMMENT 'newest version of the bias per city' AS "
        f"SELECT * EXCEPT (batch) FROM {stored} WHERE version = (SELECT max(version) FROM {stored})"
    )

    def publish(rows: DataFrame, batch_id: int) -> None:
        last = versions.newest(before=batch_id)
        current = last.where(last.version == last.agg({"version": "max"}).scalar())
        emitted = reliable_checkpoint(rows.where("bias is not null"))
        # A batch without windows makes no version, and the former stays the newest.
        if not emitted.isEmpty():
            versions.publish(arrivals.next_versions(emitted, current), batch_id)

    for_each_batch(emit_windows(spark, data_dir, ws).stream(), ws.checkpoint("city_bias_versions"), publish)
    return versions


def city_bias_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the current bias per city."""
    return publish_versions(spark, data_dir, Workspace(spark, "bias_versions")).read()
