"""Bias features kept up to date by the rides that arrive.

A refresh follows the new rows only: they are paired with the landing history,
the pairs are summed per city and minute, and just the windows that these
minutes reach, or that closed in the meantime, are computed anew.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfeatures.operators.temporal import to_micros
from streamfeatures.plans import records as rec
from streamfeatures.plans import rides
from streamfeatures.plans.features import CITY_BIAS_DESCRIPTION, PRIMARY_KEY_PROPERTY, check_key
from streamfeatures.plans.landing import unseen
from streamfeatures.sources import tables
from streamfeatures.streaming.batches import BatchTable
from streamfeatures.streaming.sinks import Workspace

KEY = ["city", "window_end"]
STARTS = "start_ts timestamp, ride_id bigint, estimate_mins int, city string"
ENDS = "end_ts timestamp, ride_id bigint"
MINUTES = "city string, pane bigint, error_sum bigint, rides bigint, max_end_ts timestamp"
CHANGES = "city string, window_end timestamp, old_rides bigint, new_rides bigint, old_bias double, new_bias double"
MINUTE = to_micros(rides.WINDOW_SLIDE)
PANES = to_micros(rides.WINDOW_SIZE) // MINUTE


def between(column: str, bounds: tuple, before: timedelta, after: timedelta) -> Column:
    """Whether a time lies from ``before`` the first bound to ``after`` the last; never without bounds."""
    first, last = bounds
    return F.lit(False) if first is None else F.col(column).between(F.lit(first - before), F.lit(last + after))


def with_windows(minutes: DataFrame) -> DataFrame:
    """One row for each window that a minute lies in, with ``window_end``."""
    ends = F.sequence(F.col("pane") + 1, F.col("pane") + PANES)
    return minutes.withColumn("window_end", F.explode(F.transform(ends, lambda end: F.timestamp_micros(end * MINUTE))))


class BiasFeatures:
    """The published bias features with the tables they are refreshed from.

    Every table grows by one batch per refresh, and a later row of a city and
    window replaces the earlier one, so rows that did not change are never
    written again. The features come last: a refresh that fails is repeated as
    a whole by the next call, which finds the batches that it had published.
    """

    def __init__(self, spark: SparkSession, ws: Workspace):
        self.starts = BatchTable(spark, f"{ws.root}/ride_starts", STARTS)
        self.ends = BatchTable(spark, f"{ws.root}/ride_ends", ENDS)
        self.minutes = BatchTable(spark, f"{ws.root}/minutes", MINUTES)
        self.changes = BatchTable(spark, f"{ws.root}/changes", CHANGES)
        columns = "city, window_end, max_by(new_bias, batch) AS bias"
        comment = CITY_BIAS_DESCRIPTION.replace("'", "\\'")
        spark.sql(
            f"CREATE OR REPLACE VIEW {ws.table('city_bias_features')} COMMENT '{comment}' "
            f"TBLPROPERTIES ('{PRIMARY_KEY_PROPERTY}' = '{','.join(KEY)}') AS "
            f"SELECT {columns} FROM parquet.`{self.changes.path}` GROUP BY city, window_end"
        )

    def features(self, before: int | None = None) -> DataFrame:
        """The current features, with the number of rides in each window."""
        newest = F.max_by(F.struct("new_bias", "new_rides"), "batch").alias("newest")
        found = self.changes.read(before, numbered=True).groupBy(*KEY).agg(newest)
        return found.select(*KEY, F.col("newest.new_bias").alias("bias"), F.col("newest.new_rides").alias("rides"))

    def _new_pairs(self, number: int) -> DataFrame:
        """Kept pairs with a start or an end of this refresh.

        A kept ride ends within an hour after its start, so the history is read
        only around the times of the new rows.
        """
        new_starts, new_ends = self.starts.one(number), self.ends.one(number)
        started = new_starts.agg(F.min("start_ts"), F.max("start_ts")).first()
        ended = new_ends.agg(F.min("end_ts"), F.max("end_ts")).first()
        nearby_ends = self.ends.read(number + 1).where(between("end_ts", started, timedelta(0), rides.JOIN_BOUND))
        nearby_starts = self.starts.read(number).where(between("start_ts", ended, rides.JOIN_BOUND, timedelta(0)))
        return rides.kept_rides(new_starts, nearby_ends, "raw").union(rides.kept_rides(nearby_starts, new_ends, "raw"))

    def _affected(self, number: int) -> DataFrame:
        """Closed windows that the new pairs reach, or that have closed since the last refresh."""
        closed = [self.minutes.read(before).agg(F.max("max_end_ts")).scalar() for before in (number, number + 1)]
        reached = with_windows(self.minutes.one(number)).select(*KEY)
        # Only minutes less than a window before the former closing point can hold it open.
        recent = F.timestamp_micros((F.col("pane") + PANES) * MINUTE) > closed[0]
        newly_closed = with_windows(self.minutes.read(number + 1).where(recent)).where(F.col("window_end") > closed[0])
        either = reached.union(newly_closed.select(*KEY))
        return either.where(F.col("window_end") <= closed[1]).distinct()

    def refresh(self, starts: DataFrame, ends: DataFrame) -> DataFrame:
        """Add the arrived rows that are new; returns the feature rows that changed."""
        number = self.changes.batches()[-1] + 1
        for table, arrived, columns in [(self.starts, starts, rides.START_COLUMNS), (self.ends, ends, rides.END_COLUMNS)]:
            # The first call brings the history, which keeps its repeated rows.
            table.publish(unseen(table.read(number), arrived, columns) if number else arrived.select(*columns), number)
        self.minutes.publish(rides.error_panes(self._new_pairs(number), "raw").select("city", "pane", "error_sum", "rides", "max_end_ts"), number)
        affected = self._affected(number)
        windows = with_windows(self.minutes.read(number + 1)).join(affected, KEY, "left_semi").groupBy(*KEY).agg(
            F.sum("error_sum").alias("error_sum"), F.sum("rides").alias("new_rides")
        )
        known = self.features(number).select(*KEY, F.col("bias").alias("old_bias"), F.col("rides").alias("old_rides"))
        changed = windows.join(known, KEY, "left").select(
            *KEY, F.coalesce("old_rides", F.lit(0)).alias("old_rides"), "new_rides", "old_bias", (F.col("error_sum") / F.col("new_rides")).alias("new_bias")
        )
        check_key(changed, KEY)
        self.changes.publish(changed, number)
        return self.changes.one(number)


def refresh_city_bias_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the bias features of the landing history, then refresh them with both record streams."""
    features = BiasFeatures(spark, Workspace(spark, "refresh_bias"))
    features.refresh(*rides.load(spark, data_dir))
    arrived = rec.parse_starts(tables.start_records(spark, data_dir)), rec.parse_ends(tables.end_records(spark, data_dir))
    return features.refresh(*arrived)
