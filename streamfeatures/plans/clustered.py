"""Landing tables stored in buckets by ride, so that ride joins need no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfeatures.plans import rides
from streamfeatures.streaming.sinks import SHUFFLE_PARTITIONS, Workspace

KEY = "ride_id"


def bucket_of(key: str, buckets: int) -> Column:
    """The bucket in which Spark stores a key."""
    return F.pmod(F.hash(key), F.lit(buckets))


def store_clustered(rows: DataFrame, table: str, buckets: int) -> None:
    """Add rows to a table bucketed by ride, which is created if it is missing.

    Each bucket gets one new file. All tables that are to be joined need the
    same number of buckets, and every later addition must keep it, which
    Spark checks.
    """
    grouped = rows.repartition(buckets, KEY)
    grouped.write.mode("append").format("parquet").bucketBy(buckets, KEY).saveAsTable(table)


def cluster_landing(spark: SparkSession, data_dir: str, ws: Workspace, buckets: int) -> tuple[DataFrame, DataFrame]:
    """The landing history as two tables with the same buckets."""
    starts, ends = rides.load(spark, data_dir)
    store_clustered(starts.select(*rides.START_COLUMNS), ws.table("ride_starts"), buckets)
    store_clustered(ends.select(*rides.END_COLUMNS), ws.table("ride_ends"), buckets)
    return spark.table(ws.table("ride_starts")), spark.table(ws.table("ride_ends"))


def cluster_landing_tables(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """Every row of the clustered landing tables with its bucket.

    ``buckets`` defaults to the session's number of shuffle partitions, so that
    a bucket is as large as the partitions that a join would make.
    """
    buckets = buckets or int(spark.conf.get(SHUFFLE_PARTITIONS))
    starts, ends = cluster_landing(spark, data_dir, Workspace(spark, "clustered"), buckets)
    bucket = bucket_of(KEY, buckets).alias("bucket")
    return starts.select(F.lit("start").alias("stream"), bucket, KEY, F.col("start_ts").alias("event_ts"), "estimate_mins", "city").unionByName(
        ends.select(F.lit("end").alias("stream"), bucket, KEY, F.col("end_ts").alias("event_ts")), allowMissingColumns=True
    )
