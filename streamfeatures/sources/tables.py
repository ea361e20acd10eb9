"""Batch readers for the tables a job folder holds.

Each table is one Parquet dataset named ``<name>.parquet`` under a data folder.
Readers return lazy DataFrames, so Catalyst prunes columns and pushes filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RIDE_STARTS = "ride_starts"
RIDE_ENDS = "ride_ends"
START_RECORDS = "start_records"
END_RECORDS = "end_records"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ride_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ride starts: start_ts, ride_id, estimate_mins, city."""
    return read_table(spark, data_dir, RIDE_STARTS)


def ride_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ride ends: end_ts, ride_id."""
    return read_table(spark, data_dir, RIDE_ENDS)


def start_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw start record stream: sequence_number, shard_id, partition_key, arrival_ts, data."""
    return read_table(spark, data_dir, START_RECORDS)


def end_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw end record stream, same layout as the start records."""
    return read_table(spark, data_dir, END_RECORDS)
