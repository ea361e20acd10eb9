"""Streaming readers: record streams and landing tables read as streams.

A record stream here is a folder of Parquet files with the columns
``sequence_number, shard_id, partition_key, arrival_ts, data``; another
connector can be named with ``fmt`` and ``options``. A landing table can be
read as a stream either from its files or from the catalog.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a dataset is a folder of part files, asked of the store that holds it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.getFileStatus(place).isDirectory()


def read_file_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the rows of a file dataset, oldest file first.

    ``path`` may be a folder or a single file; for a file, its folder is
    watched with a glob filter on the file name. The schema is taken from
    the data once, as a streaming file source needs it fixed.
    """
    folder, pattern = path, None
    if not is_folder(spark, path):
        folder, pattern = os.path.dirname(path.rstrip("/")), os.path.basename(path.rstrip("/"))
    schema = spark.read.format(fmt).options(**(options or {})).load(path).schema
    reader = spark.readStream.format(fmt).schema(schema).options(**(options or {}))
    reader = reader.option("latestFirst", "false")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def read_record_stream(
    spark: SparkSession, path: str, fmt: str = "parquet", options: dict[str, str] | None = None, **kw
) -> DataFrame:
    """Read a record stream from its oldest record."""
    return read_file_stream(spark, path, fmt, options, **kw)


def read_table_stream(spark: SparkSession, table: str) -> DataFrame:
    """Read the rows appended to a catalog table, as a stream."""
    return spark.readStream.table(table)
