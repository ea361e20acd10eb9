"""Feature tables: key checks and publishing a table with its key and description."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that have a NULL component or occur in more than one row.

    Output: the key columns and ``rows``, the number of rows holding that key
    value. One aggregate; a NULL key value forms its own group.
    """
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return counted.filter(any_null | (F.col("rows") > 1))


PRIMARY_KEY_PROPERTY = "primary_key"
CITY_BIAS_DESCRIPTION = "ETA bias per city: mean estimate error over the past 30 minutes, refreshed every minute"


def check_key(df: DataFrame, keys: Sequence[str]) -> None:
    """Fail when a key column is NULL or a key value occurs twice."""
    if not key_violations(df, keys).isEmpty():
        raise ValueError(f"primary key ({', '.join(keys)}) has null or repeated values")


def publish_features(spark, df: DataFrame, table: str, keys: Sequence[str], description: str) -> DataFrame:
    """Check the key, then store ``df`` as ``table`` with its key and description.

    Nothing is written when the check fails. The key and description are
    recorded as table properties, where feature readers look them up.
    """
    check_key(df, keys)
    df.write.mode("errorifexists").format("parquet").saveAsTable(table)
    _describe_features(spark, table, keys, description)
    return spark.table(table)


def publish_stored_features(spark, table: str, keys: Sequence[str], description: str) -> None:
    """Check the key of a table that is already stored, then record it there."""
    check_key(spark.table(table), keys)
    _describe_features(spark, table, keys, description)


def _describe_features(spark, table: str, keys: Sequence[str], description: str) -> None:
    text = description.replace("'", "\\'")
    spark.sql(
        f"ALTER TABLE {table} SET TBLPROPERTIES "
        f"('{PRIMARY_KEY_PROPERTY}' = '{','.join(keys)}', 'comment' = '{text}')"
    )
