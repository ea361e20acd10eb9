"""Session-level settings the jobs read: where durable scratch state lives."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names for checkpoints.

    Streaming checkpoints, stage tables written by a job run and lineage cuts
    all go under ``spark.checkpoint.dir``, which a cluster points at shared
    storage. The library never falls back to a machine-local folder: when the
    setting is missing the caller must provide it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that keep state or stage tables"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unused folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/streamfeatures/{job}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` under the checkpoint root and read it back, cutting lineage.

    Used where one narrow intermediate feeds several branches of a plan and
    recomputing it would repeat expensive work (such as parsing payloads).
    The files live on the shared checkpoint storage, so they survive the loss
    of an executor.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state_store(spark: SparkSession) -> None:
    """Keep streaming state (join buffers, open windows) in RocksDB instead of
    the JVM heap, for long runs with large state. Set before the first start
    of a query; its checkpoint records the provider."""
    spark.conf.set(STATE_STORE, ROCKSDB_PROVIDER)
