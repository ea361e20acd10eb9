"""Tables that a stream writes batch by batch, each batch visible at once and only once."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from streamfeatures.streaming.sinks import TIER_PROPERTY, drain, state_partitions


class BatchTable:
    """A folder with one subfolder for each published batch.

    A batch is written under a hidden name and then renamed, so readers see all
    of it or nothing, and a writer that fails halfway leaves the former content
    current. A batch that a restarted stream brings again is skipped. Published
    batches never change. The store must rename folders atomically, as it must
    for streaming checkpoints too.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self.spark, self.path, self.schema = spark, path, schema
        self._location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._store = self._location(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.publish(spark.createDataFrame([], schema), -1)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def has(self, batch_id: int) -> bool:
        return self._store.exists(self._location(self._folder(batch_id)))

    def publish(self, rows: DataFrame, batch_id: int) -> None:
        """Make ``rows`` visible as one batch, unless that batch is there already."""
        if self.has(batch_id):
            return
        hidden = f"{self.path}/_{uuid.uuid4().hex}"
        rows.write.parquet(hidden)
        if not self._store.rename(self._location(hidden), self._location(self._folder(batch_id))):
            raise RuntimeError(f"batch {batch_id} of {self.path} could not be published")

    def batches(self) -> list[int]:
        """Numbers of the published batches; the first, -1, is the empty one of a new table."""
        folders = [f.getPath().getName() for f in self._store.listStatus(self._location(self.path))]
        return sorted(int(name.removeprefix("batch=")) for name in folders if name.startswith("batch="))

    def replace(self, rows: DataFrame) -> None:
        """Publish ``rows`` as the newest batch, which replaces the others for readers of :meth:`newest`."""
        self.publish(rows, self.batches()[-1] + 1)

    def newest(self, before: int | None = None) -> DataFrame:
        """Rows of the last batch published, or of the last one before a given batch."""
        last = max(b for b in self.batches() if before is None or b < before)
        return self.one(last)

    def name_newest(self, view: str, tier: str, description: str) -> None:
        """Let SQL readers find the newest batch as ``view``, with its quality tier and description."""
        stored, columns = f"parquet.`{self.path}`", ", ".join(f"`{c}`" for c in self.newest().columns)
        comment = description.replace("'", "\\'")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} COMMENT '{comment}' TBLPROPERTIES ('{TIER_PROPERTY}' = '{tier}') AS "
            f"SELECT {columns} FROM {stored} WHERE batch = (SELECT max(batch) FROM {stored})"
        )

    def read(self, before: int | None = None, numbered: bool = False) -> DataFrame:
        """Rows of all published batches, or of those before a given one; ``numbered`` keeps their ``batch``."""
        rows = self.spark.read.schema(self.schema).parquet(self.path)
        rows = rows if before is None else rows.where(rows.batch < before)
        return rows if numbered else rows.drop("batch")

    def one(self, batch_id: int) -> DataFrame:
        """Rows of one published batch."""
        return self.spark.read.schema(self.schema).parquet(self._folder(batch_id))

    def stream(self) -> DataFrame:
        """The batches as a stream, each read once it is published."""
        return self.spark.readStream.schema(self.schema).parquet(self.path).drop("batch")


def for_each_batch(stream: DataFrame, checkpoint: str, action: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Pass all available input to ``action`` and return when it is used up."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(action)
    with state_partitions(stream.sparkSession, None):
        return drain(writer.trigger(availableNow=True).start())


def current_state_table(stream: DataFrame, path: str, checkpoint: str, partitions: int | None = None) -> BatchTable:
    """Keep one replaceable row per key of a keyed aggregate, until its input is used up.

    Each micro-batch publishes the whole current state (complete mode) and
    readers switch to it at once, so an update is safe to repeat and one that
    fails halfway changes nothing. Earlier states stay readable.
    """
    table = BatchTable(stream.sparkSession, path, stream.schema)
    writer = stream.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    with state_partitions(stream.sparkSession, partitions):
        drain(writer.foreachBatch(lambda state, _: table.replace(state)).trigger(availableNow=True).start())
    return table
