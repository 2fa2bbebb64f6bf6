"""Building blocks for the streaming jobs: sources, keyed tables and runs.

Keyed tables are written by ``foreachBatch`` as a changelog: micro-batch ``n``
appends the current value of every key it touched to ``<table>/epoch=n``. A replay
of batch ``n`` after a restart recomputes the same rows from the same offsets and
state and appends them again; readers take, per key, a row of the greatest epoch,
and copies within an epoch are identical, so nothing is lost or counted twice.
Nothing is ever deleted or overwritten.

Every ``snapshot_every`` micro-batches the current table is also written whole to
``<table>_snapshots/upto=n``. Readers then start from the latest snapshot and read
only the epochs after it (pruned by the ``epoch`` partition column), so reads do
not grow with the life of the stream. Nothing is deleted.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlink.operators import latest_per_key
from ledgerlink.sources.schemas import TableSpec

EPOCH = "epoch"


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def stream_table(
    spark: SparkSession, path: str, spec: TableSpec, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a Parquet input as a stream with its declared schema.

    ``path`` may be a folder of files (new files are picked up as they land) or a
    single file, which is read through its folder with a name filter.
    """
    reader = spark.readStream.schema(spec.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def _child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of folder ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


class ChangelogTable:
    """A table keyed by ``key`` and stored as per-micro-batch changes plus snapshots."""

    def __init__(self, path: str, key: Sequence[str], snapshot_every: int = 50):
        self.path = path.rstrip("/")
        self.key = list(key)
        self.snapshot_every = snapshot_every

    @property
    def snapshot_path(self) -> str:
        return self.path + "_snapshots"

    def write_batch(self, rows: DataFrame, epoch_id: int) -> None:
        """Store the current values of the keys touched by batch ``epoch_id``."""
        rows.write.mode("append").parquet(os.path.join(self.path, f"{EPOCH}={epoch_id}"))
        if self.snapshot_every and epoch_id > 0 and epoch_id % self.snapshot_every == 0:
            self.snapshot(rows.sparkSession, epoch_id)

    def _latest_snapshot(self, spark: SparkSession) -> int | None:
        done = [
            int(name.split("=", 1)[1])
            for name in _child_names(spark, self.snapshot_path)
            if name.startswith("upto=") and "_SUCCESS" in _child_names(spark, f"{self.snapshot_path}/{name}")
        ]
        return max(done) if done else None

    def read(self, spark: SparkSession) -> DataFrame | None:
        """Current rows: per key, the value written by the latest micro-batch."""
        if not _child_names(spark, self.path):
            return None
        changes = spark.read.parquet(self.path)
        upto = self._latest_snapshot(spark)
        if upto is not None:
            base = spark.read.parquet(f"{self.snapshot_path}/upto={upto}").withColumn(EPOCH, F.lit(upto))
            changes = base.unionByName(changes.where(F.col(EPOCH) > upto))
        return latest_per_key(changes, self.key, [F.desc(EPOCH)]).drop(EPOCH)

    def snapshot(self, spark: SparkSession, epoch_id: int) -> None:
        """Write the table as of ``epoch_id`` whole (a replay appends identical rows)."""
        changes = spark.read.parquet(self.path).where(F.col(EPOCH) <= epoch_id)
        upto = self._latest_snapshot(spark)
        if upto is not None and upto >= epoch_id:
            return
        if upto is not None:
            base = spark.read.parquet(f"{self.snapshot_path}/upto={upto}").withColumn(EPOCH, F.lit(upto))
            changes = base.unionByName(changes.where(F.col(EPOCH) > upto))
        current = latest_per_key(changes, self.key, [F.desc(EPOCH)]).drop(EPOCH)
        current.write.mode("append").parquet(f"{self.snapshot_path}/upto={epoch_id}")


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process everything and stop."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    return query


def upsert_stream(
    updates: DataFrame,
    table: ChangelogTable,
    checkpoint: str,
    available_now: bool = True,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a stream that writes each micro-batch's updated keys into ``table``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        table.write_batch(transform(batch) if transform else batch, epoch_id)

    writer = updates.writeStream.outputMode("update").foreachBatch(write).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
