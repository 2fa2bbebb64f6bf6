"""Spark session settings for running the jobs, and the shared checkpoint folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "ledgerlink",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with adaptive execution on; cluster settings win where already set.

    ``master`` and ``shuffle_partitions`` are for local runs; on a cluster leave
    them unset and size ``spark.sql.shuffle.partitions`` to the data (AQE then
    coalesces small partitions and splits skewed ones).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Streaming state (deduplication keys, running flags) on local disk, not the heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder that the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming progress store their state below it. It is
    the same folder in every session, so a restarted job finds its state again. A local
    session that names none uses ``_checkpoints`` in the SQL warehouse; on a cluster
    executors might not reach that, so there the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def state_folder(spark: SparkSession, job: str, source: str) -> str:
    """A folder below the checkpoint root for one job's durable state over one source.

    The source path is part of the name, so the same job over another input starts
    fresh while a rerun over the same input resumes where it stopped. So are the length
    and time of a single file: rewritten, it is another input.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(path) and (status := files.getFileStatus(path)).isFile():
        source = f"{source} {status.getLen()} {status.getModificationTime()}"
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark).rstrip('/')}/ledgerlink/{job}/{digest}"


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes stored under ``path`` (a file or a folder), from the file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def shuffle_partitions_for(
    spark: SparkSession, source_dir: str, target_bytes: int = 256 * 1024 * 1024
) -> int:
    """A starting shuffle partition count for jobs over ``source_dir``.

    One partition per ``target_bytes`` of (compressed) input, so that the largest
    shuffle's partitions fit in executor memory without spilling much; never fewer
    than the cluster's default parallelism. Adaptive
    execution then coalesces partitions that turn out small.
    """
    size = input_bytes(spark, source_dir)
    floor = spark.sparkContext.defaultParallelism
    return max(floor, -(-size // target_bytes))
