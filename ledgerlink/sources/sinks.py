"""Writing job results so that each run replaces the one before, without deleting anything.

Every run is a new, uniquely named folder ``<target>/_runs/run=<time>-<id>``; earlier runs
are never touched. Two ways lead to the latest complete run:

* by name: :func:`publish` switches a catalog name to the run once it is complete. A plain
  ``spark.table(name)`` then gives that run's rows only, and a run that stops before the
  switch changes nothing.
* by folder: :func:`read_result` takes the latest run that Spark has committed
  (``_SUCCESS``). Spark skips ``_runs`` when it lists a folder, so reading the target
  itself fails instead of mixing several runs.

A sorted result is written after its global sort, so the part files of a run are in key
order. Old runs stay until a retention process outside the jobs removes them.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

RUNS = "_runs"
RUN_PREFIX = "run="


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_table(df: DataFrame, target: str, *, fmt: str = "parquet") -> str:
    """Write ``df`` as a new run under ``target`` and return the run's folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    run = f"{target.rstrip('/')}/{RUNS}/{RUN_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").format(fmt).save(run)
    return run


def latest_run(spark: SparkSession, target: str) -> str | None:
    """The folder of the latest complete run under ``target``, if any."""
    runs_folder = f"{target.rstrip('/')}/{RUNS}"
    fs, hpath = _fs_and_path(spark, runs_folder)
    if not fs.exists(hpath):
        return None
    runs = sorted(
        (status.getPath().getName() for status in fs.listStatus(hpath)
         if status.isDirectory() and status.getPath().getName().startswith(RUN_PREFIX)),
        reverse=True,
    )
    for name in runs:
        folder = f"{runs_folder}/{name}"
        marker_fs, marker = _fs_and_path(spark, f"{folder}/_SUCCESS")
        if marker_fs.exists(marker):
            return folder
    return None


def read_result(spark: SparkSession, target: str, *, fmt: str = "parquet") -> DataFrame:
    """The latest complete run written to ``target``."""
    run = latest_run(spark, target)
    if run is None:
        raise FileNotFoundError(f"no complete run under {target}")
    return spark.read.format(fmt).load(run)



def quoted(*names: str) -> str:
    """A catalog name from its parts, each in backticks."""
    return ".".join(f"`{name.replace('`', '``')}`" for name in names)


def publish(results: dict[str, DataFrame], database: str, *, fmt: str = "parquet") -> None:
    """Write each result and then give it its name in ``database``.

    No name is switched before all results are written, so readers see one whole run. The
    names are views of the run folders: replacing one is a single change in the catalog,
    and readers that started on the earlier run finish on it. They last as long as the
    session's catalog does; with a metastore, other applications see them too.
    """
    if not results:
        return
    spark = next(iter(results.values())).sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    place = spark.catalog.getDatabase(quoted(database)).locationUri
    runs = {name: write_table(df, f"{place}/{name}", fmt=fmt) for name, df in results.items()}
    for name, run in runs.items():
        spark.sql(f"CREATE OR REPLACE VIEW {quoted(database, name)} AS SELECT * FROM {fmt}.{quoted(run)}")
