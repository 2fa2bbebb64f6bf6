"""Command line: run jobs over a source folder and write their result tables.

    python -m ledgerlink worker_master --source /data/raw --target /data/out/worker_master
    python -m ledgerlink worker_master profile_features invoice_reconciliation \
        --source /data/raw --target /data/out

One job writes to ``--target``; several jobs run in one application and each writes
to ``<target>/<job>``. Each run replaces the one before for readers (see
``ledgerlink.sources.sinks``). With ``--database`` results become named tables instead.
Jobs with several results (``ledgerlink.jobs.PARTS``) write each to a folder or name of
its own. ``--source-databases WAREHOUSE STAGING`` reads inputs by name. Without
``--master`` the session takes its master and resources from ``spark-submit`` or the
cluster.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ledgerlink import jobs
from ledgerlink.session import build_session, shuffle_partitions_for
from ledgerlink.sources import CatalogTables, publish, write_table


def available_jobs() -> dict[str, object]:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="ledgerlink", description=__doc__.splitlines()[0])
    parser.add_argument(
        "job", nargs="+", choices=sorted(registry), metavar="JOB",
        help="one or more jobs, e.g. worker_master; any function of ledgerlink.jobs",
    )
    inputs = parser.add_mutually_exclusive_group(required=True)
    inputs.add_argument("--source", help="folder holding <table>.parquet inputs")
    inputs.add_argument(
        "--source-databases", nargs=2, metavar=("WAREHOUSE", "STAGING"), help="databases holding the inputs by name"
    )
    outputs = parser.add_mutually_exclusive_group(required=True)
    outputs.add_argument("--target", help="folder to write the result to")
    outputs.add_argument("--database", help="database in which to publish each result as a table named after its job")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    parser.add_argument(
        "--shuffle-partitions", default=None,
        help="a number, or 'auto' to size it from the bytes under --source",
    )
    args = parser.parse_args(argv)
    existing = SparkSession.getActiveSession()
    fixed = None if args.shuffle_partitions in (None, "auto") else int(args.shuffle_partitions)
    spark = build_session(f"ledgerlink-{'-'.join(args.job)}", args.master, fixed)
    if args.shuffle_partitions == "auto":
        if not args.source:
            parser.error("--shuffle-partitions auto needs --source")
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions_for(spark, args.source)))
    source = args.source or CatalogTables(spark, *args.source_databases)
    for job in args.job:
        parts = jobs.PARTS[job](spark, source) if job in jobs.PARTS else {"": registry[job](spark, source)}
        if args.database:
            publish({"_".join(filter(None, (job, part))): df for part, df in parts.items()}, args.database, fmt=args.format)
            continue
        target = args.target if len(args.job) == 1 else f"{args.target.rstrip('/')}/{job}"
        for part, df in parts.items():
            write_table(df, f"{target.rstrip('/')}/{part}".rstrip("/"), fmt=args.format)
    if existing is None:
        spark.stop()


if __name__ == "__main__":
    main()
