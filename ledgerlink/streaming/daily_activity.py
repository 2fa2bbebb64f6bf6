"""Daily portal activity per log type, kept current from the log stream.

Exact distinct counts must count a row that arrives months late and must not count
a repeated delivery twice, so no watermark can close a day. The stream therefore
deduplicates in Spark's checkpointed state store, in two branches over the same
rows: one keeps the first copy of each log id (each adds 1 to ``log_rows``), the
other the first row of each ``(day, type, freelancer)`` (each adds 1 to
``freelancers``). One streaming aggregation sums both per ``(activity_date,
log_type)`` and emits the days each micro-batch changed into a changelog table.

The deduplication state holds every log id and every day/type/freelancer triple
seen, partitioned by key across executors; use the RocksDB state store provider
(set by ``ledgerlink.session.build_session``) so it lives on local disk rather
than in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlink.sources.schemas import PORTAL_LOG
from ledgerlink.streaming.common import ChangelogTable, stream_table, upsert_stream

DAILY_KEY = ["activity_date", "log_type"]


def daily_counts(log: DataFrame) -> DataFrame:
    """Distinct log ids and distinct non-NULL freelancers per day and log type.

    Works on a stream (stateful deduplication) and on a batch DataFrame alike.
    """
    rows = log.select(
        F.to_date("created_date").alias("activity_date"), "log_type", "log_id", "freelancer_id"
    )
    first_copies = rows.dropDuplicates(["log_id"]).select(
        *DAILY_KEY, F.lit(1).alias("__row"), F.lit(0).alias("__worker")
    )
    first_workers = (
        rows.where(F.col("freelancer_id").isNotNull())
        .dropDuplicates(["activity_date", "log_type", "freelancer_id"])
        .select(*DAILY_KEY, F.lit(0).alias("__row"), F.lit(1).alias("__worker"))
    )
    return first_copies.unionByName(first_workers).groupBy(*DAILY_KEY).agg(
        F.sum("__row").cast("long").alias("log_rows"),
        F.sum("__worker").cast("long").alias("freelancers"),
    )


def start_daily_activity_stream(
    spark: SparkSession,
    log_path: str,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    log = stream_table(spark, log_path, PORTAL_LOG, max_files_per_trigger)
    return upsert_stream(daily_counts(log), ChangelogTable(table_path, DAILY_KEY), checkpoint, available_now)


def read_daily_activity(spark: SparkSession, table_path: str) -> DataFrame:
    current = ChangelogTable(table_path, DAILY_KEY).read(spark)
    if current is None:
        return spark.createDataFrame([], "activity_date date, log_type string, log_rows bigint, freelancers bigint")
    return current.select(F.col("activity_date").cast("date"), "log_type", "log_rows", "freelancers")
