"""Periods of portal activity per freelancer, kept current from the log stream.

A late row may join two sessions, however late it comes, so no watermark can close one.
The stream counts each log row once and keeps, for each freelancer and day with activity,
the first and last time and the counts. Rows of one day are never far enough apart to be
in two sessions, so sessions follow from these days alone when the table is read, for any
quiet time of a day or more.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlink import config as C
from ledgerlink.sources.schemas import PORTAL_LOG
from ledgerlink.streaming.common import ChangelogTable, stream_table, upsert_stream

FID = "freelancer_id"
KEY = [FID, "day"]


def active_days(log: DataFrame) -> DataFrame:
    """First and last time and counts per freelancer and day; works on streams too."""
    rows = log.where(F.col(FID).isNotNull()).select(FID, "log_id", "log_type", "created_date").dropDuplicates(["log_id"])
    return rows.groupBy(FID, F.to_date("created_date").alias("day")).agg(
        F.min("created_date").alias("first"), F.max("created_date").alias("last"), F.count(F.lit(1)).alias("log_rows"),
        *(F.count(F.when(F.col("log_type") == kind, 1)).alias(name)
          for name, kind in (("timesheets", C.LOG_TIMESHEET), ("invoices", C.LOG_INVOICE))),
    )


def sessions(days: DataFrame, quiet: timedelta = timedelta(days=90)) -> DataFrame:
    """Days joined into sessions; one starts ``quiet`` or more after the last row before."""
    if quiet < timedelta(days=1):
        raise ValueError("sessions are told apart by a quiet time of a day or more")
    by_day = Window.partitionBy(FID).orderBy("day")
    new = F.coalesce(F.col("first") - F.lag("last").over(by_day) >= F.lit(quiet), F.lit(True))
    numbered = days.withColumn("new", new.cast("int")).withColumn("session", F.sum("new").over(by_day))
    return numbered.groupBy(FID, "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        *(F.sum(c).alias(c) for c in ("log_rows", "timesheets", "invoices")),
    ).drop("session")


def start_sessions_stream(
    spark: SparkSession, log_path: str, table_path: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    log = stream_table(spark, log_path, PORTAL_LOG, max_files_per_trigger)
    return upsert_stream(active_days(log), ChangelogTable(table_path, KEY), checkpoint, available_now)


def read_sessions(spark: SparkSession, table_path: str, quiet: timedelta = timedelta(days=90)) -> DataFrame:
    """The sessions of all rows that the stream has taken so far, open ones included."""
    days = ChangelogTable(table_path, KEY).read(spark)
    if days is None:
        days = active_days(spark.createDataFrame([], PORTAL_LOG.schema))
    return sessions(days, quiet)
