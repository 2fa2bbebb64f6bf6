"""Per-freelancer portal flags kept current from the portal log stream.

The stream keeps, per freelancer, the running maximum of every flag and date in
Spark's checkpointed state store and emits the keys each micro-batch changed. A
maximum ignores repeats and arrival order, so the table always equals the batch
flags over every row seen so far, whatever the batching and however late rows come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlink.functions import zero_if_null
from ledgerlink.plans.workers import FLAG_DATES, FLAG_NAMES, flag_aggregate
from ledgerlink.sources.schemas import PORTAL_LOG
from ledgerlink.streaming.common import ChangelogTable, stream_table, upsert_stream

FID = "freelancer_id"

FLAG_TABLE_COLUMNS = [
    FID, "is_corporate_entity_registered", "is_activity_logged", "is_invoiced",
    "is_erp_synced", "is_erp_requested", "is_experience_verified",
    "are_compliance_docs_submitted", "is_tos_accepted", "has_active_alerts",
    "erp_last_created_date", "erp_updated_date", "tos_acceptance_date",
]


def _finish(rows: DataFrame) -> DataFrame:
    return rows.select(
        FID,
        *[zero_if_null(f).cast("int").alias(f) for f in FLAG_TABLE_COLUMNS[1:10]],
        *[F.col(d) for d in FLAG_DATES],
    )


def start_log_flags_stream(
    spark: SparkSession,
    log_path: str,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream that upserts flags by freelancer into ``table_path``."""
    log = stream_table(spark, log_path, PORTAL_LOG, max_files_per_trigger)
    running = flag_aggregate(log.where(F.col(FID).isNotNull()))
    return upsert_stream(running, ChangelogTable(table_path, [FID]), checkpoint, available_now, _finish)


def read_log_flags(spark: SparkSession, table_path: str) -> DataFrame:
    current = ChangelogTable(table_path, [FID]).read(spark)
    if current is None:
        return spark.createDataFrame([], _finish_schema(spark))
    return current.select(*FLAG_TABLE_COLUMNS)


def _finish_schema(spark: SparkSession):
    flags = ", ".join(f"{c} int" for c in FLAG_TABLE_COLUMNS[1:10])
    dates = ", ".join(f"{c} timestamp_ntz" for c in FLAG_TABLE_COLUMNS[10:])
    return f"{FID} bigint, {flags}, {dates}"


__all__ = ["start_log_flags_stream", "read_log_flags", "FLAG_TABLE_COLUMNS", "FLAG_NAMES"]
