"""ERP invoices that got stuck: no new version for too long while still to be paid.

Both ledgers are read as one stream. Its state holds the versions of each invoice, which
are few, and each micro-batch writes those of the invoices it touched to a keyed table.
Whether a version is stalled depends on the one after it, or on the stream's clock, the
latest load time seen, so reports follow from the table whenever it is read: a new report
appears as soon as the clock allows it, and one that a late version disproves is gone.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlink.sources.schemas import ALL_TABLES, ERP_INVOICE_HISTORY
from ledgerlink.streaming.common import ChangelogTable, stream_table, upsert_stream

SETTLED = ("40", "90", "95")  # paid, rejected, cancelled


def invoice_versions(history: DataFrame, pending: DataFrame) -> DataFrame:
    """All versions of each invoice; rows without an invoice id only move the clock."""
    rows = history.withColumn("pending", F.lit(0)).unionByName(pending.withColumn("pending", F.lit(1)))
    settled = F.col("payment_date").isNotNull() | F.coalesce(F.col("status_code").isin(*SETTLED), F.lit(False))
    version = F.struct(
        "valid_from", "version_no", "history_id", "pending", "status_code", "supplier_id", settled.alias("settled")
    )
    return rows.groupBy("invoice_id").agg(
        F.max("valid_from").alias("latest"), F.collect_set(F.when(F.col("invoice_id").isNotNull(), version)).alias("versions")
    )


def stalled(invoices: DataFrame, wait: timedelta = timedelta(days=30)) -> DataFrame:
    """One row per version that stayed the latest for more than ``wait`` while unsettled."""
    clock = invoices.agg(F.max("latest")).first()[0]
    ordered = invoices.where(F.col("invoice_id").isNotNull()).select("invoice_id", F.array_sort("versions").alias("versions"))
    each = ordered.select("invoice_id", "versions", F.posexplode("versions").alias("place", "version")).select(
        "invoice_id", "version", F.get("versions", F.col("place") + 1).getField("valid_from").alias("resumed_at")
    )
    until = F.coalesce(F.col("resumed_at"), F.lit(clock).cast("timestamp_ntz"))
    return each.where(~F.col("version.settled") & (until - F.col("version.valid_from") > F.lit(wait))).select(
        "invoice_id", F.col("version.valid_from").alias("stalled_since"), "resumed_at", "version.status_code", "version.supplier_id"
    )


def start_stalled_stream(
    spark: SparkSession, history_path: str, pending_path: str, table_path: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    history = stream_table(spark, history_path, ERP_INVOICE_HISTORY, max_files_per_trigger)
    pending = stream_table(spark, pending_path, ALL_TABLES["erp_invoice_pending"], max_files_per_trigger)
    return upsert_stream(invoice_versions(history, pending), ChangelogTable(table_path, ["invoice_id"]), checkpoint, available_now)


def read_stalled(spark: SparkSession, table_path: str, wait: timedelta = timedelta(days=30)) -> DataFrame:
    """The reports that hold for everything the stream has taken so far."""
    invoices = ChangelogTable(table_path, ["invoice_id"]).read(spark)
    if invoices is None:
        none = spark.createDataFrame([], ERP_INVOICE_HISTORY.schema)
        invoices = invoice_versions(none, none)
    return stalled(invoices, wait)
