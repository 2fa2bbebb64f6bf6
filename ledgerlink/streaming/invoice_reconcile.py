"""Reconcile portal invoices as they arrive.

Each new portal invoice goes through the same plan as the batch reconciliation:
stream-static joins with the supplier mapping, the ERP history and the status
dictionary, which are read whole. Rows are appended to a Parquet table by the file
sink, whose commit log makes every micro-batch land exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlink.config import DEFAULT_SETTINGS, Settings
from ledgerlink.plans.invoices import reconciliation_rows
from ledgerlink.sources.schemas import PORTAL_INVOICE
from ledgerlink.streaming.common import stream_table


def start_invoice_reconcile_stream(
    spark: SparkSession,
    invoice_path: str,
    portal_log: DataFrame,
    erp_invoice_history: DataFrame,
    code_lookup: DataFrame,
    table_path: str,
    checkpoint: str,
    settings: Settings = DEFAULT_SETTINGS,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    invoices = stream_table(spark, invoice_path, PORTAL_INVOICE, max_files_per_trigger)
    rows = reconciliation_rows(invoices, portal_log, erp_invoice_history, code_lookup, settings)
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_reconciled(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path)
