"""Current version of every ERP invoice, upserted from the history stream.

The state store keeps, per invoice, the greatest ``(version_no, valid_from,
history_id)`` seen with its columns, so an older version arriving late never
replaces a newer one and the table does not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlink.sources.schemas import ERP_INVOICE_HISTORY
from ledgerlink.streaming.common import ChangelogTable, stream_table, upsert_stream

CURRENT_COLUMNS = [
    "invoice_id", "history_id", "version_no", "supplier_id", "supplier_invoice_number",
    "status_code", "active", "valid_from",
]


def _finish(rows: DataFrame) -> DataFrame:
    return rows.select("invoice_id", *[F.col(f"v.{c}").alias(c) for c in CURRENT_COLUMNS[1:]])


def start_erp_current_stream(
    spark: SparkSession,
    history_path: str,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    history = stream_table(spark, history_path, ERP_INVOICE_HISTORY, max_files_per_trigger)
    newest = history.where(F.col("invoice_id").isNotNull()).groupBy("invoice_id").agg(
        F.max(F.struct(
            "version_no", "valid_from", "history_id", "supplier_id", "supplier_invoice_number",
            "status_code", "active",
        )).alias("v")
    )
    return upsert_stream(newest, ChangelogTable(table_path, ["invoice_id"]), checkpoint, available_now, _finish)


def read_erp_current(spark: SparkSession, table_path: str) -> DataFrame:
    current = ChangelogTable(table_path, ["invoice_id"]).read(spark)
    if current is None:
        schema = ("invoice_id bigint, history_id bigint, version_no int, supplier_id bigint, "
                  "supplier_invoice_number string, status_code string, active int, valid_from timestamp_ntz")
        return spark.createDataFrame([], schema)
    return current.select(*CURRENT_COLUMNS)
