"""Validation of the raw inputs before the jobs run.

Loading already enforces the declared schemas (missing columns fail, stored types
are cast). ``raw_input_validation`` then lists, row by row, what the jobs should
not consume: NULLs in columns that must be filled, repeated keys where a key must
be unique, log rows that share a log id but differ, and references that resolve
to no parent row. ``quarantine_split`` separates the clean rows of one table from
the quarantined ones, so the two can be written side by side.

Every check is a filter, an aggregation by key or an anti-join, so the report is
computed in parallel over whole tables.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink.session import checkpoint_root
from ledgerlink.sources import Tables
from ledgerlink.sources.schemas import ALL_TABLES, TableSpec

FID = "freelancer_id"
REPORT = "table_name string, row_key string, reason string"

# Child column -> parent table and column, and whether a NULL reference is quarantined
# (it is where jobs join on it; a NULL approver only marks a top approver).
REFERENCES: tuple[tuple[str, str, str, str, bool], ...] = (
    ("internal_record", FID, "worker_profile", FID, True),
    ("document_info", FID, "worker_profile", FID, True),
    ("portal_log", FID, "worker_profile", FID, True),
    ("portal_invoice", FID, "worker_profile", FID, True),
    ("hr_worker", FID, "worker_profile", FID, False),
    ("bank_account", "internal_record_id", "internal_record", "internal_record_id", False),
    ("address", "internal_record_id", "internal_record", "internal_record_id", False),
    ("worker_profile", "approver_id", "hr_worker", FID, False),
    ("hr_worker", "approver_id", "hr_worker", FID, False),
)

def row_key(spec: TableSpec) -> Column:
    """The row's key columns as text, joined by ':'."""
    return F.concat_ws(":", *[F.col(c).cast("string") for c in spec.key])


def _report(df: DataFrame, spec: TableSpec, reason: Column) -> DataFrame:
    return df.select(
        F.lit(spec.name).alias("table_name"), row_key(spec).alias("row_key"), reason.alias("reason")
    )


def null_checks(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per row and required column that is NULL."""
    reasons = F.array(*[F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in spec.required])
    found = df.select(*spec.key, F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("__reason"))
    return _report(found, spec, F.col("__reason"))


def duplicate_key_checks(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows whose unique key occurs more than once (every copy is reported)."""
    keyed = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in spec.key]))
    repeated = keyed.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1)
    return _report(keyed.join(repeated.select(*spec.key), list(spec.key), "left_semi"), spec,
                   F.lit("duplicate key"))


def conflicting_copies(portal_log: DataFrame) -> DataFrame:
    """Log rows whose log id is shared by a row with other values."""
    spec = ALL_TABLES["portal_log"]
    fingerprint = F.struct(*[F.col(c) for c in spec.column_names])  # NULLs count as values
    hashed = portal_log.where(F.col("log_id").isNotNull()).withColumn("__h", fingerprint)
    conflicts = hashed.groupBy("log_id").agg(F.countDistinct("__h").alias("__v")).where(F.col("__v") > 1)
    return _report(hashed.join(conflicts.select("log_id"), "log_id", "left_semi"), spec,
                   F.lit("conflicting copies"))


def reference_checks(tables: Tables) -> list[DataFrame]:
    out = []
    for child, col, parent, pcol, null_is_error in REFERENCES:
        spec = ALL_TABLES[child]
        rows = tables.get(child)
        parents = tables.get(parent).select(F.col(pcol).alias(col)).where(F.col(col).isNotNull()).distinct()
        broken = rows.where(F.col(col).isNotNull()).join(parents, col, "left_anti")
        out.append(_report(broken, spec, F.lit(f"no {parent}.{pcol} for {col}")))
        if null_is_error and col not in spec.required:
            out.append(_report(rows.where(F.col(col).isNull()), spec, F.lit(f"null {col}")))
    return out


def raw_input_validation(tables: Tables) -> DataFrame:
    """Every quarantined row of every input, with the reason.

    The pending ledger is checked where the source has one; all other inputs are required.
    """
    parts: list[DataFrame] = []
    for name, spec in ALL_TABLES.items():
        if name == "erp_invoice_pending" and not tables.has(name):
            continue
        df = tables.get(name)
        parts.append(null_checks(df, spec))
        if spec.unique:
            parts.append(duplicate_key_checks(df, spec))
    parts.append(conflicting_copies(tables.get("portal_log")))
    parts.extend(reference_checks(tables))
    return reduce(lambda a, b: a.unionByName(b), parts)


def quarantine_split(df: DataFrame, spec: TableSpec, report: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)`` rows of one table given the validation report."""
    keys = report.where(F.col("table_name") == spec.name).select("row_key").distinct()
    with_key = df.withColumn("__row_key", row_key(spec))
    clean = with_key.join(keys.withColumnRenamed("row_key", "__row_key"), "__row_key", "left_anti")
    held = with_key.join(keys.withColumnRenamed("row_key", "__row_key"), "__row_key", "left_semi")
    return clean.drop("__row_key"), held.drop("__row_key")


def quarantine(tables: Tables) -> dict[str, DataFrame]:
    """The validation report and, for each input, its clean and its quarantined rows."""
    report = tables.spark.read.schema(REPORT).parquet(_stored(raw_input_validation(tables)))
    parts = {"report": report}
    for name, spec in ALL_TABLES.items():
        if tables.has(name):
            parts[f"{name}_clean"], parts[f"{name}_quarantined"] = quarantine_split(tables.get(name), spec, report)
    return parts


def _stored(report: DataFrame) -> str:
    """The report is needed twice for each input, so it is computed once and written."""
    path = f"{checkpoint_root(report.sparkSession).rstrip('/')}/validation-{uuid.uuid4().hex}"
    report.write.parquet(path)
    return path
