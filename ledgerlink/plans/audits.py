"""Data quality checks on the raw inputs.

Each check answers a question the reconciliation depends on: are hub units
configured, are keys unique where jobs assume so, do references resolve, are
ledger amounts consistent. Counts are pre-aggregated by key before any join, so a
key that owns a large share of a table costs one row per task in the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink import config as C
from ledgerlink.config import DEFAULT_SETTINGS, Settings
from ledgerlink.functions import is_live, normalize_iban

FID = "freelancer_id"


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def soft_delete_filter(bank_account: DataFrame, document_info: DataFrame, portal_log: DataFrame) -> DataFrame:
    """Live rows of the soft-deletable sources, each under its own NULL policy."""
    bank = bank_account.where(is_live("is_disabled", null_is_live=True)).select(
        F.lit("bank_account").alias("source"), F.col("bank_information_id").alias("row_id")
    )
    docs = document_info.where(is_live("is_disabled", null_is_live=False)).select(
        F.lit("document_info").alias("source"), F.col("document_id").alias("row_id")
    )
    alerts = portal_log.where(
        (F.col("log_type") == C.LOG_NOTIFICATION) & is_live("is_deleted", null_is_live=False)
    ).select(F.lit("notification").alias("source"), F.col("log_id").alias("row_id"))
    return _union_all([bank, docs, alerts])


def hub_unit_check(spark: SparkSession, business_unit: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each configured hub: missing, inactive, listed more than once, or ok."""
    hubs = spark.createDataFrame([(h,) for h in settings.hubs], "business_unit_code string")
    counts = business_unit.groupBy("business_unit_code").agg(
        F.count(F.lit(1)).alias("unit_rows"),
        F.count(F.when(F.col("is_active_entity") == 1, F.lit(1))).alias("active_rows"),
    )
    out = hubs.join(counts, "business_unit_code", "left").select(
        "business_unit_code",
        F.coalesce("unit_rows", F.lit(0)).cast("long").alias("unit_rows"),
        F.coalesce("active_rows", F.lit(0)).cast("long").alias("active_rows"),
    )
    status = (
        F.when(F.col("unit_rows") == 0, "missing")
        .when(F.col("active_rows") == 0, "inactive")
        .when(F.col("unit_rows") > 1, "duplicate")
        .otherwise("ok")
    )
    return out.withColumn("status", status)


def _repeated_keys(df: DataFrame, table: str, *key: str) -> DataFrame:
    """Keys without NULLs that occur more than once; several columns are joined by a colon."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    return (
        df.where(present).groupBy(*key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.concat_ws(":", *(F.col(c).cast("string") for c in key)).alias("key_value"),
            "row_count",
        )
    )


def duplicate_key_report(
    hr_worker: DataFrame,
    hr_applicant: DataFrame,
    business_unit: DataFrame,
    code_lookup: DataFrame,
    portal_log: DataFrame,
) -> DataFrame:
    """Natural keys occurring more than once where the jobs assume them unique."""
    return _union_all([
        _repeated_keys(hr_worker, "hr_worker", FID),
        _repeated_keys(hr_applicant, "hr_applicant", "internal_profile_id"),
        _repeated_keys(business_unit, "business_unit", "business_unit_code"),
        _repeated_keys(code_lookup, "code_lookup", "tdesc_name", "code"),
        _repeated_keys(portal_log, "portal_log", "log_id"),
    ])


def multi_active_profiles(worker_profile: DataFrame) -> DataFrame:
    """Freelancers with two or more active versions, which multiply master rows."""
    return (
        worker_profile.where((F.col("is_active") == 1) & F.col(FID).isNotNull())
        .groupBy(FID)
        .agg(
            F.count(F.lit(1)).alias("active_versions"),
            F.sort_array(F.collect_list("system_key")).alias("system_keys"),
        )
        .where(F.col("active_versions") >= 2)
    )


def grain_check(master: DataFrame) -> DataFrame:
    """Freelancers on more than one worker master row."""
    return (
        master.groupBy(FID)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct("system_key").alias("distinct_system_keys"),
        )
        .where(F.col("row_count") >= 2)
    )


def _orphans(child: DataFrame, child_name: str, ref: str, parent: DataFrame, parent_name: str, key: str) -> DataFrame:
    """Counts of one reference check; children are counted per value before the join."""
    per_value = child.groupBy(F.col(ref).alias("__ref")).agg(F.count(F.lit(1)).alias("__n"))
    parents = parent.select(F.col(key).alias("__ref")).where(F.col("__ref").isNotNull()).distinct()
    parents = parents.withColumn("__found", F.lit(True))
    joined = per_value.join(parents, "__ref", "left")
    return joined.agg(
        F.coalesce(F.sum(F.when(F.col("__ref").isNotNull(), F.col("__n"))), F.lit(0)).alias("child_rows"),
        F.coalesce(
            F.sum(F.when(F.col("__ref").isNotNull() & F.col("__found").isNull(), F.col("__n"))), F.lit(0)
        ).alias("orphan_rows"),
        F.coalesce(F.sum(F.when(F.col("__ref").isNull(), F.col("__n"))), F.lit(0)).alias("null_rows"),
    ).select(
        F.lit(child_name).alias("child"), F.lit(parent_name).alias("parent"),
        F.col("child_rows").cast("long"), F.col("orphan_rows").cast("long"), F.col("null_rows").cast("long"),
    )


def orphan_references(
    worker_profile: DataFrame,
    hr_worker: DataFrame,
    internal_record: DataFrame,
    bank_account: DataFrame,
    address: DataFrame,
    document_info: DataFrame,
    portal_log: DataFrame,
    portal_invoice: DataFrame,
) -> DataFrame:
    """Children whose freelancer, record or approver reference has no parent row."""
    wp_fid = "worker_profile.freelancer_id"
    checks = [
        (internal_record, "internal_record.freelancer_id", FID, worker_profile, wp_fid, FID),
        (document_info, "document_info.freelancer_id", FID, worker_profile, wp_fid, FID),
        (portal_log, "portal_log.freelancer_id", FID, worker_profile, wp_fid, FID),
        (portal_invoice, "portal_invoice.freelancer_id", FID, worker_profile, wp_fid, FID),
        (hr_worker, "hr_worker.freelancer_id", FID, worker_profile, wp_fid, FID),
        (bank_account, "bank_account.internal_record_id", "internal_record_id", internal_record,
         "internal_record.internal_record_id", "internal_record_id"),
        (address, "address.internal_record_id", "internal_record_id", internal_record,
         "internal_record.internal_record_id", "internal_record_id"),
        (worker_profile, "worker_profile.approver_id", "approver_id", hr_worker, "hr_worker.freelancer_id", FID),
        (hr_worker, "hr_worker.approver_id", "approver_id", hr_worker, "hr_worker.freelancer_id", FID),
    ]
    return _union_all([_orphans(*c) for c in checks])


def erp_amount_anomalies(erp_invoice_history: DataFrame) -> DataFrame:
    """Active versions with gross below net, negative net, no currency or no amount."""
    net, gross, cur = F.col("total_amount_excl_tax"), F.col("total_amount_incl_tax"), F.col("currency_id")
    problems = F.array(
        F.when(gross < net, F.lit("gross_below_net")),
        F.when(net < 0, F.lit("negative_net")),
        F.when(cur.isNull() | (F.trim(cur) == ""), F.lit("missing_currency")),
        F.when(net.isNull() | gross.isNull(), F.lit("missing_amount")),
    )
    return (
        erp_invoice_history.where(F.col("active") == 1)
        .select("history_id", "supplier_id", "supplier_invoice_number",
                F.filter(problems, lambda p: p.isNotNull()).alias("problems"))
        .where(F.size("problems") > 0)
    )


def shared_bank_accounts(bank_account: DataFrame, internal_record: DataFrame) -> DataFrame:
    """Account numbers registered for two or more freelancers (spacing and case ignored)."""
    owners = internal_record.where(F.col(FID).isNotNull()).select("internal_record_id", FID)
    accounts = bank_account.select("internal_record_id", normalize_iban("iban").alias("iban")).where(
        F.col("iban").isNotNull()
    )
    linked = accounts.join(owners, "internal_record_id", "left")
    per_pair = linked.groupBy("iban", FID).agg(F.count(F.lit(1)).alias("__rows"))
    return (
        per_pair.groupBy("iban")
        .agg(
            F.count(F.col(FID)).alias("freelancers"),
            F.sort_array(F.collect_list(F.col(FID))).alias("freelancer_ids"),
            F.sum("__rows").alias("accounts"),
        )
        .where(F.col("freelancers") >= 2)
        .select("iban", "freelancers", "freelancer_ids", F.col("accounts").cast("long"))
    )


def portal_log_dedup(portal_log: DataFrame) -> DataFrame:
    """One copy of each log row; rows sharing a log id are identical deliveries."""
    return portal_log.dropDuplicates(["log_id"])


def late_log_rows(portal_log: DataFrame, max_lag_hours: int = 24) -> DataFrame:
    """Distinct log rows ingested more than ``max_lag_hours`` after their event."""
    late = portal_log.where(
        F.col("ingested_at") > F.col("created_date") + F.make_dt_interval(hours=F.lit(max_lag_hours))
    ).select(FID, "log_id", "log_type", "created_date", "ingested_at")
    lag = F.col("ingested_at") - F.col("created_date")  # of local times, so clock changes don't count
    lag_hours = (F.extract(F.lit("DAY"), lag) * 24 + F.extract(F.lit("HOUR"), lag)).cast("long")
    return late.dropDuplicates(["log_id"]).select(
        "log_id", "log_type", FID, "created_date", "ingested_at", lag_hours.alias("lag_hours")
    )


def key_counts(table: DataFrame, name: str, key: str) -> DataFrame:
    """One row on ``table``: its rows, distinct keys, keys on several rows, and null keys."""
    rows = table.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n"))
    known = F.col("key").isNotNull()
    return rows.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
        F.count("key").alias("key_count"),
        F.count(F.when(known & (F.col("n") > 1), 1)).alias("repeated_keys"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("null_keys"),
    ).select(F.lit(name).alias("table_name"), "*")
