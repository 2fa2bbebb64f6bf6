"""Reports over the reconciliation and the worker master.

These answer the questions the reconciliation raises but does not show: how each
invoice fares (including the ones the reconciliation drops), what the ERP holds
that the portal never reaches, how late payments are, and how far onboarding got
per unit. History is aggregated to one row per ``(invoice number, supplier)``
before it meets the invoices, so a match costs one row per key in the join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink import config as C
from ledgerlink.config import DEFAULT_SETTINGS
from ledgerlink.functions import day_diff, flag
from ledgerlink.operators import latest_by_end_time, left_join_spread
from ledgerlink.plans import invoices as inv
from ledgerlink.plans.workers import FLAG_NAMES

FID = "freelancer_id"


def _history_counts(erp_invoice_history: DataFrame) -> DataFrame:
    """Versions and active versions per (supplier, invoice number)."""
    return (
        erp_invoice_history.where(F.col("supplier_invoice_number").isNotNull() & F.col("supplier_id").isNotNull())
        .groupBy(
            F.col("supplier_invoice_number").alias("__number"),
            F.col("supplier_id").alias("__supplier"),
        )
        .agg(
            F.count(F.lit(1)).alias("matched_versions"),
            F.count(F.when(F.col("active") == 1, F.lit(1))).alias("active_versions"),
        )
    )


def with_match_status(portal_invoice: DataFrame, portal_log: DataFrame, erp_invoice_history: DataFrame) -> DataFrame:
    """Every portal invoice, all columns, with mapped supplier, match counts and outcome."""
    joined = left_join_spread(
        inv.link_suppliers(portal_invoice, inv.supplier_mapping(portal_log)),
        _history_counts(erp_invoice_history),
        [("erp_invoice_number", "__number"), ("mapped_supplier_id", "__supplier")],
        "portal_invoice_id",
    )
    counted = joined.withColumns({
        name: F.coalesce(name, F.lit(0)).cast("long") for name in ("matched_versions", "active_versions")
    })
    status = (
        F.when(F.col("erp_invoice_number").isNull(), "no_number")
        .when(F.col("mapped_supplier_id").isNull(), "no_supplier")
        .when(F.col("matched_versions") == 0, "unmatched")
        .when(F.col("active_versions") == 0, "inactive_only")
        .when(F.col("active_versions") == 1, "matched")
        .otherwise("multiple_active")
    )
    return counted.withColumn("match_status", status).drop("__number", "__supplier")


def invoice_match_status(portal_invoice: DataFrame, portal_log: DataFrame, erp_invoice_history: DataFrame) -> DataFrame:
    """Every portal invoice with its match counts and outcome."""
    return with_match_status(portal_invoice, portal_log, erp_invoice_history).select(
        "portal_invoice_id", FID, "mapped_supplier_id", "matched_versions", "active_versions", "match_status"
    )


def portal_keys(portal_invoice: DataFrame, portal_log: DataFrame) -> DataFrame:
    """Distinct (invoice number, mapped supplier) pairs the portal can reach."""
    linked = inv.link_suppliers(portal_invoice, inv.supplier_mapping(portal_log))
    return (
        linked.where(F.col("erp_invoice_number").isNotNull() & F.col("mapped_supplier_id").isNotNull())
        .select(F.col("erp_invoice_number").alias("supplier_invoice_number"),
                F.col("mapped_supplier_id").alias("supplier_id"))
        .distinct()
    )


def erp_only_invoices(erp_invoice_history: DataFrame, portal_invoice: DataFrame, portal_log: DataFrame) -> DataFrame:
    """Ledger invoices with an active version that no portal invoice reaches."""
    groups = (
        erp_invoice_history.where(F.col("supplier_invoice_number").isNotNull())
        .groupBy("supplier_id", "supplier_invoice_number")
        .agg(
            F.count(F.when(F.col("active") == 1, F.lit(1))).alias("active_versions"),
            F.max("received_date").alias("last_received_date"),
        )
        .where(F.col("active_versions") >= 1)
    )
    reached = portal_keys(portal_invoice, portal_log)
    return groups.join(reached, ["supplier_id", "supplier_invoice_number"], "left_anti").select(
        "supplier_id", "supplier_invoice_number", F.col("active_versions").cast("long"), "last_received_date"
    )


def supplier_mismatch_invoices(
    portal_invoice: DataFrame, portal_log: DataFrame, erp_invoice_history: DataFrame
) -> DataFrame:
    """Unmatched invoices that the ERP booked under another supplier id of the freelancer."""
    linked = inv.link_suppliers(portal_invoice, inv.supplier_mapping(portal_log)).select(
        "portal_invoice_id", FID, "erp_invoice_number", "mapped_supplier_id"
    )
    keys = (
        erp_invoice_history.groupBy("supplier_invoice_number", "supplier_id")
        .agg(F.count(F.lit(1)).alias("versions"))
    )
    matched_keys = keys.select(
        F.col("supplier_invoice_number").alias("erp_invoice_number"),
        F.col("supplier_id").alias("mapped_supplier_id"),
    )
    candidates = linked.where(F.col("erp_invoice_number").isNotNull()).join(
        matched_keys, ["erp_invoice_number", "mapped_supplier_id"], "left_anti"
    )
    supplier_ids = (
        portal_log.where((F.col("log_type") == C.LOG_ERP_SUPPLIER) & F.col(FID).isNotNull()
                         & F.col("erp_supplier_id").isNotNull())
        .select(FID, F.col("erp_supplier_id").alias("booked_supplier_id"))
        .distinct()
    )
    other = candidates.join(supplier_ids, FID, "inner").where(
        F.col("booked_supplier_id") != F.col("mapped_supplier_id")
    )
    booked = keys.select(
        F.col("supplier_invoice_number").alias("erp_invoice_number"),
        F.col("supplier_id").alias("booked_supplier_id"),
        "versions",
    )
    return other.join(booked, ["erp_invoice_number", "booked_supplier_id"], "inner").select(
        "portal_invoice_id", "mapped_supplier_id", "booked_supplier_id", F.col("versions").cast("long")
    )


def invoice_number_normalized_match(
    portal_invoice: DataFrame, portal_log: DataFrame, erp_invoice_history: DataFrame
) -> DataFrame:
    """As the exact match, with numbers compared ignoring case and trailing spaces."""
    linked = inv.link_suppliers(portal_invoice, inv.supplier_mapping(portal_log))
    return inv.match_history(linked, erp_invoice_history, normalized=True).select(
        "portal_invoice_id", "history_id", "invoice_id", "is_erp_record_active"
    )


def invoice_payment_timing(reconciliation: DataFrame) -> DataFrame:
    """Days from portal invoice date to ERP receipt, due date and payment."""
    rows = reconciliation.where(F.col("erp_received_date").isNotNull())
    pay, due = F.to_date("erp_payment_date"), F.to_date("erp_due_date")
    return rows.select(
        "portal_invoice_id", "erp_invoice_code",
        day_diff("erp_received_date", "portal_invoice_date").alias("days_to_receipt"),
        day_diff("erp_due_date", "portal_invoice_date").alias("days_to_due"),
        day_diff("erp_payment_date", "portal_invoice_date").alias("days_to_payment"),
        F.when(pay.isNull() | due.isNull(), F.lit(None).cast("int")).otherwise(flag(pay > due)).alias("paid_late"),
    )


def invoice_totals_by_status_currency(reconciliation: DataFrame) -> DataFrame:
    """Row counts and exact decimal totals per ERP status label and currency."""
    return (
        reconciliation.where(F.col("erp_status_code").isNotNull())
        .groupBy("erp_status_label", "currency")
        .agg(
            F.count(F.lit(1)).alias("invoice_rows"),
            F.sum("amount_net").cast("decimal(28,2)").alias("net_total"),
            F.sum("amount_gross").cast("decimal(28,2)").alias("gross_total"),
        )
    )


def onboarding_funnel_by_unit(master: DataFrame) -> DataFrame:
    """Distinct freelancers per unit, and how many have each flag on some row.

    Flags are first reduced to one row per (unit, freelancer), so each count is a
    plain sum instead of ten distinct counts.
    """
    per_worker = master.groupBy("business_unit", FID).agg(*[F.max(f).alias(f) for f in FLAG_NAMES])
    ordered_flags = [
        "is_corporate_entity_registered", "is_activity_logged", "is_invoiced", "is_erp_synced",
        "is_erp_requested", "is_experience_verified", "are_compliance_docs_submitted",
        "is_tos_accepted", "has_active_alerts",
    ]
    return per_worker.groupBy("business_unit").agg(
        F.count(F.lit(1)).alias("freelancers"),
        *[F.count(F.when(F.col(f) == 1, F.lit(1))).alias(f"n_{f}") for f in ordered_flags],
    )


def worker_counts_by_geography(master: DataFrame) -> DataFrame:
    """Distinct freelancers per unit, country, region and overall (a rollup)."""
    rows = master.select("region", "country_name", "business_unit", FID).distinct()
    rolled = rows.rollup("region", "country_name", "business_unit").agg(
        F.grouping_id().alias("__gid"), F.countDistinct(FID).alias("freelancers")
    )
    level = (
        F.when(F.col("__gid") == 0, "unit")
        .when(F.col("__gid") == 1, "country")
        .when(F.col("__gid") == 3, "region")
        .otherwise("total")
    )
    return rolled.select(level.alias("level"), "region", "country_name", "business_unit", "freelancers")


def invoiced_without_erp_sync(master: DataFrame) -> DataFrame:
    """In-scope freelancers invoicing in the portal but not synced as ERP suppliers."""
    return (
        master.groupBy(FID)
        .agg(
            F.max(flag((F.col("is_invoiced") == 1) & (F.col("is_erp_synced") == 0))).alias("__hit"),
            F.min("business_unit").alias("business_unit"),
            F.max("is_erp_requested").cast("int").alias("is_erp_requested"),
        )
        .where(F.col("__hit") == 1)
        .select(FID, "business_unit", "is_erp_requested")
    )


def profile_completeness(features: DataFrame) -> DataFrame:
    """In-scope freelancers missing an invoicing account, address or documents."""
    out = features.groupBy(FID).agg(
        F.max(flag(F.col("iban").isNull())).alias("missing_bank"),
        F.max(flag(F.col("address_line").isNull())).alias("missing_address"),
        F.max(flag(F.col("has_incorporation_doc") == 0)).alias("missing_incorporation"),
        F.max(flag(F.col("has_bank_verification_doc") == 0)).alias("missing_bank_verification"),
    )
    return out.where(
        (F.col("missing_bank") + F.col("missing_address") + F.col("missing_incorporation")
         + F.col("missing_bank_verification")) > 0
    )


def invoice_aging_buckets(erp_invoice_history: DataFrame, as_of: date = DEFAULT_SETTINGS.aging_as_of) -> DataFrame:
    """Unpaid active versions by days past due, per currency."""
    days = F.datediff(F.lit(as_of), F.to_date("due_date"))
    bucket = (
        F.when(days <= 0, "not_due")
        .when(days <= 30, "1-30")
        .when(days <= 60, "31-60")
        .when(days <= 90, "61-90")
        .otherwise("over_90")
    )
    return (
        erp_invoice_history.where(
            (F.col("active") == 1) & F.col("payment_date").isNull() & F.col("due_date").isNotNull()
        )
        .groupBy("currency_id", bucket.alias("bucket"))
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("total_amount_excl_tax").cast("decimal(28,2)").alias("net_total"),
        )
    )


def _uniform(key: str, seed: int):
    """A repeatable uniform draw in [0, 1) from the row key and the seed."""
    h = F.xxhash64(F.col(key), F.lit(seed))
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))


def stratified_sample(rows: DataFrame, stratum: str, key: str, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample with equal probability within each stratum, plus its lowest draw.

    Each row draws ``u`` from its key and the seed. Rows with ``u < fraction`` are
    kept, and so is the row with the smallest ``u`` of its stratum, so no stratum
    comes back empty. The minimum per stratum is a small aggregate joined back.
    """
    drawn = rows.withColumn("__u", _uniform(key, seed))
    firsts = drawn.groupBy(stratum).agg(F.min("__u").alias("__min_u"))
    return (
        drawn.join(firsts, stratum, "inner")
        .where((F.col("__u") < fraction) | (F.col("__u") == F.col("__min_u")))
        .select(*rows.columns)
    )


def invoice_audit_sample(match_status: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A repeatable stratified sample of portal invoices per match status."""
    rows = match_status.select("portal_invoice_id", "match_status")
    return stratified_sample(rows, "match_status", "portal_invoice_id", fraction, seed).select(
        "portal_invoice_id", "match_status"
    )


def duplicate_invoice_submissions(portal_invoice: DataFrame) -> DataFrame:
    """Invoice numbers a freelancer used on more than one portal invoice.

    Each such invoice can match the same ERP version, so the reconciliation repeats
    it and a payment may go out twice. Numbers are compared exactly.
    """
    return (
        portal_invoice.where(F.col(FID).isNotNull() & F.col("erp_invoice_number").isNotNull())
        .groupBy(FID, "erp_invoice_number")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.sort_array(F.collect_list("portal_invoice_id")).alias("portal_invoice_ids"),
        )
        .where(F.col("invoices") > 1)
    )


def supplier_sync_lag(portal_log: DataFrame) -> DataFrame:
    """Per freelancer who requested ERP supplier creation: days until the first sync.

    ``first_sync_date`` is NULL (and so is the lag) while no supplier was created.
    """
    request = F.col("log_type") == C.LOG_SUPPLIER_REQUEST
    synced = F.col("log_type") == C.LOG_ERP_SUPPLIER
    per = (
        portal_log.where(F.col(FID).isNotNull() & (request | synced))
        .groupBy(FID)
        .agg(
            F.min(F.when(request, F.col("created_date"))).alias("first_request_date"),
            F.min(F.when(synced, F.col("created_date"))).alias("first_sync_date"),
        )
        .where(F.col("first_request_date").isNotNull())
    )
    return per.withColumn("lag_days", day_diff("first_sync_date", "first_request_date"))


__all__ = [
    "with_match_status", "portal_keys", "invoice_match_status", "erp_only_invoices", "supplier_mismatch_invoices",
    "invoice_number_normalized_match", "invoice_payment_timing",
    "invoice_totals_by_status_currency", "onboarding_funnel_by_unit",
    "worker_counts_by_geography", "invoiced_without_erp_sync", "profile_completeness",
    "invoice_aging_buckets", "invoice_audit_sample", "stratified_sample",
    "duplicate_invoice_submissions", "supplier_sync_lag",
]


def audit_measures_by_month(
    match_status: DataFrame, reconciliation: DataFrame, worker_profile: DataFrame
) -> DataFrame:
    """Invoices per business unit and month, with shares found and paid, and comparisons.

    Takes the portal invoices with their match status, and the reconciliation. Drafts don't
    count. A unit has every month from its first to its last invoice; invoices of
    freelancers without a profile form a unit of their own.
    """
    units = latest_by_end_time(worker_profile.where(F.col(FID).isNotNull())).select(
        F.col(FID).alias("__worker"), F.upper(F.trim("business_unit")).alias("business_unit")
    )
    paid = reconciliation.where(F.col("erp_payment_date").isNotNull()).select("portal_invoice_id").distinct().withColumn("paid", F.lit(1))
    entered = match_status.where(~F.col("is_draft").eqNullSafe(1)).select(
        "portal_invoice_id", FID, F.trunc(F.to_date(F.coalesce("invoice_date", "created_date")), "month").alias("entered"),
        flag(F.col("match_status").isin("matched", "multiple_active")).alias("matched"),
    )
    counts = ["invoices", "matched_invoices", "paid_invoices"]
    monthly = (
        left_join_spread(entered.join(paid, "portal_invoice_id", "left"), units, [(FID, "__worker")], "portal_invoice_id")
        .groupBy("business_unit", "entered")
        .agg(F.count(F.lit(1)).alias("invoices"), F.sum("matched").alias("matched_invoices"), F.count("paid").alias("paid_invoices"))
    )
    # from here on a unit has one row a month at most
    following = F.lead("entered").over(Window.partitionBy("business_unit").orderBy("entered"))
    until = F.coalesce(F.add_months(following, -1), F.col("entered"))
    every_month = monthly.withColumn("until", until).withColumn("month", F.explode(F.sequence("entered", "until", F.expr("interval 1 month"))))
    filled = every_month.select(
        "business_unit", "month", *(F.when(F.col("month") == F.col("entered"), F.col(c)).otherwise(0).alias(c) for c in counts)
    )
    this_year = Window.partitionBy("business_unit", F.year("month")).orderBy("month")
    by_month = Window.partitionBy("business_unit").orderBy("month")
    return filled.select(
        "business_unit", "month", *counts,
        *(F.try_divide(f"{kind}_invoices", "invoices").alias(f"{kind}_share") for kind in ("matched", "paid")),
        F.sum("invoices").over(this_year).alias("invoices_to_date"), F.sum("matched_invoices").over(this_year).alias("matched_to_date"),
        F.coalesce(F.lag("invoices", 12).over(by_month), F.lit(0)).alias("invoices_last_year"),
    )
