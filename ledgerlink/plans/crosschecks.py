"""Checks across portal, HR and ERP: activity against invoices, ids against numbers,
one audit row per freelancer, and the file of suppliers still to be created.

Every source is reduced to one row per key before it is joined, so repeated log or HR
rows change no count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink import config as C
from ledgerlink.functions import flag
from ledgerlink.operators import latest_by_end_time
from ledgerlink.plans.reports import with_match_status
from ledgerlink.plans.workers import erp_request_flag, erp_supplier_sync

FID = "freelancer_id"


def _count(condition: Column) -> Column:
    return F.count(F.when(condition, F.lit(1)))


def activity_invoice_reconciliation(
    portal_log: DataFrame, portal_invoice: DataFrame, erp_invoice_history: DataFrame
) -> DataFrame:
    """Per freelancer and month: timesheets logged, invoices entered and found in the ERP.

    ``finding`` names the first problem: no invoice for an active month, an invoice
    without activity, or an invoice that the ERP doesn't hold as active.
    """
    def month(day: Column) -> Column:
        return F.trunc(F.to_date(day), "month").alias("month")

    nothing = F.lit(0).cast("long")
    activity = (
        portal_log.where((F.col("log_type") == C.LOG_TIMESHEET) & F.col(FID).isNotNull())
        .groupBy(FID, month(F.col("created_date")))
        .agg(F.countDistinct("log_id").alias("timesheets"))
        .select(FID, "month", "timesheets", nothing.alias("invoices"), nothing.alias("erp_invoices"))
    )
    entered = portal_invoice.where(F.col(FID).isNotNull() & ~F.col("is_draft").eqNullSafe(1))
    invoiced = (
        with_match_status(entered, portal_log, erp_invoice_history)
        .groupBy(FID, month(F.coalesce("invoice_date", "created_date")))
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            _count(F.col("match_status").isin("matched", "multiple_active")).alias("erp_invoices"),
        )
        .select(FID, "month", nothing.alias("timesheets"), "invoices", "erp_invoices")
    )
    sums = activity.unionByName(invoiced).groupBy(FID, "month").agg(
        *(F.sum(c).alias(c) for c in ("timesheets", "invoices", "erp_invoices"))
    )
    finding = (
        F.when(F.col("invoices") == 0, "not_invoiced")
        .when(F.col("timesheets") == 0, "no_activity")
        .when(F.col("erp_invoices") < F.col("invoices"), "missing_in_erp")
        .otherwise("ok")
    )
    return sums.withColumn("finding", finding)


def technical_id_match_audit(
    portal_invoice: DataFrame, portal_log: DataFrame, erp_invoice_history: DataFrame
) -> DataFrame:
    """Whether an invoice's technical ERP id and its number lead to the same ledger rows.

    One row per portal invoice with a technical id. ``recovered`` invoices are those that
    only the id finds; ``conflict`` means that id and number lead to different rows.
    """
    invoices = with_match_status(
        portal_invoice.where(F.col("erp_technical_invoice_id").isNotNull()), portal_log, erp_invoice_history
    ).select(
        "portal_invoice_id", "erp_technical_invoice_id", "erp_invoice_number", "mapped_supplier_id",
        F.col("matched_versions").alias("number_versions"),
    )
    by_id = (
        erp_invoice_history.where(F.col("invoice_id").isNotNull())
        .groupBy(F.col("invoice_id").alias("erp_technical_invoice_id"), "supplier_invoice_number", "supplier_id")
        .agg(F.count(F.lit(1)).alias("versions"))
    )
    number = F.coalesce(F.col("supplier_invoice_number") == F.col("erp_invoice_number"), F.lit(False))
    supplier = F.coalesce(F.col("supplier_id") == F.col("mapped_supplier_id"), F.lit(False))
    found = invoices.join(by_id, "erp_technical_invoice_id", "left").groupBy(
        "portal_invoice_id", "erp_technical_invoice_id", "number_versions"
    ).agg(
        F.coalesce(F.sum("versions"), F.lit(0)).cast("long").alias("id_versions"),
        F.max(number & supplier).alias("same_row"), F.max(number).alias("same_number"), F.max(supplier).alias("same_supplier"),
    )
    has_id, has_number = F.col("id_versions") > 0, F.col("number_versions") > 0
    outcome = (
        F.when(F.col("same_row"), "agree").when(has_id & has_number, "conflict")
        .when(has_id, "recovered").when(has_number, "number_only").otherwise("missing")
    )
    return found.select(
        "portal_invoice_id", "erp_technical_invoice_id", "id_versions", "number_versions", outcome.alias("outcome"),
        flag(has_id & ~F.col("same_number")).alias("number_differs"),
        flag(has_id & ~F.col("same_supplier")).alias("supplier_differs"),
    )


def freelancer_reconciliation_report(
    master: DataFrame, features: DataFrame, match_status: DataFrame, reconciliation: DataFrame
) -> DataFrame:
    """One audit row per in-scope freelancer: units, key flags, documents and invoices.

    Takes the results of the worker master, the profile features, the match status and
    the reconciliation. Freelancers without invoices have zero counts.
    """
    flags = ["is_activity_logged", "is_erp_synced", "is_erp_requested"]
    documents = ["has_incorporation_doc", "has_bank_verification_doc"]
    workers = master.groupBy(FID).agg(
        F.sort_array(F.collect_set("business_unit")).alias("business_units"), *(F.max(c).alias(c) for c in flags)
    )
    details = features.groupBy(FID).agg(
        F.max(flag(F.col("iban").isNotNull())).alias("has_bank_account"),
        F.max(flag(F.col("address_line").isNotNull())).alias("has_billing_address"),
        *(F.max(c).alias(c) for c in documents),
    )
    matched, inactive = F.col("match_status").isin("matched", "multiple_active"), F.col("match_status") == "inactive_only"
    entered = match_status.where(F.col(FID).isNotNull()).groupBy(FID).agg(
        F.count(F.lit(1)).alias("portal_invoices"), _count(matched).alias("matched_invoices"),
        _count(inactive).alias("inactive_invoices"), _count(~(matched | inactive)).alias("unmatched_invoices"),
    )
    paid = reconciliation.where(F.col(FID).isNotNull() & F.col("erp_payment_date").isNotNull()).groupBy(FID).agg(
        F.countDistinct("portal_invoice_id").alias("paid_invoices"), F.max("erp_payment_date").alias("last_payment_date")
    )
    counts = ["portal_invoices", "matched_invoices", "inactive_invoices", "unmatched_invoices", "paid_invoices"]
    found = ["has_bank_account", "has_billing_address", *documents]
    return workers.join(details, FID, "left").join(entered, FID, "left").join(paid, FID, "left").select(
        FID, "business_units", *(F.col(c).cast("int").alias(c) for c in flags),
        *(F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in found),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts), "last_payment_date",
    )


def erp_supplier_creation_file(
    portal_log: DataFrame, worker_profile: DataFrame, bank: DataFrame, address: DataFrame, documents: DataFrame
) -> DataFrame:
    """Freelancers requested as ERP suppliers but not yet synced, with what they lack.

    ``bank``, ``address`` and ``documents`` are the results of the latest bank account,
    the latest billing address and the document flags. ``missing`` is empty for records
    that are ready to be created.
    """
    waiting = erp_request_flag(portal_log).select(FID).join(erp_supplier_sync(portal_log), FID, "left_anti")
    profile = latest_by_end_time(worker_profile.where(F.col(FID).isNotNull())).select(
        FID, "first_name", "last_name", "primary_email", F.lit(True).alias("known")
    )
    documents = documents.where(F.col(FID).isNotNull())

    def blank(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit("")).rlike(r"(?U)\A\s*\z")

    lacking = {
        "profile": F.col("known").isNull(), "email": blank("primary_email"),
        "bank_account": blank("iban"), "address": blank("address_line"),
    }
    records = waiting
    for part in (profile, bank, address, documents):
        records = records.join(part, FID, "left")
    return records.select(
        FID, "first_name", "last_name", "primary_email", "bank_name", "bic", "iban", "banking_system",
        "address_line", "zip_code", "city", "country",
        *(F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ("has_incorporation_doc", "has_bank_verification_doc")),
        F.array_compact(F.array(*(F.when(test, F.lit(name)) for name, test in lacking.items()))).alias("missing"),
    )


def creation_file_parts(records: DataFrame) -> dict[str, DataFrame]:
    """Complete records for the ERP's supplier creation, and the others with what they lack."""
    complete = F.size("missing") == 0
    return {"complete": records.where(complete).drop("missing"), "incomplete": records.where(~complete)}
