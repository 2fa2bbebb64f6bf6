"""Invoice reconciliation: each portal invoice beside its active ERP ledger version.

Stages:

* ``erp_status_dictionary`` - the invoice status slice of the code dictionary.
* ``supplier_mapping`` - per freelancer, the highest supplier id in the portal's
  supplier log and the latest sync dates, each maximum taken on its own.
* ``invoice_supplier_link`` - the mapping attached to each invoice.
* ``invoice_erp_match`` - history versions matched by number and mapped supplier;
  active matches and unmatched invoices are kept, so an invoice whose matches are
  all inactive disappears and two active versions give two rows.
* ``invoice_status_decode`` and ``invoice_amounts_timeline`` - labels and values.
* ``invoice_reconciliation`` - all of the above, 23 columns, sorted by invoice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink import config as C
from ledgerlink.config import DEFAULT_SETTINGS, Settings
from ledgerlink.functions import normalize_invoice_number
from ledgerlink.operators import code_domain, left_join_spread
from ledgerlink.operators.joins import right_salt_column

FID = "freelancer_id"

RECONCILIATION_COLUMNS = [
    "erp_invoice_number", "portal_invoice_id", "erp_technical_invoice_id", "freelancer_id",
    "mapped_supplier_id", "erp_actual_supplier_id", "supplier_sync_date",
    "supplier_last_update", "erp_invoice_code", "portal_status_id", "erp_status_code",
    "erp_status_label", "rejection_reason", "amount_net", "amount_gross", "currency",
    "portal_invoice_date", "portal_created_date", "erp_received_date", "erp_due_date",
    "erp_payment_date", "is_draft", "is_erp_record_active",
]

# History columns carried through the match, renamed to their output names.
HISTORY_COLUMNS = {
    "history_id": "history_id",
    "invoice_id": "invoice_id",
    "version_no": "version_no",
    "supplier_id": "erp_actual_supplier_id",
    "supplier_invoice_number": "__erp_number",
    "invoice_code": "erp_invoice_code",
    "status_code": "erp_status_code",
    "rejection_reason": "rejection_reason",
    "total_amount_excl_tax": "amount_net",
    "total_amount_incl_tax": "amount_gross",
    "currency_id": "currency",
    "received_date": "erp_received_date",
    "due_date": "erp_due_date",
    "payment_date": "erp_payment_date",
    "active": "is_erp_record_active",
}


def erp_status_dictionary(code_lookup: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return code_domain(code_lookup, settings.invoice_status_domain, "status_code", "status_description")


def supplier_mapping(portal_log: DataFrame) -> DataFrame:
    """Highest supplier id and latest sync dates per freelancer (NULL its own group).

    The three maxima are independent, so the dates may come from other rows than
    the id. Supplier ids are numeric, so 10 ranks above 9.
    """
    return (
        portal_log.where(F.col("log_type") == C.LOG_ERP_SUPPLIER)
        .groupBy(FID)
        .agg(
            F.max("erp_supplier_id").alias("supplier_id"),
            F.max("created_date").alias("erp_created_date"),
            F.max("updated_date").alias("erp_updated_date"),
        )
    )


def link_suppliers(portal_invoice: DataFrame, mapping: DataFrame) -> DataFrame:
    """Every portal invoice column plus the mapped supplier and its sync dates."""
    m = mapping.where(F.col(FID).isNotNull()).select(
        F.col(FID).alias("__mapped_freelancer"),
        F.col("supplier_id").alias("mapped_supplier_id"),
        F.col("erp_created_date").alias("supplier_sync_date"),
        F.col("erp_updated_date").alias("supplier_last_update"),
    )
    return left_join_spread(
        portal_invoice, m, [(FID, "__mapped_freelancer")], "portal_invoice_id"
    ).drop("__mapped_freelancer")


def invoice_supplier_link(portal_invoice: DataFrame, portal_log: DataFrame) -> DataFrame:
    return link_suppliers(portal_invoice, supplier_mapping(portal_log)).select(
        "portal_invoice_id", FID, "mapped_supplier_id", "supplier_sync_date", "supplier_last_update"
    )


def _history(erp_invoice_history: DataFrame, number: Column | None = None) -> DataFrame:
    cols = [F.col(src).alias(dst) for src, dst in HISTORY_COLUMNS.items()]
    if number is not None:
        cols.append(number.alias("__erp_number_key"))
    return erp_invoice_history.select(*cols)


def keep_active_or_unmatched(matched: DataFrame) -> DataFrame:
    """Active matched versions, versions without an invoice id, and unmatched invoices."""
    return matched.where((F.col("is_erp_record_active") == 1) | F.col("invoice_id").isNull())


def match_history(
    linked: DataFrame, erp_invoice_history: DataFrame, normalized: bool = False, collation: str | None = None
) -> DataFrame:
    """Left-join history versions on invoice number and mapped supplier; keep active ones.

    An invoice keeps its matched versions that are active or have no invoice id; an
    invoice with no matching version at all appears once with NULL ERP columns; an
    invoice whose matching versions all fail the test disappears.

    Only the versions that can survive are shuffled at full width. Whether an
    unmatched invoice disappears is decided by a second left join with the narrow,
    distinct ``(number, supplier)`` keys of the whole history. Both joins use the
    same keys (and the same NULL-key salt), so the invoice side is shuffled once.

    Numbers are compared as stored, in a Spark ``collation``, or ``normalized``.
    """
    if normalized or collation:
        key = normalize_invoice_number if normalized else lambda number: F.collate(number, collation)
        left = linked.withColumn("__number_key", key("erp_invoice_number"))
        hist = _history(erp_invoice_history, key("supplier_invoice_number"))
        pairs = [("__number_key", "__erp_number_key"), ("mapped_supplier_id", "erp_actual_supplier_id")]
    else:
        left = linked
        hist = _history(erp_invoice_history)
        pairs = [("erp_invoice_number", "__erp_number"), ("mapped_supplier_id", "erp_actual_supplier_id")]
    survivors = keep_active_or_unmatched(hist).withColumn("__kept", F.lit(True))
    number_key, supplier_key = pairs[0][1], pairs[1][1]
    known = hist.select(
        right_salt_column(F.col(number_key)),
        F.col(number_key).alias("__known_number"),
        F.col(supplier_key).alias("__known_supplier"),
    ).distinct().withColumn("__known", F.lit(True))
    with_kept = left_join_spread(left, survivors, pairs, "portal_invoice_id", keep_salt=True)
    known_pairs = [(pairs[0][0], "__known_number"), (pairs[1][0], "__known_supplier")]
    with_known = left_join_spread(
        with_kept, known, known_pairs, "portal_invoice_id", salted=True, right_salted=True
    )
    out = with_known.where(F.col("__kept").isNotNull() | F.col("__known").isNull())
    return out.drop(
        "__kept", "__known", "__known_number", "__known_supplier", "__number_key", "__erp_number_key",
        "__erp_number",
    )


def matched_invoices(
    portal_invoice: DataFrame, portal_log: DataFrame, erp_invoice_history: DataFrame, collation: str | None = None
) -> DataFrame:
    linked = link_suppliers(portal_invoice, supplier_mapping(portal_log))
    return match_history(linked, erp_invoice_history, collation=collation)


def invoice_erp_match(
    portal_invoice: DataFrame, portal_log: DataFrame, erp_invoice_history: DataFrame
) -> DataFrame:
    return matched_invoices(portal_invoice, portal_log, erp_invoice_history).select(
        "portal_invoice_id", "history_id", "invoice_id", "erp_actual_supplier_id",
        "is_erp_record_active",
    )


def decode_status(matched: DataFrame, code_lookup: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Label each row's ERP status; no label gives NULL, a repeated code one row per label."""
    dictionary = erp_status_dictionary(code_lookup, settings).select(
        F.col("status_code").alias("__status_code"),
        F.col("status_description").alias("erp_status_label"),
    )
    return matched.join(
        dictionary, matched["erp_status_code"] == dictionary["__status_code"], "left"
    ).drop("__status_code")


def invoice_status_decode(
    portal_invoice: DataFrame,
    portal_log: DataFrame,
    erp_invoice_history: DataFrame,
    code_lookup: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    matched = matched_invoices(portal_invoice, portal_log, erp_invoice_history)
    return decode_status(matched, code_lookup, settings).select(
        "portal_invoice_id", "history_id", F.col("status_id").alias("portal_status_id"),
        "erp_status_code", "erp_status_label", "rejection_reason",
    )


def invoice_amounts_timeline(
    portal_invoice: DataFrame, portal_log: DataFrame, erp_invoice_history: DataFrame
) -> DataFrame:
    matched = matched_invoices(portal_invoice, portal_log, erp_invoice_history)
    return matched.select(
        "portal_invoice_id", "history_id", "amount_net", "amount_gross", "currency",
        F.col("invoice_date").alias("portal_invoice_date"),
        F.col("created_date").alias("portal_created_date"),
        "erp_received_date", "erp_due_date", "erp_payment_date", "is_draft",
        "is_erp_record_active",
    )


def reconciliation_rows(
    portal_invoice: DataFrame,
    portal_log: DataFrame,
    erp_invoice_history: DataFrame,
    code_lookup: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """The 23 reconciliation columns, unsorted."""
    matched = matched_invoices(portal_invoice, portal_log, erp_invoice_history, settings.invoice_number_collation)
    return lay_out(matched, code_lookup, settings)


def lay_out(matched: DataFrame, code_lookup: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Matched invoices with their status labels, in the columns of the reconciliation."""
    return decode_status(matched, code_lookup, settings).select(
        "erp_invoice_number", "portal_invoice_id", "erp_technical_invoice_id", FID,
        "mapped_supplier_id", "erp_actual_supplier_id", "supplier_sync_date",
        "supplier_last_update", "erp_invoice_code",
        F.col("status_id").alias("portal_status_id"), "erp_status_code", "erp_status_label",
        "rejection_reason", "amount_net", "amount_gross", "currency",
        F.col("invoice_date").alias("portal_invoice_date"),
        F.col("created_date").alias("portal_created_date"),
        "erp_received_date", "erp_due_date", "erp_payment_date", "is_draft",
        "is_erp_record_active",
    )


def invoice_reconciliation(
    portal_invoice: DataFrame,
    portal_log: DataFrame,
    erp_invoice_history: DataFrame,
    code_lookup: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    ordered: bool = True,
) -> DataFrame:
    out = reconciliation_rows(portal_invoice, portal_log, erp_invoice_history, code_lookup, settings)
    return out.orderBy("portal_invoice_id", "erp_invoice_code", "erp_status_label") if ordered else out
