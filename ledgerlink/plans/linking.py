"""Links between portal invoices and the ERP that the exact match by number misses.

* ``invoice_number_typos`` - numbers one typing error apart.
* ``invoice_supplier_in_force`` - the supplier id that held on the invoice's date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink import config as C
from ledgerlink.functions import normalize_invoice_number
from ledgerlink.operators import left_join_spread
from ledgerlink.operators.asof import latest_as_of
from ledgerlink.plans.invoices import invoice_supplier_link
from ledgerlink.plans.payables import both_ledgers

FID = "freelancer_id"


def supplier_owners(portal_log: DataFrame) -> DataFrame:
    """Each freelancer with every supplier id logged for them, once."""
    return (
        portal_log.where((F.col("log_type") == C.LOG_ERP_SUPPLIER) & F.col(FID).isNotNull() & F.col("erp_supplier_id").isNotNull())
        .select(FID, F.col("erp_supplier_id").alias("supplier_id")).distinct()
    )


def one_deleted(text: Column) -> Column:
    """The text itself and every text that leaves out one of its characters, once each."""
    places = F.sequence(F.lit(1), F.char_length(text))
    left_out = F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text))))
    return F.array_distinct(F.array_append(left_out, text))


def one_error_apart(a: Column, b: Column) -> Column:
    """One character inserted, left out or replaced, or two neighbours swapped."""
    distance = F.levenshtein(a, b)
    places = F.sequence(F.lit(1), F.greatest(F.char_length(a) - 1, F.lit(1)))
    swapped = F.exists(places, lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
        F.substring(a, i + 2, F.char_length(a)),
    ) == b)
    return (distance == 1) | ((distance == 2) & (F.char_length(a) == F.char_length(b)) & swapped)


def invoice_number_typos(
    portal_invoice: DataFrame, portal_log: DataFrame, erp_invoice_history: DataFrame, erp_invoice_pending: DataFrame
) -> DataFrame:
    """Portal invoices missing in the ERP beside ERP invoices one typing error away.

    Compared are, for each freelancer, invoices whose number no ERP row of theirs has and
    ERP rows (of both ledgers, under any of their supplier ids) whose number no invoice of
    theirs has; case and trailing spaces don't count. Two numbers one error apart always
    agree after leaving out at most one character of each, so they meet in an index of
    such shortened numbers and not all pairs are compared.
    """
    def numbered(df: DataFrame, column: str) -> DataFrame:
        return df.withColumn("key", normalize_invoice_number(column)).where(F.coalesce(F.col("key"), F.lit("")) != "")

    entered = numbered(portal_invoice.where(F.col(FID).isNotNull()), "erp_invoice_number").select(
        FID, "key", "portal_invoice_id", "erp_invoice_number"
    )
    booked = (
        numbered(both_ledgers(erp_invoice_history, erp_invoice_pending), "supplier_invoice_number")
        .groupBy("supplier_id", "supplier_invoice_number", "key")
        .agg(F.count(F.lit(1)).alias("versions"), F.min("received_date").alias("first_received_date"))
        .join(supplier_owners(portal_log), "supplier_id")
    )
    missing = entered.join(booked.select(FID, "key"), [FID, "key"], "left_anti")
    unclaimed = booked.join(entered.select(FID, "key"), [FID, "key"], "left_anti").withColumnRenamed("key", "erp_key")
    meeting = missing.withColumn("short", F.explode(one_deleted(F.col("key")))).join(
        unclaimed.withColumn("short", F.explode(one_deleted(F.col("erp_key")))), [FID, "short"]
    )
    columns = [
        "portal_invoice_id", "supplier_id", "supplier_invoice_number", "erp_invoice_number", "versions", "first_received_date",
    ]
    return meeting.where(one_error_apart(F.col("key"), F.col("erp_key"))).select(*columns).dropDuplicates(columns[:3])


def invoice_supplier_in_force(portal_invoice: DataFrame, portal_log: DataFrame, erp_invoice_history: DataFrame) -> DataFrame:
    """Each invoice's supplier id as logged last before its date, beside the mapped one.

    For both ids also the number of ledger versions under the invoice's exact number. The
    date is the invoice date, or the day of entry without one.
    """
    invoices = portal_invoice.select(
        "portal_invoice_id", FID, "erp_invoice_number", F.coalesce("invoice_date", "created_date").alias("moment")
    )
    suppliers = portal_log.where((F.col("log_type") == C.LOG_ERP_SUPPLIER) & F.col("erp_supplier_id").isNotNull())
    in_force = latest_as_of(
        invoices, "portal_invoice_id", suppliers, FID, "moment", "created_date", "log_id", ["erp_supplier_id", "created_date"]
    ).select(
        "portal_invoice_id", F.col("erp_supplier_id").alias("in_force_supplier_id"), F.col("created_date").alias("in_force_since")
    )
    linked = (
        invoices.select("portal_invoice_id", "erp_invoice_number")
        .join(in_force, "portal_invoice_id")
        .join(invoice_supplier_link(portal_invoice, portal_log).select("portal_invoice_id", "mapped_supplier_id"), "portal_invoice_id")
    )
    versions = erp_invoice_history.groupBy("supplier_invoice_number", "supplier_id").agg(F.count(F.lit(1)).alias("n"))
    for kind in ("in_force", "mapped"):
        counted = versions.select(
            F.col("supplier_invoice_number").alias("number"), F.col("supplier_id").alias("supplier"), F.col("n").alias(f"{kind}_versions")
        )
        pairs = [("erp_invoice_number", "number"), (f"{kind}_supplier_id", "supplier")]
        linked = left_join_spread(linked, counted, pairs, "portal_invoice_id").drop("number", "supplier")
    return linked.select(
        "portal_invoice_id", "in_force_supplier_id", "in_force_since", "mapped_supplier_id",
        *(F.coalesce(f"{kind}_versions", F.lit(0)).alias(f"{kind}_versions") for kind in ("in_force", "mapped")),
    )
