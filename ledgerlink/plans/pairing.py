"""Portal invoices and ERP invoices paired one to one, and what stays open on either side.

Three rules are tried in turn: the exact number with the mapped supplier, the technical
ERP id, and a similar number under any supplier id of the freelancer. A rule pairs two
invoices only if neither has another open candidate under it.

Under each rule an invoice has a few keys, and candidates are invoices that share one. They
are counted per key, so a number that thousands of invoices carry costs one row for each
of them; their pairs are never listed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink.operators.graph import cut
from ledgerlink.plans.invoices import link_suppliers, supplier_mapping
from ledgerlink.plans.linking import supplier_owners
from ledgerlink.plans.payables import latest_bookings

FID = "freelancer_id"
PID = "portal_invoice_id"
KEY = ["of", "text"]
DETAILS = ["supplier_id", "status_code", "total_amount_incl_tax", "currency_id"]


def _letters_and_digits(number: str) -> Column:
    return F.regexp_replace(F.lower(number), r"[^\p{L}\p{Nd}]+", "")


def _with_keys(rows: DataFrame, of: str, text: str | None, row_id: str) -> DataFrame:
    """``row_id`` with its key; rows without one have no candidates."""
    value = F.col(text) if text else F.lit("")
    return rows.select(row_id, F.col(of).alias("of"), value.alias("text")).where(F.col("of").isNotNull() & F.col("text").isNotNull())


def _shared_keys(entered: DataFrame, booked: DataFrame) -> DataFrame:
    """Keys on both sides, with the number of invoices on each and one ERP invoice."""
    sides = entered.select(*KEY, PID, F.lit(None).cast("long").alias("invoice_id")).unionByName(
        booked.select(*KEY, F.lit(None).cast("long").alias(PID), "invoice_id")
    )
    counts = sides.groupBy(*KEY).agg(
        F.count(PID).alias("entered"), F.count("invoice_id").alias("booked"), F.max("invoice_id").alias("invoice_id")
    )
    return counts.where("entered > 0 and booked > 0")


def _only_candidates(entered: DataFrame, booked: DataFrame) -> DataFrame:
    """Pairs that are each other's only candidate; an ERP invoice has one key at most."""
    found = entered.join(_shared_keys(entered, booked), KEY).groupBy(PID).agg(
        F.sum("booked").alias("booked"), F.max("entered").alias("entered"), F.max("invoice_id").alias("invoice_id")
    )
    return found.where("booked = 1 and entered = 1").select(PID, "invoice_id")


def _similar_keys(entered: DataFrame, owners: DataFrame) -> DataFrame:
    """Each invoice's bare number under every supplier id of its freelancer."""
    return _with_keys(entered.where("bare != ''").join(owners, FID), "supplier_id", "bare", PID)


def _open_candidates(entered: DataFrame, booked: DataFrame, owners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per unpaired invoice of each side, how many of the other side fit under any rule.

    Equal numbers are also similar unless nothing remains of them, so each pair of invoices
    shares one key under these two rules. A technical id leads to one ERP invoice, which is
    added where the numbers have not met it.
    """
    ours = _similar_keys(entered, owners).unionByName(
        _with_keys(entered.where("bare = ''").withColumn("exact", F.concat(F.lit(" "), "number")), "mapped_supplier_id", "exact", PID)
    )
    text = F.when(F.col("bare") != "", F.col("bare")).otherwise(F.concat(F.lit(" "), "number"))
    theirs = _with_keys(booked.withColumn("either", text), "supplier_id", "either", "invoice_id")
    shared = _shared_keys(ours, theirs).drop("invoice_id")
    by_id = (
        entered.select(PID, F.col("erp_technical_invoice_id").alias("invoice_id"))
        .join(booked.select("invoice_id", F.col("supplier_id").alias("of"), text.alias("text")), "invoice_id")
        .join(ours, [PID, *KEY], "left_anti")
    )

    def total(by_key: DataFrame, count: str, row_id: str) -> DataFrame:
        parts = by_key.join(shared, KEY).select(row_id, F.col(count).alias("n")).unionByName(by_id.select(row_id, F.lit(1).alias("n")))
        return parts.groupBy(row_id).agg(F.sum("n").alias("open_candidates"))

    return total(ours, "booked", PID), total(theirs, "entered", "invoice_id")


def invoice_pairing(
    portal_invoice: DataFrame, portal_log: DataFrame, erp_invoice_history: DataFrame, erp_invoice_pending: DataFrame
) -> DataFrame:
    """Every portal invoice and every ERP invoice exactly once, paired or open.

    ERP invoices are those of both ledgers together, each with its latest version.
    ``open_candidates`` tells how many invoices of the other side an open one could still
    belong to.
    """
    linked = link_suppliers(portal_invoice, supplier_mapping(portal_log))
    values = [FID, "mapped_supplier_id", "erp_technical_invoice_id", F.col("erp_invoice_number").alias("number")]
    entered = cut(
        linked.groupBy(PID).agg(F.min(F.struct(*values)).alias("row")).select(PID, "row.*")
        .withColumn("bare", _letters_and_digits("number"))
    )
    booked = cut(
        latest_bookings(erp_invoice_history, erp_invoice_pending)
        .select("invoice_id", F.col("supplier_invoice_number").alias("number"), *DETAILS)
        .withColumn("bare", _letters_and_digits("number"))
    )
    owners = cut(supplier_owners(portal_log))
    rules = {
        "number": lambda ours, theirs: (
            _with_keys(ours, "mapped_supplier_id", "number", PID), _with_keys(theirs, "supplier_id", "number", "invoice_id")
        ),
        "technical_id": lambda ours, theirs: (
            _with_keys(ours, "erp_technical_invoice_id", None, PID), _with_keys(theirs, "invoice_id", None, "invoice_id")
        ),
        "similar_number": lambda ours, theirs: (
            _similar_keys(ours, owners), _with_keys(theirs.where("bare != ''"), "supplier_id", "bare", "invoice_id")
        ),
    }
    pairs = []
    ours, theirs = entered, booked
    for rule, keys in rules.items():
        found = cut(_only_candidates(*keys(ours, theirs)))
        pairs.append(found.withColumn("rule", F.lit(rule)))
        ours, theirs = ours.join(found, PID, "left_anti"), theirs.join(found, "invoice_id", "left_anti")

    open_ours, open_theirs = _open_candidates(ours, theirs, owners)
    paired = reduce(DataFrame.unionByName, pairs).join(booked, "invoice_id").withColumn("open_candidates", F.lit(0))
    parts = [paired, theirs.join(open_theirs, "invoice_id", "left"), ours.select(PID).join(open_ours, PID, "left")]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.select(
        PID, "invoice_id", "rule", F.coalesce("open_candidates", F.lit(0)).cast("long").alias("open_candidates"), *DETAILS
    )
