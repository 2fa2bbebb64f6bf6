"""An invoice reconciliation kept up to date by redoing only the invoices that changed.

A kept reconciliation is a folder with the result rows and, for everything that they
depend on, a narrow table of prints: one row per invoice, freelancer, ledger key and status
code. The next run makes new prints in one pass over each input, compares them with the
kept ones, and matches only those invoices again whose inputs differ. Inputs may gain,
change or lose rows; the earlier inputs themselves are not needed any more.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.config import DEFAULT_SETTINGS, Settings
from ledgerlink.operators.graph import cut
from ledgerlink.plans import invoices as inv

FID = "freelancer_id"
PID = "portal_invoice_id"
PRINTS = ("invoices", "suppliers", "versions", "labels")


class Inputs(NamedTuple):
    portal_invoice: DataFrame
    portal_log: DataFrame
    erp_invoice_history: DataFrame
    code_lookup: DataFrame


def prints(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row per key whose values stay the same as long as the key's rows do, in any order."""
    values = [F.col(c) for c in columns]
    missing = [c.isNull() for c in values]  # hashes skip nulls, so where they are counts too
    sums = [F.sum(F.xxhash64(F.lit(seed), *values, *missing).cast("decimal(20,0)")).alias(f"sum_{seed}") for seed in (1, 2)]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), *sums)


def _write_prints(inputs: Inputs, folder: str, settings: Settings) -> None:
    used = [c for c in inv.HISTORY_COLUMNS if c not in ("history_id", "version_no")]
    dictionary = inv.erp_status_dictionary(inputs.code_lookup, settings)
    tables = {
        "invoices": prints(inputs.portal_invoice, [PID], inputs.portal_invoice.columns),
        "suppliers": inv.supplier_mapping(inputs.portal_log).where(F.col(FID).isNotNull()),
        "versions": prints(inputs.erp_invoice_history, ["supplier_id", "supplier_invoice_number"], used),
        "labels": prints(dictionary, ["status_code"], dictionary.columns),
    }
    for name in PRINTS:
        tables[name].write.parquet(f"{folder}/{name}")


def _match(portal_invoice: DataFrame, inputs: Inputs, suppliers: DataFrame, settings: Settings) -> DataFrame:
    matched = inv.match_history(
        inv.link_suppliers(portal_invoice, suppliers), inputs.erp_invoice_history, collation=settings.invoice_number_collation
    )
    return inv.lay_out(matched, inputs.code_lookup, settings)


def keep(inputs: Inputs, folder: str, settings: Settings = DEFAULT_SETTINGS) -> None:
    """Reconcile all invoices and keep the result, with its prints, in the new ``folder``."""
    spark = inputs.portal_invoice.sparkSession
    _write_prints(inputs, folder, settings)
    _match(inputs.portal_invoice, inputs, spark.read.parquet(f"{folder}/suppliers"), settings).write.parquet(f"{folder}/rows")


def read_kept(spark: SparkSession, folder: str) -> DataFrame:
    """The reconciliation kept in ``folder``, unsorted."""
    return spark.read.parquet(f"{folder}/rows")


def _changed(before: DataFrame, now: DataFrame, *keys: str) -> DataFrame:
    """Keys that only one side has, or whose values differ; each side has a key once."""
    both = before.unionByName(now).groupBy(*before.columns).agg(F.count(F.lit(1)).alias("__sides"))
    return both.where(F.col("__sides") == 1).select(*keys).distinct()


def _affected(inputs: Inputs, kept: str, folder: str, same_number) -> DataFrame:
    """Ids of invoices with a change in their own row, supplier, ledger versions or label."""
    spark = inputs.portal_invoice.sparkSession
    changed = {
        name: _changed(spark.read.parquet(f"{kept}/{name}"), spark.read.parquet(f"{folder}/{name}"), *keys)
        for name, keys in zip(PRINTS, ([PID], [FID], ["supplier_id", "supplier_invoice_number"], ["status_code"]))
    }
    entered = inputs.portal_invoice.select(PID, FID, "erp_invoice_number")
    linked = inv.link_suppliers(entered, spark.read.parquet(f"{folder}/suppliers"))
    in_ledger = same_number(F.col("erp_invoice_number"), F.col("supplier_invoice_number")) & (
        F.col("mapped_supplier_id") == F.col("supplier_id")
    )
    relabelled = read_kept(spark, kept).join(changed["labels"], F.col("erp_status_code") == F.col("status_code"), "left_semi")
    found = [
        changed["invoices"],
        entered.join(changed["suppliers"], FID, "left_semi").select(PID),
        linked.join(changed["versions"], in_ledger, "left_semi").select(PID),
        relabelled.select(PID),
    ]
    return reduce(DataFrame.unionByName, found).distinct()


def compare(before: DataFrame, now: DataFrame) -> DataFrame:
    """``portal_invoice_id, change, rows_before, rows_now`` of invoices whose rows differ.

    Rows are compared over all columns as multisets; null equals null.
    """
    counts = [F.sum(name).alias(name) for name in ("rows_before", "rows_now")]
    sides = before.select("*", F.lit(1).alias("rows_before"), F.lit(0).alias("rows_now")).unionByName(
        now.select("*", F.lit(0).alias("rows_before"), F.lit(1).alias("rows_now"))
    )
    rows = sides.groupBy(*before.columns).agg(*counts)
    differs = F.max(F.col("rows_before") != F.col("rows_now")).alias("differs")
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_now") == 0, "removed").otherwise("changed")
    return rows.groupBy(PID).agg(*counts, differs).where("differs").select(PID, change.alias("change"), "rows_before", "rows_now")


def update(inputs: Inputs, kept: str, folder: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Bring the reconciliation in ``kept`` up to date in the new ``folder``; returns what changed.

    Afterwards ``folder`` holds what :func:`keep` would have written for ``inputs``. Both
    runs need the same settings.
    """
    spark = inputs.portal_invoice.sparkSession

    def same_number(a: Column, b: Column) -> Column:
        collation = settings.invoice_number_collation
        return F.collate(a, collation) == F.collate(b, collation) if collation else a == b

    _write_prints(inputs, folder, settings)
    affected = cut(_affected(inputs, kept, folder, same_number))
    again = inputs.portal_invoice.join(affected, PID, "left_semi")
    numbers = again.select("erp_invoice_number").distinct()
    versions = inputs.erp_invoice_history.join(
        numbers, same_number(F.col("supplier_invoice_number"), F.col("erp_invoice_number")), "left_semi"
    )
    redone = _match(again, inputs._replace(erp_invoice_history=versions), spark.read.parquet(f"{folder}/suppliers"), settings)
    before = read_kept(spark, kept)
    before.join(affected, PID, "left_anti").select(*redone.columns).unionByName(redone).write.parquet(f"{folder}/rows")
    now = read_kept(spark, folder)
    return compare(
        *(rows.join(affected, PID, "left_semi").select(*inv.RECONCILIATION_COLUMNS) for rows in (before, now))
    )
