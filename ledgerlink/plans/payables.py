"""What is owed to suppliers: overdue invoices, monthly balances, double bookings.

Two of these reports read both ERP ledgers: the history, and the pending ledger of
invoices in approval or awaiting payment.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink import config as C
from ledgerlink.config import DEFAULT_SETTINGS, Settings
from ledgerlink.functions import normalize_iban
from ledgerlink.operators import code_domain, latest_per_key, left_join_spread
from ledgerlink.plans.reports import portal_keys

FID = "freelancer_id"
TOTAL = "decimal(28,2)"


def both_ledgers(erp_invoice_history: DataFrame, erp_invoice_pending: DataFrame) -> DataFrame:
    """All versions of the two ledgers, told apart by ``ledger``."""
    return erp_invoice_history.withColumn("ledger", F.lit("history")).unionByName(
        erp_invoice_pending.withColumn("ledger", F.lit("pending"))
    )


def latest_bookings(erp_invoice_history: DataFrame, erp_invoice_pending: DataFrame) -> DataFrame:
    """The latest version of each invoice id over both ledgers, active or not."""
    return latest_per_key(
        both_ledgers(erp_invoice_history, erp_invoice_pending).where(F.col("invoice_id").isNotNull()),
        "invoice_id", [F.desc("version_no"), F.desc("history_id"), F.desc("ledger")],
    )


def unpaid_approved_invoices(
    portal_invoice: DataFrame,
    portal_log: DataFrame,
    erp_invoice_history: DataFrame,
    erp_invoice_pending: DataFrame,
    code_lookup: DataFrame,
    as_of: date | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Approved invoices still unpaid past their due date, per supplier and currency.

    Only versions that some portal invoice matches by number and mapped supplier, and
    that are active or have no invoice id, take part. Of an invoice's versions in both
    ledgers the latest decides; versions without an invoice id each stand alone.
    """
    as_of = as_of or settings.aging_as_of
    alone = F.col("invoice_id").isNull()
    kept = (
        both_ledgers(erp_invoice_history, erp_invoice_pending)
        .where((F.col("active") == 1) | alone)
        .join(portal_keys(portal_invoice, portal_log), ["supplier_id", "supplier_invoice_number"], "left_semi")
        .withColumn("__alone", F.when(alone, F.struct("ledger", "history_id")))
    )
    latest = latest_per_key(
        kept, ["invoice_id", "__alone"], [F.desc("version_no"), F.desc("history_id"), F.desc("ledger")]
    )
    approved = code_domain(code_lookup, settings.invoice_status_domain, "status_code").where(F.col("label") == "Approved")
    due = F.to_date("due_date")
    return (
        latest.where(F.col("payment_date").isNull() & (due < F.lit(as_of)))
        .join(approved, "status_code", "left_semi")
        .groupBy("supplier_id", "currency_id")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.sum("total_amount_incl_tax").cast(TOTAL).alias("gross_due"),
            F.min(due).alias("oldest_due_date"),
        )
        .withColumn("max_days_overdue", F.datediff(F.lit(as_of), "oldest_due_date"))
    )


def payables_rollforward(erp_invoice_history: DataFrame, void_statuses: tuple[str, ...] = ("90", "95")) -> DataFrame:
    """Per currency and month: opening balance, received, paid and closing balance.

    Each invoice counts with its latest version, active or not, unless that is rejected
    or cancelled. Months without movement are listed too, from a currency's first to its
    last movement.
    """
    version = F.struct(
        "version_no", "valid_from", "history_id", "status_code", "currency_id",
        F.coalesce("total_amount_incl_tax", F.lit(0)).alias("amount"), "received_date", "payment_date",
    )
    invoices = (
        erp_invoice_history.where(F.col("invoice_id").isNotNull())
        .groupBy("invoice_id").agg(F.max(version).alias("v")).select("v.*")
        .where(~F.coalesce(F.col("status_code").isin(*void_statuses), F.lit(False)))
    )

    def movement(day: str, received: Column, paid: Column) -> Column:
        return F.struct(F.trunc(F.to_date(day), "month").alias("moved"), received.alias("received"), paid.alias("paid"))

    nothing = F.lit(0).cast("decimal(18,2)")
    amount = F.col("amount").cast("decimal(18,2)")
    months = (
        invoices.select("currency_id", F.inline(F.array(
            movement("received_date", amount, nothing), movement("payment_date", nothing, amount)
        )))
        .where(F.col("moved").isNotNull())
        .groupBy("currency_id", "moved").agg(F.sum("received").alias("received"), F.sum("paid").alias("paid"))
    )
    # after the aggregation a currency has one row a month at most
    by_month = Window.partitionBy("currency_id").orderBy("moved")
    until = F.coalesce(F.add_months(F.lead("moved").over(by_month), -1), F.col("moved"))
    balances = months.withColumns({
        "closing": F.sum(F.col("received") - F.col("paid")).over(by_month), "until": until,
    })
    filled = balances.withColumn("month", F.explode(F.sequence("moved", "until", F.expr("interval 1 month"))))
    received, paid = (F.when(F.col("month") == F.col("moved"), F.col(c)).otherwise(nothing) for c in ("received", "paid"))
    return filled.select(
        "currency_id", "month",
        (F.col("closing") - received + paid).cast(TOTAL).alias("opening"),
        received.cast(TOTAL).alias("received"), paid.cast(TOTAL).alias("paid"),
        F.col("closing").cast(TOTAL).alias("closing"),
    )


def bare_number(number: Column) -> Column:
    """An invoice number's letters and digits only, of any script, without case."""
    return F.regexp_replace(F.upper(F.lower(number)), r"[^\p{L}\p{Nd}]+", "")


def duplicate_erp_bookings(
    erp_invoice_history: DataFrame, erp_invoice_pending: DataFrame, portal_log: DataFrame
) -> DataFrame:
    """Active versions of invoices that the ERP holds more than once for a freelancer.

    Bookings agree in gross amount, currency and invoice number (:func:`bare_number`) but
    have different invoice ids, in either ledger and under any of the freelancer's
    supplier ids.
    """
    owners = (
        portal_log.where((F.col("log_type") == C.LOG_ERP_SUPPLIER) & F.col(FID).isNotNull())
        .select(FID, F.col("erp_supplier_id").alias("supplier_id")).distinct()
    )
    booked = (
        both_ledgers(erp_invoice_history, erp_invoice_pending)
        .where((F.col("active") == 1) & F.col("invoice_id").isNotNull() & F.col("total_amount_incl_tax").isNotNull())
        .withColumn("number", bare_number(F.col("supplier_invoice_number")))
        .where(F.col("number") != "")
        .join(owners, "supplier_id")
    )
    repeated = (
        booked.groupBy(
            F.col(FID).alias("__owner"), F.col("number").alias("__number"),
            F.col("total_amount_incl_tax").alias("__amount"), F.col("currency_id").alias("__currency"),
        )
        .agg(F.countDistinct("invoice_id").alias("invoices")).where("invoices > 1")
    )
    same = (
        (F.col(FID) == F.col("__owner")) & (F.col("number") == F.col("__number"))
        & (F.col("total_amount_incl_tax") == F.col("__amount")) & F.col("currency_id").eqNullSafe(F.col("__currency"))
    )
    return booked.join(repeated, same).select(
        FID, "ledger", "history_id", "invoice_id", "supplier_id", "supplier_invoice_number",
        "total_amount_incl_tax", "currency_id", "payment_date", "invoices",
    )


def payment_release_check(
    bookings: DataFrame,
    code_lookup: DataFrame,
    owners: DataFrame,
    bank: DataFrame,
    shared_accounts: DataFrame,
    duplicates: DataFrame,
    portal_invoice: DataFrame,
    reached: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Approved unpaid ERP invoices with their payee's account and every reason to hold them.

    ``bookings`` are the latest versions of all invoices, ``owners`` the freelancers of each
    supplier id, ``bank`` their latest accounts, ``reached`` the (number, supplier) pairs
    that portal invoices lead to. A supplier id of several freelancers names no payee.
    """
    approved = code_domain(code_lookup, settings.invoice_status_domain, "status_code").where(F.col("label") == "Approved")
    due = bookings.where((F.col("active") == 1) & F.col("payment_date").isNull()).join(approved, "status_code", "left_semi")
    payee = owners.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("__owners"), F.min(FID).alias(FID)).where("__owners = 1")

    def marks(rows: DataFrame, column: str, key: str, mark: str) -> DataFrame:
        return rows.where(F.col(column).isNotNull()).select(F.col(column).alias(key)).distinct().withColumn(mark, F.lit(True))

    accounts = bank.where(F.col(FID).isNotNull()).select(F.col(FID).alias("__payee"), "bic", "iban")
    paid_to = left_join_spread(due.join(payee.drop("__owners"), "supplier_id", "left"), accounts, [(FID, "__payee")], "invoice_id")
    checked = left_join_spread(
        paid_to.withColumn("__account", normalize_iban("iban")), marks(shared_accounts, "iban", "__shared_iban", "__shared"),
        [("__account", "__shared_iban")], "invoice_id",
    )
    checked = (
        checked.join(marks(duplicates, "invoice_id", "invoice_id", "__twice"), "invoice_id", "left")
        .join(marks(portal_invoice, "erp_technical_invoice_id", "invoice_id", "__by_id"), "invoice_id", "left")
        .join(reached.withColumn("__by_number", F.lit(True)), ["supplier_id", "supplier_invoice_number"], "left")
    )
    holds = {
        "payee": F.col(FID).isNull(),
        "bank_account": F.coalesce("iban", F.lit("")).rlike(r"(?U)\A\s*\z"),
        "shared_account": F.col("__shared").isNotNull(),
        "duplicate": F.col("__twice").isNotNull(),
        "not_in_portal": F.col("__by_id").isNull() & F.col("__by_number").isNull(),
    }
    return checked.select(
        "invoice_id", "supplier_id", FID, "supplier_invoice_number", "due_date", "total_amount_incl_tax", "currency_id", "bic", "iban",
        F.array_compact(F.array(*(F.when(test, F.lit(name)) for name, test in holds.items()))).alias("holds"),
    )


def payment_file_parts(checked: DataFrame) -> dict[str, DataFrame]:
    """Invoices free to pay, and those held back with their reasons."""
    free = F.size("holds") == 0
    return {"payments": checked.where(free).drop("holds"), "held": checked.where(~free)}
