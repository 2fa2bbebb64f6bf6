"""Hand-worked cases for the payables reports and the checks across systems.

All rows are made up for the tests.
"""

from datetime import date, datetime
from decimal import Decimal

from ledgerlink import jobs
from ledgerlink.plans import crosschecks, payables
from tests.test_semantics import FEB, JAN, MAR, frame, log, profile, rows_of


def version(history_id, invoice_id, **kw):
    row = dict(history_id=history_id, invoice_id=invoice_id, version_no=1, supplier_id=7, supplier_invoice_number="N-1",
               status_code="30", total_amount_incl_tax=Decimal("10.00"), currency_id="EUR", received_date=JAN,
               due_date=FEB, active=1, valid_from=JAN)
    return row | kw


def test_balances_carry_over_quiet_months(spark):
    history = frame(spark, "erp_invoice_history", [
        version(1, 1, payment_date=datetime(2024, 4, 9)),
        version(2, 2, received_date=MAR, active=0),               # inactive invoices count too
        version(3, 3, status_code="90"),                          # rejected
        version(4, 4, currency_id=None), version(5, None),
    ])
    got = rows_of(payables.payables_rollforward(history), "currency_id", "month", "opening", "received", "paid", "closing")
    zero, ten, twenty = Decimal(0), Decimal(10), Decimal(20)
    assert got == [
        (None, date(2024, 1, 1), zero, ten, zero, ten),
        ("EUR", date(2024, 1, 1), zero, ten, zero, ten),
        ("EUR", date(2024, 2, 1), ten, zero, zero, ten),
        ("EUR", date(2024, 3, 1), ten, ten, zero, twenty),
        ("EUR", date(2024, 4, 1), twenty, zero, ten, ten),
    ]


def test_overdue_invoices_count_once_over_both_ledgers(spark):
    invoices = frame(spark, "portal_invoice", [
        dict(portal_invoice_id=i, freelancer_id=1, erp_invoice_number="N-1") for i in (1, 2)])
    logs = frame(spark, "portal_log", [log(1, "erp_supplier", 1, erp_supplier_id=7)])
    codes = frame(spark, "code_lookup", [dict(tdesc_name="t_ord_invoice", code="30", label=x) for x in ("Approved", "OK")])
    history = frame(spark, "erp_invoice_history", [
        version(1, 1), version(2, None), version(3, None),
        version(4, 2), version(5, 3, supplier_invoice_number="n-1"),
    ])
    pending = frame(spark, "erp_invoice_pending", [version(1, 2, version_no=2, payment_date=MAR), version(2, 4, due_date=JAN)])
    got = payables.unpaid_approved_invoices(invoices, logs, history, pending, codes, date(2024, 2, 11))
    # invoices 1 and 4 and the two without an id; the latest version of invoice 2 is paid
    assert [tuple(r) for r in got.collect()] == [(7, "EUR", 4, Decimal(40), date(2024, 1, 1), 41)]


def test_double_bookings_ignore_case_and_punctuation(spark):
    logs = frame(spark, "portal_log", [log(i, "erp_supplier", 1, erp_supplier_id=s) for i, s in ((1, 7), (1, 7), (2, 8))])
    history = frame(spark, "erp_invoice_history", [
        version(1, 1, supplier_invoice_number="ΑΣ-1"), version(2, 1, supplier_invoice_number="ας1"),
        version(3, 3, supplier_invoice_number="--"), version(4, 4, supplier_invoice_number="/"),
        version(5, 5, supplier_invoice_number="B2"), version(6, 5, supplier_invoice_number="b2"),
    ])
    pending = frame(spark, "erp_invoice_pending", [version(1, 9, supplier_id=8, supplier_invoice_number=" ας 1")])
    got = payables.duplicate_erp_bookings(history, pending, logs)
    assert rows_of(got, "ledger", "history_id", "invoices") == [("history", 1, 2), ("history", 2, 2), ("pending", 1, 2)]


def test_creation_file_names_what_is_missing(spark):
    logs = frame(spark, "portal_log", [log(i, "supplier_request", i) for i in (1, 2, 3)] + [log(4, "erp_supplier", 3)])
    profiles = frame(spark, "worker_profile", [profile(1, 1)])
    bank = spark.createDataFrame([(1, "B", "C", "XQ1", "S")], "freelancer_id long, bank_name string, bic string, iban string, banking_system string")
    address = spark.createDataFrame([(1, "Road 1", "1", "X", "Y"), (2, " ", "1", "X", "Y")],
                                    "freelancer_id long, address_line string, zip_code string, city string, country string")
    documents = spark.createDataFrame([(1, 1, 0)], "freelancer_id long, has_incorporation_doc int, has_bank_verification_doc int")
    records = crosschecks.erp_supplier_creation_file(logs, profiles, bank, address, documents)
    assert rows_of(records, "freelancer_id", "has_incorporation_doc", "missing") == [
        (1, 1, []), (2, 0, ["profile", "email", "bank_account", "address"])]
    parts = crosschecks.creation_file_parts(records)
    assert rows_of(parts["complete"], "freelancer_id") == [(1,)]
    assert rows_of(parts["incomplete"], "freelancer_id") == [(2,)]


def test_audit_report_adds_up(spark, sf001, duck_sf001):
    report = jobs.freelancer_reconciliation_report(spark, sf001).collect()
    in_scope = {r.freelancer_id for r in jobs.worker_master(spark, sf001).select("freelancer_id").distinct().collect()}
    assert {r.freelancer_id for r in report} == in_scope and len(report) == len(in_scope)
    entered = dict(duck_sf001.execute("SELECT freelancer_id, count(*) FROM portal_invoice GROUP BY 1").fetchall())
    for r in report:
        assert r.portal_invoices == entered.get(r.freelancer_id, 0)
        assert r.portal_invoices == r.matched_invoices + r.inactive_invoices + r.unmatched_invoices
        # ledger rows without an invoice id are reconciled even if inactive, so paid may exceed matched
        assert r.paid_invoices <= r.portal_invoices and (r.paid_invoices == 0) == (r.last_payment_date is None)
