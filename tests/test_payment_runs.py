"""Pairing, payment release and incremental reconciliation on made-up rows."""

import random
import re
from dataclasses import replace
from datetime import datetime

from ledgerlink import jobs
from ledgerlink.config import DEFAULT_SETTINGS
from ledgerlink.plans import incremental, invoices, pairing, payables
from tests.compare import normalize_rows
from tests.test_crosschecks import version
from tests.test_semantics import FEB, JAN, MAR, frame, log, rows_of


def _pair_by_force(entered, booked, suppliers):
    """Every pair of invoices tested under each rule in turn."""
    mapped = {f: max(s) for f, s in suppliers.items()}

    def bare(number):
        return re.sub(r"[^a-z0-9]", "", (number or "").lower())

    def fits(p, e, rule):
        _, f, number, technical = p
        if rule == "number":
            return number is not None and number == e[2] and mapped.get(f) == e[1]
        if rule == "technical_id":
            return technical == e[0]
        return bare(number) != "" and bare(number) == bare(e[2]) and e[1] in suppliers.get(f, ())

    rules, out = ("number", "technical_id", "similar_number"), []
    ours, theirs = list(entered), list(booked)
    for rule in rules:
        pairs = [(p, e) for p in ours for e in theirs if fits(p, e, rule)]
        only = [(p, e) for p, e in pairs if sum(q is p for q, _ in pairs) == 1 == sum(q is e for _, q in pairs)]
        out += [(p[0], e[0], rule, 0) for p, e in only]
        ours = [p for p in ours if all(p is not q for q, _ in only)]
        theirs = [e for e in theirs if all(e is not q for _, q in only)]
    out += [(p[0], None, None, sum(any(fits(p, e, r) for r in rules) for e in theirs)) for p in ours]
    return out + [(None, e[0], None, sum(any(fits(p, e, r) for r in rules) for p in ours)) for e in theirs]


def test_pairing_matches_brute_force(spark):
    rng = random.Random(5)
    numbers = ["A-1", "a1", "A 1", "B2", "b-2", "C3", "--", "/", "", None] + [f"N{i}" for i in range(40)]
    entered = [(i, rng.choice([1, 2, 3, None]), rng.choice(numbers), rng.choice([None, None, rng.randint(0, 90)])) for i in range(80)]
    booked = [(i, rng.choice([7, 8, 9]), rng.choice(numbers) or "x") for i in range(80)]
    logs = [log(i, "erp_supplier", f, erp_supplier_id=s) for i, (f, s) in enumerate([(1, 7), (1, 8), (2, 8), (3, 9), (None, 9), (2, None)])]
    rows = [version(i, i, version_no=2, supplier_id=s, supplier_invoice_number=n) for i, s, n in booked]
    outdated = [version(100 + i, i, supplier_invoice_number="N1") for i in range(30, 50)]
    got = pairing.invoice_pairing(
        frame(spark, "portal_invoice", [
            dict(portal_invoice_id=i, freelancer_id=f, erp_invoice_number=n, erp_technical_invoice_id=t) for i, f, n, t in entered]),
        frame(spark, "portal_log", logs + logs[:2]),
        frame(spark, "erp_invoice_history", rows[:40] + outdated + [version(200, None)]),
        frame(spark, "erp_invoice_pending", rows[40:]),
    )
    expected = _pair_by_force(entered, booked, {1: {7, 8}, 2: {8}, 3: {9}})
    assert normalize_rows(got.select("portal_invoice_id", "invoice_id", "rule", "open_candidates").collect()) == normalize_rows(expected)
    assert {r[2] for r in expected} == {"number", "technical_id", "similar_number", None}


def test_payments_are_held_for_every_reason(spark):
    codes = frame(spark, "code_lookup", [dict(tdesc_name="t_ord_invoice", code="30", label="Approved")] * 2)
    owners = spark.createDataFrame([(1, 7), (2, 8), (3, 8), (4, 9)], "freelancer_id long, supplier_id long")
    bank = spark.createDataFrame([(1, "B", "XQ 1"), (4, "B", " \t")], "freelancer_id long, bic string, iban string")
    history = frame(spark, "erp_invoice_history", [
        version(1, 1), version(2, 2, supplier_id=8), version(3, 3, supplier_id=9, supplier_invoice_number="N-9"),
        version(4, 4, payment_date=MAR), version(5, 5, status_code="90"), version(6, 6, active=None), version(7, None),
        version(8, 8), version(9, 8, version_no=2, active=0), version(10, 10),
    ])
    pending = frame(spark, "erp_invoice_pending", [version(10, 10, supplier_invoice_number="N-10")])  # a tie: pending counts

    def check(shared):
        return payables.payment_release_check(
            payables.latest_bookings(history, pending), codes, owners, bank, spark.createDataFrame(shared, "iban string"),
            spark.createDataFrame([(3,), (3,)], "invoice_id long"),
            frame(spark, "portal_invoice", [dict(portal_invoice_id=i, erp_technical_invoice_id=2) for i in (1, 2)]),
            spark.createDataFrame([("N-1", 7)], "supplier_invoice_number string, supplier_id long"),
        )

    got = check([("XQ2",)])
    assert rows_of(got, "invoice_id", "freelancer_id", "holds") == [
        (1, 1, []), (2, None, ["payee", "bank_account"]), (3, 4, ["bank_account", "duplicate", "not_in_portal"]), (10, 1, ["not_in_portal"])]
    parts = payables.payment_file_parts(got)
    assert rows_of(parts["payments"], "invoice_id", "iban") == [(1, "XQ 1")]
    assert rows_of(parts["held"], "invoice_id") == [(2,), (3,), (10,)]
    assert rows_of(check([("XQ1",)]), "invoice_id", "holds")[0] == (1, ["shared_account"])


def test_payment_check_covers_open_approved_invoices(spark, sf001, duck_sf001):
    got = jobs.payment_release_check(spark, sf001)
    expected = duck_sf001.execute("""
        SELECT invoice_id FROM (SELECT *, 0 AS pending FROM erp_invoice_history UNION ALL SELECT *, 1 FROM erp_invoice_pending)
        WHERE invoice_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY version_no DESC, history_id DESC, pending DESC) = 1
            AND active = 1 AND payment_date IS NULL
            AND status_code IN (SELECT code FROM code_lookup WHERE tdesc_name = 't_ord_invoice' AND label = 'Approved')
    """).fetchall()
    rows = got.collect()
    assert sorted(r.invoice_id for r in rows) == sorted(i for i, in expected)
    assert any(not r.holds for r in rows) and any(r.holds for r in rows)


def test_update_equals_full_run(spark, tmp_path):
    def inputs(entered, logs, booked, labels):
        return incremental.Inputs(
            frame(spark, "portal_invoice", [
                dict(portal_invoice_id=i, freelancer_id=f, erp_invoice_number=n, created_date=JAN, status_id=1) for i, f, n in entered]),
            frame(spark, "portal_log", [log(i, "erp_supplier", f, erp_supplier_id=s) for i, (f, s) in enumerate(logs)]),
            frame(spark, "erp_invoice_history", booked),
            frame(spark, "code_lookup", [dict(tdesc_name="t_ord_invoice", code=c, label=x) for c, x in labels]),
        )

    booked = [version(i, i, supplier_invoice_number=f"N{i}") for i in range(1, 7)]
    booked[5]["status_code"] = "10"
    entered = [(i, 1, f"N{i}") for i in range(1, 7)] + [(7, 2, "n1"), (8, None, None), (9, 3, "N1"), (10, 1, "N4")]
    earlier = inputs(entered, [(1, 7), (2, 7)], booked, [("30", "Approved"), ("10", "New")])
    later = [b | {"payment_date": FEB} if b["invoice_id"] == 2 else b for b in booked if b["invoice_id"] != 3]
    later += [version(20, 5, supplier_invoice_number="N5"), version(21, 4, supplier_invoice_number="N4", active=0)]
    now = inputs(
        [e for e in entered if e[0] != 10] + [(11, 1, "N1")], [(1, 7), (2, 7), (3, 7), (1, 7)], later, [("30", "Approved"), ("10", "Entered")]
    )
    for number, settings in enumerate((DEFAULT_SETTINGS, replace(DEFAULT_SETTINGS, invoice_number_collation="UTF8_LCASE_RTRIM"))):
        kept, updated, again = (f"{tmp_path}/{number}/{name}" for name in ("kept", "updated", "again"))
        incremental.keep(earlier, kept, settings)
        changes = incremental.update(now, kept, updated, settings)
        full = invoices.reconciliation_rows(*now, settings)
        assert normalize_rows(incremental.read_kept(spark, updated).select(*full.columns).collect()) == normalize_rows(full.collect())
        assert rows_of(changes, "portal_invoice_id", "change", "rows_before", "rows_now") == [
            (2, "changed", 1, 1), (3, "changed", 1, 1), (5, "changed", 1, 2), (6, "changed", 1, 1), (9, "changed", 1, 1),
            (10, "removed", 1, 0), (11, "added", 0, 1)]
        assert incremental.update(now, updated, again, settings).count() == 0


def test_changes_before_any_input_are_all_additions(spark, sf001):
    changes = jobs.reconciliation_changes(spark, sf001, datetime(1990, 1, 1))
    full = jobs.invoice_reconciliation(spark, sf001)
    assert {r[0] for r in changes.select("change").distinct().collect()} == {"added"}
    assert changes.agg({"rows_now": "sum"}).first()[0] == full.count()
