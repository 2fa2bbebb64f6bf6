"""Links by near numbers and by date, validity gaps and comparison settings, on made-up rows."""

import random
from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal

from ledgerlink import jobs
from ledgerlink.config import DEFAULT_SETTINGS
from ledgerlink.operators.asof import latest_as_of
from ledgerlink.plans import history, invoices, linking
from tests.compare import normalize_rows
from tests.test_crosschecks import version
from tests.test_semantics import FEB, JAN, MAR, frame, log, profile, rows_of


def _one_error(word: str) -> set[str]:
    letters = "abAé1 "
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cut if b} | {a + b[1] + b[0] + b[2:] for a, b in cut if len(b) > 1}
    found |= {a + c + b[1:] for a, b in cut if b for c in letters} | {a + c + b for a, b in cut for c in letters}
    return found - {word}


def test_typos_match_brute_force(spark):
    rng = random.Random(3)
    numbers = ["".join(rng.choice("abAé1 ") for _ in range(rng.randint(0, 5))) for _ in range(160)] + [None]
    entered = [(i, rng.choice([1, 2, None]), rng.choice(numbers)) for i in range(120)]
    booked = [(i, rng.choice([7, 8, 9]), rng.choice(numbers) or "x") for i in range(120)]
    owners = {1: {7, 8}, 2: {8}}
    logs = [log(i, "erp_supplier", f, erp_supplier_id=s) for i, (f, s) in enumerate([(1, 7), (1, 8), (2, 8), (1, 7), (None, 9)])]
    got = linking.invoice_number_typos(
        frame(spark, "portal_invoice", [dict(portal_invoice_id=i, freelancer_id=f, erp_invoice_number=n) for i, f, n in entered]),
        frame(spark, "portal_log", logs + logs[:1]),
        frame(spark, "erp_invoice_history", [version(i, i, supplier_id=s, supplier_invoice_number=n) for i, s, n in booked[:70]]),
        frame(spark, "erp_invoice_pending", [version(i, i, supplier_id=s, supplier_invoice_number=n) for i, s, n in booked[70:]]),
    )

    def key(number):
        return (number or "").rstrip(" ").lower()

    expected = set()
    for f, suppliers in owners.items():
        ours = {key(n) for _, g, n in entered if g == f}
        theirs = {key(n) for _, s, n in booked if s in suppliers}
        for i, g, n in entered:
            for _, s, m in booked:
                if g == f and s in suppliers and key(n) and key(m) and key(n) not in theirs and key(m) not in ours and key(m) in _one_error(key(n)):
                    expected.add((i, s, m, n, sum(b[1:] == (s, m) for b in booked), JAN))
    assert normalize_rows(got.collect()) == normalize_rows(expected) and len(expected) > 5


def test_as_of_lookup_matches_nested_loop(spark):
    rng = random.Random(4)

    def moment():
        return datetime(2024, 1, 30) + timedelta(days=rng.randint(0, 70)) if rng.random() > 0.05 else None

    records = [(rng.choice([1, 1, 1, 2, None]), moment(), i // 2, rng.choice([None, i])) for i in range(60)]
    rows = [(i, rng.choice([1, 2, 3, None]), moment()) for i in range(90)]
    got = latest_as_of(
        spark.createDataFrame(rows, "id long, k int, at timestamp_ntz"),
        "id", spark.createDataFrame(records, "k int, since timestamp_ntz, tie long, v long"), "k", "at", "since", "tie", ["tie", "since"],
    )
    expected = []
    for i, k, at in rows:
        known = [(since, tie) for key, since, tie, _ in records if key == k and k and at and since and since <= at]
        since, tie = max(known, default=(None, None))
        expected.append((i, tie, since))
    assert normalize_rows(got.collect()) == normalize_rows(expected)


def test_gaps_and_overlaps_of_profile_versions(spark):
    days = [datetime(2024, 1, d) for d in range(1, 20)]

    def versions(fid, *spans):
        return [profile(fid * 10 + i, fid, active_start_time=days[a], active_end_time=None if b is None else days[b]) for i, (a, b) in enumerate(spans)]

    table = frame(spark, "worker_profile", [
        *versions(1, (0, 3), (3, 5), (6, 9)),          # touching, then a gap
        *versions(2, (0, 9), (2, 4), (3, 6), (6, 7)),  # nested; several at once until day 7
        *versions(3, (0, None), (5, None), (7, 7)),    # open ends; one never valid
        *versions(4, (4, 2), (5, 6)),
    ])
    assert rows_of(history.profile_validity_gaps(table), "freelancer_id", "kind", "from_time", "to_time", "max_versions") == [
        (1, "gap", days[5], days[6], 0), (2, "overlap", days[2], days[7], 3), (3, "overlap", days[5], None, 2)]


def test_collation_decides_which_numbers_match(spark):
    entered = frame(spark, "portal_invoice", [dict(portal_invoice_id=i, freelancer_id=1, erp_invoice_number=n) for i, n in enumerate(["n-1 ", "N-1", " N-1", None])])
    logs = frame(spark, "portal_log", [log(1, "erp_supplier", 1, erp_supplier_id=7)])
    ledger = frame(spark, "erp_invoice_history", [version(1, 1)])
    codes = frame(spark, "code_lookup", [dict(tdesc_name="t_ord_invoice", code="30", label="Approved")])

    def matched(settings):
        rows = invoices.reconciliation_rows(entered, logs, ledger, codes, settings)
        return rows_of(rows.where("erp_status_code is not null"), "portal_invoice_id", "amount_gross")

    assert matched(DEFAULT_SETTINGS) == [(1, Decimal(10))]
    assert matched(replace(DEFAULT_SETTINGS, invoice_number_collation="UTF8_LCASE_RTRIM")) == [(0, Decimal(10)), (1, Decimal(10))]


def test_collated_reconciliation_equals_the_normalized_match(spark, odd_dir):
    settings = replace(DEFAULT_SETTINGS, invoice_number_collation="UTF8_LCASE_RTRIM")
    collated = jobs.invoice_reconciliation(spark, odd_dir, settings).select("portal_invoice_id", "is_erp_record_active").distinct()
    normalized = jobs.invoice_number_normalized_match(spark, odd_dir).select("portal_invoice_id", "is_erp_record_active").distinct()
    assert normalize_rows(collated.collect()) == normalize_rows(normalized.collect())


def test_unscoped_features_cover_every_profile_row(spark, sf001):
    every = jobs.profile_features(spark, sf001, scoped=False)
    scoped = normalize_rows(jobs.profile_features(spark, sf001).collect())
    assert every.count() == spark.read.parquet(f"{sf001}/worker_profile.parquet").count()
    assert set(scoped) <= set(normalize_rows(every.collect()))


def test_supplier_in_force_beside_the_mapped_one(spark):
    logs = [log(1, "erp_supplier", 1, JAN, erp_supplier_id=9), log(2, "erp_supplier", 1, MAR, erp_supplier_id=7)]
    entered = frame(spark, "portal_invoice", [
        dict(portal_invoice_id=1, freelancer_id=1, erp_invoice_number="N-1", invoice_date=MAR),
        dict(portal_invoice_id=2, freelancer_id=1, erp_invoice_number="N-1", created_date=FEB),
        dict(portal_invoice_id=3, freelancer_id=None, erp_invoice_number="N-1", created_date=FEB)])
    got = linking.invoice_supplier_in_force(entered, frame(spark, "portal_log", logs + logs), frame(spark, "erp_invoice_history", [version(1, 1), version(2, 1)]))
    assert rows_of(got, *got.columns) == [(1, 7, MAR, 9, 2, 0), (2, 9, JAN, 9, 0, 0), (3, None, None, None, 0, 0)]
