"""Estimating and sampling jobs against exact answers computed independently."""

import math
from collections import Counter, defaultdict

from ledgerlink import jobs
from ledgerlink.plans import reports
from ledgerlink.sources import Tables


def test_distinct_freelancers_within_five_percent(spark, sf001, duck_sf001):
    got = {r["log_type"]: r["est_freelancers"] for r in jobs.approx_distinct_freelancers_by_log_type(spark, sf001).collect()}
    exact = dict(duck_sf001.execute(
        "SELECT log_type, count(DISTINCT freelancer_id) FROM portal_log GROUP BY log_type").fetchall())
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_payment_delay_quantiles_rank_error(spark, sf001, duck_sf001):
    rows = duck_sf001.execute(
        "SELECT currency_id, date_diff('day', CAST(received_date AS DATE), CAST(payment_date AS DATE)) "
        "FROM erp_invoice_history WHERE active = 1 AND received_date IS NOT NULL AND payment_date IS NOT NULL"
    ).fetchall()
    values = defaultdict(list)
    for cur, d in rows:
        values[cur].append(d)
    got = {r["currency_id"]: r for r in jobs.approx_payment_delay_quantiles(spark, sf001).collect()}
    assert set(got) == set(values)
    for cur, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cur]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[cur][col]]
            assert ranks, (cur, col)
            closest = min(abs(r - target) for r in ranks)
            assert closest <= max(1, 0.01 * n), (cur, col, closest)


def test_heavy_hitters_exact_shares(spark, sf001, duck_sf001):
    rows = duck_sf001.execute(
        "SELECT freelancer_id, count(DISTINCT log_id) FROM portal_log "
        "WHERE freelancer_id IS NOT NULL GROUP BY freelancer_id").fetchall()
    total = duck_sf001.execute(
        "SELECT count(DISTINCT log_id) FROM portal_log WHERE freelancer_id IS NOT NULL").fetchone()[0]
    got = {r["freelancer_id"]: r for r in jobs.log_heavy_hitters(spark, sf001).collect()}
    for fid, n in rows:
        share = n / total
        if share >= 0.01:
            assert fid in got and got[fid]["est_rows"] == n
            assert abs(got[fid]["share"] - share) <= 0.001
        if share < 0.005:
            assert fid not in got
    assert got, "the integration account should stand out"


def test_audit_sample_is_stratified_and_repeatable(spark, sf001):
    t = Tables(spark, sf001)
    status = reports.invoice_match_status(t.portal_invoice, t.portal_log, t.erp_invoice_history)
    truth = {r["portal_invoice_id"]: r["match_status"] for r in status.collect()}
    sizes = Counter(truth.values())
    for fraction in (0.01, 0.2):
        sample = reports.invoice_audit_sample(status, fraction, seed=11).collect()
        again = reports.invoice_audit_sample(status, fraction, seed=11).collect()
        ids = [r["portal_invoice_id"] for r in sample]
        assert len(ids) == len(set(ids))
        assert sorted(ids) == sorted(r["portal_invoice_id"] for r in again)
        per = Counter(r["match_status"] for r in sample)
        for r in sample:
            assert truth[r["portal_invoice_id"]] == r["match_status"]
        for s, size in sizes.items():
            expect = size * fraction
            spread = 3 * math.sqrt(expect)
            assert per[s] >= min(size, 1)
            assert max(0, expect - spread) <= per[s] <= expect + spread + 1, (s, per[s], size)
