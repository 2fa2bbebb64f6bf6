"""Learned models: repeatable held-out splits, honest held-out metrics, and learning.

The shipped tables give the ERP's rejections no relation to any portal or supplier
feature, so the rejection model is checked for reporting its true held-out AUC and,
on made-up tables with a planted rule, for learning that rule.
"""

from datetime import datetime, timedelta
from decimal import Decimal

from ledgerlink import jobs
from ledgerlink.plans import models
from ledgerlink.sources.schemas import ALL_TABLES


def _auc(pairs):
    """Area under the ROC curve from (label, score) pairs, ties counted as half."""
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_rejection_model_reports_its_heldout_auc(spark, sf001):
    first = jobs.invoice_rejection_model(spark, sf001).collect()
    again = jobs.invoice_rejection_model(spark, sf001).collect()
    assert first, "held-out set is empty"
    assert sorted(r["portal_invoice_id"] for r in first) == sorted(r["portal_invoice_id"] for r in again)
    assert all(0.0 <= r["rejection_probability"] <= 1.0 for r in first)
    exact = _auc([(r["rejected"], r["rejection_probability"]) for r in first])
    assert abs(first[0]["heldout_auc"] - exact) < 0.01


def _frame(spark, table, rows):
    spec = ALL_TABLES[table]
    return spark.createDataFrame([tuple(r.get(c) for c in spec.column_names) for r in rows], spec.schema)


def test_rejection_model_learns_a_planted_rule(spark):
    # Made-up tables: the ERP rejects exactly the invoices entered with portal status 5.
    day = datetime(2024, 1, 1)
    profiles = [dict(system_key=f, freelancer_id=f, first_name="A", last_name="B", business_unit="EU_CZ",
                     profile_created_date=day, active_start_time=day, agreement_type="Freelance")
                for f in range(1, 101)]
    logs = [dict(log_id=f, log_type="erp_supplier", freelancer_id=f, created_date=day, ingested_at=day,
                 erp_supplier_id=1000 + f) for f in range(1, 101)]
    invoices, history = [], []
    for i in range(1200):
        fid, status = i % 100 + 1, i % 5 + 1
        when = day + timedelta(days=i % 300)
        invoices.append(dict(portal_invoice_id=i, freelancer_id=fid, erp_invoice_number=f"N{i}", status_id=status,
                             invoice_date=when, created_date=when, is_draft=0))
        history.append(dict(history_id=i, invoice_id=i, version_no=1, supplier_id=1000 + fid,
                            supplier_invoice_number=f"N{i}", status_code="90" if status == 5 else "40",
                            total_amount_excl_tax=Decimal("1.00"), total_amount_incl_tax=Decimal("1.00"),
                            received_date=when, due_date=when, active=1, valid_from=when))
    out = models.invoice_rejection_model(
        _frame(spark, "portal_invoice", invoices), _frame(spark, "portal_log", logs),
        _frame(spark, "erp_invoice_history", history), _frame(spark, "worker_profile", profiles),
    ).collect()
    assert out[0]["heldout_auc"] > 0.95
    assert sum(r["predicted_rejected"] == r["rejected"] for r in out) / len(out) > 0.95


def test_payment_delay_model_beats_mean(spark, sf001, duck_sf001):
    rows = jobs.payment_delay_model(spark, sf001).collect()
    open_versions = duck_sf001.execute(
        "SELECT count(*) FROM erp_invoice_history "
        "WHERE active = 1 AND received_date IS NOT NULL AND payment_date IS NULL").fetchone()[0]
    assert len(rows) == open_versions
    assert rows[0]["heldout_mae"] < rows[0]["baseline_mae"]


def test_later_facts_do_not_change_features(spark):
    # Made-up rows: a log row and a profile version that came after the invoice.
    day, later = datetime(2024, 1, 10), datetime(2024, 3, 1)
    invoice = dict(portal_invoice_id=1, freelancer_id=1, erp_invoice_number="N1", status_id=1, invoice_date=day, created_date=day)
    booked = dict(history_id=1, invoice_id=1, version_no=1, supplier_id=7, supplier_invoice_number="N1", status_code="40", active=1)
    logs = [dict(log_id=i, log_type=kind, freelancer_id=1, ingested_at=day - timedelta(days=i), erp_supplier_id=supplier)
            for i, kind, supplier in ((1, "erp_supplier", 7), (2, "document", None), (2, "document", None))]
    late = [dict(log_id=9, log_type="document", freelancer_id=1, ingested_at=later)]
    first = [dict(system_key=1, freelancer_id=1, active_start_time=day - timedelta(days=90), business_unit="A", agreement_type="X")]
    second = [dict(system_key=2, freelancer_id=1, active_start_time=later, business_unit="B", agreement_type="Y")]

    def features(more_logs, more_profiles):
        return models.rejection_training_rows(
            _frame(spark, "portal_invoice", [invoice]), _frame(spark, "portal_log", logs + more_logs),
            _frame(spark, "erp_invoice_history", [booked]), _frame(spark, "worker_profile", first + more_profiles),
        ).collect()

    (row,) = features([], [])
    assert (row.supplier_ids, row.documents, row.log_rows, row.unit) == (1, 1, 2, "A")
    assert features(late, second) == [row]


def test_models_without_rows_to_learn_from(spark):
    # Made-up ledger rows: first none, then one open invoice, then a paid one too.
    day = datetime(2024, 1, 1)
    invoices, logs, profiles = (_frame(spark, t, []) for t in ("portal_invoice", "portal_log", "worker_profile"))

    def version(key, paid):
        return dict(history_id=key, invoice_id=key, version_no=1, supplier_id=7, status_code="30", received_date=day, due_date=day,
                    payment_date=paid, active=1, valid_from=day)

    def forecasts(rows):
        found = models.payment_delay_model(_frame(spark, "erp_invoice_history", rows), invoices, profiles)
        assert found.columns == ["history_id", "supplier_id", "forecast_days_to_payment", "heldout_mae", "baseline_mae"]
        return [tuple(r) for r in found.collect()]

    rejections = models.invoice_rejection_model(invoices, logs, _frame(spark, "erp_invoice_history", []), profiles)
    assert rejections.columns[0] == "portal_invoice_id" and rejections.isEmpty()
    assert forecasts([]) == []
    assert forecasts([version(1, None)]) == [(1, 7, None, None, None)]
    assert forecasts([version(1, None), version(2, day + timedelta(days=3)), version(3, day + timedelta(days=3))]) == [(1, 7, 3.0, None, None)]
