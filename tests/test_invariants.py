"""Properties the pipelines must keep whatever the data."""

import pytest
from pyspark.sql import functions as F

from ledgerlink.plans import features, invoices, workers
from ledgerlink.sources import Tables
from tests.compare import normalize_rows

FLAGS = workers.FLAG_NAMES


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return Tables(spark, sf001)


def _master(t, log=None, profiles=None):
    return workers.worker_master(
        profiles if profiles is not None else t.worker_profile, t.business_unit, t.hr_worker,
        t.hr_applicant, log if log is not None else t.portal_log, ordered=False,
    )


def test_flags_are_zero_or_one(tables):
    rows = _master(tables).select(*FLAGS).collect()
    assert rows
    assert all(v in (0, 1) for r in rows for v in r)


def test_master_and_features_cover_the_same_freelancers(tables):
    t = tables
    master = {r[0] for r in _master(t).select("freelancer_id").distinct().collect()}
    feats = features.profile_features(
        t.worker_profile, t.business_unit, t.hr_worker, t.internal_record, t.bank_account,
        t.document_info, t.address, t.code_lookup, ordered=False,
    )
    assert master == {r[0] for r in feats.select("freelancer_id").distinct().collect()}


def test_repartitioned_inputs_give_the_same_rows(tables):
    t = tables
    shuffled = t.portal_log.repartition(13, F.rand(1))
    profiles = t.worker_profile.repartition(5)
    assert normalize_rows(_master(t).collect()) == normalize_rows(_master(t, shuffled, profiles).collect())
    rec = invoices.reconciliation_rows(t.portal_invoice.repartition(7), shuffled,
                                       t.erp_invoice_history.repartition(3), t.code_lookup)
    plain = invoices.reconciliation_rows(t.portal_invoice, t.portal_log, t.erp_invoice_history, t.code_lookup)
    assert normalize_rows(rec.collect()) == normalize_rows(plain.collect())


def test_repeated_log_rows_change_nothing(tables):
    t = tables
    doubled = t.portal_log.unionByName(t.portal_log)
    once = workers.worker_status_flags(t.worker_profile, t.portal_log)
    twice = workers.worker_status_flags(t.worker_profile, doubled)
    assert normalize_rows(once.collect()) == normalize_rows(twice.collect())


def test_empty_log_gives_zero_flags(tables):
    t = tables
    empty = t.portal_log.limit(0)
    out = workers.worker_status_flags(t.worker_profile, empty)
    assert out.count() == t.worker_profile.count()
    totals = out.agg(*[F.sum(f).alias(f) for f in FLAGS]).first()
    assert all(totals[f] == 0 for f in FLAGS)
    dates = out.where(F.col("erp_last_created_date").isNotNull() | F.col("tos_acceptance_date").isNotNull())
    assert dates.count() == 0
