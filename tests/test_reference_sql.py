"""Every job with reference SQL returns the same rows as that SQL, on two data sets."""

import pytest

from ledgerlink import jobs
from ledgerlink.plans import reference_sql
from tests.compare import assert_same_rows

ORDERED = {
    "worker_master": "freelancer_id",
    "profile_features": "freelancer_id",
    "invoice_reconciliation": "portal_invoice_id",
}

NAMES = [n for n in reference_sql.available() if hasattr(jobs, n)]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, duck_sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same_rows(df, duck_sf001, reference_sql.sql_text(name), check_order_by=ORDERED.get(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_same_rows(df, duck_odd, reference_sql.sql_text(name), check_order_by=ORDERED.get(name))
