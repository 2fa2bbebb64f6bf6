"""Jobs with parameters, run with non-default values against SQL using the same values."""

from datetime import date, datetime

import pytest

from ledgerlink import jobs
from ledgerlink.plans import reference_sql
from tests.compare import assert_same_rows


@pytest.mark.parametrize("moment", [datetime(2021, 6, 30, 12, 0), datetime(2026, 12, 31)])
def test_as_of_jobs(spark, sf001, duck_sf001, moment):
    literal = moment.strftime("%Y-%m-%d %H:%M:%S")
    for name in ("worker_profile_as_of", "invoice_status_as_of"):
        sql = reference_sql.sql_text(name).replace("2025-01-01 00:00:00", literal)
        assert_same_rows(getattr(jobs, name)(spark, sf001, as_of=moment), duck_sf001, sql)


def test_aging_on_another_day(spark, sf001, duck_sf001):
    sql = reference_sql.sql_text("invoice_aging_buckets").replace("DATE '2026-06-30'", "DATE '2024-03-15'")
    assert_same_rows(jobs.invoice_aging_buckets(spark, sf001, as_of=date(2024, 3, 15)), duck_sf001, sql)


def test_heavy_hitter_threshold(spark, sf001, duck_sf001):
    low = {r["freelancer_id"] for r in jobs.log_heavy_hitters(spark, sf001, min_share=0.001).collect()}
    high = {r["freelancer_id"] for r in jobs.log_heavy_hitters(spark, sf001, min_share=0.01).collect()}
    assert high <= low and len(low) > len(high)
