"""Physical plan checks: what the jobs must and must not compile to."""

import contextlib
import io

import pytest

from ledgerlink import jobs

BATCH_JOBS = [
    "worker_master", "profile_features", "invoice_reconciliation", "latest_agreement",
    "worker_status_flags", "latest_bank_account", "latest_billing_address",
    "invoice_match_status", "erp_only_invoices", "supplier_mismatch_invoices",
    "orphan_references", "shared_bank_accounts", "onboarding_funnel_by_unit",
    "worker_counts_by_geography", "log_heavy_hitters", "raw_input_validation",
]


def plan_of(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@contextlib.contextmanager
def conf(spark, key, value):
    old = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, old)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_rows_or_cartesian_products(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


@pytest.mark.parametrize("name", ["latest_agreement", "latest_bank_account", "latest_billing_address",
                                  "current_profile_version", "invoice_status_as_of"])
def test_latest_row_is_limited_before_the_shuffle(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert "WindowGroupLimit" in plan
    assert "Partial" in plan


def test_scope_filters_reach_the_scan(spark, sf001):
    plan = plan_of(jobs.worker_master(spark, sf001))
    assert "EqualTo(is_active,1)" in plan
    assert "EqualTo(worker_type,Consultant)" in plan
    assert "EqualTo(log_type," in plan or "In(log_type," in plan


def test_flag_log_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(jobs.worker_status_flags(spark, sf001))
    log_scans = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "log_type" in line]
    assert log_scans and all("message" not in line for line in log_scans)


def test_null_keys_are_spread_in_the_history_shuffle(spark, sf001):
    with conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), conf(spark, "spark.sql.adaptive.enabled", "false"):
        plan = plan_of(jobs.invoice_reconciliation(spark, sf001))
    assert "hashpartitioning(__null_salt" in plan
    assert "hashpartitioning(__null_salt_r" in plan
