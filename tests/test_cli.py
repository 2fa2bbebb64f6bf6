"""The command line writes a job's result as a table, and a rerun replaces it whole."""

import os
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgerlink import __main__ as cli
from ledgerlink import jobs
from ledgerlink.plans.audits import key_counts
from ledgerlink.sources import latest_run, publish, read_result, register_folder
from tests.compare import normalize_rows


def test_cli_writes_and_replaces_result(spark, sf001, tmp_path):
    target = str(tmp_path / "recon")
    args = ["invoice_reconciliation", "--source", sf001, "--target", target]
    cli.main(args)
    first_run = latest_run(spark, target)
    first_count = read_result(spark, target).count()
    cli.main(args)
    second_run = latest_run(spark, target)
    again = read_result(spark, target)
    expected = jobs.invoice_reconciliation(spark, sf001)
    assert second_run != first_run and second_run > first_run
    assert normalize_rows(again.collect()) == normalize_rows(expected.collect())
    assert first_count == again.count() == expected.count()
    assert os.path.exists(os.path.join(first_run, "_SUCCESS"))        # earlier runs are kept


def test_incomplete_run_is_ignored(spark, sf001, tmp_path):
    target = str(tmp_path / "m")
    cli.main(["supplier_mapping", "--source", sf001, "--target", target])
    done = latest_run(spark, target)
    os.makedirs(os.path.join(target, "_runs", "run=99999999T000000000000-stopped"))   # a run stopped before commit
    assert latest_run(spark, target) == done


def test_cli_lists_every_job():
    names = set(cli.available_jobs())
    assert {"worker_master", "profile_features", "invoice_reconciliation", "approver_chain"} <= names


def test_auto_shuffle_partitions(spark, sf001, tmp_path):
    from ledgerlink.session import input_bytes, shuffle_partitions_for

    size = input_bytes(spark, sf001)
    assert size > 0
    assert shuffle_partitions_for(spark, sf001) == spark.sparkContext.defaultParallelism
    assert shuffle_partitions_for(spark, sf001, target_bytes=1024) == min(100_000, -(-size // 1024))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        cli.main(["supplier_mapping", "--source", sf001, "--target", str(tmp_path / "m"),
                  "--shuffle-partitions", "auto"])
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(spark.sparkContext.defaultParallelism)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_cli_runs_several_jobs(spark, sf001, tmp_path):
    cli.main(["supplier_mapping", "erp_status_dictionary", "--source", sf001, "--target", str(tmp_path)])
    assert read_result(spark, str(tmp_path / "supplier_mapping")).count() == jobs.supplier_mapping(spark, sf001).count()
    assert read_result(spark, str(tmp_path / "erp_status_dictionary")).count() > 0


def test_folder_of_several_runs_is_not_read_as_one(spark, sf001, tmp_path):
    for _ in range(2):
        cli.main(["supplier_mapping", "--source", sf001, "--target", str(tmp_path / "m")])
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(str(tmp_path / "m"))


def test_jobs_with_two_results_write_both_and_replace_them(spark, sf001, tmp_path):
    target = str(tmp_path / "creation")
    for _ in range(2):
        cli.main(["erp_supplier_creation_file", "--source", sf001, "--target", target])
    complete, incomplete = (read_result(spark, f"{target}/{part}") for part in ("complete", "incomplete"))
    every = jobs.erp_supplier_creation_file(spark, sf001)
    assert complete.count() + incomplete.count() == every.count()
    assert "missing" not in complete.columns and incomplete.where("size(missing) = 0").count() == 0


def test_quarantine_parts_each_input(spark, odd_dir, tmp_path):
    cli.main(["raw_input_validation", "--source", odd_dir, "--target", str(tmp_path)])
    report = read_result(spark, f"{tmp_path}/report")
    for name in ("portal_log", "hr_worker"):
        clean, held = (read_result(spark, f"{tmp_path}/{name}_{part}") for part in ("clean", "quarantined"))
        assert clean.count() + held.count() == spark.read.parquet(f"{odd_dir}/{name}.parquet").count()
        assert (held.count() == 0) == (report.where(f"table_name = '{name}'").count() == 0)


def test_named_inputs_and_published_results(spark, sf001, odd_dir):
    expected = {folder: normalize_rows(jobs.worker_master(spark, folder).collect()) for folder in (sf001, odd_dir)}
    for folder in (odd_dir, sf001):                                # the second run replaces the first
        register_folder(spark, folder, "cli_warehouse", "cli_staging")
        cli.main(["worker_master", "erp_supplier_creation_file", "--source-databases", "cli_warehouse", "cli_staging",
                  "--database", "cli_results"])
        assert normalize_rows(spark.table("cli_results.worker_master").collect()) == expected[folder]
    parts = [spark.table(f"cli_results.erp_supplier_creation_file_{part}").count() for part in ("complete", "incomplete")]
    assert sum(parts) == jobs.erp_supplier_creation_file(spark, sf001).count()


def test_run_that_stops_changes_no_published_table(spark):
    publish({"a": spark.range(3), "b": spark.range(4)}, "stopped")
    files = sorted(spark.table("stopped.a").inputFiles())
    broken = spark.range(5).select(F.raise_error(F.lit("stopped on purpose")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped on purpose"):
        publish({"a": spark.range(9), "b": broken}, "stopped")
    assert (spark.table("stopped.a").count(), spark.table("stopped.b").count()) == (3, 4)
    publish({"a": spark.range(2).withColumn("new", F.lit(1))}, "stopped")          # other columns are fine
    assert spark.table("stopped.a").columns == ["id", "new"] and spark.table("stopped.a").count() == 2
    assert all(os.path.exists(f.removeprefix("file://")) for f in files)           # earlier runs stay


def test_audit_tables_are_refreshed_together(spark, sf001, odd_dir):
    for folder in (odd_dir, sf001, sf001):
        counts = {r["table_name"]: tuple(r)[1:] for r in jobs.audit_tables_refresh(spark, folder, database="audit_test").collect()}
        for name, key in jobs.AUDIT_TABLES.items():
            rows = spark.table(f"audit_test.{name}").collect()
            assert normalize_rows(rows) == normalize_rows(getattr(jobs, name)(spark, folder).collect())
            keys = Counter(r[key] for r in rows)
            nulls = keys.pop(None, 0)
            assert counts[name] == (len(rows), len(keys), sum(n > 1 for n in keys.values()), nulls)


def test_counts_of_an_empty_table(spark):
    none = spark.createDataFrame([], "k long")
    assert tuple(key_counts(none, "t", "k").first()) == ("t", 0, 0, 0, 0)
