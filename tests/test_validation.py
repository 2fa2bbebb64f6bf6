"""Input validation on small made-up tables holding each kind of defect."""

import os
import tempfile
import time
from datetime import datetime
from decimal import Decimal

import pytest

from ledgerlink.plans import validation
from ledgerlink.sources import ALL_TABLES, MissingColumnsError, Tables

T0 = datetime(2024, 1, 1)


def _write(spark, folder, name, rows):
    spec = ALL_TABLES[name]
    spark.createDataFrame(rows, spec.schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def _profile(key, fid, approver=None, first="Ann"):
    return (key, fid, 1, "a@x.test", first, "Lee", approver, T0, T0, None, 1, "EU_CZ",
            "Consultant", "Active", "AGENCY", "Freelance")


@pytest.fixture(scope="module")
def defect_dir(spark):
    # Made-up rows: every table is small and each defect appears once.
    folder = tempfile.mkdtemp(prefix="ledgerlink-validation-")
    _write(spark, folder, "worker_profile", [
        _profile(1, 100, approver=100), _profile(2, 101, approver=555),   # approver 555 unknown
        _profile(3, 102, first=None), _profile(3, 103),                  # NULL first name; key 3 twice
    ])
    _write(spark, folder, "business_unit", [("EU_CZ", "CZ", "Czechia", "Europe", 1)])
    _write(spark, folder, "hr_worker", [(100, 1, None, "h@x.test", "A", "B"), (101, 2, 100, "g@x.test", "C", "D")])
    _write(spark, folder, "hr_applicant", [(1, "A", "B", "p@x.test")])
    _write(spark, folder, "portal_log", [
        (1, "invoice", 100, T0, None, None, None, None, "m", T0),
        (1, "invoice", 100, T0, None, None, None, None, "m", T0),        # an exact repeat: fine
        (2, "invoice", 100, T0, None, None, None, None, "m", T0),
        (2, "invoice", 101, T0, None, None, None, None, "m", T0),        # same id, other values
        (3, "timesheet", None, T0, None, None, None, None, "m", T0),     # NULL freelancer
        (4, "timesheet", 777, T0, None, None, None, None, "m", T0),      # unknown freelancer
    ])
    _write(spark, folder, "internal_record", [(10, 100, "main", T0), (11, None, "main", T0)])
    _write(spark, folder, "bank_account", [(20, 10, 1, "Bank", "BIC", "XQ1", 1, 0),
                                           (21, 99, 1, "Bank", "BIC", "XQ2", 1, None)])
    _write(spark, folder, "document_info", [(30, 100, 7, 0, T0, "f.pdf")])
    _write(spark, folder, "address", [(40, 10, 1, "Main St", "01000", 1, 1)])
    _write(spark, folder, "portal_invoice", [(50, 100, "INV-1", 1, 1, T0, T0, 0),
                                             (50, 100, "INV-2", 2, 1, T0, T0, 0)])
    _write(spark, folder, "erp_invoice_history", [
        (60, 600, 1, 5, "INV-1", "E1", "F", None, Decimal("1.00"), Decimal("2.00"), "EUR", T0, T0, None, 1, T0)])
    _write(spark, folder, "code_lookup", [("t_ord_invoice", "F", "Paid")])
    return folder


def test_reports_every_defect(spark, defect_dir):
    report = {tuple(r) for r in validation.raw_input_validation(Tables(spark, defect_dir)).collect()}
    assert report == {
        ("worker_profile", "3", "null first_name"),
        ("worker_profile", "3", "duplicate key"),
        ("worker_profile", "2", "no hr_worker.freelancer_id for approver_id"),
        ("portal_log", "2", "conflicting copies"),
        ("portal_log", "3", "null freelancer_id"),
        ("portal_log", "4", "no worker_profile.freelancer_id for freelancer_id"),
        ("internal_record", "11", "null freelancer_id"),
        ("bank_account", "21", "no internal_record.internal_record_id for internal_record_id"),
        ("portal_invoice", "50", "duplicate key"),
    }


def test_quarantine_split_partitions_rows(spark, defect_dir):
    tables = Tables(spark, defect_dir)
    report = validation.raw_input_validation(tables)
    clean, held = validation.quarantine_split(tables.portal_log, ALL_TABLES["portal_log"], report)
    assert sorted(r["log_id"] for r in clean.collect()) == [1, 1]
    assert sorted(r["log_id"] for r in held.collect()) == [2, 2, 3, 4]


def test_missing_column_is_named(spark, tmp_path):
    path = str(tmp_path / "business_unit.parquet")
    spark.createDataFrame([("EU_CZ", "CZ")], "business_unit_code string, country_code string").write.parquet(path)
    with pytest.raises(MissingColumnsError, match="country_name"):
        Tables(spark, str(tmp_path)).business_unit


def test_boolean_flags_are_cast_on_load(spark, tmp_path):
    path = str(tmp_path / "business_unit.parquet")
    spark.createDataFrame(
        [("EU_CZ", "CZ", "Czechia", "Europe", True), ("EU_PL", "PL", "Poland", "Europe", False)],
        "business_unit_code string, country_code string, country_name string, region string, "
        "is_active_entity boolean",
    ).write.parquet(path)
    df = Tables(spark, str(tmp_path)).business_unit
    assert dict(df.dtypes)["is_active_entity"] == "int"
    assert sorted(r["is_active_entity"] for r in df.collect()) == [0, 1]


def test_rewritten_input_is_read_with_its_new_types(spark, tmp_path):
    path = str(tmp_path / "business_unit.parquet")
    spark.createDataFrame([("EU_CZ", "CZ", "Czechia", "Europe", 1)],
                          "business_unit_code string, country_code string, country_name string, region string, "
                          "is_active_entity int").write.parquet(path)
    assert Tables(spark, str(tmp_path)).business_unit.count() == 1
    time.sleep(1.1)  # let the folder's modification time move on
    spark.createDataFrame([("EU_CZ", "CZ", "Czechia", "Europe", True), ("EU_PL", "PL", "Poland", "Europe", False)],
                          "business_unit_code string, country_code string, country_name string, region string, "
                          "is_active_entity boolean").write.mode("overwrite").parquet(path)
    df = Tables(spark, str(tmp_path)).business_unit
    assert sorted(r["is_active_entity"] for r in df.collect()) == [0, 1]
