"""Hand-worked cases for the rules a natural-looking version would get wrong.

All rows here are made up for the tests; each test builds only what it needs and
fills the other columns with neutral values.
"""

from datetime import datetime
from decimal import Decimal

from ledgerlink.plans import features, invoices, reports, workers
from ledgerlink.sources.schemas import ALL_TABLES

JAN, FEB, MAR = datetime(2024, 1, 1), datetime(2024, 2, 1), datetime(2024, 3, 1)
OPEN = datetime(9999, 12, 31)


def frame(spark, table, rows):
    """A DataFrame of ``table``'s declared schema from dicts of the columns that matter."""
    spec = ALL_TABLES[table]
    return spark.createDataFrame([tuple(r.get(c) for c in spec.column_names) for r in rows], spec.schema)


def profile(key, fid, **kw):
    row = dict(system_key=key, freelancer_id=fid, internal_profile_id=None if fid is None else fid + 1000, primary_email="w@x.test",
               first_name="Ann", last_name="Lee", approver_id=None, profile_created_date=JAN,
               active_start_time=JAN, active_end_time=OPEN, is_active=1, business_unit="EU_CZ",
               worker_type="Consultant", engagement_status="Active", employed_by="AGENCY",
               agreement_type="Freelance")
    row.update(kw)
    return row


def units(spark, rows=(("EU_CZ", 1),)):
    return frame(spark, "business_unit", [
        dict(business_unit_code=c, country_code="CZ", country_name="Czechia", region="Europe", is_active_entity=a)
        for c, a in rows])


def log(log_id, log_type, fid, created=JAN, **kw):
    row = dict(log_id=log_id, log_type=log_type, freelancer_id=fid, created_date=created, ingested_at=created)
    row.update(kw)
    return row


def _order(row):
    return tuple((v is not None, v) for v in row)


def rows_of(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_order)


def test_null_end_time_ranks_last_and_ties_go_to_higher_key(spark):
    wp = frame(spark, "worker_profile", [
        profile(1, 10, agreement_type="Undefined", active_end_time=OPEN),
        profile(2, 10, agreement_type="Freelance", active_end_time=datetime(2023, 1, 1), is_active=0),
        profile(3, 10, agreement_type="Permanent", active_end_time=None, is_active=0),
        profile(4, 20, agreement_type="Permanent", active_end_time=JAN),
        profile(5, 20, agreement_type="Freelance", active_end_time=JAN),
        profile(6, 30, agreement_type="Undefined "),
        profile(7, 40, agreement_type=None),
    ])
    assert rows_of(workers.latest_agreement(wp), "freelancer_id", "agreement_type") == [
        (10, "Freelance"), (20, "Freelance"), (30, "Undefined ")]
    kept = workers.agreement_fallback(wp)
    assert rows_of(kept, "system_key", "agreement_type") == [(1, "Undefined"), (2, "Freelance"), (5, "Freelance")]


def test_fallback_refused_when_latest_defined_is_not_freelance(spark):
    wp = frame(spark, "worker_profile", [
        profile(1, 10, agreement_type="Undefined"),
        profile(2, 10, agreement_type="Freelance", active_end_time=datetime(2023, 1, 1), is_active=0),
        profile(3, 10, agreement_type="Permanent", active_end_time=datetime(2024, 1, 1), is_active=0),
    ])
    assert workers.agreement_fallback(wp).where("system_key = 1").count() == 0


def test_scope_is_per_row_and_per_unit_row(spark):
    wp = frame(spark, "worker_profile", [
        profile(1, 10, business_unit="EU_CZ"), profile(2, 11, business_unit="EU_PL"),
        profile(3, 12, business_unit="EU_FR"), profile(4, 13, employed_by=None),
        profile(5, 14, business_unit="eu_cz"), profile(6, 15, business_unit="EU_CZ ", is_active=1),
        profile(7, 10, is_active=0, agreement_type="Freelance"),
    ])
    bu = units(spark, [("EU_CZ", 1), ("EU_CZ", 1), ("EU_PL", 0)])
    assert rows_of(workers.worker_scope(wp, bu), "system_key") == [(1,), (1,)]


def test_approver_through_hr_row_and_strict_name(spark):
    wp = frame(spark, "worker_profile", [profile(1, 10, approver_id=7), profile(2, 11, approver_id=7)])
    hr = frame(spark, "hr_worker", [
        dict(freelancer_id=10, internal_profile_id=80, approver_id=8, email="w10@x.test", last_name="W"),
        dict(freelancer_id=11, internal_profile_id=81, approver_id=9, email="w11@x.test", last_name="W"),
        dict(freelancer_id=8, internal_profile_id=1, approver_id=None, email="a8@x.test", first_name="Sam", last_name="Lee"),
        dict(freelancer_id=9, internal_profile_id=2, approver_id=None, email="a9@x.test", first_name=None, last_name="Lee"),
    ])
    got = rows_of(workers.worker_approver(wp, hr), "system_key", "approver_id", "approver_email", "approver_name")
    assert got == [(1, 7, "a8@x.test", "Lee Sam"), (2, 7, "a9@x.test", None)]
    app = frame(spark, "hr_applicant", [dict(internal_profile_id=80, first_name="Cand", last_name="Idate")])
    got = rows_of(workers.worker_applicant(wp, hr, app), "system_key", "internal_profile_id", "candidate_first_name")
    assert got == [(1, 1010, "Cand"), (2, 1011, None)]


def test_terms_stay_accepted_and_repeats_change_nothing(spark):
    rows = [log(1, "terms_of_service", 10, JAN, is_accepted=1), log(2, "terms_of_service", 10, FEB, is_accepted=0),
            log(3, "notification", 10, JAN, is_deleted=None), log(4, "notification", 11, JAN, is_deleted=0),
            log(5, "terms_of_service", None, MAR, is_accepted=1)]
    pl = frame(spark, "portal_log", rows)
    twice = frame(spark, "portal_log", rows + rows)
    for src in (pl, twice):
        assert rows_of(workers.terms_acceptance(src), "freelancer_id", "tos_acceptance_date") == [
            (None, MAR), (10, JAN)]
        assert rows_of(workers.active_alerts_flag(src), "freelancer_id") == [(11,)]
    wp = frame(spark, "worker_profile", [profile(1, 10), profile(2, None)])
    flags = rows_of(workers.worker_status_flags(wp, twice), "system_key", "is_tos_accepted", "has_active_alerts")
    assert flags == [(1, 1, 0), (2, 0, 0)]


def test_supplier_mapping_maxima_are_independent(spark):
    pl = frame(spark, "portal_log", [
        log(1, "erp_supplier", 10, JAN, erp_supplier_id=20, updated_date=JAN),
        log(2, "erp_supplier", 10, MAR, erp_supplier_id=10, updated_date=FEB),
        log(3, "erp_supplier", 11, JAN, erp_supplier_id=9),
        log(4, "erp_supplier", 11, JAN, erp_supplier_id=10),
    ])
    got = rows_of(invoices.supplier_mapping(pl), "freelancer_id", "supplier_id", "erp_created_date", "erp_updated_date")
    assert got == [(10, 20, MAR, FEB), (11, 10, JAN, None)]


def _history(hid, invoice_id, number, supplier, active, status="40"):
    return dict(history_id=hid, invoice_id=invoice_id, version_no=1, supplier_id=supplier,
                supplier_invoice_number=number, invoice_code=f"E{hid}", status_code=status,
                total_amount_excl_tax=Decimal("10.00"), total_amount_incl_tax=Decimal("12.10"),
                currency_id="EUR", received_date=JAN, due_date=FEB, active=active, valid_from=JAN)


def test_reconciliation_keeps_active_or_unmatched_only(spark):
    inv = frame(spark, "portal_invoice", [
        dict(portal_invoice_id=i, freelancer_id=10, erp_invoice_number=n, status_id=1, created_date=JAN)
        for i, n in [(1, "A"), (2, "B"), (3, "C"), (4, "D"), (5, "E"), (6, "inv-1 "), (7, None)]
    ])
    pl = frame(spark, "portal_log", [log(1, "erp_supplier", 10, JAN, erp_supplier_id=5)])
    hist = frame(spark, "erp_invoice_history", [
        _history(1, 100, "B", 5, 0),                                            # only inactive: vanishes
        _history(2, 101, "C", 5, 1), _history(3, 101, "C", 5, 0),               # one of each: one row
        _history(4, 102, "D", 5, 1), _history(5, 102, "D", 5, 1, status="90"),  # two active: two rows
        _history(6, None, "E", 5, 0),                                           # NULL invoice id: kept
        _history(7, 103, "INV-1", 5, 1), _history(8, 104, "A", 6, 1),           # other supplier: unmatched
    ])
    code = frame(spark, "code_lookup", [dict(tdesc_name="t_ord_invoice", code="90", label="Rejected"),
                                        dict(tdesc_name="t_ord_invoice", code="90", label="Refused"),
                                        dict(tdesc_name="t_other", code="40", label="Paid")])
    rec = invoices.invoice_reconciliation(inv, pl, hist, code)
    got = [(r["portal_invoice_id"], r["is_erp_record_active"], r["erp_status_label"]) for r in rec.collect()]
    assert got == [(1, None, None), (3, 1, None), (4, 1, None), (4, 1, "Refused"), (4, 1, "Rejected"),
                   (5, 0, None), (6, None, None), (7, None, None)]
    norm = reports.invoice_number_normalized_match(inv, pl, hist)
    assert rows_of(norm.where("portal_invoice_id = 6"), "history_id") == [(7,)]
    status = {r["portal_invoice_id"]: r["match_status"] for r in reports.invoice_match_status(inv, pl, hist).collect()}
    assert status == {1: "unmatched", 2: "inactive_only", 3: "matched", 4: "multiple_active",
                      5: "inactive_only", 6: "unmatched", 7: "no_number"}


def _lookup(spark):
    return frame(spark, "code_lookup", [
        dict(tdesc_name="bank_account_type", code="1", label="Invoices"),
        dict(tdesc_name="bank_account_type", code="2", label="Expenses"),
        dict(tdesc_name="banking_system", code="1", label="SEPA"),
        dict(tdesc_name="address_type", code="1", label="Invoicing"),
        dict(tdesc_name="city", code="1", label="Prague"),
        dict(tdesc_name="country", code="1", label="Czechia"),
        dict(tdesc_name="document_category", code="7", label="Incorporation"),
        dict(tdesc_name="document_category", code="20", label="Bank certificate"),
    ])


def test_latest_complete_records_win(spark):
    ir = frame(spark, "internal_record", [dict(internal_record_id=1, freelancer_id=10, record_type="r", created_date=JAN)])
    hr = frame(spark, "hr_worker", [dict(freelancer_id=10, internal_profile_id=1, email="e", last_name="L")] * 2)
    bank = frame(spark, "bank_account", [
        dict(bank_information_id=5, internal_record_id=1, bank_information_type_id=1, label="Old", bic="B",
             iban="XQ5", bank_information_system_id=1, is_disabled=None),
        dict(bank_information_id=9, internal_record_id=1, bank_information_type_id=1, label="New", bic="B",
             iban="XQ9", bank_information_system_id=6, is_disabled=0),                  # unknown system
        dict(bank_information_id=12, internal_record_id=1, bank_information_type_id=2, label="Exp", bic="B",
             iban="XQ12", bank_information_system_id=1, is_disabled=0),                 # not for invoices
        dict(bank_information_id=15, internal_record_id=1, bank_information_type_id=1, label="Off", bic="B",
             iban="XQ15", bank_information_system_id=1, is_disabled=1),                 # disabled
    ])
    addr = frame(spark, "address", [
        dict(address_id=5, internal_record_id=1, address_type_id=1, street_line="Main 5", zip_code="01000",
             city_id=1, country_id=1),
        dict(address_id=9, internal_record_id=1, address_type_id=1, street_line="Main 9", zip_code="01000",
             city_id=77, country_id=1),
    ])
    docs = frame(spark, "document_info", [
        dict(document_id=1, freelancer_id=10, category_id=7, is_disabled=0, uploaded_date=JAN, file_name="a"),
        dict(document_id=2, freelancer_id=10, category_id=20, is_disabled=None, uploaded_date=JAN, file_name="b"),
        dict(document_id=3, freelancer_id=11, category_id=29, is_disabled=0, uploaded_date=JAN, file_name="c"),
        *(dict(document_id=4 + n, freelancer_id=12, category_id=c, is_disabled=0, uploaded_date=JAN, file_name="d")
          for n, c in enumerate((20, 7, 20, 7))),  # each document twice
    ])
    code = _lookup(spark)
    assert rows_of(features.latest_bank_account(bank, ir, hr, code), "freelancer_id", "bank_information_id",
                   "bank_name") == [(10, 5, "Old")]
    assert rows_of(features.latest_billing_address(addr, ir, hr, code), "freelancer_id", "address_id",
                   "city") == [(10, 5, "Prague")]
    assert rows_of(features.compliance_doc_pivot(docs, code), "freelancer_id", "has_incorporation_doc",
                   "has_bank_verification_doc") == [(10, 1, 0), (12, 1, 1)]
