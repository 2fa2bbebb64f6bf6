"""Runnable jobs: one function per query, taking a session and a source folder.

The source folder holds one ``<table>.parquet`` per input. Each job reads the
inputs it needs with their declared schemas and returns a lazy DataFrame; nothing
is collected. Batch jobs also take :class:`ledgerlink.sources.CatalogTables` in place of
the folder, to read their inputs by name. Use :func:`ledgerlink.sources.write_table` to store a result, or the
command line in ``ledgerlink.__main__``.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.config import DEFAULT_SETTINGS, Settings
from ledgerlink.plans import (
    audits, crosschecks, features, graphs, history, incremental, invoices, linking, models, pairing, payables, reports, sketches,
    validation, workers,
)
from ledgerlink.session import checkpoint_root, state_folder
from ledgerlink.sources import Tables, publish, register_folder
from ledgerlink.sources.sinks import quoted
from ledgerlink.streaming import daily_activity, erp_current, invoice_reconcile, log_flags, sessions, stalled
from ledgerlink.streaming.common import run_to_end


def _t(spark: SparkSession, source_dir: str | Tables) -> Tables:
    return source_dir if isinstance(source_dir, Tables) else Tables(spark, source_dir)


# --- worker master --------------------------------------------------------

def worker_master(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    t = _t(spark, source_dir)
    return workers.worker_master(
        t.worker_profile, t.business_unit, t.hr_worker, t.hr_applicant, t.portal_log, settings
    )


def latest_agreement(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return workers.latest_agreement(_t(spark, source_dir).worker_profile, settings)


def worker_scope(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    t = _t(spark, source_dir)
    return workers.worker_scope(t.worker_profile, t.business_unit, settings)


def agreement_fallback(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return workers.agreement_fallback(_t(spark, source_dir).worker_profile, settings)


def worker_geography(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    t = _t(spark, source_dir)
    return workers.worker_geography(t.worker_profile, t.business_unit, settings)


def worker_applicant(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return workers.worker_applicant(t.worker_profile, t.hr_worker, t.hr_applicant)


def worker_approver(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return workers.worker_approver(t.worker_profile, t.hr_worker)


def worker_status_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return workers.worker_status_flags(t.worker_profile, t.portal_log)


def experience_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    return workers.experience_flag(_t(spark, source_dir).portal_log)


def compliance_doc_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    return workers.compliance_doc_flag(_t(spark, source_dir).portal_log)


def terms_acceptance(spark: SparkSession, source_dir: str) -> DataFrame:
    return workers.terms_acceptance(_t(spark, source_dir).portal_log)


def active_alerts_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    return workers.active_alerts_flag(_t(spark, source_dir).portal_log)


def erp_supplier_sync(spark: SparkSession, source_dir: str) -> DataFrame:
    return workers.erp_supplier_sync(_t(spark, source_dir).portal_log)


def erp_request_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    return workers.erp_request_flag(_t(spark, source_dir).portal_log)


def timesheet_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    return workers.timesheet_flag(_t(spark, source_dir).portal_log)


def billing_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    return workers.billing_flag(_t(spark, source_dir).portal_log)


def corporate_entity_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    return workers.corporate_entity_flag(_t(spark, source_dir).portal_log)


# --- profile features -----------------------------------------------------

def profile_features(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS, scoped: bool = True
) -> DataFrame:
    t = _t(spark, source_dir)
    return features.profile_features(
        t.worker_profile, t.business_unit, t.hr_worker, t.internal_record, t.bank_account,
        t.document_info, t.address, t.code_lookup, settings, scoped=scoped,
    )


def latest_bank_account(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    t = _t(spark, source_dir)
    return features.latest_bank_account(t.bank_account, t.internal_record, t.hr_worker, t.code_lookup, settings)


def compliance_doc_pivot(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    t = _t(spark, source_dir)
    return features.compliance_doc_pivot(t.document_info, t.code_lookup, settings)


def latest_billing_address(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    t = _t(spark, source_dir)
    return features.latest_billing_address(t.address, t.internal_record, t.hr_worker, t.code_lookup, settings)


# --- invoice reconciliation -----------------------------------------------

def invoice_reconciliation(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    t = _t(spark, source_dir)
    return invoices.invoice_reconciliation(
        t.portal_invoice, t.portal_log, t.erp_invoice_history, t.code_lookup, settings
    )


def erp_status_dictionary(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return invoices.erp_status_dictionary(_t(spark, source_dir).code_lookup, settings)


def supplier_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    return invoices.supplier_mapping(_t(spark, source_dir).portal_log)


def invoice_supplier_link(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return invoices.invoice_supplier_link(t.portal_invoice, t.portal_log)


def invoice_erp_match(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return invoices.invoice_erp_match(t.portal_invoice, t.portal_log, t.erp_invoice_history)


def invoice_status_decode(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    t = _t(spark, source_dir)
    return invoices.invoice_status_decode(
        t.portal_invoice, t.portal_log, t.erp_invoice_history, t.code_lookup, settings
    )


def invoice_amounts_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return invoices.invoice_amounts_timeline(t.portal_invoice, t.portal_log, t.erp_invoice_history)


# --- history --------------------------------------------------------------

def current_profile_version(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.current_profile_version(_t(spark, source_dir).worker_profile)


def profile_version_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.profile_version_rank(_t(spark, source_dir).worker_profile)


def worker_profile_as_of(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_SETTINGS.as_of) -> DataFrame:
    return history.worker_profile_as_of(_t(spark, source_dir).worker_profile, as_of)


def profile_attribute_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.profile_attribute_changes(_t(spark, source_dir).worker_profile)


def erp_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.erp_status_transitions(_t(spark, source_dir).erp_invoice_history)


def invoice_status_as_of(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_SETTINGS.as_of) -> DataFrame:
    return history.invoice_status_as_of(_t(spark, source_dir).erp_invoice_history, as_of)


def profile_validity_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.profile_validity_gaps(_t(spark, source_dir).worker_profile)


# --- data checks ----------------------------------------------------------

def soft_delete_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return audits.soft_delete_filter(t.bank_account, t.document_info, t.portal_log)


def hub_unit_check(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return audits.hub_unit_check(spark, _t(spark, source_dir).business_unit, settings)


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return audits.duplicate_key_report(t.hr_worker, t.hr_applicant, t.business_unit, t.code_lookup, t.portal_log)


def multi_active_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.multi_active_profiles(_t(spark, source_dir).worker_profile)


def worker_master_grain_check(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    t = _t(spark, source_dir)
    master = workers.worker_master(
        t.worker_profile, t.business_unit, t.hr_worker, t.hr_applicant, t.portal_log, settings, ordered=False
    )
    return audits.grain_check(master)


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return audits.orphan_references(
        t.worker_profile, t.hr_worker, t.internal_record, t.bank_account, t.address,
        t.document_info, t.portal_log, t.portal_invoice,
    )


def erp_amount_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.erp_amount_anomalies(_t(spark, source_dir).erp_invoice_history)


def shared_bank_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return audits.shared_bank_accounts(t.bank_account, t.internal_record)


def portal_log_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.portal_log_dedup(_t(spark, source_dir).portal_log)


def late_log_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.late_log_rows(_t(spark, source_dir).portal_log)


# --- reports --------------------------------------------------------------

def _master(t: Tables, settings: Settings) -> DataFrame:
    return workers.worker_master(
        t.worker_profile, t.business_unit, t.hr_worker, t.hr_applicant, t.portal_log, settings, ordered=False
    )


def _bank(t: Tables, settings: Settings) -> DataFrame:
    return features.latest_bank_account(t.bank_account, t.internal_record, t.hr_worker, t.code_lookup, settings)


def _reconciliation(t: Tables, settings: Settings) -> DataFrame:
    return invoices.reconciliation_rows(t.portal_invoice, t.portal_log, t.erp_invoice_history, t.code_lookup, settings)


def invoice_match_status(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return reports.invoice_match_status(t.portal_invoice, t.portal_log, t.erp_invoice_history)


def erp_only_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return reports.erp_only_invoices(t.erp_invoice_history, t.portal_invoice, t.portal_log)


def supplier_mismatch_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return reports.supplier_mismatch_invoices(t.portal_invoice, t.portal_log, t.erp_invoice_history)


def invoice_number_normalized_match(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return reports.invoice_number_normalized_match(t.portal_invoice, t.portal_log, t.erp_invoice_history)


def invoice_payment_timing(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return reports.invoice_payment_timing(_reconciliation(_t(spark, source_dir), settings))


def invoice_totals_by_status_currency(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return reports.invoice_totals_by_status_currency(_reconciliation(_t(spark, source_dir), settings))


def onboarding_funnel_by_unit(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return reports.onboarding_funnel_by_unit(_master(_t(spark, source_dir), settings))


def worker_counts_by_geography(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return reports.worker_counts_by_geography(_master(_t(spark, source_dir), settings))


def invoiced_without_erp_sync(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    return reports.invoiced_without_erp_sync(_master(_t(spark, source_dir), settings))


def profile_completeness(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    t = _t(spark, source_dir)
    feats = features.profile_features(
        t.worker_profile, t.business_unit, t.hr_worker, t.internal_record, t.bank_account,
        t.document_info, t.address, t.code_lookup, settings, ordered=False,
    )
    return reports.profile_completeness(feats)


def invoice_aging_buckets(spark: SparkSession, source_dir: str, as_of: date = DEFAULT_SETTINGS.aging_as_of) -> DataFrame:
    return reports.invoice_aging_buckets(_t(spark, source_dir).erp_invoice_history, as_of)


def invoice_audit_sample(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    t = _t(spark, source_dir)
    status = reports.invoice_match_status(t.portal_invoice, t.portal_log, t.erp_invoice_history)
    return reports.invoice_audit_sample(status, fraction, seed)


# --- sketches -------------------------------------------------------------

def approx_distinct_freelancers_by_log_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_distinct_freelancers_by_log_type(_t(spark, source_dir).portal_log)


def approx_payment_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_payment_delay_quantiles(_t(spark, source_dir).erp_invoice_history)


def log_heavy_hitters(spark: SparkSession, source_dir: str, min_share: float = 0.01) -> DataFrame:
    return sketches.log_heavy_hitters(_t(spark, source_dir).portal_log, min_share)


# --- streaming ------------------------------------------------------------
# Each job runs its stream over everything available (trigger ``availableNow``),
# keeping progress and state under the session's checkpoint folder, and returns
# the table it maintains. A rerun over the same source resumes from its checkpoint.

def _stream_paths(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    root = state_folder(spark, job, source)
    return f"{root}/checkpoint", f"{root}/table"


def portal_log_stream_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    checkpoint, table = _stream_paths(spark, "portal_log_stream_flags", t.path("portal_log"))
    run_to_end(log_flags.start_log_flags_stream(spark, t.path("portal_log"), table, checkpoint))
    return log_flags.read_log_flags(spark, table)


def portal_log_daily_activity_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    checkpoint, table = _stream_paths(spark, "portal_log_daily_activity_stream", t.path("portal_log"))
    run_to_end(daily_activity.start_daily_activity_stream(spark, t.path("portal_log"), table, checkpoint))
    return daily_activity.read_daily_activity(spark, table)


def erp_history_stream_current(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    checkpoint, table = _stream_paths(spark, "erp_history_stream_current", t.path("erp_invoice_history"))
    run_to_end(erp_current.start_erp_current_stream(spark, t.path("erp_invoice_history"), table, checkpoint))
    return erp_current.read_erp_current(spark, table)


def portal_invoice_stream_reconcile(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    t = _t(spark, source_dir)
    checkpoint, table = _stream_paths(spark, "portal_invoice_stream_reconcile", t.path("portal_invoice"))
    run_to_end(invoice_reconcile.start_invoice_reconcile_stream(
        spark, t.path("portal_invoice"), t.portal_log, t.erp_invoice_history, t.code_lookup,
        table, checkpoint, settings,
    ))
    return invoice_reconcile.read_reconciled(spark, table).select(*invoices.RECONCILIATION_COLUMNS)


def portal_activity_sessions_stream(spark: SparkSession, source_dir: str, quiet: timedelta = timedelta(days=90)) -> DataFrame:
    t = _t(spark, source_dir)
    checkpoint, table = _stream_paths(spark, "portal_activity_sessions_stream", t.path("portal_log"))
    run_to_end(sessions.start_sessions_stream(spark, t.path("portal_log"), table, checkpoint))
    return sessions.read_sessions(spark, table, quiet)


def stalled_erp_invoices_stream(spark: SparkSession, source_dir: str, wait: timedelta = timedelta(days=30)) -> DataFrame:
    t = _t(spark, source_dir)
    ledgers = t.path("erp_invoice_history"), t.path("erp_invoice_pending")
    pending = state_folder(spark, "pending", ledgers[1]).rsplit("/", 1)[1]  # either ledger rewritten: another input
    checkpoint, table = _stream_paths(spark, f"stalled_erp_invoices_stream/{pending}", ledgers[0])
    run_to_end(stalled.start_stalled_stream(spark, *ledgers, table, checkpoint))
    return stalled.read_stalled(spark, table, wait)


# --- graphs ---------------------------------------------------------------

def approver_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    return graphs.approver_chain(_t(spark, source_dir).hr_worker)


def approver_cycles(spark: SparkSession, source_dir: str) -> DataFrame:
    return graphs.approver_cycles(_t(spark, source_dir).hr_worker)


def freelancer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return graphs.freelancer_identity_clusters(t.worker_profile, t.bank_account, t.internal_record)


# --- validation -----------------------------------------------------------

def raw_input_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    return validation.raw_input_validation(_t(spark, source_dir))


# --- models ---------------------------------------------------------------

def invoice_rejection_model(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return models.invoice_rejection_model(t.portal_invoice, t.portal_log, t.erp_invoice_history, t.worker_profile)


def payment_delay_model(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return models.payment_delay_model(t.erp_invoice_history, t.portal_invoice, t.worker_profile)


# --- further checks -------------------------------------------------------

def duplicate_invoice_submissions(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.duplicate_invoice_submissions(_t(spark, source_dir).portal_invoice)


def supplier_sync_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.supplier_sync_lag(_t(spark, source_dir).portal_log)


# --- payables -------------------------------------------------------------

def unpaid_approved_invoices(
    spark: SparkSession, source_dir: str, as_of: date | None = None, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    t = _t(spark, source_dir)
    return payables.unpaid_approved_invoices(
        t.portal_invoice, t.portal_log, t.erp_invoice_history, t.erp_invoice_pending, t.code_lookup, as_of, settings
    )


def payables_rollforward(spark: SparkSession, source_dir: str) -> DataFrame:
    return payables.payables_rollforward(_t(spark, source_dir).erp_invoice_history)


def duplicate_erp_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return payables.duplicate_erp_bookings(t.erp_invoice_history, t.erp_invoice_pending, t.portal_log)


def payment_release_check(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    t = _t(spark, source_dir)
    return payables.payment_release_check(
        payables.latest_bookings(t.erp_invoice_history, t.erp_invoice_pending), t.code_lookup,
        linking.supplier_owners(t.portal_log), _bank(t, settings),
        audits.shared_bank_accounts(t.bank_account, t.internal_record),
        payables.duplicate_erp_bookings(t.erp_invoice_history, t.erp_invoice_pending, t.portal_log),
        t.portal_invoice, reports.portal_keys(t.portal_invoice, t.portal_log), settings,
    )


# --- checks across systems ------------------------------------------------

def activity_invoice_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return crosschecks.activity_invoice_reconciliation(t.portal_log, t.portal_invoice, t.erp_invoice_history)


def technical_id_match_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return crosschecks.technical_id_match_audit(t.portal_invoice, t.portal_log, t.erp_invoice_history)


def freelancer_reconciliation_report(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    t = _t(spark, source_dir)
    feats = features.profile_features(
        t.worker_profile, t.business_unit, t.hr_worker, t.internal_record, t.bank_account,
        t.document_info, t.address, t.code_lookup, settings, ordered=False,
    )
    status = reports.with_match_status(t.portal_invoice, t.portal_log, t.erp_invoice_history)
    return crosschecks.freelancer_reconciliation_report(_master(t, settings), feats, status, _reconciliation(t, settings))


def erp_supplier_creation_file(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    t = _t(spark, source_dir)
    return crosschecks.erp_supplier_creation_file(
        t.portal_log, t.worker_profile,
        features.latest_bank_account(t.bank_account, t.internal_record, t.hr_worker, t.code_lookup, settings),
        features.latest_billing_address(t.address, t.internal_record, t.hr_worker, t.code_lookup, settings),
        features.compliance_doc_pivot(t.document_info, t.code_lookup, settings),
    )


# --- links that the match by number misses ---------------------------------

def invoice_number_typos(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return linking.invoice_number_typos(t.portal_invoice, t.portal_log, t.erp_invoice_history, t.erp_invoice_pending)


def invoice_supplier_in_force(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return linking.invoice_supplier_in_force(t.portal_invoice, t.portal_log, t.erp_invoice_history)


def invoice_pairing(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return pairing.invoice_pairing(t.portal_invoice, t.portal_log, t.erp_invoice_history, t.erp_invoice_pending)


# --- changes and measures over time -----------------------------------------

def reconciliation_changes(
    spark: SparkSession, source_dir: str, since: datetime = datetime(2026, 1, 1), settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile what had arrived before ``since``, bring that up to date, and return what changed."""
    t = _t(spark, source_dir)
    moment = F.lit(since.isoformat()).cast("timestamp_ntz")
    now = incremental.Inputs(t.portal_invoice, t.portal_log, t.erp_invoice_history, t.code_lookup)
    earlier = incremental.Inputs(
        t.portal_invoice.where(F.col("created_date") < moment), t.portal_log.where(F.col("ingested_at") < moment),
        t.erp_invoice_history.where(F.col("valid_from") < moment), t.code_lookup,
    )
    place = f"{checkpoint_root(spark).rstrip('/')}/reconciliation-{uuid.uuid4().hex}"
    incremental.keep(earlier, f"{place}/earlier", settings)
    return incremental.update(now, f"{place}/earlier", f"{place}/now", settings)


def audit_measures_by_month(spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    t = _t(spark, source_dir)
    status = reports.with_match_status(t.portal_invoice, t.portal_log, t.erp_invoice_history)
    return reports.audit_measures_by_month(status, _reconciliation(t, settings), t.worker_profile)


# --- published tables -------------------------------------------------------

AUDIT_TABLES = {"worker_master": "freelancer_id", "profile_features": "freelancer_id", "invoice_reconciliation": "portal_invoice_id"}


def audit_tables_refresh(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULT_SETTINGS, database: str = "audit"
) -> DataFrame:
    """Publish the three main results as tables of ``database`` and count their rows and keys.

    Inputs are read by name; a folder's tables are first named in two databases of its
    own. All three are written before the first name is switched.
    """
    if isinstance(source_dir, str):
        own = hashlib.sha1(source_dir.encode("utf-8")).hexdigest()[:8]
        source_dir = register_folder(spark, source_dir, f"warehouse_{own}", f"staging_{own}")
    results = {
        "worker_master": worker_master(spark, source_dir, settings),
        "profile_features": profile_features(spark, source_dir, settings),
        "invoice_reconciliation": invoice_reconciliation(spark, source_dir, settings),
    }
    publish(results, database)
    counts = [audits.key_counts(spark.table(quoted(database, name)), name, key) for name, key in AUDIT_TABLES.items()]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


# --- jobs with several results, each written on its own --------------------

PARTS: dict[str, Callable[[SparkSession, str | Tables], dict[str, DataFrame]]] = {
    "erp_supplier_creation_file": lambda spark, source: crosschecks.creation_file_parts(erp_supplier_creation_file(spark, source)),
    "payment_release_check": lambda spark, source: payables.payment_file_parts(payment_release_check(spark, source)),
    "raw_input_validation": lambda spark, source: validation.quarantine(_t(spark, source)),
}
