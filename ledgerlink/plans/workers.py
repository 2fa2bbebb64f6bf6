"""Worker master: eligible profile rows with geography, HR details and portal flags.

Stages, each a function from DataFrames to a DataFrame:

* ``latest_agreement`` - latest defined agreement per freelancer, over all versions.
* ``worker_scope`` - profile rows of active consultants in active hub units.
* ``agreement_fallback`` - Freelance rows, or Undefined rows whose latest defined
  agreement is Freelance.
* ``worker_geography``, ``worker_applicant``, ``worker_approver`` - left lookups.
* the nine portal flags and ``worker_status_flags``.
* ``worker_master`` - all of the above, sorted by freelancer.

Scope is applied to profile rows, never to freelancer ids, so an old version of an
in-scope freelancer does not come back. Duplicate HR, applicant or unit rows
multiply output rows, as the lookups define; nothing is silently de-duplicated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink import config as C
from ledgerlink.config import DEFAULT_SETTINGS, Settings
from ledgerlink.functions import display_name
from ledgerlink.operators import (
    attach_presence,
    distinct_marker,
    latest_by_end_time,
    left_join_spread,
    presence_aggregate,
)

FID = "freelancer_id"


def _accepted() -> Column:
    return F.col("is_accepted") == 1


def _not_deleted() -> Column:
    # A NULL is_deleted does not count as live for notifications.
    return F.col("is_deleted") == 0


# Presence flags of the portal log: output name -> (log type, extra row condition).
PRESENCE_FLAGS: dict[str, tuple[str, Callable[[], Column] | None]] = {
    "is_corporate_entity_registered": (C.LOG_CORPORATE_INFO, None),
    "is_activity_logged": (C.LOG_TIMESHEET, None),
    "is_invoiced": (C.LOG_INVOICE, None),
    "is_erp_synced": (C.LOG_ERP_SUPPLIER, None),
    "is_erp_requested": (C.LOG_SUPPLIER_REQUEST, None),
    "is_experience_verified": (C.LOG_EXPERIENCE, None),
    "are_compliance_docs_submitted": (C.LOG_DOCUMENT, None),
    "is_tos_accepted": (C.LOG_TERMS, _accepted),
    "has_active_alerts": (C.LOG_NOTIFICATION, _not_deleted),
}
FLAG_NAMES = list(PRESENCE_FLAGS)

# Dates carried next to the flags: output name -> (flag it belongs to, log column).
FLAG_DATES: dict[str, tuple[str, str]] = {
    "erp_last_created_date": ("is_erp_synced", "created_date"),
    "erp_updated_date": ("is_erp_synced", "updated_date"),
    "tos_acceptance_date": ("is_tos_accepted", "created_date"),
}

MASTER_COLUMNS = [
    "system_key", "freelancer_id", "internal_profile_id", "primary_email", "first_name",
    "last_name", "approver_id", "approver_email", "approver_name", "profile_created_date",
    "active_start_time", "active_end_time", "is_active", "business_unit", "worker_type",
    "engagement_status", "agreement_type", "country_code", "country_name", "region",
    "candidate_first_name", "candidate_last_name", "personal_email",
    "is_corporate_entity_registered", "is_activity_logged", "is_invoiced", "is_erp_synced",
    "erp_last_created_date", "erp_updated_date", "is_erp_requested",
    "is_experience_verified", "are_compliance_docs_submitted", "is_tos_accepted",
    "tos_acceptance_date", "has_active_alerts",
]


def _flag_condition(name: str) -> Column:
    log_type, extra = PRESENCE_FLAGS[name]
    cond = F.col("log_type") == log_type
    return cond & extra() if extra else cond


# ---------------------------------------------------------------------------
# Agreement and scope
# ---------------------------------------------------------------------------

def latest_agreement(worker_profile: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Latest defined agreement per freelancer across all versions, active or not.

    Defined means not NULL and not exactly the placeholder. Latest is the greatest
    end of validity, NULL below every date, ties to the greatest system key.
    """
    defined = worker_profile.where(
        F.col("agreement_type") != settings.placeholder_agreement
    ).select(FID, "system_key", "active_end_time", "agreement_type")
    return latest_by_end_time(defined).select(FID, "agreement_type")


def in_scope_profile_rows(worker_profile: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Row-level scope tests; every comparison is exact and NULL fails each one."""
    return worker_profile.where(
        (F.col("employed_by") != settings.excluded_employer)
        & (F.col("is_active") == 1)
        & (F.col("worker_type") == settings.worker_type)
        & F.col("engagement_status").isin(*settings.engagement_statuses)
        & F.col("business_unit").isin(*settings.hubs)
    )


def active_hub_units(business_unit: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Active business unit rows of the hub list, repeats kept."""
    return business_unit.where(
        (F.col("is_active_entity") == 1) & F.col("business_unit_code").isin(*settings.hubs)
    ).select("business_unit_code", "country_code", "country_name", "region")


def scoped_rows(
    worker_profile: DataFrame, business_unit: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """In-scope profile rows, once per matching active unit row, with its geography."""
    units = active_hub_units(business_unit, settings)
    rows = in_scope_profile_rows(worker_profile, settings)
    return rows.join(units, rows["business_unit"] == units["business_unit_code"], "inner").drop(
        "business_unit_code"
    )


def worker_scope(
    worker_profile: DataFrame, business_unit: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    return scoped_rows(worker_profile, business_unit, settings).select(
        "system_key", FID, "business_unit", "is_active", "worker_type",
        "engagement_status", "employed_by", "agreement_type",
    )


def apply_agreement_fallback(
    rows: DataFrame, latest: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Keep wanted-agreement rows, and placeholder rows whose latest agreement is wanted.

    Rows keep their own agreement value.
    """
    wanted = settings.wanted_agreement
    latest_wanted = latest.where(F.col("agreement_type") == wanted).select(
        FID, F.lit(True).alias("__latest_wanted")
    )
    return (
        rows.join(latest_wanted, FID, "left")
        .where(
            (F.col("agreement_type") == wanted)
            | (
                (F.col("agreement_type") == settings.placeholder_agreement)
                & F.col("__latest_wanted").isNotNull()
            )
        )
        .drop("__latest_wanted")
    )


def agreement_fallback(worker_profile: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    latest = latest_agreement(worker_profile, settings)
    return apply_agreement_fallback(worker_profile, latest, settings).select(
        "system_key", FID, "agreement_type"
    )


def eligible_rows(
    worker_profile: DataFrame, business_unit: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile rows in scope that also pass the agreement fallback, with geography."""
    latest = latest_agreement(worker_profile, settings)
    return apply_agreement_fallback(scoped_rows(worker_profile, business_unit, settings), latest, settings)


# ---------------------------------------------------------------------------
# Lookups
# ---------------------------------------------------------------------------

def worker_geography(worker_profile: DataFrame, business_unit: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    units = business_unit.select("business_unit_code", "country_code", "country_name", "region")
    wp = worker_profile.select("system_key", "business_unit")
    return wp.join(units, wp["business_unit"] == units["business_unit_code"], "left").select(
        "system_key", "business_unit", "country_code", "country_name", "region"
    )


def _hr_rows(hr_worker: DataFrame) -> DataFrame:
    return hr_worker.select(
        F.col(FID),
        F.col("internal_profile_id").alias("__hr_profile_id"),
        F.col("approver_id").alias("__hr_approver_id"),
    )


def _applicants(hr_applicant: DataFrame) -> DataFrame:
    return hr_applicant.select(
        F.col("internal_profile_id").alias("__app_profile_id"),
        F.col("first_name").alias("candidate_first_name"),
        F.col("last_name").alias("candidate_last_name"),
        "personal_email",
    )


def _approvers(hr_worker: DataFrame) -> DataFrame:
    return hr_worker.select(
        F.col(FID).alias("__appr_id"),
        F.col("email").alias("approver_email"),
        display_name(F.col("last_name"), F.col("first_name")).alias("approver_name"),
    )


def attach_hr(rows: DataFrame, hr_worker: DataFrame, hr_applicant: DataFrame) -> DataFrame:
    """Profile rows -> HR row by freelancer -> applicant and approver through that HR row.

    Missing rows give NULLs and repeats multiply rows. The applicant and approver
    joins scatter NULL keys (no HR row, no approver) across partitions.
    """
    with_hr = rows.join(_hr_rows(hr_worker), FID, "left")
    with_app = left_join_spread(
        with_hr, _applicants(hr_applicant), [("__hr_profile_id", "__app_profile_id")], "system_key"
    )
    with_appr = left_join_spread(
        with_app, _approvers(hr_worker), [("__hr_approver_id", "__appr_id")], "system_key"
    )
    return with_appr.drop("__hr_profile_id", "__hr_approver_id", "__app_profile_id", "__appr_id")


def worker_applicant(worker_profile: DataFrame, hr_worker: DataFrame, hr_applicant: DataFrame) -> DataFrame:
    rows = worker_profile.select("system_key", FID, "internal_profile_id")
    with_hr = rows.join(_hr_rows(hr_worker), FID, "left")
    out = left_join_spread(
        with_hr, _applicants(hr_applicant), [("__hr_profile_id", "__app_profile_id")], "system_key"
    )
    return out.select(
        "system_key", "internal_profile_id", "candidate_first_name", "candidate_last_name",
        "personal_email",
    )


def worker_approver(worker_profile: DataFrame, hr_worker: DataFrame) -> DataFrame:
    rows = worker_profile.select("system_key", FID, "approver_id")
    with_hr = rows.join(_hr_rows(hr_worker), FID, "left")
    out = left_join_spread(
        with_hr, _approvers(hr_worker), [("__hr_approver_id", "__appr_id")], "system_key"
    )
    return out.select("system_key", "approver_id", "approver_email", "approver_name")


# ---------------------------------------------------------------------------
# Portal flags
# ---------------------------------------------------------------------------

def _typed_rows(portal_log: DataFrame, log_type: str) -> DataFrame:
    return portal_log.where(F.col("log_type") == log_type)


def presence_flag(portal_log: DataFrame, log_type: str, name: str) -> DataFrame:
    """``(freelancer_id, name = 1)`` for each non-NULL freelancer with a row of the type."""
    rows = _typed_rows(portal_log, log_type).where(F.col(FID).isNotNull())
    return distinct_marker(rows, FID, name)


def experience_flag(portal_log: DataFrame) -> DataFrame:
    return presence_flag(portal_log, C.LOG_EXPERIENCE, "is_experience_verified")


def compliance_doc_flag(portal_log: DataFrame) -> DataFrame:
    return presence_flag(portal_log, C.LOG_DOCUMENT, "are_compliance_docs_submitted")


def erp_request_flag(portal_log: DataFrame) -> DataFrame:
    return presence_flag(portal_log, C.LOG_SUPPLIER_REQUEST, "is_erp_requested")


def timesheet_flag(portal_log: DataFrame) -> DataFrame:
    return presence_flag(portal_log, C.LOG_TIMESHEET, "is_activity_logged")


def billing_flag(portal_log: DataFrame) -> DataFrame:
    return presence_flag(portal_log, C.LOG_INVOICE, "is_invoiced")


def corporate_entity_flag(portal_log: DataFrame) -> DataFrame:
    return presence_flag(portal_log, C.LOG_CORPORATE_INFO, "is_corporate_entity_registered")


def terms_acceptance(portal_log: DataFrame) -> DataFrame:
    """Ever accepted, with the latest acceptance date; a NULL freelancer is its own group."""
    return (
        portal_log.where(_flag_condition("is_tos_accepted"))
        .groupBy(FID)
        .agg(F.lit(1).alias("is_tos_accepted"), F.max("created_date").alias("tos_acceptance_date"))
    )


def active_alerts_flag(portal_log: DataFrame) -> DataFrame:
    """Freelancers (NULL included) with a notification whose is_deleted is 0."""
    return distinct_marker(portal_log.where(_flag_condition("has_active_alerts")), FID, "has_active_alerts")


def erp_supplier_sync(portal_log: DataFrame) -> DataFrame:
    """Synced as ERP supplier, with independent maxima of creation and update dates."""
    return (
        _typed_rows(portal_log, C.LOG_ERP_SUPPLIER)
        .where(F.col(FID).isNotNull())
        .groupBy(FID)
        .agg(
            F.lit(1).alias("is_erp_synced"),
            F.max("created_date").alias("erp_last_created_date"),
            F.max("updated_date").alias("erp_updated_date"),
        )
    )


def flag_aggregate(rows: DataFrame) -> DataFrame:
    """The nine flags (1 or NULL) and three dates per freelancer of ``rows``."""
    flags = {name: _flag_condition(name) for name in FLAG_NAMES}
    values = {name: (flags[owner], F.col(column)) for name, (owner, column) in FLAG_DATES.items()}
    return presence_aggregate(rows, FID, flags, values)


def status_flags(portal_log: DataFrame) -> DataFrame:
    """All nine flags and three dates per non-NULL freelancer, in one aggregation.

    Equivalent to the nine separate flag tables joined together, but reads the log
    once and shuffles one pre-aggregated row per freelancer and task.
    """
    types = sorted({t for t, _ in PRESENCE_FLAGS.values()})
    return flag_aggregate(portal_log.where(F.col(FID).isNotNull() & F.col("log_type").isin(*types)))


def attach_status_flags(rows: DataFrame, portal_log: DataFrame) -> DataFrame:
    """Add the flags and dates to ``rows`` by freelancer without changing the row count."""
    return attach_presence(rows, status_flags(portal_log), FID, FLAG_NAMES)


def worker_status_flags(worker_profile: DataFrame, portal_log: DataFrame) -> DataFrame:
    out = attach_status_flags(worker_profile.select("system_key", FID), portal_log)
    return out.select(
        "system_key", FID, "is_corporate_entity_registered", "is_activity_logged",
        "is_invoiced", "is_erp_synced", "erp_last_created_date", "erp_updated_date",
        "is_erp_requested", "is_experience_verified", "are_compliance_docs_submitted",
        "is_tos_accepted", "tos_acceptance_date", "has_active_alerts",
    )


# ---------------------------------------------------------------------------
# Pipeline
# ---------------------------------------------------------------------------

def worker_master(
    worker_profile: DataFrame,
    business_unit: DataFrame,
    hr_worker: DataFrame,
    hr_applicant: DataFrame,
    portal_log: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    ordered: bool = True,
) -> DataFrame:
    """The contractor master table (35 columns), sorted by freelancer when ``ordered``."""
    rows = eligible_rows(worker_profile, business_unit, settings)
    rows = attach_hr(rows, hr_worker, hr_applicant)
    rows = attach_status_flags(rows, portal_log)
    out = rows.select(*MASTER_COLUMNS)
    return out.orderBy(FID, "system_key") if ordered else out
