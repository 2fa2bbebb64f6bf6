"""Declared schemas of the raw inputs.

Each input is described by its columns, their Spark types and which columns must be
present and filled for the jobs to be meaningful. Loading selects exactly these
columns and casts them, so a source that stores a 0/1 flag as boolean or a key as
int still yields the declared types.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    # Columns that must be filled; a row with a NULL here is quarantined by validation.
    required: tuple[str, ...] = ()
    # Columns that identify a row; ``unique`` says whether a repeated key is an error.
    key: tuple[str, ...] = ()
    unique: bool = False
    # 0/1 flag columns, cast to int on load.
    flags: tuple[str, ...] = ()

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]


WORKER_PROFILE = TableSpec(
    "worker_profile",
    (
        ("system_key", LONG), ("freelancer_id", LONG), ("internal_profile_id", LONG),
        ("primary_email", STR), ("first_name", STR), ("last_name", STR),
        ("approver_id", LONG), ("profile_created_date", TS), ("active_start_time", TS),
        ("active_end_time", TS), ("is_active", INT), ("business_unit", STR),
        ("worker_type", STR), ("engagement_status", STR), ("employed_by", STR),
        ("agreement_type", STR),
    ),
    required=("system_key", "freelancer_id", "business_unit", "active_start_time",
              "first_name", "last_name", "profile_created_date"),
    key=("system_key",),
    flags=("is_active",),
    unique=True,
)

BUSINESS_UNIT = TableSpec(
    "business_unit",
    (
        ("business_unit_code", STR), ("country_code", STR), ("country_name", STR),
        ("region", STR), ("is_active_entity", INT),
    ),
    required=("business_unit_code", "region"),
    key=("business_unit_code",),
    flags=("is_active_entity",),
)

HR_WORKER = TableSpec(
    "hr_worker",
    (
        ("freelancer_id", LONG), ("internal_profile_id", LONG), ("approver_id", LONG),
        ("email", STR), ("first_name", STR), ("last_name", STR),
    ),
    required=("freelancer_id", "internal_profile_id", "email", "last_name"),
    key=("freelancer_id",),
)

HR_APPLICANT = TableSpec(
    "hr_applicant",
    (
        ("internal_profile_id", LONG), ("first_name", STR), ("last_name", STR),
        ("personal_email", STR),
    ),
    required=("internal_profile_id", "first_name", "last_name"),
    key=("internal_profile_id",),
)

PORTAL_LOG = TableSpec(
    "portal_log",
    (
        ("log_id", LONG), ("log_type", STR), ("freelancer_id", LONG),
        ("created_date", TS), ("updated_date", TS), ("is_accepted", INT),
        ("is_deleted", INT), ("erp_supplier_id", LONG), ("message", STR),
        ("ingested_at", TS),
    ),
    required=("log_id", "log_type", "created_date", "ingested_at"),
    key=("log_id",),
    flags=("is_accepted", "is_deleted"),
)

INTERNAL_RECORD = TableSpec(
    "internal_record",
    (
        ("internal_record_id", LONG), ("freelancer_id", LONG), ("record_type", STR),
        ("created_date", TS),
    ),
    required=("internal_record_id", "record_type", "created_date"),
    key=("internal_record_id",),
    unique=True,
)

BANK_ACCOUNT = TableSpec(
    "bank_account",
    (
        ("bank_information_id", LONG), ("internal_record_id", LONG),
        ("bank_information_type_id", INT), ("label", STR), ("bic", STR), ("iban", STR),
        ("bank_information_system_id", INT), ("is_disabled", INT),
    ),
    required=("bank_information_id", "internal_record_id", "bank_information_type_id",
              "bank_information_system_id", "bic", "label"),
    key=("bank_information_id",),
    flags=("is_disabled",),
    unique=True,
)

DOCUMENT_INFO = TableSpec(
    "document_info",
    (
        ("document_id", LONG), ("freelancer_id", LONG), ("category_id", INT),
        ("is_disabled", INT), ("uploaded_date", TS), ("file_name", STR),
    ),
    required=("document_id", "file_name", "uploaded_date"),
    key=("document_id",),
    flags=("is_disabled",),
    unique=True,
)

ADDRESS = TableSpec(
    "address",
    (
        ("address_id", LONG), ("internal_record_id", LONG), ("address_type_id", INT),
        ("street_line", STR), ("zip_code", STR), ("city_id", INT), ("country_id", INT),
    ),
    required=("address_id", "internal_record_id", "address_type_id", "country_id", "street_line"),
    key=("address_id",),
    unique=True,
)

PORTAL_INVOICE = TableSpec(
    "portal_invoice",
    (
        ("portal_invoice_id", LONG), ("freelancer_id", LONG), ("erp_invoice_number", STR),
        ("erp_technical_invoice_id", LONG), ("status_id", INT), ("invoice_date", TS),
        ("created_date", TS), ("is_draft", INT),
    ),
    required=("portal_invoice_id", "status_id", "created_date"),
    key=("portal_invoice_id",),
    flags=("is_draft",),
    unique=True,
)

ERP_INVOICE_HISTORY = TableSpec(
    "erp_invoice_history",
    (
        ("history_id", LONG), ("invoice_id", LONG), ("version_no", INT),
        ("supplier_id", LONG), ("supplier_invoice_number", STR), ("invoice_code", STR),
        ("status_code", STR), ("rejection_reason", STR),
        ("total_amount_excl_tax", MONEY), ("total_amount_incl_tax", MONEY),
        ("currency_id", STR), ("received_date", TS), ("due_date", TS),
        ("payment_date", TS), ("active", INT), ("valid_from", TS),
    ),
    required=("history_id", "supplier_id", "supplier_invoice_number", "version_no", "status_code",
              "total_amount_excl_tax", "total_amount_incl_tax", "received_date", "due_date",
              "valid_from"),
    key=("history_id",),
    flags=("active",),
    unique=True,
)

# The ledger of invoices in approval or awaiting payment; same columns and rules.
ERP_INVOICE_PENDING = replace(ERP_INVOICE_HISTORY, name="erp_invoice_pending")

CODE_LOOKUP = TableSpec(
    "code_lookup",
    (("tdesc_name", STR), ("code", STR), ("label", STR)),
    required=("tdesc_name", "code", "label"),
    key=("tdesc_name", "code"),
)

ALL_TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (
        WORKER_PROFILE, BUSINESS_UNIT, HR_WORKER, HR_APPLICANT, PORTAL_LOG,
        INTERNAL_RECORD, BANK_ACCOUNT, DOCUMENT_INFO, ADDRESS, PORTAL_INVOICE,
        ERP_INVOICE_HISTORY, ERP_INVOICE_PENDING, CODE_LOOKUP,
    )
}
