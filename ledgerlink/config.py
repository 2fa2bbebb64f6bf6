"""Business constants of the reconciliation jobs, kept in one frozen object.

Every job takes a :class:`Settings` so that a team can change the reporting scope
or a dictionary label without touching query code.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime

# Regional hub units that are in reporting scope, in their published order.
DEFAULT_HUBS: tuple[str, ...] = (
    "EU_CZ", "EU_PL", "EU_TR", "EU_HR", "EU_FR", "EU_CH", "EU_GR", "EU_UK",
    "LATAM_BR", "LATAM_BR_CUR", "LATAM_BR_RIO",
    "APAC_CN", "APAC_WHN", "APAC_SGP", "APAC_MY", "APAC_VN", "APAC_JPN", "APAC_THAI",
)

# Engagement statuses that count as an ongoing engagement.
DEFAULT_ENGAGEMENT_STATUSES: tuple[str, ...] = ("Active", "Offboarding", "Recruited")

# Portal log types, one per onboarding, ERP or activity event feed.
LOG_EXPERIENCE = "experience"
LOG_DOCUMENT = "document"
LOG_TERMS = "terms_of_service"
LOG_NOTIFICATION = "notification"
LOG_ERP_SUPPLIER = "erp_supplier"
LOG_SUPPLIER_REQUEST = "supplier_request"
LOG_TIMESHEET = "timesheet"
LOG_INVOICE = "invoice"
LOG_CORPORATE_INFO = "corporate_info"

# Domains of the shared code dictionary (code_lookup.tdesc_name).
DOMAIN_INVOICE_STATUS = "t_ord_invoice"
DOMAIN_BANK_ACCOUNT_TYPE = "bank_account_type"
DOMAIN_BANKING_SYSTEM = "banking_system"
DOMAIN_DOCUMENT_CATEGORY = "document_category"
DOMAIN_ADDRESS_TYPE = "address_type"
DOMAIN_CITY = "city"
DOMAIN_COUNTRY = "country"


@dataclass(frozen=True)
class Settings:
    """Scope rules and dictionary labels used by the jobs."""

    excluded_employer: str = "INTERNAL_SELF_EMP"
    worker_type: str = "Consultant"
    engagement_statuses: tuple[str, ...] = DEFAULT_ENGAGEMENT_STATUSES
    hubs: tuple[str, ...] = DEFAULT_HUBS
    wanted_agreement: str = "Freelance"
    placeholder_agreement: str = "Undefined"
    bank_account_purpose: str = "Invoices"
    incorporation_label: str = "Incorporation"
    bank_verification_category: int = 20
    billing_address_type: str = "Invoicing"
    invoice_status_domain: str = DOMAIN_INVOICE_STATUS
    # Collation of invoice numbers in the reconciliation, e.g. UTF8_LCASE_RTRIM to ignore
    # case and trailing spaces; None compares them exactly.
    invoice_number_collation: str | None = None
    as_of: datetime = field(default=datetime(2025, 1, 1))
    aging_as_of: date = field(default=date(2026, 6, 30))


DEFAULT_SETTINGS = Settings()
