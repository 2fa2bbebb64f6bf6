"""Profile features: latest invoicing bank account and address, and document flags.

Each feature table has one row per freelancer, so attaching them to the eligible
profile rows keeps the grain. "Latest" means the highest id among candidates that
pass every filter and inner join first, so a newer record with an unknown lookup
never displaces an older complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink import config as C
from ledgerlink.config import DEFAULT_SETTINGS, Settings
from ledgerlink.functions import code_text, flag, is_live, zero_if_null
from ledgerlink.operators import latest_per_key
from ledgerlink.plans.workers import eligible_rows

FID = "freelancer_id"

FEATURE_COLUMNS = [
    "freelancer_id", "bank_name", "bic", "iban", "banking_system", "address_line",
    "zip_code", "city", "country", "has_incorporation_doc", "has_bank_verification_doc",
]


class Dictionary:
    """Domain slices of the shared code dictionary, joined on ids written as codes.

    Slices are not hinted: Spark broadcasts a slice when its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold`` (at planning, and again from runtime
    sizes under adaptive execution), and shuffles it otherwise.
    """

    def __init__(self, code_lookup: DataFrame, settings: Settings = DEFAULT_SETTINGS):
        self.code_lookup = code_lookup

    def domain(self, name: str, label_alias: str, label_equals: str | None = None) -> DataFrame:
        rows = self.code_lookup.where(F.col("tdesc_name") == name)
        if label_equals is not None:
            rows = rows.where(F.col("label") == label_equals)
        return rows.select(F.col("code").alias(f"__{label_alias}_code"), F.col("label").alias(label_alias))

    def attach(self, df: DataFrame, id_col: str, domain: str, label_alias: str,
               label_equals: str | None = None, how: str = "inner") -> DataFrame:
        dom = self.domain(domain, label_alias, label_equals)
        code_col = f"__{label_alias}_code"
        return df.join(dom, code_text(F.col(id_col)) == dom[code_col], how).drop(code_col)


def _records_with_worker(internal_record: DataFrame, hr_worker: DataFrame) -> DataFrame:
    """Records whose freelancer is known and has an HR row (an existence test)."""
    workers = hr_worker.select(FID).where(F.col(FID).isNotNull())
    return (
        internal_record.where(F.col(FID).isNotNull())
        .select("internal_record_id", FID)
        .join(workers, FID, "left_semi")
    )


def latest_bank_account(
    bank_account: DataFrame,
    internal_record: DataFrame,
    hr_worker: DataFrame,
    code_lookup: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    dictionary: Dictionary | None = None,
) -> DataFrame:
    """Most recent live invoicing account per freelancer, by highest account id.

    Candidates are not disabled (0 or NULL), have the invoicing purpose, a known
    banking system, and a record of a freelancer with an HR row.
    """
    d = dictionary or Dictionary(code_lookup, settings)
    live = bank_account.where(is_live("is_disabled", null_is_live=True))
    typed = d.attach(live, "bank_information_type_id", C.DOMAIN_BANK_ACCOUNT_TYPE,
                     "account_purpose", label_equals=settings.bank_account_purpose)
    with_system = d.attach(typed, "bank_information_system_id", C.DOMAIN_BANKING_SYSTEM, "banking_system")
    owned = with_system.join(_records_with_worker(internal_record, hr_worker), "internal_record_id", "inner")
    # Ties (one account reached through repeated dictionary codes) break on the labels.
    latest = latest_per_key(owned, FID, [F.desc("bank_information_id"), F.asc("account_purpose"),
                                         F.asc("banking_system")])
    return latest.select(
        FID, "bank_information_id", "account_purpose", F.col("label").alias("bank_name"),
        "bic", "iban", "banking_system",
    )


def compliance_doc_pivot(
    document_info: DataFrame,
    code_lookup: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    dictionary: Dictionary | None = None,
) -> DataFrame:
    """Incorporation and bank verification flags over live, known-category documents."""
    d = dictionary or Dictionary(code_lookup, settings)
    live = document_info.where(is_live("is_disabled", null_is_live=False)).select(FID, "category_id")
    known = d.attach(live, "category_id", C.DOMAIN_DOCUMENT_CATEGORY, "category_label")
    return known.groupBy(FID).agg(
        F.max(flag(F.col("category_label") == settings.incorporation_label)).alias("has_incorporation_doc"),
        F.max(flag(F.col("category_id") == settings.bank_verification_category)).alias("has_bank_verification_doc"),
    )


def latest_billing_address(
    address: DataFrame,
    internal_record: DataFrame,
    hr_worker: DataFrame,
    code_lookup: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    dictionary: Dictionary | None = None,
) -> DataFrame:
    """Most recent invoicing address with known city and country, by highest address id."""
    d = dictionary or Dictionary(code_lookup, settings)
    typed = d.attach(address, "address_type_id", C.DOMAIN_ADDRESS_TYPE, "address_type",
                     label_equals=settings.billing_address_type)
    with_city = d.attach(typed, "city_id", C.DOMAIN_CITY, "city")
    with_country = d.attach(with_city, "country_id", C.DOMAIN_COUNTRY, "country")
    owned = with_country.join(_records_with_worker(internal_record, hr_worker), "internal_record_id", "inner")
    latest = latest_per_key(owned, FID, [F.desc("address_id"), F.asc("address_type"), F.asc("city"),
                                         F.asc("country")])
    return latest.select(
        FID, "address_id", "address_type", F.col("street_line").alias("address_line"),
        "zip_code", "city", "country",
    )


def attach_features(
    rows: DataFrame, bank: DataFrame, address: DataFrame, documents: DataFrame
) -> DataFrame:
    out = (
        rows.join(bank.select(FID, "bank_name", "bic", "iban", "banking_system"), FID, "left")
        .join(address.select(FID, "address_line", "zip_code", "city", "country"), FID, "left")
        .join(documents, FID, "left")
    )
    return out.withColumn("has_incorporation_doc", zero_if_null("has_incorporation_doc").cast("int")).withColumn(
        "has_bank_verification_doc", zero_if_null("has_bank_verification_doc").cast("int")
    )


def profile_features(
    worker_profile: DataFrame,
    business_unit: DataFrame,
    hr_worker: DataFrame,
    internal_record: DataFrame,
    bank_account: DataFrame,
    document_info: DataFrame,
    address: DataFrame,
    code_lookup: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    ordered: bool = True,
    scoped: bool = True,
) -> DataFrame:
    """Eligible profile rows (as in the worker master scope) with their features.

    With ``scoped=False`` every profile row is returned.
    """
    d = Dictionary(code_lookup, settings)
    rows = eligible_rows(worker_profile, business_unit, settings) if scoped else worker_profile
    rows = rows.select("system_key", FID)
    bank = latest_bank_account(bank_account, internal_record, hr_worker, code_lookup, settings, d)
    addr = latest_billing_address(address, internal_record, hr_worker, code_lookup, settings, d)
    docs = compliance_doc_pivot(document_info, code_lookup, settings, d)
    out = attach_features(rows, bank, addr, docs)
    if ordered:
        out = out.orderBy(FID, "system_key")
    return out.select(*FEATURE_COLUMNS)
