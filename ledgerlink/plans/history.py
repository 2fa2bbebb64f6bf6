"""Version history of profiles and ERP invoices: latest, as-of and change views.

All are window or filter jobs partitioned by the entity key, so they scale with
the number of versions and never bring one entity's history to the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink.config import DEFAULT_SETTINGS
from ledgerlink.operators import latest_by_end_time, latest_per_key, version_rank

FID = "freelancer_id"

# Profile attributes whose changes between consecutive versions are reported.
TRACKED_ATTRIBUTES = ("business_unit", "agreement_type", "engagement_status", "worker_type", "employed_by")


def current_profile_version(worker_profile: DataFrame) -> DataFrame:
    """The latest version of each freelancer by end of validity (NULL lowest)."""
    return latest_by_end_time(worker_profile).select(
        FID, "system_key", "active_end_time", "is_active", "agreement_type", "business_unit"
    )


def profile_version_rank(worker_profile: DataFrame) -> DataFrame:
    """Versions numbered 1..n per freelancer from latest to oldest."""
    ranked = version_rank(
        worker_profile.select("system_key", FID, "active_end_time"),
        FID,
        [F.desc_nulls_last("active_end_time"), F.desc("system_key")],
    )
    return ranked.select("system_key", FID, "active_end_time", F.col("version_rank").cast("int"))


def worker_profile_as_of(worker_profile: DataFrame, as_of: datetime = DEFAULT_SETTINGS.as_of) -> DataFrame:
    """Versions valid at ``as_of``: started by then and not yet ended (NULL end is open)."""
    t = F.lit(as_of.isoformat()).cast("timestamp_ntz")  # no time zone takes part
    return worker_profile.where(
        (F.col("active_start_time") <= t)
        & (F.col("active_end_time").isNull() | (F.col("active_end_time") > t))
    ).select("system_key", FID, "active_start_time", "active_end_time", "business_unit", "agreement_type")


def profile_attribute_changes(worker_profile: DataFrame) -> DataFrame:
    """One row per attribute that differs from the previous version of the freelancer.

    Versions are ordered by start time, then system key; NULL equals NULL and
    differs from any value.
    """
    w = Window.partitionBy(FID).orderBy("active_start_time", "system_key")
    rows = worker_profile.where(F.col(FID).isNotNull()).select(
        FID, "system_key", "active_start_time",
        *[F.col(a) for a in TRACKED_ATTRIBUTES],
        *[F.lag(a).over(w).alias(f"__prev_{a}") for a in TRACKED_ATTRIBUTES],
        F.row_number().over(w).alias("__n"),
    ).where(F.col("__n") > 1)
    changes = F.array(*[
        F.struct(
            F.lit(a).alias("attribute"),
            F.col(f"__prev_{a}").alias("old_value"),
            F.col(a).alias("new_value"),
        )
        for a in TRACKED_ATTRIBUTES
    ])
    exploded = rows.select(FID, "system_key", "active_start_time", F.explode(changes).alias("c"))
    return exploded.where(~F.col("c.old_value").eqNullSafe(F.col("c.new_value"))).select(
        FID, "system_key", "active_start_time", "c.attribute", "c.old_value", "c.new_value"
    )


def erp_status_transitions(erp_invoice_history: DataFrame) -> DataFrame:
    """Status changes between consecutive versions of each invoice."""
    w = Window.partitionBy("invoice_id").orderBy("version_no", "valid_from", "history_id")
    rows = erp_invoice_history.where(F.col("invoice_id").isNotNull()).select(
        "invoice_id", "version_no", "valid_from", "status_code",
        F.lag("status_code").over(w).alias("from_status"),
        F.row_number().over(w).alias("__n"),
    )
    return rows.where(
        (F.col("__n") > 1) & ~F.col("from_status").eqNullSafe(F.col("status_code"))
    ).select(
        "invoice_id", "version_no", "from_status", F.col("status_code").alias("to_status"),
        F.col("valid_from").alias("changed_at"),
    )


def invoice_status_as_of(erp_invoice_history: DataFrame, as_of: datetime = DEFAULT_SETTINGS.as_of) -> DataFrame:
    """Each invoice's version in force at ``as_of`` (latest load time not after it)."""
    t = F.lit(as_of.isoformat()).cast("timestamp_ntz")  # no time zone takes part
    rows = erp_invoice_history.where(F.col("invoice_id").isNotNull() & (F.col("valid_from") <= t))
    latest = latest_per_key(
        rows.select("invoice_id", "history_id", "version_no", "status_code", "valid_from", "active"),
        "invoice_id",
        [F.desc("valid_from"), F.desc("version_no"), F.desc("history_id")],
    )
    return latest.select("invoice_id", "history_id", "status_code", "valid_from", "active")


def profile_validity_gaps(worker_profile: DataFrame) -> DataFrame:
    """Times without a valid version of a freelancer, or with several, until their last version.

    Starts and ends of versions are summed up in order of time, which gives the number of
    versions valid from each moment to the next; neighbouring times of one kind are one
    row. An open end gives a null ``to_time``; versions that end before they start are
    never valid.
    """
    start, end = F.col("active_start_time"), F.col("active_end_time")
    versions = worker_profile.where(start.isNotNull() & (end.isNull() | (end > start)))
    changes = (
        versions.select(FID, start.alias("at"), F.lit(1).alias("change"))
        .unionByName(versions.where(end.isNotNull()).select(FID, end.alias("at"), F.lit(-1).alias("change")))
        .groupBy(FID, "at").agg(F.sum("change").alias("change"))
    )
    by_time = Window.partitionBy(FID).orderBy("at")
    times = changes.select(
        FID, "at", F.sum("change").over(by_time).alias("valid"), F.lead("at").over(by_time).alias("until")
    ).withColumn("kind", F.when(F.col("valid") == 0, "gap").when(F.col("valid") > 1, "overlap").otherwise("single"))
    new = F.coalesce(F.col("kind") != F.lag("kind").over(by_time), F.lit(True))
    spans = times.withColumn("new", new.cast("int")).withColumn("span", F.sum("new").over(by_time))
    ended = (F.col("kind") == "gap") & F.col("until").isNull()
    return (
        spans.where((F.col("kind") != "single") & ~ended)
        .groupBy(FID, "kind", "span")
        .agg(
            F.min("at").alias("from_time"),
            F.when(F.count("until") == F.count(F.lit(1)), F.max("until")).alias("to_time"),
            F.max("valid").alias("max_versions"),
        )
        .select(FID, "kind", "from_time", "to_time", "max_versions")
    )
