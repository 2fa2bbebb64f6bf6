"""Approval hierarchy and identity graphs.

* ``approver_chain`` - every top approver each worker reaches, with the distance.
* ``approver_cycles`` - workers whose approval chains loop (components of 2+).
* ``freelancer_identity_clusters`` - freelancer ids linked by a shared account
  number or email, as connected components.

Shared values become star edges from each member to the group's smallest id,
never all pairs within a group, so a value shared by many ids costs one edge per
id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.functions import normalize_email, normalize_iban
from ledgerlink.operators.graph import connected_components, reach_tops, strongly_connected

FID = "freelancer_id"


def approval_edges(hr_worker: DataFrame) -> DataFrame:
    """Distinct worker -> approver edges with both ends known and different."""
    return (
        hr_worker.where(
            F.col(FID).isNotNull() & F.col("approver_id").isNotNull()
            & (F.col(FID) != F.col("approver_id"))
        )
        .select(F.col(FID).alias("src"), F.col("approver_id").alias("dst"))
        .distinct()
    )


def approver_chain(hr_worker: DataFrame) -> DataFrame:
    nodes = hr_worker.where(F.col(FID).isNotNull()).select(F.col(FID).alias("id")).distinct()
    reached = reach_tops(nodes, approval_edges(hr_worker))
    return reached.select(
        F.col("id").alias(FID), F.col("top").alias("top_approver_id"), F.col("depth").cast("int")
    )


def approver_cycles(hr_worker: DataFrame) -> DataFrame:
    comps = strongly_connected(approval_edges(hr_worker))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cycle_size"))
    return comps.join(sizes, "component").select(
        F.col("id").alias(FID), F.col("component").alias("cycle_id"), "cycle_size"
    )


def _star_edges(keyed: DataFrame) -> DataFrame:
    """Edges from each id to the smallest id sharing its key."""
    mins = keyed.groupBy("key").agg(F.min("id").alias("dst"))
    return keyed.join(mins, "key").where(F.col("id") != F.col("dst")).select(
        F.col("id").alias("src"), "dst"
    )


def identity_links(
    worker_profile: DataFrame, bank_account: DataFrame, internal_record: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Nodes (profile freelancer ids) and star edges over shared IBANs and emails."""
    nodes = worker_profile.where(F.col(FID).isNotNull()).select(F.col(FID).alias("id")).distinct()
    owners = internal_record.where(F.col(FID).isNotNull()).select("internal_record_id", F.col(FID).alias("id"))
    ibans = (
        bank_account.select("internal_record_id", normalize_iban("iban").alias("v"))
        .where(F.col("v").isNotNull() & (F.col("v") != ""))
        .join(owners, "internal_record_id")
        .join(nodes, "id", "left_semi")
        .select(F.concat(F.lit("iban:"), "v").alias("key"), "id")
    )
    emails = (
        worker_profile.where(F.col(FID).isNotNull())
        .select(normalize_email("primary_email").alias("v"), F.col(FID).alias("id"))
        .where(F.col("v").isNotNull() & (F.col("v") != ""))
        .select(F.concat(F.lit("email:"), "v").alias("key"), "id")
    )
    keyed = ibans.unionByName(emails).distinct()
    return nodes, _star_edges(keyed)


def freelancer_identity_clusters(
    worker_profile: DataFrame, bank_account: DataFrame, internal_record: DataFrame
) -> DataFrame:
    nodes, edges = identity_links(worker_profile, bank_account, internal_record)
    comps = connected_components(nodes, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        comps.join(sizes, "component")
        .where(F.col("cluster_size") >= 2)
        .select(F.col("id").alias(FID), F.col("component").alias("cluster_id"), "cluster_size")
    )
