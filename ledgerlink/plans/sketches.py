"""Approximate summaries of the largest inputs.

Sketch aggregates (HyperLogLog++ for distinct counts, a quantile summary for
percentiles) merge partial states from every task, so a whole-log estimate ships
a few kilobytes per task and group instead of the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.functions import day_diff

FID = "freelancer_id"


def approx_distinct_freelancers_by_log_type(portal_log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL freelancers per log type (HyperLogLog++, ~1% error)."""
    return portal_log.groupBy("log_type").agg(
        F.approx_count_distinct(FID, rsd).cast("double").alias("est_freelancers")
    )


def approx_payment_delay_quantiles(erp_invoice_history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile days from receipt to payment per currency.

    ``percentile_approx`` keeps a mergeable summary whose rank error is at most
    ``n / accuracy``.
    """
    values = erp_invoice_history.where(
        (F.col("active") == 1) & F.col("received_date").isNotNull() & F.col("payment_date").isNotNull()
    ).select("currency_id", day_diff("payment_date", "received_date").alias("days"))
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], accuracy)
    return values.groupBy("currency_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "currency_id", "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def log_heavy_hitters(portal_log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Freelancers owning at least ``min_share`` of the distinct logged rows.

    Counts are exact: repeats are removed on the narrow ``(log_id, freelancer)``
    pair (deduplicated inside each task before the shuffle, and spread by log id,
    so a hot freelancer does not skew it), then counted per freelancer with a
    map-side combine. The total is a scalar subquery over the per-freelancer counts.
    """
    pairs = portal_log.where(F.col(FID).isNotNull()).select("log_id", FID).distinct()
    per_worker = pairs.groupBy(FID).agg(F.count(F.lit(1)).alias("est_rows"))
    total = per_worker.agg(F.sum("est_rows")).scalar()
    return per_worker.select(
        FID, "est_rows", (F.col("est_rows") / total).cast("double").alias("share")
    ).where(F.col("share") >= min_share)
