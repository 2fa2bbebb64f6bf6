"""Presence flags: one pass over an event log, one row per key.

Marking a key 1 when a log holds at least one qualifying row is a semi-join that
keeps both outcomes. Instead of one distinct-and-join per flag, all flags of a log
are computed in a single aggregation: ``max(when(condition, 1))`` per flag and
``max(when(condition, value))`` per date. The aggregation combines on the map side,
so a key owning a third of the log ships one partial row per task, and the result
joins the base table once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def presence_aggregate(
    log: DataFrame,
    key: str,
    flags: Mapping[str, Column],
    values: Mapping[str, tuple[Column, Column]] | None = None,
) -> DataFrame:
    """One row per key: each flag 1 or NULL, each value its maximum under a condition.

    ``flags`` maps output names to row conditions; ``values`` maps output names to
    ``(condition, column)``. Maxima ignore NULLs and are taken independently.
    """
    aggs = [F.max(F.when(cond, F.lit(1))).alias(name) for name, cond in flags.items()]
    for name, (cond, col) in (values or {}).items():
        aggs.append(F.max(F.when(cond, col)).alias(name))
    return log.groupBy(key).agg(*aggs)


def attach_presence(
    base: DataFrame,
    presence: DataFrame,
    key: str,
    flag_names: list[str],
) -> DataFrame:
    """Left-join per-key presence to ``base``; absent flags become 0, values stay NULL.

    ``presence`` must have one row per key, so the row count of ``base`` is kept.
    """
    return base.join(presence, key, "left").fillna(0, subset=flag_names)


def distinct_marker(rows: DataFrame, key: str, name: str) -> DataFrame:
    """``(key, name = 1)`` once per distinct key among ``rows``."""
    return rows.select(key).distinct().select(key, F.lit(1).alias(name))
