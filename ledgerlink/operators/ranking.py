"""Latest row per key and version numbering.

Both are a ``row_number`` window partitioned by the key. For the latest row, the
``rank = 1`` filter lets Catalyst insert a ``WindowGroupLimit`` on each side of the
shuffle, so every map task forwards at most one row per key: a hot key holding a
third of the rows costs one row per task in the shuffle, not a third of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def version_rank(
    df: DataFrame, key: str | Sequence[str], order: Sequence[Column], name: str = "version_rank"
) -> DataFrame:
    """Number each key's rows 1, 2, ... in ``order`` with no gaps."""
    window = Window.partitionBy(*_keys(key)).orderBy(*order)
    return df.withColumn(name, F.row_number().over(window))


def latest_per_key(
    df: DataFrame, key: str | Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Keep the first row of each key in ``order`` (a total order for a unique result)."""
    rank_col = "__rank"
    return (
        version_rank(df, key, order, rank_col)
        .where(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def latest_by_end_time(df: DataFrame, key: str = "freelancer_id") -> DataFrame:
    """Latest profile version: greatest end of validity, NULL lowest, then system key."""
    return latest_per_key(
        df, key, [F.desc_nulls_last("active_end_time"), F.desc("system_key")]
    )
