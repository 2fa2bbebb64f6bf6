"""Join helpers for the preserved side of outer joins.

In a shuffled outer join every row whose key is NULL hashes to the same
partition, although none of them can match. Drafts without an invoice number or
workers without an approver can be a large share of a table, so that one task
would carry them all. ``spread_null_keys`` adds a salt that is 0 for every
non-NULL key and a per-row value for NULL keys; joining on the salt too leaves the
matches unchanged (NULL never equals anything) but scatters the NULL rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "__null_salt"


def spread_null_keys(
    df: DataFrame, keys: Sequence[Column], row_id: Column, buckets: int = 1024
) -> DataFrame:
    """Add the salt column ``__null_salt`` to the preserved side of an outer join."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | k.isNull()
    return df.withColumn(
        SALT,
        F.when(any_null, F.pmod(F.xxhash64(row_id), F.lit(buckets))).otherwise(F.lit(0)).cast("long"),
    )


def with_zero_salt(df: DataFrame, key: Column) -> DataFrame:
    """Add the matching salt column, always 0, to the other side.

    The zero is computed from ``key`` (``pmod(hash, 1)``) rather than written as a
    literal: a literal would be folded into the join condition by the optimizer and
    the salt would vanish from the shuffle keys.
    """
    return df.withColumn(SALT, F.pmod(F.xxhash64(key), F.lit(1)).cast("long"))


def right_salt_column(key: Column) -> Column:
    """The zero salt of a right side, named as ``left_join_spread`` expects it."""
    return F.pmod(F.xxhash64(key), F.lit(1)).cast("long").alias(SALT + "_r")


def left_join_spread(
    left: DataFrame,
    right: DataFrame,
    pairs: Sequence[tuple[str, str]],
    row_id: str,
    buckets: int = 1024,
    keep_salt: bool = False,
    salted: bool = False,
    right_salted: bool = False,
) -> DataFrame:
    """Left join on ``left.a == right.b`` for each ``(a, b)``, NULL keys scattered.

    Column names of the two sides must not overlap except through ``pairs``' right
    names, which are kept as separate columns. ``keep_salt`` keeps the left salt
    column so that a following join on the same keys (``salted=True``) reuses it,
    and with it the partitioning of the left side. ``right_salted`` says the right
    side already has its zero salt (``right_salt_column``), e.g. added before an
    aggregation so that the aggregation's partitioning serves the join.
    """
    lsalted = left if salted else spread_null_keys(left, [F.col(a) for a, _ in pairs], F.col(row_id), buckets)
    if right_salted:
        rsalted = right
    else:
        rsalted = with_zero_salt(right, F.col(pairs[0][1])).withColumnRenamed(SALT, SALT + "_r")
    cond = lsalted[SALT] == rsalted[SALT + "_r"]
    for a, b in pairs:
        cond = cond & (lsalted[a] == rsalted[b])
    joined = lsalted.join(rsalted, cond, "left").drop(SALT + "_r")
    return joined if keep_salt else joined.drop(SALT)
