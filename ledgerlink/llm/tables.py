"""Intermediate tables in the shared checkpoint folder, and positions of rows in an order."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink.session import checkpoint_root


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder and read again.

    This cuts the lineage, a lost executor costs no earlier stage, and the planner knows
    the table's size: a small one is then broadcast in joins, a large one never.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_order(df: DataFrame, group: list[str], order: list[str | Column], name: str = "position") -> DataFrame:
    """``df`` with each row's place 0, 1, 2 ... within its ``group`` in ascending ``order``.

    Rows are sorted by ranges over all tasks, numbered within each range and shifted by
    the rows before it, so a group with most of the rows is no single task's work. Null
    comes first. Rows that agree in ``order`` are numbered in any order, but only once:
    the numbers are stored.
    """
    columns = df.columns
    keys = [F.col(c) for c in group] + [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = stored(
        df.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .withColumn("__range", F.spark_partition_id())
        .withColumn("__seat", F.monotonically_increasing_id())
    )
    counts = ranged.groupBy(*group, "__range").agg(F.min("__seat").alias("__first"), F.count(F.lit(1)).alias("__rows"))
    before = Window.partitionBy(*group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    shift = stored(counts.select(
        *(F.col(c).alias(f"__{i}") for i, c in enumerate(group)),
        F.col("__range").alias("__in"),
        (F.coalesce(F.sum("__rows").over(before), F.lit(0)) - F.col("__first")).alias("__shift"),
    ))
    same = F.col("__range") == F.col("__in")
    for i, c in enumerate(group):
        same = same & F.col(c).eqNullSafe(F.col(f"__{i}"))
    return ranged.join(shift, same).select(*columns, (F.col("__seat") + F.col("__shift")).alias(name))
