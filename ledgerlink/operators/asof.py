"""As-of lookup: for each row, the latest record that was valid at its moment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_as_of(
    rows: DataFrame, row_id: str, records: DataFrame, key: str, moment: str, since: str, tie: str, values: Sequence[str]
) -> DataFrame:
    """``row_id`` and ``values`` of the record with the same ``key`` and the greatest
    ``since`` not after the row's ``moment``; ties go to the greatest ``tie``.

    Both sides are merged in order of time and each row takes the last record before it, so
    no row meets all records of its key. Months are merged on their own, and start with the
    last record of the months before: a key with very many rows is spread over its months.
    Rows without a match, a key or a moment get nulls.
    """
    record = F.struct(since, tie, *(c for c in values if c not in (since, tie)))
    null_record = F.lit(None).cast(records.select(record).schema[0].dataType)
    events = records.where(F.col(key).isNotNull() & F.col(since).isNotNull()).select(
        F.col(key).alias("__key"), F.col(since).alias("__at"), record.alias("__record"), F.lit(None).cast(rows.schema[row_id].dataType).alias(row_id),
        F.lit(False).alias("__asks"),
    ).unionByName(rows.select(F.col(key).alias("__key"), F.col(moment).alias("__at"), null_record.alias("__record"), row_id, F.lit(True).alias("__asks")))
    events = events.withColumn("__month", F.trunc("__at", "month"))

    months = events.where(F.col("__key").isNotNull()).groupBy("__key", "__month").agg(F.max("__record").alias("__newest"))
    earlier = Window.partitionBy("__key").orderBy("__month").rowsBetween(Window.unboundedPreceding, -1)
    carried = months.select(
        F.col("__key").alias("__for"), F.col("__month").alias("__in"), F.last("__newest", ignorenulls=True).over(earlier).alias("__carried")
    )
    before = Window.partitionBy("__key", "__month").orderBy("__at", "__asks", "__record").rowsBetween(Window.unboundedPreceding, 0)
    merged = events.withColumn("__found", F.last("__record", ignorenulls=True).over(before)).where("__asks")
    found = merged.join(carried, (F.col("__key") == F.col("__for")) & (F.col("__month") == F.col("__in")), "left").withColumn(
        "__found", F.when(F.col("__key").isNotNull() & F.col("__at").isNotNull(), F.coalesce("__found", "__carried"))
    )
    return found.select(row_id, *(F.col("__found").getField(c).alias(c) for c in values))
