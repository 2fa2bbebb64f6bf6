"""Balanced shards through a fixed number of virtual slots.

Every document hashes into one of a few thousand slots and only the slots, not the
documents, are assigned to shards. The assignment is a small versioned table: when the
data has grown, :func:`rebalance` edits it by moving few slots, and only their documents
change shard.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlink.operators.graph import cut

SLOTS = 4096
MAP_SCHEMA = "version int, slot int, shard int"


def slot_rows(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """``id, size, text_crc32, slot`` per document; size is its UTF-8 bytes plus one.

    The slot follows from the text, so equal texts share a slot and hence a shard. A text
    whose copies alone exceed a whole shard is dealt over all slots by id instead; there
    are always fewer such texts than shards. A null text counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = cut(docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("content"),
    ))
    total = rows.agg(F.sum("size")).first()[0] or 0
    heavy = (
        rows.groupBy("content").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
        .where((F.col("rows") > 1) & (F.col("bytes") * shards > total))
        .select("content", F.lit(True).alias("heavy"))
    )
    key = F.when(F.col("heavy"), F.xxhash64("content", "id")).otherwise(F.col("content"))
    return rows.join(F.broadcast(heavy), "content", "left").select(
        "id", "size", "text_crc32", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int").alias("slot")
    )


def slot_sizes(rows: DataFrame) -> dict[int, int]:
    """Bytes per slot: at most one number for each slot comes to the driver."""
    return {r["slot"]: r["bytes"] for r in rows.groupBy("slot").agg(F.sum("size").alias("bytes")).collect()}


def assign(sizes: dict[int, int], shards: int, slots: int = SLOTS) -> list[int]:
    """The shard of each slot: largest slot first, each to the shard that is emptiest."""
    loads = [(0, shard) for shard in range(shards)]
    placed = [0] * slots
    for slot in sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s)):
        load, shard = heapq.heappop(loads)
        placed[slot] = shard
        heapq.heappush(loads, (load + sizes.get(slot, 0), shard))
    return placed


def rebalance(placed: list[int], sizes: dict[int, int], shards: int) -> list[int]:
    """``placed`` edited for new slot sizes or another shard count, moving few slots.

    Slots of shards that no longer exist move first. Then the fullest shard gives the
    emptiest its largest slot that narrows the gap between them, until none does.
    """
    placed = list(placed)
    load = [0] * shards
    members: list[dict[int, int]] = [{} for _ in range(shards)]
    homeless = []
    for slot, shard in enumerate(placed):
        if shard < shards:
            load[shard] += sizes.get(slot, 0)
            members[shard][slot] = sizes.get(slot, 0)
        else:
            homeless.append(slot)

    def move(slot: int, to: int) -> None:
        placed[slot] = to
        load[to] += sizes.get(slot, 0)
        members[to][slot] = sizes.get(slot, 0)

    for slot in sorted(homeless, key=lambda s: -sizes.get(s, 0)):
        move(slot, load.index(min(load)))
    while True:
        full, empty = load.index(max(load)), load.index(min(load))
        gap = load[full] - load[empty]
        fitting = [(size, slot) for slot, size in members[full].items() if 0 < size < gap]
        if not fitting:
            return placed
        # the best slot closes half of the gap
        size, slot = min(fitting, key=lambda x: (abs(gap - 2 * x[0]), x[1]))
        del members[full][slot]
        load[full] -= size
        move(slot, empty)


def map_frame(spark: SparkSession, placed: list[int], version: int = 1) -> DataFrame:
    """The slot-to-shard map as a table."""
    return spark.createDataFrame([(version, slot, shard) for slot, shard in enumerate(placed)], MAP_SCHEMA)


def save_map(spark: SparkSession, placed: list[int], path: str) -> int:
    """Append the map to the table at ``path`` as its next version; returns the version."""
    versions = load_map(spark, path)
    version = 1 + (versions[0] if versions else 0)
    map_frame(spark, placed, version).coalesce(1).write.mode("append").parquet(path)
    return version


def load_map(spark: SparkSession, path: str, version: int | None = None) -> tuple[int, list[int]] | None:
    """A version (by default the latest) of the map saved at ``path``, or None without one."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path):
        return None
    saved = spark.read.schema(MAP_SCHEMA).parquet(path)
    version = version or saved.agg(F.max("version")).first()[0]
    # runs that saved the same version at once left several shards for a slot; all readers take the same one
    rows = saved.where(F.col("version") == version).groupBy("slot").agg(F.min("shard").alias("shard")).orderBy("slot").collect()
    return (version, [r["shard"] for r in rows]) if rows else None


def keep_map(spark: SparkSession, sizes: dict[int, int], shards: int, path: str) -> list[int]:
    """The map saved at ``path``, edited for ``sizes``; saved as a new version if it changed.

    The first run saves a new assignment. Without new data nothing moves.
    """
    saved = load_map(spark, path)
    placed = rebalance(saved[1] if saved else assign(sizes, shards), sizes, shards)
    if saved and placed == saved[1]:
        return placed
    return load_map(spark, path, save_map(spark, placed, path))[1]


def place(rows: DataFrame, placed: list[int], units: int = 256) -> DataFrame:
    """``rows`` with their ``shard`` and ``position``: 0, 1, 2 ... within each shard.

    Positions are numbered in ``units`` parts of each shard and shifted by the rows of
    the parts before, so no task has to order a whole shard. Parts follow from the id;
    rows that repeat an id and size get their numbers in any order.
    """
    spark = rows.sparkSession
    shards = F.broadcast(map_frame(spark, placed).select("slot", "shard"))
    part: Column = F.pmod(F.xxhash64("id", "size"), F.lit(units)).cast("int")
    rows = rows.join(shards, "slot").withColumn("part", part)
    counts = rows.groupBy("shard", "part").count().collect()
    seen: dict[int, int] = {}
    before = []
    for r in sorted(counts):
        before.append((r["shard"], r["part"], seen.get(r["shard"], 0)))
        seen[r["shard"]] = seen.get(r["shard"], 0) + r["count"]
    offsets = spark.createDataFrame(before, "shard int, part int, before long")
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "size", "text_crc32"))
    return (
        rows.withColumn("number", number)
        .join(F.broadcast(offsets), ["shard", "part"])
        .withColumn("position", F.col("before") + F.col("number") - 1)
        .drop("part", "number", "before")
    )
