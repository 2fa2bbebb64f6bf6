"""Exact duplicates: group by a 128-bit content hash, compare bytes inside the groups.

The grouping key is the hash followed by the text itself, so Spark's aggregate compares
whole texts wherever two hashes agree, and a collision can never merge two texts. Copies
are counted within each task before the shuffle: a text that makes up a third of the
table reaches the reducers as one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType


def content_hash(text: Column) -> Column:
    """MD5 as 16 bytes."""
    return F.unhex(F.md5(text))


def mark_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest", key=content_hash
) -> DataFrame:
    """One row per document: ``id_col, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the smallest (or ``keep="largest"``) id among the documents with the
    same text, ``group_size`` their number. A null text counts as empty. Null ids are
    never chosen while the group has another; rows that repeat the chosen id are all
    marked kept (:func:`drop_copies` keeps one row). Other columns are not read.

    Documents find their group by the content hash and the SHA-256 of the text, both
    narrow; the text itself is shuffled once, and once per distinct text of a task.
    """
    chosen = {"smallest": F.min, "largest": F.max}[keep]
    text = F.coalesce(F.col(text_col), F.lit(""))
    groups = (
        docs.select(F.col(id_col).alias("id"), key(text).alias("hash"), text.alias("text"))
        .groupBy("hash", "text")
        .agg(chosen("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    members = docs.select(F.col(id_col).alias("id"), key(text).alias("hash"), F.sha2(text, 256).alias("text_sha256"))
    return members.join(groups, ["hash", "text_sha256"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """``docs`` with one whole row left of each distinct text, all columns unchanged.

    The row with the smallest (``keep="largest"``: largest) id stays; a null id only if
    no other has the text, and among rows that share the id the first by their other
    columns. A null text counts as empty. Columns may hold maps, though not inside others.
    """
    chosen = {"smallest": F.min, "largest": F.max}[keep]
    text = F.coalesce(F.col(text_col), F.lit(""))
    maps = {f.name for f in docs.schema if isinstance(f.dataType, MapType)}  # have no order, but their entries do
    rest = [F.map_entries(f"`{c}`") if c in maps else F.col(f"`{c}`") for c in docs.columns if c not in (id_col, text_col)]
    has_id = F.col(id_col).isNull() if keep == "smallest" else F.col(id_col).isNotNull()
    row = F.struct(has_id.alias("0"), F.col(id_col).alias("1"), F.col(text_col).isNull().alias("2"), *(
        c.alias(str(i)) for i, c in enumerate(rest, 3)
    ))
    kept = docs.select(content_hash(text).alias("hash"), text.alias("text"), row.alias("row")).groupBy("hash", "text").agg(
        chosen("row").alias("row")
    )
    fields = iter(range(3, 3 + len(rest)))
    return kept.select(*(
        F.col("row.`1`").alias(c) if c == id_col
        else F.when(~F.col("row.`2`"), F.col("text")).alias(c) if c == text_col
        else F.map_from_entries(f"row.`{next(fields)}`").alias(c) if c in maps
        else F.col(f"row.`{next(fields)}`").alias(c)
        for c in docs.columns
    ))
