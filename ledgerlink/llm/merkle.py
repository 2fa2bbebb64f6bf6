"""A Merkle tree over a dataset: one hash proves every row, a short proof any single one.

Each row is a leaf. Within a group (a source, say) the leaves stand in a fixed order and
every few neighbours are hashed into a parent, level by level, up to the group's root; the
group roots form a last tree in the same way. On every level a node finds its siblings by
equijoins with computed positions, and the node in the first slot emits the parent.

Levels are stored as they are built. Paths then go down from the root, so that a sibling
shared by many rows is joined once for each node and not once for each row and level.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink.llm.tables import in_order, stored

NO_STEPS = "array<struct<left:string,right:string>>"


def row_hash(*columns: Column) -> Column:
    """SHA-256 of the values as text, each ``<bytes>:<value>``, or ``-`` if null."""
    parts = []
    for column in columns:
        value = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """``nodes(tree, position, digest, ...)`` with the digests ``left`` and ``right`` of them.

    Both are concatenated from left to right, and empty where there is no sibling.
    """
    slot = F.pmod("position", F.lit(fanout))
    found: list[tuple[Column, Column]] = []
    for shift in range(1, fanout):
        other = nodes.select(
            F.col("tree").alias(f"tree_{shift}"), F.col("position").alias(f"position_{shift}"), F.col("digest").alias(f"digest_{shift}")
        )
        other_slot = F.pmod(slot + shift, F.lit(fanout))
        beside = (F.col("tree") == F.col(f"tree_{shift}")) & (
            F.col("position") - slot + other_slot == F.col(f"position_{shift}")
        )
        nodes = nodes.join(other, beside, "left").drop(f"tree_{shift}", f"position_{shift}")
        found.append((other_slot, F.col(f"digest_{shift}")))
    in_slot = [F.coalesce(*(F.when(place == s, digest) for place, digest in found), F.lit("")) for s in range(fanout)]
    return nodes.withColumns({
        "left": F.concat(*(F.when(slot > s, in_slot[s]).otherwise("") for s in range(fanout))),
        "right": F.concat(*(F.when(slot < s, in_slot[s]).otherwise("") for s in range(fanout))),
    }).drop(*(f"digest_{shift}" for shift in range(1, fanout)))


def climb(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels below the roots of ``nodes(tree, position, nodes, digest)``, and the roots.

    ``nodes`` is the number of nodes of the tree on that level. Roots are ``tree, root``;
    a tree with one node has no level and that node as its root.
    """
    most = nodes.agg(F.max("nodes")).first()[0] or 0
    levels, roots = [], nodes.where("nodes = 1").select("tree", F.col("digest").alias("root"))
    while most > 1:
        level = stored(with_siblings(nodes.where("nodes > 1").select("tree", "position", "nodes", "digest"), fanout))
        levels.append(level.select("tree", "position", "left", "right"))
        nodes = level.where(F.pmod("position", F.lit(fanout)) == 0).select(
            "tree",
            F.floor(F.col("position") / fanout).alias("position"),
            F.ceil(F.col("nodes") / fanout).alias("nodes"),
            F.sha2(F.concat("digest", "right"), 256).alias("digest"),
        )
        roots = roots.unionByName(nodes.where("nodes = 1").select("tree", F.col("digest").alias("root")))
        most = -(-most // fanout)
    return levels, roots


def paths(levels: list[DataFrame], fanout: int) -> DataFrame | None:
    """``tree, position, path``: siblings of each lowest node and its ancestors, upwards."""
    below = None
    for level in reversed(levels):
        own = F.array(F.struct("left", "right"))
        if below is None:
            below = level.select("tree", "position", own.alias("path"))
            continue
        parent = below.select(F.col("tree").alias("parent_tree"), F.col("position").alias("parent"), F.col("path").alias("above"))
        up = (F.col("tree") == F.col("parent_tree")) & (F.floor(F.col("position") / fanout) == F.col("parent"))
        below = level.join(parent, up, "left").select(
            "tree", "position", F.when(F.col("above").isNull(), own).otherwise(F.concat(own, "above")).alias("path")
        )
    return below


def fold(path: Column, leaf: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def siblings(path: Column) -> Column:
    """All sibling digests of a path in one string, from the leaf up, left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")


@dataclass
class Manifest:
    """``root``: one hash for the dataset (None for an empty one). ``rows``: a row's
    columns with its ``leaf``, its group's ``subroot`` and its ``path`` to the root."""

    root: str | None
    rows: DataFrame


def build(
    rows: DataFrame, leaf: Column, group_col: str, order_col: str, fanout: int = 3, keep: dict[str, Column] | None = None
) -> Manifest:
    """The manifest of ``rows`` with the hash ``leaf`` for each row.

    Leaves of a group stand in ascending order of ``order_col``, groups in code point
    order, null first in both. Rows that agree in it are ordered by their hash, so equal
    rows change nothing. Only ``order_col``, ``group_col`` and the columns ``keep`` come
    back with the rows. Fewer than ``fanout`` last nodes, even one, have a parent too.
    """
    kept = {"__order": F.col(order_col), "__group": F.col(group_col), "leaf": leaf} | (keep or {})
    leaves = in_order(rows.select(*(c.alias(name) for name, c in kept.items())), ["__group"], ["__order", "leaf"])
    groups = in_order(leaves.groupBy("__group").agg(F.count(F.lit(1)).alias("nodes")), [], ["__group"], "tree")
    trees = stored(groups.withColumnRenamed("__group", "__tree_group"))
    placed = leaves.join(trees, F.col("__group").eqNullSafe(F.col("__tree_group"))).drop("__tree_group")

    levels, roots = climb(placed.select("tree", "position", "nodes", F.col("leaf").alias("digest")), fanout)
    roots = stored(roots)
    count = roots.count()
    top_levels, top = climb(
        roots.select(F.lit(0).alias("tree"), F.col("tree").alias("position"), F.lit(count).cast("long").alias("nodes"), F.col("root").alias("digest")),
        fanout,
    )
    first = top.first()
    none = F.array().cast(NO_STEPS)
    inner, outer = paths(levels, fanout), paths(top_levels, fanout)
    roots = roots.select(F.col("tree").alias("root_tree"), F.col("root").alias("subroot"))
    if outer is None:
        roots = roots.withColumn("outer", none)
    else:
        outer = outer.select(F.col("position").alias("outer_tree"), F.col("path").alias("outer"))
        roots = stored(roots.join(outer, F.col("root_tree") == F.col("outer_tree")).drop("outer_tree"))
    found = placed.join(roots, F.col("tree") == F.col("root_tree"))
    if inner is None:
        found = found.withColumn("inner", none)
    else:
        inner = inner.select(F.col("tree").alias("inner_tree"), F.col("position").alias("inner_position"), F.col("path").alias("inner"))
        found = found.join(
            inner, (F.col("tree") == F.col("inner_tree")) & (F.col("position") == F.col("inner_position")), "left"
        )
    return Manifest(first["root"] if first else None, found.select(
        F.col("__order").alias(order_col), F.col("__group").alias(group_col), "leaf", *(keep or {}), "subroot",
        F.concat(F.coalesce("inner", none), "outer").alias("path"),
    ))
