"""Iterative graph operators on edge DataFrames.

Each round is a few joins and aggregations; the driver only reads one number per
round to decide whether to stop. Every round's result is checkpointed to the
session's shared checkpoint folder, which cuts the lineage (so plans do not grow
with the number of rounds) and lets a lost executor's work be re-read instead of
recomputed from the first round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.session import checkpoint_root


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _label_sum(labels: DataFrame) -> int:
    """A number that strictly falls whenever any label falls."""
    total = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
    return int(total or 0)


def linked_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every end of undirected ``edges(src, dst)``; component = smallest id.

    Min-label propagation with pointer jumping: each round a node takes the
    smallest label among itself and its neighbours, then the label of its label.
    Labels only fall and always name a node of the same component, so at the fixed
    point every node carries its component's smallest id. Edges are computed once; those
    from a node to itself are left out.
    """
    ways = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = cut(edges.where(F.col("src") != F.col("dst")).select(F.inline(ways)).distinct())
    labels = cut(both.groupBy("src").agg(F.min("dst").alias("least")).select(F.col("src").alias("id"), F.least("src", "least").alias("label")))
    previous = _label_sum(labels)
    while True:
        proposals = both.join(labels.withColumnRenamed("id", "src"), "src").select(
            F.col("dst").alias("id"), "label"
        )
        merged = labels.unionByName(proposals).groupBy("id").agg(F.min("label").alias("label"))
        target = merged.select(F.col("id").alias("__target"), F.col("label").alias("__target_label"))
        jumped = merged.join(target, merged["label"] == target["__target"], "left").select(
            "id", F.least("label", F.coalesce("__target_label", "label")).alias("label")
        )
        labels = cut(jumped)
        current = _label_sum(labels)
        if current == previous:
            break
        previous = current
    return labels.select("id", F.col("label").alias("component"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """:func:`linked_components`, and each of the ``nodes`` without an edge as its own component."""
    found = linked_components(edges)
    alone = nodes.select("id").distinct().join(found, "id", "left_anti").select("id", F.col("id").alias("component"))
    return found.unionByName(alone)


def reach_tops(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, top, depth)``: each top reachable from each node, with the fewest edges.

    ``edges(src, dst)`` point from a node to its parent; tops are nodes without an
    outgoing edge. The search runs backwards from the tops, one depth per round;
    a ``(node, top)`` pair is kept the first time it is reached, which is its
    shortest distance, so cycles end the search instead of looping.
    """
    node_ids = nodes.select("id").distinct()
    tops = node_ids.join(edges.select(F.col("src").alias("id")), "id", "left_anti")
    frontier = found = cut(tops.select("id", F.col("id").alias("top"), F.lit(0).alias("depth")))
    for depth in count(1):
        step = (
            edges.join(frontier.select(F.col("id").alias("dst"), "top"), "dst")
            .select(F.col("src").alias("id"), "top")
            .distinct()
            .join(found.select("id", "top"), ["id", "top"], "left_anti")
            .withColumn("depth", F.lit(depth))
        )
        step = cut(step)
        if step.isEmpty():
            break
        found = cut(found.unionByName(step))
        frontier = step
    return found


def _trim(edges: DataFrame) -> DataFrame:
    """Drop, repeatedly, edges touching a node without in- or out-edges (no cycle there)."""
    size = edges.count()
    while size:
        has_out = edges.select(F.col("src").alias("n")).distinct()
        has_in = edges.select(F.col("dst").alias("n")).distinct()
        both = has_out.join(has_in, "n", "left_semi")
        trimmed = edges.join(both.withColumnRenamed("n", "src"), "src", "left_semi").join(
            both.withColumnRenamed("n", "dst"), "dst", "left_semi"
        ).select("src", "dst")
        trimmed = cut(trimmed)
        new_size = trimmed.count()
        edges = trimmed
        if new_size == size:
            break
        size = new_size
    return edges


def strongly_connected(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for nodes in strongly connected components of two or more.

    Nodes that cannot lie on a cycle are trimmed first. Then each pass colours
    every node with the smallest id that reaches it (forward propagation); a colour
    ``c`` names a root, and the nodes of colour ``c`` that reach ``c`` (a backward
    search inside the colour) form ``c``'s component, whose smallest id is ``c``.
    Found components are removed and the pass repeats on what is left.
    """
    spark = edges.sparkSession
    edges = cut(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    result = None
    while True:
        edges = _trim(edges)
        if edges.isEmpty():
            break
        nodes = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
        colors = cut(nodes.select("id", F.col("id").alias("label")))
        previous = _label_sum(colors)
        while True:
            pushed = edges.join(colors.withColumnRenamed("id", "src"), "src").select(
                F.col("dst").alias("id"), "label"
            )
            colors = cut(colors.unionByName(pushed).groupBy("id").agg(F.min("label").alias("label")))
            current = _label_sum(colors)
            if current == previous:
                break
            previous = current
        colored = edges.join(colors.select(F.col("id").alias("src"), F.col("label").alias("src_color")), "src").join(
            colors.select(F.col("id").alias("dst"), F.col("label").alias("dst_color")), "dst"
        ).where(F.col("src_color") == F.col("dst_color")).select("src", "dst", F.col("src_color").alias("color"))
        colored = cut(colored)
        members = cut(colors.where(F.col("id") == F.col("label")).select("id", F.col("label").alias("component")))
        size = members.count()
        while True:
            back = colored.join(members.select(F.col("id").alias("dst"), "component"), "dst").where(
                F.col("color") == F.col("component")
            ).select(F.col("src").alias("id"), "component")
            members = cut(members.unionByName(back).distinct())
            new_size = members.count()
            if new_size == size:
                break
            size = new_size
        found = members
        result = found if result is None else cut(result.unionByName(found))
        done = found.select(F.col("id").alias("n"))
        edges = cut(
            edges.join(done.withColumnRenamed("n", "src"), "src", "left_anti").join(
                done.withColumnRenamed("n", "dst"), "dst", "left_anti"
            )
        )
    if result is None:
        return spark.createDataFrame([], "id bigint, component bigint")
    sizes = result.groupBy("component").agg(F.count(F.lit(1)).alias("__size"))
    return result.join(sizes, "component").where(F.col("__size") >= 2).select("id", "component")
