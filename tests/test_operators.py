"""Operators against plain or brute-force versions on small random inputs."""

import random
from collections import defaultdict

import pytest

from ledgerlink.operators import left_join_spread, latest_per_key, presence_aggregate
from ledgerlink.operators.graph import connected_components, reach_tops, strongly_connected
from pyspark.sql import functions as F
from tests.compare import normalize_rows
from tests.test_graphs import brute_chains, brute_cycles


@pytest.mark.parametrize("seed", [1, 2])
def test_salted_left_join_equals_plain_left_join(spark, seed):
    rng = random.Random(seed)
    left = [(i, rng.choice([None, "a", "b", "c"]), rng.choice([None, 1, 2])) for i in range(300)]
    right = [(rng.choice([None, "a", "b", "d"]), rng.choice([None, 1, 2, 3]), j) for j in range(40)]
    ldf = spark.createDataFrame(left, "id long, k1 string, k2 long")
    rdf = spark.createDataFrame(right, "r1 string, r2 long, payload long")
    salted = left_join_spread(ldf, rdf, [("k1", "r1"), ("k2", "r2")], "id", buckets=7)
    plain = ldf.join(rdf, (ldf.k1 == rdf.r1) & (ldf.k2 == rdf.r2), "left")
    assert salted.columns == plain.columns
    assert normalize_rows(salted.collect()) == normalize_rows(plain.collect())


def test_latest_per_key_takes_first_in_order(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 20), i, rng.choice([None, 1, 2, 3])) for i in range(400)]
    df = spark.createDataFrame(rows, "k long, id long, v long")
    got = {r["k"]: r["id"] for r in latest_per_key(df, "k", [F.desc_nulls_last("v"), F.desc("id")]).collect()}
    best = {}
    for k, i, v in rows:
        rank = (v is not None, v if v is not None else 0, i)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, i)
    assert got == {k: i for k, (_, i) in best.items()}


def test_presence_aggregate_matches_python(spark):
    rng = random.Random(9)
    rows = [(rng.choice([None, 1, 2, 3, 4]), rng.choice(["x", "y", "z"]), rng.randint(0, 50)) for _ in range(300)]
    df = spark.createDataFrame(rows, "k long, t string, v long")
    out = presence_aggregate(df, "k", {"has_x": F.col("t") == "x"}, {"max_y": (F.col("t") == "y", F.col("v"))})
    expect = defaultdict(lambda: [None, None])
    for k, t, v in rows:
        e = expect[k]
        if t == "x":
            e[0] = 1
        if t == "y":
            e[1] = v if e[1] is None else max(e[1], v)
    assert {(r["k"], r["has_x"], r["max_y"]) for r in out.collect()} == {(k, a, b) for k, (a, b) in expect.items()}


def _random_edges(rng, nodes, extra):
    edges = []
    for n in range(1, nodes):
        edges.append((n, rng.randint(0, n)))           # mostly a forest pointing to older nodes
    for _ in range(extra):
        edges.append((rng.randint(0, nodes - 1), rng.randint(0, nodes - 1)))   # cycles, second parents
    return edges


@pytest.mark.parametrize("seed", [3, 4])
def test_graph_operators_match_brute_force(spark, seed):
    rng = random.Random(seed)
    edges = _random_edges(rng, 60, 12)
    rows = edges + [(n, None) for n in range(60)]
    edf = spark.createDataFrame([(a, b) for a, b in edges if a != b], "src long, dst long").distinct()
    nodes = spark.createDataFrame([(n,) for n in range(60)], "id long")

    chains = {(r["id"], r["top"], r["depth"]) for r in reach_tops(nodes, edf).collect()}
    assert chains == brute_chains(rows)

    sccs = {r["id"]: r["component"] for r in strongly_connected(edf).collect()}
    assert sccs == {n: c for n, c, _ in brute_cycles(rows)}

    comps = {r["id"]: r["component"] for r in connected_components(nodes, edf).collect()}
    parent = list(range(60))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in range(60):
        members[find(n)].append(n)
    assert comps == {n: min(members[find(n)]) for n in range(60)}
