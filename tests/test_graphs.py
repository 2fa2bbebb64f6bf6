"""Graph jobs against brute-force Python versions of the same definitions."""

import os
from collections import defaultdict, deque

import pytest

from ledgerlink.plans import graphs
from ledgerlink.sources import Tables


def _edges(rows):
    out = defaultdict(set)
    for fid, appr in rows:
        if fid is not None and appr is not None and fid != appr:
            out[fid].add(appr)
    return out


def brute_chains(rows):
    nodes = {fid for fid, _ in rows if fid is not None}
    succ = _edges(rows)
    tops = {n for n in nodes if not succ.get(n)}
    result = set()
    for n in nodes:
        dist = {n: 0}
        queue = deque([n])
        while queue:
            x = queue.popleft()
            for y in succ.get(x, ()):
                if y not in dist:
                    dist[y] = dist[x] + 1
                    queue.append(y)
        for t, d in dist.items():
            if t in tops:
                result.add((n, t, d))
    return result


def brute_cycles(rows):
    succ = _edges(rows)
    nodes = set(succ) | {y for ys in succ.values() for y in ys}

    def reach(n):
        seen, stack = set(), [n]
        while stack:
            for y in succ.get(stack.pop(), ()):
                if y not in seen:
                    seen.add(y)
                    stack.append(y)
        return seen

    reachable = {n: reach(n) for n in nodes}
    result = set()
    for n in nodes:
        comp = {n} | {m for m in reachable[n] if n in reachable[m]}
        if len(comp) >= 2:
            result.add((n, min(comp), len(comp)))
    return result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approver_chain_matches_bfs(spark, folder):
    hr = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder)).hr_worker
    rows = [tuple(r) for r in hr.select("freelancer_id", "approver_id").collect()]
    got = {tuple(r) for r in graphs.approver_chain(hr).collect()}
    assert got == brute_chains(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approver_cycles_match_reachability(spark, folder):
    hr = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder)).hr_worker
    rows = [tuple(r) for r in hr.select("freelancer_id", "approver_id").collect()]
    got = {tuple(r) for r in graphs.approver_cycles(hr).collect()}
    assert got == brute_cycles(rows)


def test_cycles_and_chains_on_small_graph(spark):
    # Made-up approval edges: a 3-cycle feeding a 2-cycle, a chain to a top, a
    # self-approval, a worker with two approvers and a missing approver.
    rows = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 4), (6, 7), (7, 8), (8, None),
            (9, 9), (10, 7), (10, 11), (11, None), (12, 99), (6, 7)]
    hr = spark.createDataFrame(
        [(a, b, 0, "x@example.test", "F", "L") for a, b in rows],
        "freelancer_id bigint, approver_id bigint, internal_profile_id bigint, email string, "
        "first_name string, last_name string",
    )
    assert {tuple(r) for r in graphs.approver_cycles(hr).collect()} == brute_cycles(rows)
    assert {tuple(r) for r in graphs.approver_chain(hr).collect()} == brute_chains(rows)


def brute_clusters(profiles, accounts, records):
    nodes = {fid for fid, _ in profiles if fid is not None}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    groups = defaultdict(set)
    owner = dict(records)
    for rec, iban in accounts:
        fid = owner.get(rec)
        if iban is None or fid is None or fid not in nodes:
            continue
        key = "".join(iban.split()).upper()
        if key:
            groups["i" + key].add(fid)
    for fid, email in profiles:
        if fid is None or email is None:
            continue
        key = email.strip(" ").lower()
        if key:
            groups["e" + key].add(fid)
    for members in groups.values():
        members = sorted(members)
        for m in members[1:]:
            union(members[0], m)
    comps = defaultdict(set)
    for n in nodes:
        comps[find(n)].add(n)
    return {(n, min(c), len(c)) for c in comps.values() if len(c) >= 2 for n in c}


def test_identity_clusters_match_union_find(spark):
    # Made-up identities: shared account numbers written with spaces and case,
    # shared emails with padding and case, and nulls and blanks that never link.
    profiles = [(1, "a@x.test"), (1, "a@x.test"), (2, " A@X.test "), (3, "c@x.test"),
                (4, None), (5, ""), (6, "f@x.test"), (7, "g@x.test"), (8, "h@x.test"),
                (9, "i@x.test"), (None, "a@x.test")]
    records = [(10, 3), (11, 4), (12, 5), (13, 6), (14, 7), (15, 8), (16, 99), (17, None)]
    accounts = [(10, "XQ12 3456"), (11, "xq123456"), (12, None), (13, "  "),
                (14, "XQ99"), (15, "xq 99"), (16, "XQ99"), (17, "XQ12 3456")]
    wp = spark.createDataFrame(
        [(i, fid, email) for i, (fid, email) in enumerate(profiles)],
        "system_key bigint, freelancer_id bigint, primary_email string",
    )
    ir = spark.createDataFrame(records, "internal_record_id bigint, freelancer_id bigint")
    ba = spark.createDataFrame(
        [(i, rec, iban) for i, (rec, iban) in enumerate(accounts)],
        "bank_information_id bigint, internal_record_id bigint, iban string",
    )
    got = {tuple(r) for r in graphs.freelancer_identity_clusters(wp, ba, ir).collect()}
    assert got == brute_clusters(profiles, accounts, records)
    assert {(1, 1, 2), (2, 1, 2), (3, 3, 2), (4, 3, 2), (7, 7, 2), (8, 7, 2)} == got
