"""Friend suggestions on a small hand-built export, against a brute-force count."""

from __future__ import annotations

import random
from collections import defaultdict
from orrery.operators.graph import simple_graph_edges, split_friendships

# Made-up export: both directions, a one-way row, repeats, a self-loop, a null
# friend and a hub (1) that is everybody's friend.
ROWS = [
    (1, 2), (2, 1), (1, 3), (3, 1), (1, 4), (4, 1), (1, 5), (5, 1), (1, 6),
    (2, 3), (3, 2), (3, 4), (4, 5), (5, 4), (4, 5),
    (6, 6), (7, None), (8, 9), (9, 10),
]


def _export(spark):
    return spark.createDataFrame(ROWS, "user_id bigint, friend_id bigint")


def _brute_force():
    nb = defaultdict(set)
    for u, v in ROWS:
        if v is not None and u != v:
            nb[u].add(v)
            nb[v].add(u)
    counts = {}
    for u in nb:
        for c in nb:
            if c != u and c not in nb[u]:
                shared = nb[u] & nb[c]
                if shared:
                    counts[(u, c)] = shared
    return nb, counts


def test_quarantine_reasons(spark):
    good, bad = split_friendships(_export(spark))
    reasons = sorted((r["user_id"], r["reason"]) for r in bad.collect())
    assert reasons == [(6, "self_loop"), (7, "null_friend")]
    assert good.count() == len(ROWS) - 2


def _group(rows):
    out = defaultdict(list)
    for u, rank, c, _ in rows:
        out[u].append((rank, c))
    return {u: sorted(v) for u, v in out.items()}
