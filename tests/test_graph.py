"""Graph jobs against brute-force versions on rows the tests build."""

import numpy as np
import pytest

from playlytics.operators import graph
from playlytics.operators.lookups import follow_pairs


def _union_find_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, a in edges:
        ru, ra = find(("u", u)), find(("a", a))
        if ru != ra:
            parent[ru] = ra
    groups = {}
    for u, _ in edges:
        groups.setdefault(find(("u", u)), set()).add(u)
    return {u: (min(members), len(members)) for members in groups.values() for u in members}


def test_components_small_graph(spark):
    # Made-up follow edges: a chain U3-A1-U1-A2-U2, a hub A9 with U7 and U8,
    # a lone pair, and a repeated edge.
    edges = [("U3", "A1"), ("U1", "A1"), ("U1", "A2"), ("U2", "A2"), ("U7", "A9"), ("U8", "A9"),
             ("U5", "A5"), ("U5", "A5")]
    df = spark.createDataFrame(edges, "user_id string, artist_id string")
    got = {r[0]: r[1] for r in graph.bipartite_components(df, "user_id", "artist_id").collect()}
    want = {u: c for u, (c, _) in _union_find_components(edges).items()}
    assert got == want


def test_a_long_chain_is_one_component(spark):
    # Made-up follows: each listener shares one artist with the next.
    edges = [(f"U{i:04}", f"A{i + k:04}") for i in range(300) for k in (0, 1)]
    df = spark.createDataFrame(edges, "user_id string, artist_id string")
    got = graph.bipartite_components(df, "user_id", "artist_id").collect()
    assert len(got) == 300 and {r[1] for r in got} == {"U0000"}


def test_components_of_loops_nulls_and_no_edges(spark):
    rows = [(1, 1), (2, 3), (3, 2), (3, 3), (None, 4), (5, None), (9, 7), (7, 8)]
    df = spark.createDataFrame(rows, "a int, b int")
    got = {tuple(r) for r in graph.connected_components(df).collect()}
    assert got == {(1, 1), (2, 2), (3, 2), (7, 7), (8, 7), (9, 7)}
    assert graph.connected_components(df.limit(0)).collect() == []


def _brute_pagerank(pairs, damping=0.85, rounds=200):
    users = sorted({u for u, _ in pairs})
    items = sorted({a for _, a in pairs})
    x = np.zeros((len(users), len(items)))
    for u, a in set(pairs):
        x[users.index(u), items.index(a)] = 1.0
    w = x.T @ x
    np.fill_diagonal(w, 0.0)
    out = w.sum(axis=1)
    n = len(items)
    r = np.full(n, 1.0 / n)
    for _ in range(rounds):
        dangling = r[out == 0].sum()
        flow = np.zeros(n)
        for a in range(n):
            if out[a] > 0:
                flow += r[a] * w[a] / out[a]
        r = (1 - damping) / n + damping * (flow + dangling / n)
    return dict(zip(items, r))


def test_pagerank_matches_dense_computation(spark):
    # Made-up listening pairs, including a listener of one artist only (a
    # dangling artist A4) and repeated plays.
    pairs = [("u1", "A1"), ("u1", "A2"), ("u1", "A3"), ("u2", "A1"), ("u2", "A2"), ("u3", "A2"),
             ("u3", "A3"), ("u4", "A4"), ("u5", "A1"), ("u5", "A3"), ("u5", "A1")]
    df = spark.createDataFrame(pairs, "user_id string, artist_id string")
    got = {r[0]: r[2] for r in graph.coplay_pagerank(df, "user_id", "artist_id", tol=1e-12).collect()}
    want = _brute_pagerank(pairs)
    assert set(got) == set(want)
    for k in want:
        assert abs(got[k] - want[k]) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_ranks_settle_where_plain_propagation_swings(spark):
    # Made-up plays: 40 listeners of one shared artist, each also with an artist of their own.
    pairs = [(f"u{i}", artist) for i in range(40) for artist in ("shared", f"own{i}")]
    df = spark.createDataFrame(pairs, "user_id string, artist_id string")
    got = {r[0]: r[2] for r in graph.coplay_pagerank(df, "user_id", "artist_id").collect()}
    assert abs(got["shared"] - 0.46144) < 1e-5
