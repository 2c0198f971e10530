"""Graph jobs against brute-force answers on a small made-up graph."""

from __future__ import annotations

import numpy as np

from lakebank.operators import graph
from lakebank.operators.graph import connected_components, pagerank

EDGES = [("a", "b"), ("b", "c"), ("d", "e"), ("e", "d"), ("f", "f"), ("g", "a"), ("a", "b"), ("h", "i"), ("i", "j"),
         ("j", "k"), ("k", "l"), ("l", "m")]


def test_components_match_union_find(spark):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in EDGES:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in EDGES for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    df = spark.createDataFrame(EDGES, "src string, dst string")
    got = {r["node"]: (r["component"], r["tamanho"]) for r in connected_components(df).collect()}
    assert got == expected


def test_pagerank_matches_power_iteration(spark):
    edges = sorted({(a, b) for a, b in EDGES if a != b})
    nodes = sorted({n for e in edges for n in e})
    ix = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for a, _ in edges:
        out[ix[a]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, 0.15 / n) + 0.85 * r[out == 0].sum() / n
        for a, b in edges:
            new[ix[b]] += 0.85 * r[ix[a]] / out[ix[a]]
        r = new
    df = spark.createDataFrame(EDGES, "src string, dst string")
    got = {row["node"]: row["rank"] for row in pagerank(df).collect()}
    assert set(got) == set(nodes)
    for node, value in got.items():
        assert abs(value - r[ix[node]]) <= 1e-4 * r[ix[node]]
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_pagerank_sends_no_table_through_the_driver(spark, monkeypatch):
    plans, keep = [], graph._persist

    def noted(df, iteration):
        df.collect()  # adaptive execution settles the joins only when they run
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return keep(df, iteration)

    monkeypatch.setattr(graph, "_persist", noted)
    pagerank(spark.createDataFrame(EDGES, "src string, dst string"))
    assert len(plans) > 2
    assert not any("Broadcast" in plan for plan in plans)
