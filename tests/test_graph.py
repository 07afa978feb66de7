"""Route-graph algorithms against brute-force versions on the same edges."""

from __future__ import annotations

import numpy as np
import pytest

from contrail.operators import graph


def _flights(spark, pairs):
    """Made-up flight legs holding only the route columns the graph reads."""
    return spark.createDataFrame(pairs, "Origin string, Dest string")


def _power_iteration(nodes, edges, d=0.85, iters=500):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (a, b), c in edges.items():
        w[idx[a], idx[b]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        dangling = r[out == 0].sum()
        contrib = np.zeros(n)
        for i in np.nonzero(out)[0]:
            contrib += r[i] * w[i] / out[i]
        r = (1 - d) / n + d * (contrib + dangling / n)
    return {node: r[idx[node]] for node in nodes}


def test_pagerank_matches_power_iteration_with_weights_and_dangling_nodes(spark):
    pairs = ([("A", "B")] * 3 + [("B", "C"), ("C", "A"), ("A", "C"), ("C", "D"), ("E", "A"),
                                 ("A", "A"), (None, "A"), ("F", None)])
    ranks = {r["airport"]: r["rank_score"] for r in graph.pagerank(_flights(spark, pairs)).collect()}
    edges = {}
    for a, b in pairs:
        if a and b and a != b:
            edges[(a, b)] = edges.get((a, b), 0) + 1
    expected = _power_iteration(sorted(ranks), edges)
    assert set(ranks) == {"A", "B", "C", "D", "E", "F"}
    for node, value in expected.items():
        assert ranks[node] == pytest.approx(value, rel=1e-6)
    assert sum(ranks.values()) == pytest.approx(1.0, abs=1e-9)


def test_pagerank_on_real_routes_matches_power_iteration(spark, sf0001):
    flights = spark.read.parquet(f"{sf0001}/flight_legs.parquet")
    ranks = {r["airport"]: r["rank_score"] for r in graph.pagerank(flights).collect()}
    rows = (flights.filter("Origin IS NOT NULL AND Dest IS NOT NULL AND Origin <> Dest")
            .groupBy("Origin", "Dest").count().collect())
    edges = {(r["Origin"], r["Dest"]): r["count"] for r in rows}
    expected = _power_iteration(sorted(ranks), edges, iters=300)
    worst = max(abs(ranks[k] - v) / v for k, v in expected.items())
    assert worst < 1e-4


def test_components_use_smallest_code_and_ignore_direction(spark):
    pairs = [("B", "A"), ("C", "B"), ("X", "Y"), ("Z", None), ("Q", "Q")]
    rows = {r["airport"]: (r["component"], r["size"])
            for r in graph.connected_components(_flights(spark, pairs)).collect()}
    assert rows == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "X": ("X", 2), "Y": ("X", 2),
                    "Z": ("Z", 1), "Q": ("Q", 1)}


def test_min_hops_follow_direction_from_busiest_origin(spark):
    pairs = [("H", "A"), ("H", "B"), ("H", "A"), ("A", "C"), ("C", "D"), ("D", "H"), ("E", "H"),
             ("B", "C")]
    rows = {r["airport"]: r["hops"] for r in graph.min_hops(_flights(spark, pairs)).collect()}
    assert rows == {"H": 0, "A": 1, "B": 1, "C": 2, "D": 3}


def test_long_chain_is_one_component_and_fully_reached(spark):
    chain = [f"N{i:03d}" for i in range(150)]
    pairs = list(zip(chain, chain[1:]))
    rows = graph.connected_components(_flights(spark, pairs)).collect()
    assert len(rows) == 150
    assert {(r["component"], r["size"]) for r in rows} == {("N000", 150)}


def test_pagerank_raises_when_scores_never_settle(spark, monkeypatch):
    save = graph.Steps.save

    def restless(self, df, **metrics):
        out, seen = save(self, df, **metrics)
        return out, seen | ({"change": 1.0} if "change" in seen else {})

    monkeypatch.setattr(graph.Steps, "save", restless)
    with pytest.raises(ArithmeticError):
        graph.pagerank(_flights(spark, [("A", "B"), ("B", "C"), ("C", "A")]), damping=0.3, tol=0.1)
