"""Connected components by star contraction, against a plain union-find."""

from __future__ import annotations

import random

import pytest

from tagpulse.functions import components
from tagpulse.functions.components import connected_components


@pytest.fixture(params=["one task", "many tasks"])
def rounds(request, monkeypatch):
    if request.param == "many tasks":
        monkeypatch.setattr(components, "ONE_TASK_EDGES", 0)


def plain_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a is None or b is None or a == b:
            continue
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def run(spark, edges):
    df = spark.createDataFrame(edges, "src long, dst long")
    rows = connected_components(df).collect()
    found = {r["node"]: r["component"] for r in rows}
    assert len(found) == len(rows)
    return found


def test_long_chain_is_one_component(spark, rounds):
    ids = list(range(2001))
    random.Random(5).shuffle(ids)
    assert set(run(spark, list(zip(ids, ids[1:]))).values()) == {0}


def test_random_graph_with_hub_loops_and_repeats(spark, rounds):
    pick = random.Random(7)
    edges = [(pick.randrange(300), pick.randrange(300)) for _ in range(170)]
    edges += [(1000, x) for x in range(1001, 1400)] + edges[:20] + [(5, 5), (None, 3), (4, None)]
    assert run(spark, edges) == plain_components(edges)


def test_no_edges(spark, rounds):
    assert run(spark, []) == {}
