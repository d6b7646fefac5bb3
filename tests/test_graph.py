"""Tag graph: DuckDB comparisons on the dataset and golden values on a small graph."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from oracle import assert_same_rows, duckdb_connection
from pyspark.sql import functions as F

from tagpulse.functions import triangles
from tagpulse.operators import communities
from tagpulse.operators import graph as G
from tagpulse.plans import graph

CASES = [
    (graph.conform_video_docs, graph.CONFORM_VIDEO_DOCS_SQL),
    (graph.tag_vertices, graph.TAG_VERTICES_SQL),
    (graph.tag_id_lookup, graph.TAG_ID_LOOKUP_SQL),
    (graph.tag_pairs, graph.TAG_PAIRS_SQL),
    (graph.tag_edges, graph.TAG_EDGES_SQL),
    (graph.tag_edges_case_loops, graph.TAG_EDGES_CASE_LOOPS_SQL),
    (graph.vertex_stats, graph.VERTEX_STATS_SQL),
    (graph.graph_size, graph.GRAPH_SIZE_SQL),
    (graph.neighbour_counts, graph.NEIGHBOUR_COUNTS_SQL),
    (graph.neighbour_counts_case_loops, graph.NEIGHBOUR_COUNTS_CASE_LOOPS_SQL),
    (graph.triangle_counts, graph.TRIANGLE_COUNTS_SQL),
    (graph.isolated_tags, graph.ISOLATED_TAGS_SQL),
    (graph.top_neighbour_tags, graph.TOP_NEIGHBOUR_TAGS_SQL),
    (graph.top_triangle_tags, graph.TOP_TRIANGLE_TAGS_SQL),
    (graph.core_subgraph, graph.CORE_SUBGRAPH_SQL),
    (graph.connected_components, graph.CONNECTED_COMPONENTS_SQL),
    (graph.component_sizes, graph.COMPONENT_SIZES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_graph_query_matches_sql(spark, small_root, query, sql):
    con = duckdb_connection(small_root)
    assert_same_rows(query(spark, small_root), con, sql)


# Seven invented records: a-b-c triangle, c-d, an upper-case tag, a repeated
# tag with an ampersand, an untagged video and a single-tag video.
FIXTURE = [
    (1, "one", ["a", "b", "c"], "2020-01-01 08:00:00", (100, 10, 20, 5, 5, 2, 3)),
    (2, "two", ["a", "b"], "2020-01-01 09:00:00", (50, 0, 10, 0, 5, 1, 0)),
    (3, "three", ["C", "d"], "2020-01-02 10:00:00", (10, 5, 0, 5, 0, 0, 1)),
    (4, "four", ["Solo"], "2020-01-02 11:00:00", (7, None, None, None, None, None, None)),
    (5, "five", [], "2020-01-02 12:00:00", (0, 0, 0, 0, 0, 0, 0)),
    (2, "two", ["a", "b"], "2020-01-01 09:00:00", (60, 0, 10, 0, 5, 1, 0)),
    (6, "six", ["r&b", "r&b"], "2020-01-03 00:00:00", (3, None, 1, None, None, None, None)),
]


@pytest.fixture
def fixture_docs(spark):
    rows = [(a, t, tags, tm, *c) for a, t, tags, tm, c in FIXTURE]
    schema = (
        "av_num bigint, title string, tag array<string>, time string, view bigint, barrage bigint, "
        "like bigint, coin bigint, collect bigint, share bigint, comment bigint"
    )
    from tagpulse.sources.video_docs import conform_video_docs

    return conform_video_docs(spark.createDataFrame(rows, schema))


def _as_dict(df, key="tag", value="statistic"):
    return {r[key]: r[value] for r in df.collect()}


def test_fixture_graph(fixture_docs):
    vertices = fixture_docs.select(F.explode(F.transform("tag", F.lower)).alias("tag")).distinct()
    edges = G.tag_edges(fixture_docs)
    assert vertices.count() == 6
    assert edges.count() == 8
    views = {(r["src"], r["dst"]): r["view"] for r in edges.collect()}
    assert views[("a", "b")] == 210 and views[("b", "a")] == 210
    assert views[("a", "c")] == 100 and views[("c", "d")] == 10
    assert _as_dict(G.neighbour_counts(edges)) == {"a": 2, "b": 2, "c": 3, "d": 1}
    assert _as_dict(G.triangle_counts(vertices, edges)) == {"a": 1, "b": 1, "c": 1, "d": 0, "r&b": 0, "solo": 0}
    comps = _as_dict(G.connected_components(vertices, edges), value="component")
    assert comps == {"a": "a", "b": "a", "c": "a", "d": "a", "r&b": "r&b", "solo": "solo"}
    assert sorted(r["tag"] for r in G.isolated_tags(vertices, edges).collect()) == ["r&b", "solo"]
    ranks = _as_dict(G.page_rank(vertices, edges))
    expected = {"a": 1.372307, "b": 1.372307, "c": 2.044290, "d": 0.789589, "r&b": 0.210754, "solo": 0.210754}
    for tag, value in expected.items():
        assert ranks[tag] == pytest.approx(value, abs=2e-6)
    assert sum(ranks.values()) == pytest.approx(6.0)


def test_fixture_graph_with_case_loops(fixture_docs):
    vertices = fixture_docs.select(F.explode(F.transform("tag", F.lower)).alias("tag")).distinct()
    edges = G.tag_edges(fixture_docs, keep_case_loops=True)
    assert edges.count() == 10
    loops = {(r["src"], r["view"]) for r in edges.where("src = dst").collect()}
    assert loops == {("c", 10), ("solo", 7)}
    assert _as_dict(G.neighbour_counts(edges)) == {"a": 2, "b": 2, "c": 4, "d": 1, "solo": 1}
    ranks = _as_dict(G.page_rank(vertices, edges))
    expected = {"a": 1.037938, "b": 1.037938, "c": 1.983215, "d": 0.597436, "r&b": 0.176080, "solo": 1.167393}
    for tag, value in expected.items():
        assert ranks[tag] == pytest.approx(value, abs=2e-6)
    assert sorted(r["tag"] for r in G.isolated_tags(vertices, edges).collect()) == ["r&b", "solo"]


def test_tag_pairs_repeat_and_case(spark):
    rows = [(1, "t", ["a", "A", "b"], "2020-01-01 00:00:00", 1, 0, 0, 0, 0, 0, 0)]
    schema = (
        "av_num bigint, title string, tag array<string>, time string, view bigint, barrage bigint, "
        "like bigint, coin bigint, collect bigint, share bigint, comment bigint"
    )
    pairs = G.tag_pairs(spark.createDataFrame(rows, schema))
    got = sorted((r["src"], r["dst"]) for r in pairs.collect())
    assert got == [("a", "b"), ("a", "b"), ("b", "a"), ("b", "a")]


def test_chain_has_one_component_and_no_triangles(spark):
    tags = [f"t{i:02d}" for i in range(50)]
    rows = [(i, "x", [tags[i], tags[i + 1]], "2020-01-01 00:00:00", 1, 0, 0, 0, 0, 0, 0) for i in range(49)]
    schema = (
        "av_num bigint, title string, tag array<string>, time string, view bigint, barrage bigint, "
        "like bigint, coin bigint, collect bigint, share bigint, comment bigint"
    )
    docs = spark.createDataFrame(rows, schema)
    vertices = docs.select(F.explode("tag").alias("tag")).distinct()
    edges = G.tag_edges(docs)
    comps = G.connected_components(vertices, edges)
    assert comps.select("component").distinct().collect()[0]["component"] == "t00"
    assert comps.count() == 50
    tri = G.triangle_counts(vertices, edges)
    assert tri.agg(F.sum("statistic")).collect()[0][0] == 0


def _random_edges(spark, pick, n, chance):
    """Edges in both directions, with one vertex linked to all others."""
    pairs = [(a, b) for a in range(n) for b in range(a) if b == 0 or pick.random() < chance]
    edges = [(f"t{a}", f"t{b}") for x, y in pairs for a, b in ((x, y), (y, x))]
    vertices = spark.createDataFrame([(f"t{k}",) for k in range(n + 1)], "tag string")
    return pairs, vertices, spark.createDataFrame(edges, "src string, dst string")


def test_measures_of_split_hubs_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(G, "LINKS_TOGETHER", 7)
    n = 60
    pairs, vertices, edges = _random_edges(spark, random.Random(1), n, 0.1)
    linked = np.zeros((n + 1, n + 1))
    for a, b in pairs:
        linked[a, b] = linked[b, a] = 1
    triangles = np.diag(np.linalg.matrix_power(linked, 3)) / 2
    assert _as_dict(G.triangle_counts(vertices, edges)) == {f"t{k}": triangles[k] for k in range(n + 1)}
    degree = linked.sum(1)
    rank = delta = np.full(n + 1, 0.15)
    while (delta[degree > 0] > 0.001).any():
        delta = 0.85 * linked.T @ np.where(delta > 0.001, delta / np.maximum(degree, 1), 0)
        rank = rank + delta
    ranks = _as_dict(G.page_rank(vertices, edges))
    assert ranks == pytest.approx({f"t{k}": r * (n + 1) / rank.sum() for k, r in enumerate(rank)})


def test_a_page_rank_round_leaves_the_links_in_place(spark):
    links = spark.range(1000).select(F.col("id").alias("src"), F.lit(0).cast("bigint").alias("link_part"), (F.col("id") * 7 % 1000).alias("dst"))
    state = spark.range(1000).selectExpr("id", "0.15D AS rank", "0.15D AS delta", "1L AS out_degree", "1L AS parts")
    with G.stored_in_buckets(links, "src", "link_part") as stored:
        turn = G._page_rank_round(state, stored, 0.001, 0.85)
        assert turn.count() == 1000
        plan = turn._jdf.queryExecution().executedPlan().toString()
    above_scan = plan[: plan.index("FileScan")].splitlines()[-4:]
    assert "Bucketed: true" in plan and not any("Exchange" in line for line in above_scan), plan


def test_few_buckets_leave_the_links_in_place(spark):
    links = spark.range(3000).selectExpr("id % 1000 AS src", "0L AS link_part", "id * 7 % 1000 AS dst")
    state = spark.range(1000).selectExpr("id", "0.15D AS rank", "0.15D AS delta", "3L AS out_degree", "1L AS parts")
    with G.stored_in_buckets(links, "src", "link_part", buckets=3) as stored:
        assert stored.count() == 1000
        turn = G._page_rank_round(state, stored, 0.001, 0.85, buckets=3)
        assert {round(r["rank"], 9) for r in turn.collect()} == {0.2775}
        plan = turn._jdf.queryExecution().executedPlan().toString()
    above_scan = plan[: plan.index("FileScan")].splitlines()[-4:]
    assert "Bucketed: true" in plan and not any("Exchange" in line for line in above_scan), plan


def test_triangles_between_many_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(G, "LINKS_IN_BLOCK", 40)
    n = 50
    pairs, vertices, edges = _random_edges(spark, random.Random(3), n, 0.3)
    linked = np.zeros((n + 1, n + 1))
    for a, b in pairs:
        linked[a, b] = linked[b, a] = 1
    through = np.diag(np.linalg.matrix_power(linked, 3)) / 2
    assert _as_dict(G.triangle_counts(vertices, edges)) == {f"t{k}": through[k] for k in range(n + 1)}


def test_triangles_are_found_in_small_steps(monkeypatch):
    monkeypatch.setattr(triangles, "PAIRS_AT_ONCE", 5)
    monkeypatch.setattr(triangles, "MARKS", 60)
    pick = random.Random(4)
    edges = {(a, b) for a in range(30) for b in range(a + 1, 30) if pick.random() < 0.4}
    lists = [(side, a, [b for c, b in edges if c == a]) for side in range(3) for a in range(30)]
    table = pa.table(
        [pa.array([r[0] for r in lists]), pa.array([r[1] for r in lists]), pa.array([r[2] for r in lists], pa.list_(pa.int64()))],
        ["side", "low", "high"],
    )
    found = Counter()
    for row in triangles.triangles_between(table).to_pylist():
        found[row["id"]] += row["n"]
    expected = Counter(v for a, b in edges for c in range(30) if (a, c) in edges and (b, c) in edges for v in (a, b, c))
    assert found == expected
    assert triangles.triangles_between(table.slice(0, 30)).num_rows == 0


def test_communities_of_planted_groups(spark):
    pick = random.Random(2)
    groups = [[f"{name}{k}" for k in range(12)] for name in "abc"]
    rows = [(i, pick.sample(groups[i % 3], 4) + (["Common"] if i % 4 == 0 else [])) for i in range(300)]
    rows += [(900, ["a1", "b1"]), (901, ["alone"]), (902, []), (903, None)]
    videos = spark.createDataFrame(rows, "av_num long, tag array<string>")
    found = communities.tag_communities(videos).collect()
    of = {r["tag"]: r["community"] for r in found}
    assert of["alone"] == "alone" and len(found) == 38
    assert all({of[tag] for tag in group} == {group[0]} for group in groups)
    assert all(r["size"] == sum(c == r["community"] for c in of.values()) for r in found)
    assert sorted(communities.tag_communities(videos.repartition(5)).collect()) == sorted(found)
    assert communities.tag_communities(videos.limit(0)).count() == 0


def test_page_rank_invariants(spark, small_root):
    ranks = graph.page_rank(spark, small_root)
    n = ranks.count()
    total = ranks.agg(F.sum("statistic")).collect()[0][0]
    assert total == pytest.approx(n, rel=1e-9)


def test_triangle_sum_is_multiple_of_three(spark, small_root):
    total = graph.triangle_counts(spark, small_root).agg(F.sum("statistic")).collect()[0][0]
    assert total % 3 == 0


def test_gexf_document_parses(spark, small_root):
    import xml.etree.ElementTree as ET

    doc = graph.gexf_export(spark, small_root).collect()[0]["document"]
    root = ET.fromstring(doc)
    ns = {"g": "http://www.gexf.net/1.2draft"}
    nodes = root.findall(".//g:node", ns)
    edges = root.findall(".//g:edge", ns)
    core = graph.core_subgraph(spark, small_root)
    assert len(nodes) == core.where("kind = 'node'").count()
    assert len(edges) == core.where("kind = 'edge'").count()
    labels = {n.get("label") for n in nodes}
    assert labels == {r["src"] for r in core.where("kind = 'node'").collect()}
