"""Tag graph queries over the document collection.

Documents are the accepted rows of the collection (tag list present without
null elements, time present); repeated records count again.  Tags are
lower-cased for the graph only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.lineage import materialize
from tagpulse.functions.records import COUNTERS
from tagpulse.operators import graph
from tagpulse.plans.tables import video_docs
from tagpulse.sources import gexf
from tagpulse.sources.video_docs import conform

_Q = ", ".join(f'"{c}"' for c in COUNTERS)
_SUMS = ", ".join(f'CAST(sum("{c}") AS BIGINT) AS "{c}"' for c in COUNTERS)

# --- reference SQL -----------------------------------------------------------

DOCS_CTE_SQL = (
    "WITH docs AS (\n"
    "  SELECT av_num, title, "
    + ", ".join(f'coalesce("{c}", 0) AS "{c}"' for c in COUNTERS)
    + ', "time", tag FROM video_docs\n'
    "  WHERE tag IS NOT NULL AND len(list_filter(tag, lambda x: x IS NULL)) = 0 AND \"time\" IS NOT NULL\n"
    "),\n"
    "folded AS (SELECT *, list_transform(tag, lambda x: lower(x)) AS ft FROM docs),\n"
    "positions AS (\n"
    "  SELECT av_num, " + _Q + ", ft, tag, unnest(generate_series(1, len(ft))) AS i FROM folded\n"
    "),\n"
    "pairs_all AS (\n"
    "  SELECT av_num, " + _Q + ", ft[i] AS src, ft[j] AS dst, tag[j] AS raw_dst FROM (\n"
    "    SELECT *, unnest(generate_series(1, len(ft))) AS j FROM positions)\n"
    "),\n"
    "pairs AS (SELECT src, dst, av_num, " + _Q + " FROM pairs_all WHERE src <> dst),\n"
    "edges AS (SELECT src, dst, " + _SUMS + " FROM pairs GROUP BY src, dst),\n"
    "loop_edges AS (SELECT src, dst, " + _SUMS + " FROM pairs_all\n"
    "  WHERE src <> dst OR raw_dst <> src GROUP BY src, dst),\n"
    "vertices AS (SELECT DISTINCT unnest(ft) AS tag FROM folded),\n"
    "und AS (SELECT src AS a, dst AS b FROM edges WHERE src < dst),\n"
    "adj AS (SELECT a AS x, b AS y FROM und UNION ALL SELECT b, a FROM und),\n"
    "tri AS (\n"
    "  SELECT e1.x AS tag, count(*) AS c FROM adj e1 JOIN adj e2 ON e1.x = e2.x AND e1.y < e2.y\n"
    "  JOIN und e3 ON e3.a = e1.y AND e3.b = e2.y GROUP BY e1.x\n"
    "),\n"
    "triangles AS (SELECT v.tag, CAST(coalesce(t.c, 0) AS BIGINT) AS statistic FROM vertices v LEFT JOIN tri t USING (tag)),\n"
    "indeg AS (SELECT dst AS tag, count(*) AS statistic FROM edges GROUP BY dst),\n"
    "isolated AS (SELECT tag FROM vertices WHERE tag NOT IN (SELECT src FROM edges))\n"
)

TAG_VERTICES_SQL = DOCS_CTE_SQL + "SELECT tag, CAST(row_number() OVER (ORDER BY tag) AS BIGINT) AS id FROM vertices"
TAG_PAIRS_SQL = DOCS_CTE_SQL + "SELECT * FROM pairs"
TAG_EDGES_SQL = DOCS_CTE_SQL + "SELECT * FROM edges"
TAG_EDGES_CASE_LOOPS_SQL = DOCS_CTE_SQL + "SELECT * FROM loop_edges"
VERTEX_STATS_SQL = (
    DOCS_CTE_SQL
    + "SELECT tag, "
    + _SUMS
    + ", count(*) AS occurrences FROM (SELECT unnest(ft) AS tag, "
    + _Q
    + " FROM folded) GROUP BY tag"
)
GRAPH_SIZE_SQL = DOCS_CTE_SQL + 'SELECT (SELECT count(*) FROM vertices) AS vertex, (SELECT count(*) FROM edges) AS "edge"'
NEIGHBOUR_COUNTS_SQL = DOCS_CTE_SQL + "SELECT * FROM indeg"
NEIGHBOUR_COUNTS_CASE_LOOPS_SQL = DOCS_CTE_SQL + "SELECT dst AS tag, count(*) AS statistic FROM loop_edges GROUP BY dst"
TRIANGLE_COUNTS_SQL = DOCS_CTE_SQL + "SELECT * FROM triangles"
ISOLATED_TAGS_SQL = DOCS_CTE_SQL + "SELECT tag FROM isolated"
TOP_NEIGHBOUR_TAGS_SQL = (
    DOCS_CTE_SQL
    + "SELECT CAST(row_number() OVER (ORDER BY statistic DESC, tag) AS INTEGER) AS rank, tag, statistic "
    "FROM indeg QUALIFY rank <= 20"
)
TOP_TRIANGLE_TAGS_SQL = (
    DOCS_CTE_SQL
    + "SELECT CAST(row_number() OVER (ORDER BY statistic DESC, tag) AS INTEGER) AS rank, tag, statistic "
    "FROM triangles QUALIFY rank <= 20"
)
CORE_SUBGRAPH_SQL = (
    DOCS_CTE_SQL.rstrip("\n")
    + ",\nkept AS (SELECT tag FROM triangles ORDER BY statistic DESC, tag LIMIT 200)\n"
    "SELECT 'node' AS kind, tag AS src, CAST(NULL AS VARCHAR) AS dst, CAST(NULL AS BIGINT) AS \"view\" FROM kept\n"
    "UNION ALL SELECT 'edge', src, dst, \"view\" FROM edges\n"
    "WHERE src IN (SELECT tag FROM kept) AND dst IN (SELECT tag FROM kept)"
)
CONNECTED_COMPONENTS_SQL = (
    DOCS_CTE_SQL.replace("WITH docs AS", "WITH RECURSIVE docs AS", 1).rstrip("\n")
    + ",\nreach(tag, label) AS (SELECT tag, tag FROM vertices UNION SELECT adj.y, reach.label FROM reach JOIN adj ON adj.x = reach.tag)\n"
    "SELECT tag, min(label) AS component FROM reach GROUP BY tag"
)
COMPONENT_SIZES_SQL = (
    "SELECT component, count(*) AS size, list(tag ORDER BY tag) AS members FROM ("
    + CONNECTED_COMPONENTS_SQL
    + ") GROUP BY component"
)

CONFORM_VIDEO_DOCS_SQL = DOCS_CTE_SQL + "SELECT av_num, title, " + _Q + ', "time", tag FROM docs'
TAG_ID_LOOKUP_SQL = (
    DOCS_CTE_SQL.rstrip("\n")
    + ",\nids AS (SELECT tag, CAST(row_number() OVER (ORDER BY tag) AS BIGINT) AS id FROM vertices)\n"
    "SELECT o.av_num, o.tag, ids.id, ids.tag AS decoded FROM (SELECT av_num, unnest(ft) AS tag FROM folded) o JOIN ids USING (tag)"
)

# --- building blocks -------------------------------------------------------------


def documents(spark: SparkSession, root: str) -> DataFrame:
    """Accepted documents of the collection as video records."""
    return conform(video_docs(spark, root)).videos


def tag_graph(spark: SparkSession, root: str, keep_case_loops: bool = False):
    """``(vertices, edges)`` of the collection from one scan, merged and
    written to the checkpoint folder once so several algorithms reuse them."""
    return graph.vertices_and_edges(documents(spark, root), keep_case_loops)


# --- queries ---------------------------------------------------------------------


def conform_video_docs(spark: SparkSession, root: str) -> DataFrame:
    """Documents conformed to the eleven record fields."""
    return documents(spark, root)


def tag_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Distinct folded tags with unique ids."""
    return graph.tag_vertices(documents(spark, root))


def tag_id_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every folded tag occurrence encoded to its id and decoded back."""
    docs = documents(spark, root)
    return graph.tag_id_lookup(docs, graph.tag_vertices(docs))


def tag_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Ordered pairs of different folded tags inside each document."""
    return graph.tag_pairs(documents(spark, root))


def tag_edges(spark: SparkSession, root: str) -> DataFrame:
    """Merged directed co-occurrence edges with summed counters."""
    return graph.tag_edges(documents(spark, root))


def tag_edges_case_loops(spark: SparkSession, root: str) -> DataFrame:
    """Merged edges including the loops of tags written with capitals."""
    return graph.tag_edges(documents(spark, root), keep_case_loops=True)


def vertex_stats(spark: SparkSession, root: str) -> DataFrame:
    """Counter sums and occurrence count per folded tag."""
    return graph.vertex_stats(documents(spark, root))


def graph_size(spark: SparkSession, root: str) -> DataFrame:
    """Vertex and directed edge counts, from one scan of the documents."""
    return graph.graph_size_from_pairs(graph.linked_pairs(documents(spark, root)))


def neighbour_counts(spark: SparkSession, root: str) -> DataFrame:
    """In-degree per tag."""
    return graph.neighbour_counts(graph.tag_edges(documents(spark, root)))


def neighbour_counts_case_loops(spark: SparkSession, root: str) -> DataFrame:
    """In-degree per tag with case loops kept."""
    return graph.neighbour_counts(graph.tag_edges(documents(spark, root), keep_case_loops=True))


def _triangles(spark: SparkSession, root: str):
    vertices, edges = tag_graph(spark, root)
    return graph.triangle_counts(vertices, edges), edges


def triangle_counts(spark: SparkSession, root: str) -> DataFrame:
    """Triangles through each tag."""
    return _triangles(spark, root)[0]


def page_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of every tag, run to tolerance 0.001."""
    return graph.page_rank(*tag_graph(spark, root))


def page_rank_case_loops(spark: SparkSession, root: str) -> DataFrame:
    """PageRank over the graph with case loops."""
    return graph.page_rank(*tag_graph(spark, root, keep_case_loops=True))


def connected_components(spark: SparkSession, root: str) -> DataFrame:
    """Component label (smallest member tag) per tag."""
    return graph.connected_components(*tag_graph(spark, root))


def component_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Members and size of each connected component."""
    return graph.component_sizes(connected_components(spark, root))


def isolated_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tags that co-occur with no other tag, from one scan of the documents."""
    return graph.isolated_from_pairs(graph.linked_pairs(documents(spark, root)))


def top_neighbour_tags(spark: SparkSession, root: str) -> DataFrame:
    """The 20 tags with the most incoming neighbours."""
    return graph.top_vertices(neighbour_counts(spark, root))


def top_triangle_tags(spark: SparkSession, root: str) -> DataFrame:
    """The 20 tags in the most triangles."""
    return graph.top_vertices(triangle_counts(spark, root))


def top_page_rank_tags(spark: SparkSession, root: str) -> DataFrame:
    """The 20 tags with the highest PageRank."""
    return graph.top_vertices(page_rank(spark, root))


def core_subgraph(spark: SparkSession, root: str) -> DataFrame:
    """Induced subgraph on the 200 tags with the most triangles."""
    triangles, edges = _triangles(spark, root)
    return graph.core_subgraph(triangles, edges)


def core_gexf_lines(spark: SparkSession, root: str) -> DataFrame:
    """The core subgraph as ordered GEXF lines, with vertex ids."""
    docs = documents(spark, root)
    vertices = graph.tag_vertices(docs)
    edges = materialize(graph.tag_edges(docs))
    triangles = graph.triangle_counts(vertices.select("tag"), edges)
    core = graph.core_subgraph(triangles, edges)
    nodes = core.where(F.col("kind") == "node").select(F.col("src").alias("tag")).join(vertices, "tag")
    ids = nodes.select("tag", "id")
    core_edges = (
        core.where(F.col("kind") == "edge")
        .join(ids.select(F.col("tag").alias("src"), F.col("id").alias("source")), "src")
        .join(ids.select(F.col("tag").alias("dst"), F.col("id").alias("target")), "dst")
        .select("source", "target", "view")
    )
    return gexf.gexf_lines(nodes, core_edges)


def gexf_export(spark: SparkSession, root: str) -> DataFrame:
    """The 200-tag core subgraph as one GEXF 1.2 document (one row)."""
    return gexf.gexf_document(core_gexf_lines(spark, root))


def tag_graph_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every graph measure per tag in one table."""
    vertices, edges = tag_graph(spark, root)
    return graph.graph_profile(
        vertices,
        graph.neighbour_counts(edges),
        graph.triangle_counts(vertices, edges),
        graph.page_rank(vertices, edges),
        graph.connected_components(vertices, edges),
        graph.isolated_tags(vertices, edges),
    )
