"""The tag co-occurrence graph, built and analysed with DataFrame joins.

Vertices are case-folded tags; a directed edge ``src -> dst`` merges every
occurrence of two different folded tags inside one video, with the video's
seven counters summed.  Edges come in both directions with equal sums.

Results are keyed by the tag text.  The algorithms work on numbers that stand
for the tags (:func:`numbered`).

Scale notes:

* Pairs are generated inside each row (two ``explode`` calls, no shuffle)
  and merged by one aggregation whose map-side combine absorbs hot pairs.
* Triangles use degree orientation: each undirected edge points from the
  lower ``(degree, tag)`` end to the higher one, which bounds every
  vertex's out-list by ``sqrt(2m)``.  Each task counts the triangles between
  three groups of vertices.
* Connected components contract stars of numbered tags, in a number of
  rounds that grows with the logarithm of the longest path.
* PageRank reads its links from a bucketed table, so they are shuffled once,
  not in each round.  Each round's state is persisted and every few rounds it is
  checkpointed to the shared checkpoint folder, so plans and lineage stay
  short.  Only a convergence count comes back to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions import components
from tagpulse.functions.lineage import RoundKeeper, materialize, stored_columns, work_folder
from tagpulse.functions.ordering import global_rank, top_k
from tagpulse.functions.records import COUNTERS, fold_tags
from tagpulse.functions.triangles import FIRST_SECOND, FIRST_THIRD, SECOND_THIRD, triangles_between

# Rounds after which an iterative algorithm gives up with an error rather
# than return unconverged values.
MAX_ROUNDS = 500

PAGE_RANK_TOL = 0.001
PAGE_RANK_RESET = 0.15


class NotConverged(RuntimeError):
    """An iterative graph algorithm hit its round cap."""


# --- vertices and edges ----------------------------------------------------------


def tag_occurrences(videos: DataFrame) -> DataFrame:
    """``(av_num, tag, counters)``: one row per folded tag occurrence."""
    return videos.select("av_num", F.explode(fold_tags("tag")).alias("tag"), *COUNTERS)


def tag_vertices(videos: DataFrame) -> DataFrame:
    """``(tag, id)``: distinct folded tags, numbered 1..n in tag order.

    The numbering is a distributed sort, so ids are unique without any hash
    collision risk and are the same on every run over the same data.
    """
    tags = videos.select(F.explode(fold_tags("tag")).alias("tag")).distinct()
    ranked = global_rank(tags, [F.asc("tag")], "id")
    return ranked.select("tag", F.col("id").cast("bigint").alias("id"))


def tag_id_lookup(videos: DataFrame, vertices: DataFrame) -> DataFrame:
    """``(av_num, tag, id, decoded)``: every folded tag occurrence encoded to
    its vertex id and decoded back from that id (two equi-joins; adaptive
    execution broadcasts the vertex table when it is small)."""
    occ = videos.select("av_num", F.explode(fold_tags("tag")).alias("tag"))
    encoded = occ.join(vertices, "tag")
    decoded = encoded.join(vertices.select("id", F.col("tag").alias("decoded")), "id")
    return decoded.select("av_num", "tag", "id", "decoded")


def _position_pairs(videos: DataFrame, keep_case_loops: bool = False) -> DataFrame:
    """``(src, dst, edge, av_num, counters)``: every ordered pair of positions
    in a video's tag list, the same position twice included, with ``edge``
    telling whether the pair is an edge of the graph (see :func:`tag_pairs`)."""
    if not keep_case_loops:
        # the tags as written matter for loops only, so they need not be copied for every pair
        lists = videos.select("av_num", *COUNTERS, fold_tags("tag").alias("folded"))
        ends = lists.select("*", F.explode("folded").alias("src")).select("*", F.explode("folded").alias("dst"))
        return ends.select("src", "dst", (F.col("src") != F.col("dst")).alias("edge"), "av_num", *COUNTERS)
    base = videos.select(
        "av_num", *COUNTERS, F.col("tag").alias("raw_tags"), fold_tags("tag").alias("folded")
    )
    with_src = base.select(
        "av_num",
        *COUNTERS,
        F.explode("folded").alias("src"),
        F.arrays_zip("raw_tags", "folded").alias("zipped"),
    )
    both = with_src.select(
        "av_num", *COUNTERS, "src", F.explode("zipped").alias("j")
    ).select("av_num", *COUNTERS, "src", F.col("j.folded").alias("dst"), F.col("j.raw_tags").alias("raw_dst"))
    keep = (F.col("src") != F.col("dst")) | (F.col("raw_dst") != F.col("src"))
    return both.select("src", "dst", keep.alias("edge"), "av_num", *COUNTERS)


def tag_pairs(videos: DataFrame, keep_case_loops: bool = False) -> DataFrame:
    """``(src, dst, av_num, counters)``: one row per ordered pair of positions
    in a video's tag list whose folded tags differ.

    With ``keep_case_loops`` a pair of positions with equal folded tags also
    gives a loop when the raw tag at the second position differs from the
    folded tag (so any tag written with a capital loops on itself).
    """
    pairs = _position_pairs(videos, keep_case_loops)
    return pairs.where("edge").select("src", "dst", "av_num", *COUNTERS)


def vertices_and_edges(videos: DataFrame, keep_case_loops: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(vertices, edges)`` from one pass over the videos.

    Position pairs are merged once by ``(src, dst, edge)``: the pairs of a
    position with itself give every vertex, the ``edge`` rows are the merged
    edges.  Both directions of an edge have equal sums, so only the one from
    the smaller tag is merged and stored.

    ``vertices(tag, id)`` are numbered as by :func:`tag_vertices`.  Edges carry
    these numbers, too, as ``src_id`` and ``dst_id``, so that algorithms need
    not look them up (see :func:`numbered`).
    """
    merged = stored_columns(
        _position_pairs(videos, keep_case_loops)
        .where("src <= dst")
        .groupBy("src", "dst", "edge")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTERS]),
        "pairs",
    )
    vertices = _in_tag_order(merged.where("src = dst").select(F.col("src").alias("tag")))
    once = stored_columns(_with_numbers(merged.where("edge").drop("edge"), vertices), "edges")
    turns = F.when(F.col("src") == F.col("dst"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))

    def end(here: str, there: str) -> Column:
        return F.when(F.col("turned"), F.col(there)).otherwise(F.col(here)).alias(here)

    edges = once.withColumn("turned", F.explode(turns)).select(
        end("src", "dst"), end("dst", "src"), *COUNTERS, end("src_id", "dst_id"), end("dst_id", "src_id")
    )
    return vertices, edges


def tag_edges(videos: DataFrame, keep_case_loops: bool = False) -> DataFrame:
    """``(src, dst, counters)``: merged directed edges with exact counter sums."""
    pairs = tag_pairs(videos, keep_case_loops)
    return pairs.groupBy("src", "dst").agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTERS])


def vertex_stats(videos: DataFrame) -> DataFrame:
    """``(tag, counters, occurrences)`` per folded tag."""
    return (
        tag_occurrences(videos)
        .groupBy("tag")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTERS], F.count(F.lit(1)).alias("occurrences"))
    )


def graph_size(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """One row ``(vertex, edge)``: vertex count and directed edge count."""
    counted = vertices.select(F.lit(1).alias("v"), F.lit(0).alias("e")).unionByName(
        edges.select(F.lit(0).alias("v"), F.lit(1).alias("e"))
    )
    return counted.agg(
        F.coalesce(F.sum("v"), F.lit(0)).cast("bigint").alias("vertex"),
        F.coalesce(F.sum("e"), F.lit(0)).cast("bigint").alias("edge"),
    )


def linked_pairs(videos: DataFrame) -> DataFrame:
    """``(src, dst)``: the distinct ordered pairs of folded tags that share a
    video, each tag also paired with itself.

    ``(v, v)`` marks every vertex exactly once and the other rows are the
    merged edges, so vertex and edge questions need one scan of the
    documents and no join.
    """
    folded = videos.select(fold_tags("tag").alias("f"))
    return folded.select(F.explode("f").alias("src"), "f").select("src", F.explode("f").alias("dst")).distinct()


def graph_size_from_pairs(pairs: DataFrame) -> DataFrame:
    """:func:`graph_size` over :func:`linked_pairs` in one aggregation."""
    return pairs.agg(
        F.count_if(F.col("src") == F.col("dst")).cast("bigint").alias("vertex"),
        F.count_if(F.col("src") != F.col("dst")).cast("bigint").alias("edge"),
    )


def isolated_from_pairs(pairs: DataFrame) -> DataFrame:
    """:func:`isolated_tags` over :func:`linked_pairs`: tags whose only pair
    is with themselves."""
    return pairs.groupBy(F.col("src").alias("tag")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1).select("tag")


def neighbour_counts(edges: DataFrame) -> DataFrame:
    """``(tag, statistic)``: in-degree (distinct sources, a loop once); tags
    without incoming edges are absent."""
    return edges.groupBy(F.col("dst").alias("tag")).agg(F.count(F.lit(1)).alias("statistic"))


def both_directions(edges: DataFrame) -> DataFrame:
    """``(src, dst)`` for every non-loop edge of the merged graph."""
    return edges.where(F.col("src") != F.col("dst")).select("src", "dst")


# --- numbered graphs -------------------------------------------------------------


def _in_tag_order(vertices: DataFrame) -> DataFrame:
    """``(tag, id)``: the distinct tags, stored, with the numbers 1..n in tag order."""
    return materialize(global_rank(vertices.select("tag").distinct(), [F.asc("tag")], "id", "bigint"))


def _with_numbers(edges: DataFrame, names: DataFrame) -> DataFrame:
    """``edges`` with the numbers of their ends as ``src_id`` and ``dst_id``."""
    for end in ("src", "dst"):
        edges = edges.join(names.select(F.col("tag").alias(end), F.col("id").alias(f"{end}_id")), end)
    return edges


def numbered(vertices: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(names, links)``: ``names(tag, id)`` gives every vertex a number in the
    order of the tags, and ``links(src, dst)`` are the edges between these numbers.

    Both are stored.  A graph of :func:`vertices_and_edges` has its numbers already.
    """
    if "id" in vertices.columns and "src_id" in edges.columns:
        names = vertices.select("tag", "id")
    else:
        names = _in_tag_order(vertices)
        edges = stored_columns(_with_numbers(edges.select("src", "dst"), names).select("src_id", "dst_id"), "links")
    return names, edges.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))


# --- triangles -------------------------------------------------------------------

# Links between two groups of vertices, about, when triangles are counted.
LINKS_IN_BLOCK = 500_000


def triangle_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(tag, statistic)``: triangles through each tag, direction and loops
    ignored; tags in no triangle get 0.

    Each undirected edge points from the end with fewer links to the other, so
    no vertex points to more than ``sqrt(2 * edges)`` others, and a triangle has
    a first, a second and a third corner.  Vertices are dealt into groups.  For
    any three groups, one task gets the edges between them and finds the triangles
    that have their first corner in the first group, and so on.  An edge
    travels three times per group, not once per neighbour of its ends, and the
    number of groups grows with the root of the number of edges only.
    """
    names, links = numbered(vertices, edges)
    # merged edges come in both directions, so each end finds all its neighbours
    degree = materialize(links.where("src <> dst").groupBy("src").agg(F.count(F.lit(1)).alias("degree")))
    total = degree.agg(F.sum("degree")).first()[0] or 0
    groups = max(1, math.ceil(math.sqrt(total / 2 / LINKS_IN_BLOCK)))
    oriented = (
        links.where("src < dst")
        .join(degree.select(F.col("src"), F.struct("degree", "src").alias("a")), "src")
        .join(degree.select(F.col("src").alias("dst"), F.struct("degree", F.col("src").alias("src")).alias("b")), "dst")
        .select(F.least("a", "b")["src"].alias("low"), F.greatest("a", "b")["src"].alias("high"))
    )

    def group(vertex: str) -> Column:
        return F.pmod(F.xxhash64(vertex), F.lit(groups)).cast("int")

    lists = oriented.groupBy("low", group("low").alias("g"), group("high").alias("h")).agg(F.collect_list("high").alias("high"))
    # an edge joins the first corner to the second or third, or the second to the third
    sides = ((FIRST_SECOND, "g", "h", "other"), (FIRST_THIRD, "g", "other", "h"), (SECOND_THIRD, "other", "g", "h"))
    places = F.array(*(F.struct(F.lit(side).alias("side"), *(F.col(c).alias(n) for c, n in zip(at, "ijk"))) for side, *at in sides))
    found = (
        lists.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
        .select("low", "high", F.inline(places))
        .groupBy("i", "j", "k")
        .applyInArrow(triangles_between, "id long, n long")
    )
    per_vertex = found.groupBy("id").agg(F.sum("n").alias("statistic"))
    return names.join(per_vertex, "id", "left").select(
        "tag", F.coalesce("statistic", F.lit(0)).cast("bigint").alias("statistic")
    )


# --- PageRank ------------------------------------------------------------------


# Rounds computed by one Spark job.  Once a round sends nothing, a further
# round changes no rank, so running some rounds at once and testing for
# convergence after them gives the same result with fewer jobs.
ROUNDS_PER_JOB = 4

# Links of a vertex that are kept in one place.
LINKS_TOGETHER = 10_000

# Links that one task follows in a round, about.  A task adds up what it sends to
# a vertex, so few large buckets send far less than many small ones.
LINKS_IN_BUCKET = 2_000_000


@contextmanager
def stored_in_buckets(links: DataFrame, *keys: str, buckets: int | None = None) -> Iterator[DataFrame]:
    """``links`` as a table in the shared work folder that is bucketed by
    ``keys``, with one row per key and its other columns as lists.  Joins on
    these keys read it where it lies, round after round.

    The table leaves the catalog at the end; its files stay in the work folder.
    """
    spark = links.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = work_folder(spark, "buckets")
    name = f"links_{path.rsplit('-', 1)[1]}"
    lists = [F.collect_list(c).alias(c) for c in links.columns if c not in keys]
    dealt = links.repartition(n, *keys).groupBy(*keys).agg(*lists).write.bucketBy(n, *keys).option("path", path)
    dealt.format("parquet").saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def _page_rank_round(state: DataFrame, links: DataFrame, tol: float, damping: float, buckets: int | None = None) -> DataFrame:
    """The ranks after every vertex with ``delta > tol`` has sent its share
    along its links, which lie in so many ``buckets``.

    A vertex joins its links once for each of their parts, and once more, as
    part -1 without links, to carry its own row.  So the state is read once.
    """
    last = F.when(F.col("delta") > tol, F.col("parts")).otherwise(F.lit(0).cast("bigint")) - 1
    asking = state.withColumn("part", F.explode(F.sequence(F.lit(-1).cast("bigint"), last)))
    if buckets:
        # dealt like the links, or Spark would deal both anew when buckets are few
        asking = asking.repartition(buckets, "id", "part")
    # the hint makes the vertices the side that is looked up, and streams the links
    rows = asking.hint("shuffle_hash").join(
        links, (F.col("id") == F.col("src")) & (F.col("part") == F.col("link_part")), "left"
    )
    own = F.col("part") == -1
    sent = rows.select(
        F.when(~own, F.col("delta") / F.col("out_degree")).alias("share"),
        *(F.when(own, F.col(c)).alias(c) for c in ("rank", "out_degree", "parts")),
        F.explode(F.when(own, F.array("id")).otherwise(F.col("dst"))).alias("id"),
    )
    merged = sent.groupBy("id").agg(
        F.coalesce(F.lit(damping) * F.sum("share"), F.lit(0.0)).alias("delta"),
        *(F.max(c).alias(c) for c in ("rank", "out_degree", "parts")),
    )
    return merged.select("id", (F.col("rank") + F.col("delta")).alias("rank"), "delta", "out_degree", "parts")


def page_rank(
    vertices: DataFrame,
    edges: DataFrame,
    tol: float = PAGE_RANK_TOL,
    reset: float = PAGE_RANK_RESET,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """``(tag, statistic)``: unweighted PageRank run to a tolerance.

    Every vertex starts at ``rank = delta = reset``.  Each round, a vertex
    with ``delta > tol`` sends ``delta / out_degree`` along each outgoing
    edge (a loop sends to itself); then every vertex sets ``delta`` to
    ``(1 - reset)`` times what it received and adds it to ``rank``.  The loop
    stops when nothing is sent, and the ranks are scaled to sum to the
    vertex count.  Raises :class:`NotConverged` at ``max_rounds``.

    The links are stored in buckets once and stay there.  Only vertices and
    what they send are shuffled.  The links of a vertex with very many are
    spread over parts, so no bucket has to hold them all.
    """
    names, plain = numbered(vertices, edges)
    degree = plain.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree")).withColumn(
        "parts", F.ceil(F.col("out_degree") / LINKS_TOGETHER)
    )
    parted = plain.join(degree, "src").select(
        "src", F.pmod(F.xxhash64("dst"), F.col("parts")).alias("link_part"), "dst"
    )
    start = names.join(degree, F.col("id") == F.col("src"), "left").select(
        "id",
        F.lit(reset).alias("rank"),
        F.lit(reset).alias("delta"),
        F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
        F.coalesce("parts", F.lit(0)).cast("bigint").alias("parts"),
    )

    def senders(df: DataFrame) -> int:
        return df.where((F.col("parts") > 0) & (F.col("delta") > tol)).count()

    cores = vertices.sparkSession.sparkContext.defaultParallelism
    buckets = max(cores, math.ceil(plain.count() / LINKS_IN_BUCKET))
    keeper, rounds = RoundKeeper(), 0
    with stored_in_buckets(parted, "src", "link_part", buckets=buckets) as links:
        state, sending = keeper.keep(start, senders)
        while sending:
            if rounds >= max_rounds:
                keeper.release()
                raise NotConverged(f"PageRank did not converge in {max_rounds} rounds")
            for _ in range(ROUNDS_PER_JOB):
                state = _page_rank_round(state, links, tol, 1.0 - reset, buckets)
            state, sending = keeper.keep(state, senders)
            rounds += ROUNDS_PER_JOB
        state = materialize(state)
        keeper.release()
    totals = state.agg(F.count(F.lit(1)).alias("n"), F.sum("rank").alias("s")).first()
    factor = totals["n"] / totals["s"] if totals["n"] else 1.0
    return names.join(state, "id").select("tag", (F.col("rank") * F.lit(factor)).alias("statistic"))


# --- connected components ----------------------------------------------------------


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(tag, component)``: the smallest tag of each tag's component.

    Tags are numbered in their own order, so the smallest number that a
    vertex reaches belongs to the smallest tag.  Loops never connect anything.
    """
    names, links = numbered(vertices, edges)
    found = components.connected_components(links)
    roots = names.select(F.col("id").alias("root"), F.col("tag").alias("component"))
    return (
        names.join(found.withColumnRenamed("component", "root"), F.col("id") == F.col("node"), "left")
        .select("tag", F.coalesce("root", "id").alias("root"))
        .join(roots, "root")
        .select("tag", "component")
    )


def component_sizes(labels: DataFrame) -> DataFrame:
    """``(component, size, members)`` with members sorted ascending."""
    return labels.groupBy("component").agg(
        F.count(F.lit(1)).alias("size"), F.sort_array(F.collect_list("tag")).alias("members")
    )


def isolated_tags(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(tag)``: tags with no edge to or from a different tag."""
    linked = both_directions(edges).select(F.col("src").alias("tag"))
    return vertices.select("tag").join(linked, "tag", "left_anti")


# --- top tags and the core subgraph --------------------------------------------------


def top_vertices(metric: DataFrame, k: int = 20) -> DataFrame:
    """``(rank, tag, statistic)``: the ``k`` tags with the highest statistic."""
    best = top_k(metric.select("tag", "statistic"), [F.desc("statistic"), F.asc("tag")], k)
    return best.select("rank", "tag", "statistic")


def core_subgraph(triangles: DataFrame, edges: DataFrame, k: int = 200) -> DataFrame:
    """``(kind, src, dst, view)``: the subgraph induced by the ``k`` tags in
    the most triangles.  ``node`` rows carry the tag in ``src``; ``edge`` rows
    carry both ends and the edge's summed views.

    The kept set has at most ``k`` rows, so it is broadcast to both
    semi-joins.
    """
    kept = F.broadcast(top_vertices(triangles, k).select("tag"))
    nodes = kept.select(
        F.lit("node").alias("kind"), F.col("tag").alias("src"), F.lit(None).cast("string").alias("dst"),
        F.lit(None).cast("bigint").alias("view"),
    )
    inner = (
        edges.join(kept.select(F.col("tag").alias("src")), "src", "left_semi")
        .join(kept.select(F.col("tag").alias("dst")), "dst", "left_semi")
        .select(F.lit("edge").alias("kind"), "src", "dst", F.col("view").cast("bigint").alias("view"))
    )
    return nodes.unionByName(inner)


def graph_profile(
    vertices: DataFrame,
    neighbours: DataFrame,
    triangles: DataFrame,
    ranks: DataFrame,
    components: DataFrame,
    isolated: DataFrame,
) -> DataFrame:
    """One row per tag with every graph measure."""
    return (
        vertices.select("tag")
        .join(neighbours.select("tag", F.col("statistic").alias("in_degree")), "tag", "left")
        .join(triangles.select("tag", F.col("statistic").alias("triangles")), "tag", "left")
        .join(ranks.select("tag", F.col("statistic").alias("rank")), "tag", "left")
        .join(components, "tag", "left")
        .join(isolated.select("tag", F.lit(True).alias("isolated")), "tag", "left")
        .select(
            "tag",
            F.coalesce("in_degree", F.lit(0).cast("bigint")).alias("in_degree"),
            F.coalesce("triangles", F.lit(0).cast("bigint")).alias("triangles"),
            "rank",
            "component",
            F.coalesce("isolated", F.lit(False)).alias("isolated"),
        )
    )
