"""The end-to-end jobs: each reads its inputs, writes its own result tables and
returns the rows it stored.

Run one from the command line::

    python -m tagpulse.plans.jobs batch-rollups --lines <crawl_lines> --out <results>
    python -m tagpulse.plans.jobs tag-graph --docs <video_docs> --out <results> --gexf <file folder>
    python -m tagpulse.plans.jobs clustering --lines <crawl_lines> --bands <share_bands> --out <results>
    python -m tagpulse.plans.jobs crawl-ingest --meta <video_meta> --stats <video_stats> --store <raw store> --out <results>
    python -m tagpulse.plans.jobs bulk-normalize --lines <crawl_lines> --out <normalized store>
    python -m tagpulse.plans.jobs replay-export --docs <video_docs> --out <replay folder>
    python -m tagpulse.plans.jobs dashboard --results <results> [--streaming]
    python -m tagpulse.plans.jobs streaming-rollups --source <landing folder> --store <store> --checkpoint <folder>

Result tables are versioned (see :mod:`tagpulse.sources.snapshots`): a run
adds a new version of the tables it owns and never touches other tables.
"""

from __future__ import annotations

import argparse
import sys

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagpulse.functions.lineage import materialize, work_folder
from tagpulse.functions.records import COUNTERS, RECORD_FIELDS, RECORD_SCHEMA
from tagpulse.operators import clustering as C
from tagpulse.operators import features as FT
from tagpulse.operators import filters, graph, leaderboards, rollups
from tagpulse.operators.engagement_model import clustering_model, save_model
from tagpulse.plans.clustering import with_features
from tagpulse.plans.rollups import DAILY_TOP_CTE_SQL, HOT_TENTHS_SQL
from tagpulse.sources import crawler_items, gexf, json_lines, results, snapshots
from tagpulse.sources.crawl_lines import parse_lines, read_lines, split_parsed
from tagpulse.sources.video_docs import conform, read_collection
from tagpulse.streaming import rollups as stream

# --- reference SQL -----------------------------------------------------------------

BATCH_ROLLUP_JOB_SQL = (
    DAILY_TOP_CTE_SQL.rstrip("\n")
    + ",\nviews AS (SELECT tag, CAST(sum(\"view\") AS DOUBLE) AS v FROM (SELECT unnest(tag) AS tag, \"view\" FROM videos) GROUP BY tag),\n"
    f"hots AS (SELECT tag, CAST(sum(t) AS DOUBLE) / 10.0 AS v FROM (SELECT unnest(tag) AS tag, {HOT_TENTHS_SQL} AS t FROM videos) GROUP BY tag)\n"
    "SELECT 'tag_view' AS result, tag AS key, v AS value, CAST(NULL AS VARCHAR[]) AS tags FROM views\n"
    "UNION ALL SELECT 'tag_hot', tag, v, CAST(NULL AS VARCHAR[]) FROM hots\n"
    "UNION ALL SELECT 'time_view', day, CAST(videos AS DOUBLE), tags FROM summary"
)

# --- batch rollups -----------------------------------------------------------------


def run_batch_rollups(
    spark: SparkSession, lines_path: str, out: str, strict: bool = False, format: str = "lines"
) -> DataFrame:
    """Raw lines to the ``tag_view``, ``tag_hot`` and ``time_view`` tables and
    a ``rejects`` table.  Returns the three tables as ``(result, key, value, tags)``.

    The lines are parsed once (the parsed table is persisted for the four
    outputs); tag views and hotness share one aggregation.
    """
    parsed = parse_lines(read_lines(spark, lines_path, format), strict).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        split = split_parsed(parsed)
        both = rollups.tag_view_and_hotness(split.videos)
        tables = {
            "tag_view": both.select("tag", "view"),
            "tag_hot": both.select("tag", "hot"),
            "time_view": rollups.daily_summary(split.videos),
            "rejects": split.rejects,
        }
        results.write_results(tables, out)
    finally:
        parsed.unpersist()
    return batch_rollup_rows(spark, out)


def batch_rollup_rows(spark: SparkSession, out: str) -> DataFrame:
    """The stored batch rollup tables as one ``(result, key, value, tags)`` table."""
    no_tags = F.lit(None).cast("array<string>")
    views = results.read_result(spark, out, "tag_view").select(
        F.lit("tag_view").alias("result"), F.col("tag").alias("key"), F.col("view").cast("double").alias("value"), no_tags.alias("tags")
    )
    hots = results.read_result(spark, out, "tag_hot").select(
        F.lit("tag_hot").alias("result"), F.col("tag").alias("key"), F.col("hot").alias("value"), no_tags.alias("tags")
    )
    days = results.read_result(spark, out, "time_view").select(
        F.lit("time_view").alias("result"), F.col("day").alias("key"), F.col("videos").cast("double").alias("value"), "tags"
    )
    return views.unionByName(hots).unionByName(days)


# --- dashboard -------------------------------------------------------------------


def stored_boards(spark: SparkSession, out: str, streaming: bool = False):
    """The view, hot and day boards served from stored result tables."""
    if streaming:
        views = stream.stream_tag_views(spark, out)
        hots = stream.stream_tag_hotness(spark, out)
        days = stream.stream_daily_counts(spark, out)
    else:
        views = results.read_result(spark, out, "tag_view")
        hots = results.read_result(spark, out, "tag_hot")
        days = results.read_result(spark, out, "time_view").select("day", "videos")
    return leaderboards.top_viewed_tags(views), leaderboards.top_hot_tags(hots), leaderboards.latest_days(days)


def run_dashboard(spark: SparkSession, out: str, streaming: bool = False) -> DataFrame:
    """The three dashboard boards as parallel arrays, from stored tables only."""
    return leaderboards.leaderboard_series(*stored_boards(spark, out, streaming))


# --- tag graph ---------------------------------------------------------------------


def run_tag_graph(
    spark: SparkSession, docs_path: str | None, out: str, gexf_path: str | None = None, format: str = "parquet", **options
) -> DataFrame:
    """Documents to the graph tables ``statistic``, ``neighbour_count``,
    ``triangle_count``, ``page_rank``, ``single_vertex`` and ``doc_rejects``,
    plus the GEXF file of the 200-tag core subgraph.  Returns the stored rows
    as ``(result, rank, tag, value)``.

    The documents may be in any Spark data source, named by ``format`` and its
    ``options``."""
    split = conform(read_collection(spark, docs_path, format, **options))
    docs = split.videos
    vertices, edges = graph.vertices_and_edges(docs)
    triangles = materialize(graph.triangle_counts(vertices, edges))
    ranks = graph.page_rank(vertices, edges)
    size = graph.graph_size(vertices, edges)
    tables = {
        "statistic": size,
        "neighbour_count": graph.top_vertices(graph.neighbour_counts(edges)),
        "triangle_count": graph.top_vertices(triangles),
        "page_rank": graph.top_vertices(ranks),
        "single_vertex": graph.isolated_tags(vertices, edges),
        "doc_rejects": split.rejects,
    }
    results.write_results(tables, out)
    if gexf_path:
        core = graph.core_subgraph(triangles, edges)
        nodes = core.where(F.col("kind") == "node").select(F.col("src").alias("tag")).join(vertices, "tag")
        ids = nodes.select("tag", "id")
        core_edges = (
            core.where(F.col("kind") == "edge")
            .join(ids.select(F.col("tag").alias("src"), F.col("id").alias("source")), "src")
            .join(ids.select(F.col("tag").alias("dst"), F.col("id").alias("target")), "dst")
            .select("source", "target", "view")
        )
        gexf.write_gexf(gexf.gexf_lines(nodes, core_edges), f"{gexf_path.rstrip('/')}/v={snapshots.new_version()}")
    return tag_graph_rows(spark, out)


def tag_graph_rows(spark: SparkSession, out: str) -> DataFrame:
    no_rank = F.lit(None).cast("int")
    size = results.read_result(spark, out, "statistic")
    vertex = size.select(F.lit("vertex").alias("result"), no_rank.alias("rank"), F.lit(None).cast("string").alias("tag"), F.col("vertex").cast("double").alias("value"))
    edge = size.select(F.lit("edge").alias("result"), no_rank.alias("rank"), F.lit(None).cast("string").alias("tag"), F.col("edge").cast("double").alias("value"))
    out_rows = vertex.unionByName(edge)
    for name in ("neighbour_count", "triangle_count", "page_rank"):
        t = results.read_result(spark, out, name)
        out_rows = out_rows.unionByName(
            t.select(F.lit(name).alias("result"), F.col("rank").cast("int"), "tag", F.col("statistic").cast("double").alias("value"))
        )
    single = results.read_result(spark, out, "single_vertex").select(
        F.lit("single_vertex").alias("result"), no_rank.alias("rank"), "tag", F.lit(None).cast("double").alias("value")
    )
    return out_rows.unionByName(single)


# --- clustering --------------------------------------------------------------------


def run_clustering(
    spark: SparkSession,
    lines_path: str,
    bands_path: str,
    out: str,
    model_path: str | None = None,
    seed: int = C.DEFAULT_SEED,
    format: str = "lines",
) -> DataFrame:
    """Engaged videos to the tables ``cluster_center``, ``cluster_cost``,
    ``tag_rate`` and ``cluster_statistic`` (profile documents), optionally
    storing the model.  Returns one row per non-empty cluster with its
    centre, raw counter sums, size and top tags."""
    videos = split_parsed(parse_lines(read_lines(spark, lines_path, format))).videos
    rows, totals = FT.store_engaged(filters.engaged_videos(videos), "tag")
    bands = FT.read_bands(spark.read.parquet(bands_path))
    parts = FT.train_test_split(rows, seed)
    table = materialize(with_features(parts, totals, bands, ("av_num", "tag", "part"), raw=True))
    fit = C.fit_clusters(table.where("part = 'train'"), seed=seed)
    if not fit.centres:
        raise ValueError("no engaged video to fit clusters on")
    assigned = materialize(C.assign_clusters(table, fit.numbered()))
    profiles = C.cluster_profiles(assigned, prefix="x_")
    centre_df = C.centres_table(spark, fit.centres)
    cost = assigned.where(F.col("part") == "test").agg(F.avg("dist").alias("cost"))
    tables = {
        "cluster_center": centre_df,
        "cluster_cost": cost,
        "tag_rate": FT.counter_rates(FT.counter_sums(rows)),
        "cluster_statistic": C.profiles_to_documents(profiles),
    }
    results.write_results(tables, out)
    if model_path:
        model = clustering_model(totals, bands, fit.numbered())
        save_model(spark, model, model_path, train_rows=fit.train_rows, train_cost=fit.train_cost)
    suffixed = results.read_result(spark, out, "cluster_center").select(
        "cluster", *[F.col(f).alias(f + "_c") for f in FT.FEATURES]
    )
    return suffixed.join(profiles, "cluster").select(
        "cluster", *[f + "_c" for f in FT.FEATURES], *COUNTERS, "videos", "tags"
    )


# --- ingest and export ---------------------------------------------------------------


def run_crawl_ingest(spark: SparkSession, meta_path: str, stats_path: str, store: str, out: str) -> DataFrame:
    """Join crawler item halves, append records of existing videos to the raw
    store and store the resume id (table ``cursor``).  Returns ``(av_num, line)``
    of the appended records, read back from the store."""
    meta = spark.read.parquet(meta_path)
    records = filters.existing_videos(crawler_items.assemble_videos(meta, spark.read.parquet(stats_path)))
    folder = json_lines.append_lines(json_lines.to_json_lines(records), store)
    results.write_results({"cursor": crawler_items.next_id(meta)}, out)
    stored = spark.read.parquet(folder)
    return stored.select(F.get_json_object("value", "$.av_num").cast("bigint").alias("av_num"), F.col("value").alias("line"))


def run_bulk_normalize(spark: SparkSession, lines_path: str, out: str, format: str = "lines") -> DataFrame:
    """Filter, parse and rewrite raw lines in one pass: a new version of the
    store holds ``status=accepted`` (the eleven typed fields) and
    ``status=rejected`` (the raw lines with the failed rule).  Returns the
    accepted records as stored."""
    parsed = parse_lines(read_lines(spark, lines_path, format))
    accepted = F.col("error").isNull()
    combined = parsed.select(
        F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")).alias("status"),
        *[F.when(accepted, F.col(c)).alias(c) for c in RECORD_FIELDS],
        *[F.when(~accepted, F.col(c)).alias(c) for c in ("file_name", "line_no", "value", "error")],
    )
    folder = f"{out.rstrip('/')}/v={snapshots.new_version()}"
    combined.write.mode("errorifexists").partitionBy("status").parquet(folder)
    return read_normalized(spark, out)


def read_normalized(spark: SparkSession, out: str) -> DataFrame:
    """The accepted records of the newest normalised store version."""
    folder = snapshots.latest_version(spark, out)
    if folder is None:
        raise FileNotFoundError(f"no normalised store under {out}")
    # with a schema the store can be read even if no line was accepted
    schema = T.StructType([*RECORD_SCHEMA.fields, T.StructField("status", T.StringType())])
    return spark.read.schema(schema).parquet(folder).where("status = 'accepted'").select(*RECORD_FIELDS)


def run_replay_export(
    spark: SparkSession, docs_path: str, out: str, start: int = 60000001, step: int = 10, buckets: int = 2
) -> DataFrame:
    """Export consecutive id ranges of the document collection as JSON Lines,
    one folder per bucket.  Returns ``(bucket, line)`` as written."""
    docs = conform(spark.read.parquet(docs_path)).videos
    json_lines.export_id_buckets(docs, out, start, step, buckets)
    return json_lines.read_id_buckets(spark, out)


def run_streaming_rollups(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    trigger: str | None = stream.DEFAULT_TRIGGER,
    format: str = "lines",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the rollup streams.  With a trigger interval this runs until one of
    them stops; with ``trigger=None`` it processes the files present and
    returns.  Returns the maintained ``(result, key, value)`` table."""
    started = stream.start_rollups(spark, source, store, checkpoint, trigger, format, max_files_per_trigger)
    if trigger:
        spark.streams.awaitAnyTermination()
        for query in started:
            query.stop()
    return stream.rollup_results(spark, store)


# --- queries over a dataset folder ----------------------------------------------------


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def batch_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    """The batch rollup job run over a dataset folder."""
    return run_batch_rollups(spark, _path(root, "crawl_lines"), work_folder(spark, "batch-results"))


def dashboard_leaderboard_job(spark: SparkSession, root: str) -> DataFrame:
    """The batch job's stored tables served as the three dashboard boards."""
    out = work_folder(spark, "batch-results")
    run_batch_rollups(spark, _path(root, "crawl_lines"), out)
    return run_dashboard(spark, out)


def tag_graph_job(spark: SparkSession, root: str) -> DataFrame:
    """The graph job run over a dataset folder."""
    return run_tag_graph(spark, _path(root, "video_docs"), work_folder(spark, "graph-results"), work_folder(spark, "gexf"))


def clustering_job(spark: SparkSession, root: str) -> DataFrame:
    """The clustering job run over a dataset folder."""
    return run_clustering(
        spark, _path(root, "crawl_lines"), _path(root, "share_bands"), work_folder(spark, "cluster-results"),
        work_folder(spark, "cluster-model"),
    )


def crawl_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """The crawler ingest job run over a dataset folder."""
    return run_crawl_ingest(
        spark, _path(root, "video_meta"), _path(root, "video_stats"), work_folder(spark, "raw-store"),
        work_folder(spark, "ingest-results"),
    )


def bulk_normalize_job(spark: SparkSession, root: str) -> DataFrame:
    """The bulk normalisation job run over a dataset folder."""
    return run_bulk_normalize(spark, _path(root, "crawl_lines"), work_folder(spark, "normalized"))


def replay_export_job(spark: SparkSession, root: str) -> DataFrame:
    """The replay export job run over a dataset folder."""
    return run_replay_export(spark, _path(root, "video_docs"), work_folder(spark, "replay"))


# --- command line --------------------------------------------------------------------


def _session(app: str) -> SparkSession:
    return (
        SparkSession.builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tagpulse.plans.jobs", description="Run a tagpulse job.")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("batch-rollups")
    p.add_argument("--lines", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--strict", action="store_true")
    p = sub.add_parser("tag-graph")
    p.add_argument("--docs")
    p.add_argument("--out", required=True)
    p.add_argument("--gexf")
    p = sub.add_parser("clustering")
    p.add_argument("--lines", required=True)
    p.add_argument("--bands", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--model")
    p.add_argument("--seed", type=int, default=C.DEFAULT_SEED)
    p = sub.add_parser("crawl-ingest")
    p.add_argument("--meta", required=True)
    p.add_argument("--stats", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("bulk-normalize")
    p.add_argument("--lines", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("replay-export")
    p.add_argument("--docs", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--start", type=int, default=60000001)
    p.add_argument("--step", type=int, default=10)
    p.add_argument("--buckets", type=int, default=2)
    p = sub.add_parser("dashboard")
    p.add_argument("--results", required=True)
    p.add_argument("--streaming", action="store_true")
    p = sub.add_parser("streaming-rollups")
    p.add_argument("--source", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--trigger", default=stream.DEFAULT_TRIGGER, help="interval, or 'once' to drain and stop")
    p.add_argument("--format", default="lines", choices=["lines", "text"])
    for name in ("batch-rollups", "clustering", "bulk-normalize"):
        sub.choices[name].add_argument("--format", default="lines", choices=["lines", "text"])
    sub.choices["tag-graph"].add_argument("--format", default="parquet", help="any Spark data source")
    sub.choices["tag-graph"].add_argument("--option", action="append", default=[], help="name=value, for the source")
    args = parser.parse_args(argv)

    spark = _session(f"tagpulse-{args.job}")
    if args.job == "batch-rollups":
        df = run_batch_rollups(spark, args.lines, args.out, args.strict, args.format)
    elif args.job == "tag-graph":
        df = run_tag_graph(
            spark, args.docs, args.out, args.gexf, args.format, **dict(o.split("=", 1) for o in args.option)
        )
    elif args.job == "clustering":
        df = run_clustering(spark, args.lines, args.bands, args.out, args.model, args.seed, args.format)
    elif args.job == "crawl-ingest":
        df = run_crawl_ingest(spark, args.meta, args.stats, args.store, args.out)
    elif args.job == "bulk-normalize":
        df = run_bulk_normalize(spark, args.lines, args.out, args.format)
    elif args.job == "replay-export":
        df = run_replay_export(spark, args.docs, args.out, args.start, args.step, args.buckets)
    elif args.job == "dashboard":
        df = run_dashboard(spark, args.results, args.streaming)
    else:
        trigger = None if args.trigger == "once" else args.trigger
        df = run_streaming_rollups(spark, args.source, args.store, args.checkpoint, trigger, args.format)
    df.show(30, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
