"""Ingest, export and job tests: round trips through storage and SQL checks."""

from __future__ import annotations

import os

import pytest
from oracle import assert_same_rows, duckdb_connection
from pyspark.sql import functions as F

from tagpulse.functions.records import RECORD_FIELDS, fold_tags
from tagpulse.operators import graph
from tagpulse.plans import graph as graph_plans
from tagpulse.plans import ingest, jobs, lines, rollups
from tagpulse.sources import json_lines, results, snapshots
from tagpulse.sources.crawl_lines import parse_lines, parse_videos, split_parsed


def _bag(df):
    return sorted((tuple(r) for r in df.select(*RECORD_FIELDS).collect()), key=repr)


def _as_lines(spark, df, col="line"):
    return df.select(
        F.lit("f").alias("file_name"), F.monotonically_increasing_id().alias("line_no"), F.col(col).alias("value")
    )


def test_assemble_and_next_id_match_sql(spark, small_root):
    con = duckdb_connection(small_root)
    assert_same_rows(ingest.assemble_videos(spark, small_root), con, ingest.ASSEMBLE_VIDEOS_SQL)
    assert_same_rows(ingest.next_id(spark, small_root), con, ingest.NEXT_ID_SQL)


def test_to_json_lines_round_trip(spark, odd_root):
    original = rollups.videos(spark, odd_root)
    back = parse_videos(_as_lines(spark, ingest.to_json_lines(spark, odd_root)))
    assert _bag(back) == _bag(original)


def test_append_videos_round_trip_and_appends(spark, small_root, scratch_dir):
    records = ingest.assemble_videos(spark, small_root).where(F.col("title").isNotNull())
    store = os.path.join(scratch_dir, "store")
    json_lines.append_lines(json_lines.to_json_lines(records), store)
    json_lines.append_lines(json_lines.to_json_lines(records), store)
    stored = json_lines.read_line_store(spark, store)
    assert stored.count() == 2 * records.count()
    back = parse_videos(stored)
    assert _bag(back) == sorted(_bag(records) * 2)


def test_export_id_buckets_layout_and_rerun(spark, small_root, scratch_dir):
    out = os.path.join(scratch_dir, "buckets")
    v = rollups.videos(spark, small_root)
    json_lines.export_id_buckets(v, out, 60000001, 10, 2)
    json_lines.export_id_buckets(v, out, 60000001, 10, 2)
    got = json_lines.read_id_buckets(spark, out)
    expected = v.where((F.col("av_num") >= 60000001) & (F.col("av_num") < 60000021))
    assert got.count() == expected.count()
    for name in snapshots.list_dirs(spark, out):
        assert name in ("bucket=60000001", "bucket=60000011")
    back = parse_videos(_as_lines(spark, got))
    assert _bag(back) == _bag(expected)
    buckets = {r["bucket"] for r in got.select("bucket").distinct().collect()}
    for r in parse_videos(_as_lines(spark, got.where("bucket = 60000001"))).collect():
        assert 60000001 <= r["av_num"] < 60000011
    assert buckets <= {60000001, 60000011}


def test_results_versions_replace_only_their_tables(spark, scratch_dir):
    out = os.path.join(scratch_dir, "results")
    a1 = spark.createDataFrame([(1,)], "x int")
    b1 = spark.createDataFrame([(10,)], "x int")
    results.write_results({"a": a1, "b": b1}, out)
    results.write_results({"a": spark.createDataFrame([(2,)], "x int")}, out)
    assert results.read_result(spark, out, "a").collect()[0]["x"] == 2
    assert results.read_result(spark, out, "b").collect()[0]["x"] == 10


def test_result_round_trip_matches_sql(spark, small_root):
    con = duckdb_connection(small_root)
    assert_same_rows(ingest.result_round_trip(spark, small_root), con, rollups.TOP_HOT_TAGS_SQL)


def test_batch_job_and_dashboard(spark, small_root, scratch_dir):
    con = duckdb_connection(small_root)
    out = os.path.join(scratch_dir, "batch")
    rows = jobs.run_batch_rollups(spark, os.path.join(small_root, "crawl_lines.parquet"), out)
    assert_same_rows(rows, con, jobs.BATCH_ROLLUP_JOB_SQL)
    assert_same_rows(jobs.run_dashboard(spark, out), con, rollups.LEADERBOARD_SERIES_SQL)
    rejects = results.read_result(spark, out, "rejects")
    assert_same_rows(rejects.select("file_name", "line_no", "value"), con, lines.REJECTED_CRAWL_LINES_SQL)


def test_strict_mode_fails_on_first_reject(spark):
    # Made-up raw lines: one good record and one with a non-numeric counter.
    good = '{"av_num": 1, "title": "t", "tag": ["a"], "time": "2020-01-01 00:00:00", "view": 3}'
    bad = '{"av_num": 2, "title": "t", "tag": ["a"], "time": "2020-01-01 00:00:00", "view": "n/a"}'
    df = spark.createDataFrame([("f", 1, good), ("f", 2, bad)], "file_name string, line_no bigint, value string")
    assert split_parsed(parse_lines(df)).videos.count() == 1
    with pytest.raises(Exception, match="rejected crawl line"):
        split_parsed(parse_lines(df, strict=True)).videos.collect()


def test_bulk_normalize_matches_parse(spark, small_root, scratch_dir):
    con = duckdb_connection(small_root)
    out = os.path.join(scratch_dir, "normalized")
    stored = jobs.run_bulk_normalize(spark, os.path.join(small_root, "crawl_lines.parquet"), out)
    assert_same_rows(stored, con, lines.PARSE_CRAWL_LINES_SQL)
    folder = snapshots.latest_version(spark, out)
    rejected = spark.read.parquet(f"{folder}/status=rejected").select("file_name", "line_no", "value")
    assert_same_rows(rejected, con, lines.REJECTED_CRAWL_LINES_SQL)


def test_crawl_ingest_job(spark, small_root, scratch_dir):
    rows = jobs.run_crawl_ingest(
        spark,
        os.path.join(small_root, "video_meta.parquet"),
        os.path.join(small_root, "video_stats.parquet"),
        os.path.join(scratch_dir, "store"),
        os.path.join(scratch_dir, "out"),
    )
    expected = ingest.assemble_videos(spark, small_root).where(F.col("title").isNotNull())
    assert rows.count() == expected.count()
    assert _bag(parse_videos(_as_lines(spark, rows))) == _bag(expected)
    cursor = results.read_result(spark, os.path.join(scratch_dir, "out"), "cursor").collect()[0][0]
    assert cursor == ingest.next_id(spark, small_root).collect()[0][0]


def test_replay_export_job(spark, small_root, scratch_dir):
    rows = jobs.run_replay_export(spark, os.path.join(small_root, "video_docs.parquet"), os.path.join(scratch_dir, "replay"))
    from tagpulse.plans.graph import documents

    docs = documents(spark, small_root)
    expected = docs.where((F.col("av_num") >= 60000001) & (F.col("av_num") < 60000021))
    assert _bag(parse_videos(_as_lines(spark, rows))) == _bag(expected)


def test_graph_job_writes_tables_and_gexf(spark, small_root, scratch_dir):
    out = os.path.join(scratch_dir, "graph")
    gexf_dir = os.path.join(scratch_dir, "gexf")
    rows = jobs.run_tag_graph(spark, os.path.join(small_root, "video_docs.parquet"), out, gexf_dir)
    kinds = {r["result"] for r in rows.select("result").distinct().collect()}
    assert kinds == {"vertex", "edge", "neighbour_count", "triangle_count", "page_rank", "single_vertex"}
    import xml.etree.ElementTree as ET

    version = snapshots.list_dirs(spark, gexf_dir)[0]
    text_dir = os.path.join(gexf_dir, version)
    parts = [f for f in os.listdir(text_dir) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(text_dir, parts[0]), encoding="utf-8") as fh:
        root = ET.fromstring(fh.read())
    assert root.tag.endswith("gexf")


def test_graph_job_takes_tags_and_edges_from_one_pass(spark, small_root, scratch_dir, monkeypatch):
    passes = []
    monkeypatch.setattr(graph, "fold_tags", lambda name: passes.append(name) or fold_tags(name))
    docs = os.path.join(small_root, "video_docs.parquet")
    rows = jobs.run_tag_graph(spark, docs, os.path.join(scratch_dir, "graph")).collect()
    assert len(passes) == 1
    size = graph_plans.graph_size(spark, small_root).first()
    assert {r["result"]: r["value"] for r in rows if r["result"] in ("vertex", "edge")} == size.asDict()
    top = [(r["rank"], r["tag"], r["value"]) for r in rows if r["result"] == "triangle_count"]
    assert sorted(top) == sorted(tuple(r) for r in graph_plans.top_triangle_tags(spark, small_root).collect())


def test_clustering_job(spark, small_root, scratch_dir):
    out = os.path.join(scratch_dir, "clusters")
    rows = jobs.run_clustering(
        spark,
        os.path.join(small_root, "crawl_lines.parquet"),
        os.path.join(small_root, "share_bands.parquet"),
        out,
        os.path.join(scratch_dir, "model"),
    )
    got = rows.collect()
    assert got
    for r in got:
        coords = [r[f + "_c"] for f in ("view", "like_coin", "collect", "share", "comment_barrage")]
        assert sum(coords) == pytest.approx(1.0, abs=1e-6)
    assert results.read_result(spark, out, "cluster_cost").count() == 1
    assert results.read_result(spark, out, "cluster_statistic").count() == len(got)
