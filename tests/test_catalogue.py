"""Catalogue reports against their DuckDB statements."""

from __future__ import annotations

import os

import pytest
from oracle import assert_same_rows, duckdb_connection

from tagpulse.operators import rollups
from tagpulse.plans import catalogue, lines
from tagpulse.plans.jobs import run_batch_rollups
from tagpulse.sources.crawl_lines import parse_videos, read_lines
from tagpulse.sources.video_docs import conform_video_docs, read_collection

CASES = [
    (catalogue.latest_video_records, catalogue.LATEST_VIDEO_RECORDS_SQL),
    (catalogue.tag_daily_views, catalogue.TAG_DAILY_VIEWS_SQL),
    (catalogue.counter_growth, catalogue.COUNTER_GROWTH_SQL),
    (catalogue.source_mix, catalogue.SOURCE_MIX_SQL),
    (catalogue.publish_time_profile, catalogue.PUBLISH_TIME_PROFILE_SQL),
    (catalogue.related_tags, catalogue.RELATED_TAGS_SQL),
    (catalogue.rising_tags_job, catalogue.RISING_TAGS_SQL),
    (catalogue.store_reconciliation_job, catalogue.STORE_RECONCILIATION_SQL),
    (catalogue.crawl_repair_job, catalogue.CRAWL_REPAIR_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, small_root, query, sql, folder):
    root = os.path.join(os.path.dirname(small_root), folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} dataset")
    assert_same_rows(query(spark, root), duckdb_connection(root), sql)


def test_tag_benchmarks_stay_within_their_error(spark, small_root):
    views: dict[str, list[int]] = {}
    for row in catalogue.latest_video_records(spark, small_root).select("tag", "view").collect():
        for tag in set(row["tag"]):
            views.setdefault(tag, []).append(row["view"])
    found = catalogue.tag_benchmarks(spark, small_root).collect()
    assert {r["tag"]: r["videos"] for r in found} == {t: len(v) for t, v in views.items()}
    for r in found:
        own = views[r["tag"]]
        for value, below, above in ((r["median_view"], 0.51, 0.51), (r["p90_view"], 0.91, 0.11)):
            assert value in own
            assert sum(v < value for v in own) <= below * len(own)
            assert sum(v > value for v in own) <= above * len(own)


def test_text_files_equal_the_line_table(spark, small_root, scratch_dir):
    table = read_lines(spark, f"{small_root}/crawl_lines.parquet")
    table.select("value").write.text(f"{scratch_dir}/raw")
    found = parse_videos(read_lines(spark, f"{scratch_dir}/raw", "text"))
    assert_same_rows(found, duckdb_connection(small_root), lines.PARSE_CRAWL_LINES_SQL)
    stored = run_batch_rollups(spark, f"{scratch_dir}/raw", f"{scratch_dir}/out", format="text")
    views = {r["key"]: r["value"] for r in stored.where("result = 'tag_view'").collect()}
    assert views == {r["tag"]: r["view"] for r in rollups.tag_views(parse_videos(table)).collect()}


def test_collection_in_another_format_gives_the_same_records(spark, small_root, scratch_dir):
    docs = spark.read.parquet(f"{small_root}/video_docs.parquet")
    docs.drop("coin").write.json(f"{scratch_dir}/docs")
    found = conform_video_docs(read_collection(spark, f"{scratch_dir}/docs", "json"))
    expected = conform_video_docs(docs).drop("coin")
    assert found.where("coin <> 0").count() == 0
    assert found.drop("coin").exceptAll(expected).count() == expected.exceptAll(found.drop("coin")).count() == 0
