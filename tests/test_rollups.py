"""Rollup, leaderboard and parsing queries against their DuckDB statements."""

from __future__ import annotations

import pytest
from oracle import assert_same_rows, duckdb_connection

from tagpulse.plans import lines, rollups

CASES = [
    (lines.parse_crawl_lines, lines.PARSE_CRAWL_LINES_SQL),
    (lines.rejected_crawl_lines, lines.REJECTED_CRAWL_LINES_SQL),
    (lines.drop_short_lines, lines.DROP_SHORT_LINES_SQL),
    (rollups.explode_tags, rollups.EXPLODE_TAGS_SQL),
    (rollups.tag_views, rollups.TAG_VIEWS_SQL),
    (rollups.tag_hotness, rollups.TAG_HOTNESS_SQL),
    (rollups.tag_scores, rollups.TAG_SCORES_SQL),
    (rollups.video_engagement_scores, rollups.VIDEO_ENGAGEMENT_SCORES_SQL),
    (rollups.daily_counts, rollups.DAILY_COUNTS_SQL),
    (rollups.daily_tag_frequencies, rollups.DAILY_TAG_FREQUENCIES_SQL),
    (rollups.daily_top_tags, rollups.DAILY_TOP_TAGS_SQL),
    (rollups.daily_summary, rollups.DAILY_SUMMARY_SQL),
    (rollups.latest_daily_summary, rollups.LATEST_DAILY_SUMMARY_SQL),
    (rollups.top_viewed_tags, rollups.TOP_VIEWED_TAGS_SQL),
    (rollups.top_hot_tags, rollups.TOP_HOT_TAGS_SQL),
    (rollups.hot_tags_from_raw_lines, rollups.TOP_HOT_TAGS_SQL),
    (rollups.rank_tags, rollups.RANK_TAGS_SQL),
    (rollups.latest_days, rollups.LATEST_DAYS_SQL),
    (rollups.series_extremes, rollups.SERIES_EXTREMES_SQL),
    (rollups.leaderboard_series, rollups.LEADERBOARD_SERIES_SQL),
    (rollups.existing_videos, rollups.EXISTING_VIDEOS_SQL),
    (rollups.engaged_videos, rollups.ENGAGED_VIDEOS_SQL),
    (rollups.tagged_videos, rollups.TAGGED_VIDEOS_SQL),
    (rollups.scan_id_range, rollups.SCAN_ID_RANGE_SQL),
    (rollups.counter_vector, rollups.COUNTER_VECTOR_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, small_root, query, sql):
    con = duckdb_connection(small_root)
    assert_same_rows(query(spark, small_root), con, sql)


@pytest.mark.parametrize(
    "query,sql",
    [CASES[0], CASES[1], CASES[4], CASES[5], CASES[11], CASES[16]],
    ids=["parse", "rejects", "views", "hotness", "daily_summary", "rank"],
)
def test_odd_rows_match_sql(spark, odd_root, query, sql):
    con = duckdb_connection(odd_root)
    assert_same_rows(query(spark, odd_root), con, sql)
