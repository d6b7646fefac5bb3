"""Rollup and leaderboard queries over the videos of the raw line store.

Videos are the accepted records of the raw lines, with bag semantics:
repeated lines and re-crawls count again.  Each query takes a Spark session
and a dataset folder; the ``*_SQL`` constants state the same result in DuckDB
SQL over the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.lineage import materialize
from tagpulse.functions.records import COUNTERS, RECORD_FIELDS
from tagpulse.operators import filters, leaderboards, rollups
from tagpulse.plans.lines import VIDEOS_CTE_SQL
from tagpulse.plans.tables import read_table, table_path, videos
from tagpulse.sources.crawl_lines import parse_videos

_Q = ", ".join(f'"{c}"' for c in COUNTERS)
_REC = ", ".join(f'"{c}"' for c in RECORD_FIELDS)
HOT_TENTHS_SQL = '8 * barrage + "like" + 2 * coin + 2 * "collect" + 10 * share + 20 * "comment"'

# --- reference SQL -----------------------------------------------------------

EXPLODE_TAGS_SQL = VIDEOS_CTE_SQL + f'SELECT unnest(tag) AS tag, av_num, "time", {_Q} FROM videos'

TAG_VIEWS_SQL = (
    VIDEOS_CTE_SQL
    + 'SELECT tag, CAST(sum("view") AS BIGINT) AS "view" '
    'FROM (SELECT unnest(tag) AS tag, "view" FROM videos) GROUP BY tag'
)

TAG_HOTNESS_SQL = (
    VIDEOS_CTE_SQL
    + "SELECT tag, CAST(sum(t) AS DOUBLE) / 10.0 AS hot "
    f"FROM (SELECT unnest(tag) AS tag, {HOT_TENTHS_SQL} AS t FROM videos) GROUP BY tag"
)

_SCORE_SQL = " + ".join(f'p.w_{c} * v."{c}"' for c in COUNTERS)

VIDEO_ENGAGEMENT_SCORES_SQL = (
    VIDEOS_CTE_SQL
    + f"SELECT p.profile, v.av_num, CAST({_SCORE_SQL} AS DOUBLE) AS score "
    "FROM videos v CROSS JOIN weight_profiles p"
)

TAG_SCORES_SQL = (
    VIDEOS_CTE_SQL
    + "SELECT p.profile, v.tag, CAST(sum("
    + _SCORE_SQL
    + ") AS DOUBLE) AS score FROM (SELECT unnest(tag) AS tag, "
    + _Q
    + " FROM videos) v CROSS JOIN weight_profiles p GROUP BY p.profile, v.tag"
)

DAILY_COUNTS_SQL = (
    VIDEOS_CTE_SQL + 'SELECT substr("time", 1, 10) AS day, count(*) AS videos FROM videos GROUP BY 1'
)

DAILY_TAG_FREQUENCIES_SQL = (
    VIDEOS_CTE_SQL
    + 'SELECT day, tag, count(*) AS "count" FROM '
    '(SELECT substr("time", 1, 10) AS day, unnest(tag) AS tag FROM videos) GROUP BY day, tag'
)

DAILY_TOP_CTE_SQL = (
    VIDEOS_CTE_SQL.rstrip("\n")
    + ",\nfreq AS (SELECT day, tag, count(*) AS c FROM "
    '(SELECT substr("time", 1, 10) AS day, unnest(tag) AS tag FROM videos) GROUP BY day, tag),\n'
    "top AS (SELECT day, tag, CAST(row_number() OVER (PARTITION BY day ORDER BY c DESC, tag) AS INTEGER) AS rank "
    "FROM freq QUALIFY rank <= 10),\n"
    'counts AS (SELECT substr("time", 1, 10) AS day, count(*) AS videos FROM videos GROUP BY 1),\n'
    "summary AS (SELECT c.day, c.videos, coalesce((SELECT list(t.tag ORDER BY t.rank) FROM top t "
    "WHERE t.day = c.day), []::VARCHAR[]) AS tags FROM counts c)\n"
)

DAILY_TOP_TAGS_SQL = DAILY_TOP_CTE_SQL + "SELECT day, rank, tag FROM top"

DAILY_SUMMARY_SQL = DAILY_TOP_CTE_SQL + "SELECT day, videos, tags FROM summary"

LATEST_DAILY_SUMMARY_SQL = (
    DAILY_TOP_CTE_SQL
    + "SELECT CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS position, day, videos, tags "
    "FROM (SELECT * FROM summary ORDER BY day DESC LIMIT 30)"
)

BOARDS_CTE_SQL = (
    VIDEOS_CTE_SQL.rstrip("\n")
    + ",\nviews AS (SELECT tag, CAST(sum(\"view\") AS BIGINT) AS \"view\" FROM "
    '(SELECT unnest(tag) AS tag, "view" FROM videos) GROUP BY tag),\n'
    "hots AS (SELECT tag, CAST(sum(t) AS DOUBLE) / 10.0 AS hot FROM "
    f"(SELECT unnest(tag) AS tag, {HOT_TENTHS_SQL} AS t FROM videos) GROUP BY tag),\n"
    'days AS (SELECT substr("time", 1, 10) AS day, count(*) AS videos FROM videos GROUP BY 1),\n'
    "view_board AS (SELECT CAST(row_number() OVER (ORDER BY \"view\" DESC, tag) AS INTEGER) AS rank, tag, \"view\" "
    'FROM views QUALIFY rank <= 30),\n'
    "hot_board AS (SELECT CAST(row_number() OVER (ORDER BY hot DESC, tag) AS INTEGER) AS rank, tag, hot "
    "FROM hots QUALIFY rank <= 30),\n"
    "day_board AS (SELECT CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS position, day, videos "
    "FROM (SELECT * FROM days ORDER BY day DESC LIMIT 30))\n"
)

TOP_VIEWED_TAGS_SQL = BOARDS_CTE_SQL + 'SELECT rank, tag, "view" FROM view_board'
TOP_HOT_TAGS_SQL = BOARDS_CTE_SQL + "SELECT rank, tag, hot FROM hot_board"
LATEST_DAYS_SQL = BOARDS_CTE_SQL + "SELECT position, day, videos FROM day_board"
RANK_TAGS_SQL = (
    BOARDS_CTE_SQL + "SELECT CAST(row_number() OVER (ORDER BY hot DESC, tag) AS INTEGER) AS rank, tag, hot FROM hots"
)
SERIES_EXTREMES_SQL = (
    BOARDS_CTE_SQL
    + "SELECT 'view_max' AS kind, tag AS key, CAST(\"view\" AS DOUBLE) AS value FROM view_board WHERE rank = 1\n"
    "UNION ALL SELECT 'hot_max', tag, hot FROM hot_board WHERE rank = 1\n"
    "UNION ALL (SELECT 'days_max', day, CAST(videos AS DOUBLE) FROM day_board ORDER BY videos DESC, day LIMIT 1)\n"
    "UNION ALL (SELECT 'days_min', day, CAST(videos AS DOUBLE) FROM day_board ORDER BY videos, day LIMIT 1)"
)
LEADERBOARD_SERIES_SQL = (
    BOARDS_CTE_SQL
    + "SELECT 'view' AS board, coalesce(list(tag ORDER BY rank), []) AS labels, "
    'coalesce(list(CAST("view" AS DOUBLE) ORDER BY rank), []) AS "values" FROM view_board\n'
    "UNION ALL SELECT 'hot', coalesce(list(tag ORDER BY rank), []), coalesce(list(hot ORDER BY rank), []) FROM hot_board\n"
    "UNION ALL SELECT 'time', coalesce(list(day ORDER BY position), []), "
    "coalesce(list(CAST(videos AS DOUBLE) ORDER BY position), []) FROM day_board"
)

EXISTING_VIDEOS_SQL = VIDEOS_CTE_SQL + "SELECT * FROM videos WHERE title IS NOT NULL"
ENGAGED_VIDEOS_SQL = (
    VIDEOS_CTE_SQL + "SELECT * FROM videos WHERE " + " + ".join(f'"{c}"' for c in COUNTERS) + " <> 0"
)
TAGGED_VIDEOS_SQL = VIDEOS_CTE_SQL + "SELECT * FROM videos WHERE len(tag) > 0"
SCAN_ID_RANGE_SQL = VIDEOS_CTE_SQL + "SELECT * FROM videos WHERE av_num >= 60000001 AND av_num < 60000011"
COUNTER_VECTOR_SQL = (
    VIDEOS_CTE_SQL + "SELECT av_num, " + ", ".join(f'CAST("{c}" AS DOUBLE) AS "{c}"' for c in COUNTERS) + " FROM videos"
)

# --- queries -------------------------------------------------------------------


def explode_tags(spark: SparkSession, root: str) -> DataFrame:
    """One row per tag occurrence with the video's id, time and counters."""
    return rollups.explode_tags(videos(spark, root))


def tag_views(spark: SparkSession, root: str) -> DataFrame:
    """Total views per case-sensitive tag."""
    return rollups.tag_views(videos(spark, root))


def tag_hotness(spark: SparkSession, root: str) -> DataFrame:
    """Weighted engagement (views excluded) per case-sensitive tag."""
    return rollups.tag_hotness(videos(spark, root))


def video_engagement_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each video's score under every named weight profile."""
    profiles = read_table(spark, root, "weight_profiles")
    return rollups.video_engagement_scores(videos(spark, root), profiles)


def tag_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each weight profile's score summed per case-sensitive tag."""
    profiles = read_table(spark, root, "weight_profiles")
    return rollups.tag_scores(videos(spark, root), profiles)


def daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Video records per publish day, untagged ones included."""
    return rollups.daily_counts(videos(spark, root))


def daily_tag_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Tag occurrences per publish day."""
    return rollups.daily_tag_frequencies(videos(spark, root))


def daily_top_tags(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent tags of each publish day."""
    return rollups.daily_top_tags(videos(spark, root))


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per publish day: record count and ranked top-ten tag list."""
    return rollups.daily_summary(videos(spark, root))


def latest_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """The daily summary of the latest 30 days that have data, oldest first."""
    return leaderboards.latest_rows(rollups.daily_summary(videos(spark, root)))


def top_viewed_tags(spark: SparkSession, root: str) -> DataFrame:
    """The 30 most viewed tags."""
    return leaderboards.top_viewed_tags(rollups.tag_views(videos(spark, root)))


def top_hot_tags(spark: SparkSession, root: str) -> DataFrame:
    """The 30 hottest tags."""
    return leaderboards.top_hot_tags(rollups.tag_hotness(videos(spark, root)))


def hot_tags_from_raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """The 30 hottest tags straight from the raw lines: scan, filter, parse,
    score, partial aggregate, shuffle, final aggregate and top-k in one plan."""
    lines = spark.read.parquet(table_path(root, "crawl_lines")).select("file_name", "line_no", "value")
    return leaderboards.top_hot_tags(rollups.tag_hotness(parse_videos(lines)))


def rank_tags(spark: SparkSession, root: str) -> DataFrame:
    """Every tag ranked by hotness, highest first, ties by tag."""
    return leaderboards.rank_tags(rollups.tag_hotness(videos(spark, root)), "hot")


def latest_days(spark: SparkSession, root: str) -> DataFrame:
    """The latest 30 days that have data, oldest first."""
    return leaderboards.latest_days(rollups.daily_counts(videos(spark, root)))


def _boards(spark: SparkSession, root: str):
    # One scan and one aggregation feed all three boards; the small totals
    # table is written once because three plans read it.
    totals = materialize(rollups.tag_and_day_totals(videos(spark, root)))
    tags = totals.where(F.col("kind") == "tag").select(F.col("key").alias("tag"), "view", "hot")
    days = totals.where(F.col("kind") == "day").select(F.col("key").alias("day"), "videos")
    view_board = leaderboards.top_viewed_tags(tags.select("tag", "view"))
    hot_board = leaderboards.top_hot_tags(tags.select("tag", "hot"))
    day_board = leaderboards.latest_days(days)
    return view_board, hot_board, day_board


def series_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Chart markers: top of the view and hot boards, max and min of the latest days."""
    return leaderboards.series_extremes(*_boards(spark, root))


def leaderboard_series(spark: SparkSession, root: str) -> DataFrame:
    """The three boards packed as parallel label and value arrays."""
    return leaderboards.leaderboard_series(*_boards(spark, root))


def existing_videos(spark: SparkSession, root: str) -> DataFrame:
    """Videos whose title is not null."""
    return filters.existing_videos(videos(spark, root))


def engaged_videos(spark: SparkSession, root: str) -> DataFrame:
    """Videos whose counters sum to a non-zero value."""
    return filters.engaged_videos(videos(spark, root))


def tagged_videos(spark: SparkSession, root: str) -> DataFrame:
    """Videos with at least one tag."""
    return filters.tagged_videos(videos(spark, root))


def scan_id_range(spark: SparkSession, root: str, start: int = 60000001, step: int = 10) -> DataFrame:
    """Videos with ``start <= av_num < start + step``."""
    return filters.scan_id_range(videos(spark, root), start, step)


def counter_vector(spark: SparkSession, root: str) -> DataFrame:
    """Each video's id and its seven counters as doubles."""
    return videos(spark, root).select("av_num", *[F.col(c).cast("double").alias(c) for c in COUNTERS])
