"""Catalogue queries: reports in which each video counts once, and checks of
the stores against each other.

The jobs store their report as a new version of its own table and return it as
stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.lineage import materialize, work_folder
from tagpulse.functions.records import COUNTERS, RECORD_FIELDS, day_of
from tagpulse.operators import catalogue, communities, rollups
from tagpulse.plans.graph import DOCS_CTE_SQL
from tagpulse.plans.lines import PARSE_CRAWL_LINES_SQL
from tagpulse.plans.tables import read_table, video_docs, videos
from tagpulse.sources import json_lines, results
from tagpulse.sources.video_docs import conform

# --- reference SQL -----------------------------------------------------------

_COUNTS = ", ".join(f'coalesce("{c}", 0) AS "{c}"' for c in COUNTERS)
_FIELDS = ", ".join(f'"{c}"' for c in RECORD_FIELDS)

LATEST_VIDEO_RECORDS_SQL = f"""
SELECT av_num, title, {_COUNTS}, "time", tag, doc_id, crawled_at FROM video_docs
WHERE tag IS NOT NULL AND len(list_filter(tag, lambda x: x IS NULL)) = 0 AND "time" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY av_num ORDER BY crawled_at DESC, doc_id DESC) = 1
"""
_LATEST = f"WITH latest AS ({LATEST_VIDEO_RECORDS_SQL})"

TAG_DAILY_VIEWS_SQL = f"""
SELECT tag, day, CAST(sum("view") AS BIGINT) AS "view"
FROM (SELECT unnest(tag) AS tag, "time"[1:10] AS day, "view" FROM ({PARSE_CRAWL_LINES_SQL})) GROUP BY tag, day
"""

COUNTER_GROWTH_SQL = f"""
WITH crawls AS (
  SELECT av_num, crawled_at, {_COUNTS} FROM video_docs
  QUALIFY row_number() OVER (PARTITION BY av_num, crawled_at ORDER BY doc_id DESC) = 1)
SELECT av_num, crawled_at, lag(crawled_at) OVER w AS previous_crawled_at,
  {", ".join(f'"{c}" - lag("{c}") OVER w AS "{c}"' for c in COUNTERS)}
FROM crawls WINDOW w AS (PARTITION BY av_num ORDER BY crawled_at) QUALIFY lag(crawled_at) OVER w IS NOT NULL
"""

SOURCE_MIX_SQL = "SELECT CAST(crawled_at AS DATE) AS day, source, count(*) AS documents FROM video_docs GROUP BY ALL"

PUBLISH_TIME_PROFILE_SQL = f"""
{_LATEST}, dated AS (
  SELECT try_strptime(replace("time", 'T', ' '), '%Y-%m-%d %H:%M:%S') AS t, "view" FROM latest
  WHERE regexp_full_match("time", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}'))
SELECT CAST(isodow(t) AS INTEGER) AS weekday, CAST(hour(t) AS INTEGER) AS hour, count(*) AS videos,
  CAST(median("view") AS DOUBLE) AS median_view
FROM dated WHERE t IS NOT NULL GROUP BY ALL
"""

RELATED_TAGS_SQL = f"""
{_LATEST}, tags AS (SELECT DISTINCT av_num, lower(unnest(tag)) AS tag FROM latest),
sizes AS (SELECT tag, count(*) AS n FROM tags GROUP BY tag),
pairs AS (
  SELECT a.tag, b.tag AS related, count(*) AS shared
  FROM tags a JOIN tags b ON a.av_num = b.av_num AND a.tag <> b.tag GROUP BY ALL),
scored AS (
  SELECT p.*, shared / (s.n + r.n - shared) AS similarity
  FROM pairs p JOIN sizes s ON s.tag = p.tag JOIN sizes r ON r.tag = p.related)
SELECT tag, CAST(row_number() OVER (PARTITION BY tag ORDER BY similarity DESC, shared DESC, related) AS INTEGER) AS rank,
  related, shared, similarity FROM scored QUALIFY rank <= 10
"""

RISING_TAGS_SQL = f"""
{_LATEST}, dated AS (
  SELECT av_num, CAST(date_trunc('week', try_strptime("time"[1:10], '%Y-%m-%d')) AS DATE) AS week, tag FROM latest
  WHERE regexp_full_match("time"[1:10], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')),
tags AS (SELECT DISTINCT av_num, week, unnest(tag) AS tag FROM dated WHERE week IS NOT NULL),
counts AS (SELECT week, tag, count(*) AS videos FROM tags GROUP BY ALL),
grown AS (
  SELECT a.week, a.tag, a.videos, a.videos - coalesce(b.videos, 0) AS change
  FROM counts a LEFT JOIN counts b ON b.tag = a.tag AND b.week = a.week - 7
  WHERE a.week > (SELECT min(week) FROM dated))
SELECT week, CAST(row_number() OVER (PARTITION BY week ORDER BY change DESC, tag) AS INTEGER) AS rank, tag, videos, change
FROM grown WHERE change > 0 QUALIFY rank <= 30
"""

STORE_RECONCILIATION_SQL = f"""
WITH sided AS (
  SELECT {_FIELDS}, 1 AS side FROM ({PARSE_CRAWL_LINES_SQL})
  UNION ALL SELECT {_FIELDS}, -1 FROM ({DOCS_CTE_SQL} SELECT * FROM docs)),
unpaired AS (SELECT av_num, sum(side) AS surplus FROM sided GROUP BY {_FIELDS} HAVING sum(side) <> 0)
SELECT av_num, CAST(sum(greatest(surplus, 0)) AS BIGINT) AS only_lines,
  CAST(sum(greatest(-surplus, 0)) AS BIGINT) AS only_docs
FROM unpaired GROUP BY av_num
"""

CRAWL_REPAIR_SQL = """
WITH halves AS (
  SELECT av_num, 1 AS m, 0 AS s, title IS NOT NULL AS t FROM video_meta
  UNION ALL SELECT av_num, 0, 1, false FROM video_stats),
ids AS (
  SELECT av_num, CASE WHEN max(m) = 0 THEN 'no_meta' WHEN max(s) = 0 AND bool_or(t) THEN 'no_stats' END AS reason
  FROM halves GROUP BY av_num),
halved AS (
  SELECT av_num, reason, av_num - row_number() OVER (PARTITION BY reason ORDER BY av_num) AS run
  FROM ids WHERE reason IS NOT NULL)
SELECT min(av_num) AS first_id, max(av_num) AS last_id, reason FROM halved GROUP BY reason, run
UNION ALL
SELECT av_num + 1, next_id - 1, 'absent'
FROM (SELECT av_num, lead(av_num) OVER (ORDER BY av_num) AS next_id FROM ids) WHERE next_id > av_num + 1
"""

# --- queries ---------------------------------------------------------------------


def latest_video_records(spark: SparkSession, root: str) -> DataFrame:
    """The newest crawl of each video."""
    return catalogue.latest_video_records(video_docs(spark, root))


def tag_daily_views(spark: SparkSession, root: str) -> DataFrame:
    """Views per tag and publish day."""
    return rollups.tag_daily_views(videos(spark, root))


def counter_growth(spark: SparkSession, root: str) -> DataFrame:
    """The change of each counter between consecutive crawls of a video."""
    return catalogue.counter_growth(read_table(spark, root, "video_docs"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Documents per writer and crawl day."""
    return catalogue.source_mix(read_table(spark, root, "video_docs"))


def tag_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    """Typical and high views of each tag's videos."""
    return catalogue.tag_benchmarks(latest_video_records(spark, root))


def publish_time_profile(spark: SparkSession, root: str) -> DataFrame:
    """Videos and their median views by weekday and hour of publishing."""
    return catalogue.publish_time_profile(latest_video_records(spark, root))


def related_tags(spark: SparkSession, root: str) -> DataFrame:
    """The ten tags most related to each tag."""
    return catalogue.related_tags(latest_video_records(spark, root))


def tag_communities(spark: SparkSession, root: str) -> DataFrame:
    """Communities of tags that are mostly used together, each video counted once."""
    latest = catalogue.latest_video_records(video_docs(spark, root))
    return communities.tag_communities(materialize(latest.select("tag")))


def rising_tags_job(spark: SparkSession, root: str) -> DataFrame:
    """Store each week's rising tags, and the videos without a publish date."""
    out = work_folder(spark, "rising-tags")
    latest = materialize(latest_video_records(spark, root))
    undated = latest.where(catalogue.real_date(day_of("time")).isNull()).select("av_num", "doc_id", "time")
    results.write_results({"rising_tags": catalogue.rising_tags(latest), "undated_videos": undated}, out)
    return results.read_result(spark, out, "rising_tags")


def store_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Compare the raw line store with the document collection.

    Line records that the collection lacks are also stored as JSON Lines, one
    line per missing copy, ready to load.
    """
    out = work_folder(spark, "reconciliation")
    unpaired = materialize(catalogue.unpaired_records(videos(spark, root), conform(video_docs(spark, root)).videos))
    copies = unpaired.where("surplus > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("surplus"))))
    json_lines.append_lines(json_lines.to_json_lines(copies.select(*RECORD_FIELDS)), f"{out}/missing_lines")
    results.write_results({"store_differences": catalogue.store_differences(unpaired)}, out)
    return results.read_result(spark, out, "store_differences")


def crawl_repair_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the id ranges that the crawler has to visit again."""
    out = work_folder(spark, "crawl-repair")
    gaps = catalogue.crawl_gaps(read_table(spark, root, "video_meta"), read_table(spark, root, "video_stats"))
    results.write_results({"work_list": gaps}, out)
    return results.read_result(spark, out, "work_list")
