"""Jobs that keep the history of videos and boards, and one that merges the
spellings of tags.  Each stores its tables under names of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.lineage import materialize, work_folder
from tagpulse.functions.records import utc_day
from tagpulse.operators import history, spellings
from tagpulse.plans.catalogue import latest_video_records
from tagpulse.plans.tables import read_table, video_docs
from tagpulse.sources import results, snapshots

VIDEO_HISTORY_SQL = """
WITH crawls AS (
  SELECT av_num, crawled_at, title, "time", tag FROM video_docs
  QUALIFY row_number() OVER (PARTITION BY av_num, crawled_at ORDER BY doc_id DESC) = 1),
marked AS (
  SELECT *, CASE WHEN lag(av_num) OVER w IS NULL OR title IS DISTINCT FROM lag(title) OVER w
    OR "time" IS DISTINCT FROM lag("time") OVER w OR tag IS DISTINCT FROM lag(tag) OVER w THEN 1 ELSE 0 END AS begins
  FROM crawls WINDOW w AS (PARTITION BY av_num ORDER BY crawled_at)),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY av_num ORDER BY crawled_at) AS period FROM marked),
periods AS (
  SELECT av_num, period, min(crawled_at) AS valid_from, title, "time", tag, count(*) AS crawls
  FROM numbered GROUP BY av_num, period, title, "time", tag)
SELECT av_num, valid_from, lead(valid_from) OVER (PARTITION BY av_num ORDER BY period) AS valid_to, title, "time", tag, crawls
FROM periods
"""

BOARD_HISTORY_SQL = """
WITH accepted AS (
  SELECT *, CAST(crawled_at AS DATE) AS crawl_day FROM video_docs
  WHERE tag IS NOT NULL AND len(list_filter(tag, lambda x: x IS NULL)) = 0 AND "time" IS NOT NULL),
latest AS (
  SELECT d.day, a.* FROM (SELECT DISTINCT crawl_day AS day FROM accepted) d JOIN accepted a ON a.crawl_day <= d.day
  QUALIFY row_number() OVER (PARTITION BY d.day, av_num ORDER BY crawled_at DESC, doc_id DESC) = 1),
tags AS (
  SELECT day, unnest(list_distinct(tag)) AS tag, coalesce("view", 0) AS "view",
    8 * coalesce(barrage, 0) + coalesce("like", 0) + 2 * coalesce(coin, 0) + 2 * coalesce("collect", 0)
    + 10 * coalesce(share, 0) + 20 * coalesce("comment", 0) AS tenths FROM latest),
boards AS (
  SELECT day, 'view' AS board, tag, CAST(sum("view") AS DECIMAL(38,1)) AS value FROM tags GROUP BY day, tag
  UNION ALL
  SELECT day, 'hot', tag, CAST(CAST(sum(tenths) AS DECIMAL(36,0)) * 0.1 AS DECIMAL(38,1)) FROM tags GROUP BY day, tag)
SELECT day, board, CAST(row_number() OVER w AS INTEGER) AS rank, tag, value FROM boards
WINDOW w AS (PARTITION BY day, board ORDER BY value DESC, tag) QUALIFY row_number() OVER w <= 30
"""


def update_video_history(spark: SparkSession, docs: DataFrame, out: str) -> DataFrame:
    """Add newly crawled documents to the history under ``out`` and return it.

    Crawls are appended to ``video_crawls``; passing the same documents again
    changes nothing, so a failed update is simply repeated.  Periods are found
    anew only for videos that ``docs`` mentions, in whatever order they come.
    """
    log = results.table_path(out, "video_crawls")
    history.video_crawls(docs).write.mode("append").parquet(log)
    seen = docs.select("av_num").distinct()
    periods = history.video_periods(history.video_crawls(spark.read.parquet(log).join(seen, "av_num", "left_semi")))
    if snapshots.exists(spark, results.table_path(out, "video_history")):
        others = results.read_result(spark, out, "video_history").join(seen, "av_num", "left_anti")
        periods = others.unionByName(periods)
    results.write_results({"video_history": periods}, out)
    return results.read_result(spark, out, "video_history")


def video_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the history of all videos up to the newest crawl day, then update
    it with that day's documents."""
    docs, out = read_table(spark, root, "video_docs"), work_folder(spark, "video-history")
    day = utc_day("crawled_at")
    newest = F.lit(docs.agg(F.max(day)).first()[0]).cast("date")
    update_video_history(spark, docs.where(day < newest), out)
    return update_video_history(spark, docs.where(day >= newest), out)


def board_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the view and hot boards of every crawl day."""
    out = work_folder(spark, "board-history")
    results.write_results({"board_history": history.board_history(video_docs(spark, root))}, out)
    return results.read_result(spark, out, "board_history")


def tag_spelling_job(spark: SparkSession, root: str) -> DataFrame:
    """Store which spellings of a tag belong together, and their joint standing."""
    out = work_folder(spark, "tag-spellings")
    latest = materialize(latest_video_records(spark, root).select("tag", "view"))
    results.write_results({"tag_spellings": spellings.tag_spellings(latest)}, out)
    return results.read_result(spark, out, "tag_spellings")
