"""Ingest and export queries: crawler items, JSON Lines round trips, id-range
export for stream replay and stored result tables.

Queries that write take a fresh folder under the shared checkpoint folder
and return what they wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.lineage import work_folder
from tagpulse.functions.records import COUNTERS
from tagpulse.operators import filters, leaderboards, rollups
from tagpulse.plans.tables import read_table, videos
from tagpulse.sources import crawler_items, json_lines, results

_Q = ", ".join(f'"{c}"' for c in COUNTERS)

# --- reference SQL -----------------------------------------------------------

ASSEMBLE_VIDEOS_SQL = (
    "SELECT m.av_num, m.title, "
    + ", ".join(f'coalesce(s."{c}", 0) AS "{c}"' for c in COUNTERS)
    + ', m."time", m.tag FROM video_meta m JOIN video_stats s USING (av_num)'
)
NEXT_ID_SQL = "SELECT CAST(max(av_num) + 1 AS BIGINT) AS next_av_num FROM video_meta"

# --- queries ---------------------------------------------------------------------


def assemble_videos(spark: SparkSession, root: str) -> DataFrame:
    """Crawler metadata items joined with counter items on the id."""
    return crawler_items.assemble_videos(read_table(spark, root, "video_meta"), read_table(spark, root, "video_stats"))


def next_id(spark: SparkSession, root: str) -> DataFrame:
    """The crawler's resume point: highest id seen plus one."""
    return crawler_items.next_id(read_table(spark, root, "video_meta"))


def to_json_lines(spark: SparkSession, root: str) -> DataFrame:
    """Parsed records serialised back to JSON Lines with the eleven fields."""
    return json_lines.to_json_lines(videos(spark, root))


def export_id_buckets(
    spark: SparkSession, root: str, start: int = 60000001, step: int = 10, buckets: int = 2
) -> DataFrame:
    """Parsed records written as JSON Lines, one folder per id bucket; the
    written lines read back."""
    out = work_folder(spark, "id-buckets")
    json_lines.export_id_buckets(videos(spark, root), out, start, step, buckets)
    return json_lines.read_id_buckets(spark, out)


def _appended(spark: SparkSession, store: str) -> DataFrame:
    stored = json_lines.read_line_store(spark, store)
    return stored.select(F.get_json_object("value", "$.av_num").cast("bigint").alias("av_num"), F.col("value").alias("line"))


def append_videos(spark: SparkSession, root: str) -> DataFrame:
    """Records of existing videos appended to a raw line store, read back."""
    records = filters.existing_videos(assemble_videos(spark, root))
    store = work_folder(spark, "raw-store")
    json_lines.append_lines(json_lines.to_json_lines(records), store)
    return _appended(spark, store)


def result_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the batch result tables, read them back and serve the hot board
    from the stored table."""
    v = videos(spark, root)
    out = work_folder(spark, "results")
    results.write_results(
        {
            "tag_view": rollups.tag_views(v),
            "tag_hot": rollups.tag_hotness(v),
            "time_view": rollups.daily_summary(v),
        },
        out,
    )
    return leaderboards.top_hot_tags(results.read_result(spark, out, "tag_hot"))
