"""Row filters over video records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.records import counter_sum


def existing_videos(videos: DataFrame) -> DataFrame:
    """Videos that exist: the title is not null (an empty title stays)."""
    return videos.where(F.col("title").isNotNull())


def engaged_videos(videos: DataFrame) -> DataFrame:
    """Videos whose seven counters sum to a non-zero value (exact integers)."""
    return videos.where(counter_sum() != 0)


def tagged_videos(videos: DataFrame) -> DataFrame:
    """Videos with at least one tag (an empty string counts as a tag)."""
    return videos.where(F.size("tag") > 0)


def scan_id_range(videos: DataFrame, start: int = 60000001, step: int = 10) -> DataFrame:
    """Videos with ``start <= av_num < start + step``.

    Over a Parquet scan of typed records this predicate reaches the reader as
    a pushed filter, so row groups outside the range are skipped.
    """
    return videos.where((F.col("av_num") >= F.lit(start)) & (F.col("av_num") < F.lit(start + step)))
