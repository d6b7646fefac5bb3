"""Crawler items: the metadata half and the counter half of a video page.

A crawl sweep emits ``(av_num, title, tag, time)`` items and
``(av_num, counters)`` items; they are joined into full video records before
they reach the raw store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.records import COUNTERS, RECORD_FIELDS


def assemble_videos(meta: DataFrame, stats: DataFrame) -> DataFrame:
    """Inner equi-join of the two halves on ``av_num``.

    Every pair of rows with equal ids gives a record (repeated ids
    multiply); ids in one half only give nothing.  Null counters read as 0;
    title, tags and time come from the metadata half unchanged.

    The join is a plain equi-join: adaptive execution picks broadcast or
    sort-merge from runtime sizes and splits skewed ids (a hot id repeated
    in both halves) across tasks.
    """
    m = meta.select("av_num", "title", "tag", "time")
    s = stats.select("av_num", *[F.coalesce(F.col(c).cast("bigint"), F.lit(0).cast("bigint")).alias(c) for c in COUNTERS])
    return m.join(s, "av_num", "inner").select(*RECORD_FIELDS)


def next_id(meta: DataFrame) -> DataFrame:
    """One row ``next_av_num``: the largest id seen plus one (null when empty).

    Ids without a video (null title) count: the crawler has visited them.
    """
    return meta.agg((F.max("av_num") + F.lit(1)).cast("bigint").alias("next_av_num"))
