"""How the catalogue changed from crawl to crawl.

:func:`video_periods` tells when a video was renamed, retagged or removed, and
:func:`board_history` gives the tag boards as they stood on each crawl day.  A
video that is crawled all the time may hold a large share of all documents, so
its crawls are numbered by a distributed sort or first reduced to one a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.functions.lineage import materialize
from tagpulse.functions.ordering import global_rank, top_k_per_group
from tagpulse.functions.records import utc_day
from tagpulse.functions.scoring import HOT_WEIGHTS, VIEW_WEIGHTS, engagement_score
from tagpulse.sources.video_docs import conform

# What makes a new period when it changes.
STATE_FIELDS = ("title", "time", "tag")


def video_crawls(docs: DataFrame) -> DataFrame:
    """``(av_num, crawled_at, doc_id, title, time, tag)``: one row per crawl of
    a video.  Documents with equal ``crawled_at`` are one crawl, for which the
    greatest ``doc_id`` speaks.  Crawls may be passed in again with more documents."""
    said = F.max_by(F.struct("doc_id", *STATE_FIELDS), "doc_id")
    return docs.groupBy("av_num", "crawled_at").agg(said.alias("_said")).select("av_num", "crawled_at", "_said.*")


def video_periods(crawls: DataFrame) -> DataFrame:
    """``(av_num, valid_from, valid_to, title, time, tag, crawls)``: the longest
    runs of a video's crawls with the same title, time and tags.

    ``valid_to`` is when the video's next period begins, null for its last.
    Nulls equal only nulls.  ``crawls`` are those of :func:`video_crawls`.
    """
    state = F.struct(*STATE_FIELDS)
    order = [F.asc("av_num"), F.asc("crawled_at")]
    numbered = global_rank(crawls.select("av_num", "crawled_at", state.alias("state")), order, "_n", "bigint")
    earlier = numbered.select((F.col("_n") + 1).alias("_n"), F.col("av_num").alias("_video"), F.col("state").alias("_before"))
    same = F.col("av_num").eqNullSafe(F.col("_video")) & F.col("state").eqNullSafe(F.col("_before"))
    begun = numbered.join(earlier, "_n", "left").where(~same).select("_n", "av_num", "crawled_at", "state")
    periods = global_rank(begun, [F.asc("_n")], "_period", "bigint")
    following = periods.select(
        (F.col("_period") - 1).alias("_period"),
        F.col("_n").alias("_end"),
        F.col("av_num").alias("_video"),
        F.col("crawled_at").alias("_until"),
    )
    # numbers run on from video to video, so a period ends where any next one begins
    end = F.coalesce("_end", F.lit(numbered.count() + 1))
    return periods.join(following, "_period", "left").select(
        "av_num",
        F.col("crawled_at").alias("valid_from"),
        F.when(F.col("_video") == F.col("av_num"), F.col("_until")).alias("valid_to"),
        "state.*",
        (end - F.col("_n")).alias("crawls"),
    )


def board_history(docs: DataFrame, k: int = 30) -> DataFrame:
    """``(day, board, rank, tag, value)``: the ``k`` tags with the most views
    (board ``view``) and the highest hotness (``hot``) at the end of each day
    with an accepted document.

    A video counts once, by its newest record up to that day, and a tag once
    per video.  Each record adds its values on its day and takes back those of
    the video's record before it; running sums per tag have one row per day at most.
    """
    accepted = conform(docs, keep=("doc_id", "crawled_at")).videos
    record = F.struct(
        F.array_distinct("tag").alias("tags"),
        *(
            engagement_score(weights).cast("decimal(28,1)").alias(board)
            for board, weights in (("view", VIEW_WEIGHTS), ("hot", HOT_WEIGHTS))
        ),
    )
    daily = materialize(
        accepted.groupBy("av_num", utc_day("crawled_at").alias("day")).agg(
            F.max_by(record, F.struct("crawled_at", "doc_id")).alias("now")
        )
    )
    before = F.lag("now").over(Window.partitionBy("av_num").orderBy("day"))
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("r")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("r")))
    changes = (
        daily.withColumn("before", before)
        .where(~F.col("now").eqNullSafe(F.col("before")))
        .select("day", F.inline(signed))
        .select("day", "sign", "r.view", "r.hot", F.explode("r.tags").alias("tag"))
        .groupBy("tag", "day")
        .agg(F.sum("sign").alias("videos"), *(F.sum(F.col(c) * F.col("sign")).cast("decimal(38,1)").alias(c) for c in ("view", "hot")))
    )
    by_day = Window.partitionBy("tag").orderBy("day")
    running = by_day.rowsBetween(Window.unboundedPreceding, 0)
    # one row per calendar day at most
    days = daily.select("day").distinct()
    last = days.agg(F.max("day")).first()[0]
    standing = changes.select(
        "tag",
        "day",
        F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last).cast("date")).alias("until"),
        *(F.sum(c).over(running).cast("decimal(38,1)").alias(c) for c in ("videos", "view", "hot")),
    ).where("videos > 0")
    boards = F.array(*(F.struct(F.lit(b).alias("board"), F.col(b).alias("value")) for b in ("view", "hot")))
    values = (
        standing.select("tag", "view", "hot", F.explode(F.sequence("day", "until")).alias("day"))
        .join(F.broadcast(days), "day", "left_semi")
        .select("day", "tag", F.inline(boards))
    )
    best = top_k_per_group(values, ["day", "board"], [F.desc("value"), F.asc("tag")], k)
    return best.select("day", "board", "rank", "tag", "value")
