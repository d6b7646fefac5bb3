"""Reports over the document collection in which each video counts once.

The collection keeps every crawl of a video.  :func:`latest_video_records`
picks the newest one, and the other reports build on it.  A video that is
crawled all the time may hold a large share of all documents, so nothing here
gathers a video's crawls, or a tag's videos, in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.ordering import global_rank, top_k_per_group
from tagpulse.functions.records import COUNTERS, RECORD_FIELDS, day_of, fold_tags, utc_day
from tagpulse.sources.video_docs import conform

# Accuracy of approximate percentiles: ranks are off by at most 1 in this many.
PERCENTILE_ACCURACY = 1000


def latest_video_records(docs: DataFrame) -> DataFrame:
    """The newest accepted document of each video: the record fields,
    ``doc_id`` and ``crawled_at``; ties go to the greatest ``doc_id``."""
    fields = (*RECORD_FIELDS, "doc_id", "crawled_at")
    accepted = conform(docs, keep=("doc_id", "crawled_at")).videos
    newest = F.max_by(F.struct(*fields), F.struct("crawled_at", "doc_id"))
    return accepted.groupBy(F.col("av_num").alias("_video")).agg(newest.alias("_newest")).select("_newest.*")


def counter_growth(docs: DataFrame) -> DataFrame:
    """The change of each counter from one crawl of a video to the next.

    Documents of a video with the same ``crawled_at`` are one crawl, for which
    the greatest ``doc_id`` speaks.  Crawls are numbered by a distributed sort
    and each one is joined with the number before it, so a video's crawls are
    never gathered.
    """
    counters = F.struct(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTERS])
    crawls = docs.groupBy("av_num", "crawled_at").agg(F.max_by(counters, "doc_id").alias("now"))
    numbered = global_rank(crawls, [F.asc("av_num"), F.asc("crawled_at")], "_n", "bigint")
    earlier = numbered.select(
        (F.col("_n") + 1).alias("_n"),
        F.col("av_num").alias("_video"),
        F.col("crawled_at").alias("previous_crawled_at"),
        F.col("now").alias("before"),
    )
    return (
        numbered.join(earlier, "_n")
        .where("av_num = _video")
        .select(
            "av_num",
            "crawled_at",
            "previous_crawled_at",
            *[(F.col(f"now.{c}") - F.col(f"before.{c}")).alias(c) for c in COUNTERS],
        )
    )


def source_mix(docs: DataFrame) -> DataFrame:
    """``(day, source, documents)``: documents per writer and UTC crawl day."""
    return docs.groupBy(utc_day("crawled_at").alias("day"), "source").agg(F.count(F.lit(1)).alias("documents"))


def tag_benchmarks(latest: DataFrame) -> DataFrame:
    """``(tag, videos, median_view, p90_view)`` over the latest records; a tag
    counts once per video.  Both percentiles are views of one of the videos."""
    view = F.percentile_approx("view", [0.5, 0.9], PERCENTILE_ACCURACY)
    return (
        latest.select(F.explode(F.array_distinct("tag")).alias("tag"), "view")
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("videos"), view.alias("_views"))
        .select("tag", "videos", F.col("_views")[0].alias("median_view"), F.col("_views")[1].alias("p90_view"))
    )


def real_date(text: Column) -> Column:
    """The date that ``text`` names as ``yyyy-MM-dd``, or null."""
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))


def publish_time_profile(latest: DataFrame) -> DataFrame:
    """``(weekday, hour, videos, median_view)`` of the latest records, Monday
    being 1; a record whose time isn't a full, real one is left out.

    The exact medians are read off a distributed sort at each slot's middle.
    """
    clock = r"\A.{10}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
    dated = latest.select(real_date(day_of("time")).alias("_date"), "time", "view").where(
        F.col("_date").isNotNull() & F.col("time").rlike(clock)
    )
    slots = dated.select(
        (F.weekday("_date") + 1).alias("weekday"), F.substring("time", 12, 2).cast("int").alias("hour"), "view"
    )
    ranked = global_rank(slots, [F.asc("weekday"), F.asc("hour"), F.asc("view")], "_n", "bigint")
    # at most 7 * 24 rows
    sizes = ranked.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("videos"), F.min("_n").alias("_first"))
    middle = (F.col("_n") - F.col("_first")) * 2 - F.col("videos") + 1
    return (
        ranked.join(F.broadcast(sizes), ["weekday", "hour"])
        .where(middle.between(-1, 1))
        .groupBy("weekday", "hour", "videos")
        .agg(F.avg("view").alias("median_view"))
    )


def related_tags(latest: DataFrame, k: int = 10) -> DataFrame:
    """``(tag, rank, related, shared, similarity)``: the ``k`` tags that share
    the largest part of their videos with each tag; tags are case-folded."""
    videos = latest.select(F.array_distinct(fold_tags("tag")).alias("tags"))
    sizes = videos.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        videos.select("tags", F.explode("tags").alias("tag"))
        .select("tag", F.explode("tags").alias("related"))
        .where("tag <> related")
        .groupBy("tag", "related")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    other = sizes.select(F.col("tag").alias("related"), F.col("n").alias("m"))
    scored = pairs.join(sizes, "tag").join(other, "related").select(
        "tag", "related", "shared", (F.col("shared") / (F.col("n") + F.col("m") - F.col("shared"))).alias("similarity")
    )
    best = top_k_per_group(scored, ["tag"], [F.desc("similarity"), F.desc("shared"), F.asc("related")], k)
    return best.select("tag", "rank", "related", "shared", "similarity")


def rising_tags(latest: DataFrame, k: int = 30) -> DataFrame:
    """``(week, rank, tag, videos, change)``: the tags whose number of newly
    published videos grew most against the week before; weeks start on Monday.

    The first week with a dated video has nothing to compare with.
    """
    dated = latest.select(real_date(day_of("time")).alias("_date"), "tag").where("_date is not null")
    weekly = dated.select(F.date_sub("_date", F.weekday("_date")).alias("week"), "tag")
    first = weekly.agg(F.min("week").alias("_first"))
    counts = (
        weekly.select("week", F.explode(F.array_distinct("tag")).alias("tag"))
        .groupBy("week", "tag")
        .agg(F.count(F.lit(1)).alias("videos"))
    )
    # each count also stands against the week after it
    both = counts.select(
        F.explode(
            F.array(
                F.struct("week", F.col("videos").alias("now"), F.lit(0).cast("bigint").alias("before")),
                F.struct(F.date_add("week", 7).alias("week"), F.lit(0).cast("bigint").alias("now"), F.col("videos").alias("before")),
            )
        ).alias("w"),
        "tag",
    )
    grown = (
        both.groupBy(F.col("w.week").alias("week"), "tag")
        .agg(F.sum("w.now").alias("videos"), F.sum(F.col("w.now") - F.col("w.before")).alias("change"))
        .where("change > 0")
        .join(F.broadcast(first), F.col("week") > F.col("_first"))
    )
    return top_k_per_group(grown, ["week"], [F.desc("change"), F.asc("tag")], k).select(
        "week", "rank", "tag", "videos", "change"
    )


def unpaired_records(lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Records that one of two stores has more often than the other: the record
    fields and ``surplus``, above 0 if ``lines`` has more copies."""
    sided = lines.withColumn("_side", F.lit(1)).unionByName(docs.withColumn("_side", F.lit(-1)))
    return sided.groupBy(*RECORD_FIELDS).agg(F.sum("_side").alias("surplus")).where("surplus <> 0")


def store_differences(unpaired: DataFrame) -> DataFrame:
    """``(av_num, only_lines, only_docs)``: unpaired records of each video."""
    return unpaired.groupBy("av_num").agg(
        F.sum(F.greatest("surplus", F.lit(0))).cast("bigint").alias("only_lines"),
        F.sum(F.greatest(-F.col("surplus"), F.lit(0))).cast("bigint").alias("only_docs"),
    )


def crawl_gaps(meta: DataFrame, stats: DataFrame) -> DataFrame:
    """``(first_id, last_id, reason)``: runs of ids to crawl again.

    ``absent`` ids are in neither table, ``no_meta`` ids only in ``stats``, and
    ``no_stats`` ids only in ``meta`` although their video exists.
    """
    halves = meta.select("av_num", F.lit(1).alias("m"), F.lit(0).alias("s"), F.col("title").isNotNull().cast("int").alias("t"))
    halves = halves.unionByName(stats.select("av_num", F.lit(0).alias("m"), F.lit(1).alias("s"), F.lit(0).alias("t")))
    ids = halves.groupBy("av_num").agg(F.max("m").alias("m"), F.max("s").alias("s"), F.max("t").alias("t"))
    reason = F.when(F.col("m") == 0, "no_meta").when((F.col("s") == 0) & (F.col("t") == 1), "no_stats")
    numbered = global_rank(ids.select("av_num", reason.alias("reason")), [F.asc("av_num")], "_n", "bigint")
    following = numbered.select((F.col("_n") - 1).alias("_n"), F.col("av_num").alias("_next"))
    absent = numbered.join(following, "_n").where("_next > av_num + 1").select(
        (F.col("av_num") + 1).alias("first_id"), (F.col("_next") - 1).alias("last_id"), F.lit("absent").alias("reason")
    )
    # ids of a run rise in step with their numbers among the ids of one reason
    halved = global_rank(
        numbered.where("reason is not null").select("reason", "av_num"), [F.asc("reason"), F.asc("av_num")], "_n", "bigint"
    )
    runs = halved.groupBy("reason", (F.col("av_num") - F.col("_n")).alias("_run")).agg(
        F.min("av_num").alias("first_id"), F.max("av_num").alias("last_id")
    )
    return absent.unionByName(runs.select("first_id", "last_id", "reason"))
