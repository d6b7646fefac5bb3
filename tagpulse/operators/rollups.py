"""Tag and day rollups over video records (bag semantics throughout).

Re-crawls and repeated rows count again, and a tag repeated inside one
video counts once per occurrence.  Tags are compared exactly: case, spaces
and Unicode form matter.

Every aggregate here is an ordinary ``groupBy``: Spark combines rows inside
each task before the shuffle, so a tag that appears in a third of all rows
still reaches the shuffle as one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.ordering import top_k_per_group
from tagpulse.functions.records import COUNTERS, day_of
from tagpulse.functions.scoring import (
    SCORE_SUM_TYPE,
    WEIGHT_COLUMNS,
    engagement_score,
    hot_tenths,
    tenths_to_double,
)

# Weight profiles are collected to the driver to become literal expressions;
# a profile table larger than this is refused rather than shipped.
MAX_PROFILES = 1000


def explode_tags(videos: DataFrame, columns: Sequence[str] = ("av_num", "time", *COUNTERS)) -> DataFrame:
    """One row per tag occurrence, carrying the chosen video columns.

    An empty tag list gives no rows; a repeated tag gives one row each time.
    """
    return videos.select(F.explode("tag").alias("tag"), *columns)


def tag_views(videos: DataFrame) -> DataFrame:
    """``(tag, view)``: exact sum of the video's views over every occurrence."""
    return (
        explode_tags(videos, ["view"])
        .groupBy("tag")
        .agg(F.sum("view").cast("bigint").alias("view"))
    )


def tag_daily_views(videos: DataFrame) -> DataFrame:
    """``(tag, day, view)``: tag views split by publish day."""
    occurrences = videos.select(F.explode("tag").alias("tag"), day_of("time").alias("day"), "view")
    return occurrences.groupBy("tag", "day").agg(F.sum("view").cast("bigint").alias("view"))


def tag_hotness(videos: DataFrame) -> DataFrame:
    """``(tag, hot)``: weighted engagement without views, summed exactly in
    tenths and converted to double once."""
    scored = videos.select("tag", hot_tenths().alias("_tenths"))
    return (
        explode_tags(scored, ["_tenths"])
        .groupBy("tag")
        .agg(tenths_to_double(F.sum("_tenths")).alias("hot"))
    )


def tag_view_and_hotness(videos: DataFrame) -> DataFrame:
    """``(tag, view, hot)`` in one aggregation, for jobs that need both."""
    scored = videos.select("tag", "view", hot_tenths().alias("_tenths"))
    return (
        explode_tags(scored, ["view", "_tenths"])
        .groupBy("tag")
        .agg(
            F.sum("view").cast("bigint").alias("view"),
            tenths_to_double(F.sum("_tenths")).alias("hot"),
        )
    )


def tag_and_day_totals(videos: DataFrame) -> DataFrame:
    """``(kind, key, view, hot, videos)`` from one scan and one aggregation:
    ``kind = 'tag'`` rows hold each tag's view and hotness totals, ``kind =
    'day'`` rows each publish day's record count in ``videos``.

    Every video emits one day key and one key per tag occurrence, so the
    dashboard's three boards come out of a single pass over the input.
    """
    scored = videos.select(day_of("time").alias("_day"), "tag", "view", hot_tenths().alias("_tenths"))
    keys = F.concat(
        F.array(F.struct(F.lit("day").alias("kind"), F.col("_day").alias("key"))),
        F.transform("tag", lambda t: F.struct(F.lit("tag").alias("kind"), t.alias("key"))),
    )
    occ = scored.select(F.explode(keys).alias("_k"), "view", "_tenths")
    return occ.groupBy(F.col("_k.kind").alias("kind"), F.col("_k.key").alias("key")).agg(
        F.sum("view").cast("bigint").alias("view"),
        tenths_to_double(F.sum("_tenths")).alias("hot"),
        F.count(F.lit(1)).alias("videos"),
    )


def collect_profiles(profiles: DataFrame) -> list[tuple[str, tuple[Decimal, ...]]]:
    """Weight profiles as ``(name, weights)`` pairs; the table must be small."""
    rows = profiles.select("profile", *WEIGHT_COLUMNS).limit(MAX_PROFILES + 1).collect()
    if len(rows) > MAX_PROFILES:
        raise ValueError(f"more than {MAX_PROFILES} weight profiles")
    return [(r["profile"], tuple(r[c] for c in WEIGHT_COLUMNS)) for r in rows]


def _profile_scores(profiles: list[tuple[str, tuple]]) -> F.Column:
    """One struct per profile: the profile name and the row's exact score."""
    return F.array(
        *[
            F.struct(
                F.lit(name).alias("profile"),
                engagement_score(weights).cast(SCORE_SUM_TYPE).alias("score"),
            )
            for name, weights in profiles
        ]
    )


def video_engagement_scores(videos: DataFrame, profiles: DataFrame) -> DataFrame:
    """``(profile, av_num, score)`` for every profile and video row.

    The weights become literals in the projection, so scoring is plain
    column arithmetic with no join.
    """
    plist = collect_profiles(profiles)
    if not plist:
        return videos.sparkSession.createDataFrame([], "profile string, av_num bigint, score double")
    return videos.select("av_num", F.explode(_profile_scores(plist)).alias("_s")).select(
        F.col("_s.profile").alias("profile"),
        "av_num",
        F.col("_s.score").cast("double").alias("score"),
    )


def tag_counter_sums(videos: DataFrame) -> DataFrame:
    """``(tag, view .. comment, occurrences)``: exact counter sums per tag."""
    return (
        explode_tags(videos, list(COUNTERS))
        .groupBy("tag")
        .agg(
            *[F.sum(F.col(c).cast("decimal(20,0)")).alias(c) for c in COUNTERS],
            F.count(F.lit(1)).alias("occurrences"),
        )
    )


def tag_scores(videos: DataFrame, profiles: DataFrame) -> DataFrame:
    """``(profile, tag, score)``: each profile's score summed per tag.

    A score is linear in the counters, so the counters are summed per tag
    first (one aggregation, exact decimals) and each profile's weights are
    applied to the sums: the per-occurrence work does not grow with the
    number of profiles.
    """
    plist = collect_profiles(profiles)
    if not plist:
        return videos.sparkSession.createDataFrame([], "profile string, tag string, score double")
    sums = tag_counter_sums(videos)
    return sums.select("tag", F.explode(_profile_scores(plist)).alias("_s")).select(
        F.col("_s.profile").alias("profile"),
        "tag",
        F.col("_s.score").cast("double").alias("score"),
    )


def daily_counts(videos: DataFrame) -> DataFrame:
    """``(day, videos)``: record count per publish day, untagged ones included."""
    return videos.groupBy(day_of("time").alias("day")).agg(F.count(F.lit(1)).alias("videos"))


def tag_frequencies(occurrences: DataFrame, by: Sequence[str]) -> DataFrame:
    """``(*by, tag, count)``: tag occurrences per group (day, cluster, ...)."""
    return occurrences.groupBy(*by, "tag").agg(F.count(F.lit(1)).alias("count"))


def daily_tag_frequencies(videos: DataFrame) -> DataFrame:
    """``(day, tag, count)``: tag occurrences per publish day."""
    occ = videos.select(day_of("time").alias("day"), F.explode("tag").alias("tag"))
    return tag_frequencies(occ, ["day"])


def daily_top_tags(videos: DataFrame, k: int = 10) -> DataFrame:
    """``(day, rank, tag)``: the ``k`` most frequent tags of each day, ties by tag."""
    freq = daily_tag_frequencies(videos)
    top = top_k_per_group(freq, ["day"], [F.desc("count"), F.asc("tag")], k)
    return top.select("day", "rank", "tag")


def ranked_list(df: DataFrame, group: Sequence[str], fields: Sequence[str], name: str) -> DataFrame:
    """Collapse ranked rows (at most k per group) into one ordered list per group."""
    packed = F.sort_array(F.collect_list(F.struct("rank", *fields)))
    if len(fields) == 1:
        out = F.transform(packed, lambda s: s[fields[0]])
    else:
        out = F.transform(packed, lambda s: F.struct(*[s[f].alias(f) for f in fields]))
    return df.groupBy(*group).agg(out.alias(name))


def day_and_tag_counts(videos: DataFrame) -> DataFrame:
    """``(day, tag, count)`` with one extra row per day whose ``tag`` is null
    and whose ``count`` is the day's record count.

    Parsed tag lists never hold null, so null is free to mark the per-day
    row.  Daily counts and tag frequencies then come out of a single scan
    and a single aggregation.
    """
    marker = F.array(F.lit(None).cast("string"))
    occ = videos.select(
        day_of("time").alias("day"), F.explode(F.concat(marker, F.col("tag"))).alias("tag")
    )
    return tag_frequencies(occ, ["day"])


def daily_summary(videos: DataFrame, k: int = 10) -> DataFrame:
    """``(day, videos, tags)``: daily record count and the day's top-``k`` tags
    in rank order; a day without tags gets an empty list.

    Counts and tag frequencies share one aggregation (see
    :func:`day_and_tag_counts`), and one ranking window serves both: the
    day's marker row sorts first, so positions ``2 .. k + 1`` are the top
    tags.  Keeping both in one branch matters: filtering the shared
    aggregation into two branches would push each filter below it and scan
    and parse the input twice.  The final grouping reuses the window's
    partitioning by day.
    """
    both = day_and_tag_counts(videos)
    order = [F.col("tag").isNull().desc(), F.desc("count"), F.asc("tag")]
    kept = top_k_per_group(both, ["day"], order, k + 1, "_pos")
    packed = kept.groupBy("day").agg(
        F.max(F.when(F.col("tag").isNull(), F.col("count"))).alias("videos"),
        F.sort_array(F.collect_list(F.when(F.col("tag").isNotNull(), F.struct("_pos", "tag")))).alias("_tags"),
    )
    return packed.select("day", "videos", F.transform("_tags", lambda x: x["tag"]).alias("tags"))
