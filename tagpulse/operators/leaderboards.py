"""Leaderboards served to dashboards: ranked tags, latest days and chart series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.functions.ordering import global_rank, top_k

BOARD_SIZE = 30


def rank_tags(scores: DataFrame, measure: str = "hot") -> DataFrame:
    """``(rank, tag, measure)`` for every tag, highest first, ties by tag.

    Uses a distributed sort; no single task holds all tags.
    """
    ranked = global_rank(scores.select("tag", measure), [F.desc(measure), F.asc("tag")])
    return ranked.select("rank", "tag", measure)


def top_tags(scores: DataFrame, measure: str, k: int = BOARD_SIZE) -> DataFrame:
    """``(rank, tag, measure)``: the ``k`` tags with the highest ``measure``."""
    best = top_k(scores.select("tag", measure), [F.desc(measure), F.asc("tag")], k)
    return best.select("rank", "tag", measure)


def top_viewed_tags(tag_views: DataFrame, k: int = BOARD_SIZE) -> DataFrame:
    """The ``k`` most viewed tags (``rank, tag, view``)."""
    return top_tags(tag_views, "view", k)


def top_hot_tags(tag_hotness: DataFrame, k: int = BOARD_SIZE) -> DataFrame:
    """The ``k`` hottest tags (``rank, tag, hot``)."""
    return top_tags(tag_hotness, "hot", k)


def latest_days(daily: DataFrame, k: int = BOARD_SIZE, value: str = "videos") -> DataFrame:
    """``(position, day, value)``: the ``k`` latest days that have data,
    position 1 for the oldest of them.  Missing days are not filled in."""
    newest = daily.select("day", value).orderBy(F.desc("day")).limit(k)
    pos = F.row_number().over(Window.orderBy(F.asc("day"))).cast("int")
    return newest.withColumn("position", pos).select("position", "day", value)


def latest_rows(daily: DataFrame, k: int = BOARD_SIZE) -> DataFrame:
    """All columns of the ``k`` latest days, with ``position`` 1 for the oldest."""
    newest = daily.orderBy(F.desc("day")).limit(k)
    pos = F.row_number().over(Window.orderBy(F.asc("day"))).cast("int")
    return newest.withColumn("position", pos).select("position", *daily.columns)


def series_extremes(view_board: DataFrame, hot_board: DataFrame, day_board: DataFrame) -> DataFrame:
    """Chart markers ``(kind, key, value)``.

    ``view_max`` and ``hot_max`` are the first rows of the two tag boards;
    ``days_max`` and ``days_min`` are the days of the day board with the most
    and fewest videos, ties to the earliest day.  A kind whose board is
    empty has no row.  All inputs are boards of at most a few dozen rows.
    """
    view_max = view_board.where(F.col("rank") == 1).select(
        F.lit("view_max").alias("kind"), F.col("tag").alias("key"), F.col("view").cast("double").alias("value")
    )
    hot_max = hot_board.where(F.col("rank") == 1).select(
        F.lit("hot_max").alias("kind"), F.col("tag").alias("key"), F.col("hot").cast("double").alias("value")
    )
    # min over struct(-videos, day) picks the most videos, then the earliest day.
    days = day_board.agg(
        F.min(F.struct((-F.col("videos")).alias("neg"), F.col("day"))).alias("mx"),
        F.min(F.struct(F.col("videos").alias("v"), F.col("day"))).alias("mn"),
    )
    days_max = days.where(F.col("mx").isNotNull()).select(
        F.lit("days_max").alias("kind"), F.col("mx.day").alias("key"), (-F.col("mx.neg")).cast("double").alias("value")
    )
    days_min = days.where(F.col("mn").isNotNull()).select(
        F.lit("days_min").alias("kind"), F.col("mn.day").alias("key"), F.col("mn.v").cast("double").alias("value")
    )
    return view_max.unionByName(hot_max).unionByName(days_max).unionByName(days_min)


def to_series(board: DataFrame, name: str, order: str, label: str, value: str) -> DataFrame:
    """Pack a ranked board into one row ``(board, labels, values)`` of two
    parallel arrays in rank order; values as double."""
    packed = F.sort_array(
        F.collect_list(F.struct(F.col(order), F.col(label).cast("string").alias("l"), F.col(value).cast("double").alias("v")))
    )
    return board.agg(
        F.transform(packed, lambda s: s["l"]).alias("labels"),
        F.transform(packed, lambda s: s["v"]).alias("values"),
    ).select(F.lit(name).alias("board"), "labels", "values")


def leaderboard_series(view_board: DataFrame, hot_board: DataFrame, day_board: DataFrame) -> DataFrame:
    """The three dashboard boards as parallel label and value arrays."""
    return (
        to_series(view_board, "view", "rank", "tag", "view")
        .unionByName(to_series(hot_board, "hot", "rank", "tag", "hot"))
        .unionByName(to_series(day_board, "time", "position", "day", "videos"))
    )
