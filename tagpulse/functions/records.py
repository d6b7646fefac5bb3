"""The video record: field names, types and small column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The seven engagement counters, always in this order.
COUNTERS = ("view", "barrage", "like", "coin", "collect", "share", "comment")

# The eleven fields of a video record, in their canonical order.
RECORD_FIELDS = ("av_num", "title", *COUNTERS, "time", "tag")

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("av_num", T.LongType()),
        T.StructField("title", T.StringType()),
        *[T.StructField(c, T.LongType()) for c in COUNTERS],
        T.StructField("time", T.StringType()),
        T.StructField("tag", T.ArrayType(T.StringType())),
    ]
)

# Raw line table: one row per line of a JSON Lines file.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)
LINE_FIELDS = ("file_name", "line_no", "value")


def day_of(time: str | Column = "time") -> Column:
    """Publish day: the first ten characters of the time text, unparsed."""
    return F.substring(F.col(time) if isinstance(time, str) else time, 1, 10)


def fold_tag(tag: Column) -> Column:
    """Locale-independent lower-casing of one tag; no trimming or normalisation."""
    return F.collate(F.lower(F.collate(tag, "UNICODE")), "UTF8_BINARY")


def fold_tags(tags: str | Column = "tag") -> Column:
    """Lower-case every tag of a tag list (used by the tag graph only)."""
    col = F.col(tags) if isinstance(tags, str) else tags
    return F.transform(col, fold_tag)


def counter_sum() -> Column:
    """Exact sum of the seven counters of a row, which may exceed a bigint."""
    total = F.col(COUNTERS[0]).cast("decimal(20,0)")
    for c in COUNTERS[1:]:
        total = total + F.col(c)
    return total


def utc_day(time: str) -> Column:
    """The date of timestamp column ``time`` in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))
