"""Raw crawl lines: reading, the length filter and parsing into video records.

The raw store is a set of JSON Lines files.  It can be read either from the
text files themselves (:func:`read_text_lines`) or from a line table with
columns ``file_name``, ``line_no`` and ``value`` (:func:`read_line_table`).
Both give the same three columns, so everything downstream is shared.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.json_records import with_parsed_fields
from tagpulse.functions.partitioning import spread
from tagpulse.functions.records import LINE_FIELDS, RECORD_FIELDS

# Lines of this many characters or fewer are dropped before parsing.
SHORT_LINE_LIMIT = 10


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a line table (Parquet with file_name, line_no, value), spread
    over the cluster when it is stored in fewer splits than there are cores
    (parsing is the costly step and runs where the lines land)."""
    return spread(spark.read.parquet(path).select(*LINE_FIELDS))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of JSON Lines text files; ``line_no`` is not known for
    plain text.  A line ends at a line feed, a carriage return or both."""
    return spread(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"), "value"
        )
    )


def read_lines(spark: SparkSession, path: str, format: str = "lines") -> DataFrame:
    """Raw lines from a line table (``lines``) or from text files (``text``)."""
    readers = {"lines": read_line_table, "text": read_text_lines}
    if format not in readers:
        raise ValueError("format must be 'lines' or 'text'")
    return readers[format](spark, path)


def drop_short_lines(lines: DataFrame, max_len: int = SHORT_LINE_LIMIT) -> DataFrame:
    """Keep lines longer than ``max_len`` characters (Unicode characters of
    the raw value, trailing white space included); the only check before
    parsing."""
    return lines.where(F.char_length("value") > max_len)


@dataclass(frozen=True)
class ParsedLines:
    """Result of parsing: accepted records and the rejected raw lines."""

    videos: DataFrame
    rejects: DataFrame


def parse_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse lines longer than ten characters.

    Returns the line columns, the eleven record fields and ``error`` (null
    for an accepted line).  With ``strict=True`` the first rejected line
    fails the job instead.
    """
    parsed = with_parsed_fields(drop_short_lines(lines))
    if strict:
        parsed = parsed.withColumn(
            "error",
            F.when(
                F.col("error").isNotNull(),
                F.raise_error(
                    F.concat(
                        F.lit("rejected crawl line "),
                        F.coalesce(F.col("file_name"), F.lit("?")),
                        F.lit(":"),
                        F.coalesce(F.col("line_no").cast("string"), F.lit("?")),
                        F.lit(": "),
                        F.col("error"),
                    )
                ).cast("string"),
            ),
        )
    return parsed


def split_parsed(parsed: DataFrame) -> ParsedLines:
    """Split the output of :func:`parse_lines` into records and rejects."""
    videos = parsed.where(F.col("error").isNull()).select(*RECORD_FIELDS)
    rejects = parsed.where(F.col("error").isNotNull()).select(*LINE_FIELDS, "error")
    return ParsedLines(videos, rejects)


def parse_videos(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Accepted video records of a line table, one per accepted line."""
    return split_parsed(parse_lines(lines, strict)).videos


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines longer than ten characters that fail the acceptance rules,
    copied unchanged, with the failed rule in ``error``."""
    return split_parsed(parse_lines(lines)).rejects
