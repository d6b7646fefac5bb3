"""Input tables of a dataset folder.

A dataset folder holds one Parquet table per input: ``crawl_lines`` (the raw
JSON Lines store as a line table), ``video_docs`` (the document collection),
``video_meta`` and ``video_stats`` (the two halves of crawler items), and the
small parameter tables ``weight_profiles``, ``share_bands`` and
``centre_sets``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.functions.partitioning import spread
from tagpulse.sources.crawl_lines import parse_videos, read_line_table


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` inside the dataset folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def crawl_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_line_table(spark, table_path(root, "crawl_lines"))


def videos(spark: SparkSession, root: str) -> DataFrame:
    """Accepted video records of the raw line store of ``root``."""
    return parse_videos(crawl_lines(spark, root))


def video_docs(spark: SparkSession, root: str) -> DataFrame:
    """The document collection, spread over the cluster when it is stored in
    fewer splits than there are cores (every document expands into all of
    its tag pairs downstream)."""
    return spread(read_table(spark, root, "video_docs"))
