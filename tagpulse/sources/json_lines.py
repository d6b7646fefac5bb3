"""Writing video records as JSON Lines: serialisation, id-range export and
appends to the raw store.

Lines written here use the eleven record fields with bare numbers, so the
raw-line parser reads them back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.json_records import to_json_line
from tagpulse.functions.records import LINE_SCHEMA, RECORD_FIELDS
from tagpulse.sources import snapshots

DEFAULT_START = 60000001
DEFAULT_STEP = 10
DEFAULT_BUCKETS = 2


def to_json_lines(videos: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(*keep, line)``: each record as one JSON object of the eleven fields."""
    return videos.select(*keep, to_json_line().alias("line"))


def id_buckets(
    videos: DataFrame, start: int = DEFAULT_START, step: int = DEFAULT_STEP, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """``(bucket, line)`` for records with ``start <= av_num < start + buckets*step``;
    ``bucket = start + floor((av_num - start) / step) * step``."""
    end = start + buckets * step
    kept = videos.where((F.col("av_num") >= F.lit(start)) & (F.col("av_num") < F.lit(end)))
    bucket = F.lit(start) + F.floor((F.col("av_num") - F.lit(start)) / F.lit(step)).cast("bigint") * F.lit(step)
    return kept.select(bucket.cast("bigint").alias("bucket"), to_json_line().alias("line"))


def export_id_buckets(
    videos: DataFrame,
    path: str,
    start: int = DEFAULT_START,
    step: int = DEFAULT_STEP,
    buckets: int = DEFAULT_BUCKETS,
) -> str:
    """Write one folder of JSON Lines text per id bucket under ``path``.

    Layout: ``<path>/bucket=<b>/v=<version>/part-*.txt``.  A rerun writes a
    new version of the buckets it has records for and leaves every other
    bucket alone; an empty bucket writes nothing.  Every task writes its own
    rows, sorted by id, so a bucket holding a hot id is still written by
    many tasks in parallel.  Returns the version name.
    """
    version = snapshots.new_version()
    rows = id_buckets(videos, start, step, buckets).withColumn("v", F.lit(version))
    (
        rows.sortWithinPartitions("bucket", F.get_json_object("line", "$.av_num").cast("bigint"))
        .write.mode("append")
        .partitionBy("bucket", "v")
        .text(path)
    )
    return version


def read_id_buckets(spark: SparkSession, path: str) -> DataFrame:
    """``(bucket, line)`` of the newest version of every bucket under ``path``."""
    root = path.rstrip("/")
    buckets = [name for name in snapshots.list_dirs(spark, path) if name.startswith("bucket=")]
    newest = [snapshots.latest_version(spark, f"{root}/{name}", require_marker=False) for name in buckets]
    folders = [folder for folder in newest if folder is not None]
    if not folders:
        return spark.createDataFrame([], "bucket bigint, line string")
    # one scan for any number of buckets, which are partitions of one table
    stored = spark.read.option("basePath", root).schema("value string, bucket bigint, v string").text(folders)
    return stored.select("bucket", F.col("value").alias("line"))


def append_lines(lines: DataFrame, store: str, file_prefix: str = "append") -> str:
    """Append JSON lines to a raw line store (a line table) and return the
    batch folder written.

    Each append is a new batch folder ``<store>/batch=<version>/`` with the
    line-table columns ``file_name``, ``line_no`` and ``value``; earlier
    batches are never touched, so appending twice stores the lines twice.
    """
    version = snapshots.new_version()
    folder = f"{store.rstrip('/')}/batch={version}"
    file_name = F.concat(F.lit(f"{folder}/{file_prefix}-part-"), F.lpad(F.spark_partition_id().cast("string"), 5, "0"))
    # One file per task; the position inside the task is the line number.
    position = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    numbered = lines.select(
        file_name.alias("file_name"),
        (position + F.lit(1)).alias("line_no"),
        F.col("line").alias("value"),
    )
    numbered.write.mode("errorifexists").parquet(folder)
    return folder


def read_line_store(spark: SparkSession, store: str) -> DataFrame:
    """Every line of every complete batch of a line store."""
    folders = [
        f"{store.rstrip('/')}/{name}"
        for name in snapshots.list_dirs(spark, store)
        if name.startswith("batch=") and snapshots.is_complete(spark, f"{store.rstrip('/')}/{name}")
    ]
    if not folders:
        return spark.createDataFrame([], LINE_SCHEMA)
    return spark.read.schema(LINE_SCHEMA).parquet(*folders)


__all__ = [
    "RECORD_FIELDS",
    "to_json_lines",
    "id_buckets",
    "export_id_buckets",
    "read_id_buckets",
    "append_lines",
    "read_line_store",
]
