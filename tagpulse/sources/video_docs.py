"""The document collection: conforming stored documents to the video record.

Documents carry the record's fields plus store-specific ones (``doc_id``,
``source``, ``crawled_at``), which are dropped.  Any Spark data source can
hold the collection; Parquet is the default and a document database can be
read through its Spark connector with :func:`read_collection`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.records import COUNTERS, RECORD_FIELDS, RECORD_SCHEMA
from tagpulse.sources.crawl_lines import ParsedLines


def read_collection(spark: SparkSession, path: str | None = None, format: str = "parquet", **options) -> DataFrame:
    """Read a document collection with any Spark data source format.

    Sources that infer their columns leave out a field that no document has;
    it is added as null.
    """
    reader = spark.read.format(format).options(**options)
    docs = reader.load(path) if path is not None else reader.load()
    missing = [f for f in RECORD_SCHEMA.fields if f.name not in docs.columns]
    return docs.withColumns({f.name: F.lit(None).cast(f.dataType) for f in missing}) if missing else docs


def _problem() -> F.Column:
    return (
        F.when(F.col("tag").isNull(), F.lit("tag list missing"))
        .when(F.exists("tag", lambda x: x.isNull()), F.lit("null tag element"))
        .when(F.col("time").isNull(), F.lit("time missing"))
    )


def conform(docs: DataFrame, keep: Sequence[str] = ()) -> ParsedLines:
    """Split documents into conformed video records and rejected documents.

    A document is accepted when its tag list is not null, holds no null
    element and its time is not null.  Null counters read as 0; title, time
    and tags are copied unchanged, and so are the further columns ``keep``.  Rejects keep every original column plus
    ``error``.
    """
    checked = docs.withColumn("error", _problem())
    accepted = checked.where(F.col("error").isNull()).select(
        F.col("av_num").cast("bigint").alias("av_num"),
        F.col("title").cast("string").alias("title"),
        *[F.coalesce(F.col(c).cast("bigint"), F.lit(0).cast("bigint")).alias(c) for c in COUNTERS],
        F.col("time").cast("string").alias("time"),
        F.col("tag").cast("array<string>").alias("tag"),
        *keep,
    )
    rejects = checked.where(F.col("error").isNotNull())
    return ParsedLines(accepted, rejects)


def conform_video_docs(docs: DataFrame) -> DataFrame:
    """Accepted documents as video records."""
    return conform(docs).videos
