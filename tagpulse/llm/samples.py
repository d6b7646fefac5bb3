"""Bounded samples of labelled documents to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.ordering import top_k_per_group


# Classes that a sample may have.
MOST_CLASSES = 256


def fold(doc_id: Column | str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.encode(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id, "UTF-8")) % folds


def sample_per_class(
    labelled: DataFrame, column: str, k: int, key: str = "doc_id", most_classes: int = MOST_CLASSES
) -> DataFrame:
    """One row for each of at most ``k`` values of ``key``, in each of the most
    frequent classes in ``column``.

    The values with the lowest hashes are chosen, so the choice doesn't depend
    on how the rows are partitioned.  Rows that repeat a value count once; a
    class always gives ``k`` rows if it has so many values.
    """
    sizes = labelled.groupBy(column).count().orderBy(F.desc("count"), column).limit(most_classes).select(column)
    placed = labelled.join(F.broadcast(sizes), column).withColumn("_place", F.xxhash64(key))
    lowest = top_k_per_group(placed.select(column, "_place").distinct(), [column], [F.col("_place")], k, "_rank")
    last = lowest.groupBy(column).agg(F.max("_place").alias("_last"))
    near = placed.join(F.broadcast(last), column).where(F.col("_place") <= F.col("_last"))
    return near.dropDuplicates([column, "_place"]).drop("_place", "_last")
