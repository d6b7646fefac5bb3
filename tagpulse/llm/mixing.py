"""Mixing the sources of a corpus to target weights by systematic sampling.

Every source gets a target size in words.  A document of the source is then
expected ``target / source_size`` times in the mix.  The expected copies are
summed up over the source's documents in order of their size, starting from
one random offset, and a document is taken once for every whole number that
the running sum crosses.  So copies are spread evenly over short and long
documents, and what a source gives differs from its target by little more
than its longest document.

Running sums come from a distributed sort: a source may hold any share of the
documents.  Only the table with one row per source is worked on in one piece.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.functions.lineage import materialize
from tagpulse.functions.ordering import global_rank

WORD = r"[^\x20\x09-\x0D]+"
# Size of the mix as a share of all documents, and the most often that a
# source may be repeated.
SHARE = 1.5
MOST_COPIES = 2.0
SEED = 42
# Copies are added up in whole units of this part of a copy, without rounding.
UNITS = 1 << 28


def measure(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``(row, source, size)`` for every row of ``docs``, stored once.

    ``row`` holds the columns ``keep``; ``size`` is the text's number of
    words, 0 for a null text.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return materialize(docs.select(F.struct(*keep).alias("row"), "source", size.alias("size")))


def source_targets(
    measured: DataFrame, weights: Sequence[float], share: float = SHARE, most_copies: float = MOST_COPIES
) -> DataFrame:
    """``(source, source_size, target, documents_before)``, one row per source.

    Sources in code-point order, null last, get the ``weights`` in turn,
    starting over after the last one.  The targets share ``share`` times the
    size of all documents by weight.  A source can't get more than
    ``most_copies`` times its size; what it leaves goes to the others by
    weight.  So every target is the smaller of that limit and its weight times
    one common level, the highest that any number of full sources leads to.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_need = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    earlier = (Window.unboundedPreceding, -1)
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    left = F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(
        F.sum("most").over(by_need.rowsBetween(*earlier)), F.lit(0.0)
    )
    weight_left = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    return (
        measured.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("documents_before", F.coalesce(F.sum("documents").over(by_name.rowsBetween(*earlier)), F.lit(0)))
        .withColumn("most", F.lit(float(most_copies)) * F.col("source_size"))
        .withColumn("level", left / weight_left)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"), "documents_before")
    )


def draw(measured: DataFrame, targets: DataFrame, seed: int = SEED) -> DataFrame:
    """The kept columns of every document with ``source``, ``size``,
    ``source_size``, ``target`` and ``copies``, the times that it is taken.

    The draw depends only on the seed and the rows, not on how they are
    stored.  Rows that are equal in source, size and kept columns are
    interchangeable.  A source without a word is never taken.
    """
    order = [F.col("source").asc_nulls_last(), F.col("size"), F.xxhash64(F.lit(seed), "row"), F.col("row")]
    placed = global_rank(measured, order, "place", "long")
    own = targets.withColumnRenamed("source", "of")
    step = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)) * UNITS)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("offset"), "source"), F.lit(UNITS))
    place = F.col("place") - F.col("documents_before")

    def crossed(documents):
        return F.shiftright(documents * F.col("step") + F.col("offset"), UNITS.bit_length() - 1)

    return (
        placed.join(own, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("step", step)
        .withColumn("offset", offset)
        .withColumn("copies", crossed(place) - crossed(place - 1))
        .select("row.*", "source", "size", "source_size", "target", "copies")
    )


def mix(
    docs: DataFrame,
    weights: Sequence[float],
    keep: Sequence[str] = ("doc_id",),
    share: float = SHARE,
    most_copies: float = MOST_COPIES,
    seed: int = SEED,
) -> DataFrame:
    """How often each row of ``docs(text, source)`` goes into the mix; see
    :func:`draw`.  ``keep`` must not name the columns that this adds."""
    measured = measure(docs, keep)
    return draw(measured, source_targets(measured, weights, share, most_copies), seed)


def repeated(drawn: DataFrame) -> DataFrame:
    """The mix itself: every drawn row as often as it is taken, with the
    number of the copy, from 1, as column ``copy``."""
    taken = drawn.where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("copies")
