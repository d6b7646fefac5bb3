"""Ranking helpers: global top-k, top-k per group and a distributed full rank.

Ties are always broken by the remaining sort keys (normally the tag, which
is unique), so every ranking is a total order and reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.functions.lineage import materialize


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ranks 1..k.

    ``orderBy`` directly followed by ``limit`` plans as a single
    TakeOrderedAndProject: each task keeps its own k best rows, so only
    k rows per task reach the final merge.  The rank window then runs over
    those k rows only.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group, ranked 1..k.

    ``row_number() <= k`` lets Spark insert a partial WindowGroupLimit before
    the shuffle, so a huge group sends at most k rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank_col) <= k)


def global_rank(
    df: DataFrame, order: Sequence[Column], rank_col: str = "rank", rank_type: str = "int"
) -> DataFrame:
    """Rank every row 1..n in ``order`` without moving all rows to one task.

    The rows are range-partitioned and sorted (a distributed sort), then
    materialized so both uses below see the same partitions.  Each row's
    rank is its offset inside its partition plus the number of rows in all
    earlier partitions; the per-partition counts form a table with one row
    per partition, which is small by construction.
    """
    ordered = materialize(df.orderBy(*order))
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    # monotonically_increasing_id puts the partition id in the upper 31 bits
    # and the row's position inside the partition in the lower 33 bits.
    tagged = tagged.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_before",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_before")
    ranked = tagged.join(F.broadcast(offsets), "_pid")
    return ranked.withColumn(rank_col, (F.col("_before") + F.col("_pos") + 1).cast(rank_type)).drop(
        "_pid", "_mid", "_pos", "_before"
    )
