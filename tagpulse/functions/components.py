"""Connected components of a graph with integer vertex ids.

Rounds of star contraction (a "large star" step followed by a "small star"
step) rewire every vertex to the smallest id it can see.  The number of
rounds grows with the logarithm of the longest path, so long chains end as
surely as dense clusters.  Every step is a map-side combined minimum and an
ordinary equi-join, which adaptive execution splits for a vertex with very
many neighbours.  A graph with few edges is rewired by one task, since
shuffles over many partitions would cost far more than the work itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.lineage import materialize


# Edges that one task rewires.  With so few left, rounds run without a shuffle.
ONE_TASK_EDGES = 100_000


def _edges(df: DataFrame, *ends: tuple[str, str]) -> DataFrame:
    """Each row's edges, named by the columns of their ends, as ``(u, v)``."""
    pairs = (F.struct(F.col(u).alias("u"), F.col(v).alias("v")) for u, v in ends)
    return df.select(F.inline(F.array(*pairs)))


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def _large_star(down: DataFrame) -> DataFrame:
    """Point every larger neighbour of ``u`` to the smallest id around ``u``.

    ``down`` holds each edge once, from its larger end ``u`` to the smaller
    ``v``.
    """
    up = down.select(F.col("v").alias("u"), F.col("u").alias("v"))
    lowest = _smallest_neighbour(_edges(down, ("u", "v"), ("v", "u"))).select(
        "u", F.least("u", "m").alias("m")
    )
    return up.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(down: DataFrame) -> DataFrame:
    """Point ``u`` and its smaller neighbours to the smallest of them."""
    around = down.join(_smallest_neighbour(down), "u")
    return _edges(around, ("u", "m"), ("v", "m")).where("u <> v").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("s"),
    ).first()
    return row["n"], row["s"]


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every vertex of ``edges(src, dst)``.

    ``component`` is the smallest id that the vertex reaches, itself
    included.  Direction, repeated edges and loops are ignored; an edge with
    a null end is skipped, and a vertex that has only loops gives no row.
    """
    down = materialize(
        edges.where("src <> dst")
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .distinct()
    )
    seen = _fingerprint(down)
    while seen[0]:
        if seen[0] <= ONE_TASK_EDGES:
            down = down.coalesce(1)
        down = materialize(_small_star(_large_star(down)))
        now = _fingerprint(down)
        if now == seen:
            break
        seen = now
    roots = down.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return down.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
