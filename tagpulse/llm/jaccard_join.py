"""Near duplicates by the Jaccard similarity of word shingles, without loss.

Partition-and-enumerate signatures (see ``signatures``) bring together all
documents that may be similar: any two that reach the threshold share several
signatures.  Documents that have enough signatures in common with others, and
that signatures connect, form a candidate group.  Groups
are cut into cells of bounded size, and pairs of cells are compared exactly,
each pair in a task of its own.  A task returns the edges of a spanning
forest of the links it found, so the output grows with the documents and not
with their pairs.

Copies with the same set of shingles count as one document until the end.
Sets are told apart by 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.functions.components import connected_components
from tagpulse.functions.lineage import materialize
from tagpulse.functions.membership import likely_matches
from tagpulse.llm.batches import slices, text_bytes
from tagpulse.llm.forest import spanning_forest
from tagpulse.llm.shingles import mix, shingle_sets
from tagpulse.llm.signatures import signatures

WORDS = 5
THRESHOLD = 0.8
# Shingles of a cell, on average at most.
CELL_SHINGLES = 1 << 18
# Columns of the incidence matrix that are multiplied at a time.
COLUMNS = 4096


def fingerprint(elements: np.ndarray) -> int:
    """A signed 64-bit hash of a set of hashes."""
    return int(mix(mix(elements).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(elements))).view(np.int64)[0])


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[np.ndarray]:
    offsets, data = text_bytes(batch.column("text"))
    for a, b in slices(offsets):
        yield from shingle_sets(offsets[a : b + 1] - offsets[a], data[offsets[a] : offsets[b]], words)


def measure(docs: DataFrame, words: int) -> DataFrame:
    """``(doc_id, n_shingles, print)``; ``print`` is null for an empty set."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), fingerprint(s) if len(s) else None) for s in _sets(batch, words)]
            columns = [batch.column("doc_id"), *(pa.array([r[k] for r in rows], pa.int64()) for k in (0, 1))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "print"])

    return docs.select("doc_id", "text").mapInArrow(measured, "doc_id long, n_shingles long, print long")


def sign(docs: DataFrame, words: int, threshold: float) -> DataFrame:
    """``(signature, print, least)`` of every distinct set; a task signs it once.

    A set similar to another has at least ``least`` signatures in common with it.
    """

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            own, rows = [], 0
            for elements in _sets(batch, words):
                if len(elements) and (name := fingerprint(elements)) not in seen:
                    seen.add(name)
                    own.append((name, *signatures(elements, threshold)))
                    rows += len(own[-1][1])
                if rows > 1_000_000:
                    yield _signed_rows(own)
                    own, rows = [], 0
            yield _signed_rows(own)

    return docs.select("text").mapInArrow(signed, "signature long, print long, least int")


def _signed_rows(own: list[tuple[int, np.ndarray, int]]) -> pa.RecordBatch:
    sizes = [len(signed) for _, signed, _ in own]
    columns = [
        pa.array(np.concatenate([*(signed for _, signed, _ in own), np.zeros(0, np.uint64)]).view(np.int64)),
        pa.array(np.repeat(np.array([name for name, _, _ in own], np.int64), sizes)),
        pa.array(np.repeat(np.array([least for _, _, least in own], np.int32), sizes)),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["signature", "print", "least"])


def candidate_groups(signed: DataFrame) -> DataFrame:
    """``(print, group)`` of all sets that may be similar to another one."""
    alike = Window.partitionBy("signature")
    shared = materialize(
        signed.withColumn("_low", F.min("print").over(alike))
        .withColumn("_high", F.max("print").over(alike))
        .where("_low <> _high")
        .select("signature", "print", "least")
    )
    enough = shared.groupBy("print").agg(F.count(F.lit(1)).alias("n"), F.max("least").alias("least")).where("n >= least")
    edges = (
        shared.join(enough.select("print"), "print")
        .select("signature", "print", F.min("print").over(alike).alias("src"))
        .where("src <> print")
        .select("src", F.col("print").alias("dst"))
        .distinct()
    )
    return connected_components(edges).select(F.col("node").alias("print"), F.col("component").alias("group"))


def comparisons(members: DataFrame, threshold: float, cell_shingles: int = CELL_SHINGLES) -> DataFrame:
    """Place ``members(doc_id, print, group, n_shingles)`` in cells and list
    the comparisons that each takes part in, as the array ``tasks``.

    A group too large for one cell is cut by size, so that similar sets are
    in the same size class or in neighbouring ones, and each class is dealt
    into parts.
    """
    totals = members.groupBy("group").agg(F.sum("n_shingles").alias("_total"))
    width = -log(threshold) * (1 + 1e-9) if threshold < 1 else 1e-9
    sized = members.join(totals, "group").withColumn(
        "size_class",
        F.when(F.col("_total") <= cell_shingles, 0).otherwise(F.floor(F.log("n_shingles") / width)).cast("int"),
    )
    cells = materialize(
        sized.groupBy("group", "size_class").agg(F.ceil(F.sum("n_shingles") / cell_shingles).cast("int").alias("parts"))
    )

    def beside(step: int, name: str) -> DataFrame:
        return cells.select("group", (F.col("size_class") - step).alias("size_class"), F.col("parts").alias(name))

    placed = (
        sized.join(cells, ["group", "size_class"])
        .join(beside(1, "_above"), ["group", "size_class"], "left")
        .join(beside(-1, "_below"), ["group", "size_class"], "left")
        .withColumn("part", F.pmod(F.xxhash64("print"), F.col("parts")).cast("int"))
    )

    def meet(first, last, step: int, left: bool):
        """Tasks with the parts ``first`` .. ``last - 1`` of a size class."""
        size_class = F.col("size_class") if left or not step else F.col("size_class") - 1

        def task(p):
            pair = (F.col("part"), p) if left else (p, F.col("part"))
            return F.struct(
                size_class.cast("int").alias("size_class"),
                F.lit(step).alias("step"),
                pair[0].cast("int").alias("left"),
                pair[1].cast("int").alias("right"),
                F.lit(left).alias("is_left"),
            )

        count = F.coalesce(last, F.lit(0)) - first
        parts = F.when(count > 0, F.sequence(first, F.coalesce(last, F.lit(0)) - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(parts, task)

    zero = F.lit(0)
    tasks = F.concat(
        meet(F.col("part"), F.col("parts"), 0, True),
        meet(zero, F.col("part"), 0, False),
        meet(zero, F.col("_above"), 1, True),
        meet(zero, F.col("_below"), 1, False),
    )
    return placed.select("doc_id", "print", "group", tasks.alias("tasks"))


def intersections(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The number of common elements of each pair of sets."""
    rows = np.repeat(np.arange(len(left) + len(right)), [*map(len, left), *map(len, right)])
    _, column, count = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    # elements of one set alone don't matter
    number = np.cumsum(count > 1) - 1
    shared = count[column] > 1
    rows, column = rows[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        block = np.zeros((len(left) + len(right), min(COLUMNS, int(column[-1]) + 1 - first)), np.float32)
        block[rows[a:b], column[a:b] - first] = 1
        common += block[: len(left)] @ block[len(left) :].T
    return common


def _linked(threshold: float):
    def linked(cells: pd.DataFrame) -> pd.DataFrame:
        """Spanning forest of the links between two cells, or inside one."""
        is_left = cells["is_left"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in cells["shingles"]]
        prints = cells["print"].to_numpy()
        left = np.flatnonzero(is_left)
        inside = cells["step"].iloc[0] == 0 and cells["left"].iloc[0] == cells["right"].iloc[0]
        right = left if inside else np.flatnonzero(~is_left)
        if not len(right) or not len(left) or inside and len(left) == 1:
            return pd.DataFrame({"src": [], "dst": []}).astype("int64")
        sizes = np.array([len(s) for s in sets], float)
        common = intersections([sets[k] for k in left], [sets[k] for k in right]).astype(float)
        union = sizes[left][:, None] + sizes[right][None, :] - common
        a, b = np.nonzero(common >= threshold * union - 1e-6)
        child, root = spanning_forest(left[a], right[b], len(sets))
        return pd.DataFrame({"src": prints[child], "dst": prints[root]})

    return linked


def _with_shingles(docs: DataFrame, words: int) -> DataFrame:
    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_sets(batch, words))
            # where ids repeat, the join also brings texts that the row isn't about
            own = [k for k, name in enumerate(batch.column("print").to_pylist()) if fingerprint(sets[k]) == name]
            shingles = pa.array([sets[k].tobytes() for k in own], pa.binary())
            kept = [batch.column(c).take(pa.array(own, pa.int64())) for c in ("print", "group", "tasks")]
            yield pa.RecordBatch.from_arrays([*kept, shingles], names=["print", "group", "tasks", "shingles"])

    task = "struct<size_class:int, step:int, left:int, right:int, is_left:boolean>"
    return docs.select("print", "group", "tasks", "text").mapInArrow(
        shingled, f"`print` long, `group` long, tasks array<{task}>, shingles binary"
    )


def link_documents(docs: DataFrame, words: int = WORDS, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for ``docs(doc_id, text)``.

    A document's set has its distinct shingles of ``words`` words, or its
    whole sequence if it has fewer words.  Documents are linked if their
    sets' Jaccard similarity is at least ``threshold``; ``component_id`` is
    the smallest id that links reach, the document's own included.  A text
    without words, empty or null has an empty set and no links.  Rows that
    repeat an id are linked like other documents.  Other columns are ignored.
    """
    measured = materialize(measure(docs, words))
    classes = (
        measured.where("print is not null")
        .groupBy("print", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    groups = materialize(candidate_groups(sign(docs, words, threshold)))
    placed = materialize(comparisons(classes.join(groups, "print"), threshold))
    # texts that nothing resembles stay where they are
    texts = likely_matches(docs.select("doc_id", "text"), "doc_id", placed)
    sets = _with_shingles(texts.join(placed, "doc_id"), words)
    links = materialize(
        sets.select("print", "group", "shingles", F.explode("tasks").alias("_task"))
        .select("print", "group", "shingles", "_task.*")
        .groupBy("group", "size_class", "step", "left", "right")
        .applyInPandas(_linked(threshold), "src long, dst long")
    )
    linked = connected_components(links).withColumnRenamed("node", "print")
    roots = classes.join(linked, "print", "left").select(
        "print", "doc_id", F.coalesce("component", "print").alias("component")
    )
    smallest = roots.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    resolved = roots.join(smallest, "component").select("print", "component_id")
    return measured.join(resolved, "print", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
