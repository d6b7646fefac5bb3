"""Hard negatives for contrastive training, by an inverted multi-index.

An anchor's positives are its best-scoring rows of the same label.  Its hard
negatives are the best rows of other labels whose score lies in a window below
that of a positive.  Scores are exact integer inner products.

Every half of the vectors has a codebook of its own, and a vector belongs to
the cell of its two nearest codes.  The score of a half can't exceed that of
its code by more than the anchor's length times the code's radius.  For an
anchor, a heap visits the cells by the sum of the two bounds, highest first.
The search ends once no unvisited cell can change a result.  So what it
returns is exact, however coarse the codebooks are.

The rows are dealt into shards of bounded size.  A task holds one shard's
index at a time while the anchors stream past it, and Spark merges what the
shards found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.lineage import materialize
from tagpulse.functions.ordering import top_k_per_group

POSITIVES = 5
NEGATIVES = 10
# Window of a negative's score, in percent of the positive's.
LEAST_PERCENT, MOST_PERCENT = 30, 90
# Rows of a shard, codes of each half, and the rows that codes are fitted on.
SHARD_ROWS = 1 << 16
CODES = 16
SAMPLE_ROWS = 1 << 13
# Cells are scored together until they have about this many rows.
SCORED_ROWS = 1 << 12
# Scaled components are limited to this size, so that sums stay exact.
MOST_COMPONENT = 1 << 21

# A search gives arrays of (positive or null, its score or null, found row, its score).
Found = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def fit_codes(vectors: np.ndarray, codes: int = CODES, rounds: int = 8) -> np.ndarray:
    """Centres of k-means on some rows of one half, starting from evenly
    spaced rows."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(codes, len(vectors))).astype(int)]
    for _ in range(rounds):
        own = nearest_code(vectors, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, vectors)
        sizes = np.bincount(own, minlength=len(centres))[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres


def nearest_code(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centres.T - (centres**2).sum(1) / 2, axis=1)


class MultiIndex:
    """One shard's rows, ordered by cell."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codebooks: list[np.ndarray]) -> None:
        self.codebooks = codebooks
        self.split = codebooks[0].shape[1]
        halves = vectors[:, : self.split], vectors[:, self.split :]
        own = [nearest_code(half, centres) for half, centres in zip(halves, codebooks)]
        self.radii = []
        for half, centres, code in zip(halves, codebooks, own):
            radius = np.full(len(centres), -np.inf)
            np.maximum.at(radius, code, np.sqrt(((half - centres[code]) ** 2).sum(1)))
            self.radii.append(radius)
        cell = own[0] * len(codebooks[1]) + own[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1))

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """``(bound, start, stop)`` of all cells with rows, by falling bound:
        no row of the cell scores higher."""
        bounds, orders = [], []
        for half, centres, radii in zip((anchor[: self.split], anchor[self.split :]), self.codebooks, self.radii):
            with np.errstate(invalid="ignore"):
                # codes without rows have no bound
                bound = np.where(radii >= 0, centres @ half + np.linalg.norm(half) * radii, -np.inf)
            order = np.argsort(-bound, kind="stable")[: int((radii >= 0).sum())]
            orders.append(order.tolist())
            bounds.append(bound[order].tolist())
        (left, right), (rows, columns) = bounds, orders
        if not rows:
            return
        # the next cell of each started row of the grid waits in the heap
        waiting = [(-(left[0] + right[0]), 0, 0)]
        while waiting:
            bound, i, j = heappop(waiting)
            if j == 0 and i + 1 < len(left):
                heappush(waiting, (-(left[i + 1] + right[0]), i + 1, 0))
            if j + 1 < len(right):
                heappush(waiting, (-(left[i] + right[j + 1]), i, j + 1))
            cell = rows[i] * len(self.codebooks[1]) + columns[j]
            if self.starts[cell] < self.starts[cell + 1]:
                yield -bound, int(self.starts[cell]), int(self.starts[cell + 1])

    def best(
        self, anchor: np.ndarray, eligible: np.ndarray, windows: list[tuple[float, float]], k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window ``(least, most)`` of scores, the rows and scores of
        the ``k`` best eligible rows in it; ties go to the smaller id."""
        open_windows = set(range(len(windows)))
        held = [(np.zeros(0, np.int64), np.zeros(0)) for _ in windows]
        waiting, size = [], 0
        cells = self.cells(anchor)
        upcoming = next(cells, None)
        while upcoming and open_windows:
            bound, start, stop = upcoming
            upcoming = next(cells, None)
            waiting.append(np.arange(start, stop))
            size += stop - start
            if size < SCORED_ROWS and upcoming:
                continue
            rows = np.concatenate(waiting)
            waiting, size = [], 0
            rows = rows[eligible[rows]]
            scores = self.vectors[rows] @ anchor
            # rounding of the bounds must not end a search early
            left = upcoming[0] + 1 if upcoming else -np.inf
            for w in list(open_windows):
                least, most = windows[w]
                inside = (scores >= least) & (scores <= most)
                found = np.concatenate([held[w][0], rows[inside]])
                value = np.concatenate([held[w][1], scores[inside]])
                first = np.lexsort((self.ids[found], -value))[:k]
                held[w] = found[first], value[first]
                if left < least or (len(first) == k and value[first[-1]] > left):
                    open_windows.remove(w)
        return held


def usable(rows: DataFrame) -> DataFrame:
    """``(vec_id, label, vector)`` of the rows that take part, each id once.

    Rows without an id, a label or a vector, and those with a null or
    non-finite component, are left out.  Components are multiplied by 256 and
    rounded down.  Of several rows with the same id, the one with the smallest
    label and then vector stays.
    """
    whole = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    limit = F.lit(float(MOST_COMPONENT))
    scaled = F.transform("embedding", lambda x: F.greatest(-limit, F.least(limit, F.floor(x.cast("double") * 256).cast("double"))).cast("int"))
    return (
        rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & whole)
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", scaled.alias("vector"))).alias("row"))
        .select("vec_id", F.col("row.label").cast("long").alias("label"), "row.vector")
    )


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists as rows of a matrix; shorter ones are filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _search(
    rows: DataFrame, anchors: DataFrame, codebooks: list[np.ndarray], shards: int, find: Callable[..., Found]
) -> DataFrame:
    """What ``find`` gets for every anchor from every shard.

    A shard's rows reach its task before the anchors.  ``anchors`` has the
    columns of rows and ``positives``, an array of ``(score, id)``.
    """
    width = sum(centres.shape[1] for centres in codebooks)
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    none = F.lit(None).cast("array<struct<score:long,id:long>>")
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    dealt = (
        rows.select(shard.alias("shard"), F.lit(False).alias("asks"), "vec_id", "label", "vector", none.alias("positives"))
        .unionByName(anchors.select(everywhere.alias("shard"), F.lit(True).alias("asks"), "vec_id", "label", "vector", "positives"))
        .repartition(shards, "shard")
        .sortWithinPartitions("shard", "asks", "vec_id")
    )

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, own, parts = None, None, []
        for batch in batches:
            # a batch may hold the end of one shard and the start of the next
            key = batch.column("shard").to_numpy() * 2 + batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), len(key)]
            for start, stop in zip(cuts[:-1], cuts[1:]):
                if start == stop:
                    continue
                piece = batch.slice(start, stop - start)
                ids, labels = piece.column("vec_id").to_numpy(), piece.column("label").to_numpy()
                vectors = _matrix(piece.column("vector"), width)
                if int(key[start]) // 2 != own:
                    index, own, parts = None, int(key[start]) // 2, []
                if key[start] % 2 == 0:
                    parts.append((ids, labels, vectors))
                    continue
                if index is None:
                    if not parts:
                        continue
                    index, parts = MultiIndex(*map(np.concatenate, zip(*parts)), codebooks), []
                positives = piece.column("positives").to_pylist()
                for anchor, label, vector, given in zip(ids.tolist(), labels.tolist(), vectors, positives):
                    found = find(index, anchor, label, vector, given)
                    names = ["positive_id", "positive_score", "found_id", "score"]
                    columns = [pa.array(column, pa.int64()) for column in found]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found[2]), anchor)), *columns], names=["anchor_id", *names])

    schema = "anchor_id long, positive_id long, positive_score long, found_id long, score long"
    return dealt.mapInArrow(searched, schema)


def _codebooks(rows: DataFrame, width: int) -> list[np.ndarray]:
    """A codebook for each half of the vectors, fitted on a bounded sample."""
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toArrow()
    vectors = _matrix(sample["vector"].combine_chunks(), width)
    return [fit_codes(half) for half in (vectors[:, : width // 2], vectors[:, width // 2 :])]


def mine(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = (LEAST_PERCENT, MOST_PERCENT),
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Hard negatives of the rows of ``rows(vec_id, label, embedding)`` for
    which the condition ``is_anchor`` holds.

    One row per anchor, positive and negative, with both scores and the
    negative's ``rank`` for that positive.  See :func:`usable` for the rows
    that take part.  Vectors of different lengths are compared as if the
    shorter one went on with zeros.  Ties go to the smaller id.  An anchor
    without a positive, or a positive without a negative in its window, gives
    no row.  Other columns are ignored.
    """
    rows = materialize(usable(rows))
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("vector")).alias("width")).first()
    width = max(2, size["width"] or 0)
    codebooks = _codebooks(rows, width) if size["rows"] else [np.zeros((1, 1)), np.zeros((1, width - 1))]
    shards = max(-(-size["rows"] // shard_rows), rows.sparkSession.sparkContext.defaultParallelism)
    anchors = rows.where(is_anchor)

    def same_label(index: MultiIndex, anchor: int, label: int, vector: np.ndarray, _) -> Found:
        eligible = (index.labels == label) & (index.ids != anchor)
        [(found, scores)] = index.best(vector, eligible, [(-np.inf, np.inf)], positives)
        nothing = np.full(len(found), None)
        return nothing, nothing, index.ids[found], scores.astype(np.int64)

    no_positives = F.lit(None).cast("array<struct<score:long,id:long>>").alias("positives")
    found = _search(rows, anchors.select("*", no_positives), codebooks, shards, same_label)
    best = top_k_per_group(found, ["anchor_id"], [F.desc("score"), F.asc("found_id")], positives)
    given = best.groupBy("anchor_id").agg(F.collect_list(F.struct("score", F.col("found_id").alias("id"))).alias("positives"))
    asking = materialize(anchors.join(given, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"))

    least, most = window

    def in_windows(index: MultiIndex, anchor: int, label: int, vector: np.ndarray, given: list[dict]) -> Found:
        # whole scores, so the window's ends are rounded inwards
        windows = [(-(-least * p["score"] // 100), most * p["score"] // 100) for p in given]
        held = index.best(vector, index.labels != label, windows, negatives)
        times = [len(rows) for rows, _ in held]
        found = np.concatenate([rows for rows, _ in held])
        scores = np.concatenate([scores for _, scores in held]).astype(np.int64)
        return np.repeat([p["id"] for p in given], times), np.repeat([p["score"] for p in given], times), index.ids[found], scores

    mined = _search(rows, asking, codebooks, shards, in_windows)
    ranked = top_k_per_group(mined, ["anchor_id", "positive_id"], [F.desc("score"), F.asc("found_id")], negatives)
    return ranked.select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
