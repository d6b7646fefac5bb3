"""Quality scores learned from preferences (Bradley-Terry).

The probability that one document is preferred to another is the logistic
function of the difference of their scores, and a score is linear in a few
shares measured on the text's bytes and words.  The model is fitted to all pairs
of one good and one bad document.  Documents with nearly the same score count
together, so a step of the fit reads each document once and not each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.lineage import materialize
from tagpulse.functions.membership import likely_matches
from tagpulse.llm.batches import carried_schema, slices, text_bytes
from tagpulse.llm.shingles import word_hashes

# Weight of all pairs together, against the ridge.
PAIRS = 50_000
# Documents whose scores differ by less may count together in a step of the fit.
STEP = 1 / 64
FARTHEST = 1024
# The score at the quantile that parts good from bad documents.
CUT_SCORE = 0.3


def _marked(characters: str) -> np.ndarray:
    table = np.zeros(256, np.float32)
    table[list(characters.encode())] = 1
    return table


UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BYTE_CLASSES = np.stack(
    [_marked(c) for c in (UPPER, "#*$%&|<>@^~_=+\\/{}[]", "!?", "0123456789", ".,;:", " \t\r\x0b\x0c", "\n")], axis=1
)
FEATURES = BYTE_CLASSES.shape[1] + 3


def features(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """One row per text: square roots of the share of each byte class, of
    words equal to the one before, and of words equal to the one before
    last; and the logarithm of the number of words.  An empty text has zeros."""
    out = np.zeros((len(offsets) - 1, FEATURES))
    full = np.flatnonzero(np.diff(offsets))
    if not len(full):
        return out
    sizes = np.diff(offsets)[full, None]
    kinds = BYTE_CLASSES.shape[1]
    for k in range(kinds):
        out[full, k] = np.add.reduceat(BYTE_CLASSES[data, k], offsets[full], dtype=np.float64)
    out[full, :kinds] /= sizes
    spaced = np.full(len(data) + 2, 32, np.uint8)
    spaced[1:-1] = data
    starts, hashes = word_hashes(spaced)
    firsts = np.searchsorted(starts - 1, offsets)
    words = np.diff(firsts)
    for back in (1, 2):
        same = np.zeros(len(hashes) + 1)
        same[1 + back :] = np.cumsum(hashes[back:] == hashes[:-back])
        out[:, kinds + back - 1] = (same[firsts[1:]] - same[firsts[:-1]]) / np.maximum(words, 1)
    out[:, :-1] = np.sqrt(np.clip(out[:, :-1], 0, 1))
    out[:, -1] = np.log1p(words)
    return out


@dataclass
class Ranking:
    """A fitted model: ``score(x) = weights * (x - centre) / spread``."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float

    def raw(self, x: np.ndarray) -> np.ndarray:
        return (x - self.centre) / self.spread @ self.weights

    def scores(self, x: np.ndarray) -> np.ndarray:
        shifted = self.raw(x) - self.cut + log(CUT_SCORE / (1 - CUT_SCORE))
        return 1 / (1 + np.exp(-np.clip(shifted, -500, 500)))


def _totals(rows: DataFrame, model: Ranking) -> tuple[np.ndarray, np.ndarray]:
    """Totals of ``rows(value, quality)`` for good and for bad documents.

    Each row stands for documents with nearly the same score: their number, the sum of
    their standardised features, and the sum of the products of these.
    """

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[bool, int], np.ndarray] = {}
        for batch in batches:
            x = batch.column("value").flatten().to_numpy().reshape(-1, FEATURES)
            z = np.hstack([np.ones((len(x), 1)), (x - model.centre) / model.spread])
            place = np.clip(np.floor(z[:, 1:] @ model.weights / STEP), -FARTHEST, FARTHEST).astype(int)
            kind = 2 * place + (batch.column("quality").to_numpy() == 1)
            for k in np.unique(kind).tolist():
                own = z[kind == k]
                sums[k] = sums.get(k, 0) + own.T @ own
        kinds = pa.array(list(sums), pa.int64())
        products = pa.array([m.ravel() for m in sums.values()], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([kinds, products], names=["kind", "products"])

    size = (FEATURES + 1) ** 2
    parts = rows.select("value", "quality").mapInArrow(added, "kind long, products array<double>")
    found = parts.groupBy("kind").agg(F.array(*(F.sum(F.get("products", F.lit(k))) for k in range(size)))).collect()
    found = sorted(found, key=lambda r: r[0])
    good, bad = (np.array([r[1] for r in found if r[0] % 2 == k]).reshape(-1, FEATURES + 1, FEATURES + 1) for k in (1, 0))
    return good, bad


def _score_at(scores: DataFrame, rank: int) -> float:
    """The value of ``scores(value)`` with this rank, from 1, to about six digits."""
    scale, low = 64, None
    for _ in range(2):
        place = F.floor(F.col("value") * scale)
        rows = scores if low is None else scores.where(F.floor(F.col("value") * 64) == low)
        for low, count in sorted(rows.groupBy(place.alias("place")).count().collect()):
            if rank <= count:
                break
            rank -= count
        scale *= 1 << 14
    return (low + 0.5) / (64 << 14)


def fit(rows: DataFrame, ridge: float = 1.0) -> Ranking:
    """Fit to ``rows(value, quality)`` by Newton steps on the logistic loss of
    the score differences of all pairs.

    The cut is the score's quantile at the share of bad documents.  With
    labels of one kind only there is nothing to prefer, and all scores are
    equal.
    """
    model = Ranking(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), 0.0)
    good, bad = _totals(rows, model)
    both = good.sum(axis=0) + bad.sum(axis=0)
    n = max(both[0, 0], 1)
    model.centre = both[0, 1:] / n
    model.spread = np.sqrt(np.maximum(np.diag(both)[1:] / n - model.centre**2, 0)) + 1e-3
    if not len(good) or not len(bad):
        model.cut = 5.0 if len(bad) else -5.0
        return model
    n_bad = int(bad[:, 0, 0].sum())
    share = PAIRS / (n_bad * (n - n_bad))
    for _ in range(30):
        good, bad = _totals(rows, model)
        (n_a, x_a), (n_b, x_b) = ((m[:, 0, 0], m[:, 0, 1:]) for m in (good, bad))
        apart = (x_a @ model.weights / n_a)[:, None] - (x_b @ model.weights / n_b)[None, :]
        p = 1 / (1 + np.exp(np.clip(apart, -500, 500)))
        q = p * (1 - p)
        slope = (p @ n_b) @ x_a - (n_a @ p) @ x_b
        crossed = x_a.T @ q @ x_b
        bend = np.tensordot(q @ n_b, good[:, 1:, 1:], 1) + np.tensordot(n_a @ q, bad[:, 1:, 1:], 1) - crossed - crossed.T
        step = np.linalg.solve(share * bend + ridge * np.eye(FEATURES), share * slope - ridge * model.weights)
        model.weights = model.weights + step
        if np.abs(step).max() < 1e-3:
            break
    # sums may differ in their last digits from run to run
    model.weights = np.round(model.weights, 6)
    model.centre, model.spread = np.round(model.centre, 9), np.round(model.spread, 9)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("value").flatten().to_numpy().reshape(-1, FEATURES)
            yield pa.RecordBatch.from_arrays([pa.array(model.raw(x))], names=["value"])

    scores = rows.select("value").mapInArrow(scored, "value double")
    worst_good, best_bad = _score_at(scores, n_bad + 1), _score_at(scores, n_bad)
    # the quantile at the share of bad documents lies between the two
    model.cut = float(worst_good + (best_bad - worst_good) * n_bad / n)
    return model


def _with_features(docs: DataFrame, columns: list[str], model: Ranking | None = None) -> DataFrame:
    """``columns`` of ``docs`` with ``value``: the features, or the score."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = text_bytes(batch.column("text"))
            rows = [
                features(offsets[a : b + 1] - offsets[a], data[offsets[a] : offsets[b]])
                for a, b in slices(offsets)
            ]
            x = np.concatenate([np.zeros((0, FEATURES)), *rows])
            value = pa.array(list(x)) if model is None else pa.array(model.scores(x))
            value = value.cast(pa.list_(pa.float64()) if model is None else pa.float64())
            yield pa.RecordBatch.from_arrays([*map(batch.column, columns), value], names=[*columns, "value"])

    kind = "value array<double>" if model is None else "value double"
    return docs.select(*columns, "text").mapInArrow(measured, carried_schema(docs, columns, kind))


def train(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Learn from all of ``labels(doc_id, quality)``, 1 for good and 0 for bad.

    Only sums over documents reach the driver.
    """
    chosen = labels.where("doc_id is not null and quality is not null").select(
        "doc_id", F.col("quality").cast("int").alias("quality")
    )
    texts = likely_matches(docs.select("doc_id", "text"), "doc_id", chosen)
    return fit(materialize(_with_features(texts, ["doc_id"]).join(chosen, "doc_id").select("value", "quality")))


def score(docs: DataFrame, model: Ranking) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs(doc_id, text)``; a null
    text scores like an empty one.  Other columns are ignored."""
    return _with_features(docs, ["doc_id"], model).withColumnRenamed("value", "score")
