"""Near duplicates among embeddings by navigable small-world graphs.

The distinct vectors of a label are dealt into shards of bounded size.  Every
shard gets a hierarchical small-world graph, and every shard's graph is
searched for the neighbours of all vectors of the label.  A search keeps a
beam of the closest vectors seen; beams widen until they aren't full of
neighbours and until a brute-force audit of some of the vectors confirms the
recall.  What is found is verified by its cosine in double precision.

Equal vectors count as one with a weight, so copies cost nothing.  A task
returns one row per vector with its number of links and the edges of a
spanning forest, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.components import connected_components
from tagpulse.functions.lineage import materialize
from tagpulse.llm.forest import spanning_forest

THRESHOLD = 0.98
SHARD_VECTORS = 2048
# Links of a vector on each level of a graph, and the share of the vectors of
# a level that are on the next one.
NEIGHBOURS = 16
LEVEL_SHARE = 1 / 16
FIRST_BEAM = 32
# Vectors searched by brute force, and the recall that they must show.
AUDITED = 64
LEAST_RECALL = 0.999

EDGES = "src long, dst long, n_links long"


def _closest(similar: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` largest values of each row."""
    k = min(k, similar.shape[1])
    return np.argpartition(-similar, k - 1, axis=1)[:, :k]


class SmallWorld:
    """A hierarchical navigable small-world graph over unit vectors."""

    def __init__(self, vectors: np.ndarray, neighbours: int = NEIGHBOURS) -> None:
        self.vectors = vectors.astype(np.float32)
        self.links: list[np.ndarray] = []
        self.sizes = [len(vectors)]
        # vectors come in hash order, so the first ones of a level are a sample
        while self.sizes[-1] > 4 * neighbours:
            self.sizes.append(max(neighbours, int(self.sizes[-1] * LEVEL_SHARE)))
        for size in self.sizes:
            self.links.append(self._level(size, neighbours))

    def _level(self, size: int, neighbours: int) -> np.ndarray:
        """Link each vector to its closest ones among those inserted before
        it, and those back to it as long as it is close to them."""
        links = np.full((size, 2 * neighbours), -1, np.int32)
        near = np.full((size, 2 * neighbours), -2.0, np.float32)
        done = 1
        while done < size:
            stop = min(size, 2 * done, done + 256)
            similar = self.vectors[done:stop] @ self.vectors[:stop].T
            similar[np.triu(np.ones(similar.shape, bool), done)] = -2.0
            best = _closest(similar, neighbours)
            for row, own in enumerate(best, done):
                values = similar[row - done, own]
                own, values = own[values > -2], values[values > -2]
                links[row, : len(own)], near[row, : len(own)] = own, values
                # a full neighbour gives up its farthest link
                worst = near[own].argmin(axis=1)
                closer = near[own, worst] < values
                links[own[closer], worst[closer]] = row
                near[own[closer], worst[closer]] = values[closer]
            done = stop
        return links

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, cosines)`` of about the ``beam`` closest vectors of each
        query; an id of -1 stands for none.  All queries advance together."""
        queries = queries.astype(np.float32)
        ids = np.zeros((len(queries), 1), np.int64)
        values = queries @ self.vectors[:1].T
        for level in range(len(self.sizes) - 1, -1, -1):
            ids, values = self._descend(queries, ids, values, self.links[level], beam if level == 0 else 4)
        return ids, values

    def _descend(self, queries, ids, values, links, beam):
        rows = np.arange(len(queries))
        seen = np.zeros((len(queries), len(links) + 1), bool)  # the last column is for id -1
        seen[:, -1] = True
        seen[rows[:, None], ids] = True
        open_ = ids >= 0
        while True:
            choice = np.where(open_, values, -3.0).argmax(axis=1)
            active = np.flatnonzero(open_[rows, choice])
            if not len(active):
                return ids, values
            at = choice[active]
            open_[active, at] = False
            found = links[ids[active, at]].astype(np.int64)
            fresh = ~seen[active[:, None], found]
            seen[active[:, None], found] = True
            close = np.einsum("qd,qnd->qn", queries[active], self.vectors[found])
            close[~fresh] = -3.0
            width = max(beam, ids.shape[1])
            merged = [
                np.concatenate([a, b], axis=1)
                for a, b in ((ids[active], np.where(fresh, found, -1)), (values[active], close), (open_[active], fresh))
            ]
            keep = _closest(merged[1], width)
            if ids.shape[1] < keep.shape[1]:
                more = keep.shape[1] - ids.shape[1]
                ids = np.pad(ids, ((0, 0), (0, more)), constant_values=-1)
                values = np.pad(values, ((0, 0), (0, more)), constant_values=-3.0)
                open_ = np.pad(open_, ((0, 0), (0, more)))
            ids[active], values[active], open_[active] = (np.take_along_axis(m, keep, axis=1) for m in merged)


def neighbours(graph: SmallWorld, queries: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """``(query, vector)`` pairs with a cosine of at least ``threshold``.

    The beam doubles for queries whose beam holds nothing but neighbours, and
    for all while the audited ones miss too many.
    """
    exact = graph.vectors.astype(np.float64)
    # single precision may put a neighbour just below the threshold
    loose = threshold - 1e-5
    audited = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)
    truth = np.count_nonzero(queries[audited].astype(np.float32) @ graph.vectors.T >= loose, axis=1).sum()
    beam, left = FIRST_BEAM, np.arange(len(queries))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    start = beam
    while True:
        found, left, beam = [], np.arange(len(queries)), start
        while len(left):
            ids, values = graph.search(queries[left], beam)
            near = values >= loose
            full = near.all(axis=1) & (ids.shape[1] < len(exact)) & (beam < len(exact))
            row, column = np.nonzero(near & ~full[:, None])
            found.append((left[row], ids[row, column]))
            left, beam = left[full], 2 * beam
        query, vector = (np.concatenate([f[k] for f in found]) for k in (0, 1))
        hits = np.count_nonzero(np.isin(query, audited))
        if hits >= LEAST_RECALL * truth or start >= len(exact):
            return query, vector
        start *= 2


def _links(threshold: float):
    def linked(both: pd.DataFrame) -> pd.DataFrame:
        """Search one shard's graph for the vectors of one shard."""
        both = both.sort_values("order")
        indexed, queries = both[~both["asks"]], both[both["asks"]]
        if not len(indexed) or not len(queries):
            return pd.DataFrame({"src": [], "dst": [], "n_links": []}).astype("int64")
        own, other = np.stack(indexed["unit"]), np.stack(queries["unit"])
        query, vector = neighbours(SmallWorld(own), other, threshold)
        cosine = np.einsum("nd,nd->n", other[query], own[vector])
        query_ids, ids = queries["vec_id"].to_numpy(), indexed["vec_id"].to_numpy()
        real = (cosine >= threshold) & (query_ids[query] != ids[vector])
        query, vector = query[real], vector[real]
        counts = np.bincount(query, indexed["copies"].to_numpy()[vector], len(queries)).astype("int64")
        everyone, place = np.unique(np.concatenate([query_ids, ids]), return_inverse=True)
        child, root = spanning_forest(place[query], place[len(queries) + vector], len(everyone))
        linked = counts > 0
        return pd.DataFrame(
            {
                "src": np.concatenate([query_ids[linked], everyone[child]]),
                "dst": np.concatenate([query_ids[linked], everyone[root]]),
                "n_links": np.concatenate([counts[linked], np.zeros(len(child), "int64")]),
            }
        )

    return linked


def link_vectors(
    embeddings: DataFrame, threshold: float = THRESHOLD, shard_vectors: int = SHARD_VECTORS
) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for ``embeddings(vec_id, embedding, label)``.

    Vectors are compared within equal labels.  ``n_links`` counts the other
    vectors with a cosine of at least ``threshold``, ``component_id`` is the
    smallest id that links reach.  A null label, and a vector that is null,
    empty, zero or has null or non-finite components, links with nothing;
    vectors of different length never link.  Other columns are ignored.
    """
    number = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.col("label").isNotNull() & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    )
    # scaling by the largest component first keeps the norm finite and above zero
    largest = F.array_max(F.transform("numbers", F.abs))
    scaled = embeddings.select("vec_id", "label", F.when(usable, number).alias("numbers")).withColumn(
        "numbers", F.when(largest > 0, F.transform("numbers", lambda x: x / largest + F.lit(0.0)))
    )
    norm = F.sqrt(F.aggregate("numbers", F.lit(0.0), lambda acc, x: acc + x * x))
    units = materialize(scaled.select("vec_id", "label", F.transform("numbers", lambda x: x / norm).alias("unit")))

    classes = materialize(
        units.where("unit is not null")
        .groupBy("label", "unit")
        .agg(F.min("vec_id").alias("class_id"), F.count(F.lit(1)).alias("copies"))
    )
    kind = ["label", "length"]
    distinct = classes.select("label", F.size("unit").alias("length"), F.col("class_id").alias("vec_id"), "copies", "unit")
    shards = distinct.groupBy(*kind).agg(F.ceil(F.count(F.lit(1)) / shard_vectors).cast("int").alias("shards"))
    dealt = (
        distinct.withColumn("order", F.xxhash64("vec_id"))
        .join(shards, kind)
        .withColumn("shard", F.pmod(F.xxhash64("order"), F.col("shards")).cast("int"))
    )
    every = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    columns = [*kind, "vec_id", "copies", "unit", "order"]
    indexed = dealt.select(F.col("shard").alias("graph"), every.alias("asking"), F.lit(False).alias("asks"), *columns)
    queries = dealt.select(every.alias("graph"), F.col("shard").alias("asking"), F.lit(True).alias("asks"), *columns)
    found = materialize(
        indexed.unionByName(queries).groupBy(*kind, "graph", "asking").applyInPandas(_links(threshold), EDGES)
    )

    counts = found.where("n_links > 0").groupBy(F.col("src").alias("class_id")).agg(F.sum("n_links").alias("linked"))
    components = connected_components(found.where("src <> dst")).withColumnRenamed("node", "class_id")
    summary = (
        classes.join(counts, "class_id", "left")
        .join(components, "class_id", "left")
        .select(
            "label",
            "unit",
            (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "class_id").alias("component_id"),
        )
    )
    return units.join(summary, ["label", "unit"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
