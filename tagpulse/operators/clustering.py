"""K-means clustering of engagement features and cluster profiles.

Training uses ``pyspark.ml.clustering.KMeans`` (Euclidean, k-means||
initialisation).  Scoring against a set of centres (fitted or given) is a
projection: the centres are at most ``MAX_CENTRES`` rows, enter the plan as
literals, and each row picks the nearest centre with ties to the smaller
cluster number, so assignment is exact and reproducible.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.records import COUNTERS
from tagpulse.operators.features import FEATURES
from tagpulse.operators.rollups import ranked_list, tag_frequencies
from tagpulse.functions.ordering import top_k_per_group

K = 25
MAX_ITER = 10000
TOL = 1e-4
DEFAULT_SEED = 42
TOP_TAGS = 15
MAX_CENTRES = 10000


@dataclass(frozen=True)
class FittedClusters:
    """Fitted centres, how many rows they were fitted on, and those rows' mean
    squared distance to the nearest centre (null without rows)."""

    centres: list[tuple[float, ...]]
    train_rows: int
    train_cost: float | None

    def numbered(self) -> list[tuple[int, tuple[float, ...]]]:
        return list(enumerate(self.centres))


def fit_clusters(
    train: DataFrame, k: int = K, max_iter: int = MAX_ITER, tol: float = TOL, seed: int = DEFAULT_SEED
) -> FittedClusters:
    """Fit k-means on rows with the five feature columns."""
    if train.isEmpty():
        return FittedClusters([], 0, None)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(train).select("features")
    model = KMeans(k=k, maxIter=max_iter, tol=tol, seed=seed, featuresCol="features").fit(vectors)
    rows = int(sum(model.summary.clusterSizes))
    centres = [tuple(float(x) for x in c) for c in model.clusterCenters()]
    return FittedClusters(centres, rows, float(model.summary.trainingCost) / rows)


def centres_table(spark: SparkSession, centres: list[tuple[float, ...]]) -> DataFrame:
    """``(cluster, view, like_coin, collect, share, comment_barrage)``."""
    rows = [(i, *c) for i, c in enumerate(centres)]
    schema = "cluster int, " + ", ".join(f"{f} double" for f in FEATURES)
    return spark.createDataFrame(rows, schema)


def read_centres(centres: DataFrame) -> list[tuple[int, tuple[float, ...]]]:
    """Given centres as ``(cluster, coordinates)`` pairs; the table must be small."""
    rows = centres.select("cluster", *FEATURES).limit(MAX_CENTRES + 1).collect()
    if len(rows) > MAX_CENTRES:
        raise ValueError(f"more than {MAX_CENTRES} centres")
    return sorted((int(r["cluster"]), tuple(float(r[f]) for f in FEATURES)) for r in rows)


def _squared_distance(centre: tuple[float, ...]) -> Column:
    total = None
    for f, c in zip(FEATURES, centre):
        d = F.col(f) - F.lit(c)
        total = d * d if total is None else total + d * d
    return total


def nearest_centre(centres: list[tuple[int, tuple[float, ...]]]) -> Column:
    """Struct ``(dist, cluster)`` of the nearest centre; ties to the smaller
    cluster number (structs compare field by field)."""
    cands = [F.struct(_squared_distance(c).alias("dist"), F.lit(i).alias("cluster")) for i, c in centres]
    return cands[0] if len(cands) == 1 else F.least(*cands)


def assign_clusters(features: DataFrame, centres: list[tuple[int, tuple[float, ...]]]) -> DataFrame:
    """Add ``cluster`` and ``dist`` (squared distance to the nearest centre)."""
    if not centres:
        raise ValueError("no centres to assign to")
    step = features.withColumn("_nearest", nearest_centre(centres))
    return step.withColumn("cluster", F.col("_nearest.cluster").cast("int")).withColumn(
        "dist", F.col("_nearest.dist")
    ).drop("_nearest")


def mean_cost(assigned: DataFrame) -> DataFrame:
    """One row ``(cost, rows)``: mean squared distance and the scored row count."""
    return assigned.agg(F.avg("dist").alias("cost"), F.count(F.lit(1)).alias("rows"))


def cluster_tag_frequencies(assigned: DataFrame) -> DataFrame:
    """``(cluster, tag, count)``: tag occurrences per cluster."""
    occ = assigned.select("cluster", F.explode("tag").alias("tag"))
    return tag_frequencies(occ, ["cluster"])


def cluster_top_tags(assigned: DataFrame, k: int = TOP_TAGS) -> DataFrame:
    """``(cluster, rank, tag, count)``: the ``k`` most frequent tags per cluster."""
    freq = cluster_tag_frequencies(assigned)
    top = top_k_per_group(freq, ["cluster"], [F.desc("count"), F.asc("tag")], k)
    return top.select("cluster", "rank", "tag", "count")


def cluster_profiles(assigned: DataFrame, k: int = TOP_TAGS, prefix: str = "") -> DataFrame:
    """Per cluster: raw counter sums, row count and the top tags as a ranked
    list of ``(tag, count)``.  Counters (read from ``prefix + counter``) are
    summed before any explode."""
    sums = assigned.groupBy("cluster").agg(
        *[F.sum(prefix + c).cast("bigint").alias(c) for c in COUNTERS], F.count(F.lit(1)).alias("videos")
    )
    tops = ranked_list(cluster_top_tags(assigned, k), ["cluster"], ["tag", "count"], "tags")
    joined = sums.join(tops, "cluster", "left")
    empty = F.array().cast("array<struct<tag:string,count:bigint>>")
    return joined.select("cluster", *COUNTERS, "videos", F.coalesce("tags", empty).alias("tags"))


PROFILE_DOCUMENT_SCHEMA = (
    "cluster int, " + ", ".join(f"`{c}` bigint" for c in COUNTERS) + ", tag map<string,bigint>"
)


def profiles_to_documents(profiles: DataFrame) -> DataFrame:
    """``(cluster, document)``: each profile as a JSON object with a tag map."""
    tag_map = F.map_from_entries(F.transform("tags", lambda s: F.struct(s["tag"], s["count"])))
    doc = F.to_json(F.struct(F.col("cluster"), *[F.col(c) for c in COUNTERS], tag_map.alias("tag")))
    return profiles.select("cluster", doc.alias("document"))


def documents_to_profiles(documents: DataFrame) -> DataFrame:
    """Parse profile documents back into ``(cluster, counters, tag map)``."""
    parsed = documents.select(F.from_json("document", PROFILE_DOCUMENT_SCHEMA).alias("p"))
    return parsed.select("p.cluster", *[F.col("p." + c).alias(c) for c in COUNTERS], "p.tag")
