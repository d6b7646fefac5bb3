"""Feature and clustering queries over the engaged videos of the raw lines.

Engaged videos are the accepted records whose counters sum to non-zero,
repeated rows kept.  Features follow :mod:`tagpulse.operators.features`;
clusters are either fitted (k-means, k = 25) or given by ``centre_sets``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.lineage import checkpoint_dir, materialize
from tagpulse.functions.records import COUNTERS
from tagpulse.operators import clustering as C
from tagpulse.operators import features as FT
from tagpulse.operators.engagement_model import clustering_model, load_model, save_model
from tagpulse.operators.filters import engaged_videos
from tagpulse.plans.lines import VIDEOS_CTE_SQL
from tagpulse.plans.tables import read_table, videos

SEED = C.DEFAULT_SEED
# Raw counters ride along under an ``x_`` prefix, since three of the five
# feature columns share a counter's name.
_RAW = tuple("x_" + c for c in COUNTERS)

# --- reference SQL -----------------------------------------------------------

_SUM_ALL = " + ".join(f'"{c}"' for c in COUNTERS)

ENGAGED_CTE_SQL = (
    VIDEOS_CTE_SQL.rstrip("\n")
    + ",\neng AS (SELECT * FROM videos WHERE "
    + _SUM_ALL
    + " <> 0),\n"
    "tot AS (SELECT "
    + ", ".join(f'CAST(coalesce(sum("{c}"), 0) AS BIGINT) AS "s_{c}"' for c in COUNTERS)
    + ", CAST(coalesce(sum("
    + _SUM_ALL
    + "), 0) AS BIGINT) AS s_total FROM eng),\n"
    "sh AS (SELECT e.*, "
    + ", ".join(
        f'CASE WHEN t.s_{c} = 0 THEN 0.0 ELSE CAST(e."{c}" AS DOUBLE) / CAST(t.s_{c} AS DOUBLE) * CAST(t.s_total AS DOUBLE) END AS a_{c}'
        for c in COUNTERS
    )
    + " FROM eng e CROSS JOIN tot t),\n"
    "sh2 AS (SELECT *, " + " + ".join(f"a_{c}" for c in COUNTERS) + " AS den FROM sh),\n"
    "shares AS (SELECT av_num, tag, " + ", ".join(f'"{c}"' for c in COUNTERS) + ", "
    + ", ".join(f"CASE WHEN den <> 0 THEN a_{c} / den END AS r_{c}" for c in COUNTERS)
    + " FROM sh2),\n"
    "emph AS (SELECT av_num, tag, " + ", ".join(f'"{c}"' for c in COUNTERS) + ", "
    + ", ".join(
        f"(SELECT s.r_{c} * b.factor FROM share_bands b WHERE (b.lower_excl IS NULL OR s.r_{c} > b.lower_excl) "
        f"AND (b.upper_incl IS NULL OR s.r_{c} <= b.upper_incl)) AS e_{c}"
        for c in COUNTERS
    )
    + " FROM shares s),\n"
    "emph_const AS (SELECT av_num, "
    + ", ".join(
        f"(SELECT b.\"constant\" FROM share_bands b WHERE (b.lower_excl IS NULL OR s.r_{c} > b.lower_excl) "
        f"AND (b.upper_incl IS NULL OR s.r_{c} <= b.upper_incl)) AS e_{c}"
        for c in COUNTERS
    )
    + " FROM shares s),\n"
    "raw5 AS (SELECT av_num, tag, " + ", ".join(f'"{c}" AS x_{c}' for c in COUNTERS) + ", e_view AS f_view, "
    "(e_like + e_coin) / 2.0 AS f_like_coin, e_collect AS f_collect, e_share AS f_share, "
    "(e_barrage + e_comment) / 2.0 AS f_comment_barrage FROM emph),\n"
    "raw5d AS (SELECT *, f_view + f_like_coin + f_collect + f_share + f_comment_barrage AS den FROM raw5),\n"
    "feats AS (SELECT av_num, tag, " + ", ".join(f"x_{c}" for c in COUNTERS) + ", "
    + ", ".join(f"CASE WHEN den <> 0 THEN f_{f} / den END AS \"{f}\"" for f in FT.FEATURES)
    + " FROM raw5d),\n"
    "scored AS (SELECT row_number() OVER () AS rid, * FROM feats WHERE \"view\" IS NOT NULL),\n"
    "dists AS (SELECT s.rid, c.cluster, "
    + " + ".join(f'(s."{f}" - c."{f}") * (s."{f}" - c."{f}")' for f in FT.FEATURES)
    + " AS dist FROM scored s CROSS JOIN centre_sets c),\n"
    "best AS (SELECT rid, cluster, dist FROM dists QUALIFY row_number() OVER (PARTITION BY rid ORDER BY dist, cluster) = 1),\n"
    "assigned AS (SELECT s.*, CAST(b.cluster AS INTEGER) AS cluster, b.dist FROM scored s JOIN best b USING (rid)),\n"
    "cfreq AS (SELECT cluster, tag, count(*) AS \"count\" FROM (SELECT cluster, unnest(tag) AS tag FROM assigned) GROUP BY cluster, tag),\n"
    "ctop AS (SELECT cluster, CAST(row_number() OVER (PARTITION BY cluster ORDER BY \"count\" DESC, tag) AS INTEGER) AS rank, tag, \"count\" "
    "FROM cfreq QUALIFY rank <= 15)\n"
)

COUNTER_TOTALS_SQL = ENGAGED_CTE_SQL + "SELECT " + ", ".join(f's_{c} AS "{c}"' for c in COUNTERS) + ", s_total AS total FROM tot"
COUNTER_RATES_SQL = (
    ENGAGED_CTE_SQL
    + "SELECT "
    + ", ".join(f"CASE WHEN s_{c} <> 0 THEN CAST(s_total AS DOUBLE) / CAST(s_{c} AS DOUBLE) END AS rate_{c}" for c in COUNTERS)
    + " FROM tot"
)
ENGAGEMENT_SHARES_SQL = ENGAGED_CTE_SQL + "SELECT av_num, " + ", ".join(f"r_{c}" for c in COUNTERS) + " FROM shares"
EMPHASIZED_SHARES_SQL = ENGAGED_CTE_SQL + "SELECT av_num, " + ", ".join(f"e_{c}" for c in COUNTERS) + " FROM emph"
EMPHASIZED_SHARES_CONSTANT_SQL = (
    ENGAGED_CTE_SQL + "SELECT av_num, " + ", ".join(f"e_{c}" for c in COUNTERS) + " FROM emph_const"
)
ENGAGEMENT_FEATURES_SQL = (
    ENGAGED_CTE_SQL + "SELECT av_num, " + ", ".join(f'"{f}"' for f in FT.FEATURES) + " FROM feats"
)
ASSIGN_CLUSTERS_SQL = (
    ENGAGED_CTE_SQL + "SELECT av_num, " + ", ".join(f'"{f}"' for f in FT.FEATURES) + ", cluster FROM assigned"
)
CENTRE_COST_GIVEN_CENTRES_SQL = ENGAGED_CTE_SQL + "SELECT avg(dist) AS cost, count(*) AS rows FROM assigned"
CLUSTER_TAG_FREQUENCIES_SQL = ENGAGED_CTE_SQL + "SELECT * FROM cfreq"
CLUSTER_TOP_TAGS_SQL = ENGAGED_CTE_SQL + "SELECT cluster, rank, tag, \"count\" FROM ctop"
CLUSTER_PROFILES_SQL = (
    ENGAGED_CTE_SQL
    + "SELECT a.cluster, "
    + ", ".join(f'CAST(sum(x_{c}) AS BIGINT) AS "{c}"' for c in COUNTERS)
    + ", count(*) AS videos, coalesce((SELECT list({'tag': t.tag, 'count': t.\"count\"} ORDER BY t.rank) FROM ctop t "
    "WHERE t.cluster = a.cluster), []) AS tags FROM assigned a GROUP BY a.cluster"
)
CLUSTER_PROFILE_READ_BACK_SQL = (
    ENGAGED_CTE_SQL
    + "SELECT a.cluster, "
    + ", ".join(f'CAST(sum(x_{c}) AS BIGINT) AS "{c}"' for c in COUNTERS)
    + ", coalesce((SELECT map(list(t.tag ORDER BY t.rank), list(t.\"count\" ORDER BY t.rank)) FROM ctop t "
    "WHERE t.cluster = a.cluster), MAP {}) AS tag FROM assigned a GROUP BY a.cluster"
)

# --- building blocks -------------------------------------------------------------


def engaged(spark: SparkSession, root: str) -> DataFrame:
    return engaged_videos(videos(spark, root))


def _bands(spark: SparkSession, root: str) -> list[FT.Band]:
    return FT.read_bands(read_table(spark, root, "share_bands"))


def with_features(
    rows: DataFrame, totals: FT.CounterTotals, bands: list[FT.Band], carried: tuple[str, ...] = ("av_num",), raw: bool = False
) -> DataFrame:
    """``carried`` and the five features of the rows that have features; with
    ``raw`` also the counters, prefixed with ``x_``."""
    extra = [F.col(c).alias("x_" + c) for c in COUNTERS] if raw else []
    keep = (*carried, *(_RAW if raw else ()))
    return FT.features_of(rows.select(*carried, *extra, *COUNTERS), totals, bands, keep).where(F.col("view").isNotNull())


def split_features(spark: SparkSession, root: str, seed: int = SEED) -> tuple[DataFrame, FT.CounterTotals]:
    """``(av_num, part, features)`` of the engaged videos, written once for the
    passes of a fit, and the counter totals."""
    rows, totals = FT.store_engaged(engaged(spark, root))
    parts = FT.train_test_split(rows, seed)
    return materialize(with_features(parts, totals, _bands(spark, root), ("av_num", "part"))), totals


def fitted(spark: SparkSession, root: str, seed: int = SEED) -> tuple[C.FittedClusters, DataFrame, FT.CounterTotals]:
    table, totals = split_features(spark, root, seed)
    return C.fit_clusters(table.where("part = 'train'"), seed=seed), table, totals


def given_assignment(spark: SparkSession, root: str, *carried: str) -> DataFrame:
    """Engaged videos with features, assigned to the nearest given centre."""
    rows, totals = FT.store_engaged(engaged(spark, root), *carried)
    features = with_features(rows, totals, _bands(spark, root), ("av_num", *carried), raw=True)
    return C.assign_clusters(features, C.read_centres(read_table(spark, root, "centre_sets")))


# --- queries ---------------------------------------------------------------------


def counter_totals(spark: SparkSession, root: str) -> DataFrame:
    """Exact counter sums over engaged videos and their total."""
    return FT.counter_totals(engaged(spark, root))


def counter_rates(spark: SparkSession, root: str) -> DataFrame:
    """Grand total divided by each counter's total."""
    return FT.counter_rates(FT.counter_sums(engaged(spark, root)))


def engagement_shares(spark: SparkSession, root: str) -> DataFrame:
    """Rescaled counter shares per engaged video."""
    return FT.engagement_shares(*FT.store_engaged(engaged(spark, root)))


def emphasized_shares(spark: SparkSession, root: str) -> DataFrame:
    """Shares multiplied by their band's factor."""
    shares = FT.engagement_shares(*FT.store_engaged(engaged(spark, root)))
    return FT.emphasize(shares, _bands(spark, root), "scale")


def emphasized_shares_constant(spark: SparkSession, root: str) -> DataFrame:
    """Shares replaced by their band's constant."""
    shares = FT.engagement_shares(*FT.store_engaged(engaged(spark, root)))
    return FT.emphasize(shares, _bands(spark, root), "constant")


def engagement_features(spark: SparkSession, root: str) -> DataFrame:
    """The five normalised features per engaged video."""
    return FT.features_of(*FT.store_engaged(engaged(spark, root)), _bands(spark, root))


def train_test_split(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Seeded 8:1 split of engaged videos."""
    rows = engaged(spark, root)
    return FT.train_test_split(rows.select("av_num", FT.record_hash(rows).alias("record")), seed).select("av_num", "part")


def fit_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Training row count, centres found and mean training cost."""
    fit, _, _ = fitted(spark, root)
    return spark.createDataFrame(
        [(fit.train_rows, len(fit.centres), fit.train_cost)], "train_rows bigint, centres int, train_cost double"
    )


def cluster_centers(spark: SparkSession, root: str) -> DataFrame:
    """The fitted centres with cluster ids."""
    fit, _, _ = fitted(spark, root)
    return C.centres_table(spark, fit.centres)


def holdout_cost(spark: SparkSession, root: str) -> DataFrame:
    """Mean squared distance of test rows to their nearest fitted centre."""
    fit, table, _ = fitted(spark, root)
    return _mean_distance(table.where("part = 'test'"), fit)


def _mean_distance(features: DataFrame, fit: C.FittedClusters) -> DataFrame:
    """One row ``cost``: the mean squared distance to the nearest fitted centre,
    null if there is no row or no centre."""
    if not fit.centres:
        return features.agg(F.lit(None).cast("double").alias("cost"))
    return C.assign_clusters(features, fit.numbered()).agg(F.avg("dist").alias("cost"))


def cluster_count_scan(spark: SparkSession, root: str, counts: Sequence[int] = tuple(range(5, 51, 5))) -> DataFrame:
    """Mean training and holdout cost for several numbers of centres, to choose
    how many engagement patterns to tell apart.

    The features are worked out once.  Every count is fitted on its own with
    the same split and seed, so its costs don't depend on the other counts.
    """
    table, _ = split_features(spark, root)
    rows = []
    for k in counts:
        fit = C.fit_clusters(table.where("part = 'train'"), k=k)
        rows.append((k, fit.train_cost, _mean_distance(table.where("part = 'test'"), fit).first()["cost"]))
    return spark.createDataFrame(rows, "k int, train_cost double, holdout_cost double")


def assign_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every engaged video with features, labelled with its nearest given centre."""
    return given_assignment(spark, root).select("av_num", *FT.FEATURES, "cluster")


def centre_cost_given_centres(spark: SparkSession, root: str) -> DataFrame:
    """Mean squared distance to the nearest given centre, and rows scored."""
    return C.mean_cost(given_assignment(spark, root))


def cluster_tag_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Tag occurrences per given-centre cluster."""
    return C.cluster_tag_frequencies(given_assignment(spark, root, "tag"))


def cluster_top_tags(spark: SparkSession, root: str) -> DataFrame:
    """The 15 most frequent tags of each cluster."""
    return C.cluster_top_tags(given_assignment(spark, root, "tag"))


def cluster_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Per cluster: counter sums, row count and top tags."""
    return C.cluster_profiles(given_assignment(spark, root, "tag"), prefix="x_")


def cluster_profile_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each cluster profile as one JSON document."""
    return C.profiles_to_documents(C.cluster_profiles(given_assignment(spark, root, "tag"), prefix="x_"))


def cluster_profile_read_back(spark: SparkSession, root: str) -> DataFrame:
    """Profile documents parsed back into typed rows."""
    return C.documents_to_profiles(cluster_profile_documents(spark, root))


def cluster_model_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Save the fitted model, reload it, and label every row with both."""
    rows, totals = FT.store_engaged(engaged(spark, root))
    bands = _bands(spark, root)
    train = with_features(FT.train_test_split(rows, SEED).where("part = 'train'"), totals, bands)
    fit = C.fit_clusters(materialize(train))
    if not fit.centres:
        return spark.createDataFrame([], "av_num bigint, cluster_before int, cluster_after int")
    model = clustering_model(totals, bands, fit.numbered())
    store = f"{checkpoint_dir(spark).rstrip('/')}/models/clusters"
    save_model(spark, model, store, train_rows=fit.train_rows, train_cost=fit.train_cost)
    before = model.transform(rows).select("av_num", *COUNTERS, F.col("cluster").alias("cluster_before"))
    after = load_model(spark, store).transform(before)
    return after.where("cluster is not null").select("av_num", "cluster_before", F.col("cluster").alias("cluster_after"))
