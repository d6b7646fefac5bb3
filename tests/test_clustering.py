"""Features and clustering: DuckDB comparisons, golden values and laws."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from oracle import assert_same_rows, duckdb_connection
from pyspark.sql import functions as F

from tagpulse.operators import features as FT
from tagpulse.plans import clustering

CASES = [
    (clustering.counter_totals, clustering.COUNTER_TOTALS_SQL),
    (clustering.counter_rates, clustering.COUNTER_RATES_SQL),
    (clustering.engagement_shares, clustering.ENGAGEMENT_SHARES_SQL),
    (clustering.emphasized_shares, clustering.EMPHASIZED_SHARES_SQL),
    (clustering.emphasized_shares_constant, clustering.EMPHASIZED_SHARES_CONSTANT_SQL),
    (clustering.engagement_features, clustering.ENGAGEMENT_FEATURES_SQL),
    (clustering.assign_clusters, clustering.ASSIGN_CLUSTERS_SQL),
    (clustering.centre_cost_given_centres, clustering.CENTRE_COST_GIVEN_CENTRES_SQL),
    (clustering.cluster_tag_frequencies, clustering.CLUSTER_TAG_FREQUENCIES_SQL),
    (clustering.cluster_top_tags, clustering.CLUSTER_TOP_TAGS_SQL),
    (clustering.cluster_profiles, clustering.CLUSTER_PROFILES_SQL),
    (clustering.cluster_profile_read_back, clustering.CLUSTER_PROFILE_READ_BACK_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_clustering_query_matches_sql(spark, small_root, query, sql):
    con = duckdb_connection(small_root)
    assert_same_rows(query(spark, small_root), con, sql, maps=("tag",))


BANDS = [
    FT.Band(None, 0.1, 0.0, 0),
    FT.Band(0.1, 0.35, 3.0, 400),
    FT.Band(0.35, 0.65, 4.0, 500),
    FT.Band(0.65, 0.8, 5.0, 600),
    FT.Band(0.8, None, 10.0, 1000),
]


def test_fixture_features(spark):
    totals = FT.CounterTotals((230, 15, 41, 10, 15, 4, 4), 319)
    rows = [(3, 10, 5, 0, 5, 0, 0, 1)]
    df = spark.createDataFrame(rows, "av_num bigint, view bigint, barrage bigint, like bigint, coin bigint, collect bigint, share bigint, comment bigint")
    got = FT.features_of(df, totals, BANDS).collect()[0]
    assert got["view"] == pytest.approx(0.0)
    assert got["like_coin"] == pytest.approx(0.533333, abs=1e-6)
    assert got["collect"] == pytest.approx(0.0)
    assert got["share"] == pytest.approx(0.0)
    assert got["comment_barrage"] == pytest.approx(0.466667, abs=1e-6)


def test_band_edges(spark):
    df = spark.createDataFrame([(1, 0.1), (2, 0.35), (3, 0.65), (4, 0.8), (5, 1.0), (6, None)], "av_num bigint, r double")
    shares = df.select("av_num", *[F.col("r").alias("r_" + c) for c in ("view", "barrage", "like", "coin", "collect", "share", "comment")])
    got = {r["av_num"]: r["e_view"] for r in FT.emphasize(shares, BANDS).collect()}
    assert got[1] == pytest.approx(0.0)
    assert got[2] == pytest.approx(1.05)
    assert got[3] == pytest.approx(2.6)
    assert got[4] == pytest.approx(4.0)
    assert got[5] == pytest.approx(10.0)
    assert got[6] is None


def test_zero_counter_gives_null_rate_and_finite_shares(spark):
    rows = [(1, 10, 1, 2, 3, 4, 0, 5), (2, 5, 0, 1, 1, 0, 0, 2)]
    df = spark.createDataFrame(rows, "av_num bigint, view bigint, barrage bigint, like bigint, coin bigint, collect bigint, share bigint, comment bigint")
    rates = FT.counter_rates(FT.counter_sums(df)).collect()[0]
    assert rates["rate_share"] is None
    shares = FT.engagement_shares(df, FT.collect_totals(df)).collect()
    for r in shares:
        vals = [r["r_" + c] for c in ("view", "barrage", "like", "coin", "collect", "share", "comment")]
        assert all(math.isfinite(v) for v in vals)
        assert sum(vals) == pytest.approx(1.0)


def test_split_proportions_and_determinism(spark, small_root):
    a = clustering.train_test_split(spark, small_root)
    n = a.count()
    test_rows = a.where("part = 'test'").count()
    assert abs(test_rows - n / 9) <= 4 * math.sqrt(8 * n / 81)
    b = clustering.train_test_split(spark, small_root)
    assert sorted(a.collect()) == sorted(b.collect())


def test_fitted_centres_laws(spark, small_root):
    fit, table, _ = clustering.fitted(spark, small_root)
    assert 1 <= len(fit.centres) <= 25
    for c in fit.centres:
        assert all(-1e-9 <= x <= 1 + 1e-9 for x in c)
        assert sum(c) == pytest.approx(1.0, abs=1e-6)
    assert fit.train_cost >= 0
    # the fit has the rows that the split gives, and no others
    parts = Counter(map(tuple, clustering.train_test_split(spark, small_root).collect()))
    features = clustering.engagement_features(spark, small_root)
    bare = {r["av_num"] for r in features.where("view is null").collect()}
    assert Counter(map(tuple, table.select("av_num", "part").collect())) == Counter({k: n for k, n in parts.items() if k[0] not in bare})
    assert fit.train_rows == table.where("part = 'train'").count()
    # by brute force: the mean distance to the nearest centre
    points = np.array([[r[f] for f in FT.FEATURES] for r in table.where("part = 'train'").collect()])
    away = ((points[:, None] - np.array(fit.centres)[None]) ** 2).sum(-1).min(1)
    assert fit.train_cost == pytest.approx(away.mean())
    cost = clustering.holdout_cost(spark, small_root).collect()[0]["cost"]
    assert cost is None or 0 <= cost <= 2


def test_model_round_trip_is_stable(spark, small_root):
    rows = clustering.cluster_model_round_trip(spark, small_root)
    assert rows.count() > 0
    assert rows.where("cluster_before <> cluster_after").count() == 0


def test_profile_documents_parse_back(spark, small_root):
    import json

    docs = clustering.cluster_profile_documents(spark, small_root).collect()
    profiles = {r["cluster"]: r for r in clustering.cluster_profiles(spark, small_root).collect()}
    for d in docs:
        doc = json.loads(d["document"])
        p = profiles[d["cluster"]]
        assert doc["view"] == p["view"]
        assert doc["tag"] == {t["tag"]: t["count"] for t in p["tags"]}


def test_profile_sums_equal_scored_rows(spark, small_root):
    profiles = clustering.cluster_profiles(spark, small_root)
    sums = profiles.agg(F.sum("view"), F.sum("videos")).collect()[0]
    assigned = clustering.given_assignment(spark, small_root)
    direct = assigned.agg(F.sum("x_view"), F.count(F.lit(1))).collect()[0]
    assert tuple(sums) == tuple(direct)


def test_count_scan_does_not_depend_on_other_counts(spark, small_root):
    both = {r["k"]: tuple(r) for r in clustering.cluster_count_scan(spark, small_root, (3, 25)).collect()}
    [alone] = clustering.cluster_count_scan(spark, small_root, (25,)).collect()
    assert both[25] == tuple(alone)
    fit, table, _ = clustering.fitted(spark, small_root)
    assert both[25][1] == fit.train_cost
    spread = sum(table.where("part = 'train'").select(*[F.var_pop(f) for f in FT.FEATURES]).first())
    assert both[25][1] <= both[3][1] <= spread and 0 <= both[3][2] <= 2


HUGE = "av_num bigint, title string, view bigint, barrage bigint, like bigint, coin bigint, collect bigint, share bigint, comment bigint"


def test_totals_beyond_a_bigint(spark):
    rows = [(i, "t", 2**62, 2**62, i, 0, 0, 0, 1) for i in range(3)]
    stored, totals = FT.store_engaged(spark.createDataFrame(rows, HUGE))
    assert totals.sums == (3 * 2**62, 3 * 2**62, 3, 0, 0, 0, 3) and totals.total == sum(totals.sums)
    assert totals == FT.collect_totals(stored)
    rates = FT.counter_rates(FT.counter_sums(stored)).first()
    assert rates["rate_view"] == pytest.approx(2.0) and rates["rate_coin"] is None
    assert FT.features_of(stored, totals, BANDS).where("view is not null").count() == 3
