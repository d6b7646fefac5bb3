"""Partition and round helpers, and the single-pass forms of the daily
summary, graph size and isolated tags against their plain forms."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagpulse.functions.lineage import RoundKeeper
from tagpulse.functions.partitioning import spread
from tagpulse.operators import graph as G
from tagpulse.operators import rollups as R

SCHEMA = (
    "av_num bigint, title string, tag array<string>, time string, view bigint, barrage bigint, "
    "like bigint, coin bigint, collect bigint, share bigint, comment bigint"
)


def _videos(spark, rows):
    return spark.createDataFrame(
        [(i, "t", tags, time, 1, 0, 0, 0, 0, 0, 0) for i, (tags, time) in enumerate(rows)], SCHEMA
    )


def test_spread_deals_rows_only_when_asked(spark):
    df = spark.range(0, 1000, numPartitions=1)
    assert spread(df) is df
    spread_out = spread(df, 7)
    assert spread_out.rdd.getNumPartitions() == 7
    assert sorted(r.id for r in spread_out.collect()) == list(range(1000))


def test_round_keeper_checkpoints_and_probes(spark):
    keeper = RoundKeeper(every=2)
    df = spark.range(10)
    for i in range(5):
        df, total = keeper.keep(df.select((F.col("id") + 1).alias("id")), lambda d: d.agg(F.sum("id")).collect()[0][0])
        assert total == sum(range(10)) + 10 * (i + 1)
    keeper.release()
    assert keeper.rounds == 5


def test_daily_summary_ranks_ties_and_keeps_untagged_days(spark):
    # Day 1 has twelve tags with distinct counts plus a tie; day 2 only untagged videos.
    rows = [([f"t{j:02d}" for j in range(i + 1)], "2020-01-01 10:00:00") for i in range(12)]
    rows += [(["tie_b", "tie_a"], "2020-01-01 11:00:00"), ([], "2020-01-02 00:00:00"), ([], "2020-01-02 01:00:00")]
    got = {r["day"]: (r["videos"], list(r["tags"])) for r in R.daily_summary(_videos(spark, rows)).collect()}
    assert got["2020-01-02"] == (2, [])
    videos, tags = got["2020-01-01"]
    assert videos == 13
    assert tags == [f"t{j:02d}" for j in range(10)]


def test_daily_summary_counts_a_day_with_fewer_tags_than_k(spark):
    rows = [(["b", "a", "b"], "2020-03-01 00:00:00"), (["a"], "2020-03-01 09:00:00")]
    got = R.daily_summary(_videos(spark, rows)).collect()
    assert [(r["day"], r["videos"], list(r["tags"])) for r in got] == [("2020-03-01", 2, ["a", "b"])]


@pytest.mark.parametrize(
    "rows",
    [
        [(["a", "B", "b"], "2020-01-01 00:00:00"), (["solo"], "2020-01-02 00:00:00"), ([], "2020-01-02 00:00:00")],
        [(["x", "y", "z"], "2020-01-01 00:00:00"), (["Y", "y"], "2020-01-01 00:00:00"), (["q", "Q"], "2020-01-01 00:00:00")],
    ],
)
def test_pair_forms_match_edge_forms(spark, rows):
    docs = _videos(spark, rows)
    vertices = docs.select(F.explode(F.transform("tag", F.lower)).alias("tag")).distinct()
    edges = G.tag_edges(docs)
    pairs = G.linked_pairs(docs)
    assert G.graph_size_from_pairs(pairs).collect() == G.graph_size(vertices, edges).collect()
    one_pass = sorted(r["tag"] for r in G.isolated_from_pairs(pairs).collect())
    plain = sorted(r["tag"] for r in G.isolated_tags(vertices, edges).collect())
    assert one_pass == plain


def test_page_rank_stops_at_the_round_cap(spark):
    docs = _videos(spark, [(["a", "b", "c"], "2020-01-01 00:00:00")])
    vertices = docs.select(F.explode("tag").alias("tag")).distinct()
    with pytest.raises(G.NotConverged):
        G.page_rank(vertices, G.tag_edges(docs), max_rounds=2)
