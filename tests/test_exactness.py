"""Results that must not depend on size limits, storage or the machine's locale."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tagpulse.functions.json_records import with_parsed_fields
from tagpulse.functions.records import RECORD_SCHEMA, fold_tag
from tagpulse.operators import graph
from tagpulse.operators.features import train_test_split
from tagpulse.operators.filters import engaged_videos
from tagpulse.operators.rollups import tag_hotness
from tagpulse.plans.jobs import run_bulk_normalize

MOST = 2**63 - 1


def test_counters_near_the_bigint_limit(spark):
    rows = [(1, "t", MOST, MOST, MOST, MOST, MOST, MOST, MOST, "2020-01-01 00:00:00", ["a"])]
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    assert engaged_videos(df).count() == 1
    assert tag_hotness(df).collect()[0]["hot"] == float(43 * MOST) / 10


def test_split_is_the_same_for_any_partitioning(spark):
    rows = [(i % 400, "t", i % 7, 1, 0, 0, 0, 0, 0, "2020-01-01 00:00:00", ["a"]) for i in range(2800)]
    df = spark.createDataFrame(rows * 2, RECORD_SCHEMA)
    splits = [
        Counter(map(tuple, train_test_split(df.repartition(n), 3).select("av_num", "view", "part").collect()))
        for n in (2, 7)
    ]
    assert splits[0] == splits[1]
    # some pairs of equal rows are parted
    assert any(n == 1 for n in splits[0].values())


def test_number_with_a_line_break_is_rejected(spark):
    line = (
        '{"av_num":"12\\n","title":"t","view":1,"barrage":1,"like":1,"coin":1,"collect":1,"share":1,"comment":1,'
        '"time":"2020-01-01 00:00:00","tag":["a"]}'
    )
    df = spark.createDataFrame([("f", 1, line), ("f", 2, line.replace("\\n", ""))], "file_name string, line_no long, value string")
    found = {r["line_no"]: r["error"] for r in with_parsed_fields(df).collect()}
    assert found[1] is not None and found[2] is None


def test_tags_fold_like_unicode_says(spark):
    df = spark.createDataFrame([("VIPé",), ("VIP",), ("ÀB",)], "tag string")
    assert [r[0] for r in df.select(fold_tag(F.col("tag"))).collect()] == ["vipé", "vip", "àb"]


def test_bulk_load_without_an_accepted_line(spark, scratch_dir):
    path = f"{scratch_dir}/lines"
    spark.createDataFrame([("f", 1, "this is no JSON line")], "file_name string, line_no long, value string").write.parquet(path)
    assert run_bulk_normalize(spark, path, f"{scratch_dir}/store").count() == 0


def test_long_chain_of_tags_is_one_component(spark):
    tags = [f"t{i:04d}" for i in range(2000)]
    vertices = spark.createDataFrame([(t,) for t in [*tags, "alone"]], "tag string")
    edges = spark.createDataFrame(list(zip(tags, tags[1:])), "src string, dst string")
    found = {r["tag"]: r["component"] for r in graph.connected_components(vertices, edges).collect()}
    assert found == {**dict.fromkeys(tags, "t0000"), "alone": "alone"}
