"""Histories of videos and boards, and merged spellings of tags."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from oracle import assert_same_rows, duckdb_connection

from tagpulse.operators.spellings import spelling_form
from tagpulse.plans import catalogue, history

CASES = [
    (history.video_history_job, history.VIDEO_HISTORY_SQL),
    (history.board_history_job, history.BOARD_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, small_root, query, sql, folder):
    root = os.path.join(os.path.dirname(small_root), folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} dataset")
    assert_same_rows(query(spark, root), duckdb_connection(root), sql)


def test_history_is_the_same_for_any_order_of_documents(spark, scratch_dir):
    def crawl(day, doc_id, title, tags, video=1):
        return (video, dt.datetime(2020, 1, day, 12), doc_id, title, "2019-07", tags)

    docs = [
        crawl(1, "a", "old", ["x"]),
        crawl(2, "b", "old", ["x"]),
        crawl(3, "c", "new", ["x"]),
        crawl(3, "d", "newer", ["x"]),
        crawl(4, "e", "old", ["x"]),
        crawl(5, "f", None, None),
        crawl(6, "g", None, []),
        crawl(2, "h", "other", ["y"], video=2),
    ]
    schema = "av_num long, crawled_at timestamp, doc_id string, title string, time string, tag array<string>"
    expected = {(1, 1, 3, "old", 2), (1, 3, 4, "newer", 1), (1, 4, 5, "old", 1), (1, 5, 6, None, 1), (1, 6, None, None, 1), (2, 2, None, "other", 1)}
    # the last order brings some documents twice
    for number, parts in enumerate(([docs], [docs[4:], docs[:4]], [docs[::2], docs[1::2], docs[2:5]])):
        for part in parts:
            found = history.update_video_history(spark, spark.createDataFrame(part, schema), f"{scratch_dir}/{number}")
        rows = [(r["av_num"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["title"], r["crawls"]) for r in found.collect()]
        assert len(rows) == len(expected) and set(rows) == expected


def test_forms_ignore_case_width_and_spaces_but_not_accents():
    assert {spelling_form(t) for t in ("Vlog", "ＶＬＯＧ", " vlog　", "VLOG")} == {"vlog"}
    assert spelling_form("été") == spelling_form("ÉTÉ") != spelling_form("ete")
    assert spelling_form("Straße \t 1") == "strasse 1" and spelling_form(" \n") == ""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_spellings_equal_brute_force(spark, small_root, folder):
    root = os.path.join(os.path.dirname(small_root), folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} dataset")
    videos, merged, views = Counter(), Counter(), Counter()
    for row in catalogue.latest_video_records(spark, root).select("tag", "view").collect():
        videos.update(set(row["tag"]))
        for form in {spelling_form(t) for t in row["tag"]}:
            merged[form] += 1
            views[form] += row["view"]
    same = defaultdict(list)
    for tag in videos:
        same[spelling_form(tag)].append(tag)
    usual = {form: min(tags, key=lambda t: (-videos[t], t)) for form, tags in same.items()}
    expected = {(t, videos[t], usual[f], merged[f], views[f]) for f, tags in same.items() for t in tags}
    found = [tuple(r) for r in history.tag_spelling_job(spark, root).collect()]
    assert len(found) == len(expected) and set(found) == expected
