"""Hard negatives, source mixes and token alignment against brute force, on
rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagpulse.llm import alignment, hard_negatives, mixing


def _mined(rows, positives=5, negatives=10):
    """All anchors with an id divisible by 10, by comparing all rows."""
    out = set()
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        ranked = sorted((-int(v @ vector), i, other) for i, other, v in rows if i != anchor)
        same = [(i, -s) for s, i, other in ranked if other == label][:positives]
        for positive, score in same:
            inside = [(i, -s) for s, i, other in ranked if other != label and 30 * score <= -100 * s <= 90 * score]
            out |= {(anchor, positive, k + 1, i, score, s) for k, (i, s) in enumerate(inside[:negatives])}
    return out


@pytest.mark.parametrize("shard_rows", [40, 1 << 16])
def test_hard_negatives_equal_brute_force(spark, shard_rows):
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(6, 11))
    vectors = centres[pick.integers(0, 6, 400)] + pick.normal(size=(400, 11)) * 0.5
    vectors[50:90] = vectors[50]  # many copies, so scores tie
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors = vectors.astype(np.float32)
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(vectors)]
    odd = [(500, None, 1), (510, [float("nan")] * 11, 1), (520, [None] * 11, 1), (530, rows[0][1], None), (None, rows[0][1], 1)]
    docs = spark.createDataFrame([*rows, *rows[:5], *odd], "vec_id long, embedding array<float>, label int").withColumn("score", F.lit(1))
    found = hard_negatives.mine(docs, F.col("vec_id") % 10 == 0, shard_rows=shard_rows).collect()
    scaled = [(i, label, np.floor(np.array(v, float) * 256)) for i, v, label in rows]
    assert len(found) == len(set(found)) and set(map(tuple, found)) == _mined(scaled)


def test_hard_negatives_of_nothing_and_of_short_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert hard_negatives.mine(spark.createDataFrame([], schema), F.lit(True)).count() == 0
    # a shorter vector goes on with zeros; an empty one scores 0
    rows = [(0, [1.0, 0.0, 0.0], 1), (1, [1.0], 1), (2, [0.5, 0.5], 2), (3, [], 2)]
    found = hard_negatives.mine(spark.createDataFrame(rows, schema), F.col("vec_id") == 0).collect()
    assert list(map(tuple, found)) == [(0, 1, 1, 2, 256 * 256, 128 * 256)]


def _targets(sizes, weights, share, most):
    """Targets by giving the excess to the others until no source has too much."""
    wanted, full = share * sum(sizes), set()
    while True:
        left = wanted - sum(most * sizes[k] for k in full)
        free = sum(weights[k] for k in range(len(sizes)) if k not in full)
        out = [most * s if k in full else left * weights[k] / free for k, s in enumerate(sizes)]
        over = {k for k, s in enumerate(sizes) if k not in full and out[k] > most * s}
        if not over or len(full | over) == len(sizes):
            return out
        full |= over


def test_mix_meets_its_targets(spark):
    pick = random.Random(4)
    rows = []
    for i in range(6000):
        # one source holds half of all rows, one has no words at all
        source = pick.choice(["big"] * 5 + ["Z", "é", "", None, "empty"])
        size = 0 if source == "empty" else min(400, int(pick.paretovariate(1)))
        rows.append((i, " \t".join(["w"] * size) if size else pick.choice([None, "", " \n"]), source, "x"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    found = mixing.mix(docs, (3, 1, 2)).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(6000))
    size = Counter()
    for _, text, source, _ in rows:
        size[source] += len((text or "").split())
    names = sorted((s for s in size if s is not None), key=lambda s: s.encode()) + [None]
    wanted = dict(zip(names, _targets([size[s] for s in names], [(3, 1, 2)[k % 3] for k in range(len(names))], 1.5, 2)))
    taken = Counter()
    for r in found:
        assert 0 <= r["copies"] <= 2 and r["source_size"] == size[r["source"]]
        assert r["target"] == pytest.approx(wanted[r["source"]])
        taken[r["source"]] += r["copies"] * r["size"]
    assert all(abs(taken[s] - wanted[s]) <= 800 for s in names), (taken, wanted)
    # the draw doesn't depend on how rows are stored
    again = mixing.mix(docs.repartition(7), (3, 1, 2)).collect()
    assert sorted(found) == sorted(again)
    copies = mixing.repeated(spark.createDataFrame(found[:1000]))
    assert copies.count() == sum(r["copies"] for r in found[:1000])


def test_mix_of_nothing_and_of_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "s")] * 10 + [(None, "a b", "t")], "doc_id long, text string, source string")
    assert mixing.mix(docs.limit(0), (1,)).count() == 0
    # 22 words times 1.5, of which the small source can take 4
    by_source = mixing.mix(docs, (1, 1)).groupBy("source").agg(F.sum("copies")).collect()
    assert dict(by_source)["t"] == 2 and abs(dict(by_source)["s"] - 14.5) < 1


def _aligned(text, first, second, bytes_a, bytes_b):
    """Ids, links and groups of one text by walking along both token lists."""
    a = first.encode(" " + text, add_special_tokens=False).ids if text else []
    b = second.encode(text) if text else []
    whole = (" " + (text or "")).encode()
    if b"".join(bytes_a[k] for k in a) != whole or b"".join(bytes_b[k] for k in b) != whole:
        return [], [], [], []
    spans = []
    for ids, known in ((a, bytes_a), (b, bytes_b)):
        ends = np.cumsum([len(known[k]) for k in ids]).tolist()
        spans.append(list(zip([0, *ends], ends, ids)))
    links = [(x[2], y[2]) for x in spans[0] for y in spans[1] if max(x[0], y[0]) < min(x[1], y[1])]
    shared = sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]})
    groups = ["|".join(",".join(str(k) for s, _, k in side if low <= s < high) for side in spans) for low, high in zip([0, *shared], shared)]
    return a, b, links, groups


def test_alignment_equals_brute_force(spark, tokenizer_dir):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(tokenizer_dir, alignment.FIRST_FILE))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, alignment.SECOND_FILE))
    bytes_a = alignment.ByteLevelIds(os.path.join(tokenizer_dir, alignment.FIRST_FILE)).tokens.to_pylist()
    bytes_b = alignment.WordPieceIds(os.path.join(tokenizer_dir, alignment.SECOND_FILE)).tokens.to_pylist()
    pick = random.Random(6)
    letters = ["the", "ing", "aA", "É", "'s", ".", ",", "!", " ", " ", "  ", "\n", "\t", "12", "日本", "🙂", "\xa0", "<s>", "<|endoftext|>", "▁", "\0", "://"]
    texts = [None, "", " ", "▁", "a" * 3000, "word " * 3000, *("".join(pick.choices(letters[:-3] if k % 9 else letters, k=pick.randrange(1, 30))) for k in range(400))]
    texts += texts[6:20]
    truth = [_aligned(t, first, second, bytes_a, bytes_b) for t in texts]
    counts = Counter(link for *_, links, _ in truth for link in links)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, pairs int").repartition(5)
    found = {r["doc_id"]: tuple(r)[1:] for r in alignment.score_alignment(docs, tokenizer_dir).collect()}
    for i, (a, b, links, groups) in enumerate(truth):
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        n_best = sum(counts[link] == best[link[1]] for link in links)
        assert found[i] == (len(a), len(b), len(groups), len(links), n_best, sum(counts[link] for link in links), digest), texts[i]
    assert sum(not a for a, *_ in truth) > 3
    assert alignment.score_alignment(docs.limit(0), tokenizer_dir).count() == 0


def test_rare_pairs_are_joined_too(spark, tokenizer_dir, monkeypatch):
    docs = spark.createDataFrame([(1, "some words and some more"), (1, "words"), (None, "more")], "doc_id long, text string")
    whole = sorted(map(str, alignment.score_alignment(docs, tokenizer_dir).collect()))
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", 2)
    assert sorted(map(str, alignment.score_alignment(docs, tokenizer_dir).collect())) == whole
