"""Document operators against brute force, round trips and odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import tempfile
import textwrap
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tagpulse.llm import byte_bpe, jaccard_join, language_id, license_scan, ngram_quality, packing
from tagpulse.llm import pairwise_quality, signatures, toxicity

ODD = [None, "", " \n\t", "a", "Ünïcode ½ 日本語", "x " * 3000, "a b c d e a b c d e", "<|endoftext|>", "same text", "same text"]
# The extra columns have names that operators use for their own results.
SCHEMA = "doc_id long, text string, lang string, score double, ids string, part int"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, None, None, None, None) for i, t in enumerate(ODD)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_byte_bpe_equals_tiktoken_and_decodes(spark, odd, nothing, tokenizer_dir):
    import tiktoken

    pick = random.Random(1)
    letters = "aAbÉé'.,! \n\t1²ßK s\x1c\x85\xa0　日"
    texts = [*ODD, "a" * 5000, *("".join(pick.choices(letters, k=pick.randrange(40))) for _ in range(500))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    ranks = byte_bpe.read_ranks(os.path.join(tokenizer_dir, byte_bpe.RANK_FILE))
    known = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    coded = byte_bpe.encode_documents(docs, tokenizer_dir)
    for row in byte_bpe.decode_documents(coded, tokenizer_dir).collect():
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == known.encode_ordinary(text)
        assert bytes(row["decoded"]).decode() == text
    both = byte_bpe.encode_and_decode(docs, tokenizer_dir)
    assert both.collect() == byte_bpe.decode_documents(coded, tokenizer_dir).collect()
    assert byte_bpe.encode_documents(odd, tokenizer_dir).count() == len(ODD)
    assert byte_bpe.decode_documents(byte_bpe.encode_documents(nothing, tokenizer_dir), tokenizer_dir).count() == 0


def test_packing_keeps_every_token(odd, nothing, tokenizer_dir):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(tokenizer_dir, packing.TOKENIZER_FILE))
    whole.encode_special_tokens = True
    rows = packing.pack_documents(odd, tokenizer_dir, capacity=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for row in rows:
        by_doc[row["doc_id"]].append(row)
        by_sequence[row["sequence_id"]].append((row["offset"], row["length"]))
    for doc_id, text in enumerate(ODD):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        start = 0
        for piece in sorted(by_doc[doc_id], key=lambda r: r["start"]):
            assert piece["start"] == start and piece["doc_tokens"] == len(ids)
            start += piece["length"]
            assert piece["ids_crc32"] == zlib.crc32(ids[piece["start"] : start].tobytes())
        assert start == len(ids)
    for spans in by_sequence.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack_documents(nothing, tokenizer_dir).count() == 0


def test_sum_of_squares_fills_sequences():
    pick = random.Random(3)
    packer, total = packing.Packer(100, open_sequences=50), 0
    for doc_id in range(3000):
        size = pick.randrange(1, 130)
        total += size
        packer.add(doc_id, np.arange(size, dtype="<u4"))
    assert len(packer.finish()) == -(-total // 100)


def _shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(found[i : i + words]) for i in range(len(found) - words + 1)) or frozenset(
        [tuple(found)] if found else []
    )


@pytest.mark.parametrize(("words", "threshold"), [(3, 0.9), (5, 0.8)])
def test_jaccard_join_loses_no_link(spark, words, threshold):
    pick = random.Random(words)
    texts = list(ODD)
    for _ in range(25):
        base = [f"w{pick.randrange(400)}" for _ in range(pick.choice((4, 12, 60, 250)))]
        for _ in range(8):
            copy = list(base)
            for _ in range(pick.randrange(1 + len(base) // 25)):
                copy[pick.randrange(len(copy))] = f"w{pick.randrange(400)}"
            texts.append(" ".join(copy))
    sets = [_shingles(t, words) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and len(a & b) >= threshold * len(a | b) - 1e-9:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.link_documents(docs, words, threshold).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_similar_short_sets_share_enough_signatures():
    pick = np.random.default_rng(4)
    for _ in range(2000):
        longer = pick.integers(0, 1 << 63, 5, np.uint64)
        (first, least), (second, other) = (signatures.signatures(np.sort(s), 0.8) for s in (longer, longer[:4]))
        assert len(np.intersect1d(first, second)) >= max(least, other)


def test_base_counts_equal_brute_force(odd, nothing):
    for row in ngram_quality.base_counts(odd).collect():
        text = ODD[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)} if len(words) < 99 else range(3000)
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
    ratios = ngram_quality.likelihood_ratios(odd, nothing)
    assert not any(row["kept"] for row in ngram_quality.judge(odd, ratios).where("n_words < 10").collect())
    assert ngram_quality.judge(nothing, ratios).count() == 0


@pytest.fixture(scope="module")
def labelled(spark):
    """Clean, junk and insulting texts in two invented languages."""
    pick, rows = random.Random(5), []
    vocabularies = {"aa": "alo beru kima tolen sata miru".split(), "bb": "xchu zwirk prolz grint vlax drunz".split()}
    for i in range(600):
        lang = pick.choice(("aa", "bb"))
        words = pick.choices(vocabularies[lang], k=40)
        good, toxic = int(i % 5 > 0), int(i % 3 == 0)
        if toxic:
            for at in pick.sample(range(40), 3):
                words[at] = pick.choice(("blorgface", "snuzzle"))
        if not good:
            words = [w.upper() + "###" for w in words]
        rows.append((i, " ".join(words) + ".", lang, good, toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int")


def test_models_on_held_out_rows(labelled, odd, nothing):
    train, test = labelled.where("doc_id % 4 > 0"), labelled.where("doc_id % 4 = 0")
    truth = {r["doc_id"]: r for r in test.collect()}
    model = language_id.train(train)
    assert all(r["lang_pred"] == truth[r["doc_id"]]["lang"] for r in language_id.identify(test, model).collect())
    ranking = pairwise_quality.train(train, train)
    right = [(r["score"] >= 0.3) == truth[r["doc_id"]]["quality"] for r in pairwise_quality.score(test, ranking).collect()]
    assert np.mean(right) > 0.97
    grammar = toxicity.train(train, train)
    right = [(r["score"] >= 0.7) == truth[r["doc_id"]]["toxic"] for r in toxicity.score(test, grammar).collect()]
    assert np.mean(right) > 0.97
    for scored in (language_id.identify(odd, model), pairwise_quality.score(odd, ranking), toxicity.score(odd, grammar)):
        assert len(rows := scored.collect()) == len(ODD) and all(0 <= r["score"] <= 1 for r in rows)
    assert {r["lang_pred"] for r in language_id.identify(odd, model).where("doc_id < 3").collect()} == {"und"}
    # nothing to learn from, nothing to judge
    assert language_id.identify(odd, language_id.train(nothing)).where("lang_pred <> 'und'").count() == 0
    assert toxicity.score(nothing, grammar).count() == 0


def test_toxicity_sample_keeps_the_mix_of_classes(spark):
    # a quarter of the texts with a threat are toxic, whatever the sample's size
    rows = [(i, "They will destroy it." if i % 10 < 4 else "A quiet day.", int(i % 10 == 0)) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    for sample_docs in (2000, 100):
        grammar = toxicity.train(docs, docs, sample_docs)
        threat = toxicity.score(docs.where("doc_id = 1"), grammar).first()["score"]
        assert abs(threat - 0.25) < 0.1, sample_docs


def test_grammar_tells_denied_and_aimed_insults():
    lexicon = toxicity.Lexicon({"fool": toxicity.INSULT, "you": toxicity.TARGET, "not": toxicity.NEGATION})
    names = list(toxicity.FINDINGS)
    for text, kind in (("A fool.", "insult"), ("You fool!", "aimed insult"), ("He is not a fool", "denied"), ("Not now. A fool", "insult"), ("A fool!!!", "insult")):
        assert toxicity.findings(text, lexicon) == [int(n == kind) for n in names], text


def test_licences(spark, odd):
    notice = "Released under the MIT License."
    rows = [(1, f"some text\n{notice}\nmore text"), (2, "  released UNDER the mit-license"), (3, "the MIT museum"), (4, None)]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["license"], r["similarity"]) for r in found} == {(1, "MIT", 1.0), (2, "MIT", 1.0)}
    assert license_scan.scan_licenses(odd).count() == 0


def test_licences_across_and_inside_lines(spark):
    apache, mit = license_scan.TEMPLATES[1][1], license_scan.TEMPLATES[4][1]
    wrapped = "Copyright (c) the authors\n\n" + textwrap.fill(mit, 70) + "\n\nThe above copyright notice shall be included."
    header = '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file.\n'
    rows = [
        (1, wrapped),
        (2, header + textwrap.indent(textwrap.fill(apache, 70), "# ")),
        (3, "Our tools are free. Released under the MIT License. Have fun with them."),
        (4, f"{wrapped}\n{wrapped}"),
        (5, " ".join(mit.split()[:40])),
    ]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in found} == {(1, "MIT", 1.0, 1), (2, "Apache-2.0", 1.0, 2), (3, "MIT", 1.0, 1), (4, "MIT", 1.0, 2)}


def test_licences_of_one_family_keep_their_names(spark):
    by_name = {name: text for name, text in license_scan.TEMPLATES}  # the longest notice of each comes last
    names = ["GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "BSD", "BSD-2-Clause", "BSD-3-Clause"]
    rows = [(name, f"Copyright the authors.\n{textwrap.fill(by_name[name], 60)}\nThe rest of the file.") for name in names]
    rows.append(("both", f"{by_name['GPL-2.0']} Some parts differ from that. {by_name['AGPL-3.0']}"))
    rows.append(("short", "This work is licensed under the GNU General Public License, version 2."))
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    expected = {(name, name) for name in names} | {("both", "GPL-2.0"), ("both", "AGPL-3.0"), ("short", "GPL-2.0")}
    assert {(r["doc_id"], r["license"]) for r in found} == expected
    assert all(r["similarity"] == 1 and r["n_passages"] == 1 for r in found)


def test_licences_of_an_empty_table_and_of_repeated_rows(spark):
    schema = "doc_id long, text string, license string, passages int"
    assert license_scan.scan_licenses(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "Released under the MIT License.", "x", 3)] * 2
    assert [tuple(r) for r in license_scan.scan_licenses(spark.createDataFrame(rows, schema)).collect()] == [(1, "MIT", 1.0, 2)]


def test_licence_words_far_apart_or_repeated_many_times(spark):
    template = "alpha beta gamma delta epsilon zeta"
    stretched = "alpha beta gamma" + " gamma" * 200 + " delta epsilon zeta"  # one more distinct pair than the template
    rows = [(1, stretched), (2, template + " alpha beta" * 3000), (3, "alpha beta " * 3000)]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), [("T", template)], 0.9).collect()
    assert {(r["doc_id"], round(r["similarity"], 6)) for r in found} == {(1, round(10 / 11, 6)), (2, 1.0)}


def test_best_licence_passage_equals_brute_force(spark):
    pick = random.Random(8)
    template = [pick.choice("abcdefgh") for _ in range(14)]
    texts = []
    for _ in range(150):
        words = list(template)
        for _ in range(pick.randrange(4)):
            words[pick.randrange(14)] = pick.choice("abcdxyz")
        texts.append([*pick.choices("abcx", k=pick.randrange(6)), *words, *pick.choices("abcx", k=pick.randrange(6))])
    wanted, truth = set(zip(template, template[1:])), {}
    for doc_id, words in enumerate(texts):
        runs = [set(zip(words[a:b], words[a + 1 : b])) for b in range(len(words) + 1) for a in range(b)]
        best = max(2 * len(run & wanted) / (len(run) + len(wanted)) for run in runs)
        if best >= 0.8:
            truth[doc_id] = pytest.approx(best)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = license_scan.scan_licenses(docs, [("T", " ".join(template))], 0.8).collect()
    assert 20 < len(truth) < 150 and {r["doc_id"]: r["similarity"] for r in found} == truth
