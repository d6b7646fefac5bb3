"""Quality rules: text counts plus a hashed n-gram likelihood ratio.

The base rules look at the words and lines of a text.  The ratio compares how
likely its n-grams (single words and word pairs, hashed to a fixed number of
buckets) are among trusted documents and in the whole corpus.  Its mean over
the n-grams doesn't depend on the text's length, so one threshold serves all
documents.

Everything is a column expression or an aggregation.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.membership import likely_matches

BUCKETS = 10_000
# Least mean log-likelihood ratio, in nats, of a document that is kept.
THRESHOLD = -0.05
WINDOW = 5

SPACE = "[\\x20\\x09-\\x0D]"
SPACE_CHARS = " \t\n\x0b\x0c\r"


def words_of(text: Column) -> Column:
    """The text's words, cut at ASCII white space; none for a null text."""
    inner = F.btrim(text, F.lit(SPACE_CHARS))
    return F.when(F.coalesce(inner, F.lit("")) == "", F.array().cast("array<string>")).otherwise(
        F.split(inner, f"{SPACE}+")
    )


def _buckets(words: Column) -> Column:
    """The buckets of all single words and of all pairs of neighbours."""

    def bucket(*parts: Column) -> Column:
        return F.pmod(F.xxhash64(*parts), F.lit(BUCKETS)).cast("int")

    singles = F.transform(words, lambda w: bucket(w))
    pairs = F.transform(words, lambda w, i: bucket(F.get(words, i - 1), F.lit(" "), w))
    return F.concat(singles, F.slice(pairs, 2, F.greatest(F.size(words) - 1, F.lit(0))))


def base_counts(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` as ``doc_id``, ``words`` and the counts of the
    base rules: ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a
    word that equal an earlier one) and ``n_repeat_words`` (words inside a
    window of five words that occurs at least twice, first ones included)."""
    text = F.coalesce("text", F.lit(""))
    lines = docs.select(
        "doc_id",
        words_of(F.col("text")).alias("words"),
        F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]")).alias("_lines"),
    )
    windows = lines.select(
        "doc_id",
        "words",
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(
            F.size("words") >= WINDOW,
            F.transform(
                F.sequence(F.lit(0), F.size("words") - WINDOW),
                lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW))),
            ),
        ).alias("_windows"),
    )
    # only the few texts that repeat a window go on to find out where
    ordered = windows.withColumn(
        "_windows",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    repeated = ordered.withColumn(
        "_windows",
        F.sort_array(
            F.filter(
                F.transform(
                    "_windows",
                    lambda w, k: F.when(
                        (w["h"] == F.get("_windows", k - 1)["h"]) | (w["h"] == F.get("_windows", k + 1)["h"]),
                        w["i"],
                    ),
                ),
                lambda i: i.isNotNull(),
            )
        ),
    )
    covered = F.aggregate(
        "_windows",
        F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n")),
        lambda acc: acc["n"],
    )
    return repeated.select(
        "doc_id",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        "n_dup_lines",
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def _bucket_counts(docs: DataFrame) -> list[int]:
    """How often each bucket occurs in the texts, and once more."""
    found = (
        docs.select(words_of(F.col("text")).alias("words"))
        .select(_buckets(F.col("words")).alias("_buckets"))
        # the outer form infers no filter on the array, which would be pushed
        # below the projections and work out the words anew for each n-gram
        .select(F.explode_outer("_buckets").alias("bucket"))
        .groupBy("bucket")
        .count()
        .collect()
    )
    counts = [1] * BUCKETS
    for bucket, count in found:
        if bucket is not None:  # texts without words
            counts[bucket] += count
    return counts


def likelihood_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """The log-likelihood ratio of every bucket, trusted against all documents.

    The corpus counts cover every row of ``docs(doc_id, text)``, the target
    counts all those with an id in ``trusted(doc_id)``.  Each bucket counts
    once more than seen.  Only one row per bucket reaches the driver, and of
    the texts only the trusted ones are shuffled.
    """
    chosen = trusted.where("doc_id is not null").select("doc_id").distinct()
    texts = docs.select("doc_id", "text")
    # the ids may be nearly as many as the documents, so no task gets them all
    good = likely_matches(texts, "doc_id", chosen).join(chosen.hint("merge"), "doc_id", "left_semi")
    target, corpus = _bucket_counts(good), _bucket_counts(texts)
    shift = log(sum(corpus)) - log(sum(target))
    return [log(t) - log(c) + shift for t, c in zip(target, corpus)]


def judge(docs: DataFrame, ratios: list[float], threshold: float = THRESHOLD) -> DataFrame:
    """Counts, ``base_failed``, ``log_ratio`` and ``kept`` for every document.

    A text fails the base rules with fewer than 10 words or with more than a
    fifth of its words in repeated windows.  It is kept if it passes them and
    its mean ratio is at least ``threshold``.  A null or empty text has no
    words and fails.  Repeated rows are judged alike; other columns of
    ``docs`` are ignored.
    """
    # one string literal, which the optimiser turns into one array
    table = F.split(F.lit(",".join(f"{r:.6f}" for r in ratios)), ",").cast("array<double>")
    counted = base_counts(docs).withColumn("_buckets", _buckets(F.col("words")))
    total = F.aggregate("_buckets", F.lit(0.0), lambda acc, b: acc + F.get(table, b))
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        counted.withColumn("log_ratio", F.coalesce(total / F.nullif(F.size("_buckets"), F.lit(0)), F.lit(0.0)))
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= threshold))
        .drop("words", "_buckets")
    )
