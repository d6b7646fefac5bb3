"""The corpus operators applied to the tables of a dataset folder.

Each function takes the Spark session and the folder, runs one operator over
the whole table and returns its decisions, one row per document, vector,
message or piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm import (
    alignment,
    byte_bpe,
    hard_negatives,
    jaccard_join,
    language_id,
    license_scan,
    mixing,
    ngram_quality,
    packing,
    pairwise_quality,
    perspectives,
    toxicity,
    vector_dedup,
)
from tagpulse.llm.samples import fold
from tagpulse.plans.tables import read_table

# Folds of labelled documents, and the one whose labels are never learned.
QUALITY_FOLDS, QUALITY_HELD_OUT = 5, 0
TOXICITY_FOLDS, TOXICITY_HELD_OUT = 3, 1
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 5, 0


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document: number of tokens, and digests of the
    ids (decimal, joined by spaces) and of the decoded bytes."""
    decoded = byte_bpe.encode_and_decode(read_table(spark, root, "documents"))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Base counts and verdict by n-gram likelihood; documents labelled good
    are the trusted ones."""
    docs = read_table(spark, root, "documents")
    trusted = read_table(spark, root, "labels").where("quality = 1")
    return ngram_quality.judge(docs, ngram_quality.likelihood_ratios(docs, trusted))


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores learned from preferences between labelled documents."""
    docs = read_table(spark, root, "documents")
    own_fold = fold("doc_id", QUALITY_FOLDS)
    labels = read_table(spark, root, "labels").where(own_fold != QUALITY_HELD_OUT)
    scored = pairwise_quality.score(docs, pairwise_quality.train(docs, labels))
    return scored.select(
        "doc_id",
        (own_fold == QUALITY_HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= pairwise_quality.CUT_SCORE).cast("int").alias("predicted"),
    )


def conversation_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation rendered from each participant's point of view."""
    return perspectives.render_perspectives(read_table(spark, root, "conversations"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores by the clause grammar."""
    docs = read_table(spark, root, "documents")
    own_fold = fold("doc_id", TOXICITY_FOLDS)
    labels = read_table(spark, root, "labels").where(own_fold != TOXICITY_HELD_OUT)
    scored = toxicity.score(docs, toxicity.train(docs, labels))
    return scored.select(
        "doc_id",
        (own_fold == TOXICITY_HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.TOXIC_SCORE).cast("int").alias("predicted"),
        "counts",
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked by three-word shingles with a similarity of 0.9 or more."""
    return jaccard_join.link_documents(read_table(spark, root, "documents"), words=3, threshold=0.9)


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings linked by a cosine of 0.98 or more within their label."""
    linked = vector_dedup.link_vectors(read_table(spark, root, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents tokenized and packed into training sequences."""
    return packing.pack_documents(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document by prediction by partial matching."""
    docs = read_table(spark, root, "documents")
    own_fold = fold("doc_id", LANGUAGE_FOLDS)
    model = language_id.train(docs.where(own_fold != LANGUAGE_HELD_OUT))
    return language_id.identify(docs, model).select(
        "doc_id", (own_fold == LANGUAGE_HELD_OUT).alias("held_out"), "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence texts found in the documents."""
    return license_scan.scan_licenses(read_table(spark, root, "documents"))


# Weights of the sources in the mix, in turn.
SOURCE_WEIGHTS = (3, 1, 2)


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth embedding.  Every seventh vector
    counts as one of the next label, so that classes overlap."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, root, "embeddings").withColumn("label", label)
    return hard_negatives.mine(rows, F.col("vec_id") % 100 == 0)


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document go into a mix of the sources."""
    mix = mixing.mix(read_table(spark, root, "documents"), SOURCE_WEIGHTS)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens in two vocabularies, grouped and linked."""
    return alignment.score_alignment(read_table(spark, root, "documents"))
