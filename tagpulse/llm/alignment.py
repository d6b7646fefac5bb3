"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut a text's bytes.  Where both cut at the same place, a group
ends; the tokens of one group say the same in both vocabularies.  Inside a
group, two tokens are linked if their bytes overlap.  How often two ids are
linked in the whole corpus tells which token of one vocabulary stands for a
token of the other, for example to carry embeddings over.

Every batch is worked on as Arrow columns.  The flattened token lists get
their ends by running sums that start anew with each document.  A hash join
on document and end finds the ends that both share.  Each end of either side
closes one stretch of bytes that a single pair of tokens covers, so the ends
of both sides together list the links.  Each batch counts its id pairs, and
Spark adds the counts up.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.lineage import materialize, work_folder
from tagpulse.llm.batches import slices, text_bytes
from tagpulse.llm.pieces import PieceIds

FIRST_FILE = "byte_bpe_50k.json"
SECOND_FILE = "piece_bpe_32k.model"
# Texts are aligned in slices of about this many bytes.
SLICE = 2 << 20
# The most frequent id pairs, sent to every task; the others are joined by a shuffle.
FREQUENT_PAIRS = 1 << 18

# Ids of either vocabulary lie below this.
MOST_IDS = 1 << 16
# What follows an id in a group's text: more of its side, the second side, the next group.
MARKS = (",", "|", ";", "")

ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "pairs array<long>, times array<int>"
)


def byte_level_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for:
    printable Latin-1 characters are themselves, the other bytes follow from
    U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(rest)}


class ByteLevelIds:
    """Ids and token bytes of a byte-level BPE vocabulary."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        alphabet = byte_level_alphabet()
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        tokens = [b""] * self.tokenizer.get_vocab_size()
        for token, k in vocabulary.items():
            # the end-of-text mark has no bytes of its own and never occurs
            tokens[k] = bytes(alphabet[c] for c in token)
        self.tokens = pa.array(tokens, pa.large_binary())
        self.pieces = PieceIds(self.encode)

    def encode(self, pieces: list[str]) -> Iterator[bytes]:
        coded = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return (array("I", own.ids).tobytes() for own in coded)


def cut_at_spaces(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`tagpulse.llm.pieces.cut`, but only before runs of the space
    character, which is all that word pieces never run across."""
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = (data[1:] == 32) & (data[:-1] != 32)
    starts[offsets] = True
    bounds = np.flatnonzero(starts)
    return bounds, np.searchsorted(bounds, offsets)


class WordPieceIds:
    """Ids and token bytes of a vocabulary of pieces with a mark for spaces.

    The tokenizer puts a space before every text.  It is given pieces that
    begin with a space, without that space.
    """

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_file=path)
        tokens = []
        for k in range(self.processor.get_piece_size()):
            piece = self.processor.id_to_piece(k)
            is_byte = self.processor.is_byte(k)
            tokens.append(bytes([int(piece[3:5], 16)]) if is_byte else piece.replace("▁", " ").encode())
        self.tokens = pa.array(tokens, pa.large_binary())
        self.pieces = PieceIds(self.encode, cut=cut_at_spaces)

    def encode(self, pieces: list[str]) -> Iterator[bytes]:
        coded = self.processor.encode([piece[1:] for piece in pieces], num_threads=1)
        # an empty text has no ids, but the space before it is a piece
        space = self.processor.piece_to_id("▁")
        return (array("I", own or [space]).tobytes() for own in coded)


_opened: dict[str, ByteLevelIds | WordPieceIds] = {}


def _open(kind: type, folder: str, name: str) -> ByteLevelIds | WordPieceIds:
    """The vocabulary in a file, opened once per worker process."""
    path = os.path.join(folder, name)
    if path not in _opened:
        _opened[path] = kind(path)
    return _opened[path]


def with_space(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts with a space put before each of them; an empty text stays empty."""
    longer = (np.diff(offsets) > 0).astype(np.int64)
    out = np.insert(data, offsets[:-1][longer > 0], 32)
    return offsets + np.concatenate([[0], np.cumsum(longer)]), out


def _sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values)])


class Side:
    """One tokenizer's tokens of a slice of texts: flat ``ids``, the document
    that each belongs to, and its end in the document's bytes."""

    def __init__(self, vocabulary: ByteLevelIds | WordPieceIds, offsets: np.ndarray, data: np.ndarray) -> None:
        flat, firsts = vocabulary.pieces.ids(offsets, data)
        lists = pa.LargeListArray.from_arrays(firsts, pa.array(flat.astype(np.int64)))
        token_bytes = vocabulary.tokens.take(lists.flatten())
        ends = _sums(pc.binary_length(token_bytes).to_numpy())
        joined = np.frombuffer(token_bytes.buffers()[2] or b"", np.uint8)
        spans = ends[firsts]
        self.whole = np.diff(spans) == np.diff(offsets)
        for k in np.flatnonzero(self.whole):
            self.whole[k] = np.array_equal(joined[spans[k] : spans[k + 1]], data[offsets[k] : offsets[k + 1]])
        self.lists, self.ends, self.spans = lists, ends, spans

    def keep(self, whole: np.ndarray) -> pa.Table:
        """``(doc, end, id)`` of the tokens of the documents in ``whole``."""
        doc = pc.list_parent_indices(self.lists)
        ends = self.ends[1:] - self.spans[doc.to_numpy()]
        table = pa.table({"doc": doc, "end": ends, "id": self.lists.flatten()})
        return table.filter(pa.array(whole[doc.to_numpy()]))


@cache
def _marked_ids() -> pa.Array:
    """Every id as decimal text with each of the marks that may follow it: id
    ``k`` with mark ``m`` of ``MARKS`` is number ``4 * k + m``."""
    return pa.array([f"{k}{mark}" for k in range(MOST_IDS) for mark in MARKS], pa.large_string())


def align(first: pa.Table, second: pa.Table, rows: int) -> tuple[pa.Table, np.ndarray, np.ndarray, list[str]]:
    """``(links, n_links, n_groups, digests)`` of two sides' token tables.

    ``links`` has the document and both ids of every link, in order; the
    others have one entry for each of the ``rows`` documents.  A digest is the
    SHA-256 of the groups as text, ``''`` without tokens.
    """
    a = first.append_column("a", pa.array(np.arange(len(first)))).drop(["id"])
    b = second.append_column("b", pa.array(np.arange(len(second)))).drop(["id"])
    ends = a.join(b, ["doc", "end"], join_type="full outer", use_threads=False).sort_by([("doc", "ascending"), ("end", "ascending")])
    doc = ends["doc"].to_numpy()
    in_a, in_b = (ends[side].is_valid().to_numpy() for side in "ab")
    # a stretch lies in the token after all those that ended before it
    at_a, at_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
    a_ids, b_ids = first["id"].to_numpy(), second["id"].to_numpy()
    links = pa.table({"doc": doc, "a": a_ids[at_a], "b": b_ids[at_b]})
    shared = in_a & in_b
    n_links = np.bincount(doc, minlength=rows)
    n_groups = np.bincount(doc[shared], minlength=rows)

    # each group as the first side's ids, then the second's
    last_a, last_b = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
    last_a[at_a[shared]] = last_b[at_b[shared]] = 1
    group = np.concatenate([np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b])
    side = np.repeat([0, 1], [len(a_ids), len(b_ids)])
    order = np.lexsort((side, group))
    marked = 4 * np.concatenate([a_ids, b_ids]) + np.concatenate([last_a, 2 * last_b])
    offsets, data = text_bytes(_marked_ids().take(pa.array(marked[order])))
    tokens = np.bincount(first["doc"].to_numpy(), minlength=rows) + np.bincount(second["doc"].to_numpy(), minlength=rows)
    cuts = offsets[_sums(tokens)]
    digests = [sha256(data[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(cuts[:-1], cuts[1:])]
    return links, n_links, n_groups, digests


def align_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Groups and links of every row of ``docs(doc_id, text)``, one row each.

    ``pairs`` has the document's distinct linked ids, as ``a << 32 | b``, and
    ``times`` how often each is linked.  A text that is null or empty, or that
    a tokenizer doesn't give back whole, has no tokens.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = _open(ByteLevelIds, folder, FIRST_FILE), _open(WordPieceIds, folder, SECOND_FILE)
        for batch in batches:
            offsets, data = text_bytes(batch.column("text"))
            for x, y in slices(offsets, SLICE):
                own = with_space(offsets[x : y + 1] - offsets[x], data[offsets[x] : offsets[y]])
                sides = [Side(vocabulary, *own) for vocabulary in vocabularies]
                whole = sides[0].whole & sides[1].whole
                first, second = (side.keep(whole) for side in sides)
                links, n_links, n_groups, digests = align(first, second, y - x)
                pairs = pa.table({"doc": links["doc"], "pair": links["a"].to_numpy() << 32 | links["b"].to_numpy()})
                counted = pairs.group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by("doc")
                firsts = pa.array(_sums(np.bincount(counted["doc"].to_numpy(), minlength=y - x)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[x:y],
                        *(pa.array(np.bincount(side["doc"].to_numpy(), minlength=y - x)) for side in (first, second)),
                        pa.array(n_groups),
                        pa.array(n_links),
                        pa.array(digests, pa.string()),
                        pa.ListArray.from_arrays(firsts, counted["pair"].combine_chunks()),
                        pa.ListArray.from_arrays(firsts, counted["count_all"].combine_chunks().cast(pa.int32())),
                    ],
                    names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"],
                )

    return docs.select("doc_id", "text").mapInArrow(aligned, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, count, best)``: how often each id pair is linked in all
    documents, and whether no other pair with the same second id is linked
    more often."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = pa.table({"pair": batch.column("pairs").flatten(), "count": batch.column("times").flatten()})
            sums = flat.group_by("pair", use_threads=False).aggregate([("count", "sum")])
            yield from sums.select(["pair", "count_sum"]).rename_columns(["pair", "count"]).to_batches()

    partial = aligned.select("pairs", "times").mapInArrow(counted, "pair long, count long")
    counts = materialize(partial.groupBy("pair").agg(F.sum("count").alias("count")))
    second = F.col("pair").bitwiseAND(0xFFFFFFFF).alias("second")
    # one row per id of the second vocabulary
    highest = counts.groupBy(second).agg(F.max("count").alias("most"))
    return counts.select("pair", "count", second).join(F.broadcast(highest), "second").select(
        "pair", "count", (F.col("count") == F.col("most")).alias("best")
    )


def score_alignment(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Groups and links of every row of ``docs(doc_id, text)``, with ``n_best``,
    its links to the most usual partner of their second id, and ``count_sum``,
    its links' counts in the whole corpus added up.

    Rows are told apart by a key of their own, so ids may repeat or be null.
    """
    path = f"{work_folder(docs.sparkSession, 'aligned')}/documents"
    # the keys depend on how rows are partitioned, so they are stored before use
    align_documents(docs, tokenizer_dir).withColumn("key", F.monotonically_increasing_id()).write.parquet(path)
    aligned = docs.sparkSession.read.parquet(path)
    counts = materialize(pair_counts(aligned))
    frequent = materialize(counts.orderBy(F.desc("count"), "pair").limit(FREQUENT_PAIRS))
    linked = aligned.select("key", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "key", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times")
    )
    usual = linked.join(F.broadcast(frequent), "pair")
    rare = linked.join(F.broadcast(frequent), "pair", "left_anti").join(counts, "pair")
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("count") * F.col("times")).alias("count_sum")]
    scored = usual.unionByName(rare).groupBy("key").agg(*sums)
    return aligned.join(scored, "key", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"),
        "groups_sha256",
    )
