"""Byte-level BPE encoding and decoding with a file of merge ranks.

Each match of the split pattern is encoded separately.  Its bytes form a
linked list of parts, and the pairs of neighbours that can merge wait in
buckets, one per rank.  A two-level bitmap marks the buckets in use, so the
lowest rank is found by two find-first-set steps, whatever the length of the
match.  Entries whose pair has changed meanwhile are skipped when they come
up.  The distinct new matches of a batch go through one queue together, and
all places of a rank merge at once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tagpulse.llm.batches import slices, text_bytes
from tagpulse.llm.pieces import PieceIds, gather

RANK_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the rank file: contractions, letters,
# numbers and other characters with a space before them, and white space.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d"
    r"| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# Texts are encoded in slices of about this many bytes, ids decoded in slices
# of about a third as many.
SLICE = 2 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a file with lines of a base-64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeTable:
    """Ranks of the merges of two neighbouring tokens."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.none = self.size = max(ranks.values()) + 1
        merges = []
        for token, rank in ranks.items():
            for k in range(1, len(token)):
                left, right = ranks.get(token[:k]), ranks.get(token[k:])
                if left is not None and right is not None:
                    merges.append((left * self.size + right, rank))
        merges.sort()
        merges.append((self.size * self.size * 2, self.none))
        self.keys, self.values = np.array(merges, np.int64).T.copy()
        # tokens that can go on to merge at a lower rank than their own
        self.falls = np.zeros(self.size, bool)
        for side in (self.keys[:-1] // self.size, self.keys[:-1] % self.size):
            self.falls[side[self.values[:-1] < side]] = True

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, ``none`` if there is none or a side
        is negative."""
        key = left * np.int64(self.size) + right
        at = self.keys.searchsorted(key)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.values[at], self.none)


class RankQueue:
    """Positions waiting in one bucket per rank; the lowest rank comes first.

    ``upper`` has a bit for every block of 256 ranks in use, ``lower[block]``
    one for every bucket of the block in use.
    """

    def __init__(self) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.upper, self.lower = 0, {}

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = ranks.argsort(kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        starts = [0, *cuts.tolist()]
        for rank, a, b in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]):
            if rank in self.buckets:
                self.buckets[rank].append(positions[a:b])
                continue
            self.buckets[rank] = [positions[a:b]]
            block = rank >> 8
            self.upper |= 1 << block
            self.lower[block] = self.lower.get(block, 0) | 1 << (rank & 255)

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and all positions in its bucket."""
        block = (self.upper & -self.upper).bit_length() - 1
        marks = self.lower[block]
        first = marks & -marks
        self.lower[block] = marks ^ first
        if marks == first:
            self.upper ^= 1 << block
        rank = block << 8 | first.bit_length() - 1
        waiting = self.buckets.pop(rank)
        return rank, waiting[0] if len(waiting) == 1 else np.concatenate(waiting)


def _every_other(positions: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Sorted positions without those that the one before them uses up."""
    touching = np.flatnonzero(after[positions[:-1]] == positions[1:]) + 1
    if not len(touching):
        return positions
    run_start = np.ones(len(positions), bool)
    run_start[touching] = False
    place = np.arange(len(positions))
    return positions[(place - np.maximum.accumulate(np.where(run_start, place, 0))) % 2 == 0]


def merge_all(tokens: list[bytes], table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """``(ids, ends)`` of many matches of the split pattern, which share one
    rank queue but never merge with each other."""
    data = np.frombuffer(b"\0".join(tokens) + b"\0", np.uint8)
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1
    borders = np.cumsum(sizes) - 1
    # parts are known by their first byte; a border is a part that never merges
    part = table.bytes[data]
    part[borders] = -1
    after, before = np.arange(1, len(data) + 1, dtype=np.int32), np.arange(-1, len(data) - 1, dtype=np.int32)
    pair = np.full(len(data), table.none, np.int32)
    pair[:-1] = table.ranks(part[:-1], part[1:])
    queue = RankQueue()
    start = np.flatnonzero(pair < table.none).astype(np.int32)
    if len(start):
        queue.push(pair[start], start)
    while queue.upper:
        rank, at = queue.pop()
        at = at[pair[at] == rank]
        if len(at) > 1:
            at = np.unique(at)
            if table.falls[rank]:
                # its next merge may come first, so take one place of each match
                _, first = np.unique(borders.searchsorted(at), return_index=True)
                if len(first) < len(at):
                    rest = np.delete(at, first)
                    queue.push(np.full(len(rest), rank, np.int32), rest)
                    at = at[first]
            else:
                at = _every_other(at, after)
        elif not len(at):
            continue
        joined = after[at]
        end = after[joined]
        part[at], after[at], before[end] = rank, end, at
        part[joined], pair[joined] = -2, table.none
        left = before[at]
        changed = np.concatenate([left, at])
        ranks = table.ranks(part[changed], part[np.concatenate([at, end])])
        pair[changed] = ranks
        live = ranks < table.none
        if live.any():
            queue.push(ranks[live], changed[live])
    kept = part >= 0
    return part[kept].astype("<u4"), np.cumsum(kept)[borders]


class Encoder:
    """Encoder for the rank file at ``path``."""

    def __init__(self, path: str) -> None:
        import regex

        self.ranks = read_ranks(path)
        self.table = MergeTable(self.ranks)
        self.matches = regex.compile(PATTERN).findall
        self.pieces = PieceIds(self.encode)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        matches = [[m.encode() for m in self.matches(text)] for text in texts]
        distinct = {m for own in matches for m in own}
        coded = {m: self.ranks[m].to_bytes(4, "little") for m in distinct if m in self.ranks}
        rest = [m for m in distinct if m not in coded]
        if rest:
            ids, ends = merge_all(rest, self.table)
            flat, start = ids.tobytes(), 0
            for match, end in zip(rest, (4 * ends).tolist()):
                coded[match] = flat[start:end]
                start = end
        return (b"".join(map(coded.__getitem__, own)) for own in matches)


class TokenBytes:
    """The bytes of every token of the rank file at ``path``, all that
    decoding needs."""

    def __init__(self, path: str) -> None:
        by_rank = {rank: token for token, rank in read_ranks(path).items()}
        tokens = [by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)]
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens], np.int64)


_opened: dict[tuple[type, str], Encoder | TokenBytes] = {}


def open_coder(kind: type, path: str) -> Encoder | TokenBytes:
    """The encoder or the token bytes for ``path``, opened once per worker process."""
    if (kind, path) not in _opened:
        _opened[kind, path] = kind(path)
    return _opened[kind, path]


def _rank_path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)


def _encoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """``(doc_id, ids)`` of batches with ``doc_id`` and ``text``."""
    coder = open_coder(Encoder, path)
    for batch in batches:
        doc_ids = batch.column("doc_id")
        offsets, data = text_bytes(batch.column("text"))
        coder.pieces.learn(offsets, data)
        for a, b in slices(offsets, SLICE):
            ids, firsts = coder.pieces.ids(offsets[a : b + 1] - offsets[a], data[offsets[a] : offsets[b]])
            lists = pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([doc_ids[a:b], lists], names=["doc_id", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """``(doc_id, ids, decoded)`` of batches with ``doc_id`` and ``ids``."""
    tokens = open_coder(TokenBytes, path)
    for batch in batches:
        lists = batch.column("ids")
        ends = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
        ids = lists.flatten().to_numpy()
        for a, b in slices(ends, SLICE // 3):
            own, at = gather(tokens.data, tokens.sizes, ids[ends[a] : ends[b]])
            places = at[ends[a : b + 1] - ends[a]].astype(np.int32)
            texts = pa.BinaryArray.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(places), pa.py_buffer(own)])
            yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns, texts], names=["doc_id", "ids", "decoded"])


CODED = "doc_id long, ids array<int>"


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs(doc_id, text)``.

    ``ids`` is an array of int, empty for a null or empty text.  Strings that
    look like special tokens are ordinary text.  Other columns are ignored.
    """
    path = _rank_path(tokenizer_dir)
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _encoded(batches, path), CODED)


def decode_documents(coded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``coded(doc_id, ids)`` with the decoded bytes as column ``decoded``.

    Ids needn't end at a character's end, hence bytes.  A null list decodes
    to nothing.
    """
    path = _rank_path(tokenizer_dir)
    return coded.select("doc_id", "ids").mapInArrow(lambda batches: _decoded(batches, path), f"{CODED}, decoded binary")


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """What :func:`decode_documents` gives for the ids of
    :func:`encode_documents`, worked out slice by slice in the same process."""
    path = _rank_path(tokenizer_dir)
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _decoded(_encoded(batches, path), path), f"{CODED}, decoded binary"
    )
