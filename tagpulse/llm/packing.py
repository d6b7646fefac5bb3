"""Packing documents into training sequences by the sum-of-squares rule.

Documents arrive one by one.  ``levels[f]`` counts the open sequences that
hold ``f`` tokens, and a document goes to the fill level that makes the sum
of the squared counts smallest.  That keeps the open sequences spread over
many levels, so most documents find one that they complete exactly or nearly
so.  A document longer than a sequence first fills whole sequences.

Whenever many sequences are open, and at the end of a task, the open ones
are settled: the emptiest are cut up to fill the gaps of the fullest, so at
most one sequence of a task needs padding.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tagpulse.llm.batches import slices, text_bytes
from tagpulse.llm.word_ids import open_word_ids

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
# Open sequences of a task at which they are settled; bounds its memory.
OPEN_SEQUENCES = 2048
# Texts are tokenized in slices of about this many bytes.
TOKENIZED_BYTES = 4 << 20
TOKENIZER_FILE = "word_bpe_49k.json"

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)

# A piece is (doc_id, start, ids, doc_tokens).
Piece = tuple[int, int, np.ndarray, int]


class Packer:
    """Assigns documents to sequences of ``capacity`` tokens, one at a time."""

    def __init__(self, capacity: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES) -> None:
        self.capacity = capacity
        self.open_sequences = open_sequences
        self.levels = np.zeros(capacity + 1, np.int64)
        self.at_level: dict[int, list[list[Piece]]] = defaultdict(list)
        self.closed: list[list[Piece]] = []

    def best_level(self, size: int) -> int:
        """The fill level to put ``size`` tokens on; 0 opens a sequence.

        Moving a sequence from level ``f`` to ``f + size`` changes the sum of
        squares by ``2 * (levels[f + size] - levels[f] + 1)``.  The empty
        level and the full one don't count.  The fullest of equal levels wins.
        """
        last = self.capacity - size
        change = 2 * (self.levels[size:] - self.levels[: last + 1] + 1)
        change[0] = 2 * self.levels[size] + 1
        change[last] = 1 - 2 * self.levels[last] if last else 0
        usable = self.levels[: last + 1] > 0
        usable[0] = True
        change = np.where(usable, change, np.iinfo(np.int64).max)
        return last - int(np.argmin(change[::-1]))

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        total, start = len(ids), 0
        while total - start >= self.capacity:
            self.closed.append([(doc_id, start, ids[start : start + self.capacity], total)])
            start += self.capacity
        if start == total:
            return
        size = total - start
        level = self.best_level(size)
        sequence = self.at_level[level].pop() if level else []
        if level:
            self.levels[level] -= 1
        sequence.append((doc_id, start, ids[start:], total))
        if level + size == self.capacity:
            self.closed.append(sequence)
        else:
            self.levels[level + size] += 1
            self.at_level[level + size].append(sequence)
            if self.levels.sum() > self.open_sequences:
                self.settle()

    def settle(self) -> None:
        """Close all open sequences but one by moving pieces of the emptiest."""
        waiting = [s for level in sorted(self.at_level) for s in self.at_level[level]]
        self.at_level.clear()
        self.levels[:] = 0
        fill = [sum(len(p[2]) for p in s) for s in waiting]
        low, high = 0, len(waiting) - 1
        while low < high:
            gap = self.capacity - fill[high]
            while gap and low < high:
                doc_id, start, ids, total = waiting[low].pop()
                moved = min(gap, len(ids))
                keep = len(ids) - moved
                waiting[high].append((doc_id, start + keep, ids[keep:], total))
                if keep:
                    waiting[low].append((doc_id, start, ids[:keep], total))
                gap -= moved
                fill[low] -= moved
                fill[high] += moved
                if not fill[low]:
                    low += 1
            if gap:
                break
            self.closed.append(waiting[high])
            high -= 1
        if low == high and fill[low]:
            if fill[low] == self.capacity:
                self.closed.append(waiting[low])
            else:
                self.levels[fill[low]] += 1
                self.at_level[fill[low]].append(waiting[low])

    def take_closed(self) -> list[list[Piece]]:
        closed, self.closed = self.closed, []
        return closed

    def finish(self) -> list[list[Piece]]:
        self.settle()
        return self.take_closed() + [s for same in self.at_level.values() for s in same]


def _rows(sequences: list[list[Piece]], first_id: int) -> pa.RecordBatch:
    columns: list[list[int]] = [[] for _ in range(7)]
    for k, sequence in enumerate(sequences):
        offset = 0
        for doc_id, start, ids, total in sequence:
            row = (doc_id, start, len(ids), zlib.crc32(ids.tobytes()), total, first_id + k, offset)
            for column, value in zip(columns, row):
                column.append(value)
            offset += len(ids)
    names = [c.split()[0] for c in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize ``docs(doc_id, text)`` and pack them; one row per piece.

    Every document ends with the id ``END_OF_DOCUMENT``; a null or empty text
    consists of it alone, and repeated rows are packed as often as they
    occur.  ``sequence_id`` numbers the sequences within each task, with the
    task's partition in its upper bits.  Other columns are ignored.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = open_word_ids(path), Packer(capacity)
        next_id = TaskContext.get().partitionId() << 40
        end = np.array([END_OF_DOCUMENT], "<u4")
        for batch in batches:
            offsets, data = text_bytes(batch.column("text"))
            doc_ids = batch.column("doc_id").to_pylist()
            for a, b in slices(offsets, TOKENIZED_BYTES):
                ids, firsts = encoder.ids(offsets[a : b + 1] - offsets[a], data[offsets[a] : offsets[b]])
                for k, doc_id in enumerate(doc_ids[a:b]):
                    packer.add(doc_id, np.concatenate([ids[firsts[k] : firsts[k + 1]], end]))
                done = packer.take_closed()
                yield _rows(done, next_id)
                next_id += len(done)
        yield _rows(packer.finish(), next_id)

    return docs.select("doc_id", "text").mapInArrow(packed, PIECES)
