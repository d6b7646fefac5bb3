"""Token ids of many texts at once, working out each distinct piece once.

A text is cut before every white-space run and between a letter or digit and
punctuation.  Tokenizers whose matches never run across these borders give a
text the ids of its pieces in order.  Pieces recur a lot, within a batch and
between batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa

from tagpulse.llm.batches import slices
from tagpulse.llm.shingles import SPACE

# Bytes that the pieces which one worker process remembers may take, and what
# each takes besides its text and ids.
REMEMBERED = 32 << 20
OVERHEAD = 180
# Texts are cut in slices of about this many bytes when only their pieces matter.
CUT_BYTES = 2 << 20

ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[list((ascii_letters + digits).encode())] = True
# An apostrophe may belong to the letters around it.
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[list(punctuation.replace("'", "").encode())] = True


def cut(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(bounds, firsts)``: piece ``k`` is ``data[bounds[k]:bounds[k + 1]]``
    and text ``i`` has the pieces from ``firsts[i]`` up to ``firsts[i + 1]``.

    A run of ASCII white space is never divided.  White space outside ASCII
    doesn't start a piece, but it must not be cut off from a run either, so
    nothing is cut behind a character that may be one.
    """
    space = SPACE[data]
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = space[1:] & ~space[:-1]
    if len(data) > 2:
        starts[2:-1] &= ~_wide_space_end(data)[1:-1]
    starts[1:-1] |= ALPHANUMERIC[data[:-1]] & PUNCTUATION[data[1:]]
    starts[offsets] = True
    bounds = np.flatnonzero(starts)
    return bounds, np.searchsorted(bounds, offsets)


def _wide_space_end(data: np.ndarray) -> np.ndarray:
    """Whether the character that ends at a byte may be white space outside ASCII."""
    last, before = data[1:], data[:-1]
    out = np.zeros(len(data), bool)
    # U+0085 and U+00A0
    out[1:] = (before == 0xC2) & ((last == 0x85) | (last == 0xA0))
    # the blocks of U+1680, U+2000 to U+207F and U+3000
    lead, middle = data[:-2], data[1:-1]
    out[2:] |= (lead == 0xE1) & (middle == 0x9A)
    out[2:] |= (lead == 0xE2) & ((middle == 0x80) | (middle == 0x81))
    out[2:] |= (lead == 0xE3) & (middle == 0x80)
    return out


def gather(flat: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(values, ends)``: the runs of ``flat``, of the given sizes, put one
    after another in ``order``; run ``k`` lies at ``ends[k]:ends[k + 1]``."""
    begins = np.cumsum(sizes) - sizes
    counts = sizes[order]
    ends = np.zeros(len(order) + 1, np.int64)
    np.cumsum(counts, out=ends[1:])
    place = np.repeat((begins[order] - ends[:-1]).astype(np.int32), counts)
    place += np.arange(ends[-1], dtype=np.int32)
    return flat[place], ends


def _strings(bounds: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))
    )


class PieceIds:
    """Ids of texts by ``encode``, a function that gives each piece's ids as
    little-endian 32-bit numbers.  ``cut`` divides texts into pieces."""

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[bytes]],
        remembered: int = REMEMBERED,
        cut: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]] = cut,
    ) -> None:
        self.encode = encode
        self.remembered = remembered
        self.cut = cut
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.size = 0

    def ids(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, firsts)``: text ``i`` has ``ids[firsts[i]:firsts[i + 1]]``."""
        bounds, firsts = self.cut(offsets, data)
        if not len(data):
            return np.zeros(0, "<u4"), np.zeros(len(offsets), np.int64)
        coded = _strings(bounds, data).dictionary_encode()
        own = self._encoded(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, own), np.int64, len(own)) // 4
        ids, ends = gather(np.frombuffer(b"".join(own), "<u4"), sizes, coded.indices.to_numpy())
        return ids, ends[firsts]

    def learn(self, offsets: np.ndarray, data: np.ndarray) -> None:
        """Work out all new pieces of these texts together."""
        found = []
        for a, b in slices(offsets, CUT_BYTES):
            own = data[offsets[a] : offsets[b]]
            if len(own):
                found.append(_strings(self.cut(offsets[a : b + 1] - offsets[a], own)[0], own).unique())
        if found:
            self._encoded(pa.chunked_array(found).unique().to_pylist())

    def _encoded(self, pieces: list[str]) -> list[bytes]:
        if self.size > self.remembered // 2:
            # what is met again comes over from the older half, the rest is forgotten
            self.older, self.known, self.size = self.known, {}, 0
        known, older = self.known, self.older
        missing = [p for p in pieces if p not in known]
        new = [p for p in missing if p not in older]
        coded = dict(zip(new, self.encode(new)))
        for piece in missing:
            ids = known[piece] = coded[piece] if piece in coded else older[piece]
            self.size += len(piece) + len(ids) + OVERHEAD
        return [known[p] for p in pieces]
