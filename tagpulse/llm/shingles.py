"""Distinct word shingles of texts as 64-bit hashes.

Words are runs of bytes other than the space and the five ASCII control
characters from tab to carriage return; A-Z is lower-cased.
"""

from __future__ import annotations

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Odd multipliers: of bytes inside a word, of words inside a shingle, and of
# the bit mixer.
BYTE_STEP = 0x9E3779B97F4A7C15
WORD_STEP = np.uint64(0xD6E8FEB86659FD93)
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * MIX[0]
    x = (x ^ (x >> np.uint64(27))) * MIX[1]
    return x ^ (x >> np.uint64(31))


def byte_powers(count: int) -> np.ndarray:
    """``BYTE_STEP`` to the powers 0 .. count - 1, modulo 2**64."""
    steps = np.full(max(count, 1), BYTE_STEP, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(starts, hashes)`` of the words in ``data``, which must begin and
    end with white space."""
    space = SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    lengths = ends - starts
    place = np.arange(starts[0], ends[-1], dtype=np.int64)
    # white space between two words counts as zero below
    place -= np.repeat(starts, np.diff(np.append(starts, ends[-1])))
    letters = LOWER[data[starts[0] : ends[-1]]].astype(np.uint64) + np.uint64(1)
    letters[space[starts[0] : ends[-1]]] = 0
    letters *= byte_powers(int(place.max()) + 1)[place]
    sums = np.add.reduceat(letters, starts - starts[0])
    return starts, mix(sums + lengths.astype(np.uint64) * WORD_STEP)


def shingle_sets(offsets: np.ndarray, data: np.ndarray, words: int) -> list[np.ndarray]:
    """The sorted distinct shingles of ``words`` words of every text.

    A text with fewer words has its whole sequence as one shingle; a text
    without words has the empty set.
    """
    count = len(offsets) - 1
    # one space before each text and one at the end keep words of two texts apart
    spaced = np.full(len(data) + count + 1, 32, np.uint8)
    lengths = np.diff(offsets)
    spaced[np.arange(len(data)) + np.repeat(np.arange(1, count + 1), lengths)] = data
    starts, hashes = word_hashes(spaced)
    firsts = np.searchsorted(starts, offsets + np.arange(count + 1))
    rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        rolled = rolled * WORD_STEP + hashes[k : k + len(rolled)]
    rolled = mix(rolled)
    out = []
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if b - a >= words:
            out.append(np.unique(rolled[a : b - words + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            for h in hashes[a:b]:
                whole = np.uint64((int(whole) * int(WORD_STEP) + int(h)) & 0xFFFFFFFFFFFFFFFF)
            out.append(mix(np.array([whole], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
