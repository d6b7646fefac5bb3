"""Partition-and-enumerate signatures for exact set similarity joins.

Two sets with Jaccard similarity of at least ``t`` differ in a bounded number
of elements.  Sizes are cut into bands.  For the band of the smaller set, the
hash range of all elements is divided into groups of equal parts, so many
that at least one group holds no more than ``spoiled`` of the differences.
Leaving out every choice of ``spoiled`` parts of a group, one after another,
therefore leaves at least once a choice in which both sets agree.  Each such
choice gives a signature, and similar sets share at least one.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np

from tagpulse.llm.shingles import mix

# Upper size of a band over the upper size of the one before.
BAND_RATIO = 1.3
# Elements that a signature should cover on average; fewer make sets meet by chance.
COVERED = 2.0
# Groups beyond those needed, as a share of them.  With more of them a set must
# have more signatures in common with others before it is looked at.
SPARE = 0.25


@lru_cache(maxsize=None)
def bands(threshold: float, up_to: int) -> tuple[tuple[int, int], ...]:
    """``(low, high)`` sizes of the bands that cover sizes 1 .. ``up_to``."""
    out, low = [], 1
    while low <= up_to:
        high = max(low, int(low * BAND_RATIO))
        out.append((low, high))
        low = high + 1
    return tuple(out)


@lru_cache(maxsize=None)
def layout(low: int, high: int, threshold: float) -> tuple[int, int, int, int]:
    """``(groups, parts, spoiled, spare)`` for pairs whose smaller set has
    ``low`` to ``high`` elements.

    ``spare`` is the number of groups beyond the least that are needed, so
    similar sets agree in a choice of at least ``spare + 1`` groups.
    """
    most = int(high * (1 - threshold) / threshold + 1e-9)
    best = None
    for spoiled in range(0, 4):
        needed = most // (spoiled + 1) + 1
        spare = 0 if most == 0 else 1 + int(needed * SPARE)
        for parts in range(spoiled + 1, spoiled + 4):
            groups = needed + spare
            covered = low * (parts - spoiled) / parts / groups
            count = groups * comb(parts, spoiled)
            key = (covered < COVERED, count if covered >= COVERED else -covered * 1.0 + count / high)
            if best is None or key < best[0]:
                best = (key, (groups, parts, spoiled, spare))
    return best[1]


@lru_cache(maxsize=None)
def _choices(parts: int, spoiled: int) -> np.ndarray:
    return np.array(list(combinations(range(parts), parts - spoiled)))


@lru_cache(maxsize=4096)
def _borders(cells: int) -> np.ndarray:
    return np.array([(i << 64) // cells for i in range(1, cells)], np.uint64)


def _band_signatures(elements: np.ndarray, sums: np.ndarray, band: int, shape: tuple) -> tuple[np.ndarray, int]:
    groups, parts, spoiled, spare = shape
    cells = groups * parts
    cuts = np.empty(cells + 1, np.int64)
    cuts[0], cuts[-1] = 0, len(elements)
    cuts[1:-1] = np.searchsorted(elements, _borders(cells))
    totals = (sums[cuts[1:]] - sums[cuts[:-1]]).reshape(groups, parts)
    sizes = (cuts[1:] - cuts[:-1]).reshape(groups, parts)
    choices = _choices(parts, spoiled)
    # a part's place goes into its total, so that equal totals elsewhere differ
    places = mix(np.arange(cells, dtype=np.uint64) + np.uint64(band << 32)).reshape(groups, parts)
    chosen = mix(totals ^ places)[:, choices].sum(axis=2, dtype=np.uint64)
    filled = sizes[:, choices].sum(axis=2) > 0
    empty = int(np.count_nonzero(~filled.all(axis=1)))
    if empty > spare:
        # a similar set with fewer empty groups leaves out their signatures, but
        # those are ``spare`` at most, so one in common is sure
        return chosen.ravel(), 1
    return chosen[filled], spare + 1 - empty


def signatures(elements: np.ndarray, threshold: float) -> tuple[np.ndarray, int]:
    """``(signatures, least)`` of one set, given as sorted distinct hashes.

    Any set similar to this one has at least ``least`` of the signatures, too.
    An empty set has none.
    """
    size = len(elements)
    if not size:
        return np.zeros(0, np.uint64), 1
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(mix(elements), out=sums[1:])
    out = []
    for band, (low, high) in enumerate(bands(threshold, size)):
        # as the smaller set of a pair, and as the larger one of smaller bands
        if high >= size * threshold - 1e-9:
            out.append(_band_signatures(elements, sums, band, layout(low, high, threshold)))
    return np.concatenate([own for own, _ in out]), min(least for _, least in out)
