"""Triangles between three groups of vertices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Which corners of a triangle an edge joins.
FIRST_SECOND, FIRST_THIRD, SECOND_THIRD = range(3)

# Pairs of edges that are looked at together, and marks for their far ends.
PAIRS_AT_ONCE = 2_000_000
MARKS = 32_000_000


def _side(lists: pa.Table, side: int) -> tuple[np.ndarray, np.ndarray]:
    """Both ends of the edges of one side, ordered by the lower end."""
    rows = lists.filter(pa.array(lists["side"].to_numpy() == side)).combine_chunks()
    high = rows["high"].combine_chunks()
    low = np.repeat(rows["low"].to_numpy(), high.value_lengths().to_numpy(zero_copy_only=False))
    order = np.argsort(low, kind="stable")
    return low[order], high.flatten().to_numpy()[order]


def _among(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted id lies in the sorted ``known`` ones, and whether it does."""
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return at, known[at] == wanted


def triangles_between(lists: pa.Table) -> pa.Table:
    """``(id, n)``: the number of triangles through each vertex, from
    ``lists(side, low, high)``, the ends that each lower end points to.

    The edges of a first corner mark its third ones.  Then its second corners'
    edges are followed, and those that end at a mark close a triangle.
    """
    a, b = _side(lists, FIRST_SECOND)
    marking, marked = _side(lists, FIRST_THIRD)
    low, high = _side(lists, SECOND_THIRD)
    none = pa.table({"id": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
    if not (len(a) and len(marking) and len(low)):
        return none
    firsts = np.unique(marking)
    seconds, start, length = np.unique(low, return_index=True, return_counts=True)
    thirds, c = np.unique(high, return_inverse=True)
    marking = np.searchsorted(firsts, marking)
    marked, closed = _among(thirds, marked)
    marking, marked = marking[closed], marked[closed]
    (a, has_third), (b, goes_on) = _among(firsts, a), _among(seconds, b)
    a, b = a[has_third & goes_on], b[has_third & goes_on]

    counts = [np.zeros(len(ids), np.int64) for ids in (firsts, seconds, thirds)]
    together = max(1, MARKS // len(thirds))
    marks = np.zeros(together * len(thirds), bool)
    pairs = np.concatenate([[0], np.cumsum(length[b])])
    at = 0
    while at < len(a):
        enough = np.searchsorted(pairs, pairs[at] + PAIRS_AT_ONCE, "right") - 1
        end = max(at + 1, min(enough, np.searchsorted(a, a[at] + together)))
        own = slice(np.searchsorted(marking, a[at]), np.searchsorted(marking, a[end - 1], "right"))
        places = (marking[own] - a[at]) * len(thirds) + marked[own]
        marks[places] = True
        n = length[b[at:end]]
        edge = np.repeat(np.arange(end - at), n)
        far = c[np.arange(len(edge)) + np.repeat(start[b[at:end]] - (pairs[at:end] - pairs[at]), n)]
        closes = marks[np.repeat((a[at:end] - a[at]) * len(thirds), n) + far]
        per_edge = np.bincount(edge[closes], minlength=end - at)
        np.add.at(counts[0], a[at:end], per_edge)
        np.add.at(counts[1], b[at:end], per_edge)
        np.add.at(counts[2], far[closes], 1)
        marks[places] = False
        at = end
    ids, n = np.concatenate([firsts, seconds, thirds]), np.concatenate(counts)
    return pa.table({"id": ids[n > 0], "n": n[n > 0]})
