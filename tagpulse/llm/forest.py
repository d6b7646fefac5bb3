"""Spanning forests of pairs inside one task."""

from __future__ import annotations

import numpy as np


def spanning_forest(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewer than ``size`` edges that join the same vertices as the pairs
    ``(a, b)`` of vertices below ``size``."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if (root == before).all():
            break
    child = np.flatnonzero(root != np.arange(size))
    return child, root[child]
