"""Byte views of text columns inside Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Texts are worked on in slices of about this many bytes, which bounds the
# size of temporary arrays.  A longer text makes a slice of its own.
SLICE_BYTES = 1 << 20


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(offsets, data)`` of a string column: text ``i`` is the UTF-8 bytes
    ``data[offsets[i]:offsets[i + 1]]``.  A null text is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return offsets - offsets[0], data[offsets[0] : offsets[-1]]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts have about ``size`` bytes together."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        stop = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        stop = min(rows, max(stop, start + 1))
        yield start, stop
        start = stop


def carried_schema(docs: DataFrame, columns: list[str], *more: str) -> str:
    """Schema text of ``columns`` of ``docs`` followed by new columns."""
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    return ", ".join([*(f"`{c}` {kinds[c]}" for c in columns), *more])
