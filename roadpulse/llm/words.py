"""The words of many texts at once, as places in one row of bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Bytes of text taken at a time; a longer text is taken alone.
BYTES_AT_ONCE = 1 << 21

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def text_slices(batches: Iterable[pa.RecordBatch], column: int, limit: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in order, cut so that the column's texts fill at most ``limit`` bytes."""
    for batch in batches:
        _, bounds = joined(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(bounds, bounds[start] + limit, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in a row, and where each text starts and the last one ends; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    codes = np.frombuffer(column.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    return codes, bounds - bounds[0]


def lowered(codes: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[codes]


def word_spans(codes: np.ndarray, bounds: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each longest run of word bytes that lies within one text."""
    inside = in_word[codes]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(codes))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def owners(starts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The number of the text in which each place lies."""
    return np.searchsorted(bounds, starts, side="right") - 1
