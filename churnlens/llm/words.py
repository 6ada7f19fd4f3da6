"""Words of whole text columns as numpy arrays.

A batch of texts is one byte buffer, so words are found for all rows at once
instead of per row in Python.  Word characters are given as a table over byte
values; bytes of non-ASCII characters are always 128 or more, so a table that
treats those alike cuts UTF-8 text at the right places.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; a longer single text is one slice.
SLICE_BYTES = 2 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Digits, a-z (after lower-casing) and everything outside ASCII.
WORD_BYTES = np.zeros(256, dtype=bool)
WORD_BYTES[48:58] = WORD_BYTES[97:123] = WORD_BYTES[128:] = True

_BASE = 0x9E3779B97F4A7C15
_MIX = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and their bounds (rows + 1 offsets); null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text."""
    for batch in batches:
        _, bounds = text_buffer(batch.column(column))
        begin = 0
        while begin < batch.num_rows:
            end = int(np.searchsorted(bounds, bounds[begin] + limit, side="right")) - 1
            end = min(max(end, begin + 1), batch.num_rows)
            yield batch.slice(begin, end - begin)
            begin = end


def _powers(base: int, n: int, kept: dict[int, np.ndarray] = {}) -> np.ndarray:
    have = kept.get(base)
    if have is None or len(have) < n:
        size = max(n, SLICE_BYTES + (SLICE_BYTES >> 2))
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        have = np.cumprod(steps, dtype=np.uint64)
        if size <= 4 * SLICE_BYTES:
            kept[base] = have
    return have[:n]


def scramble(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> np.uint64(29))


@dataclass
class Words:
    """Words of a slice: ``raw`` and lower-cased ``data`` bytes, row ``bounds``,
    byte ``start`` and ``end`` of every word, and the ``first`` word of each row
    (rows + 1 entries)."""

    raw: np.ndarray
    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        """The row of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def codes(self) -> np.ndarray:
        """A 64-bit code of every lower-cased word."""
        return self.span_codes(self.start, self.end)

    def span_codes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit code of the bytes in every span, wherever it stands."""
        n = len(self.data)
        if not hasattr(self, "_sums"):
            self._sums = np.zeros(n + 1, dtype=np.uint64)
            np.cumsum(_MIX[self.data] * _powers(_BASE, n), out=self._sums[1:])
        back = _powers(pow(_BASE, -1, 1 << 64), n + 1)
        return scramble((self._sums[end] - self._sums[start]) * back[start] + (end - start).astype(np.uint64))


def split_words(texts: pa.Array, inside: np.ndarray = WORD_BYTES) -> Words:
    """Find the runs of ``inside`` bytes in every lower-cased (A-Z) text."""
    raw, bounds = text_buffer(texts)
    data = _LOWER[raw]
    flags = np.zeros(len(data) + 1, dtype=bool)
    flags[:-1] = inside[data]
    starts, ends = flags.copy(), flags.copy()
    starts[1:] &= ~flags[:-1]
    ends[:-1] &= ~flags[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts[edges] |= flags[edges]
    ends[edges - 1] |= flags[edges - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(raw, data, bounds, start, end, np.searchsorted(start, bounds))


def word_codes(text: str) -> np.ndarray:
    """The codes of the words of one text."""
    return split_words(pa.array([text])).codes()
