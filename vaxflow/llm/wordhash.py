"""Vectorised word and shingle hashing over Arrow text columns.

The corpus operators that compare texts (near duplicates, contamination,
repeated passages) all need the same three things from a batch of documents:
where the words are, a 64-bit hash of each word, and a hash of every run of
``k`` words.  Doing this with numpy over the batch's UTF-8 buffer costs a few
nanoseconds per byte and no Python object per word.

A word is a maximal run of bytes other than space and ``\\x09`` to ``\\x0D``.
Those bytes never occur inside a multi-byte UTF-8 character, so words found
on bytes are the words of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Odd multipliers of the polynomial hashes of words and of runs of words, with
# their inverses modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_RUN_BASE = 0xD6E8FEB86659FD93
_RUN_BASE_INVERSE = pow(_RUN_BASE, -1, 1 << 64)

# Text is processed in chunks of about this many bytes, so that the working
# arrays (a few dozen bytes per byte of text) stay small in every task.
CHUNK_BYTES = 512 << 10


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a uint64 array over all 64 bits (a bijective finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if lower:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[WHITE_SPACE] = 0
    return values


_VALUES = {False: _byte_values(False), True: _byte_values(True)}
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i < n``; kept up to the length of a chunk."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if n <= CHUNK_BYTES + 1:
            _POWERS[base] = known
    return known[:n]


@dataclass
class Words:
    """The words of a few documents, as parallel arrays.

    ``data`` holds the documents' bytes; word ``i`` is
    ``data[starts[i]:ends[i]]``; document ``d`` owns the words from
    ``first[d]`` up to ``first[d + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def documents(self) -> np.ndarray:
        """The document number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash per word; ``lower`` folds A-Z into a-z."""
        hashes, at = np.zeros(len(self.starts), dtype=np.uint64), 0
        while at < len(hashes):
            # A very long text is hashed in slices, cut between words.
            upto = max(at + 1, int(np.searchsorted(self.ends, self.starts[at] + CHUNK_BYTES, side="right")))
            first, last = self.starts[at], self.ends[upto - 1]
            starts = self.starts[at:upto] - first
            weighted = _VALUES[lower][self.data[first:last]]
            weighted *= _powers(_BASE, last - first)
            hashes[at:upto] = mix(np.add.reduceat(weighted, starts) * _powers(_BASE_INVERSE, last - first)[starts])
            at = upto
        return hashes

    def shingles(self, hashes: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``k`` words inside one document, and the
        number of runs per document (zero where it has fewer words)."""
        counts = np.maximum(self.counts() - (k - 1), 0)
        if len(hashes) < k:
            return np.zeros(0, dtype=np.uint64), counts
        # A run's polynomial hash is a difference of running sums, moved back
        # to position zero.
        sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
        np.cumsum(hashes * _powers(_RUN_BASE, len(hashes)), out=sums[1:])
        runs = (sums[k:] - sums[:-k]) * _powers(_RUN_BASE_INVERSE, len(hashes) - k + 1)
        at = np.repeat(self.first[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
        return mix(runs[at + np.arange(len(at))]), counts


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Locate the words of documents laid end to end in ``data``."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~WHITE_SPACE[data]
    begins = inside[1:-1] & ~inside[:-2]
    finishes = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[1:-1][cuts]
    finishes[cuts - 1] = inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes, laid end to end, and its ``n + 1`` offsets.

    NULL counts as empty.
    """
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], text: str,
           max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows with about ``max_bytes`` of ``text``.

    Every row stays whole: a longer text is a chunk of its own.  Yields the
    rows, their bytes laid end to end and the offsets.
    """
    for batch in batches:
        data, offsets = flat_bytes(batch.column(batch.schema.get_field_index(text)))
        at = 0
        while at < batch.num_rows:
            upto = int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1
            upto = min(max(upto, at + 1), batch.num_rows)
            yield batch.slice(at, upto - at), data[offsets[at]:offsets[upto]], offsets[at:upto + 1] - offsets[at]
            at = upto


def segment_unique(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and de-duplicate each run of ``counts[d]`` values by itself."""
    edges = np.concatenate([[0], np.cumsum(counts)])
    values = values.copy()
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if b - a > 1:
            values[a:b].sort()
    keep = np.ones(len(values), dtype=bool)
    keep[1:] = values[1:] != values[:-1]
    keep[edges[:-1][counts > 0]] = True
    total = np.concatenate([[0], np.cumsum(keep)])
    return values[keep], total[edges[1:]] - total[edges[:-1]]
