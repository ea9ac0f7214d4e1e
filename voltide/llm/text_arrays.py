"""Words and shingles of whole Arrow text columns as NumPy arrays.

A batch of texts is handled as one byte array with offsets.  Word hashes
come from prefix sums of a polynomial over the bytes, so no Python code runs
for a single word, and memory is bounded by fixed-size blocks however long a
text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 22
BLOCK_BYTES = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = np.random.default_rng(12).integers(1, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_UPPER = np.arange(ord("A"), ord("Z") + 1)
_FOLDED = _BYTE_VALUES.copy()
_FOLDED[_UPPER] = _BYTE_VALUES[_UPPER + 32]

#: Word characters: everything but ASCII white space.
SPACE_SEPARATED = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Word characters: ASCII letters and digits and all bytes of longer characters.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up, cls.down


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows: (first row, end row, bytes, offsets).

    A run holds about ``max_bytes``, or one text if that is longer.  Nulls
    count as empty texts.
    """
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1] if n else np.zeros(1, int)
    held = column.buffers()[2] if n else None
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    start = 0
    while start < n:
        stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), n)
        yield start, stop, data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start]
        start = stop


def word_spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and each text's first word (one entry more than texts)."""
    inside = word_bytes[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    finishes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words with A-Z lower-cased, and each text's first word."""
    starts, ends, first = word_spans(data, offsets, word_bytes)
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, low + BLOCK_BYTES, side="right")))
        high = ends[stop - 1]
        up, down = _Powers.upto(int(high - low) + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_FOLDED[data[low:high]] * up[:high - low], out=sums[1:])
        begin = starts[at:stop] - low
        out[at:stop] = (sums[ends[at:stop] - low] - sums[begin]) * down[begin]
        at = stop
    return mix(out), first


def word_ngrams(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words inside a text, and each text's first one."""
    counts = np.maximum(np.diff(first) - n + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], counts)
    total = np.full(len(at), n, np.uint64)
    for k in range(n):
        total += words[at + k] * _PLACES[k]
    return mix(total), bounds


def shingles(words: np.ndarray, first: np.ndarray, n: int) -> list[np.ndarray]:
    """Each text's distinct ``n``-word shingles, sorted; a shorter text is one shingle, a text without words none."""
    grams, bounds = word_ngrams(words, first, n)
    out = []
    for k in range(len(first) - 1):
        count = first[k + 1] - first[k]
        if count >= n:
            out.append(np.unique(grams[bounds[k]:bounds[k + 1]]))
        else:
            out.append(word_ngrams(words[first[k]:first[k + 1]], np.array([0, count]), int(count))[0] if count else grams[:0])
    return out
