"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once with numpy.

A word is a run of bytes other than space and the control characters 9 to 13; the letters A-Z
are lower-cased and everything else is kept.  A text's shingle set holds its distinct runs of
``width`` consecutive words.  A text with fewer words has one shingle, the whole sequence; a
text without words has none.  NULL counts as an empty text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in runs of about this many bytes, so temporary arrays stay in cache.
CHUNK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_WIDTH_KEYS = np.random.default_rng(11).integers(1, 1 << 63, 64, dtype=np.uint64) * 2 + 1


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()
_SEPARATOR = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES)
        tables = []
        for factor in (_BASE, _INVERSE):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = tuple(tables)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly; equal values stay equal."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _word_hashes(data: np.ndarray, starts_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word in ``data`` and the number of words before each text start."""
    n = len(data)
    powers, inverse = _power_tables(n)
    in_word = np.zeros(n + 2, bool)
    in_word[1:-1] = ~_SEPARATOR[data]
    begins = in_word[1:-1] & ~in_word[:-2]
    cuts = starts_at[(starts_at > 0) & (starts_at < n)]
    begins[cuts] = in_word[cuts + 1]
    ends = in_word[1:-1] & ~in_word[2:]
    ends[cuts - 1] = in_word[cuts]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers[:n], out=sums[1:])
    return mix((sums[last + 1] - sums[first]) * inverse[first]), np.searchsorted(first, starts_at)


def _runs(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of about CHUNK_BYTES together; a long text stands alone."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        yield at, min(to, n)
        at = to


def shingle_runs(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The shingle hashes of each text in the order of its words, repeats included."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer or b"", np.uint8)
    for lo, hi in _runs(offsets):
        own = offsets[lo:hi + 1]
        words, before = _word_hashes(data[own[0]:own[-1]], own - own[0])
        joined = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            joined += words[k:k + len(joined)] * _WIDTH_KEYS[k]
        joined = mix(joined)
        for a, b in zip(before[:-1], before[1:]):
            if b - a >= width:
                yield joined[a:b - width + 1]
            elif b > a:
                whole = (words[a:b] * _WIDTH_KEYS[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield mix(np.array([whole], np.uint64))
            else:
                yield np.empty(0, np.uint64)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    return map(np.unique, shingle_runs(texts, width))
