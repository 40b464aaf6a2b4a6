"""Simple-8b coding: as many small numbers as fit in each 64-bit word, under a 4-bit selector.

A block of ids starts with its own table of ids, most frequent first, so that frequent ids
become small numbers.  Ids that a table has no room for are written as the escape code 0, and
their values follow the words.  Coding and decoding work on whole arrays.
"""

from __future__ import annotations

import numpy as np

#: By selector: how many numbers a word holds, and the bits of each.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
#: Ids in a block's table; the rest, and ids that occur once, are escaped.
TABLE_SIZE = (1 << 15) - 1


def pack(values: np.ndarray) -> np.ndarray:
    """64-bit words for numbers below 2**60; each word takes as many as possible."""
    n = len(values)
    values = values.astype(np.uint64)
    selector = np.full(n, len(COUNTS) - 1, np.int8)
    padded = np.concatenate([values, np.zeros(60, np.uint64)])
    wide = np.zeros(len(padded) + 1, np.int32)
    for s in range(len(COUNTS) - 2, -1, -1):
        count, width = int(COUNTS[s]), int(WIDTHS[s])
        np.cumsum(padded >> np.uint64(width) != 0, out=wide[1:])
        fits = wide[count:count + n] == wide[:n]
        if not fits.any():
            break
        selector[fits] = s
    steps = COUNTS[selector].tolist()
    at, starts = 0, []
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    chosen = selector[starts].astype(np.int64) if n else np.empty(0, np.int64)
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen):
        own = np.flatnonzero(chosen == s)
        for k in range(COUNTS[s]):
            words[own] |= padded[starts[own] + k] << np.uint64(k * WIDTHS[s])
    return words


def unpack(words: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` numbers that ``pack`` put into ``words``."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    starts = np.cumsum(counts) - counts
    values = np.zeros(int(counts.sum()), np.uint64)
    for s in np.unique(selector):
        own = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            values[starts[own] + k] = words[own] >> np.uint64(k * WIDTHS[s]) & mask
    return values[:n]


def encode_block(ids: np.ndarray) -> bytes:
    """One block: four counts (ids, table, words, escapes), then table, words and escaped ids."""
    known, inverse, counts = np.unique(ids.astype(np.uint32), return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    order = order[:min(TABLE_SIZE, int((counts > 1).sum()))]
    code = np.zeros(len(known), np.uint32)
    code[order] = np.arange(1, len(order) + 1)
    codes = code[inverse]
    words, escaped = pack(codes), ids[codes == 0]
    head = np.array([len(ids), len(order), len(words), len(escaped)], "<u4")
    return b"".join([head.tobytes(), known[order].astype("<u4").tobytes(), words.astype("<u8").tobytes(),
                     escaped.astype("<u4").tobytes()])


def decode_block(data: bytes) -> np.ndarray:
    """The ids of a block that ``encode_block`` made, as unsigned 32-bit numbers."""
    n, known, words, escaped = np.frombuffer(data, "<u4", 4).tolist()
    at = 16 + 4 * known
    codes = unpack(np.frombuffer(data, "<u8", words, at), n)
    table = np.concatenate([np.zeros(1, "<u4"), np.frombuffer(data, "<u4", known, 16)])
    ids = table[codes.astype(np.int64)]
    ids[codes == 0] = np.frombuffer(data, "<u4", escaped, at + 8 * words)
    return ids
