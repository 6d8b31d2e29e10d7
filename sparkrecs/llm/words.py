"""Words of whole texts as 64-bit hashes, computed for a block of texts at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; the letters A to Z count as a to z. Every function
works on the UTF-8 bytes of an Arrow column, so no Python string is made per
word. Blocks are cut by size, which bounds memory whatever the text lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all of them."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, pa.Array]]:
    """Cut a column into blocks of about ``limit`` bytes: (first row, end row, texts).

    A null text becomes an empty one. A text longer than the limit is a block alone.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    first, n = 0, len(texts)
    while first < n:
        done = ends[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield first, end, texts.slice(first, end - first)
        first = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a block from ``text_blocks`` and the offset of each text (one more at the end)."""
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def word_spans(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word, and for each text the number of its first word (one more at the end)."""
    table = np.ones(256, bool)
    table[[32, 9, 10, 11, 12, 13]] = False
    inside = table[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[at[:-1][at[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.searchsorted(starts, at)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a block, and for each text the number of its first word.

    A word's hash is a polynomial in its bytes modulo 2^64. It is summed with
    powers of the position in the block and then divided by the power at the
    word's start, so equal words get equal hashes wherever they stand.
    """
    data, at = text_bytes(texts)
    starts, first = word_spans(data, at)
    if not len(starts):
        return np.zeros(0, np.uint64), first
    table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    table[65:91] = table[97:123]
    table[[32, 9, 10, 11, 12, 13]] = 0
    powers = np.full(len(data), _BASE, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    inverse = np.full(len(data), _INVERSE, np.uint64)
    inverse[0] = 1
    np.multiply.accumulate(inverse, out=inverse)
    return mix(np.add.reduceat(table[data] * powers, starts) * inverse[starts]), first


def shingle_sets(texts: pa.Array, size: int = 5) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``size`` words.

    A text with fewer words has its whole word sequence as the one element; a
    text without words has none.
    """
    words, first = word_hashes(texts)
    step = np.uint64(0xC2B2AE3D27D4EB4F)
    runs = np.zeros(len(words), np.uint64)
    for i in range(size):
        end = max(0, len(words) - i)
        runs[:end] = runs[:end] * step + words[i:]
    runs = mix(runs)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(runs[a : b - size + 1]))
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for w in words[a:b]:
                whole = mix(whole * step + w)
            sets.append(whole)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
