"""Vectorised word hashing over Arrow text columns, used inside executor tasks.

Texts are handled as UTF-8 bytes, several documents at a time.  Each word's
64-bit hash is a difference of running sums, so the cost is a few array passes
per byte however long the words are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at a time; a longer document is hashed on its own.
CHUNK_BYTES = 1 << 19
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_CASED_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_VALUES = _CASED_VALUES.copy()
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z count as a-z


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and each row's offsets into them; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def row_chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive rows that hold about ``limit`` bytes each, one row at least."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def hash_words(data: np.ndarray, bounds: np.ndarray, separators: bytes = WHITE_SPACE,
               fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of consecutive texts, A-Z read as a-z unless ``fold_case`` is false.

    ``bounds`` are the texts' offsets into ``data``.  Returns the words' hashes
    and each text's offsets into them.
    """
    is_word = np.ones(256, dtype=bool)
    is_word[list(separators)] = False
    first, last = int(bounds[0]), int(bounds[-1])
    data, bounds = data[first:last], bounds - first
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = is_word[data]
    begins, ends = inside.copy(), np.zeros(len(data) + 1, dtype=bool)
    begins[1:] &= ~inside[:-1]
    ends[1:] = inside[:-1] & ~inside[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    cut = inner[inside[inner] & inside[inner - 1]]  # words of two texts that touch
    begins[cut] = ends[cut] = True
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    return hash_pieces(data, begins, ends, fold_case), np.searchsorted(begins, bounds)


def hash_pieces(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Hashes of the pieces ``data[begins[i]:ends[i]]``."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_BYTE_VALUES if fold_case else _CASED_VALUES)[data] * _power_table(len(data), _BASE), out=sums[1:])
    return mix((sums[ends] - sums[begins]) * _power_table(len(data), _BASE_INVERSE)[begins])


_TABLES: dict[int, np.ndarray] = {}


def _power_table(n: int, base: int) -> np.ndarray:
    table = _TABLES.get(base)
    if table is None or len(table) < n + 1:
        table = _powers(base, max(n + 1, CHUNK_BYTES + 1))
        if n <= CHUNK_BYTES:
            _TABLES[base] = table
    return table[:n] if base == _BASE else table


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; of the whole sequence if it is shorter."""
    size = min(size, len(words))
    if size == 0:
        return words
    n = len(words) - size + 1
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[k:k + n]
    return mix(out + np.uint64(size))
