"""Merging Burrows-Wheeler transforms of text collections to find repeated strings.

Each shard's suffixes are sorted once.  The transforms of all shards are then merged by
refining their interleave: every round orders the suffixes by a few more leading bytes,
reading nothing but the transforms, which hold the bytes before each suffix.  Neighbours
that were never told apart share all bytes compared, so repeated strings are runs of the merge.
"""

from __future__ import annotations

import numpy as np

#: Stands after every text; never part of UTF-8.
END = 0xFF


def _leading(text: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` (up to 8) bytes from each place of ``text`` on, read round its end, as one number."""
    out = np.zeros(len(text), np.uint64)
    for k in range(count):
        out <<= np.uint64(8)
        out |= np.roll(text, -k)
    return out


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Order of the rotations of ``text`` by ``depth`` bytes or more, by doubling the length they are compared on."""
    size = len(text)
    bits = np.uint64(size.bit_length())
    mask = (np.uint64(1) << bits) - np.uint64(1)
    places = np.arange(size, dtype=np.uint64)
    length = (64 - int(bits)) // 8  # bytes that fit beside a place
    key = _leading(text, length) << bits | places
    key.sort()
    while True:
        order = (key & mask).astype(np.int64)
        key >>= bits
        ranked = np.concatenate(([0], np.cumsum(key[1:] != key[:-1])))
        if ranked[-1] == size - 1 or length >= min(depth, size):
            return order
        rank = np.empty(size, np.uint64)
        rank[order] = ranked
        # Two ranks beside a place: texts of up to two million bytes.
        key = (rank << bits | np.roll(rank, -length)) << bits | places
        key.sort()
        length *= 2


def merge(shards: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge the transforms of up to 256 shards.

    Returns the suffixes of the shards' concatenation in merged order, and the run of
    each: suffixes of one run share their first ``depth`` bytes.
    """
    starts = np.cumsum([0, *map(len, shards)])
    orders = [sort_suffixes(s, depth) for s in shards]
    suffixes = np.concatenate([o + a for o, a in zip(orders, starts, strict=False)])
    size = len(suffixes)
    shard = np.repeat(np.arange(len(shards), dtype=np.uint8), np.diff(starts))
    place = np.arange(size, dtype=np.int32)  # in the shards' transforms, of each suffix of the merge
    run = np.zeros(size, np.int32)
    place_bits = np.uint64(size.bit_length())
    mask = (np.uint64(1) << place_bits) - np.uint64(1)
    widest = (64 - int(place_bits)) // 8  # bytes that fit beside a place
    transform, width = None, 0
    while depth:
        if width != min(widest, depth):
            width = min(widest, depth)
            transform = np.concatenate([np.roll(_leading(s, width), width)[o] for s, o in zip(shards, orders, strict=True)])
        depth -= width
        key = transform[place] << place_bits
        key |= np.arange(size, dtype=np.uint64)
        key.sort()  # by the bytes before; equal ones stay in the order of the last round
        order = (key & mask).astype(np.int32)
        key >>= place_bits
        run, shard = run[order], shard[order]
        new = np.zeros(size, bool)
        new[1:] = (key[1:] != key[:-1]) | (run[1:] != run[:-1])
        run = np.cumsum(new, dtype=np.int32)
        place[np.argsort(shard, kind="stable")] = np.arange(size, dtype=np.int32)
    return suffixes[place], run


def first_sources(texts: list[bytes], sources: np.ndarray, length: int, shard_bytes: int = 1 << 18) -> list[np.ndarray]:
    """For each ``length``-byte string of each text, the smallest source of a text that holds it.

    ``texts`` are distinct and at least ``length`` long.
    """
    shard_bytes = max(shard_bytes, sum(len(t) + 1 for t in texts) // 200)
    shards, part, size = [], [], 0
    for text in texts:
        part.append(text)
        size += len(text) + 1
        if size >= shard_bytes:
            shards.append(part)
            part, size = [], 0
    shards += [part] if part else []
    end = bytes([END])
    suffixes, run = merge([np.frombuffer(end.join(s) + end, np.uint8) for s in shards], length)
    sizes = np.array([len(t) for t in texts])
    begins = np.concatenate(([0], np.cumsum(sizes + 1)))
    text = np.repeat(np.arange(len(texts)), sizes + 1)
    whole = np.arange(begins[-1]) - begins[text] <= sizes[text] - length
    kept = whole[suffixes]
    suffixes, run = suffixes[kept], run[kept]
    firsts = np.flatnonzero(np.concatenate(([True], run[1:] != run[:-1])))
    least = np.minimum.reduceat(sources[text[suffixes]], firsts)
    out = np.empty(begins[-1], np.int64)
    out[suffixes] = np.repeat(least, np.diff(np.append(firsts, len(run))))
    return [out[a:a + n - length + 1] for a, n in zip(begins[:-1], sizes, strict=True)]
