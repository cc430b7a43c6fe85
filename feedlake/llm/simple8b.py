"""Simple-8b: whole numbers packed into 64-bit words, encoded and decoded with numpy.

The top four bits of a word select how many numbers follow and how wide each is.
Numbers are packed in blocks of :data:`BLOCK`; each block starts a new word, so all
blocks can be packed or unpacked side by side.  Numbers of more than 60 bits do not
fit any layout: they are packed as 0 and kept beside the words as escapes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK = 4096
#: Selector n: how many numbers a word holds, and the bits of each.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
#: First selector that is wide enough, for numbers of up to 16 bits.
_SMALL = sum((np.arange(1 << 16) >= 1 << int(w)).astype(np.int8) for w in WIDTHS[:-1])


class Packed(NamedTuple):
    """``size`` numbers: words, each block's first word, and escapes (places and values)."""

    size: int
    words: np.ndarray
    blocks: np.ndarray
    escape_at: np.ndarray
    escapes: np.ndarray


def pack(numbers: np.ndarray) -> Packed:
    """Pack unsigned numbers, each word holding as many of the next ones as fit."""
    numbers = numbers.astype(np.uint64)
    size = len(numbers)
    escape_at = np.flatnonzero(numbers >> np.uint64(60))
    escapes = numbers[escape_at]
    numbers[escape_at] = 0
    need = np.zeros(-(-size // BLOCK) * BLOCK, np.int8)  # first selector that is wide enough
    need[:size] = _SMALL[np.minimum(numbers, np.uint64(0xFFFF)).astype(np.uint16)]
    large = np.flatnonzero(numbers >> np.uint64(16))
    need[large] = sum((numbers[large] >= np.uint64(1 << int(w))).astype(np.int8) for w in WIDTHS[:-1])
    need = np.pad(need.reshape(-1, BLOCK), ((0, 0), (0, int(COUNTS[0]))))
    end = np.minimum((np.arange(size) // BLOCK + 1) * BLOCK, size)
    choice = np.full((len(need), BLOCK), len(COUNTS) - 1, np.int8)
    for s in range(len(COUNTS) - 2, -1, -1):
        fits, have = need <= s, 1  # as many numbers as the selector holds, from each place on
        while have < COUNTS[s]:
            step = min(have, COUNTS[s] - have)
            fits = fits[:, :-step] & fits[:, step:]
            have += step
        choice[fits[:, :BLOCK]] = s
    choice = choice.ravel()[:size]
    starts = np.zeros(size, bool)
    at = np.arange(0, size, BLOCK)
    while len(at):  # one word of every block at a time
        starts[at] = True
        after = at + COUNTS[choice[at]]
        at = after[after < end[at]]
    starts = np.flatnonzero(starts)
    chosen = choice[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s, (count, width) in enumerate(zip(COUNTS, WIDTHS, strict=True)):
        own = np.flatnonzero(chosen == s)
        place, packed = starts[own], words[own]
        room = end[place] - place  # the last word of a block may hold fewer numbers
        for k in range(count if len(own) else 0):
            inside = slice(None) if room.min() > k else np.flatnonzero(room > k)
            packed[inside] |= numbers[place[inside] + k] << np.uint64(k * width)
        words[own] = packed
    return Packed(size, words, np.searchsorted(starts, np.arange(0, size, BLOCK)), escape_at, escapes)


def unpack(packed: Packed) -> np.ndarray:
    """The numbers of :func:`pack`, as unsigned 64-bit values."""
    size, words, blocks, escape_at, escapes = packed
    out = np.zeros(size + int(COUNTS[0]), np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    before = np.concatenate(([0], np.cumsum(COUNTS[selector])))
    block = np.searchsorted(blocks, np.arange(len(words)), "right") - 1
    place = before[:-1] - before[blocks][block] + block * BLOCK
    end = np.minimum((block + 1) * BLOCK, size)
    for s, (count, width) in enumerate(zip(COUNTS, WIDTHS, strict=True)):
        own = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(width)) - 1)
        for k in range(count):
            inside = own[place[own] + k < end[own]]
            out[place[inside] + k] = (words[inside] >> np.uint64(k * width)) & mask
    out = out[:size]
    out[escape_at] = escapes
    return out
