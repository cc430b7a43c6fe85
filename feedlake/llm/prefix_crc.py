"""CRC-32 of many substrings of one buffer, from the checksums of its prefixes.

A checksum is linear over bits: the one of ``data[i:j]`` is that of ``data[:j]`` with the
one of ``data[:i]``, moved on by ``j - i`` zero bytes, taken away (both are exclusive ors).
So a buffer is scanned once, and any number of overlapping pieces cost a few lookups each.
"""

from __future__ import annotations

import zlib

import numpy as np

_BYTES = np.arange(256, dtype=np.uint32)
#: Lengths up to this have a table each for moving a checksum; longer ones go by powers of two.
SHORT = 64


def _byte_steps() -> np.ndarray:
    """What each value of the lowest byte adds when a checksum moves on by one byte."""
    table = _BYTES.copy()
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)  # the polynomial of CRC-32
    return table


_STEP = _byte_steps()


def _apply(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    """Move checksums by the linear map ``table`` (byte place, byte value)."""
    return (table[0][crcs & 255] ^ table[1][(crcs >> 8) & 255] ^ table[2][(crcs >> 16) & 255] ^ table[3][crcs >> 24])


def _maps() -> tuple[np.ndarray, list[np.ndarray]]:
    maps = [np.stack([_BYTES << np.uint32(8 * k) for k in range(4)])]
    for _ in range(SHORT):
        maps.append(_STEP[maps[-1] & 255] ^ (maps[-1] >> 8))
    powers = [maps[1]]
    for _ in range(40):
        powers.append(_apply(powers[-1], powers[-1]))
    return np.stack(maps), powers


_SHORT_MAPS, _POWER_MAPS = _maps()


def moved(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Checksums moved on by ``lengths`` zero bytes, without the checksum's own start and end values."""
    near = np.minimum(lengths, SHORT)
    out = np.zeros(len(crcs), np.uint32)
    for k in range(4):
        out ^= _SHORT_MAPS[near, k, (crcs >> np.uint32(8 * k)) & 255]
    rest = lengths - near
    for power, table in enumerate(_POWER_MAPS):
        at = np.flatnonzero(rest >> power & 1)
        if len(at):
            out[at] = _apply(table, out[at])
        if not (rest >> power).any():
            break
    return out


class RunningCrcs:
    """Checksums of all prefixes of ``data``.

    The buffer is cut into lanes that are scanned side by side, each from the checksum
    of all that stands before it.
    """

    def __init__(self, data: np.ndarray) -> None:
        self.width = max(int(np.sqrt(len(data))), 1)
        lanes = -(-len(data) // self.width)
        padded = np.zeros(lanes * self.width, np.uint8)
        padded[:len(data)] = data
        starts, crc = np.zeros(lanes, np.uint32), 0
        for k, lane in enumerate(padded.reshape(lanes, self.width)):
            starts[k] = crc
            crc = zlib.crc32(lane, crc)
        state = ~starts
        self.crcs = np.empty((self.width + 1, lanes), np.uint32)
        self.crcs[0] = starts
        for i, column in enumerate(np.ascontiguousarray(padded.reshape(lanes, self.width).T), 1):
            state = _STEP[(state ^ column) & 255] ^ (state >> 8)
            np.invert(state, out=self.crcs[i])

    def before(self, places: np.ndarray) -> np.ndarray:
        """Checksums of ``data[:place]``."""
        lane = np.maximum(places - 1, 0) // self.width
        return self.crcs[places - lane * self.width, lane] if self.crcs.size else np.zeros(len(places), np.uint32)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Checksums of ``data[start:end]``."""
        return self.before(ends) ^ moved(self.before(starts), ends - starts)
