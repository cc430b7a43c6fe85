"""Encoding texts with a ``tokenizers`` pipeline, each distinct piece of text once.

Where a tokenizer treats parts of a text independently, the ids of the text are
those of its parts in a row.  Texts repeat their words, so a task encodes the
distinct ones and copies their ids, which is several times cheaper.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedlake.llm.wordhash import hash_pieces, utf8

#: Distinct pieces remembered between batches; beyond it those go that were not met again.
REMEMBERED = 300_000
#: Pieces encoded at a time: the tokenizer's result for a piece takes far more memory than its ids.
AT_ONCE = 1 << 13
#: Pieces joined into one text where the tokenizer allows it, and the sign between them, rare in texts.
JOINED, DIVIDER = 64, "\x01"


class PieceEncoder:
    """Encodes runs of text pieces and remembers the ids of those it has seen.

    With ``drops_space``, white space around a piece must not change its ids.  Pieces are then
    encoded several in a text, which saves a good part of the tokenizer's work for each.
    """

    def __init__(self, tokenizer, drops_space: bool = False) -> None:
        self.tokenizer = tokenizer
        mark = tokenizer.encode(DIVIDER, add_special_tokens=False).ids if drops_space else []
        self.divider = mark[0] if len(mark) == 1 else None
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([""], pa.large_string())  # the empty piece has no ids
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(2, np.int64)
        self.hashes, self.places = np.zeros(1, np.uint64), np.zeros(1, np.int64)  # of the known pieces, by hash
        self.met_again = np.ones(1, bool)

    def _forget_rare(self) -> None:
        """Keep the pieces that were met again since they were added or last kept."""
        kept = np.flatnonzero(self.met_again)
        if len(kept) > REMEMBERED // 2:
            self._forget()
            return
        sizes = np.diff(self.starts)[kept]
        starts = np.concatenate(([0], np.cumsum(sizes)))
        self.ids = self.ids[np.repeat(self.starts[kept] - starts[:-1], sizes) + np.arange(starts[-1])]
        self.starts, self.known = starts, self.known.take(pa.array(kept))
        by_hash = self.met_again[self.places]
        self.hashes, self.places = self.hashes[by_hash], (np.cumsum(self.met_again) - 1)[self.places[by_hash]]
        self.met_again = np.arange(len(kept)) == 0

    def _encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces in a row, and how many each has."""
        ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for at in range(0, len(pieces), AT_ONCE):
            texts = pieces.slice(at, AT_ONCE).to_pylist()
            for found in self._each(texts) if self.divider is None else self._joined(texts):
                ids.append(found[0])
                sizes.append(found[1])
        return np.concatenate(ids), np.concatenate(sizes)

    def _each(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        yield np.fromiter(chain.from_iterable(encoded), np.uint32, int(sizes.sum())), sizes

    def _joined(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        groups = [texts[i:i + JOINED] for i in range(0, len(texts), JOINED)]
        rows = [f" {DIVIDER} ".join([*g, ""]) for g in groups]
        for group, row in zip(groups, self.tokenizer.encode_batch_fast(rows, add_special_tokens=False), strict=True):
            ids = np.array(row.ids, np.uint32)
            inside = ids != self.divider
            ends = np.flatnonzero(~inside)
            if len(ends) == len(group):
                yield ids[inside], np.diff(ends, prepend=-1) - 1
            else:  # a piece holds the sign itself
                yield from self._each(group)

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """Where each distinct piece stands in the memory, after adding the new ones."""
        if len(self.known) + len(pieces) > REMEMBERED:
            self._forget_rare()
        data, bounds = utf8(pieces)
        hashes = hash_pieces(data[bounds[0]:bounds[-1]], bounds[:-1] - bounds[0], bounds[1:] - bounds[0])
        near = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        places = self.places[near]
        same = pc.equal(self.known.take(pa.array(places)), pieces).to_numpy(zero_copy_only=False)
        self.met_again[places[same]] = True
        new = np.flatnonzero(~same)
        added = pieces.take(pa.array(new))
        ids, sizes = self._encode(added)
        places[new] = np.arange(len(new)) + len(self.known)
        new = new[np.argsort(hashes[new])]
        where = np.searchsorted(self.hashes, hashes[new])
        self.hashes, self.places = np.insert(self.hashes, where, hashes[new]), np.insert(self.places, where, places[new])
        self.ids = np.concatenate((self.ids, ids))
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(sizes)))
        self.known = pa.concat_arrays([self.known, added])
        self.met_again = np.concatenate((self.met_again, np.zeros(len(added), bool)))
        return places

    def encode(self, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces ``data[cuts[i]:cuts[i + 1]]`` in a row, and each piece's offset into them.

        ``cuts`` rise and lie between characters.
        """
        if len(cuts) < 2:
            return np.zeros(0, np.uint32), np.zeros(len(cuts), np.int64)
        buffers = [None, pa.py_buffer(np.ascontiguousarray(cuts, np.int64)), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, buffers).dictionary_encode()
        place = self._places(pieces.dictionary)[pieces.indices.to_numpy()]
        counts = np.diff(self.starts)[place]
        offsets = np.concatenate(([0], np.cumsum(counts)))
        source = np.repeat(self.starts[place] - offsets[:-1], counts)
        source += np.arange(offsets[-1])
        return self.ids[source], offsets
