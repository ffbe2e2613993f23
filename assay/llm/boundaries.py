"""A compressed set of byte offsets that answers where its k-th member is."""

from __future__ import annotations

import numpy as np

# Offsets are kept in chunks of this many values, each in the form that needs fewest bytes.
CHUNK_BITS = 16
CHUNK = 1 << CHUNK_BITS
BITMAP_BYTES = CHUNK // 8


class Runs:
    """Offsets that mostly follow one another: the first of each run, and members before it."""

    def __init__(self, members: np.ndarray):
        first = np.flatnonzero(np.diff(members, prepend=-2) != 1)
        self.starts, self.before = members[first].astype(np.uint16), first.astype(np.uint16)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, ranks, side="right") - 1
        return self.starts[run].astype(np.int64) + ranks - self.before[run]


class Array:
    """A few scattered offsets, as they are."""

    def __init__(self, members: np.ndarray):
        self.members = members.astype(np.uint16)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.members[ranks].astype(np.int64)


class Bitmap:
    """Many scattered offsets: one bit each, and the members before each byte."""

    def __init__(self, members: np.ndarray):
        present = np.zeros(CHUNK, np.uint8)
        present[members] = 1
        self.bits = np.packbits(present)
        self.upto = np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        byte = np.searchsorted(self.upto, ranks, side="right")
        nth = ranks - np.where(byte > 0, self.upto[byte - 1], 0)
        seen = np.cumsum(np.unpackbits(self.bits[byte][:, None], axis=1), axis=1)
        return byte * 8 + (seen <= nth[:, None]).sum(axis=1)


class Boundaries:
    """The set positions of a mask, in chunks with the number of members before each chunk."""

    def __init__(self, mask: np.ndarray):
        self.chunks = []
        sizes = []
        for start in range(0, len(mask), CHUNK):
            members = np.flatnonzero(mask[start:start + CHUNK])
            runs = 1 + np.count_nonzero(np.diff(members) != 1) if len(members) else 0
            needs = {Runs: 4 * runs, Array: 2 * len(members), Bitmap: BITMAP_BYTES}
            self.chunks.append(min(needs, key=needs.get)(members))
            sizes.append(len(members))
        self.upto = np.cumsum(sizes, dtype=np.int64)

    def __len__(self) -> int:
        return int(self.upto[-1]) if len(self.upto) else 0

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The members with the given ranks, counted from 0."""
        found = np.empty(len(ranks), np.int64)
        chunk = np.searchsorted(self.upto, ranks, side="right")
        for c in np.unique(chunk):
            here = chunk == c
            found[here] = c * CHUNK + self.chunks[c].select(ranks[here] - (self.upto[c - 1] if c else 0))
        return found
