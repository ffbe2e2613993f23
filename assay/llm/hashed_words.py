"""The words of many texts as arrays of positions and hashes."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

# Letters in lower case, digits and all bytes above ASCII stay; anything else parts words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                   for b in range(256))
MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)


@dataclass
class Words:
    """The words of several texts, one after the other, as positions in one buffer."""
    buffer: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray  # words before each text, and at last the number of all words

    def shingles(self, size: int) -> np.ndarray:
        """A hash for each run of ``size`` words, also across texts."""
        n = max(0, len(self.hashes) - size + 1)
        out = np.zeros(n, np.uint64)
        for i in range(size):
            out = out * np.uint64(MULTIPLIER) + self.hashes[i:i + n]
        return out ^ (out >> np.uint64(32))

    def between(self, first: int, stop: int) -> list[bytes]:
        return self.buffer[self.starts[first]:self.ends[stop - 1]].split()


def powers_of(base: int, count: int) -> np.ndarray:
    """The powers 0 to ``count`` of ``base``, modulo 2**64."""
    factors = np.full(count + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


@dataclass
class Splitter:
    """Splits texts into hashed words; keeps the powers that its hashes need."""
    powers: np.ndarray = field(default_factory=lambda: np.ones(1, np.uint64))
    inverses: np.ndarray = field(default_factory=lambda: np.ones(1, np.uint64))

    def words(self, texts: list[bytes]) -> Words:
        buffer = b" ".join(texts).translate(WORD_BYTES) + b" "
        raw = np.frombuffer(buffer, np.uint8)
        if len(self.powers) <= len(raw):
            self.powers, self.inverses = powers_of(MULTIPLIER, len(raw)), powers_of(INVERSE, len(raw))
        edges = np.flatnonzero(np.diff(raw != 32, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(raw * self.powers[:len(raw)], dtype=np.uint64)])
        hashes = (sums[ends] - sums[starts]) * self.inverses[starts]
        begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
        return Words(buffer, starts, ends, hashes, np.searchsorted(starts, begins))
