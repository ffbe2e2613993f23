"""Suffix arrays by difference cover."""

from __future__ import annotations

import numpy as np


def names_of(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Number keys by their order, equal keys alike; returns the numbers and how many there are."""
    order = np.argsort(keys)
    new = np.concatenate([[0], keys[order][1:] != keys[order][:-1]]).astype(np.int64)
    out = np.empty(len(keys), np.int64)
    out[order] = np.cumsum(new)
    return out, int(new.sum()) + 1


# Below this, three symbols or ranks fit into one 64-bit key.
PACKED = 1 << 20


def suffix_ranks(symbols: np.ndarray, packed: int = PACKED) -> np.ndarray:
    """The place of each suffix in the order of all suffixes.

    ``symbols`` are non-negative numbers; they and the length are under 2**31.
    Positions not divisible by three are the cover: their triples are sorted and named,
    and the names, where not yet distinct, are ranked the same way. The other suffixes
    are one symbol before a cover suffix, which orders them; both orders are then merged.
    """
    n = len(symbols)
    if n < 3:
        return np.argsort(np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), np.int64))
    s = np.concatenate([symbols.astype(np.int64) + 1, np.zeros(3, np.int64)])
    small = max(n, int(s.max())) < packed

    def triples(at: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Keys that order positions by their symbol, the next one and what ``last`` has for the third."""
        if small:
            return (s[at] << 42) | (s[at + 1] << 21) | last[at + 2]
        return (s[at] << 32) | names_of((s[at + 1] << 32) | last[at + 2])[0]

    first, second = np.arange(1, n + 1, 3), np.arange(2, n + 1, 3)
    cover = np.concatenate([first, second])
    names, count = names_of(triples(cover, s))
    if count < len(cover):
        names = suffix_ranks(names, packed)
    rank = np.zeros(n + 3, np.int64)  # 0 stands for the end of the text
    rank[cover] = names + 1
    pair = lambda at: (s[at] << 32) | rank[at + 1]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(pair(rest))]
    first, second = (part[part < n][np.argsort(rank[part[part < n]])] for part in (first, second))
    keys = triples(np.concatenate([second, rest]), rank)
    by_second, by_rest = keys[:len(second)], keys[len(second):]
    out = np.empty(n, np.int64)
    out[rest] = np.arange(len(rest)) + np.searchsorted(pair(first), pair(rest)) + np.searchsorted(by_second, by_rest)
    inner = np.concatenate([first, second])
    place = np.empty(len(inner), np.int64)
    place[np.argsort(rank[inner])] = np.arange(len(inner))
    out[inner] = place + np.concatenate([np.searchsorted(pair(rest), pair(first)), np.searchsorted(by_rest, by_second)])
    return out


def equal_prefixes(text: np.ndarray, symbols: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Order ``starts`` by suffix and number them so that equal ``size``-byte prefixes agree.

    ``size`` is at least 8. ``symbols`` is the text with separators that no suffixes
    share; each start must have ``size`` bytes before the next separator. Returns the
    ordered starts and their numbers, which rise along the order.
    """
    order = starts[np.argsort(suffix_ranks(symbols)[starts])]
    eight = np.zeros(len(text), np.uint64)
    for i in range(8):
        eight[:len(text) - i] |= text[i:].astype(np.uint64) << np.uint64(8 * i)
    differs = np.zeros(max(0, len(order) - 1), bool)
    for offset in [*range(0, size - 8, 8), size - 8]:
        part = eight[order + offset]
        differs |= part[1:] != part[:-1]
    return order, np.concatenate([[0], np.cumsum(differs)])[:len(order)]
