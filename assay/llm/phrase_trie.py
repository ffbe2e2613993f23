"""Phrases counted in a shallow trie of word numbers over hash containers."""

from __future__ import annotations

# A container with more entries is split by the next byte of its phrases' numbers.
BURST = 4096


class PhraseTrie:
    """Counts of phrases, each given as the joined numbers of its words.

    Numbers are big-endian, so phrases sort by their first words, and the trie's paths are
    ranges of first words. A container is a hash table from the phrases of one path to
    their counts. One that grows too large bursts: the next byte joins the path.
    """

    def __init__(self, burst: int = BURST):
        self.burst = burst
        self.containers: dict[bytes, dict[bytes, int]] = {}
        self.inner: set[bytes] = {b""}
        self.size = 0

    def path_of(self, phrase: bytes) -> bytes:
        length = 0
        while phrase[:length] in self.inner:
            length += 1
        return phrase[:length]

    def add(self, phrases: list[bytes], counts: list[int]) -> None:
        """Add sorted phrases, so that those of one container come in a row."""
        path, box = None, {}
        for phrase, n in zip(phrases, counts):
            if path is None or not phrase.startswith(path):
                path = self.path_of(phrase)
                box = self.containers.setdefault(path, {})
            if phrase in box:
                box[phrase] += n
            else:
                box[phrase] = n
                self.size += 1
                if len(box) > self.burst and len(path) < len(phrase):
                    self.split(path)
                    path = None

    def split(self, path: bytes) -> None:
        self.inner.add(path)
        for phrase, n in self.containers.pop(path).items():
            self.containers.setdefault(phrase[:len(path) + 1], {})[phrase] = n

    def spill(self, keep: int = 0) -> tuple[list[bytes], list[int]]:
        """Take out whole containers, the largest first, until ``keep`` entries are left.

        Returns one sorted run: the phrases in the order of their numbers, and their counts.
        """
        taken = []
        for path in sorted(self.containers, key=lambda p: len(self.containers[p]), reverse=True):
            if self.size <= keep:
                break
            taken.append(path)
            self.size -= len(self.containers[path])
        phrases, counts = [], []
        for path in sorted(taken):  # no path begins with another
            box = self.containers.pop(path)
            run = sorted(box)
            phrases += run
            counts += map(box.__getitem__, run)
        return phrases, counts
