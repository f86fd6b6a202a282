"""Hashes of word shingles."""

from __future__ import annotations

import numpy as np
import xxhash

WORDS = 5


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers over all places."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


class ShingleHasher:
    """64-bit hashes of the runs of ``size`` words in texts; remembers the hashes of words it has seen."""

    def __init__(self, size: int = WORDS, most_words: int = 200_000) -> None:
        self.size, self.most_words = size, most_words
        self.words = _WordHashes()
        self.factors = mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)

    def hashes(self, text: str) -> np.ndarray:
        """Distinct hashes in ascending order.

        A text of fewer words than a shingle is one shingle; a text without words has none.
        """
        if len(self.words) > self.most_words:
            self.words = _WordHashes()
        words = text.split()
        each = np.fromiter(map(self.words.__getitem__, words), np.uint64, len(words))
        if not words:
            return each
        size = min(self.size, len(words))
        last = len(words) - size + 1
        total = np.zeros(last, np.uint64)
        for k in range(size):
            total += each[k : k + last] * self.factors[k]
        return np.unique(mixed(total + np.uint64(size)))


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found
