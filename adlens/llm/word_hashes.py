"""Stable 64-bit hashes of words."""

from __future__ import annotations

import numpy as np
import xxhash

#: Words whose hashes a worker remembers, and the longest of them.
KNOWN_WORDS = 200_000
KNOWN_LENGTH = 64


class WordHashes(dict):
    """Hash of each word, computed once for the words seen first."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < KNOWN_WORDS and len(word) <= KNOWN_LENGTH:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
