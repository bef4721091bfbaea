"""Words and word shingles of whole texts as 64-bit hashes.

A word is a run of characters other than the six ASCII white-space characters,
after A-Z are lower-cased; no other letter changes. ``bytes.lower`` and
``bytes.split`` do exactly that on UTF-8.
"""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash

_ODD = np.uint64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio


class WordHashes(dict):
    """Hash of each word, remembered for the words met lately."""

    most = 500_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


HASHES = WordHashes()


def hashed(words: list[bytes]) -> np.ndarray:
    """The words' hashes, in order."""
    return np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words of a text.

    A text with fewer words has one shingle, the whole sequence; a text that is
    null or has no words has none.
    """
    words = hashed((text or "").encode().lower().split())
    size = min(width, len(words))
    if not size:
        return words
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        runs = runs * _ODD + words[k : len(words) - size + 1 + k]
    return np.unique(mix(runs))


def set_digest(values: np.ndarray) -> bytes:
    """A 128-bit digest that two sets share only if they are equal."""
    return hashlib.blake2b(values.tobytes(), digest_size=16).digest()
