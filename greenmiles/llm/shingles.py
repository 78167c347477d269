"""Sets of word shingles as arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                     0x85EBCA77C2B2AE63], dtype=np.uint64)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_WORDS_KEPT = 500_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _WORDS_KEPT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of five words.

    A-Z are lower-cased and words are what blanks, tabs and line ends
    separate.  Fewer than five words make one shingle of them all; a text
    without words makes none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if len(words) < SHINGLE_WORDS:
        one = [xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))] if words else []
        return np.array(one, dtype=np.uint64)
    w = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    n = len(w) - SHINGLE_WORDS + 1
    h = w[:n] * _FACTORS[0]
    for i in range(1, SHINGLE_WORDS):
        h += w[i:i + n] * _FACTORS[i]
    h ^= h >> np.uint64(32)
    h *= _MIX
    h ^= h >> np.uint64(29)
    return np.unique(h)
