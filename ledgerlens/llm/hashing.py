"""Hashes of words and of runs of words, many at once."""

from __future__ import annotations

import numpy as np
import xxhash

_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread whole numbers evenly over 64 bits."""
    values = (values ^ values >> np.uint64(32)) * _FACTOR
    return values ^ values >> np.uint64(32)


class WordHashes(dict):
    """The 64-bit hash of every word (bytes) asked for, kept for the next time."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def gram_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` (up to 5) words from each place on, given the words' hashes."""
    count = len(words) - width + 1
    return mixed(sum(words[n:n + count] * _PLACES[n] for n in range(width)))
