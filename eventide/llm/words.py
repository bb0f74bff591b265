"""Words of a text and per-process caches of what is derived from a word.

A word is a run of characters other than the space and the control characters
tab to carriage return, which is how ``bytes.split`` splits UTF-8.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash

#: The same words as a regular expression for Spark SQL.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class Cache(dict):
    """``make(key)`` for each key asked for.

    Keeps short keys only and starts anew beyond ``limit`` entries, so its memory is bounded.
    """

    def __init__(self, make: Callable, limit: int = 100_000):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        value = self.make(key)
        if len(key) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value


def words_of(text: str | None) -> list[bytes]:
    return text.encode().split() if text else []


_hashes = Cache(xxhash.xxh3_64_digest)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word."""
    return np.frombuffer(b"".join(map(_hashes.__getitem__, words)), dtype="<u8")


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash for each run of ``n`` words, from the words' hashes."""
    size = len(hashes) - n + 1
    if size < 1:
        return np.empty(0, dtype="<u8")
    out = np.zeros(size, dtype="<u8")
    for i in range(n):
        out = (out ^ hashes[i:i + size]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out
