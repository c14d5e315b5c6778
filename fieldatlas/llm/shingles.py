"""Word shingles of texts as sets of 64-bit hashes, and their MinHash signatures."""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LONG = 8192
with np.errstate(over="ignore"):
    _POWERS = np.cumprod(np.full(_LONG, 0x9E3779B97F4A7C15, np.uint64))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(data: np.ndarray, inside: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash for each word; ``inside`` marks the bytes of ``data`` in words, ``sizes`` are the words' lengths."""
    if not len(sizes):
        return np.zeros(0, np.uint64)
    letters = data[inside].astype(np.uint64) + np.uint64(1)
    first = np.cumsum(sizes) - sizes
    place = (np.arange(len(letters)) - np.repeat(first, sizes)) % _LONG
    return mixed(np.add.reduceat(letters * _POWERS[place], first) + sizes.astype(np.uint64))


def word_hashes(text: str) -> np.ndarray:
    """A hash for each word: the runs between ASCII white space, with A-Z in lower case."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return hash_words(data, inside[1:-1], edges[1::2] - edges[::2])


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The sorted distinct shingles of ``words`` words; a shorter text is one shingle, none without words."""
    hashes = word_hashes(text) if text else np.zeros(0, np.uint64)
    width = min(words, len(hashes))
    if not width:
        return hashes
    joined = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        joined = mixed(joined * np.uint64(0xD6E8FEB86659FD93) + hashes[i : len(hashes) - width + 1 + i])
    return np.unique(joined)


class MinHash:
    """Signatures of ``size`` minima under random permutations of 32 bits."""

    def __init__(self, size: int, seed: int = 11):
        draw = np.random.default_rng(seed)
        self.factors = (draw.integers(0, 2**31, (size, 1), dtype=np.uint32) << np.uint32(1)) | np.uint32(1)
        self.terms = draw.integers(0, 2**32, (size, 1), dtype=np.uint32)

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        lowest = np.full(len(self.factors), 2**32 - 1, np.uint32)
        for at in range(0, len(short), 512):
            hashed = short[at : at + 512] * self.factors + self.terms
            lowest = np.minimum(lowest, (hashed ^ (hashed >> np.uint32(15))).min(1))
        return lowest
