"""64-bit hashes of the words of a text, computed on whole arrays."""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTES = np.random.default_rng(2024).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _block_hashes(data: bytes) -> np.ndarray:
    codes = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[codes], prepend=True, append=True))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    letters = _BYTES[codes[~_SPACE[codes]]]
    firsts = np.cumsum(lengths) - lengths
    at = np.arange(len(letters)) - np.repeat(firsts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
    return mix(np.add.reduceat(letters * powers[at], firsts))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash for each word between ASCII white space, A-Z in lower case; none for null."""
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    if len(data) <= _BLOCK:
        return _block_hashes(data)
    parts, begin = [], 0
    while begin < len(data):  # blocks end at a space, so that very long texts take little memory
        end = begin + _BLOCK
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        parts.append(_block_hashes(data[begin:end]))
        begin = end
    return np.concatenate(parts)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of `size` words; a shorter text is one run, an empty one has none."""
    n = len(words)
    size = min(size, n)
    if not n:
        return words
    total = np.zeros(n - size + 1, np.uint64)
    for i in range(size):
        total = mix(total * _BASE + words[i : n - size + 1 + i])
    return total
