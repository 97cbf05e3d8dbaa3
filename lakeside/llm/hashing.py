"""Vectorised hashes of words and word shingles, equal on every machine."""

from __future__ import annotations

import numpy as np

_CODES = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)
_CODES[65:91] = _CODES[97:123]  # A-Z count as a-z
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), np.uint64)


def _powers_to(n: int) -> np.ndarray:
    """Powers of the base and of its inverse modulo 2**64, for positions below `n`."""
    global _powers
    if _powers.shape[1] < n:
        size = 1 << (n - 1).bit_length()
        steps = np.ones((2, size), np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, pow(_BASE, -1, 2**64)
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word of a UTF-8 text, ASCII letters taken in lower case.

    Prefix sums of a polynomial hash give all words of a text at once.
    """
    raw = np.frombuffer(text, np.uint8)
    solid = np.zeros(len(raw) + 2, bool)
    solid[1:-1] = ~_SPACE[raw]
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _powers_to(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_CODES[raw] * power[: len(raw)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: bytes, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of `width` words; fewer words make one shingle, none make none."""
    words = word_hashes(text)
    span = min(width, len(words))
    if not span:
        return words
    runs = np.full(len(words) - span + 1, span, np.uint64)
    for k in range(span):
        runs = mixed(runs) + words[k : k + len(runs)]
    return np.unique(mixed(runs))
