"""Hashes of the words of many texts at once, computed on arrays of bytes."""

from __future__ import annotations

import numpy as np

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
#: Odd multipliers, so that each power has an inverse modulo 2^64.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(multiplier: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of a multiplier and of its inverse, modulo 2^64."""
    if multiplier not in _powers or len(_powers[multiplier][0]) < n:
        size = max(1 << 16, 1 << (n - 1).bit_length())
        made = []
        for base in (multiplier, pow(multiplier, -1, 1 << 64)):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            made.append(np.cumprod(row, dtype=np.uint64))
        _powers[multiplier] = tuple(made)
    up, down = _powers[multiplier]
    return up[:n], down[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, multiplier: int = MULTIPLIERS[0]) -> np.ndarray:
    """Hashes of the sequences ``values[start:end]``; equal sequences hash alike wherever they lie."""
    up, down = powers(multiplier, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def word_spans(text: np.ndarray, padded: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes other than white space and, in a ``padded`` text, zero."""
    word = np.zeros(len(text) + 2, bool)
    word[1:-1] = ~BLANK[text]
    if padded:
        word[1:-1] &= text != 0
    edges = np.flatnonzero(word[1:] != word[:-1])
    return edges[::2], edges[1::2]
