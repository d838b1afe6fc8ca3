"""Vectorised hashes of words, n-grams and windows over whole batches of text.

All hashes are polynomials over 64-bit random values, taken modulo 2**64 from
one running sum, and then mixed. Two different seeds give independent hashes.
"""

from __future__ import annotations

import numpy as np

BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
POSITION_BITS = 28

# ASCII white space: blank, tab, newline, vertical tab, form feed, return.
BLANKS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
IN_WORD = np.ones(256, bool)
IN_WORD[list(BLANKS)] = False
# Only ASCII letters and digits and all bytes beyond ASCII: words without their punctuation.
ALPHANUMERIC = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])

_powers: dict = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _steps(n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the seed's base and of its inverse modulo 2**64."""
    if seed not in _powers or len(_powers[seed][0]) <= n:
        size = max(n + 1, 1 << 16)
        pair = []
        for base in (BASES[seed], pow(BASES[seed], -1, 1 << 64)):
            power = np.full(size, base, np.uint64)
            power[0] = 1
            pair.append(np.multiply.accumulate(power))
        _powers[seed] = tuple(pair)
    return _powers[seed][0][: n + 1], _powers[seed][1][: n + 1]


def _running(values: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = _steps(len(values), seed)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return total, down


def byte_values(seed: int = 0, lower: bool = False) -> np.ndarray:
    """A random 64-bit value for each byte; with ``lower``, A-Z get those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASES[1 - seed]))
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0, lower: bool = False) -> np.ndarray:
    """Hash of each span [start, end) of the bytes."""
    total, down = _running(byte_values(seed, lower)[data], seed)
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_hashes(values: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash of every run of ``width`` consecutive values, by its first position."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    total, down = _running(values, seed)
    return mix((total[width:] - total[:-width]) * down[: len(values) - width + 1])


def word_spans(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = IN_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the number of words before it (n + 1 values).

    Words are the longest runs of bytes that ``in_word`` allows, by default all but ASCII white space; none crosses
    the end of its text.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = in_word[data]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    edges = offsets[1:-1]
    start[edges] = inside[edges]
    end = np.zeros(len(data) + 1, bool)
    end[1:] = inside[:-1] & ~inside[1:]
    edges = edges[edges > 0]
    end[edges] |= inside[edges - 1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end), np.searchsorted(starts, offsets)


def least_in_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` hashes, the position of its least one, the leftmost if several are equal."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.int64)
    low = np.uint64((1 << POSITION_BITS) - 1)
    at = np.arange(len(hashes), dtype=np.uint64)
    least, covered = (hashes & ~low) | (at & low), 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    first = at[:n]
    return (first + ((least - first) & low)).astype(np.int64)


def whole_windows(counts_before: np.ndarray, width: int) -> np.ndarray:
    """First positions of the windows of ``width`` items that lie within one text."""
    sizes = np.diff(counts_before)
    full = np.maximum(sizes - width + 1, 0)
    first = np.repeat(counts_before[:-1] - np.cumsum(full) + full, full)
    return first + np.arange(len(first))
