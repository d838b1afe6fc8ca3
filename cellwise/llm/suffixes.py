"""Suffix arrays by two-stage sorting, and the common prefixes of neighbours."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that starts a byte later; the last suffix is not."""
    n = len(text)
    step = np.zeros(n, np.int8)
    step[:-1] = np.sign(text[1:].astype(np.int16) - text[:-1])
    step[-1:] = -1
    change = np.where(step != 0, np.arange(n), n)
    return step[np.minimum.accumulate(change[::-1])[::-1]] > 0


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, ordered by their first ``depth`` bytes at least.

    Only the suffixes smaller than their successors are compared. Any other one goes behind its successor, so a scan
    over the buckets of first bytes, from the least byte on, puts it in place.
    """
    n = len(text)
    if not n:
        return np.empty(0, np.int64)
    small = smaller_than_next(text)
    padded = np.concatenate([text, np.zeros(depth, np.uint8)])
    direct = np.flatnonzero(small)
    heads = np.ascontiguousarray(sliding_window_view(padded, depth)[direct]).view(f"S{depth}").ravel()
    direct = direct[np.argsort(heads, kind="stable")]
    bounds = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))

    def induce(placed: np.ndarray) -> np.ndarray:
        """Queue the larger predecessors of suffixes just placed; return those of the same bucket."""
        before = placed[placed > 0] - 1
        before = before[~small[before]]
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        cuts = np.flatnonzero(np.diff(first, prepend=-1, append=256)) if len(first) else []
        for a, b in zip(cuts, cuts[1:]):
            if first[a] != byte:
                waiting[first[a]].append(before[a:b])
        return before[first == byte]

    done = []
    for byte in range(256):
        run = np.concatenate(waiting[byte]) if waiting[byte] else direct[:0]
        waiting[byte] = []
        while len(run):
            done.append(run)
            run = induce(run)
        if bounds[byte] < bounds[byte + 1]:
            done.append(direct[bounds[byte] : bounds[byte + 1]])
            induce(done[-1])
    return np.concatenate(done)


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Length of the common prefix of each suffix in ``order`` with the one before it, at most ``limit``; 0 for the first."""
    padded = np.concatenate([text, np.zeros(limit + 8, np.uint8)])
    eight = np.ascontiguousarray(sliding_window_view(padded, 8)).view("<u8").ravel()
    common = np.zeros(len(order), np.int64)
    open_ = np.arange(1, len(order))
    for at in range(0, limit, 8):
        if not len(open_):
            break
        differ = eight[order[open_] + at] ^ eight[order[open_ - 1] + at]
        equal = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)) // 8
        common[open_] += equal
        open_ = open_[differ == 0]
    return np.minimum(common, limit)
