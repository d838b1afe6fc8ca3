"""What the functions that run in Python workers share."""

from __future__ import annotations

import ctypes
import os
import sys
import types
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20


def once_per_worker(key: tuple, build: Callable):
    """``build()``, made once in a worker process and kept for its later tasks.

    Each task brings its own copy of this package's functions and globals, so
    what is costly to build (a vocabulary) is kept on a module of its own.
    """
    kept = _worker_state()
    if key not in kept:
        kept.clear()  # what earlier stages needed
        kept[key] = build()
    return kept[key]


def forget_worker_state() -> None:
    """Let go of what ``once_per_worker`` keeps, at the start of work that needs the memory for itself."""
    _worker_state().clear()
    release_memory()


def release_memory() -> None:
    """Give freed memory back to the system: idle workers stay for later stages and would hold it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if os.name == "posix" else None  # only glibc has it
    if trim:
        trim(0)


def _worker_state() -> dict:
    module = sys.modules.setdefault("_cellwise_worker_state", types.ModuleType("_cellwise_worker_state"))
    return module.__dict__.setdefault("kept", {})


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column, one value after the other, and n + 1 offsets. A null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices_by_bytes(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut texts with these offsets into runs [first, last) of about ``limit`` bytes; one text is never cut."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last
        first = last


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 1 << 16) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by ``key`` into tables of about ``rows`` rows that cut no group."""
    held, n = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        n += batch.num_rows
        if n < rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        change = np.flatnonzero(keys[1:] != keys[:-1])
        if len(change):
            cut = int(change[-1]) + 1
            yield pa.Table.from_batches([*held[:-1], batch.slice(0, cut)])
            held, n = [batch.slice(cut)], batch.num_rows - cut
        elif len(held) > 1 and held[-2].column(key)[-1] != batch.column(key)[0]:
            yield pa.Table.from_batches(held[:-1])
            held, n = [batch], batch.num_rows
    if held:
        yield pa.Table.from_batches(held)
