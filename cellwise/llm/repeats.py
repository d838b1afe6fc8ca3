"""Finding windows of a corpus that may repeat, with a filter of the hashes that do.

Every window of consecutive items (words or bytes) is represented by its
anchor: the n-gram with the least hash in it. Equal windows have equal anchors
at equal places, so a window can only repeat if its anchor does. Partitions
count the hashes of their anchors, and tasks that each take a slice of all hashes
find those that repeat. Only these enter the filter, which has a fixed size and may
hold too much, never too little: what it lacks is single, and the rest must be
compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cellwise.llm.hashing import byte_values, least_in_windows, span_hashes, whole_windows, window_hashes, word_spans
from cellwise.llm.workers import slices_by_bytes, text_bytes

# Hashes are dealt to this many slices by 8 of their bits. The next 32 bits tell the hashes of a slice apart.
SLICES = 1 << 8
# What repeats is kept as a filter of so many bits a slice: 32 MB in all. It fills with what repeats, not with the corpus.
SLICE_BITS = 20
HELD_HASHES = 1 << 21

Items = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def word_items(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and the number of words before each text."""
    starts, ends, before = word_spans(data, offsets)
    return span_hashes(data, starts, ends), before


def byte_items(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A random value for each byte, and the number of bytes before each text."""
    return byte_values()[data], offsets


def anchored_windows(values: np.ndarray, before: np.ndarray, width: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First positions of all windows within texts, the position of each one's anchor, and the anchor's hash."""
    windows = whole_windows(before, width)
    grams = window_hashes(values, gram)
    anchors = least_in_windows(grams, width - gram + 1)[windows] if len(windows) else windows
    return windows, anchors, grams[anchors]


def _keys(hashes: np.ndarray) -> np.ndarray:
    """The 40 bits of each hash that are counted: its slice, then its place there. Anchors have small hashes, so the top bits are left out."""
    return (hashes >> np.uint64(4)) & np.uint64((1 << 40) - 1)


def _filter_bits(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of a slice's filter that stand for each place."""
    places = places.astype(np.uint32)
    shift = np.uint32(32 - SLICE_BITS)
    return ((places * np.uint32(0x9E3779B1)) >> shift).astype(np.int64), ((places * np.uint32(0x85EBCA77)) >> shift).astype(np.int64)


def _counted_rows(hashes: np.ndarray, least: int = 2) -> Iterator[pa.RecordBatch]:
    """What one partition found, by slice: all different places, and those found ``least`` times or more."""
    keys, counts = np.unique(_keys(hashes), return_counts=True)
    cuts = np.searchsorted(keys, np.arange(SLICES + 1, dtype=np.uint64) << np.uint64(32))
    places = keys.astype(np.uint32)
    parts = [(i, _pack(places[a:b]), _pack(places[a:b][counts[a:b] >= least])) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    if parts:
        number, once, more = zip(*parts)
        yield pa.RecordBatch.from_arrays([pa.array(number, pa.int32()), pa.array(once, pa.binary()), pa.array(more, pa.binary())], names=["slice", "once", "more"])


def _pack(places: np.ndarray) -> bytes:
    """Rising places in little more than three bytes each: how many begin with each byte, then the other bytes."""
    rest = places.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]
    return np.bincount(places >> np.uint32(24), minlength=256).astype("<u4").tobytes() + rest.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    places = np.zeros(((len(packed) - 1024) // 3, 4), np.uint8)
    places[:, :3] = np.frombuffer(packed, np.uint8, offset=1024).reshape(-1, 3)
    places[:, 3] = np.repeat(np.arange(256), np.frombuffer(packed, "<u4", 256))
    return places.view("<u4").ravel()


def _merged(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filter of one slice: the places that several partitions found, or one of them more than once."""
    once, more, number = [], [], None
    for batch in found:
        number = batch.column("slice")[0]
        once += [_unpack(places.as_py()) for places in batch.column("once")]
        more += [_unpack(places.as_py()) for places in batch.column("more")]
    if number is not None:
        once = np.sort(np.concatenate(once))
        bits = np.zeros(1 << SLICE_BITS, bool)
        for places in (once[1:][once[1:] == once[:-1]], *more):
            for at in _filter_bits(places):
                bits[at] = True
        yield pa.RecordBatch.from_arrays([pa.array([number.as_py()], pa.int32()), pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())], names=["slice", "bits"])


def _shared_filter(found: DataFrame):
    """Merge what the partitions found, and broadcast the filters of all slices as one."""

    def merge(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _merged(rows)

    size = (1 << SLICE_BITS) // 8
    bits = np.zeros(SLICES * size, np.uint8)
    for number, part in found.groupBy("slice").applyInArrow(merge, "slice int, bits binary").collect():  # 32 MB at most
        bits[number * size : (number + 1) * size] = np.frombuffer(part, np.uint8)
    return found.sparkSession.sparkContext.broadcast(bits)


def repeated_anchors(texts: DataFrame, items: Items, width: int, gram: int):
    """Count all anchors of the one column of ``texts`` and broadcast which counters exceed one."""

    def hashes_of(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        values, before = items(data, offsets)
        _, anchors, hashes = anchored_windows(values, before, width, gram)
        return hashes[np.flatnonzero(np.diff(anchors, prepend=-1))]

    return repeated_hashes(texts, hashes_of)


def repeated_hashes(texts: DataFrame, hashes_of: Callable[[np.ndarray, np.ndarray], np.ndarray]):
    """Count the hashes that ``hashes_of`` finds in texts, and broadcast a filter of those found more than once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            for a, b in slices_by_bytes(offsets):
                held.append(hashes_of(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]))
                n += len(held[-1])
                if n >= HELD_HASHES:
                    yield from _counted_rows(np.concatenate(held))
                    held, n = [], 0
        if n:
            yield from _counted_rows(np.concatenate(held))

    return _shared_filter(texts.mapInArrow(count, "slice int, once binary, more binary"))


def hash_filter(hashes: DataFrame):
    """Broadcast a filter of the hashes in the one column of ``hashes``, for :func:`may_repeat`."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _counted_rows(batch.column(0).to_numpy().view(np.uint64), least=1)

    return _shared_filter(hashes.mapInArrow(pack, "slice int, once binary, more binary"))


def may_repeat(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the filter holds each hash. It may hold others too, but misses none that it was made of."""
    keys = _keys(hashes)
    first = (keys >> np.uint64(32)).astype(np.int64) << SLICE_BITS
    one, two = (first + at for at in _filter_bits(keys))
    return ((bits[one >> 3] >> (one & 7).astype(np.uint8)) & (bits[two >> 3] >> (two & 7).astype(np.uint8)) & 1).astype(bool)


def covered(windows: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of n items lie in at least one window with these first positions."""
    edges = np.zeros(n + 1, np.int32)
    np.add.at(edges, windows, 1)
    np.add.at(edges, np.minimum(windows + width, n), -1)
    return np.cumsum(edges[:-1]) > 0
