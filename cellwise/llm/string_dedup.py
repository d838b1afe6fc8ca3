"""Removal of byte strings that already occur earlier in a corpus.

The strings to remove all have one length at least. A filter of repeated hashes first tells which
places can repeat. All strings with the same anchor lie in one fragment of the
text around it. Equal fragments are merged by their hashes. Where an anchor has
different fragments, their texts go into one suffix array, in which equal
strings are neighbours with a long common prefix. An anchor with very many
different fragments, such as a frequent line with a new text behind it each
time, is spread over all tasks string by string.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwise.llm.hashing import span_hashes
from cellwise.llm.repeats import anchored_windows, byte_items, covered, may_repeat, repeated_anchors
from cellwise.llm.suffixes import common_prefixes, suffix_array
from cellwise.llm.workers import slices_by_bytes, text_bytes, whole_groups
from cellwise.runtime import scratch_path

WIDTH = 100
GRAM = 32
HOT_FRAGMENTS = 4096
SORTED_ROWS = 8192
START_BITS = 28
PLACE = "decimal(38,0)"
NO_ID = -(2**63)


def pack_places(ids: np.ndarray, marks: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Places as 128-bit whole numbers in the order of id, a 32-bit mark of the text, and start."""
    pair = np.empty((len(ids), 2), np.uint64)
    pair[:, 0] = starts.astype(np.uint64) | (marks.astype(np.uint64) << np.uint64(START_BITS)) | (ids.astype(np.uint64) << np.uint64(60))
    pair[:, 1] = (ids >> 4).astype(np.uint64)
    return pa.Array.from_buffers(pa.decimal128(38, 0), len(ids), [None, pa.py_buffer(pair.tobytes())])


def unpack_places(places: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if isinstance(places, pa.ChunkedArray):
        places = places.combine_chunks()
    pair = np.frombuffer(places.buffers()[1], np.uint64).reshape(-1, 2)[places.offset : places.offset + len(places)]
    low, high = pair[:, 0], pair[:, 1]
    ids = ((high << np.uint64(4)) | (low >> np.uint64(60))).view(np.int64)
    marks = ((low >> np.uint64(START_BITS)) & np.uint64((1 << 32) - 1)).astype(np.int64)
    return ids, marks, (low & np.uint64((1 << START_BITS) - 1)).astype(np.int64)


def _runs(ids: np.ndarray, marks: np.ndarray, starts: np.ndarray, keep: np.ndarray, windows: np.ndarray, owner: np.ndarray) -> pa.RecordBatch:
    """Runs of kept windows, as (id, mark, start, length). ``windows`` are starts inside the fragment ``owner``."""
    windows, owner = windows[keep], owner[keep]
    new = np.ones(len(windows), bool)
    new[1:] = (windows[1:] != windows[:-1] + 1) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    length = np.diff(np.append(first, len(windows)))
    owner, windows = owner[first], windows[first]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[owner]), pa.array(marks[owner]), pa.array((starts[owner] + windows).astype(np.int32)), pa.array(length.astype(np.int32))],
        names=["id", "mark", "start", "length"],
    )


def first_windows(fragments: pa.Table, width: int) -> pa.RecordBatch:
    """The windows of different fragments that occur nowhere earlier among those of the same anchor."""
    anchors = fragments.column("anchor").to_numpy()
    ids, marks, starts = unpack_places(fragments.column("place"))
    data, offsets = text_bytes(fragments.column("fragment"))
    sizes = np.diff(offsets)
    count = sizes - width + 1
    owner = np.repeat(np.arange(len(sizes)), count)
    windows = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    keep = np.ones(len(owner), bool)
    shared = np.zeros(len(anchors), bool)
    shared[1:] = anchors[1:] == anchors[:-1]
    shared[:-1] |= shared[1:]
    rows = np.flatnonzero(shared)
    if len(rows):
        # The shared fragments one after the other, with a zero byte behind each.
        base = np.cumsum(sizes[rows] + 1) - sizes[rows] - 1
        text = np.zeros(int(base[-1] + sizes[rows[-1]] + 1), np.uint8)
        inner = np.repeat(shared, sizes)
        text[np.arange(int(sizes[rows].sum())) + np.repeat(np.arange(len(rows)), sizes[rows])] = data[inner]
        window_at = np.full(len(text), -1)
        mine = np.flatnonzero(shared[owner])
        to_base = np.zeros(len(sizes), np.int64)
        to_base[rows] = base
        window_at[to_base[owner[mine]] + windows[mine]] = mine
        order = suffix_array(text, width)
        order = order[window_at[order] >= 0]
        group = np.cumsum(common_prefixes(text, order, width) < width)
        found = window_at[order]
        at = owner[found]
        earliest = np.lexsort((starts[at] + windows[found], marks[at], ids[at], group))
        again = np.zeros(len(found), bool)
        again[1:] = group[earliest][1:] == group[earliest][:-1]
        keep[found[earliest[again]]] = False
    return _runs(ids, marks, starts, keep, windows, owner)


def drop_repeated_strings(docs: DataFrame, width: int = WIDTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) for every row of ``docs``.

    Texts are taken as UTF-8 bytes. Each byte covered by a string of ``width`` bytes that also starts earlier is
    removed: in a row with a smaller id, or earlier in the same text. Strings never cross texts, may overlap, and are
    judged on the input. ``n_spans`` counts the removed stretches, and ``kept`` holds the remaining bytes. Ids are
    whole numbers; null goes first. A null text is empty. Rows that repeat both id and text count as one document;
    of different texts with one id, one is taken as the earlier, the same in every run. Texts are below 256 MB.
    """
    spark = docs.sparkSession
    gram = min(GRAM, width)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
        F.crc32(text.cast("binary")).alias("mark"), text.alias("text"),
    )
    shared = repeated_anchors(rows.select("text"), byte_items, width, gram)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            ids, marks = batch.column("id").to_numpy(), batch.column("mark").to_numpy()
            data, offsets = text_bytes(batch.column("text"))
            for a, b in slices_by_bytes(offsets):
                part, before = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                windows, anchors, hashes = anchored_windows(byte_items(part, before)[0], before, width, gram)
                first = np.flatnonzero(np.diff(anchors, prepend=-1))
                last = np.append(first[1:], len(anchors)) - 1
                some = may_repeat(bits, hashes[first])
                first, last = first[some], last[some]
                row = np.searchsorted(before, windows[first], "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes[first].view(np.int64)), pa.array(span_hashes(part, windows[first], windows[last] + width).view(np.int64)),
                        pa.array((last - first + 1).astype(np.int32)), pack_places(ids[a:b][row], marks[a:b][row], windows[first] - before[row]),
                    ],
                    names=["anchor", "same", "length", "place"],
                )

    # The first place of each different fragment; at all its other places every string is a repeat.
    folder = scratch_path(spark, "fragments")
    (
        rows.select("id", "mark", "text").mapInArrow(find, f"anchor long, same long, length int, place {PLACE}")
        .groupBy("anchor", "same").agg(F.min("length").alias("length"), F.min("place").alias("place"))
        .select("anchor", "length", "place").write.parquet(folder)
    )
    fragments = spark.read.schema(f"anchor long, length int, place {PLACE}").parquet(folder)
    several = fragments.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks, starts = unpack_places(batch.column("place"))
            others = [name for name in batch.schema.names if name != "place"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(marks), pa.array(starts.astype(np.int32)), *map(batch.column, others)], names=["id", "mark", "start", *others]
            )

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The texts of the asked fragments. Those of crowded anchors are cut into single strings, each its own anchor."""
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            asked = batch.column("asked")
            row = np.repeat(np.arange(len(batch)), asked.value_lengths().to_numpy())
            asked = asked.flatten()
            anchor, start, length, hot = (asked.field(name).to_numpy(zero_copy_only=False) for name in ("anchor", "start", "length", "hot"))
            times = np.where(hot, length, 1)
            one = np.repeat(np.arange(len(row)), times)
            start = start[one] + np.arange(len(one)) - np.repeat(np.cumsum(times) - times, times)
            begin = offsets[row[one]] + start
            end = begin + np.where(hot, 1, length)[one] + width - 1
            anchor = anchor[one]
            single = np.flatnonzero(hot[one])
            if len(single):
                anchor[single] = [int.from_bytes(blake2b(data[s:e].tobytes(), digest_size=8).digest(), "little", signed=True) for s, e in zip(begin[single], end[single])]
            ids, marks = batch.column("id").to_numpy()[row[one]], batch.column("mark").to_numpy()[row[one]]
            for i in range(0, len(one), SORTED_ROWS):
                some = slice(i, i + SORTED_ROWS)
                texts = pa.array([data[s:e].tobytes() for s, e in zip(begin[some].tolist(), end[some].tolist())], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(anchor[some]), texts, pack_places(ids[some], marks[some], start[some])], names=["anchor", "fragment", "place"])

    def by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor", SORTED_ROWS):
            yield first_windows(table, width)

    run = "id long, mark long, start int, length int"
    alone = fragments.join(several, "anchor", "left_anti").select("length", "place").mapInArrow(locate, "id long, mark long, start int, length int")
    asked = (
        fragments.join(several, "anchor").select("anchor", "length", (F.col("n") > HOT_FRAGMENTS).alias("hot"), "place")
        .mapInArrow(locate, "id long, mark long, start int, anchor long, length int, hot boolean")
        .groupBy("id", "mark").agg(F.collect_list(F.struct("anchor", "start", "length", "hot")).alias("asked"))
    )
    compared = (
        rows.join(asked, ["id", "mark"]).select("id", "mark", "text", "asked").mapInArrow(cut_out, f"anchor long, fragment binary, place {PLACE}")
        .groupBy("anchor", "fragment").agg(F.min("place").alias("place"))
        .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(by_anchor, run)
    )
    firsts = alone.unionByName(compared).groupBy("id", "mark").agg(F.collect_list("start").alias("start"), F.collect_list("length").alias("length"))

    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def remove(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        bits = shared.value
        for texts, first, length in columns:
            data, offsets = text_bytes(texts)
            results: list[list] = [[], [], [], []]
            for a, b in slices_by_bytes(offsets):
                part, before = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                windows, _, hashes = anchored_windows(byte_items(part, before)[0], before, width, gram)
                repeated = np.zeros(len(part), bool)
                repeated[windows[may_repeat(bits, hashes)]] = True
                known = first.slice(a, b - a)
                row = np.repeat(np.arange(b - a), known.value_lengths().fill_null(0).to_numpy())
                runs = length.slice(a, b - a).flatten().to_numpy().astype(np.int64)
                begin = known.flatten().to_numpy() + before[:-1][row]
                repeated[np.repeat(begin - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())] = False
                gone = covered(np.flatnonzero(repeated), width, len(part))
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                edges = before[1:-1][before[1:-1] < len(part)]
                opens[edges] = gone[edges]
                left = np.cumsum(np.concatenate([[0], ~gone]))[before]
                kept = part[~gone].tobytes()
                results[0] += np.diff(before).tolist()
                results[1] += (np.diff(before) - np.diff(left)).tolist()
                results[2] += np.diff(np.cumsum(np.concatenate([[0], opens]))[before]).tolist()
                results[3] += [kept[s:e] for s, e in zip(left.tolist(), left[1:].tolist())]
            yield pa.StructArray.from_arrays(
                [*[pa.array(x, pa.int64()) for x in results[:3]], pa.array(results[3], pa.binary())],
                names=["n_bytes", "n_removed", "n_spans", "kept"],
            )

    # Both joins with the texts read them in one form, so that Spark shuffles them only once.
    done = rows.join(firsts, ["id", "mark"], "left").select("id", remove("text", "start", "length").alias("done"))
    return done.select(F.nullif("id", F.lit(NO_ID)).alias(id_col), "done.*")
