"""Removal of passages that occur anywhere else in a corpus.

A passage is a window of a fixed number of consecutive words. A first pass over
the texts counts hashes of windows and puts those that repeat in a filter. A
second pass groups exactly only those windows that the filter takes for
repeated. The last pass removes every word in a window that
was found repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwise.llm.hashing import word_spans, window_hashes
from cellwise.llm.repeats import anchored_windows, covered, may_repeat, repeated_anchors, word_items
from cellwise.llm.workers import slices_by_bytes, text_bytes

WORDS = 35
GRAM = 16


def drop_repeated_passages(docs: DataFrame, width: int = WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_removed, kept_text) for every row of ``docs``.

    Words are runs of characters other than ASCII white space. Each word covered by a window of ``width`` words whose
    sequence also starts anywhere else, in the same text or another one, is removed; windows are judged on the input.
    The kept words are joined by single blanks. A null text has no words. Repeated rows are repeats of each other, so
    both lose all words if they have at least ``width``. Other columns of ``docs`` are not looked at.
    """
    gram = min(GRAM, width)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("key", F.xxhash64("id", "text"))
    shared = repeated_anchors(rows.select("text"), word_items, width, gram)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            keys = batch.column("key").to_numpy()
            data, offsets = text_bytes(batch.column("text"))
            for a, b in slices_by_bytes(offsets):
                values, before = word_items(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                windows, _, hashes = anchored_windows(values, before, width, gram)
                windows = windows[may_repeat(bits, hashes)]
                if not len(windows):
                    continue
                text = np.searchsorted(before, windows, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(window_hashes(values, width, 0)[windows].view(np.int64)),
                        pa.array(window_hashes(values, width, 1)[windows].view(np.int64)),
                        pa.array(keys[a:b][text]),
                        pa.array((windows - before[text]).astype(np.int32)),
                    ],
                    names=["h1", "h2", "key", "at"],
                )

    # Only the windows that turn out to be single are passed on. Each has one place, so no key is hot.
    single = (
        rows.select("key", "text").mapInArrow(suspects, "h1 long, h2 long, key long, at int")
        .groupBy("h1", "h2").agg(F.count("*").alias("n"), F.min("key").alias("key"), F.min("at").alias("at"))
        .where("n = 1").groupBy("key").agg(F.collect_list("at").alias("single"))
    )

    @F.arrow_udf("n_words long, n_removed long, kept_text string")
    def remove(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        bits = shared.value
        for texts, singles in columns:
            data, offsets = text_bytes(texts)
            n_words, n_removed, kept_text = [], [], []
            for a, b in slices_by_bytes(offsets):
                part = data[offsets[a] : offsets[b]]
                starts, ends, _ = word_spans(part, offsets[a : b + 1] - offsets[a])
                values, before = word_items(part, offsets[a : b + 1] - offsets[a])
                windows, _, hashes = anchored_windows(values, before, width, gram)
                repeated = np.zeros(len(values), bool)
                repeated[windows[may_repeat(bits, hashes)]] = True
                known = singles.slice(a, b - a)
                text = np.repeat(np.arange(b - a), known.value_lengths().fill_null(0).to_numpy())
                repeated[known.flatten().to_numpy() + before[:-1][text]] = False
                gone = covered(np.flatnonzero(repeated), width, len(values))
                raw = part.tobytes()
                n_words += np.diff(before).tolist()
                n_removed += np.diff(np.concatenate([[0], np.cumsum(gone)])[before]).tolist()
                for first, last in zip(before, before[1:]):
                    kept = first + np.flatnonzero(~gone[first:last])
                    kept_text.append(b" ".join([raw[s:e] for s, e in zip(starts[kept].tolist(), ends[kept].tolist())]))
            yield pa.StructArray.from_arrays(
                [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept_text, pa.binary()).cast(pa.string())],
                names=["n_words", "n_removed", "kept_text"],
            )

    done = rows.join(single, "key", "left").select("id", remove("text", "single").alias("done"))
    return done.select(F.col("id").alias(id_col), "done.*")
