"""Finding copies of benchmark items in training documents, edited ones included.

All word n-grams of an item are its seeds. Where a document holds a seed, and
enough of the item's words around it, the passage is aligned with the item by the
Smith-Waterman method, which scores the best local match with words changed, left
out or put in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwise.llm.hashing import ALPHANUMERIC, span_hashes, window_hashes, whole_windows, word_spans
from cellwise.llm.workers import slices_by_bytes, text_bytes

GRAM = 3
SIMILARITY = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1
FILTER_BITS = 24
MARGIN = 16
PAIRS = 256


def _words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, word hashes, words before each text) for slices of a text column. Case and punctuation don't count."""
    data, offsets = text_bytes(texts)
    for a, b in slices_by_bytes(offsets):
        part = data[offsets[a] : offsets[b]]
        starts, ends, before = word_spans(part, offsets[a : b + 1] - offsets[a], ALPHANUMERIC)
        yield a, span_hashes(part, starts, ends, lower=True), before


def local_alignments(items: list[np.ndarray], passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman scores of item i with passage i, as shares of a perfect match, and where in the passage each ends."""
    height, width = max(map(len, items)), max(map(len, passages))
    across = np.zeros((len(items), width), np.int64)
    there = np.zeros((len(items), width), bool)
    down = np.zeros((len(items), height), np.int64)
    for row, (item, passage) in enumerate(zip(items, passages)):
        down[row, : len(item)] = item
        across[row, : len(passage)] = passage
        there[row, : len(passage)] = True
    sizes = np.array([len(item) for item in items])
    slope = -GAP * np.arange(width + 1)
    above = np.zeros((len(items), width + 1), np.int64)
    best, end = np.zeros(len(items), np.int64), np.zeros(len(items), np.int64)
    for i in range(height):
        equal = (across == down[:, i : i + 1]) & there
        now = np.zeros_like(above)
        now[:, 1:] = np.maximum(above[:, :-1] + np.where(equal, MATCH, MISMATCH), above[:, 1:] + GAP)
        # A gap in the item costs the same for each word, so the best start of one is a running maximum.
        now = np.maximum.accumulate(np.maximum(now, 0) + slope, axis=1) - slope
        now[sizes <= i] = 0
        at = now.argmax(1)
        top = now[np.arange(len(items)), at]
        end = np.where(top > best, at, end)
        best = np.maximum(best, top)
        above = now
    return best / (MATCH * sizes), end


def contaminated(
    docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """(id, item, similarity, end_word): the rows of ``docs`` that hold a benchmark item, with each item's best match.

    ``similarity`` is the alignment score as a share of that of an exact copy. A passage is only
    found if it has three words in a row in common with the item, so items with fewer words never are; null texts hold
    nothing. Repeated rows of either table are reported once. Empty tables give an empty result, and other columns are
    not looked at.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("row", F.xxhash64("id", "text"))
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null").distinct()
    items = items.withColumn("key", F.xxhash64("item", "text"))

    def item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, words, before in _words(batch.column("text")):
                values = [words[s:e].view(np.int64) for s, e in zip(before, before[1:])]
                grams = [window_hashes(words[s:e], GRAM).view(np.int64) for s, e in zip(before, before[1:])]
                part = batch.slice(a, len(values))
                yield pa.RecordBatch.from_arrays(
                    [part.column("item"), part.column("key"), pa.array(values, pa.list_(pa.int64())), pa.array(grams, pa.list_(pa.int64()))],
                    names=["item", "key", "words", "grams"],
                )

    items = items.mapInArrow(item_words, f"item {dict(items.dtypes)['item']}, key long, words array<long>, grams array<long>")
    grams = items.select("key", F.size("words").alias("size"), F.posexplode("grams").alias("place", "gram"))

    # A filter of fixed size tells which n-grams of the documents can be those of an item.
    slot = F.shiftrightunsigned("gram", 64 - FILTER_BITS) + 1
    parts = grams.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for part, held in parts.collect():
        bits[(part - 1) * len(held) : part * len(held)] = np.frombuffer(held, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def seen_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            keys = batch.column("row").to_numpy()
            for a, words, before in _words(batch.column("text")):
                found = window_hashes(words, GRAM)
                at = whole_windows(before, GRAM)
                slots = (found[at] >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                at = at[(bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1]
                text = np.searchsorted(before, at, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[a + text]), pa.array(found[at].view(np.int64)), pa.array((at - before[text]).astype(np.int32))],
                    names=["row", "gram", "at"],
                )

    hits = rows.select("row", "text").mapInArrow(seen_grams, "row long, gram long, at int")
    # Hits of one copy lie on nearly one diagonal; a stretch of diagonals makes one passage.
    stretch = F.floor((F.col("at") - F.col("place")) / (F.col("size") + MARGIN)).cast("int")
    passages = hits.join(grams, "gram").select("row", "key", stretch.alias("stretch")).distinct()
    wanted = passages.join(items.select("item", "key", "words"), "key").groupBy("row").agg(F.collect_list(F.struct("item", "words", "stretch")).alias("wanted"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, words, before in _words(batch.column("text")):
                words = words.view(np.int64)
                pairs = []
                for row, asked in enumerate(batch.column("wanted")[a : a + len(before) - 1]):
                    text = words[before[row] : before[row + 1]]
                    for one in asked.values.to_pylist():
                        step = len(one["words"]) + MARGIN
                        first = max(0, one["stretch"] * step - MARGIN)
                        item, passage = np.array(one["words"]), text[first : (one["stretch"] + 2) * step + MARGIN]
                        # The score can't exceed the share of the item's words that the passage holds.
                        if np.isin(item, passage).mean() >= similarity:
                            pairs.append((a + row, one["item"], item, passage, first))
                for i in range(0, len(pairs), PAIRS):
                    row, item, asked, passage, first = zip(*pairs[i : i + PAIRS])
                    score, end = local_alignments(asked, passage)
                    good = np.flatnonzero(score >= similarity)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("id").take(pa.array(np.array(row)[good])), pa.array([item[k] for k in good], batch.schema.field("wanted").type.value_type.field("item").type),
                            pa.array(score[good]), pa.array((np.array(first) + end)[good]),
                        ],
                        names=["id", "item", "similarity", "end_word"],
                    )

    types = dict(rows.dtypes)["id"], dict(items.dtypes)["item"]
    found = rows.join(wanted, "row").select("id", "text", "wanted").mapInArrow(align, f"id {types[0]}, item {types[1]}, similarity double, end_word long")
    best = found.groupBy("id", "item").agg(F.max(F.struct("similarity", "end_word")).alias("best"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "best.*")
