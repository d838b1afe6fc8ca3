"""Token counts of whole texts, without keeping the tokens.

Texts are encoded in batches inside Arrow functions that return lengths only.
Batches hold about the same number of bytes, and a long text is cut at places
where no token can span the cut, so a worker's memory does not follow the
longest text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.llm.workers import once_per_worker

BATCH_BYTES = 1 << 20
PIECE_CHARS = 1 << 9
# A single blank between two ASCII letters. The model writes a blank as the
# mark that begins the next word, and puts the same mark before a whole text.
SAFE_CUT = re.compile("(?<=[A-Za-z]) (?=[A-Za-z])")


def load_pieces(model: bytes):
    """The sentencepiece processor of a serialised model, and whether texts can be cut at blanks.

    They can if no token goes on after a blank, which holds when the blank's mark stands only at the start of tokens.
    """
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    tokens = (pieces.id_to_piece(i) for i in range(pieces.get_piece_size()))
    safe = all("▁" not in token.lstrip("▁") for token in tokens)
    return pieces, safe and len(pieces.encode("a b")) == len(pieces.encode("a")) + len(pieces.encode("b"))


def safe_parts(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Parts of a text of about ``size`` characters whose token counts add up to that of the text.

    A stretch without a safe place to cut stays whole.
    """
    at = 0
    while len(text) - at > size:
        cut = SAFE_CUT.search(text, at + size)
        if not cut:
            break
        yield text[at : cut.start()]
        at = cut.end()
    yield text[at:]


def batches_by_bytes(texts: list[str], cut: bool, limit: int = BATCH_BYTES) -> Iterator[tuple[list[int], list[str]]]:
    """Lists of (row, part of its text), each list of about ``limit`` characters."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        for part in safe_parts(text) if cut and len(text) > PIECE_CHARS else (text,):
            rows.append(row)
            parts.append(part)
            size += len(part)
            if size >= limit:
                yield rows, parts
                rows, parts, size = [], [], 0
    if rows:
        yield rows, parts


def count_tokens(spark: SparkSession, model: bytes):
    """A column function: the number of tokens of a text under a serialised sentencepiece model.

    No begin, end or other special token is added, and nothing is cut off. A null text has none.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("long")
    def lengths(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces, cut = once_per_worker(("pieces", hash(shared.value)), lambda: load_pieces(shared.value))
        for column in columns:
            counts = [0] * len(column)
            texts = [text or "" for text in column.to_pylist()]
            for rows, parts in batches_by_bytes(texts, cut):
                for row, ids in zip(rows, pieces.encode(parts, num_threads=1)):
                    counts[row] += len(ids)
            yield pa.array(counts, pa.int64())

    return lengths


def token_counts(docs: DataFrame, model: bytes, limit: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens, over_limit) for every row of ``docs``.

    ``model`` is a serialised sentencepiece model. A null text counts as empty: 0 bytes and 0 tokens. Repeated
    rows are counted each. An empty table gives an empty result; other columns of ``docs`` are not looked at.
    """
    count = count_tokens(docs.sparkSession, model)
    text = F.coalesce(F.col(text_col), F.lit(""))
    return (
        docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), count(text).alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
