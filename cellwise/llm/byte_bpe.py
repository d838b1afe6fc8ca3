"""Byte-level BPE encoding and decoding by prefix dynamic programming.

For every prefix of a text piece there is exactly one token that its encoding
can end with. Storing that token for each prefix gives the encoding of every
prefix at once: an append goes on from the stored table, and after an edit only
the part near it is computed again.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.llm.workers import once_per_worker, release_memory

# The split pattern of the rank files: contractions, letters, digits, other characters, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# How far the pattern looks past the end of a match, at most.
LOOK_AHEAD = 3
KEPT_PIECES = 1 << 17
KEPT_PAIRS = 1 << 19
# Texts of more characters are split piece by piece, not into one list of all pieces.
LONG_TEXT = 1 << 16


class Vocabulary:
    """Tokens with their ranks, which say both the token's id and which merge goes first."""

    def __init__(self, rank_file: bytes):
        rows = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.packed = {rank: rank.to_bytes(4, "little") for rank in self.tokens}
        self.longest = max(map(len, self.ranks))
        self.pairs: dict[tuple[int, int], bool] = {}
        self.alone: dict[int, bool] = {}

    def merge(self, data: bytes) -> list[int]:
        """Encode a few bytes by the definition: join the neighbours of lowest rank until none can be joined."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def follows(self, left: int, right: int) -> bool:
        """Whether ``right`` can come directly after ``left`` in an encoding."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= KEPT_PAIRS:
                self.pairs.clear()
            known = self.pairs[left, right] = self.merge(self.tokens[left] + self.tokens[right]) == [left, right]
        return known

    def stands_alone(self, token: int) -> bool:
        """Whether a token's own bytes encode to that token."""
        known = self.alone.get(token)
        if known is None:
            known = self.alone[token] = self.merge(self.tokens[token]) == [token]
        return known

    def extend(self, data: bytes, last: list[int]) -> list[int]:
        """Complete ``last``, the last token of each non-empty prefix of ``data``, from its present length on."""
        ranks, pairs, follows = self.ranks, self.pairs, self.follows
        for end in range(len(last) + 1, len(data) + 1):
            for start in range(max(0, end - self.longest), end):
                token = ranks.get(data[start:end])
                if token is None:
                    continue
                if start:
                    before = last[start - 1]
                    known = pairs.get((before, token))
                    if known if known is not None else follows(before, token):
                        break
                elif self.stands_alone(token):
                    break
            last.append(token)
        return last

    def trace(self, last: list[int]) -> list[int]:
        """The tokens of the longest prefix in a table, read from its end."""
        found, end = [], len(last)
        while end:
            found.append(last[end - 1])
            end -= len(self.tokens[found[-1]])
        return found[::-1]

    def encode_piece(self, data: bytes) -> list[int]:
        """Tokens of one match of the split pattern."""
        whole = self.ranks.get(data)
        return [whole] if whole is not None else self.trace(self.extend(data, []))


class PieceCache(dict):
    """Packed ids of text pieces, computed at first use. When there are too many, those not used for long are forgotten."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            packed = self.vocabulary.packed
            ids = b"".join([packed[token] for token in self.vocabulary.encode_piece(piece.encode())])
        if len(piece) < 64:
            if len(self) >= KEPT_PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids


class EncodedText:
    """A text that keeps its encoding up to date through appends and edits.

    Each piece of the text keeps its table of last tokens, so a change costs the pieces that it touches.
    """

    def __init__(self, vocabulary: Vocabulary, text: str = "", pattern: str = SPLIT_PATTERN):
        import regex

        self.vocabulary, self.text = vocabulary, ""
        self.match = regex.compile(pattern).match
        self.pieces: list[tuple[int, bytes, list[int]]] = []  # end in the text, bytes, last token of each prefix
        self.replace(0, 0, text)

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, stop: int, text: str) -> None:
        """Put ``text`` in the place of the characters from ``start`` to ``stop``."""
        old, shift = self.pieces, len(text) - (stop - start)
        self.text = self.text[:start] + text + self.text[stop:]
        kept = 0
        while kept < len(old) and old[kept][0] + LOOK_AHEAD <= start:
            kept += 1
        later = {end + shift: i for i, (end, _, _) in enumerate(old) if end >= stop}
        new, at = old[:kept], old[kept - 1][0] if kept else 0
        nearest = kept
        while at < len(self.text):
            end = self.match(self.text, at).end()
            data = self.text[at:end].encode()
            before = old[nearest] if nearest < len(old) else (0, b"", [])
            same = next((i for i, (a, b) in enumerate(zip(data, before[1])) if a != b), min(len(data), len(before[1])))
            new.append((end, data, self.vocabulary.extend(data, before[2][:same])))
            at, nearest = end, nearest + 1
            if at in later and at >= start + len(text):  # from here on the pieces are those of the old text
                new += [(end + shift, data, last) for end, data, last in old[later[at] + 1 :]]
                break
        self.pieces = new

    def ids(self) -> list[int]:
        whole = self.vocabulary.ranks.get
        return [t for _, data, last in self.pieces for t in ([whole(data)] if data in self.vocabulary.ranks else self.vocabulary.trace(last))]


def encoder(spark: SparkSession, rank_file: bytes, pattern: str = SPLIT_PATTERN):
    """A column function: the ids of a text as little-endian unsigned 32-bit numbers, one after the other.

    Each match of ``pattern`` is encoded for itself, and strings that look like special tokens are ordinary text.
    A null text gives no ids.
    """
    shared = spark.sparkContext.broadcast(rank_file)

    @F.arrow_udf("binary")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import regex

        pieces = once_per_worker(("bpe", hash(shared.value)), lambda: PieceCache(Vocabulary(shared.value)))
        matcher, ids = regex.compile(pattern), pieces.__getitem__

        def split(text: str) -> Iterable[str]:
            return matcher.findall(text) if len(text) <= LONG_TEXT else (match.group() for match in matcher.finditer(text))

        for column in columns:
            yield pa.array([b"".join(map(ids, split(text.as_py() or ""))) for text in column], pa.binary())
        release_memory()

    return encode


def decoder(spark: SparkSession, rank_file: bytes):
    """A column function: the bytes that packed ids stand for. Null gives null."""
    shared = spark.sparkContext.broadcast(rank_file)

    @F.arrow_udf("binary")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = once_per_worker(("bpe", hash(shared.value)), lambda: PieceCache(Vocabulary(shared.value))).vocabulary.tokens
        token = tokens.__getitem__
        for column in columns:
            packed = (value.as_py() for value in column)
            yield pa.array([x if x is None else b"".join(map(token, np.frombuffer(x, "<u4").tolist())) for x in packed], pa.binary())
        release_memory()

    return decode


def encoded(docs: DataFrame, rank_file: bytes, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the packed token ids of each whole text in ``ids_col`` and their number in ``n_tokens``.

    A null or empty text has no tokens: an empty value and 0. Repeated rows are encoded each, an empty table stays
    empty, and input columns with the two result names are replaced.
    """
    encode = encoder(docs.sparkSession, rank_file)
    return (
        docs.drop(ids_col, "n_tokens")
        .withColumn(ids_col, encode(text_col))
        .withColumn("n_tokens", (F.octet_length(ids_col) / 4).cast("long"))
    )


def decoded(docs: DataFrame, rank_file: bytes, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """``docs`` with the bytes of its packed token ids in ``bytes_col``; null ids give null."""
    return docs.drop(bytes_col).withColumn(bytes_col, decoder(docs.sparkSession, rank_file)(ids_col))


def same_text(text: Column, decoded_bytes: Column) -> Column:
    """Whether decoded bytes are those of the text; a null text counts as empty."""
    return F.coalesce(text, F.lit("")).cast("binary") == decoded_bytes
