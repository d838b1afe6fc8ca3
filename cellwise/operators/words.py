"""Words over text lines: tokens, normalised words, totals, running counts and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwise.functions.text import normalize_word, split_pieces
from cellwise.runtime import reliable_checkpoint

# Line ids per block of the running count, and blocks per group of blocks. A
# word is numbered block by block, so more lines give more blocks, not wider ones.
BLOCK_LINES = 4096
GROUP_BLOCKS = 4096
# Lines without an id come last, in a block of their own.
NO_ID_BLOCK = 1 << 60


def split_tokens(lines: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per raw piece of every line: (keep…, pos, token), empty pieces included."""
    return lines.select(*keep, F.posexplode(split_pieces(text_col)).alias("pos", "token"))


def words(lines: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Normalised word occurrences (keep…, pos, word): letters only, lower case, empties dropped."""
    tokens = split_tokens(lines, text_col, keep)
    return tokens.select(*keep, "pos", normalize_word("token").alias("word")).where(F.col("word") != "")


def word_counts(word_rows: DataFrame) -> DataFrame:
    """Each word's total number of occurrences (partial counts are combined map-side)."""
    return word_rows.groupBy("word").agg(F.count("*").alias("count"))


def top_words(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words, count descending then word ascending, with rank 1..n."""
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)
    # At most n rows reach the ranking window.
    w = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "count")


def word_forms(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Every distinct non-empty raw token with the word it normalises to and its frequency."""
    tokens = lines.select(F.explode(split_pieces(text_col)).alias("token")).where(F.col("token") != "")
    return tokens.groupBy("token").agg(F.count("*").alias("n")).select(
        "token", normalize_word("token").alias("word"), "n"
    )


def first_arrivals(lines: DataFrame) -> DataFrame:
    """Per (file_name, line_no) only the copy with the smallest line_id (files that arrived twice)."""
    return lines.groupBy("file_name", "line_no").agg(
        F.min_by(F.struct("line_id", "text"), "line_id").alias("_first")
    ).select("file_name", "line_no", "_first.line_id", "_first.text")


def word_counts_per_file(lines: DataFrame) -> DataFrame:
    """Per (file_name, word): occurrences in the file, each line counted once."""
    w = words(first_arrivals(lines), keep=("file_name",))
    return w.groupBy("file_name", "word").agg(F.count("*").alias("count"))


def file_keywords(per_file: DataFrame, n: int = 10) -> DataFrame:
    """(file_name, rank, word, count, score): the words that are frequent in a file but rare in other files.

    ``per_file`` comes from :func:`word_counts_per_file`. A word's score is its count times ln(files / files with the
    word). Each file has its ``n`` best words, equal scores in order of the word; words of every file never appear.
    """
    counts = reliable_checkpoint(per_file.sparkSession)(per_file)
    files = counts.agg(F.count_distinct("file_name")).scalar()
    spread = counts.groupBy("word").agg(F.count("*").alias("_with")).withColumn("_files", files).where("_with < _files")
    scored = counts.join(spread, "word").withColumn("score", F.col("count") * F.log(F.col("_files") / F.col("_with")))
    best = Window.partitionBy("file_name").orderBy(F.col("score").desc(), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(
        "file_name", "rank", "word", "count", "score"
    )


def running_word_counts(word_rows: DataFrame, block_lines: int = BLOCK_LINES, group_blocks: int = GROUP_BLOCKS) -> DataFrame:
    """Every occurrence with its word's running count in (line_id, pos) order.

    A plain ``row_number`` over ``partitionBy(word)`` would send all of a
    frequent word to one task. Instead each word is numbered within blocks of
    ``block_lines`` line ids and shifted by its count in the blocks before.
    Those offsets are summed in two levels, within groups of ``group_blocks``
    blocks and over the groups, so no window follows the size of the input.
    """
    block = F.coalesce(F.floor(F.col("line_id") / block_lines).cast("long"), F.lit(NO_ID_BLOCK))
    occ = word_rows.select("line_id", "pos", "word", block.alias("_blk"))
    per_block = occ.groupBy("word", "_blk").agg(F.count("*").alias("_n")).withColumn(
        "_grp", F.floor(F.col("_blk") / group_blocks).cast("long")
    )
    per_group = per_block.groupBy("word", "_grp").agg(F.sum("_n").alias("_m"))
    before_group = F.sum("_m").over(Window.partitionBy("word").orderBy("_grp")) - F.col("_m")
    before_block = F.sum("_n").over(Window.partitionBy("word", "_grp").orderBy("_blk")) - F.col("_n")
    offsets = (
        per_block.select("word", "_grp", "_blk", before_block.alias("_in_group"))
        .join(per_group.select("word", "_grp", before_group.alias("_before")), ["word", "_grp"])
        .select("word", "_blk", (F.col("_in_group") + F.col("_before")).alias("_off"))
    )
    within = Window.partitionBy("word", "_blk").orderBy("line_id", "pos")
    return occ.join(offsets, ["word", "_blk"]).select(
        "line_id", "pos", "word", (F.row_number().over(within) + F.col("_off")).cast("long").alias("count")
    )
