"""Text jobs over a table of lines: tokens, words, counts and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwise.operators import sketches
from cellwise.operators import words as ops
from cellwise.sources.tables import table_path
from cellwise.sources.text import read_text_lines

TOP_WORDS = 100


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_lines(spark, table_path(data_dir, "text_lines"))


def _words(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.words(_lines(spark, data_dir))


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line as stored: (line_id, text)."""
    return _lines(spark, data_dir).select("line_id", "text")


def split_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw piece of every line, split at ASCII white space: (line_id, pos, token)."""
    return ops.split_tokens(_lines(spark, data_dir))


def words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised word occurrences: (line_id, pos, word)."""
    return _words(spark, data_dir)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word's total occurrences over all lines."""
    return ops.word_counts(_words(spark, data_dir))


def running_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every occurrence with its word's running count in (line_id, pos) order."""
    return ops.running_word_counts(_words(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent words with rank."""
    return ops.top_words(word_counts(spark, data_dir), TOP_WORDS)


def word_counts_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per source file, each (file, line) counted once."""
    return ops.word_counts_per_file(_lines(spark, data_dir))


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each file is about: its ten words that are frequent in it but rare in other files."""
    return ops.file_keywords(word_counts_per_file(spark, data_dir))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct words (within 5%) and exact occurrences."""
    return sketches.approx_distinct_words(_words(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent words (0.1% of occurrences or more) with bounded-error estimated counts."""
    return sketches.approx_top_words(_words(spark, data_dir))


def word_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw token with its normalised word and frequency."""
    return ops.word_forms(_lines(spark, data_dir))


# Reference statements in DuckDB SQL. DuckDB's \s omits the vertical tab,
# so the separators are spelled out.
_PIECES = r"""
pieces AS (SELECT line_id, file_name, line_no, generate_subscripts(parts, 1) - 1 AS pos, unnest(parts) AS token
           FROM (SELECT *, regexp_split_to_array(text, '[ \t\n\x0B\f\r]') AS parts FROM text_lines))
""".replace(r"\x0B", "\x0b").replace(r"\t", "\t").replace(r"\n", "\n").replace(r"\f", "\f").replace(r"\r", "\r")

SPLIT_TOKENS_SQL = "WITH " + _PIECES + "SELECT line_id, CAST(pos AS INT) AS pos, token FROM pieces"

_WORDS = _PIECES + """,
w AS (SELECT line_id, file_name, line_no, pos, lower(regexp_replace(token, '[^A-Za-z]', '', 'g')) AS word FROM pieces)
"""

WORDS_SQL = "WITH " + _WORDS + "SELECT line_id, CAST(pos AS INT) AS pos, word FROM w WHERE word <> ''"

WORD_COUNTS_SQL = "WITH " + _WORDS + "SELECT word, count(*) AS count FROM w WHERE word <> '' GROUP BY word"

DAILY_WORD_COUNTS_SQL = "WITH " + _WORDS + """
SELECT CAST(l.arrived_at AT TIME ZONE 'UTC' AS DATE) AS day, w.word, count(*) AS count
FROM w JOIN text_lines l ON w.line_id = l.line_id WHERE w.word <> '' GROUP BY 1, 2
"""

RUNNING_WORD_COUNTS_SQL = "WITH " + _WORDS + """
SELECT line_id, CAST(pos AS INT) AS pos, word,
       row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS count
FROM w WHERE word <> ''
"""

TOP_WORDS_SQL = "WITH " + _WORDS + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS INT) AS rank, word, count(*) AS count
FROM w WHERE word <> '' GROUP BY word ORDER BY count(*) DESC, word LIMIT 100
"""

WORD_COUNTS_PER_FILE_SQL = "WITH " + _WORDS + """,
firsts AS (SELECT file_name, line_no, min(line_id) AS line_id FROM text_lines GROUP BY 1, 2)
SELECT w.file_name, w.word, count(*) AS count
FROM w JOIN firsts f ON w.line_id = f.line_id
WHERE w.word <> '' GROUP BY 1, 2
"""

WORD_FORMS_SQL = "WITH " + _PIECES + """
SELECT token, lower(regexp_replace(token, '[^A-Za-z]', '', 'g')) AS word, count(*) AS n
FROM pieces WHERE token <> '' GROUP BY token
"""

READ_LINES_SQL = "SELECT line_id, text FROM text_lines"

# The stream of running counts, as a bag: (word, 1) … (word, n) for every word.
RUNNING_COUNT_BAG_SQL = "WITH " + _WORDS + """
SELECT word, row_number() OVER (PARTITION BY word) AS count FROM w WHERE word <> ''
"""

FILE_KEYWORDS_SQL = f"""
WITH c AS (SELECT * FROM ({WORD_COUNTS_PER_FILE_SQL})),
f AS (SELECT word, count(*) AS files FROM c GROUP BY word),
s AS (SELECT file_name, word, count, count * ln((SELECT count(DISTINCT file_name) FROM c) / files) AS score FROM c JOIN f USING (word))
SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS INT) AS rank, word, count, score
FROM s WHERE score > 0 QUALIFY rank <= 10
"""
