"""Tokenising and normalising text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters that separate pieces: space, tab,
# newline, vertical tab, form feed and carriage return. No-break and
# ideographic spaces are not separators.
SEPARATOR_PATTERN = "[ \\t\\n\\x0B\\f\\r]"

# Everything that is not an ASCII letter is deleted from a piece.
NON_LETTER_PATTERN = "[^A-Za-z]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_pieces(text) -> Column:
    """Array of the raw pieces of a line; every separator ends a piece."""
    return F.split(_col(text), SEPARATOR_PATTERN, -1)


def normalize_word(token) -> Column:
    """Delete every character outside A-Z and a-z, then lower-case."""
    return F.lower(F.regexp_replace(_col(token), NON_LETTER_PATTERN, ""))
