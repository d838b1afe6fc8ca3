"""Removal of boilerplate lines: lines that a large share of a site's pages repeat.

Pages are grouped by host. A line's frequency is the number of the host's
pages that hold it, divided by the host's number of pages. Lines above a given
ratio are dropped from all of that host's pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RATIO = 0.02
LEAST_PAGES = 5
HOST_PARTS = 64


def host_of(url: Column) -> Column:
    """The lower-case host name of a URL, without user, port and a leading ``www.``; null if there is none."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.regexp_replace(F.lower(host), r"^www\.", ""), F.lit(""))


def html_lines(html: Column) -> Column:
    """The visible text of an HTML page, one line for each block element."""
    text = F.regexp_replace(html, r"(?is)<!--.*?-->|<(script|style|title)\b.*?</\1\s*>", "")
    text = F.regexp_replace(text, r"(?i)</?(?:p|div|br|li|ul|ol|nav|h[1-6]|article|section|header|footer|table|tr|body|html)\b[^>]*>", "\n")
    text = F.regexp_replace(text, r"<[^>]*>", "")
    return F.trim(F.regexp_replace(text, r"[ \t\r]*\n\s*", "\n"), F.lit("\n "))


def _key(line: Column) -> Column:
    """What is compared: the line without outer blanks, as a 128-bit hash."""
    return F.unhex(F.md5(F.trim(line)))


def boilerplate_lines(pages: DataFrame, host_col: str, text_col: str, ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """(host, keys): for each host, the keys of its boilerplate lines.

    Pages of a host with equal texts are one page, and a page counts once for a line, however often it repeats it. A
    host has fewer than (lines a page) / ratio such lines, so the arrays stay small whatever the number of pages.
    """
    pages = pages.select(F.col(host_col).alias("host"), F.xxhash64(text_col).alias("page"), F.col(text_col).alias("text"))
    keys = F.explode(F.array_distinct(F.transform(F.split("text", "\n"), _key)))
    lines = pages.select("host", "page", keys.alias("key")).where(F.col("key") != F.unhex(F.md5(F.lit("")))).distinct()
    totals = pages.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    counts = lines.groupBy("host", "key").agg(F.count("*").alias("n")).where(F.col("n") >= least_pages)
    return (
        counts.join(totals, "host")
        .where(F.col("n") > ratio * F.col("pages"))
        .groupBy("host")
        .agg(F.collect_list("key").alias("keys"))
    )


def drop_boilerplate(
    pages: DataFrame, host_col: str, text_col: str = "text", ratio: float = RATIO, least_pages: int = LEAST_PAGES
) -> DataFrame:
    """``pages`` with the boilerplate lines of each host taken out of the text, and ``n_dropped_lines`` added.

    A line is boilerplate if over ``ratio`` of the host's pages and at least ``least_pages`` of them hold it; blanks
    around it don't matter, and empty lines are never dropped. Rows with a null host or text stay as they are, with
    0 dropped lines. Repeated rows count as one page and are all cleaned. An input column ``n_dropped_lines`` is replaced.
    """
    pages = pages.drop("n_dropped_lines")
    names = pages.columns
    known = boilerplate_lines(pages.where(F.col(host_col).isNotNull()), host_col, text_col, ratio, least_pages)
    # One host may hold much of the table: its pages are spread over parts, and its few lines sent to each.
    every_part = F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1)))
    known = known.select(F.col("host").alias("__host"), F.col("keys").alias("__keys"), every_part.alias("__part"))
    lines = F.split(text_col, "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("__keys", _key(line)))
    part = F.pmod(F.xxhash64(text_col), F.lit(HOST_PARTS)) == F.col("__part")
    joined = pages.join(known, (F.col(host_col) == F.col("__host")) & part, "left").withColumn("__kept", F.when(F.col("__keys").isNotNull(), kept))
    changed = F.col("__kept").isNotNull() & (F.size("__kept") < F.size(lines))
    text = F.when(changed, F.array_join("__kept", "\n")).otherwise(F.col(text_col)).alias(text_col)
    dropped = F.when(changed, F.size(lines) - F.size("__kept")).otherwise(0).alias("n_dropped_lines")
    return joined.select(*[text if name == text_col else F.col(name) for name in names], dropped)
