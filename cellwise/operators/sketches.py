"""Bounded-memory summaries of word occurrences: distinct count and heavy hitters."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Functions of this module run inside Python workers; they travel with the
# task by value, so executors need only numpy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The distinct count keeps 2**14 hashes: it is exact until they are full, and
# then has a relative standard deviation below 1 %.
DISTINCT_LOG_ENTRIES = 14

# Counters kept per partition by the heavy-hitter summary; its error is at
# most N / (counters + 1) occurrences.
HEAVY_HITTER_COUNTERS = 2000

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("c", T.LongType()),
        T.StructField("d", T.LongType()),
        T.StructField("n", T.LongType()),
    ]
)


def approx_distinct_words(word_rows: DataFrame, log_entries: int = DISTINCT_LOG_ENTRIES) -> DataFrame:
    """One row (n_words, n_occurrences): estimated distinct words and exact occurrences.

    Theta sketches are built per partition and merged, so memory per task is fixed.
    """
    sketch = F.theta_sketch_estimate(F.theta_sketch_agg("word", log_entries))
    return word_rows.agg(sketch.cast("long").alias("n_words"), F.count("*").alias("n_occurrences"))


def _misra_gries(counters: int):
    """Per-partition mergeable Misra–Gries summary over Arrow batches of words.

    Each batch is counted exactly (vectorised), added to the running
    counters, and when more than ``counters`` words are held, the
    (counters+1)-th largest count is subtracted from all and non-positive
    ones dropped. ``d`` totals what was subtracted: every true count lies
    between the kept count and the kept count plus ``d``.
    """

    def summarize(batches):
        counts = pd.Series(dtype="int64")
        dropped = 0
        total = 0
        for pdf in batches:
            total += len(pdf)
            vc = pdf["word"].value_counts()
            counts = counts.add(vc, fill_value=0).astype("int64")
            if len(counts) > counters:
                kth = int(np.partition(counts.to_numpy(), len(counts) - counters - 1)[len(counts) - counters - 1])
                counts = counts - kth
                counts = counts[counts > 0]
                dropped += kth
        out = pd.DataFrame({"word": counts.index.astype(object), "c": counts.to_numpy(dtype="int64")})
        out["d"] = 0
        out["n"] = 0
        tail = pd.DataFrame({"word": [None], "c": [0], "d": [dropped], "n": [total]})
        yield pd.concat([out, tail], ignore_index=True).astype({"c": "int64", "d": "int64", "n": "int64"})

    return summarize


def approx_top_words(
    word_rows: DataFrame, support: float = 0.0005, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Frequent words with estimated counts, from bounded per-partition summaries.

    Reports every word whose kept count is at least ``support``·N. With
    D ≤ N/(counters+1) the total subtracted, each estimate (kept + D) lies
    between the true count and the true count plus D; words at 2·support·N
    or more are always reported and words below ``support``·N never are.
    """
    summaries = word_rows.select("word").mapInPandas(_misra_gries(counters), SUMMARY_SCHEMA)
    totals = summaries.where(F.col("word").isNull()).agg(F.sum("d").alias("D"), F.sum("n").alias("N"))
    dropped = totals.select("D").scalar()
    total = totals.select("N").scalar()
    merged = summaries.where(F.col("word").isNotNull()).groupBy("word").agg(F.sum("c").alias("kept"))
    return merged.where(F.col("kept") >= F.lit(support) * total).select(
        "word", (F.col("kept") + dropped).cast("long").alias("est_count")
    )
