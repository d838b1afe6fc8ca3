"""How sure a comparison with a baseline platform is, by resampling both sides.

A bootstrap draws as many values from a group as it has, with replacement, many times over, and looks at how much the
result varies. Here the draws of one large group are spread over many tasks, and still add up to exactly its size: a
group is cut into parts of equal size, and each part works out its own share of the draws (:func:`draws_of_part`).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwise.operators.ordered import running_sums
from cellwise.operators.series import compare_platforms

GROUP = ["metric", "platform"]

RESAMPLES = 2000
# Share of the resamples that lies outside the interval on either side.
TAIL = 0.025
# Values of a group that are drawn from together, and values drawn at a time.
PART = 16_384
DRAWN = 1_000_000
# Parts whose sums are added up in one row.
ADDED = 64
# Ratios this close count as equal.
SAME = 1e-9


def draws_of_part(seed: int, n: int, part: int, size: int, resamples: int) -> np.ndarray:
    """How many of the ``n`` draws of each resample fall into one part of ``size`` values (the last may be smaller).

    The parts are halved again and again. Each half's share is drawn with a seed that both halves know, so that all
    parts agree without having to exchange anything.
    """
    first, end = 0, -(-n // size)
    draws = np.full(resamples, n)
    while end - first > 1:
        middle = (first + end) // 2
        share = (middle - first) * size / (min(n, end * size) - first * size)
        left = np.random.default_rng([seed, first, end]).binomial(draws, share)
        if part < middle:
            draws, end = left, middle
        else:
            draws, first = draws - left, middle
    return draws


def resampled_sums(values: np.ndarray, draws: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """For each number of draws, the sum of that many of the values, drawn with replacement."""
    step = max(1, DRAWN // len(values))
    sums = []
    for i in range(0, len(draws), step):
        some = draws[i : i + step]
        drawn = values[rng.integers(0, len(values), some.sum())]
        sums.append(np.bincount(np.repeat(np.arange(len(some)), some), weights=drawn, minlength=len(some)))
    return np.concatenate(sums)


def _part_sums(size: int, resamples: int):
    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def sums(seed: pd.Series, n: pd.Series, part: pd.Series, value: pd.Series, count: pd.Series) -> pd.Series:
        found = []
        for s, total, p, v, c in zip(seed, n, part, value, count):
            draws = draws_of_part(s, total, p, size, resamples)
            found.append(resampled_sums(np.repeat(v, c), draws, np.random.default_rng([s, p])))
        return pd.Series(found)

    return sums


def resampled_means(values: DataFrame, resamples: int = RESAMPLES, part: int = PART) -> DataFrame:
    """(metric, platform, means): the mean of each resample of each group. The same rows always give the same means."""
    counted = running_sums(values.groupBy(*GROUP, "value").agg(F.count("*").alias("same")), GROUP, ["value"], {"upto": "same"})
    sizes = counted.groupBy(*GROUP).agg(F.sum("same").alias("n"))
    # Equal values lie side by side and may fill several parts.
    first, last = F.floor((F.col("upto") - F.col("same")) / part), F.floor((F.col("upto") - 1) / part)
    inside = F.least("upto", (F.col("part") + 1) * part) - F.greatest(F.col("upto") - F.col("same"), F.col("part") * part)
    placed = counted.select("*", F.explode(F.sequence(first, last)).alias("part")).select(*GROUP, "part", "value", inside.alias("count"))
    parts = placed.groupBy(*GROUP, "part").agg(F.array_sort(F.collect_list(F.struct("value", "count"))).alias("held")).join(sizes, GROUP)
    seed = F.xxhash64(*GROUP).bitwiseAND(F.lit(2**62 - 1))
    sums = parts.select(*GROUP, "n", "part", _part_sums(part, resamples)(seed, "n", "part", "held.value", "held.count").alias("sums"))
    most = -(-(sizes.agg(F.max("n")).first()[0] or 0) // part)
    while most > 1:
        rows = F.array_sort(F.collect_list(F.struct("part", "sums")))
        sums = sums.groupBy(*GROUP, "n", F.floor(F.col("part") / ADDED).alias("part")).agg(rows.alias("rows")).select(
            *GROUP, "n", "part",
            F.reduce("rows", F.array_repeat(F.lit(0.0), resamples), lambda so_far, row: F.zip_with(so_far, row["sums"], lambda a, b: a + b)).alias("sums"),
        )
        most = -(-most // ADDED)
    return sums.select(*GROUP, F.transform("sums", lambda total: total / F.col("n")).alias("means"))


def platform_differences(values: DataFrame, baseline: str = "native", resamples: int = RESAMPLES, part: int = PART) -> DataFrame:
    """(metric, platform, ratio, ci_low, ci_high, differs) for every platform but the baseline.

    ``ratio`` is the platform's mean divided by the baseline's, and ci_low to ci_high its 95% bootstrap interval.
    ``differs`` is true when 1 lies outside. Metrics without baseline values, or with a baseline mean of 0, have no rows.
    """
    ratios = compare_platforms(values, baseline).where("ratio is not null").select(*GROUP, "ratio")
    known = values.where("value is not null").join(ratios, GROUP, "left_semi").select(*GROUP, "value")
    means = resampled_means(known, resamples, part)
    base = means.where(F.col("platform") == baseline).select("metric", F.col("means").alias("base"))
    each = F.zip_with("means", "base", lambda mean, of: F.when(of != 0, mean / of))
    pairs = means.where(F.col("platform") != baseline).join(base, "metric")
    ordered = pairs.select(*GROUP, F.sort_array(F.filter(each, lambda r: r.isNotNull())).alias("found"))
    outside = F.ceil(F.size("found") * TAIL).cast("int")

    def bound(place):
        ratio = F.element_at("found", place)
        return F.when(F.abs(ratio - 1) < SAME, 1.0).otherwise(ratio)

    limits = ordered.select(*GROUP, bound(outside).alias("ci_low"), bound(-outside).alias("ci_high"))
    differs = (F.col("ci_low") > 1) | (F.col("ci_high") < 1)
    return limits.join(ratios, GROUP).select(*GROUP, "ratio", "ci_low", "ci_high", differs.alias("differs"))
