"""Lasting shifts in measurement series, told apart from noise.

A series is cut into runs so that the squared distances of the values' ranks from the mean rank of their run, plus a
price for each cut, are least. Ranks make the result independent of units and of single wild values.

The best cuts of a series can't be found block by block, since they depend on all of it. But most places can be ruled
out from their surroundings alone (:func:`may_be_cut`), whatever the rest of the series holds. So blocks of growing
width drop them first, and the exact search sees only the places that remain.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwise.operators.ordered import running_sums
from cellwise.operators.series import lower_median
from cellwise.runtime import reliable_checkpoint

SERIES = ["platform", "metric"]

# Values covered by the first blocks, and how much wider the blocks of each further pass are.
FIRST_BLOCK = 256
WIDER = 16
# Places compared with one another at a time.
COMPARED = 512


def price(n):
    """What a cut must gain in a series of ``n`` values."""
    return np.log(n) / 3


def may_be_cut(at: np.ndarray, total: np.ndarray, cut_price: float) -> np.ndarray:
    """Which places can be a best cut, given the running totals at some ascending places of the series.

    Take a best cut s between runs with means m1 > m2, and let c be halfway between them. Then no stretch that ends in
    s, within its run, has a mean below c, or moving the cut would be better; likewise no stretch that starts in s has
    one above c. And m1 - c and c - m2 are at least half the root of price / length, or leaving out the cut would be.
    So the stretches on the left give an upper limit for c and those on the right a lower one, and s is ruled out if
    they contradict each other. A run may also go on beyond the places given; then only the first rule holds.
    """
    away = np.abs(at[:, None] - at[None, :]).astype(float)
    np.fill_diagonal(away, 1.0)
    mean = (total[:, None] - total[None, :]) * np.sign(at[:, None] - at[None, :]) / away
    needed = np.sqrt(cut_price / away) / 2
    left = np.tri(len(at), k=-1, dtype=bool)
    right = left.T
    possible = np.zeros(len(at), dtype=bool)
    for direction in (mean, -mean):
        lowest = np.minimum.accumulate(np.where(left, direction, np.inf)[:, ::-1], axis=1)[:, ::-1]
        highest = np.maximum.accumulate(np.where(right, direction, -np.inf), axis=1)
        upper = np.where(left, np.minimum(lowest, direction - needed), -np.inf).max(axis=1)
        lower = np.where(right, np.maximum(highest, direction + needed), np.inf).min(axis=1)
        possible |= np.minimum(lower, highest[:, -1]) <= np.maximum(upper, lowest[:, 0]) + 1e-9
    return possible


def best_cuts(at: np.ndarray, total: np.ndarray, n: int, cut_price: float) -> list[int]:
    """The best cuts of a series of ``n`` values among the places ``at``; its running totals start and end at 0.

    A place is dropped from the search once a later one is the better start of all runs to come.
    """
    at = np.concatenate([[0], at, [n]]).astype(float)
    total = np.concatenate([[0.0], total, [0.0]])
    cost = np.zeros(len(at))
    cost[0] = -cut_price
    came_from = np.zeros(len(at), dtype=int)
    starts = np.array([0])
    for end in range(1, len(at)):
        reached = cost[starts] - (total[end] - total[starts]) ** 2 / (at[end] - at[starts])
        best = int(reached.argmin())
        cost[end] = reached[best] + cut_price
        came_from[end] = starts[best]
        starts = np.append(starts[reached < cost[end] + 1e-9], end)
    cuts = []
    place = came_from[-1]
    while place:
        cuts.append(int(at[place]))
        place = came_from[place]
    return cuts[::-1]


@F.pandas_udf(T.ArrayType(T.LongType()))
def _possible_cuts(at: pd.Series, total: pd.Series, n: pd.Series) -> pd.Series:
    """The indexes of the places of each block that can be a best cut."""
    kept = []
    for places, totals, size in zip(at, total, n):
        parts = range(0, len(places), COMPARED)
        mask = np.concatenate([may_be_cut(places[i : i + COMPARED], totals[i : i + COMPARED], price(size)) for i in parts])
        kept.append(np.flatnonzero(mask))
    return pd.Series(kept)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _best_cuts(at: pd.Series, total: pd.Series, n: pd.Series) -> pd.Series:
    return pd.Series([best_cuts(a, t, size, price(size)) for a, t, size in zip(at, total, n)])


def _ranked_in_time(values: DataFrame) -> DataFrame:
    """(platform, metric, t, value, c, n, at, total): equal rows once, with their count ``c``.

    ``at`` is the place of the last of them in the series, and ``total`` the sum of all ranks up to there, each less the
    mean rank of the series and divided by its size.
    """
    by_value = values.groupBy(*SERIES, "value").agg(F.count("*").alias("same"))
    sizes = values.groupBy(*SERIES).agg(F.count("*").alias("n"))
    # Twice the distance from the mean rank, so that it is a whole number.
    ranks = running_sums(by_value, SERIES, ["value"], {"upto": "same"}).join(sizes, SERIES).select(
        *SERIES, "value", "n", (2 * F.col("upto") - F.col("same") - F.col("n")).alias("rank")
    )
    rows = values.groupBy(*SERIES, "t", "value").agg(F.count("*").alias("c")).join(ranks, [*SERIES, "value"])
    placed = running_sums(rows.withColumn("ranks", F.col("rank") * F.col("c")), SERIES, ["t", "value"], {"at": "c", "total": "ranks"})
    return placed.withColumn("total", F.col("total") / (2.0 * F.col("n"))).drop("rank", "ranks")


def _cuts(placed: DataFrame, first_block: int) -> DataFrame:
    """(platform, metric, cuts): the best cuts of every series that has any, in order."""
    places = placed.where("at < n").select(*SERIES, "n", "at", "total")
    longest = placed.agg(F.max("n")).first()[0] or 0
    points = F.array_sort(F.collect_list(F.struct("at", "total")))
    width = first_block
    while True:
        blocks = places.groupBy(*SERIES, "n", F.floor(F.col("at") / width).alias("block")).agg(points.alias("points"))
        kept = F.transform(_possible_cuts("points.at", "points.total", "n"), lambda i: F.get("points", i))
        places = blocks.select(*SERIES, "n", F.inline(kept))
        if width >= longest:
            break
        width *= WIDER
    series = places.groupBy(*SERIES, "n").agg(points.alias("points"))
    return series.select(*SERIES, _best_cuts("points.at", "points.total", "n").alias("cuts")).where(F.size("cuts") > 0)


def performance_shifts(values: DataFrame, first_block: int = FIRST_BLOCK) -> DataFrame:
    """(platform, metric, shift, shifted_at, n_before, n_after, median_before, median_after): one row per lasting shift.

    ``values`` has platform, metric, ts and value; rows without a ts or value are left out, repeated ones count. A
    series is ordered by second, then value. The medians are lower medians of the runs before and after the shift.
    One task holds the possible cuts of a series, never its values.
    """
    timed = values.where("ts is not null and value is not null").select(*SERIES, F.unix_seconds("ts").alias("t"), "value")
    checkpoint = reliable_checkpoint(values.sparkSession)
    placed = checkpoint(_ranked_in_time(timed))
    cuts = checkpoint(_cuts(placed, first_block))
    run = F.size(F.filter("cuts", lambda cut: cut < F.col("at")))
    runs = placed.join(cuts, SERIES).select(*SERIES, run.alias("shift"), "t", "value", "c")
    starts = runs.groupBy(*SERIES, "shift").agg(F.min("t").alias("t"))
    medians = lower_median(runs.select(*SERIES, "shift", F.explode(F.array_repeat("value", F.col("c").cast("int"))).alias("value")), [*SERIES, "shift"])
    in_order = Window.partitionBy(*SERIES).orderBy("shift")
    return (
        medians.join(starts, [*SERIES, "shift"])
        .select(
            *SERIES, "shift", F.timestamp_seconds("t").alias("shifted_at"),
            F.lag("n").over(in_order).alias("n_before"), F.col("n").alias("n_after"),
            F.lag("lower_median").over(in_order).alias("median_before"), F.col("lower_median").alias("median_after"),
        )
        .where("shift > 0")
    )
