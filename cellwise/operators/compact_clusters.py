"""Compact clusters of points in the plane, whatever order the points come in.

Seeds are drawn in a few passes, each preferring points far from the seeds so far, and reduced to k on the driver. Then
rounds of k-means alternate with exchanges: a centre that costs little to give up moves to where it saves most. This goes
on until no such move is worth its while, which plain k-means can't promise, since its centres only ever creep.

The driver holds centres and candidates only, whose numbers depend on k and not on the points. Means and costs are added
up as decimals and choices are made by hash, so the same points give the same clusters.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwise.operators.kmeans import assign_broadcast, weighted_positions
from cellwise.runtime import reliable_checkpoint

# Functions of this module run inside Python workers, which may lack this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Passes that draw seeds, and the seeds and candidates drawn in one pass for each cluster.
SEED_PASSES = 4
DRAWN = 2
# Candidates for an exchange: this many for each cluster, and at least so many in all.
CANDIDATES = 4
MIN_CANDIDATES = 2000
# An exchange must lower the total cost by this share, and a round of k-means by the other, to be worth another pass.
EXCHANGE_GAIN = 0.002
ROUND_GAIN = 0.002
# Distances held at once by a task.
CHUNK = 2_000_000


def _draw(points: DataFrame, centres: pd.DataFrame, n: int, salt: int) -> pd.DataFrame:
    """Draw ``n`` positions without repeats, each with a chance in proportion to its cost. Positions without cost stay out."""
    cost = F.col("w") * F.col("distance") * F.col("distance")
    even = (F.shiftrightunsigned(F.xxhash64("lon", "lat", F.lit(salt)), 11) + 0.5) / float(1 << 53)
    drawn = assign_broadcast(points, centres, []).where("distance > 0").select("lon", "lat", (-F.log(even) / cost).alias("turn"))
    return drawn.orderBy("turn", "lon", "lat").limit(n).toPandas()[["lon", "lat"]]


def _named(places: pd.DataFrame) -> pd.DataFrame:
    """Centres in a fixed order, numbered from 1."""
    places = places[["lon", "lat"]].drop_duplicates().sort_values(["lon", "lat"], ignore_index=True)
    return places.assign(centroid_id=np.arange(1, len(places) + 1))


def _sizes(points: DataFrame, centres: pd.DataFrame) -> pd.DataFrame:
    """Per centre with points, by number: their count, mean and cost."""
    exact = lambda c: F.sum((F.col("w") * c).cast("decimal(34,18)")).cast("double")
    d2 = F.col("distance") * F.col("distance")
    sums = assign_broadcast(points, centres, []).groupBy("centroid_id").agg(
        F.sum("w").alias("n_points"), exact(F.col("lon")).alias("x"), exact(F.col("lat")).alias("y"), exact(d2).alias("cost")
    )
    found = sums.toPandas().sort_values("centroid_id", ignore_index=True)
    return found.assign(lon=found.x / found.n_points, lat=found.y / found.n_points)


def reduce_seeds(seeds: pd.DataFrame, k: int) -> pd.DataFrame:
    """Choose k of the weighted seeds: one after the other, the best of a few drawn in proportion to their cost."""
    x, y, w = (seeds[c].to_numpy(np.float64) for c in ("lon", "lat", "n_points"))
    draw = np.random.default_rng(len(seeds))
    apart = lambda i: (x - x[i, None]) ** 2 + (y - y[i, None]) ** 2
    chosen = [int(w.argmax())]
    least = apart(np.array(chosen))[0]
    while len(chosen) < k and (w * least).any():
        upto = np.cumsum(w * least)
        tried = np.minimum(np.searchsorted(upto, draw.random(8) * upto[-1], "right"), len(x) - 1)
        left = np.minimum(least, apart(tried))
        best = int((left @ w).argmin())
        chosen.append(int(tried[best]))
        least = left[best]
    return seeds.iloc[chosen]


def _exchanges(points: DataFrame, centres: pd.DataFrame, candidates: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(saved, lost): what a further centre at each candidate would save, and what giving up each centre would cost."""
    cx, cy, px, py = (t[c].to_numpy(np.float64) for t in (centres, candidates) for c in ("lon", "lat"))

    def effects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        saved, lost = np.zeros(len(px)), np.zeros(len(cx))
        step = max(1, CHUNK // (len(px) + len(cx)))
        for batch in batches:
            for i in range(0, len(batch), step):
                x, y, w = (batch[c].to_numpy(np.float64)[i : i + step] for c in ("lon", "lat", "w"))
                d2 = (x[:, None] - cx) ** 2 + (y[:, None] - cy) ** 2
                own = d2.argmin(1)
                least = d2[np.arange(len(x)), own]
                d2[np.arange(len(x)), own] = np.inf
                lost += np.bincount(own, w * (d2.min(1) - least), len(cx))
                saved += w @ np.maximum(0, least[:, None] - (x[:, None] - px) ** 2 - (y[:, None] - py) ** 2)
        yield pd.DataFrame({"place": np.arange(len(px) + len(cx)), "value": np.concatenate([saved, lost])})

    sums = points.select("lon", "lat", "w").mapInPandas(effects, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    values = sums.toPandas().sort_values("place")["value"].to_numpy()
    return values[: len(px)], values[len(px) :]


def _exchanged(centres: pd.DataFrame, candidates: pd.DataFrame, saved: np.ndarray, lost: np.ndarray, worth: float, most: int) -> pd.DataFrame | None:
    """The centres after up to ``most`` exchanges that each lower the cost by more than ``worth``; None if there is none.

    Exchanges made together stay apart: no two next to the same centre, and no centre given up next to a new one.
    """
    near = lambda a: ((centres.lon.to_numpy() - a.lon) ** 2 + (centres.lat.to_numpy() - a.lat) ** 2).argsort(kind="stable")[:2]
    cheap = [int(i) for i in lost.argsort(kind="stable")]
    new, gone, taken = [], [], set()
    for i in saved.argsort(kind="stable")[::-1]:
        if len(new) == most or saved[i] - lost[cheap[0]] <= worth:
            break
        around = {int(c) for c in near(candidates.iloc[i])} if new or most > 1 else set()
        give = next((c for c in cheap if c not in gone and c not in taken | around), None)
        if around & (taken | set(gone)) or give is None or saved[i] - lost[give] <= worth:
            continue
        new.append(i)
        gone.append(give)
        taken |= around
    return _named(pd.concat([centres.drop(index=gone), candidates.iloc[new]])) if new else None


def compact_clusters(points: DataFrame, k: int) -> DataFrame:
    """(cluster, lon, lat, n_points, cost): k clusters of low total cost, the sum of squared distances to the centres.

    Distances are planar, on the coordinates as they are. With fewer than k distinct positions each is a cluster.
    Repeated rows count as often as they occur. Null, NaN and infinite positions are left out. Moving any one centre to
    another point would hardly lower the total cost: this is tried for points drawn by their cost, for all if they are few.
    """
    spark = points.sparkSession
    finite = lambda c: F.abs(F.col(c)) < float("inf")
    places = weighted_positions(points.where(finite("lon") & finite("lat")), [])
    places = reliable_checkpoint(spark)(places.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))))
    few = places.orderBy("lon", "lat").limit(k + 1).toPandas()
    schema = "cluster int, lon double, lat double, n_points long, cost double"
    if len(few) <= k:
        rows = [(i + 1, float(p.lon), float(p.lat), int(p.w), 0.0) for i, p in enumerate(few.itertuples())]
        return spark.createDataFrame(rows, schema)

    seeds = _named(few[:1])
    for salt in range(SEED_PASSES):
        seeds = _named(pd.concat([seeds, _draw(places, seeds, DRAWN * k, salt)]))
    weights = _sizes(places, seeds)[["centroid_id", "n_points"]]
    centres = _named(reduce_seeds(seeds.merge(weights, on="centroid_id"), k))
    sizes, most, before = _sizes(places, centres), k, None
    while True:
        cost = sizes.cost.sum()
        while True:  # rounds of k-means, for as long as they help
            moved = _named(sizes)
            after = _sizes(places, moved)
            if len(after) < len(centres) or after.cost.sum() >= cost:
                break
            gain, cost = cost - after.cost.sum(), after.cost.sum()
            centres, sizes = moved, after
            if gain <= ROUND_GAIN * cost:
                break
        if before is not None and cost > before[2] * (1 - EXCHANGE_GAIN / 2) and most > 1:
            # Exchanges made together got in each other's way: go back and make the best one alone.
            (centres, sizes, cost), most = before, 1
        salt += 1
        candidates = _draw(places, centres, max(MIN_CANDIDATES, CANDIDATES * k), salt)
        if candidates.empty:
            break
        saved, lost = _exchanges(places, centres, candidates)
        # A centre that lost all its points moves in any case.
        worth = EXCHANGE_GAIN * cost if len(sizes) == len(centres) else 0.0
        changed = _exchanged(centres, candidates, saved, lost, worth, most)
        if changed is None:
            break
        before = centres, sizes, cost
        centres = changed
        sizes = _sizes(places, centres)
    final = centres[["centroid_id", "lon", "lat"]].merge(sizes[["centroid_id", "n_points", "cost"]], on="centroid_id")
    rows = [(i + 1, float(c.lon), float(c.lat), int(c.n_points), float(c.cost)) for i, c in enumerate(final.itertuples())]
    return spark.createDataFrame(rows, schema)
