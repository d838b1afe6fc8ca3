"""Compact clusters: no centre can be moved to a better place, whatever the points look like."""

import numpy as np
import pytest

from cellwise.operators.compact_clusters import compact_clusters


def made_up(seed: int) -> list[tuple]:
    """Heaps of very different size and width, lone points far away and one position repeated many times."""
    rng = np.random.default_rng(seed)
    heaps = [rng.normal(rng.uniform(-50, 50, 2), rng.choice([0.01, 0.5, 3]), (int(n), 2)) for n in rng.integers(3, 120, 14)]
    rows = [tuple(map(float, p)) for p in np.vstack([*heaps, rng.uniform(-170, 170, (6, 2))])]
    return rows + rows[:1] * 300 + rows[5:25]


def best_move(points: np.ndarray, centres: np.ndarray) -> tuple[float, float]:
    """The total cost, and the lowest that moving one centre to a point can reach."""
    d2 = ((points[:, None] - centres) ** 2).sum(2)
    to_points = ((points[:, None] - np.unique(points, axis=0)) ** 2).sum(2)
    left = [np.minimum(np.delete(d2, c, 1).min(1)[:, None], to_points).sum(0).min() for c in range(len(centres))]
    return d2.min(1).sum(), min(left)


@pytest.mark.parametrize("seed, k", [(1, 5), (2, 12), (3, 40)])
def test_no_single_move_lowers_the_cost(spark, seed, k):
    rows = made_up(seed)
    odd = [(float("nan"), 1.0), (2.0, None), (float("inf"), 0.0)]
    table = spark.createDataFrame(rows + odd, "lon double, lat double")
    got = compact_clusters(table, k).orderBy("cluster").toPandas()
    assert list(got.cluster) == list(range(1, k + 1)) and got.n_points.min() >= 1 and got.n_points.sum() == len(rows)
    cost, least = best_move(np.array(rows), got[["lon", "lat"]].to_numpy())
    assert got.cost.sum() == pytest.approx(cost) and least >= 0.99 * cost
    again = compact_clusters(table.orderBy("lat").repartition(3), k).orderBy("cluster").toPandas()
    assert again.equals(got)


def test_fewer_positions_than_clusters(spark):
    table = spark.createDataFrame([(1.0, 2.0), (1.0, 2.0), (0.0, 5.0)], "lon double, lat double")
    assert [tuple(r) for r in compact_clusters(table, 2).collect()] == [(1, 0.0, 5.0, 1, 0.0), (2, 1.0, 2.0, 2, 0.0)]
    assert compact_clusters(table.limit(0), 2).count() == 0
