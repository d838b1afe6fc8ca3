"""Shifts in made-up measurement series, compared with a search over all ways to cut them."""

import math
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from cellwise.operators.ordered import running_sums
from cellwise.operators.shifts import may_be_cut, performance_shifts, price

START = datetime(2021, 4, 12, tzinfo=timezone.utc)
SCHEMA = "platform string, metric string, ts timestamp, value double"


def ranks(values):
    values = np.asarray(values)
    return np.array([((values < v).sum() + ((values == v).sum() + 1) / 2) / len(values) for v in values])


def plain_cuts(values):
    """Best cuts and their cost, from every possible last run of every prefix."""
    r = ranks(values)
    n = len(r)
    sums, squares = np.concatenate([[0], r.cumsum()]), np.concatenate([[0], (r * r).cumsum()])
    best = [(-math.log(n) / 3, [])]
    for end in range(1, n + 1):
        options = []
        for start in range(end):
            spread = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
            options.append((best[start][0] + spread + math.log(n) / 3, start))
        cost, start = min(options)
        best.append((cost, best[start][1] + ([start] if start else [])))
    return best[-1][1]


def made_up_series(seed):
    rnd = np.random.default_rng(seed)
    levels = rnd.choice([10.0, 12.0, 13.0, 20.0], size=rnd.integers(1, 6))
    return np.concatenate([rnd.normal(level, 1.5, rnd.integers(3, 90)) for level in levels]).round(1)


def series_rows(name, values):
    return [(name, "nginx", START + timedelta(minutes=i), float(v)) for i, v in enumerate(values)]


@pytest.mark.parametrize("first_block", [8, 256])
def test_equals_a_search_over_all_cuts(spark, first_block):
    series = {f"p{seed}": made_up_series(seed) for seed in range(40)}
    rows = [row for name, values in series.items() for row in series_rows(name, values)]
    found = performance_shifts(spark.createDataFrame(rows, SCHEMA).repartition(5), first_block).collect()
    lower = lambda run: float(np.sort(run)[(len(run) + 1) // 2 - 1])
    expected = set()
    for name, values in series.items():
        cuts = plain_cuts(values)
        edges = [0, *cuts, len(values)]
        runs = [values[a:b] for a, b in zip(edges, edges[1:])]
        for i, cut in enumerate(cuts):
            at = (START + timedelta(minutes=cut)).timestamp()
            expected.add((name, i + 1, at, len(runs[i]), len(runs[i + 1]), lower(runs[i]), lower(runs[i + 1])))
    got = {(r.platform, r["shift"], r.shifted_at.replace(tzinfo=timezone.utc).timestamp(), r.n_before, r.n_after, r.median_before, r.median_after) for r in found}
    assert len(expected) > 40
    assert got == expected


def test_few_places_of_a_noisy_series_remain():
    values = np.random.default_rng(3).random(512)
    total = (ranks(values) - ranks(values).mean()).cumsum()
    kept = may_be_cut(np.arange(1, 513), total, price(100_000))
    assert kept.sum() < 60


def test_steady_repeated_and_odd_rows(spark):
    drop = [50.0] * 30 + [20.0] * 30
    rows = series_rows("drop", drop) * 2 + series_rows("steady", [5.0] * 50) + series_rows("single", [1.0])
    rows += [("drop", "nginx", None, 1.0), ("drop", "nginx", START, None), ("void", "cpu", None, None)]
    found = performance_shifts(spark.createDataFrame(rows, SCHEMA)).drop("shifted_at").collect()
    assert [tuple(r) for r in found] == [("drop", "nginx", 1, 60, 60, 50.0, 20.0)]
    assert performance_shifts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_running_sums_of_a_group_that_spans_parts(spark):
    rows = spark.range(5_000).selectExpr("IF(id % 10 = 0, 'small', 'large') AS g", "id AS at", "id % 7 AS x").repartition(9)
    found = running_sums(rows, ["g"], ["at"], {"upto": "x"}).orderBy("at").collect()
    so_far = {"small": 0, "large": 0}
    for r in found:
        so_far[r.g] += r.x
        assert r.upto == so_far[r.g]
    assert len(found) == 5_000
