"""Dense areas against brute force over made-up positions."""

import random

import pytest

from cellwise.operators import dense_areas as da
from tests.test_coverage import hav


def brute_force(positions, near_m, min_near) -> dict:
    valid = sorted({p for p in positions if None not in p and -180 <= p[0] <= 180 and -90 <= p[1] <= 90})
    near = {p: [q for q in valid if hav(*p, *q) <= near_m] for p in valid}
    cores = [p for p in valid if len(near[p]) >= min_near]
    area = {}
    for start in cores:  # ascending, so the first core of an area names it
        todo = [] if start in area else [start]
        while todo:
            p = todo.pop()
            if p not in area:
                area[p] = start
                todo += [q for q in near[p] if len(near[q]) >= min_near]
    for p in valid:
        around = [(round(hav(*p, *q), 6), q) for q in near[p] if len(near[q]) >= min_near]
        area.setdefault(p, area[min(around)[1]] if around else (None, None))
    return area


def run(spark, positions, **options) -> dict:
    rows = da.dense_areas(spark.createDataFrame(positions, "lon double, lat double"), **options).collect()
    assert len({(r.lon, r.lat) for r in rows}) == len(rows)
    return {(r.lon, r.lat): (r.area_lon, r.area_lat) for r in rows}


def made_up(seed: int):
    """Chains and heaps of positions across ±180° and around a pole, with lone ones between."""
    rng = random.Random(seed)
    wrap = lambda lon: (lon + 180) % 360 - 180
    heaps = [(180 + rng.uniform(-0.2, 0.2), 60 + rng.uniform(-0.1, 0.1), rng.choice([0.002, 0.01, 0.02])) for _ in range(12)]
    rows = [(wrap(x + rng.gauss(0, 2 * s)), y + rng.gauss(0, s)) for x, y, s in heaps for _ in range(rng.randint(4, 40))]
    rows += [(rng.uniform(-180, 180), 90 - rng.random() * 0.03) for _ in range(40)]
    rows += [(wrap(180 + rng.uniform(-0.3, 0.3)), 60 + rng.uniform(-0.15, 0.15)) for _ in range(120)]
    odd = [(float("nan"), 1.0), (1.0, float("nan")), (181.0, 0.0), (0.0, -91.0), (None, 2.0), (180.0, 60.0), (-180.0, 60.0), (0.0, -0.0)]
    return rows + rows[:30] + odd


@pytest.mark.parametrize("part, direct", [(20_000, 10_000), (3, 1)])
def test_equals_brute_force(spark, monkeypatch, part, direct):
    monkeypatch.setattr(da, "PART_POSITIONS", part)
    monkeypatch.setattr(da, "DIRECT_PAIRS", direct)
    positions = made_up(part)
    expected = brute_force(positions, 2000.0, 10)
    assert len(set(expected.values())) > 4
    assert run(spark, positions) == expected


def test_no_positions_and_no_areas(spark):
    assert run(spark, []) == {}
    assert run(spark, [(1.0, 1.0), (1.0, 1.0), (2.0, 2.0)], min_near=2) == {(1.0, 1.0): (None, None), (2.0, 2.0): (None, None)}
