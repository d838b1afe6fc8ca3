"""Coverage refreshed over several made-up tower exports equals coverage computed anew."""

import numpy as np
import pytest

from cellwise.operators.coverage import spot_coverage
from cellwise.operators.coverage_refresh import refresh_coverage, write_coverage

TOWER = "radio string, mnc int, lon double, lat double, range_m double"


def export(rnd, earlier, n=80):
    """A later export: some towers gone, some with another range, some new."""
    kept = [t for t in earlier if rnd.random() < 0.8]
    kept = [(*t[:4], float(rnd.integers(0, 9000))) if rnd.random() < 0.3 else t for t in kept]
    radios = ["GSM", "UMTS", "LTE", "gsm", "NR"]
    new = [
        (radios[rnd.integers(5)], 1, float(rnd.choice([179.97, 13.4]) + rnd.random() * 0.2), float(52 + rnd.random() * 0.2), float(rnd.integers(-1, 9000)))
        for _ in range(n - len(kept))
    ]
    return kept + [(r, m, lon - 360 if lon > 180 else lon, lat, reach) for r, m, lon, lat, reach in new] + kept[:5]


@pytest.fixture
def spots(spark):
    rnd = np.random.default_rng(8)
    lon = rnd.choice([179.97, 13.4], 400) + rnd.random(400) * 0.2
    lon = np.where(lon > 180, lon - 360, lon)
    rows = [(float(x), float(52 + y * 0.2)) for x, y in zip(lon, rnd.random(400))]
    return spark.createDataFrame(rows + rows[:20] + [(float("nan"), 1.0)], "lon double, lat double")


def flags(df):
    return {(str(r.lon), r.lat): (r.gsm, r.umts, r.lte) for r in df.collect()}


def test_equals_coverage_computed_anew(spark, spots, scratch):
    rnd = np.random.default_rng(2)
    exports = [export(rnd, [])]
    exports += [export(rnd, exports[0]), [("NR", 1, 13.5, 52.1, 5000.0)], [("LTE", 1, 13.5, 52.1, float("nan"))]]
    exports += [export(rnd, exports[0])] * 2
    write_coverage(spark.createDataFrame(exports[0], TOWER), spots, f"{scratch}/0")
    before = flags(spot_coverage(spark.createDataFrame(exports[0], TOWER), spots))
    n_changed = []
    for i, rows in enumerate(exports[1:], 1):
        towers = spark.createDataFrame(rows, TOWER)
        found = refresh_coverage(f"{scratch}/{i - 1}", towers, f"{scratch}/{i}")
        expected = flags(spot_coverage(towers, spots))
        assert flags(found) == expected
        assert found.count() == len(expected)
        if expected:
            changed = {(str(r.lon), r.lat) for r in found.where("changed").collect()}
            assert changed == {spot for spot, now in expected.items() if now != before.get(spot, (0, 0, 0))}
            n_changed.append(len(changed))
        before = expected
    assert n_changed[0] > 20 and n_changed[1] == 0 and n_changed[2] > 20 and n_changed[3] == 0
