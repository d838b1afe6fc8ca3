"""Covered shares against a fine lattice of positions, for made-up towers."""

import random

import numpy as np

from cellwise.operators.area_share import covered_share

BOX = (13.0, 13.6, 52.3, 52.6)


def lattice_share(towers, n=500):
    lon, lat = np.meshgrid(*[a + (np.arange(n) + 0.5) / n * (b - a) for a, b in (BOX[:2], BOX[2:])])
    inside = np.zeros_like(lon, bool)
    for _, tower_lon, tower_lat, r in towers:
        part = np.sin(np.radians(lat - tower_lat) / 2) ** 2
        part += np.cos(np.radians(lat)) * np.cos(np.radians(tower_lat)) * np.sin(np.radians(lon - tower_lon) / 2) ** 2
        inside |= 2 * 6371000.0 * np.arcsin(np.sqrt(part)) <= r
    return inside.mean()


def test_shares_are_within_the_error_of_a_fine_lattice(spark):
    rng = random.Random(6)
    place = lambda: (rng.uniform(12.9, 13.7), rng.uniform(52.2, 52.7))
    towers = [("many", *place(), rng.choice([500.0, 2000.0, 4000.0])) for _ in range(60)] + [("few", *place(), 3000.0) for _ in range(5)]
    towers += [("all", 10.0, 50.0, 900_000.0), ("none", 13.3, 52.4, float("nan")), ("far", -80.0, 10.0, 5000.0), ("point", 13.3, 52.45, 0.0)]
    rows = spark.createDataFrame(towers + towers[:30], "name string, lon double, lat double, range_m double")
    found = {r["name"]: r.covered_share for r in covered_share(rows, ["name"], BOX).collect()}
    expected = {name: lattice_share([t for t in towers if t[0] == name]) for name in {t[0] for t in towers}}
    assert found.keys() == expected.keys() and 0.1 < expected["many"] < 0.9
    assert all(abs(found[name] - expected[name]) < 0.0105 for name in found) and found["all"] == 1
    assert found == {r["name"]: r.covered_share for r in covered_share(rows.distinct(), ["name"], BOX).collect()}
    assert covered_share(rows.limit(0), ["name"], BOX).count() == 0
