import math
import random

import pytest
from pyspark.sql import functions as F

from cellwise.operators import coverage as cov
from cellwise.operators import spatial
from cellwise.operators.spatial import _parts_in_reach, range_join, reach_counts, reached, spot_cells

TOWER_SCHEMA = "radio string, mnc int, lon double, lat double, range_m double"
SPOT_SCHEMA = "spot_id long, lon double, lat double"


def hav(lon1, lat1, lon2, lat2):
    dlat = math.radians(lat2 - lat1) / 2
    dlon = math.radians(lon2 - lon1) / 2
    a = math.sin(dlat) ** 2 + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * math.sin(dlon) ** 2
    return 6371000.0 * 2 * math.atan2(math.sqrt(a), math.sqrt(1 - a)) if 0 <= a <= 1 else float("nan")


@pytest.fixture
def hand_towers(spark):
    rows = [
        ("GSM", 1, 13.4, 52.5, 1000.0),
        ("UMTS", 2, 13.4, 52.51, 600.0),
        ("LTE", 1, 13.5, 52.5, 0.0),
        ("CDMA", 3, 13.0, 52.0, 5000.0),
    ]
    return spark.createDataFrame(rows, TOWER_SCHEMA)


@pytest.fixture
def hand_spots(spark):
    rows = [(1, 13.4, 52.5), (2, 13.4, 52.5), (3, 13.4, 52.505), (4, 13.5, 52.5), (5, 13.0, 52.0)]
    return spark.createDataFrame(rows, SPOT_SCHEMA)


def test_hand_coverage(hand_towers, hand_spots):
    got = sorted(tuple(r) for r in cov.spot_coverage(hand_towers, hand_spots).collect())
    assert got == [(13.0, 52.0, 0, 0, 0), (13.4, 52.5, 1, 0, 0), (13.4, 52.505, 1, 1, 0), (13.5, 52.5, 0, 0, 1)]


def test_hand_coverage_one_carrier(hand_towers, hand_spots):
    got = sorted(tuple(r) for r in cov.spot_coverage(hand_towers, hand_spots, [2]).collect())
    assert got == [(13.0, 52.0, 0, 0, 0), (13.4, 52.5, 0, 0, 0), (13.4, 52.505, 0, 1, 0), (13.5, 52.5, 0, 0, 0)]


def test_no_eligible_tower_gives_empty(hand_towers, hand_spots):
    assert cov.spot_coverage(hand_towers, hand_spots, [3]).count() == 0


def test_radio_coverage_without_towers_is_all_false(hand_towers, hand_spots):
    got = cov.radio_coverage(hand_towers.where("radio = 'GSM'"), hand_spots, "LTE").collect()
    assert len(got) == 4 and not any(r["covered"] for r in got)


def test_by_carrier_matches_single_carrier(hand_towers, hand_spots):
    by = cov.coverage_by_carrier(hand_towers, hand_spots)
    for mnc in (1, 2):
        one = sorted(tuple(r) for r in cov.spot_coverage(hand_towers, hand_spots, [mnc]).collect())
        part = sorted(tuple(r)[1:] for r in by.where(F.col("mnc") == mnc).collect())
        assert part == one
    assert sorted({r["mnc"] for r in by.collect()}) == [1, 2]


def _random_world(seed, n_towers, n_spots):
    rnd = random.Random(seed)
    towers, spots = [], []
    hot = [(179.99, 10.0), (-179.995, -5.0), (0.0, 89.999), (10.0, -89.99), (13.4, 52.5)]
    for i in range(n_towers):
        if i % 3 == 0:
            x, y = rnd.choice(hot)
            x += rnd.uniform(-0.02, 0.02)
            y = max(-90.0, min(90.0, y + rnd.uniform(-0.02, 0.02)))
        else:
            x, y = rnd.uniform(-180, 180), rnd.uniform(-90, 90)
        r = rnd.choice([0.0, 50.0, 500.0, 3000.0, 30000.0, 150000.0, 2.5e6, 2.1e7, -1.0, float("nan")])
        towers.append((f"T{i % 4}", i, x, y, r))
    # A tower given with a latitude past the pole (the point across it).
    towers.append(("T9", n_towers, 20.0, 95.0, 400000.0))
    for j in range(n_spots):
        if j % 2 == 0:
            x, y = rnd.choice(hot)
            x += rnd.uniform(-0.05, 0.05)
            y = max(-90.0, min(90.0, y + rnd.uniform(-0.05, 0.05)))
            if x > 180:
                x -= 360
            if x < -180:
                x += 360
        else:
            x, y = rnd.uniform(-180, 180), rnd.uniform(-90, 90)
        spots.append((j, x, y))
    spots.append((n_spots, 200.0, 86.5))
    return towers, spots


def test_range_join_equals_brute_force_worldwide(spark):
    towers, spots = _random_world(7, 300, 400)
    tdf = spark.createDataFrame(towers, "radio string, cell int, tower_lon double, tower_lat double, range_m double")
    sdf = spark.createDataFrame(spots, SPOT_SCHEMA)
    got = {(r["spot_id"], r["cell"]) for r in range_join(sdf, tdf).collect()}
    exp = set()
    for sid, sx, sy in spots:
        for _, cell, tx, ty, r in towers:
            d = hav(sx, sy, tx, ty)
            if d - r <= 0:
                exp.add((sid, cell))
    assert got == exp
    assert len(exp) > 100


def test_range_join_has_no_repeated_pairs(spark):
    towers, spots = _random_world(11, 200, 200)
    tdf = spark.createDataFrame(towers, "radio string, cell int, tower_lon double, tower_lat double, range_m double")
    sdf = spark.createDataFrame(spots, SPOT_SCHEMA)
    pairs = range_join(sdf, tdf)
    assert pairs.count() == pairs.select("spot_id", "cell").distinct().count()


def test_nearest_margin_brute_force(spark):
    towers, spots = _random_world(3, 120, 60)
    towers = [("GSM" if i % 2 else "LTE", m, x, y, r) for i, (_, m, x, y, r) in enumerate(towers)]
    tdf = spark.createDataFrame(towers, TOWER_SCHEMA)
    sdf = spark.createDataFrame(spots, SPOT_SCHEMA)
    got = {(r["lon"], r["lat"], r["radio"]): r["margin_m"] for r in cov.nearest_tower_margin(tdf, sdf).collect()}
    for _, sx, sy in spots:
        for radio in ("GSM", "UMTS", "LTE"):
            margins = [hav(sx, sy, tx, ty) - r for rr, _, tx, ty, r in towers if rr == radio]
            margins = [m for m in margins if not math.isnan(m)]
            exp = min(margins) if margins else None
            val = got[(sx, sy, radio)]
            if exp is None:
                assert val is None
            else:
                assert val == pytest.approx(exp, abs=1e-6)


def test_nearest_margin_dense_area_and_remote_spots(spark):
    # A third of the towers sit in one small area with mixed ranges; spots
    # are near it, far from it, repeated, and one has a NaN coordinate.
    rnd = random.Random(21)
    towers = []
    for i in range(240):
        if i % 3 == 0:
            x, y = 13.4 + rnd.uniform(-0.1, 0.1), 52.5 + rnd.uniform(-0.1, 0.1)
        else:
            x, y = rnd.uniform(-180, 180), rnd.uniform(-60, 60)
        r = rnd.choice([0.0, 800.0, 5000.0, 40000.0, 900000.0, -10.0])
        towers.append((("GSM", "UMTS", "LTE")[i % 3], i, x, y, r))
    spots = [(j, 13.4 + rnd.uniform(-0.3, 0.3), 52.5 + rnd.uniform(-0.3, 0.3)) for j in range(30)]
    spots += [(100 + j, rnd.uniform(-180, 180), rnd.uniform(-90, 90)) for j in range(30)]
    spots += [(200, spots[0][1], spots[0][2]), (201, float("nan"), 10.0)]
    tdf = spark.createDataFrame(towers, TOWER_SCHEMA)
    sdf = spark.createDataFrame(spots, SPOT_SCHEMA)
    rows = cov.nearest_tower_margin(tdf, sdf).collect()
    assert len(rows) == 3 * len({(x, y) for _, x, y in spots if not math.isnan(x)}) + 3
    got = {(r["lon"], r["lat"], r["radio"]): r["margin_m"] for r in rows if not math.isnan(r["lon"])}
    for _, sx, sy in spots:
        if math.isnan(sx):
            continue
        for radio in ("GSM", "UMTS", "LTE"):
            exp = min(hav(sx, sy, tx, ty) - r for rr, _, tx, ty, r in towers if rr == radio)
            assert got[(sx, sy, radio)] == pytest.approx(exp, abs=1e-6)
    assert all(r["margin_m"] is None for r in rows if math.isnan(r["lon"]))


def test_counts_positive_exactly_where_covered(spark, hand_towers, hand_spots):
    extra = spark.createDataFrame([("GSM", 1, 13.4, 52.5, 1000.0)], TOWER_SCHEMA)
    towers = hand_towers.unionByName(extra)
    counts = {(r[0], r[1]): tuple(r[2:]) for r in cov.towers_in_range_counts(towers, hand_spots).collect()}
    flags = {(r[0], r[1]): tuple(r[2:]) for r in cov.spot_coverage(towers, hand_spots).collect()}
    assert counts[(13.4, 52.5)] == (2, 0, 0)
    for key, f in flags.items():
        assert tuple(int(c > 0) for c in counts[key]) == f


def test_union_then_merge_equals_coverage(hand_towers, hand_spots):
    parts = [cov.radio_coverage(hand_towers, hand_spots, r) for r in ("GSM", "UMTS", "LTE")]
    merged = sorted(tuple(r) for r in cov.merge_coverage(cov.union_coverage(*parts)).collect())
    direct = sorted(tuple(r) for r in cov.spot_coverage(hand_towers, hand_spots).collect())
    assert merged == direct


def test_coverage_growth_counts_spots_before_and_now(spark):
    # Same position, GSM: an early 100 m tower and a later 5 km one.
    rows = [
        ("GSM", 1, 13.0, 52.0, 100.0, True),
        ("GSM", 1, 13.0, 52.0, 5000.0, False),
        ("LTE", 1, 14.0, 52.0, 1000.0, False),
        ("LTE", 1, 14.0, 52.0, float("nan"), True),
        ("UMTS", 1, 13.0, 52.0, -5.0, True),
        ("5G", 1, 13.0, 52.0, 1e6, True),
    ]
    towers = spark.createDataFrame(rows, TOWER_SCHEMA + ", early boolean")
    spots = spark.createDataFrame(
        [(1, 13.0, 52.0), (2, 13.0, 52.03), (3, 14.0, 52.0), (4, 14.0, 52.0), (5, 0.0, 0.0)], SPOT_SCHEMA
    )
    got = {r["radio"]: tuple(r)[1:] for r in cov.coverage_growth(towers, spots, F.col("early")).collect()}
    assert got == {"GSM": (4, 1, 2, 1), "UMTS": (4, 0, 0, 0), "LTE": (4, 0, 1, 1)}


def test_reached_and_counts_equal_brute_force_worldwide(spark):
    towers, spots = _random_world(5, 400, 500)
    tdf = spark.createDataFrame(towers, "radio string, cell int, tower_lon double, tower_lat double, range_m double")
    sdf = spark.createDataFrame(spots, SPOT_SCHEMA)
    expected = {}
    for x, y in {(x, y) for _, x, y in spots}:
        for radio, _, tower_x, tower_y, r in towers:
            if hav(x, y, tower_x, tower_y) - r <= 0:
                expected[radio, x, y] = expected.get((radio, x, y), 0) + 1
    assert {tuple(row) for row in reached(sdf, tdf, ["radio"]).collect()} == set(expected)
    counts = reach_counts(sdf.select("lon", "lat").distinct(), tdf.withColumn("n", F.lit(1)), ["radio"])
    assert {tuple(row)[:3]: row["n"] for row in counts.groupBy("radio", "lon", "lat").agg(F.sum("n").alias("n")).collect()} == expected


def test_reach_work_does_not_grow_with_spots_in_one_place(spark):
    towers = spark.range(200).selectExpr("'GSM' radio", "13.4 + id / 1e5 tower_lon", "52.5D tower_lat", "3000D range_m")
    sizes = []
    for n in (50, 5000):
        spots = spark.range(n).selectExpr(f"13.4 + id * 1e-3 / {n} lon", "52.5D lat")
        parts = spot_cells(spots, "lon", "lat", [1, 2], 4)
        sizes.append(_parts_in_reach(parts, towers).count())
        assert reached(spots, towers, ["radio"]).distinct().count() == n
    assert sizes[0] == sizes[1] <= 400


def test_reach_work_does_not_grow_with_towers_in_one_place(spark, monkeypatch):
    rows = []

    def counting(session):
        def checkpoint(df):
            kept = df.checkpoint()
            rows.append(kept.count())
            return kept

        return checkpoint

    monkeypatch.setattr(spatial, "reliable_checkpoint", counting)
    spots = spark.range(100).selectExpr("13.4 + id * 1e-5 lon", "52.5D lat")
    work = []
    for n in (20, 2000):
        rows.clear()
        towers = spark.range(n).selectExpr("'GSM' radio", f"13.4 + id * 1e-3 / {n} tower_lon", "52.5D tower_lat", "5000D range_m")
        assert reached(spots, towers, ["radio"]).distinct().count() == 100
        work.append(sum(rows))
    assert work[0] == work[1] < 20


def test_finer_parts_equal_brute_force_and_save_tests(spark, monkeypatch):
    monkeypatch.setattr(spatial, "FEW_TESTS", 0)
    rng = random.Random(8)
    # Made-up towers that stand close together, and spots where the reach of all of them ends.
    towers = [(rng.choice(["GSM", "LTE"]), i, 13.4 + rng.random() / 1e4, 52.5, rng.uniform(950, 1050)) for i in range(400)]
    spots = [(i, 13.399 + rng.random() / 500, 52.508 + rng.random() / 500) for i in range(500)]
    expected = {}
    for radio, _, x, y, r in towers:
        for _, lon, lat in spots:
            if hav(lon, lat, x, y) <= r:
                expected[radio, lon, lat] = expected.get((radio, lon, lat), 0) + 1
    tdf = spark.createDataFrame(towers, "radio string, cell int, tower_lon double, tower_lat double, range_m double").withColumn("n", F.lit(1))
    sdf = spark.createDataFrame(spots, SPOT_SCHEMA).select("lon", "lat")
    tested, plain = [], spatial.reached_one_by_one

    def counting(spot_parts, edges):
        tested.append(spot_parts.join(edges, spatial.PLACE).count())
        return plain(spot_parts, edges)

    monkeypatch.setattr(spatial, "reached_one_by_one", counting)
    assert {tuple(row) for row in reached(sdf, tdf, ["radio"]).collect()} == set(expected)
    counts = reach_counts(sdf, tdf, ["radio"]).groupBy("radio", "lon", "lat").agg(F.sum("n").alias("n"))
    assert {tuple(row)[:3]: row["n"] for row in counts.collect()} == expected
    monkeypatch.setattr(spatial, "FEW_TESTS", 1 << 40)
    reached(sdf, tdf, ["radio"])
    reach_counts(sdf, tdf, ["radio"])
    assert 2 * tested[0] < tested[2] and 2 * tested[1] < tested[3]


def test_search_for_one_tower_equals_brute_force_worldwide(spark):
    towers, spots = _random_world(6, 400, 500)
    tdf = spark.createDataFrame(towers, "radio string, cell int, lon double, lat double, range_m double")
    sdf = spark.createDataFrame(spots, SPOT_SCHEMA)
    expected = {(t[0], x, y) for _, x, y in spots for t in towers if hav(x, y, t[2], t[3]) - t[4] <= 0}
    assert {tuple(row) for row in cov.reached_spots(sdf.select("lon", "lat").distinct(), tdf, ["radio"]).collect()} == expected


def test_coverage_does_not_write_towers_for_each_place_they_touch(spark, monkeypatch):
    rows = []

    def counting(session):
        def checkpoint(df):
            kept = df.checkpoint()
            rows.append(kept.count())
            return kept

        return checkpoint

    monkeypatch.setattr(spatial, "reliable_checkpoint", counting)
    # Towers close together whose reach ends at many different distances, among the spots.
    towers = spark.range(4000).selectExpr("'LTE' radio", "1 mnc", "13.4 + id * 1e-7 lon", "52.5D lat", "2000D + id range_m")
    spots = spark.range(200).selectExpr("id spot_id", "13.3 + id * 1e-3 lon", "52.5D lat")
    covered = {row["lon"] for row in cov.radio_coverage(towers, spots).where("covered").collect()}
    assert covered == {x for (x,) in spots.select("lon").collect() if any(hav(x, 52.5, 13.4 + i * 1e-7, 52.5) <= 2000 + i for i in range(4000))}
    assert sum(rows) < 2000


def test_nearest_margin_does_not_write_spots_for_each_level(spark):
    rows = []

    def counting(df):
        kept = df.checkpoint()
        rows.append(kept.count())
        return kept

    towers = spark.range(20).selectExpr("'GSM' radio", "1 mnc", "13.4 + id * 0.01 lon", "52.5D lat", "500D range_m")
    spots = spark.range(300).selectExpr("id spot_id", "13.3 + id * 1e-3 lon", "52.6D lat")
    got = {row["lon"]: row["margin_m"] for row in cov.nearest_tower_margin(towers, spots, counting).where("radio = 'GSM'").collect()}
    assert got == pytest.approx({lon: min(hav(lon, 52.6, 13.4 + i * 0.01, 52.5) - 500 for i in range(20)) for lon in got}, abs=1e-6)
    assert len(got) == 300 and sum(rows) < 2000
