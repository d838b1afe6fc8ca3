"""Merging exports, splitting off bad rows, comparing networks and extending the series folder."""

from datetime import datetime

from cellwise.functions.measures import epoch_seconds
from cellwise.operators import coverage, sketches, towers

TOWER = "radio string, mcc int, mnc int, area int, cell_id long, lon double, lat double, range_m double, samples int, updated timestamp"


def tower(cell, updated, samples=1, radio="GSM", lon=13.0, lat=52.0, range_m=1000.0):
    return (radio, 262, 1, 7, cell, lon, lat, range_m, samples, updated)


def test_merging_exports_in_any_order(spark):
    old, new = datetime(2020, 1, 1), datetime(2021, 1, 1)
    first = spark.createDataFrame([tower(1, old), tower(1, old), tower(2, new, samples=5), tower(3, None)], TOWER)
    later = spark.createDataFrame([tower(1, new, range_m=9.0), tower(2, old, samples=9), tower(4, new)], TOWER)
    expected = {1: (9.0, 3), 2: (1000.0, 2), 3: (1000.0, 1), 4: (1000.0, 1)}
    for a, b in ((first, later), (later, first)):
        rows = towers.merge_towers(towers.latest_towers(a), b).collect()
        assert {r.cell_id: (r.range_m, r.n_rows) for r in rows} == expected


def test_bad_towers_are_written_apart(spark, scratch):
    rows = [tower(1, None), tower(2, None, radio="gsm", lat=91.0), tower(3, None, range_m=float("nan")), tower(4, None, range_m=0.0)]
    towers.write_split(spark.createDataFrame(rows, TOWER), f"{scratch}/clean", f"{scratch}/bad")
    assert sorted(r.cell_id for r in spark.read.parquet(f"{scratch}/clean").collect()) == [1, 4]
    bad = {r.cell_id: r.reasons for r in spark.read.parquet(f"{scratch}/bad").collect()}
    assert bad == {2: ["bad_radio", "bad_lat"], 3: ["bad_range"]}


def test_coverage_change_counts_gains_and_losses(spark):
    spots = spark.createDataFrame([(1, 13.0, 52.0), (2, 14.0, 52.0), (3, 15.0, 52.0)], "spot_id long, lon double, lat double")
    before = spark.createDataFrame([tower(1, None), tower(2, None, lon=14.0)], TOWER)
    after = spark.createDataFrame([tower(2, None, lon=14.0), tower(3, None, lon=15.0), tower(4, None, radio="LTE")], TOWER)
    rows = {tuple(r) for r in coverage.coverage_change(before, after, spots).collect()}
    assert rows == {("GSM", 2, 2, 1, 1), ("UMTS", 0, 0, 0, 0), ("LTE", 0, 1, 1, 0)}


def test_times_out_of_range_are_null(spark):
    rows = spark.createDataFrame([("99999999999999999999",), ("9999999999999999",), ("60",)], "t string")
    assert [r[0] is None for r in rows.select(epoch_seconds("t")).collect()] == [True, True, False]


def test_distinct_words_are_exact_for_few_and_close_for_many(spark):
    few = spark.range(9000).selectExpr("cast(id % 3000 as string) word")
    assert tuple(sketches.approx_distinct_words(few).first()) == (3000, 9000)
    many = sketches.approx_distinct_words(spark.range(300000).selectExpr("cast(id as string) word")).first()
    assert abs(many.n_words - 300000) < 0.05 * 300000
