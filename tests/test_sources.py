import pytest
from pyspark.sql import functions as F
from cellwise.sources.files import render_rows, write_csv
from cellwise.sources.spots import random_spots, read_spots, write_spots
from cellwise.sources.text import read_lines
from cellwise.sources.towers import read_towers
from cellwise.operators.towers import latest_towers


def write(path, text):
    with open(path, "w") as f:
        f.write(text)


def test_tower_csv_by_position(spark, scratch):
    # An export made up for the test, with a trailing extra field.
    write(
        f"{scratch}/t.csv",
        "radio,mcc,net,area,cell,unit,lon,lat,range,samples,changeable,created,updated,averageSignal\n"
        "GSM,262,1,100,7,,13.4,52.5,1000,3,1,,,0,extra\n"
        "LTE ,262,2,100,8,,13.5,52.6,NaN,3,1,,,0\n",
    )
    got = [tuple(r) for r in read_towers(spark, f"{scratch}/t.csv", fmt="csv").orderBy("cell_id").collect()]
    assert got[0] == ("GSM", 1, 7, 13.4, 52.5, 1000.0)
    assert got[1][0] == "LTE " and got[1][5] != got[1][5]


def test_tower_null_required_field_fails(spark, scratch):
    write(f"{scratch}/t.csv", "h\nGSM,262,,100,7,,13.4,52.5,1000,3,1,,,0\n")
    with pytest.raises(Exception):
        read_towers(spark, f"{scratch}/t.csv", fmt="csv").collect()


def test_spots_round_trip(spark, scratch):
    spots = spark.createDataFrame([(1, 13.1, 52.4), (2, 13.7, 52.6)], "spot_id long, lon double, lat double")
    write_spots(spots, f"{scratch}/spots")
    got = sorted((r["lon"], r["lat"]) for r in read_spots(spark, f"{scratch}/spots", fmt="csv").collect())
    assert got == [(13.1, 52.4), (13.7, 52.6)]


def test_random_spots_repeatable_and_in_box(spark):
    ids = spark.range(5000).withColumnRenamed("id", "spot_id")
    a = {r[0]: (r[1], r[2]) for r in random_spots(ids, seed=0).collect()}
    b = {r[0]: (r[1], r[2]) for r in random_spots(ids.repartition(7), seed=0).collect()}
    c = {r[0]: (r[1], r[2]) for r in random_spots(ids, seed=1).collect()}
    assert a == b and a != c
    lons = [v[0] for v in a.values()]
    assert min(lons) >= 13.084130 and max(lons) <= 13.753934
    assert abs(sum(lons) / len(lons) - (13.084130 + 13.753934) / 2) < 0.01


def test_render_rows_read_back(spark):
    df = spark.createDataFrame([(13.123456, 52.1, 1, 0, 1), (1e-7, -0.5, 0, 0, 0)], "lon double, lat double, gsm int, umts int, lte int")
    back = sorted(tuple(float(x) if i < 2 else int(x) for i, x in enumerate(r["line"].split(","))) for r in render_rows(df).collect())
    assert back == sorted(tuple(r) for r in df.collect())


def test_text_lines_keep_blanks(spark, scratch):
    write(f"{scratch}/a.txt", "  lead\ntrail \r\n\nlast")
    got = [r["text"] for r in read_lines(spark, scratch).collect()]
    assert got == ["  lead", "trail \r", "", "last"]


def test_latest_towers_merge_again(spark, scratch):
    rows = [
        ("GSM", 262, 1, 5, 7, 1.0, 2.0, 100.0, 3, "2020-01-01"),
        ("GSM", 262, 1, 5, 7, 1.0, 2.0, 150.0, 9, "2021-01-01"),
        ("GSM", 262, 1, 5, 7, 1.0, 2.0, 120.0, 9, None),
    ]
    df = spark.createDataFrame(rows, "radio string, mcc int, mnc int, area int, cell_id long, lon double, lat double, range_m double, samples int, u string")
    df = df.withColumn("updated", F.to_timestamp("u")).drop("u")
    merged = latest_towers(df)
    r = merged.first()
    assert r["range_m"] == 150.0 and r["n_rows"] == 3
    merged.write.parquet(f"{scratch}/m")
    again = latest_towers(spark.read.parquet(f"{scratch}/m").unionByName(df.limit(1).withColumn("n_rows", F.lit(1).cast("long"))))
    assert again.first()["n_rows"] == 4


def test_write_csv_headerless(spark, scratch):
    write_csv(spark.createDataFrame([("a", 1)], "w string, c long"), f"{scratch}/o")
    assert spark.read.text(f"{scratch}/o").first()[0] == "a,1"
