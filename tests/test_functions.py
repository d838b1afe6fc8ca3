import pytest
from pyspark.sql import functions as F

from cellwise.functions.geo import euclidean, haversine_m, in_range
from cellwise.functions.measures import duration_seconds, elapsed_ms, raw_tool_value, tool_value, truncated_rate
from cellwise.functions.text import normalize_word, split_pieces


def test_haversine_known_distances(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 180.0, 0.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_m("a", "b", "c", "d")).collect()]
    assert got[0] == pytest.approx(111194.927, abs=1e-3)
    assert got[1] == pytest.approx(20015086.796, abs=1e-3)


def test_in_range_boundary_and_nan(spark):
    df = spark.createDataFrame([(5.0, 5.0), (5.0, float("nan")), (float("nan"), 5.0), (6.0, 5.0)], "d double, r double")
    assert [r[0] for r in df.select(in_range("d", "r")).collect()] == [True, False, False, False]


def test_euclidean(spark):
    df = spark.createDataFrame([(0.0, 0.0, 3.0, 4.0)], "a double, b double, c double, d double")
    assert df.select(euclidean("a", "b", "c", "d")).first()[0] == 5.0


@pytest.mark.parametrize(
    "raw, expected",
    [("2m31 ", 151.0), ("95", 95.0), ("03.846", 3.846), ("x", None), ("", None), ("22 23", None), ("ERROR", None)],
)
def test_duration_seconds(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "v string").select(duration_seconds("v")).first()[0]
    assert got == (pytest.approx(expected) if expected is not None else None)


def test_words_normalise(spark):
    # Sample lines made up for the test.
    text = "Don't  stop well-known Über 123 STOP."
    df = spark.createDataFrame([(text,), ("a\x0bb",), ("c d",), ("",)], "t string")
    pieces = [r[0] for r in df.select(split_pieces("t")).collect()]
    assert pieces[0] == ["Don't", "", "stop", "well-known", "Über", "123", "STOP."]
    assert pieces[1] == ["a", "b"]
    assert pieces[2] == ["c d"]
    assert pieces[3] == [""]
    words = df.select(F.explode(split_pieces("t")).alias("p")).select(normalize_word("p").alias("w"))
    assert [r[0] for r in words.collect() if r[0]] == ["dont", "stop", "wellknown", "ber", "stop", "a", "b", "cd"]


def test_tool_values(spark):
    # Log lines made up to follow each tool's print format.
    logs = [
        ("linpack", "  reps ...\n    64  10.52  88.10%  2.90%  9.00%  1120345.678\r\n"),
        ("memsweep", "sweeping 10 MiB\nMemsweep time in seconds: 103.846"),
        ("fio", "rw: (groupid=0)\n  write: io=92160KB, bw=6144KB/s, iops=1536, runt= 15001msec"),
        ("wget", "1023950K .......... 100% 5.78M=2m53s\nsaved"),
        ("wget", "1023950K .......... 100% 5.78M=1h2m3s"),
        ("fio", "error: device busy"),
    ]
    df = spark.createDataFrame(logs, "tool string, text string")
    out = df.select(raw_tool_value("tool", "text").alias("raw"), "tool").select("raw", tool_value("tool", "raw")).collect()
    assert [tuple(r) for r in out] == [
        ("1120345.678", 1120345.678),
        ("103.846", 103.846),
        ("1536", 1536.0),
        ("2m53", 173.0),
        ("1h2m3", None),
        (None, None),
    ]


def test_throughput_truncates(spark):
    df = spark.createDataFrame([(1000, 0, 14637000000), (1000, 0, 500000), (None, 0, 2000000)], "mb int, s long, e long")
    out = df.select(elapsed_ms("s", "e").alias("ms"), "mb").select("ms", truncated_rate("mb", "ms")).collect()
    assert [tuple(r) for r in out] == [(14637, 68.32), (0, None), (2, None)]
