from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F
from cellwise.sources.series import clean_series_lines


def test_clean_lines(spark):
    rows = [
        ("d/vm-disk-random-write.csv", 1, "ime", "value"),
        ("d/vm-disk-random-write.csv", 2, "1618238217", "2m31 "),
        ("d/vm-disk-random-write.csv", 3, "16x", "03.846"),
        ("d/vm-disk-random-write.csv", 4, "1618238218", "22 23"),
    ]
    lines = spark.createDataFrame(rows, "file_path string, line_no int, time string, value string")
    got = [tuple(r) for r in clean_series_lines(lines).orderBy("line_no").select("platform", "metric", "value", F.col("ts").isNull()).collect()]
    assert got == [("vm", "disk-random-write", 151.0, False), ("vm", "disk-random-write", 3.846, True), ("vm", "disk-random-write", None, False)]
