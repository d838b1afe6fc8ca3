"""Streams read a table the same way whether it is one file, a folder, or a folder with a dot in its name."""

import os
import shutil
from pathlib import Path

import pytest

from cellwise.plans import streams

QUERIES = {
    "word_count_job": "text_lines",
    "stream_word_totals": "text_lines",
    "stream_daily_word_counts": "text_lines",
    "read_lines_stream": "text_lines",
    "stream_spot_coverage": "spots",
    "append_measurements": "bench_logs",
}


def link_tables(source: str, target: str, without: str = "") -> None:
    """A new folder with the tables of another one, which may be read-only, but for one of them."""
    os.makedirs(target)
    for path in Path(source).iterdir():
        if path.name != f"{without}.parquet":
            os.symlink(path, f"{target}/{path.name}")


@pytest.mark.parametrize("name", QUERIES)
def test_same_rows_from_file_and_folder(spark, small_dir, scratch, name):
    run = getattr(streams, name)
    link_tables(small_dir, f"{scratch}/tables", QUERIES[name])
    table = f"{scratch}/tables/{QUERIES[name]}.parquet"
    rows = spark.read.parquet(f"{small_dir}/{QUERIES[name]}.parquet").limit(200)
    single = f"{scratch}/one"
    rows.coalesce(1).write.parquet(single)
    link_tables(small_dir, f"{scratch}/folders", QUERIES[name])
    spark.read.parquet(single).repartition(3).write.parquet(f"{scratch}/folders/{QUERIES[name]}.parquet")
    [file] = [p for p in Path(single).iterdir() if p.suffix == ".parquet"]
    shutil.copyfile(file, table)
    expected = sorted(map(str, run(spark, f"{scratch}/tables").collect()))
    assert expected
    assert sorted(map(str, run(spark, f"{scratch}/folders").collect())) == expected


@pytest.mark.parametrize("name", QUERIES)
def test_empty_table_gives_no_rows(spark, small_dir, scratch, name):
    link_tables(small_dir, f"{scratch}/t", QUERIES[name])
    spark.read.parquet(f"{small_dir}/{QUERIES[name]}.parquet").limit(0).write.parquet(f"{scratch}/t/{QUERIES[name]}.parquet")
    assert getattr(streams, name)(spark, f"{scratch}/t").count() == 0
