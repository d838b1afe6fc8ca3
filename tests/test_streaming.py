import os
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cellwise.operators import coverage as cov
from cellwise.operators import words as ops
from cellwise.sources.tables import table_path
from cellwise.sources.text import read_text_lines
from cellwise.sources.spots import read_spots
from cellwise.sources.towers import read_towers
from cellwise.streaming import common
from cellwise.streaming import coverage as cov_stream
from cellwise.streaming import words as word_stream

LINES = pa.schema([("line_id", pa.int64()), ("file_name", pa.string()), ("line_no", pa.int32()), ("text", pa.string()), ("arrived_at", pa.timestamp("us", "UTC"))])


def split_table(src: str, dest: str, parts: int, sort_by: str, repeat_first: bool = False) -> list[str]:
    """Write a table as ``parts`` files in arrival order, for feeding a stream."""
    table = pq.read_table(src).sort_by(sort_by)
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        if repeat_first and i == parts - 1:
            chunk = pq.read_table(src).slice(0, 5).cast(chunk.schema) if False else chunk
        path = f"{dest}/part-{i:03d}.parquet"
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def test_running_counts_survive_restart(spark, small_dir, scratch):
    src = table_path(small_dir, "text_lines")
    staged = f"{scratch}/staged"
    split_table(src, staged, 4, "line_id")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    files = sorted(os.listdir(staged))
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    for batch in (files[:2], files[2:]):
        for f in batch:
            os.rename(f"{staged}/{f}", f"{landing}/{f}")
        word_stream.word_count_job(spark, landing, out, ck, max_files_per_trigger=1)
    got = sorted(tuple(r) for r in word_stream.read_word_count_output(spark, out).collect())
    exp = sorted(
        (r["word"], r["count"])
        for r in ops.running_word_counts(ops.words(read_text_lines(spark, src))).collect()
    )
    assert got == exp


def test_word_totals_survive_restart(spark, small_dir, scratch):
    src = table_path(small_dir, "text_lines")
    landing = f"{scratch}/landing"
    staged = f"{scratch}/staged"
    split_table(src, staged, 3, "line_id")
    os.makedirs(landing)
    files = sorted(os.listdir(staged))
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    for batch in (files[:1], files[1:]):
        for f in batch:
            os.rename(f"{staged}/{f}", f"{landing}/{f}")
        word_stream.stream_word_totals(spark, landing, out, ck, max_files_per_trigger=1)
    got = sorted(tuple(r) for r in word_stream.current_totals(spark, out).collect())
    exp = sorted(tuple(r) for r in ops.word_counts(ops.words(read_text_lines(spark, src))).collect())
    assert got == exp


def test_daily_counts_over_many_batches_and_restarts(spark, scratch, monkeypatch):
    monkeypatch.setattr(common, "MERGED", 3)
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    os.makedirs(landing)
    assert word_stream.daily_word_counts(spark, out).count() == 0
    rng, expected = random.Random(5), {}
    midnight = datetime(2024, 2, 29, tzinfo=timezone.utc)
    for number in range(11):  # lines of three days in any order, also at the last and first instant of a day
        rows = []
        for i in range(6):
            moment = midnight + timedelta(days=rng.randint(-1, 1), microseconds=rng.choice([0, -1, 5_000_000_000]))
            text = rng.choice(["one Two", "two, two!", "", " 12 "])
            rows.append({"line_id": number * 10 + i, "file_name": "f", "line_no": i, "text": text, "arrived_at": moment})
            for word in (w for w in ("".join(c for c in t if c.isalpha()).lower() for t in text.split()) if w):
                expected[moment.date(), word] = expected.get((moment.date(), word), 0) + 1
        pq.write_table(pa.Table.from_pylist(rows, schema=LINES), f"{landing}/{number:02}.parquet")
        if number in (0, 4, 5, 10):  # stopped and started again with one to five new files
            word_stream.stream_daily_word_counts(spark, landing, out, ck, max_files_per_trigger=1)
            assert {(r.day, r.word): r["count"] for r in word_stream.daily_word_counts(spark, out).collect()} == expected
    assert sorted(os.listdir(f"{out}/level=2")) == ["number=0"]


@pytest.mark.parametrize("radio, n", [("NR", 0), ("GSM", 1)])
def test_spot_coverage_stream_without_towers_that_reach(spark, scratch, radio, n):
    towers = spark.createDataFrame([(radio, 1, 1.0, 2.0, float("nan"))], "radio string, mnc int, lon double, lat double, range_m double")
    spots = spark.createDataFrame([(1, 1.0, 2.0, None), (2, 1.0, 2.0, None)], "spot_id long, lon double, lat double, recorded_at timestamp")
    spots.write.parquet(f"{scratch}/spots")
    cov_stream.stream_spot_coverage(spark, towers, f"{scratch}/spots", f"{scratch}/out", f"{scratch}/ck")
    got = [tuple(r) for r in cov_stream.read_coverage_output(spark, f"{scratch}/out").collect()]
    assert got == [tuple(r) for r in cov.spot_coverage(towers, spots).collect()] == [(1.0, 2.0, 0, 0, 0)] * n


def test_spot_coverage_stream_writes_each_spot_once(spark, small_dir, scratch):
    towers = read_towers(spark, table_path(small_dir, "cell_towers"))
    src = table_path(small_dir, "spots")
    staged = f"{scratch}/staged"
    split_table(src, staged, 3, "recorded_at")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    files = sorted(os.listdir(staged))
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    for batch in (files[:2], files[2:]):
        for f in batch:
            os.rename(f"{staged}/{f}", f"{landing}/{f}")
        cov_stream.stream_spot_coverage(spark, towers, landing, out, ck, max_files_per_trigger=1)
    # The same spots arriving again add nothing.
    pq.write_table(pq.read_table(src), f"{landing}/again.parquet")
    cov_stream.stream_spot_coverage(spark, towers, landing, out, ck)
    got = sorted(tuple(r) for r in cov_stream.read_coverage_output(spark, out).collect())
    exp = sorted(tuple(r) for r in cov.spot_coverage(towers, read_spots(spark, src)).collect())
    assert got == exp
