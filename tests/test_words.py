from collections import Counter

import pytest
from pyspark.sql import functions as F

from cellwise.operators import sketches
from cellwise.operators import words as ops
from cellwise.sources.tables import table_path
from cellwise.sources.text import read_text_lines

LINE_SCHEMA = "line_id long, file_name string, line_no int, text string"


@pytest.fixture
def lines(spark):
    # Lines made up for the test.
    rows = [
        (1, "a.txt", 1, "Don't  stop well-known Über 123 STOP."),
        (2, "a.txt", 2, "a\x0bb"),
        (3, "a.txt", 3, "c d the the"),
        (4, "b.txt", 1, ""),
        (5, "a.txt", 1, "Don't  stop well-known Über 123 STOP."),
    ]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_words_and_positions(lines):
    got = [tuple(r) for r in ops.words(lines).where("line_id < 3").orderBy("line_id", "pos").collect()]
    assert got == [(1, 0, "dont"), (1, 2, "stop"), (1, 3, "wellknown"), (1, 4, "ber"), (1, 6, "stop"), (2, 0, "a"), (2, 1, "b")]


def test_split_keeps_empty_pieces(lines):
    got = [tuple(r) for r in ops.split_tokens(lines).where("line_id in (1, 4)").orderBy("line_id", "pos").collect()]
    assert got[:3] == [(1, 0, "Don't"), (1, 1, ""), (1, 2, "stop")]
    assert got[-1] == (4, 0, "")


def test_running_counts_with_small_blocks(lines):
    w = ops.words(lines)
    got = ops.running_word_counts(w, block_lines=30, group_blocks=3).collect()
    per_word = {}
    for r in sorted(got, key=lambda r: (r["line_id"], r["pos"])):
        per_word.setdefault(r["word"], []).append(r["count"])
    for counts in per_word.values():
        assert counts == list(range(1, len(counts) + 1))
    assert per_word["stop"] == [1, 2, 3, 4]


def test_per_file_counts_first_arrival(lines):
    got = {(r[0], r[1]): r[2] for r in ops.word_counts_per_file(lines).collect()}
    assert got[("a.txt", "stop")] == 2
    assert got[("a.txt", "the")] == 2


def test_word_forms_sum_to_counts(lines):
    forms = ops.word_forms(lines).collect()
    by_word = Counter()
    for r in forms:
        if r["word"]:
            by_word[r["word"]] += r["n"]
    counts = {r["word"]: r["count"] for r in ops.word_counts(ops.words(lines)).collect()}
    assert dict(by_word) == counts


def test_top_words_order(lines):
    top = ops.top_words(ops.word_counts(ops.words(lines)), 3).collect()
    assert [(r["rank"], r["word"]) for r in top] == [(1, "stop"), (2, "ber"), (3, "dont")]


def test_heavy_hitters_meet_their_bounds(spark, small_dir):
    w = ops.words(read_text_lines(spark, table_path(small_dir, "text_lines"))).repartition(5)
    exact = {r["word"]: r["count"] for r in ops.word_counts(w).collect()}
    n = sum(exact.values())
    got = {r["word"]: r["est_count"] for r in sketches.approx_top_words(w, counters=50, support=0.01).collect()}
    bound = n / 51
    for word, c in exact.items():
        if c >= 0.02 * n:
            assert word in got
    for word, est in got.items():
        assert exact[word] >= 0.01 * n - 1e-9 or exact[word] >= est - bound
        assert exact[word] <= est <= exact[word] + bound


def test_distinct_estimate(spark, small_dir):
    w = ops.words(read_text_lines(spark, table_path(small_dir, "text_lines")))
    exact = w.select("word").distinct().count()
    got = sketches.approx_distinct_words(w).first()
    assert got["n_occurrences"] == w.count()
    assert abs(got["n_words"] - exact) <= 0.05 * exact
    if exact < 1000:
        assert got["n_words"] == exact
    big = w.select(F.concat("word", F.lit("_"), F.col("line_id").cast("string")).alias("word"))
    n_big = big.distinct().count()
    est = sketches.approx_distinct_words(big).first()["n_words"]
    assert abs(est - n_big) <= 0.05 * n_big


def test_running_counts_over_many_blocks_and_groups(spark):
    # Made-up lines: one word on every line, another on every third, one line without an id.
    lines = [(i * 7, "hot rare" if i % 3 == 0 else "hot") for i in range(200)] + [(None, "hot")]
    rows = ops.words(spark.createDataFrame(lines, "line_id long, text string"))
    got = ops.running_word_counts(rows, block_lines=10, group_blocks=4).collect()
    hot = {r["line_id"]: r["count"] for r in got if r["word"] == "hot"}
    assert hot == {**{i * 7: i + 1 for i in range(200)}, None: 201}
    rare = {r["line_id"]: r["count"] for r in got if r["word"] == "rare"}
    assert rare == {i * 7: i // 3 + 1 for i in range(0, 200, 3)}
