"""Line dedup, decontamination, quality, sharding and exact search on small made-up tables."""

import random
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from cellwise.llm import decontamination, line_dedup, quality, sharding, top_k
from cellwise.llm.workers import text_bytes
from tests.llm.conftest import prose


def test_boilerplate_lines_are_dropped_per_host(spark):
    rows = [(i, "a", f"Menu\nstory {i}\n\n  Menu ") for i in range(20)] + [(50 + i, "b", f"Menu\npage {i}") for i in range(3)]
    rows += [(90, None, "Menu"), (91, "a", None), (92, "a", "Menu\nstory 0\n\n  Menu ")]
    pages = spark.createDataFrame(rows, "page_id long, host string, text string").selectExpr("*", "1 as n_dropped_lines", "2 as pages")
    found = {r.page_id: (r.text, r.n_dropped_lines) for r in line_dedup.drop_boilerplate(pages, "host", ratio=0.5).collect()}
    expected = {i: (t, 0) for i, _, t in rows} | {i: (f"story {i}\n", 2) for i in range(20)} | {92: ("story 0\n", 2)}
    assert found == expected
    assert line_dedup.drop_boilerplate(pages.limit(0), "host").count() == 0


def test_hosts_and_html_lines(spark):
    urls = ["https://www.A.com:80/x", "http://me@b.org?q", "no url", None]
    assert [r[0] for r in spark.createDataFrame([(u,) for u in urls], "u string").select(line_dedup.host_of("u")).collect()] == ["a.com", "b.org", None, None]
    page = spark.createDataFrame([("<style>p{}</style><p>One <b>two</b></p><!-- x --><div>three</div>",)], "h string")
    assert page.select(line_dedup.html_lines("h")).first()[0] == "One two\nthree"


def test_exact_and_edited_benchmark_copies_are_found(spark):
    item = prose(5, 40)
    edited = [w for i, w in enumerate(item) if i % 9] + ["more"]
    rows = [(1, " ".join(prose(6, 300) + item + prose(7, 50))), (2, " ".join(edited).upper()), (3, " ".join(prose(8, 400))), (4, None), (5, " ".join(item[:8]))]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string").selectExpr("*", "1 as item_id", "2 as `row`")
    items = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in decontamination.contaminated(docs, items).collect()}
    assert set(found) == {(1, 7), (2, 7)} and found[1, 7] == 1 and 0.6 < found[2, 7] < 1
    assert decontamination.contaminated(docs, items.limit(0)).count() == decontamination.contaminated(docs.limit(0), items).count() == 0


def test_edited_copies_are_found_beside_exact_ones(spark):
    item = prose(5, 40)
    edited = [w if i % 5 else f"new{i}" for i, w in enumerate(item)]
    docs = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(edited)), (3, " ".join(prose(8, 400)))], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert {r.doc_id: r.similarity for r in decontamination.contaminated(docs, items).collect()} == {1: 1, 2: 57 / 80}


def test_alignment_scores_equal_the_plain_recursion():
    rng = random.Random(4)
    for _ in range(60):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(1, 12))] for _ in range(2))
        score = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a, 1):
            for j, y in enumerate(b, 1):
                score[i][j] = max(0, score[i - 1][j - 1] + (2 if x == y else -1), score[i - 1][j] - 1, score[i][j - 1] - 1)
        found, _ = decontamination.local_alignments([np.array(a)], [np.array(b)])
        assert found[0] == max(map(max, score)) / (2 * len(a))


def test_quality_is_learned_and_held_out(spark):
    rows = [(i, " ".join(w + "!!" if i % 3 == 0 else w for w in prose(i, 80 + i))) for i in range(240)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string").selectExpr("*", "'x' as score")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in rows] + [(3, None)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality.with_quality(docs, labels).collect()}
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= r.score <= 1 for i, r in found.items())
    tested = [i for i, _ in rows if found[i].held_out]
    assert np.mean([found[i].predicted == int(i % 3 > 0) for i in tested]) > 0.95
    assert {r.score for r in quality.with_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_long_texts_are_scored_in_parts():
    texts = [" ".join(prose(i, n)) for i, n in enumerate((900, 5, 64, 2000, 0, 300))] + ["x" * 3000, " " * 3000]
    data, offsets = text_bytes(pa.array(texts))
    features, at = quality.passage_features(data, offsets)
    model = quality.AttentionModel.fit(features, at, np.arange(len(texts)) % 2.0, epochs=20)
    whole = model._forward(features, at)["score"]
    assert np.allclose(model.score(data, offsets), whole, atol=1e-9)
    assert np.allclose(model.score(data, offsets, limit=1500)[:6], whole[:6], atol=0.01)
    assert len(model.score(data[:0], offsets[:1])) == 0


def test_slopes_of_the_quality_model():
    rng = np.random.default_rng(0)
    features, at, labels = rng.normal(size=(12, 5)), np.array([0, 3, 4, 12]), np.array([1.0, 0.0, 1.0])
    model = quality.AttentionModel.fit(features, at, labels, epochs=2)
    loss = lambda: -np.sum(np.log(np.where(labels == 1, s := model._forward(features, at)["score"], 1 - s)))
    found = model._forward(features, at)
    for name, slope in model._slopes(found, at, found["score"] - labels).items():
        weights = model.weights[name]
        change = rng.normal(size=weights.shape) * 1e-5
        model.weights[name] = weights + change
        up = loss()
        model.weights[name] = weights - change
        assert np.isclose(up - loss(), 2 * np.sum(slope * change), rtol=1e-3, atol=1e-9), name
        model.weights[name] = weights


def test_shards_have_near_equal_bytes_and_keep_copies_together(spark):
    rows = [(i, " ".join(prose(i % 300, 20 + i % 50)), ["en", "de", None][i % 3], f"s{i % 7}") for i in range(400)] + [(None, None, None, None), (7, "", "en", "s1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "1 as shard", "2 as size")
    found = sharding.shard_by_bytes(docs, n_shards=8).collect()
    assert len(found) == len(rows) and {r.shard for r in found} == set(range(8))
    sizes = [sum(r.size for r in found if r.shard == s) for s in range(8)]
    assert max(sizes) - min(sizes) < 3 * max(r.size for r in found) * 2
    for shard in range(8):
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))
    homes = {}
    for r in found:
        homes.setdefault(r.text_crc32, set()).add(r.shard)
    assert all(len(shards) == 1 for shards in homes.values())
    assert sharding.shard_by_bytes(docs.limit(0), target_bytes=1000).count() == 0


def test_shards_separate_sources_that_begin_alike(spark):
    sources = ["https://example.com/a", "https://example.com/b"]
    rows = [(i, f"text {i:04d}", "en", sources[i % 2]) for i in range(400)]
    found = sharding.shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), n_shards=2).collect()
    assert {(r.doc_id % 2, r.shard) for r in found} == {(0, 0), (1, 1)}


def test_ranks_follow_the_order_of_distinct_values(spark):
    values = [None, "", "é", "b", "a", "ab", "a", None] + [f"v{i:03d}" for i in range(300)]
    items = spark.createDataFrame(list(enumerate(values)), "id long, name string").repartition(5)
    order = sorted({v for v in values if v is not None}, key=lambda v: v.encode())
    expected = {i: -1 if v is None else order.index(v) for i, v in enumerate(values)}
    assert {r.id: r.name for r in sharding.with_ranks(items, "name").collect()} == expected


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    values = {i: (rng.integers(-3, 4, 6) / 8).tolist() for i in range(300)}
    values |= {50: [0.0] * 6, 301: values[7], 302: values[7]}
    odd = [(400, None), (401, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (402, [float("nan")] * 6), (403, [float("inf")] * 6), (None, [1.0] * 6), (450, [2.0, 1.0])]
    table = spark.createDataFrame([*values.items(), *odd], "vec_id long, embedding array<double>").selectExpr("*", "1 as score", "2 as width")
    found = top_k.top_k(table.select("vec_id", "score", top_k.quantized(F.col("embedding")).alias("vector")), table["vec_id"] % 50 == 0, k=5).collect()
    ints = {i: np.floor(np.array(v) * 256).astype(int) for i, v in values.items()}
    expected = [
        (q, rank, other, score)
        for q in values if q % 50 == 0
        for rank, (score, other) in enumerate(sorted(((int(ints[q] @ v), i) for i, v in ints.items() if i != q), key=lambda x: (-x[0], x[1]))[:5], 1)
    ]
    assert sorted(tuple(r) for r in found) == sorted(expected)
