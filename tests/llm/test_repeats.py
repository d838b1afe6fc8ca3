"""Repeated passages, strings and similar documents against brute force."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from cellwise.llm import ngram_join, passage_dedup, repeats, string_dedup
from cellwise.operators.components import components
from tests.llm.conftest import prose

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def uncovered(n: int, starts: list[int], width: int) -> list[int]:
    gone = {i for s in starts for i in range(s, s + width)}
    return [i for i in range(n) if i not in gone]


@pytest.mark.parametrize("width", [35, 6])
def test_passages(docs, texts, width):
    words = [WORDS.findall(t or "") for _, t in texts]
    seen = Counter(tuple(w[i : i + width]) for w in words for i in range(len(w) - width + 1))
    expected = []
    for (i, _), w in zip(texts, words):
        kept = uncovered(len(w), [k for k in range(len(w) - width + 1) if seen[tuple(w[k : k + width])] > 1], width)
        expected.append((str(i), len(w), len(w) - len(kept), " ".join(w[k] for k in kept)))
    rows = passage_dedup.drop_repeated_passages(docs, width).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_text) for r in rows) == sorted(expected)


@pytest.mark.parametrize("hot", [string_dedup.HOT_FRAGMENTS, 1])
def test_strings(docs, texts, monkeypatch, hot):
    monkeypatch.setattr(string_dedup, "HOT_FRAGMENTS", hot)
    seen, expected = set(), []
    for i, t in sorted(texts, key=lambda row: (row[0] is not None, row[0])):
        data, repeats = (t or "").encode(), []
        for k in range(len(data) - 99):
            repeats += [k] if data[k : k + 100] in seen else []
            seen.add(data[k : k + 100])
        kept = uncovered(len(data), repeats, 100)
        gone = sorted(set(range(len(data))) - set(kept))
        spans = sum(k - 1 not in set(gone) for k in gone)
        expected.append((str(i), len(data), len(gone), spans, bytes(data[k] for k in kept)))
    rows = string_dedup.drop_repeated_strings(docs).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows) == sorted(expected)


def similar(texts: list[tuple[int | None, str | None]], words: int, percent: int) -> list[str]:
    """The expected rows, by comparing all pairs of texts."""
    sets = []
    for _, t in texts:
        w = WORDS.findall((t or "").lower())
        sets.append({tuple(w[i : i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set()))
    label, links = list(range(len(sets))), Counter()
    for a, b in combinations(range(len(sets)), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]):
            links.update((a, b))
            label = [label[a] if x == label[b] else x for x in label]
    ids = [i for i, _ in texts]
    least = [min((i for i, x in zip(ids, label) if x == mine and i is not None), default=None) for mine in label]
    return sorted(map(str, zip(ids, map(len, sets), least, [links[k] for k in range(len(sets))])))


@pytest.mark.parametrize("block", [ngram_join.BLOCK, 2])
@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80), (2, 40)])
def test_similar_documents(docs, texts, monkeypatch, block, words, percent):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    monkeypatch.setattr(ngram_join, "BLOCK_GRAMS", 100 * block)
    rows = ngram_join.near_duplicates(docs, words, percent).collect()
    assert sorted(str((r.doc_id, r.n_shingles, r.component_id, r.n_links)) for r in rows) == similar(texts, words, percent)


@pytest.mark.parametrize("block", [ngram_join.BLOCK, 4])
def test_edited_versions_that_have_copies(spark, monkeypatch, block):
    """Versions with equal prefixes can differ in the rest, and each may be similar to others. All texts are made up."""
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    monkeypatch.setattr(ngram_join, "BLOCK_GRAMS", 100 * block)
    monkeypatch.setattr(ngram_join, "PACKED_GRAMS", 1)
    rng, texts = random.Random(11), []
    for family in range(20):
        versions = [prose(1000 + family, 90)]
        for version in range(8):
            edited = list(rng.choice(versions))
            edited[rng.randrange(90)] = f"new{family}x{version}"
            versions.append(edited)
        texts += [" ".join(words) for words in versions] * 2
    rows = list(enumerate(texts))
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=4, percent=85).collect()
    assert sorted(str((r.doc_id, r.n_shingles, r.component_id, r.n_links)) for r in found) == similar(rows, 4, 85)


def test_empty_tables(docs):
    none = docs.limit(0)
    for result in (passage_dedup.drop_repeated_passages(none), string_dedup.drop_repeated_strings(none), ngram_join.near_duplicates(none)):
        assert result.count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    found = {tuple(r) for r in components(spark.createDataFrame([*path, *star, (7, 7)], "a long, b long")).collect()}
    assert found == {(i, 0) for i in range(41)} | {(i, 100) for i in range(100, 160)}


def test_single_hashes_do_not_fill_the_filter(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SLICE_BITS", 8)  # 65,536 bits, for 200,000 single hashes and 1,000 repeated ones
    rng = np.random.default_rng(1)
    single, twice = rng.integers(0, 1 << 63, 200_000, np.uint64), rng.integers(0, 1 << 63, 1000, np.uint64)
    rows = spark.createDataFrame([(bytearray(x.tobytes()),) for x in (single[:90_000], twice, single[90_000:], twice)], "hashes binary")
    found = repeats.repeated_hashes(rows.repartition(3), lambda data, offsets: data.copy().view(np.uint64)).value
    assert repeats.may_repeat(found, twice).all()
    assert repeats.may_repeat(found, single).mean() < 0.01


def test_filter_holds_the_hashes_it_was_made_of(spark):
    rows = spark.range(5000).selectExpr("xxhash64(id) as hash", "id")
    hashes = np.array([r.hash for r in rows.collect()], np.int64).view(np.uint64)
    held = repeats.hash_filter(rows.where("id < 1000").select("hash")).value
    assert repeats.may_repeat(held, hashes[:1000]).all()
    assert not repeats.may_repeat(held, hashes[1000:]).any()
