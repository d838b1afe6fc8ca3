"""The manifest against a plain tree over made-up rows."""

import hashlib
import random
import zlib

from pyspark.sql import functions as F

from cellwise.llm import jobs, manifest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def build(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf the digests left and right of its way up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = nodes[i // 3 * 3 : i // 3 * 3 + 3]
            paths[leaf].append(("".join(run[: i % 3]), "".join(run[i % 3 + 1 :])))
            at[leaf] = i // 3
        nodes = [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def fold(leaf: str, path: list[tuple[str, str]]) -> str:
    for left, right in path:
        leaf = sha(left, leaf, right)
    return leaf


def leaf_of(*values) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def expected(rows: list[tuple]) -> dict[int, tuple]:
    groups: dict = {}
    for row in sorted(rows, key=lambda row: row[0]):
        groups.setdefault(row[3], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    leaves = {name: [leaf_of(i, source, lang, n, text) for i, text, lang, source, n in groups[name]] for name in names}
    trees = {name: build(leaves[name]) for name in names}
    root, above = build([trees[name][0] for name in names])
    found = {}
    for name, top in zip(names, above):
        for (i, text, lang, source, n), leaf, path in zip(groups[name], leaves[name], trees[name][1]):
            path = path + top
            changed = text.replace("\n", "") if text and zlib.crc32(str(i).encode()) % 2 == 0 else text
            folded = fold(leaf_of(i, source, lang, n, changed), path)
            found[i] = (leaf, trees[name][0], root, sha(*(a + b for a, b in path)), folded, folded == root)
    return found


def test_documents_are_proved_as_by_a_plain_tree(spark, scratch):
    rng = random.Random(1)
    rows = [(i * 7 - 900, rng.choice(["a\nb", "plain", "", None, "δορα\n\n🙂"]), rng.choice(["en", None]), "hot", rng.choice([3, None])) for i in range(800)]
    rows += [(10_000 + i, "x\n", "en", source, 1) for i, source in enumerate([None, None, "", "é", "z", "Z", "one", *["four"] * 4, *["three"] * 3])]
    rows += [(20_000 + i, "x\n", "en", f"s{i % 260}", 1) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").selectExpr("*", "1 as path", "2 as `rank`")
    table.repartition(5).write.parquet(f"{scratch}/documents.parquet")
    got = jobs.prove_documents(spark, scratch).collect()
    assert len(got) == len(rows)
    assert {row.doc_id: tuple(row)[1:] for row in got} == expected(rows)
    assert 0 < sum(not row.verified for row in got) < len(rows)


def test_empty_single_and_repeated_rows(spark):
    rows = spark.createDataFrame([("g", None, "ab"), ("g", None, "ab"), ("g", 1, "cd")], "source string, id long, leaf string").selectExpr("*", "1 as root", "2 as tree")
    assert manifest.manifest(rows.limit(0), "source", "id", "leaf").count() == 0
    one = manifest.manifest(rows.where("id = 1"), "source", "id", "leaf").first()
    assert (one.root, one.subroot, one.path, one.tree) == ("cd", "cd", [], 2)
    found = manifest.manifest(rows, "source", "id", "leaf").withColumn("folded", manifest.folded(F.col("leaf"), F.col("path"))).collect()
    assert sorted((row.path[0].left, row.path[0].right) for row in found) == [("", "abcd"), ("ab", "cd"), ("abab", "")]
    assert {row.folded for row in found} == {row.root for row in found} == {sha("ab", "ab", "cd")}
