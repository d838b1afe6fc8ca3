"""URL filters: allow and block rules looked up in a memory-mapped array of sorted digests.

The rules become one Arrow file, sorted by the 64-bit xxhash of their text.
Spark ships it to every executor once, where all Python workers map the same
file instead of holding a copy each. A batch of URLs is looked up by binary
search over the digests, and each hit is confirmed by the text stored beside
its digest, so that colliding digests never decide.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwise.llm.workers import once_per_worker

VERDICTS = ("allow", "block")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class RuleIndex:
    """Entries sorted by digest: each rule, and each rule's host with the lengths of the paths that go with it."""

    def __init__(self, table: pa.Table, digest=xxhash.xxh64_intdigest):
        self.keys = table["key"].combine_chunks().to_numpy() if len(table) else np.empty(0, np.uint64)
        self.text, self.verdict, self.lengths = (table[name].combine_chunks() for name in ("text", "verdict", "lengths"))
        self.digest = digest

    @staticmethod
    def table(rules: Iterable[tuple[str, str, str]], digest=xxhash.xxh64_intdigest) -> pa.Table:
        """The entries of rules (verdict, host, path). The host ``com`` stands for all hosts below it too.

        Of repeated rules with different verdicts, ``block`` holds.
        """
        verdicts, lengths = {}, {}
        for verdict, host, path in rules:
            if verdict not in VERDICTS or not host or "/" in host or path[:1] not in ("", "/"):
                raise ValueError(f"Not a rule of a verdict, a host and a path: {(verdict, host, path)}")
            host = host.translate(str.maketrans(UPPER, LOWER))
            verdicts[host + path] = max(verdict, verdicts.get(host + path, verdict))
            lengths.setdefault(host, set()).add(len(path))
        entries = sorted((digest(text.encode()), text) for text in verdicts.keys() | lengths.keys())
        columns = {
            "key": pa.array([key for key, _ in entries], pa.uint64()),
            "text": pa.array([text for _, text in entries], pa.large_string()),
            "verdict": pa.array([verdicts.get(text) for _, text in entries], pa.string()),
            "lengths": pa.array([sorted(lengths.get(text, ())) for _, text in entries], pa.list_(pa.int32())),
        }
        return pa.table(columns)

    def find(self, texts: list[str]) -> np.ndarray:
        """The entry of each text, or -1."""
        wanted = np.array([self.digest(text.encode("utf-8", "surrogatepass")) for text in texts], np.uint64)
        at = np.searchsorted(self.keys, wanted)
        found = np.full(len(texts), -1)
        open_ = np.arange(len(texts))
        while True:
            open_ = open_[at[open_] < len(self.keys)]
            open_ = open_[self.keys[at[open_]] == wanted[open_]]
            if not len(open_):
                return found
            same = np.array([self.text[int(at[i])].as_py() == texts[i] for i in open_])
            found[open_[same]] = at[open_[same]]
            open_ = open_[~same]  # another text with the same digest: go on to the next entry
            at[open_] += 1

    def judge(self, hosts: list[str], paths: list[str]) -> list[tuple[str | None, str | None]]:
        """(rule, verdict) of the longest rule that fits each URL, or two nulls."""
        above = {}  # each host's own name and those of the domains above it
        for host in hosts:
            if host not in above:
                labels = host.split(".")
                above[host] = [".".join(labels[i:]) for i in range(len(labels))]
        names = list({name for tail in above.values() for name in tail})
        known = {name: self.lengths[int(at)].as_py() for name, at in zip(names, self.find(names)) if at >= 0}
        owner, texts = [], []
        for i, (host, path) in enumerate(zip(hosts, paths)):
            for name in above[host]:
                for length in known.get(name, ()):
                    if length <= len(path):
                        owner.append(i)
                        texts.append(name + path[:length])
        best = [(None, None)] * len(hosts)
        for i, text, at in zip(owner, texts, self.find(texts)):
            if at >= 0 and (best[i][0] is None or len(text) > len(best[i][0])):
                verdict = self.verdict[int(at)].as_py()
                best[i] = (text, verdict) if verdict else best[i]
        return best


def ship_rules(df: DataFrame, rules: Iterable[tuple[str, str, str]]) -> str:
    """Write the index of the rules once, let Spark copy it to every executor, and return the file's name.

    It lies in the folder that Spark keeps for such files and clears at the end of the application. Executors that join
    later fetch it too.
    """
    sink = pa.BufferOutputStream()
    table = RuleIndex.table(rules)
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    content = sink.getvalue()
    name = f"url-rules-{hashlib.sha256(content).hexdigest()[:24]}.arrow"
    path = os.path.join(SparkFiles.getRootDirectory(), name)
    if not os.path.exists(path):
        with open(path, "wb") as file:
            file.write(content)
        df.sparkSession.sparkContext.addFile(path)
    return name


def _open_index(name: str) -> RuleIndex:
    return RuleIndex(pa.ipc.open_file(pa.memory_map(SparkFiles.get(name))).read_all())


def judge_urls(df: DataFrame, rules: Iterable[tuple[str, str, str]], url_col: str = "url", default: str = "allow") -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule`` and ``verdict`` added.

    A rule (verdict, host, path) fits the URLs of its host and of all hosts below it whose path starts with the rule's.
    The longest rule that fits decides (ties: the one of the longer host); where none fits, ``rule`` is null and
    ``default`` holds. A null URL, and one without ``://``, has an empty host and path, which no rule fits. Every row
    stays, repeated ones too; input columns with one of the four names are replaced.
    """
    name = ship_rules(df, rules)

    @F.arrow_udf("rule string, verdict string")
    def judged(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        index = once_per_worker(("url rules", name), lambda: _open_index(name))
        for hosts, paths in columns:
            best = index.judge(hosts.to_pylist(), paths.to_pylist())
            fields = [pa.array([row[i] for row in best], pa.string()) for i in range(2)]
            yield pa.StructArray.from_arrays(fields, ["rule", "verdict"])

    url = F.col(url_col)
    kept = [F.col(c) for c in df.columns if c not in ("host", "path", "rule", "verdict")]
    found = df.select(*kept, url_host(url).alias("host"), url_path(url).alias("path"))
    found = found.withColumn("__judged", judged("host", "path"))
    return found.withColumns(
        {"rule": F.col("__judged.rule"), "verdict": F.coalesce("__judged.verdict", F.lit(default))}
    ).drop("__judged")
