"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

A grouped prefix join. The n-grams of a document are put in one order for the
whole corpus, rare ones first. Two similar documents then share an n-gram among
the first few of each, the prefix. Documents with the same size and prefix form
one group, so copies cost no more than one document. Pairs of groups that share
a prefix n-gram are filtered by their sizes and by bit signatures that bound how
much their sets differ. The sets of a group can differ beyond the prefix, so a
pair stays if any of their signatures allow it. Groups that may be similar,
directly or over others, form a cluster. Only within clusters are the members'
full sets compared, and links are merged into classes without listing the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwise.llm.hashing import mix, span_hashes, whole_windows, window_hashes, word_spans
from cellwise.llm.repeats import hash_filter, may_repeat, repeated_hashes
from cellwise.llm.workers import forget_worker_state, slices_by_bytes, text_bytes, whole_groups
from cellwise.operators.components import components
from cellwise.runtime import reliable_checkpoint

# One n-gram in so many is counted, chosen by hash: enough to fill the prefix of most documents with single ones.
COUNTED = 4
SIGNATURE_BITS = 9
# Groups tried with each other in one block; n-grams of the sets compared in one block, and of the small clusters that fill one together.
BLOCK = 2048
BLOCK_GRAMS = 1 << 20
PACKED_GRAMS = 1 << 17
# Bytes of text whose n-grams are hashed at a time; that takes about 40 times as much memory.
SLICE_BYTES = 1 << 19


def ngram_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram hashes of all texts, and n + 1 offsets. A text with fewer words has them all as its one n-gram."""
    starts, ends, before = word_spans(data, offsets)
    values = span_hashes(data, starts, ends, lower=True)
    full = whole_windows(before, words)
    sizes = np.diff(before)
    counts = np.where(sizes >= words, sizes - words + 1, np.minimum(sizes, 1))
    at = np.concatenate([[0], np.cumsum(counts)])
    hashes = np.empty(at[-1], np.uint64)
    hashes[np.repeat(sizes >= words, counts)] = window_hashes(values, words)[full] if len(full) else 0
    for size in range(1, words):
        short = np.flatnonzero(sizes == size)
        if len(short):
            hashes[at[short]] = mix(window_hashes(values, size)[before[short]] + np.uint64(size))
    return hashes, at


def prefix(grams: np.ndarray, repeated: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The prefix of one set, and the part of it that other sets may hold.

    The order of all n-grams is: those counted as single, those not counted, those counted as repeated; by hash
    within each kind.
    """
    if not len(grams):
        return grams, grams
    counted = grams & np.uint64(COUNTED - 1) == 0
    kind = np.where(counted, 2 * may_repeat(repeated, grams), 1)
    first = np.argsort(kind, kind="stable")[: len(grams) - -(-percent * len(grams) // 100) + 1]
    return grams[first], grams[first[kind[first] > 0]]


def signature(grams: np.ndarray) -> np.ndarray:
    """512 bits, each the parity of the n-grams that fall on it. Two sets differ in as many n-grams as bits, at least."""
    fallen = np.bincount((grams >> np.uint64(64 - SIGNATURE_BITS)).astype(np.int64), minlength=1 << SIGNATURE_BITS)
    return np.packbits(fallen & 1).view(np.uint64)


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all members of classes that the pairs (a, b) of labels connect the least label among them."""
    while len(a):
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(shorter := label[label], label):
            label[:] = shorter
        a, b = label[a], label[b]
        a, b = a[a != b], b[a != b]


def possible_links(keys: np.ndarray, groups: np.ndarray, sizes: np.ndarray, signatures: np.ndarray, percent: int) -> np.ndarray:
    """Label rows, sorted by key and group, so that rows of one key that may be similar have one label.

    Rows of one group have one label from the start. Each row is tried with the next one, then with the one after it,
    and so on within its key; rows that already have one label are not tried again.
    """
    rows, step = np.arange(len(keys)), 1
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (groups[1:] != groups[:-1])
    label = np.maximum.accumulate(np.where(new, rows, 0))
    while True:
        rows = rows[rows + step < len(keys)]
        rows = rows[keys[rows] == keys[rows + step]]
        if not len(rows):
            return label
        a = rows[label[rows] != label[rows + step]]
        b = a + step
        near = 100 * np.minimum(sizes[a], sizes[b]) >= percent * np.maximum(sizes[a], sizes[b])
        a, b = a[near], b[near]
        differ = np.bitwise_count(signatures[a] ^ signatures[b]).sum(1, dtype=np.int64)
        near = (100 + percent) * differ <= (100 - percent) * (sizes[a] + sizes[b])
        a, b = label[a[near]], label[b[near]]
        join_labels(label, a[a != b], b[a != b])
        step += 1


def _text_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    forget_worker_state()
    data, offsets = text_bytes(texts)
    for a, b in slices_by_bytes(offsets, SLICE_BYTES):
        hashes, at = ngram_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], words)
        for first, last in zip(at.tolist(), at[1:].tolist()):
            one = np.sort(hashes[first:last])
            new = np.ones(len(one), bool)
            new[1:] = one[1:] != one[:-1]
            yield one[new]


def linked_sets(
    sizes: np.ndarray, grams: np.ndarray, weight: np.ndarray, percent: int, side: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """For each set, the first member of its class, and the weight of the sets that it links to.

    ``grams`` holds the sets one after the other. All sets are compared with each other, or with ``side`` only those
    where it is false with those where it is true. Overlaps are counted along the lists of sets that hold an n-gram.
    """
    n = len(sizes)
    owner = np.repeat(np.arange(n, dtype=np.int32), sizes)
    order = np.argsort(grams, kind="stable")
    change = np.flatnonzero(np.diff(grams[order], prepend=grams[order[:1]] + np.uint64(1)))
    length = np.diff(np.append(change, len(order)))
    holders = owner[order]
    begin, held = np.empty(len(grams), np.int32), np.empty(len(grams), np.int32)
    begin[order], held[order] = np.repeat(change, length), np.repeat(length, length)
    ends = np.cumsum(sizes)
    label, links = np.arange(n), np.zeros(n, np.int64)
    for i in range(n):
        if side is not None and side[i]:
            continue
        mine = slice(ends[i] - sizes[i], ends[i])
        several = held[mine] > 1
        first, count = begin[mine][several], held[mine][several]
        if not len(count):
            continue
        at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        common = np.bincount(holders[at], minlength=n)
        linked = (common > 0) & (100 * common >= percent * (sizes[i] + sizes - common))
        linked[i] = False
        if side is not None:
            linked &= side
            links[linked] += weight[i]
        found = np.flatnonzero(linked)
        if len(found):
            links[i] += weight[found].sum()
            roots = np.unique(label[np.append(found, i)])
            join_labels(label, np.full(len(roots) - 1, roots[0]), roots[1:])
    return label, links


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, n_links) for every row of ``docs``.

    A row's set holds the distinct n-grams of ``words`` words, with A-Z in lower case; words are runs of characters
    other than ASCII white space. Two rows link if their sets' intersection is at least ``percent`` hundredths of the
    union. ``component_id`` is the least id reachable over links, the row's own included, and ``n_links`` the number
    of rows that it links to. Null and blank texts have an empty set and link with nothing. Repeated rows link with
    each other. Ids are whole numbers; a null id is reported as null and never becomes the id of a class that has others.
    """
    checkpoint = reliable_checkpoint(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("row", F.xxhash64("id", "text"))

    def counted(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        grams, _ = ngram_sets(data, offsets, words)
        return grams[grams & np.uint64(COUNTED - 1) == 0]

    shared = repeated_hashes(rows.select("text"), counted)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = shared.value
        for batch in batches:
            sizes, groups, sets, heads, signs = [], [], [], [], []
            for grams in _text_sets(batch.column("text"), words):
                n = len(grams)
                first, shared_part = prefix(grams, repeated, percent)
                sizes.append(n)
                heads.append(shared_part.view(np.int64))
                signs.append(signature(grams).tobytes())
                groups.append(mix(np.array([mix(first).sum() + np.uint64(n)], np.uint64))[0])
                sets.append(mix(np.array([mix(grams ^ np.uint64(n)).sum()], np.uint64))[0])
            ends = np.cumsum([0, *map(len, heads)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), batch.column("row"), pa.array(sizes, pa.int32()),
                    *[pa.array(np.array(x, np.uint64).view(np.int64)) for x in (groups, sets)],
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int64), *heads]))),
                    pa.array(signs, pa.binary()),
                ],
                names=["id", "row", "n", "grp", "same", "prefix", "sign"],
            )

    members = checkpoint(rows.mapInArrow(prefixes, "id long, row long, n int, grp long, same long, prefix array<long>, sign binary"))

    def filter_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "home"):
            signs = text_bytes(table.column("sign"))[0].view(np.uint64).reshape(len(table), -1)
            groups = table.column("grp").to_numpy()
            label = possible_links(table.column("home").to_numpy(), groups, table.column("n").to_numpy().astype(np.int64), signs, percent)
            some = groups != groups[label]
            yield pa.RecordBatch.from_arrays([pa.array(groups[some]), pa.array(groups[label[some]])], names=["a", "b"])

    def in_blocks(rows: DataFrame, key: str) -> DataFrame:
        """Send each row to all pairs of blocks that its own block is in; a small group is one block."""
        own = F.pmod(F.xxhash64(key), F.col("blocks")).cast("int").alias("own")
        rows = rows.select("*", own, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        return rows.select("*", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), (F.col("own") > F.col("other")).alias("side"))

    # One row for each different set; groups hold the sets of one size and prefix.
    filled = members.where("n > 0")
    sets = filled.groupBy("grp", "same", "n").agg(F.count("*").alias("copies"))
    # A group is tried with every different signature of its sets, since any of them can be the similar one.
    signed = filled.select("grp", "n", "prefix", "sign").dropDuplicates(["grp", "sign"]).withColumn("part", F.xxhash64("grp", "sign"))
    lists = signed.select("grp", "part", F.explode("prefix").alias("gram"))
    blocks = F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")
    common = lists.groupBy("gram").agg(F.min("grp").alias("low"), F.max("grp").alias("high"), blocks).where("low < high").select("gram", "blocks")
    homes = in_blocks(lists.join(common, "gram"), "part").select("part", F.when(F.col("blocks") == 1, F.col("gram")).otherwise(F.xxhash64("gram", "i", "j")).alias("home"))
    candidates = homes.join(signed.select("part", "grp", "n", "sign"), "part").repartition("home").sortWithinPartitions("home", "grp")
    clusters = components(candidates.select("home", "grp", "n", "sign").mapInArrow(filter_pairs, "a long, b long"))
    sets = sets.join(clusters, sets["grp"] == clusters["id"], "left").select("same", "copies", "n", F.coalesce("root", "grp").alias("cluster"))
    several = sets.groupBy("cluster").agg(F.count("*").alias("m"), F.ceil(F.sum("n") / BLOCK_GRAMS).cast("int").alias("blocks")).where("m > 1")
    compared = checkpoint(sets.join(several.drop("m"), "cluster"))
    packs = (compared.agg(F.sum("n")).first()[0] or 0) // PACKED_GRAMS + 1
    compared = compared.withColumn("cluster", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(packs))).otherwise(F.col("cluster")))

    # One text of each set goes to every pair of blocks that needs it. Texts shrink in a shuffle, which hashes don't.
    # The others are left out before the join, so that it doesn't shuffle the whole corpus.
    chosen = checkpoint(filled.groupBy("same").agg(F.min("row").alias("row")).join(compared.drop("n"), "same"))
    needed = hash_filter(chosen.select("row"))

    @F.arrow_udf("boolean")
    def is_needed(row: pa.Array) -> pa.Array:
        return pa.array(may_repeat(needed.value, row.to_numpy().view(np.uint64)))

    texts = rows.where(is_needed("row")).join(chosen, "row").select("text", "same", "copies", "cluster", "blocks")
    homes = in_blocks(texts, "same")

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        _, once = np.unique(table.column("same").to_numpy(), return_index=True)  # a repeated row comes twice
        table = table.take(once)
        same = table.column("same").to_numpy()
        side = table.column("side").to_numpy() if key[1].as_py() != key[2].as_py() else None
        sets = list(_text_sets(table.column("text"), words))
        label, links = linked_sets(np.array(list(map(len, sets))), np.concatenate(sets), table.column("copies").to_numpy(), percent, side)
        some = links > 0
        return pa.table({"a": same[some], "b": same[label[some]], "links": links[some]})

    linked = checkpoint(homes.drop("blocks", "own", "other").groupBy("cluster", "i", "j").applyInArrow(compare, "a long, b long, links long"))
    classes = components(linked)
    links = linked.groupBy(F.col("a").alias("same")).agg(F.sum("links").alias("links"))
    copies = filled.groupBy("same").agg(F.count("*").alias("copies"), F.min("id").alias("least"))
    known = copies.join(classes, copies["same"] == classes["id"], "left").select("same", "copies", "least", F.coalesce("root", "same").alias("class"))
    least = known.groupBy("class").agg(F.min("least").alias("component_id"))
    known = known.join(least, "class").join(links, "same", "left")
    known = known.select(F.col("same").alias("known"), "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return members.join(known, (F.col("same") == F.col("known")) & (F.col("n") > 0), "left").select(
        F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )
