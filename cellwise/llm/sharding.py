"""Shards of near-equal size by k-d tree partitioning of the rows' metadata.

All rows form one box of the space that the metadata span. A box is split at
the weighted median of its widest dimension, and its halves again, until every
leaf has its target size. The medians are found by counting weights in ever
finer intervals, with one small aggregate for all boxes of a level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwise.runtime import reliable_checkpoint

DIGIT_BITS = 12
KEY_BITS = 60
TOLERANCE = 1e-4
SLOT_BLOCK = 20_000
SPREAD = 16


def with_ranks(items: DataFrame, column: str) -> DataFrame:
    """Replace the strings in a column by their rank among its distinct values, from 0; null becomes -1.

    Sorted runs of values are numbered each for itself and then shifted by the values before them, so no task sorts them
    all. Every rank is joined under ``SPREAD`` keys, since many items may share one value.
    """
    checkpoint = reliable_checkpoint(items.sparkSession)
    values = items.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column)
    values = checkpoint(values.select(column, F.monotonically_increasing_id().alias("__at"))).withColumn("__run", F.shiftright("__at", 33))
    before = F.coalesce(F.sum("n").over(Window.orderBy("__run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = values.groupBy("__run").agg(F.count("*").alias("n")).select("__run", before.alias("__before"))
    rank = (F.col("__at").bitwiseAND((1 << 33) - 1) + F.col("__before")).cast("double").alias("__rank")
    ranks = values.join(runs, "__run").select(column, rank, F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("__key"))
    joined = items.withColumn("__key", F.pmod("id", F.lit(SPREAD)).cast("int")).join(ranks, [column, "__key"], "left")
    return joined.withColumn(column, F.coalesce("__rank", F.lit(-1.0))).drop("__key", "__rank")


def _coordinates(items: DataFrame, dims: list[str]) -> DataFrame:
    """Scale every dimension to whole numbers from 0 to 2**28 - 1 over its range in the table."""
    low_high = items.agg(*[f(d).alias(f"{n}_{d}") for d in dims for n, f in (("low", F.min), ("high", F.max))]).first()
    for d in dims:
        low, high = low_high[f"low_{d}"], low_high[f"high_{d}"]
        scaled = (F.col(d) - low) * ((2**28 - 1) / (high - low)) if low is not None and high > low else F.lit(0)
        items = items.withColumn(d, F.floor(F.coalesce(scaled, F.lit(0))).cast("long"))
    return items


def _medians(items: DataFrame, boxes: dict[int, dict]) -> None:
    """Set ``cut`` of every box: the key from which on its rows go to the right half.

    ``items`` has box, key and weight. An interval of keys around each median is narrowed by ``DIGIT_BITS`` a pass.
    """
    spark = items.sparkSession
    for box in boxes.values():
        box |= {"cut": 0, "below": 0.0, "open": True}
    for shift in range(KEY_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        at = [(number, box["cut"], box["goal"] - box["below"]) for number, box in boxes.items() if box["open"]]
        if not at:
            break
        near = items.join(F.broadcast(spark.createDataFrame(at, "box int, cut long, goal double")), "box")
        digit = F.shiftright(F.col("key") - F.col("cut"), shift)
        weights = (
            near.where((F.col("key") >= F.col("cut")) & (digit < 1 << DIGIT_BITS))
            .groupBy("box", "goal", digit.alias("digit")).agg(F.sum("weight").alias("weight"))
        )
        upto = F.sum("weight").over(Window.partitionBy("box").orderBy("digit"))
        found = weights.withColumn("upto", upto).where("upto >= goal").groupBy("box").agg(F.min_by(F.struct("digit", "weight", "upto"), "digit").alias("at"))
        for number, (place, weight, total) in found.collect():
            box = boxes[number]
            step = 1 << shift
            box["below"] += total - weight
            box["cut"] += place * step
            if weight <= TOLERANCE * box["weight"] or not shift:
                # The median's own interval goes to the side that leaves the halves more even.
                if box["below"] + weight / 2 < box["goal"]:
                    box["cut"] += step
                box["open"] = False


def kd_leaves(items: DataFrame, dims: list[str], n_leaves: int) -> DataFrame:
    """(id, leaf): put weighted items into ``n_leaves`` boxes of near-equal weight, numbered from 0.

    ``items`` has a unique ``id`` (long), a ``weight`` and numeric dimensions. Items at the same place are told
    apart by a hash of their id, so equal metadata can still be split.
    """
    checkpoint = reliable_checkpoint(items.sparkSession)
    items = _coordinates(checkpoint(items), dims).withColumn("box", F.lit(0)).withColumn("tie", F.xxhash64("id").bitwiseAND((1 << 32) - 1))
    leaves = {0: n_leaves}
    while any(n > 1 for n in leaves.values()):
        stats = items.groupBy("box").agg(F.sum("weight").cast("double").alias("weight"), *[(F.max(d) - F.min(d)).alias(d) for d in dims]).collect()
        boxes = {
            row["box"]: {"dim": max(range(len(dims)), key=lambda i: row[dims[i]]), "weight": row["weight"], "left": leaves[row["box"]] // 2}
            | {"goal": row["weight"] * (leaves[row["box"]] // 2) / leaves[row["box"]]}
            for row in stats
            if leaves[row["box"]] > 1
        }
        if not boxes:
            break
        spark = items.sparkSession
        widest = spark.createDataFrame([(number, box["dim"]) for number, box in boxes.items()], "box int, dim int")
        place = F.element_at(F.array(*dims), F.col("dim") + 1)
        keyed = items.join(F.broadcast(widest), "box", "left").withColumn("key", F.shiftleft(F.coalesce(place, F.lit(0)), 32) + F.col("tie"))
        _medians(keyed.where("dim is not null").select("box", "key", "weight"), boxes)
        cuts = spark.createDataFrame([(n, b["cut"], b["left"]) for n, b in boxes.items()], "box int, cut long, left int")
        right = F.when(F.col("key") >= F.col("cut"), F.col("left")).otherwise(0)
        # Written after each level, so that no level repeats the joins of those before it.
        items = keyed.join(F.broadcast(cuts), "box", "left").withColumn("box", F.col("box") + right)
        items = checkpoint(items.select("id", "weight", *dims, "tie", "box"))
        leaves = {number: n for number, n in leaves.items() if number not in boxes} | {
            number + step: n for number, box in boxes.items() for step, n in ((0, box["left"]), (box["left"], leaves[number] - box["left"]))
        }
    return items.select("id", F.col("box").alias("leaf"))


def numbered(rows: DataFrame, group: str, order: list[str], slot: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in blocks, so that no task sorts a whole group."""
    blocks = max(1, rows.count() // SLOT_BLOCK)
    rows = rows.withColumn("__block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    before = F.coalesce(F.sum("n").over(Window.partitionBy(group).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = rows.groupBy(group, "__block").agg(F.count("*").alias("n")).select(group, "__block", before.alias("__before"))
    inside = F.row_number().over(Window.partitionBy(group, "__block").orderBy(*order)) - 1
    return rows.withColumn(slot, inside).join(offsets, [group, "__block"]).withColumn(slot, (F.col(slot) + F.col("__before")).cast("long")).drop("__block", "__before")


def shard_by_bytes(
    docs: DataFrame, n_shards: int | None = None, target_bytes: int | None = None,
    metadata: tuple[str, ...] = ("lang", "source"), id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """(id, size, text_crc32, shard, slot): shards of near-equal bytes, given their number or target size.

    A row's size is its text's UTF-8 bytes plus 1. Rows with equal texts stay in one shard; a null text equals an
    empty one. The tree's dimensions are the text's length and the string columns ``metadata``, for copies the least
    value among them; null metadata go first. One group of copies larger than a shard makes that shard larger. Slots
    number the rows of a shard from 0. An empty table gives an empty result.
    """
    checkpoint = reliable_checkpoint(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = checkpoint(
        docs.select(
            F.col(id_col), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text, F.md5(text)).alias("__copies"), *[F.col(c).cast("string").alias(f"__d{i}") for i, c in enumerate(metadata)],
        )
    )
    dims = [f"__d{i}" for i in range(len(metadata))]
    # As the only field of a struct, null is less than any string.
    least = [F.min(F.struct(d))[d].alias(d) for d in dims]
    groups = checkpoint(rows.groupBy(F.col("__copies").alias("id")).agg(F.sum("size").alias("weight"), F.log2(F.first("size")).alias("length"), *least))
    for d in dims:
        groups = with_ranks(groups, d)
    if n_shards is None:
        n_shards = max(1, -(-(rows.agg(F.sum("size")).first()[0] or 0) // target_bytes))
    leaves = kd_leaves(groups, ["length", *dims], n_shards).withColumnRenamed("leaf", "shard")
    placed = checkpoint(rows.join(leaves, F.col("__copies") == F.col("id")).select(rows[id_col], "size", "text_crc32", "shard"))
    return numbered(placed, "shard", [id_col, "text_crc32"], "slot")
