"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwise.runtime import reliable_checkpoint


def components(edges: DataFrame) -> DataFrame:
    """(id, root): for every end of an edge (a, b), the least id that can be reached from it.

    Alternates two steps until nothing changes: every node ties its larger neighbours to its least one, then its
    smaller neighbours. Each step keeps the components and makes paths much shorter. No node's neighbours are ever
    gathered in one row.
    """
    checkpoint = reliable_checkpoint(edges.sparkSession)
    stars = checkpoint(edges.where("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == before or not state[0]:
            break
        before = state
        ends = stars.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(stars.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        least = ends.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = ends.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        stars = checkpoint(small.unionByName(least.select("hi", F.col("m").alias("lo"))).distinct())
    return stars.select(F.col("hi").alias("id"), F.col("lo").alias("root")).unionByName(
        stars.select(F.col("lo").alias("id"), F.col("lo").alias("root")).distinct()
    )
