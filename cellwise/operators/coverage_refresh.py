"""Coverage that is kept up to date from one tower export to the next.

A state of the coverage is a folder with two tables: ``coverage`` (every spot with its flags) and ``sites`` (the towers
they come from). A new export gives a new state in a folder of its own, so a failed job never harms the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwise.operators.coverage import distinct_spots, eligible_towers, flags_for_spots, reached_spots, site_index
from cellwise.operators.towers import COVERAGE_RADIOS, reach_sites
from cellwise.runtime import reliable_checkpoint

SITE = ["radio", "lon", "lat"]
FLAGS = {radio: radio.lower() for radio in COVERAGE_RADIOS}


def write_coverage(towers: DataFrame, spots: DataFrame, folder: str) -> None:
    """Write a first state: the flags of every distinct spot, zeros where nothing reaches it."""
    reach_sites(eligible_towers(towers), ["radio"]).write.parquet(f"{folder}/sites")
    sites = towers.sparkSession.read.parquet(f"{folder}/sites")
    flags = flags_for_spots(distinct_spots(spots), site_index(sites, ["radio"]))
    flags.withColumn("changed", F.lit(False)).write.parquet(f"{folder}/coverage")


def changed_sites(before: DataFrame, after: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sites that reach further than before, with their new range, and those that reach less far, with their old one."""
    none = F.lit(None).cast("double")
    both = before.select(*SITE, F.col("range_m").alias("old"), none.alias("new")).unionByName(
        after.select(*SITE, none.alias("old"), F.col("range_m").alias("new"))
    )
    ranges = both.groupBy(*SITE).agg(F.max("old").alias("old"), F.max("new").alias("new")).where("not old <=> new")
    ranges = reliable_checkpoint(before.sparkSession)(ranges)
    grown = ranges.where("old is null or new > old").select(*SITE, F.col("new").alias("range_m"))
    shrunk = ranges.where("new is null or new < old").select(*SITE, F.col("old").alias("range_m"))
    return grown, shrunk


def refresh_coverage(before: str, towers: DataFrame, after: str) -> DataFrame:
    """Bring the state in folder ``before`` up to date with a complete later export, and write it to folder ``after``.

    Returns the new coverage as read back: (lon, lat, gsm, umts, lte, changed), where ``changed`` says whether a flag
    differs from the state before. It is empty if the export has no GSM, UMTS or LTE tower; the written state still
    holds all spots then, so that the next export finds them.

    Only spots near changed towers are looked at. Those that a new or grown tower reaches are covered. Those that a
    lost or shrunk one reached are compared with all towers again. All others keep their flags.
    """
    spark = towers.sparkSession
    checkpoint = reliable_checkpoint(spark)
    known = eligible_towers(towers)
    reach_sites(known, ["radio"]).write.parquet(f"{after}/sites")
    sites = spark.read.parquet(f"{after}/sites")
    old = spark.read.parquet(f"{before}/coverage").drop("changed")
    spots = old.select("lon", "lat")

    grown, shrunk = changed_sites(spark.read.parquet(f"{before}/sites"), sites)
    gained = checkpoint(reached_spots(spots, grown, ["radio"]).distinct())
    doubtful = checkpoint(reached_spots(spots, shrunk, ["radio"]).distinct().join(gained, SITE, "left_anti"))
    still = reached_spots(doubtful.select("lon", "lat").distinct(), sites, ["radio"])

    # 2: covered now, 1: not covered unless another row says 2, 0: as before.
    news = [gained.withColumn("news", F.lit(2)), doubtful.withColumn("news", F.lit(1)), still.withColumn("news", F.lit(2))]
    rows = old.select("*", *[F.lit(0).alias(f"{flag}_news") for flag in FLAGS.values()])
    for found in news:
        rows = rows.unionByName(
            found.select(
                "lon", "lat", *[F.lit(0).alias(flag) for flag in FLAGS.values()],
                *[F.when(F.col("radio") == radio, F.col("news")).otherwise(0).alias(f"{flag}_news") for radio, flag in FLAGS.items()],
            )
        )
    merged = rows.groupBy("lon", "lat").agg(*[F.max(c).alias(c) for f in FLAGS.values() for c in (f, f"{f}_news")])
    now = {f: F.when(F.col(f"{f}_news") == 0, F.col(f)).otherwise(F.col(f"{f}_news") - 1).cast("int") for f in FLAGS.values()}
    changed = F.lit(False)
    for flag, value in now.items():
        changed = changed | (value != F.col(flag))
    merged.select("lon", "lat", *[value.alias(flag) for flag, value in now.items()], changed.alias("changed")).write.parquet(f"{after}/coverage")

    any_tower = known.limit(1).select(F.lit(True).alias("any"))
    coverage = spark.read.parquet(f"{after}/coverage").withColumn("any", F.lit(True))
    return coverage.join(F.broadcast(any_tower), "any", "left_semi").drop("any")
