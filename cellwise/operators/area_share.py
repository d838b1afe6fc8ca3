"""The share of an area that towers cover, by splitting it only where that is still open."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwise.functions.geo import EARTH_RADIUS_M, haversine_m
from cellwise.operators.towers import reach_sites
from cellwise.runtime import reliable_checkpoint

# Each cell is split into this many columns and rows.
SPLIT = 4
# Slack, in metres, for rounding in the distance formula.
SLACK_M = 0.001


def covered_share(towers: DataFrame, by: list[str], box: tuple[float, float, float, float], error: float = 0.01) -> DataFrame:
    """(by…, covered_share): the share of the box (lon from, to, lat from, to) that the towers with these values of ``by`` reach.

    Positions count evenly by longitude and latitude. A cell of the box is settled when one tower reaches all of it, or
    none any of it. Only the others are split again, with just the towers whose edge passes through them, until the open
    cells are at most ``error`` of the box; these count as covered if their middle is. So the result is off by
    ``error`` at most. Towers without a usable range cover nothing, and groups with only such towers have a share of 0.
    """
    checkpoint = reliable_checkpoint(towers.sparkSession)
    west, east, south, north = box
    cell = [*by, "x", "y"]
    pairs = reach_sites(towers, by).select("*", F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"))
    settled = [towers.select(*by).distinct().withColumn("share", F.lit(0.0))]
    across = 1
    while True:
        across *= SPLIT
        width, height = (east - west) / across, (north - south) / across
        parts = F.explode(F.sequence(F.lit(0), F.lit(SPLIT * SPLIT - 1))).alias("part")
        x, y = F.col("x") * SPLIT + F.col("part") % SPLIT, F.col("y") * SPLIT + F.floor(F.col("part") / SPLIT)
        split = pairs.select(*by, "lon", "lat", "range_m", "x", "y", parts).withColumns({"x": x, "y": y})
        middle_lat = F.lit(south) + (F.col("y") + 0.5) * height
        away = haversine_m(F.lit(west) + (F.col("x") + 0.5) * width, middle_lat, "lon", "lat")
        # No parallel within the cell is longer than this share of the equator.
        widest = F.least(F.lit(1.0), F.abs(F.cos(F.radians(middle_lat))) + F.radians(F.lit(height)) / 2)
        corner = F.pow(F.sin(F.radians(F.lit(height / 4))), 2) + F.pow(widest * F.sin(F.radians(F.lit(width / 4))), 2)
        half = 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(corner))) + SLACK_M
        split = split.withColumns({"away": away, "half": half}).where("away - half <= range_m")
        split = checkpoint(split.select(*cell, "lon", "lat", "range_m", (F.col("away") + F.col("half") <= F.col("range_m")).alias("whole"), (F.col("away") <= F.col("range_m")).alias("inside")))
        filled = split.where("whole").select(*cell).distinct()
        settled.append(filled.groupBy(*by).agg((F.count("*") / across**2).alias("share")))
        edges = checkpoint(split.join(filled, cell, "left_anti"))
        cells = edges.groupBy(*cell).agg(F.max("inside").alias("inside")).groupBy(*by).agg(
            (F.count("*") / across**2).alias("open"), (F.count_if("inside") / across**2).alias("share")
        )
        cells = checkpoint(cells)
        settled.append(cells.where(F.col("open") <= error).select(*by, "share"))
        pairs = edges.join(cells.where(F.col("open") > error).select(*by), by, "left_semi")
        if cells.where(F.col("open") > error).isEmpty():
            break
    return reduce(DataFrame.unionByName, settled).groupBy(*by).agg(F.least(F.lit(1.0), F.sum("share")).alias("covered_share"))
