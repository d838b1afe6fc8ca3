"""Areas where positions stand close together: density-based clustering on the sphere.

Positions become points in space, in metres, so neither the poles nor ±180° need special care. Space is cut into cubes
whose diagonal is the distance that still counts as near: all positions of one cube are near each other. So a cube that
holds enough positions consists of cores alone, all of one area, and only positions of thin cubes are ever counted one
by one. Cubes are linked where two of their cores are near each other, and linked cubes form the areas.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellwise.functions.geo import EARTH_RADIUS_M
from cellwise.operators.components import components
from cellwise.runtime import reliable_checkpoint

AXES = ("x", "y", "z")
# Bits of a cube's number for each axis, which allows distances from 11 m on.
AXIS_BITS = 21
# Positions of one cube that are joined under one key; fuller cubes are split.
PART_POSITIONS = 20_000
# Two boxes whose cores form at most this many pairs are compared core by core; larger boxes are cut into smaller ones.
DIRECT_PAIRS = 10_000
# Cores in boxes this small, in metres, aren't told apart any more.
FINEST_SIDE_M = 1e-7
# The cubes around a cube that can hold near positions, as differences of their numbers.
AROUND = [(dx << 2 * AXIS_BITS) + (dy << AXIS_BITS) + dz for dx, dy, dz in product(range(-2, 3), repeat=3)]


def in_space(lon: Column, lat: Column) -> list[Column]:
    """The point's x, y and z in metres from the middle of the Earth."""
    lon, lat = F.radians(lon), F.radians(lat)
    return [(EARTH_RADIUS_M * c).alias(a) for a, c in zip(AXES, (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)))]


def straight(near_m: float) -> tuple[float, float]:
    """The square of the straight distance between points ``near_m`` apart on the ground, and the side of a cube with that diagonal."""
    chord = 2 * EARTH_RADIUS_M * math.sin(near_m / EARTH_RADIUS_M / 2)
    return chord * chord, chord / math.sqrt(3) * (1 - 1e-9)


def cube(side: float) -> Column:
    return F.struct(*[F.floor(F.col(a) / side).alias(a) for a in AXES])


def _square(terms) -> Column:
    return sum((t * t for t in terms), F.lit(0.0))


def apart(p: str, q: str) -> Column:
    """Squared distance of two points."""
    return _square(F.col(f"{p}.{a}") - F.col(f"{q}.{a}") for a in AXES)


def _box() -> list[Column]:
    return [F.struct(*[F.min(a).alias(a) for a in AXES]).alias("low"), F.struct(*[F.max(a).alias(a) for a in AXES]).alias("high")]


def _least_apart(p: str, q: str) -> Column:
    """Squared distance that points of two boxes have at least."""
    gap = lambda a: F.greatest(F.lit(0.0), F.col(f"{p}.low.{a}") - F.col(f"{q}.high.{a}"), F.col(f"{q}.low.{a}") - F.col(f"{p}.high.{a}"))
    return _square(gap(a) for a in AXES)


def _most_apart(p: str, q: str) -> Column:
    """Squared distance that points of two boxes have at most."""
    span = lambda a: F.greatest(F.col(f"{p}.high.{a}") - F.col(f"{q}.low.{a}"), F.col(f"{q}.high.{a}") - F.col(f"{p}.low.{a}"))
    return _square(span(a) for a in AXES)


def places_in_cubes(positions: DataFrame, side: float) -> DataFrame:
    """(lon, lat, at, cell, part): each position once, with its cube and the part of the cube that it is joined in."""
    checkpoint = reliable_checkpoint(positions.sparkSession)
    number = sum(
        (F.shiftleft((F.floor(F.col(a) / side) + (1 << AXIS_BITS - 1)).cast("long"), AXIS_BITS * (2 - i)) for i, a in enumerate(AXES)), F.lit(0)
    )
    places = positions.select((F.col("lon") + 0.0).alias("lon"), (F.col("lat") + 0.0).alias("lat")).distinct()
    places = checkpoint(places.select("lon", "lat", *in_space(F.col("lon"), F.col("lat"))).withColumn("cell", number))
    # At most one cube in PART_POSITIONS positions is that full, so this list stays small.
    full = places.groupBy("cell").agg(F.count("*").alias("n")).where(F.col("n") > PART_POSITIONS)
    part = F.pmod(F.xxhash64("lon", "lat"), F.ceil(F.col("n") / PART_POSITIONS))
    return places.join(full, "cell", "left").select("lon", "lat", *AXES, "cell", F.coalesce(part, F.lit(0)).alias("part"))


def _linked(cores: DataFrame, beside: DataFrame, side: float, near: float) -> DataFrame:
    """(a, b): pairs of cubes that hold two cores near each other.

    Boxes around the cores of both cubes often decide it. Where they don't, small boxes are compared core by core and
    larger ones are cut into smaller ones, down to boxes too small to matter.
    """
    checkpoint = reliable_checkpoint(cores.sparkSession)
    boxes = cores.groupBy("cell").agg(F.count("*").alias("n"), *_box())
    named = lambda p: boxes.select(F.col("cell").alias(p), F.struct("cell", "n", "low", "high").alias(f"box_{p}"))
    pairs = beside.where("cell < other").select(F.col("cell").alias("a"), F.col("other").alias("b"))
    pairs = pairs.join(named("a"), "a").join(named("b"), "b")
    links, key = None, F.col("cell")
    while True:
        decided = (_most_apart("box_a", "box_b") <= near) | F.lit(side < FINEST_SIDE_M)
        seen = checkpoint(pairs.where(_least_apart("box_a", "box_b") <= near).withColumn("linked", decided))
        found = seen.where("linked").select("a", "b").distinct()
        unsure = seen.join(found, ["a", "b"], "left_anti")
        few = F.col("box_a.n") * F.col("box_b.n") <= DIRECT_PAIRS
        direct = unsure.where(few).select("a", "b", F.col("box_a.cell").alias("node_a"), F.col("box_b.cell").alias("node_b"))
        # Boxes too full to be compared directly are few, and without them no key of this join is hot.
        compared = cores.join(F.broadcast(boxes.where(F.col("n") > DIRECT_PAIRS).select(F.col("cell").alias("full"))), key == F.col("full"), "left_anti")
        for p in "ab":
            direct = direct.join(compared.select(key.alias(f"node_{p}"), F.struct(*AXES).alias(f"at_{p}")), f"node_{p}")
        found = found.unionByName(direct.where(apart("at_a", "at_b") <= near).select("a", "b").distinct())
        links = checkpoint(found if links is None else links.unionByName(found))
        unsure = checkpoint(unsure.where(~few).join(links, ["a", "b"], "left_anti"))
        if unsure.isEmpty():
            return links.distinct()
        side /= 4
        finer = F.struct("cell", cube(side).alias("cube"))
        boxes = cores.groupBy(key.alias("up"), finer.alias("cell")).agg(F.count("*").alias("n"), *_box())
        pairs = unsure.select("a", "b", F.col("box_a.cell").alias("up_a"), F.col("box_b.cell").alias("up_b"))
        for p in "ab":
            pairs = pairs.join(boxes.select(F.col("up").alias(f"up_{p}"), F.struct("cell", "n", "low", "high").alias(f"box_{p}")), f"up_{p}")
        pairs, key = pairs.drop("up_a", "up_b"), finer


def dense_areas(positions: DataFrame, near_m: float = 2000.0, min_near: int = 10) -> DataFrame:
    """(lon, lat, area_lon, area_lat): every distinct valid position with the area it belongs to.

    A position with at least ``min_near`` positions within ``near_m`` metres, itself included, is a core. Cores linked by
    a chain of near cores form an area, named by its core with the lowest lon, then lat. Other positions join the area of
    their closest near core, ties to the lowest lon, then lat; without one their area is null. Positions that are null,
    NaN or off the globe are left out, and repeated rows change nothing.
    """
    checkpoint = reliable_checkpoint(positions.sparkSession)
    near, side = straight(near_m)
    valid = F.col("lon").between(-180.0, 180.0) & F.col("lat").between(-90.0, 90.0)
    places = checkpoint(places_in_cubes(positions.where(valid), side))
    cells = checkpoint(places.groupBy("cell").agg(F.count("*").alias("n"), (F.max("part") + 1).alias("parts"), *_box()))
    around = cells.select(F.struct("cell", "n", "low", "high").alias("p"), F.explode(F.array(*[F.col("cell") + d for d in AROUND])).alias("other"))
    beside = around.join(cells.select(F.col("cell").alias("other"), "parts", F.struct("low", "high").alias("q")), "other")
    beside = checkpoint(beside.where(_least_apart("p", "q") <= near).select("p.cell", "p.n", "other", "parts"))

    # Thin cubes hold fewer than min_near positions each, so every position meets a bounded number of them.
    thin = places.join(cells.where(F.col("n") < min_near).select("cell"), "cell").select("cell", F.struct("lon", "lat", *AXES).alias("p"))
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    seen = thin.join(beside.where(F.col("n") < min_near).select("cell", "other", every_part), "cell").drop("cell")

    def near_thin(others: DataFrame) -> DataFrame:
        q = others.select(F.col("cell").alias("other"), "part", F.struct("lon", "lat", *AXES).alias("q"))
        return seen.join(q, ["other", "part"]).where(apart("p", "q") <= near)

    counted = near_thin(places).groupBy("p.lon", "p.lat").agg(F.count("*").alias("n")).where(F.col("n") >= min_near)
    crowded = cells.where(F.col("n") >= min_near).select("cell", every_part)
    cores = checkpoint(places.join(crowded, ["cell", "part"], "left_semi").unionByName(places.join(counted, ["lon", "lat"], "left_semi").select(places.columns)))
    cores = checkpoint(cores.distinct())

    roots = components(_linked(cores, beside, side, near)).withColumnRenamed("id", "cell")
    first = cores.groupBy("cell").agg(F.min(F.struct("lon", "lat")).alias("first")).join(roots, "cell", "left")
    first = first.withColumn("root", F.coalesce("root", "cell"))
    areas = first.join(first.groupBy("root").agg(F.min("first").alias("area")), "root").join(cells.select("cell", "parts"), "cell")
    areas = checkpoint(areas.select("cell", "area", every_part))

    closest = F.min(F.struct(F.round(F.sqrt(apart("p", "q")), 6).alias("d"), F.col("q.lon"), F.col("q.lat"), F.col("other"))).alias("core")
    joined = near_thin(cores).groupBy("p.lon", "p.lat").agg(closest).select("lon", "lat", F.col("core.other").alias("cell"), F.lit(0).cast("long").alias("part"))
    # A core is its own closest core, so this settles all positions of thin cubes; the others are cores.
    settled = joined.unionByName(cores.join(crowded, ["cell", "part"], "left_semi").select("lon", "lat", "cell", "part"))
    settled = settled.join(areas, ["cell", "part"]).select("lon", "lat", F.col("area.lon").alias("area_lon"), F.col("area.lat").alias("area_lat"))
    return places.select("lon", "lat").join(settled, ["lon", "lat"], "left")
