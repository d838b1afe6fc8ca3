"""Spatial range join on the sphere: spots within each tower's own radius.

Catalyst can only plan a bare distance predicate as a nested loop, so the
join is given an equality key: a grid cell.

* The globe is cut into square cells of ``360 / 2^16`` degrees at level 0;
  each coarser level is four times as wide, up to level 8 (one cell).
* Each tower picks the finest level at which its bounding box spans at most
  a handful of cells, and is exploded into every cell the box touches. The
  box is the exact lat/lon extent of the spherical cap, widened slightly
  against rounding; caps holding a pole take every longitude cell.
* Each spot lies in exactly one cell per level; it is exploded into the
  levels the towers use, so no pair is produced twice.
* The equi-join on (level, cell) yields candidates, and the exact haversine
  test keeps the pairs with distance minus range at most zero.

Longitudes wrap at ±180°. Latitudes outside ±90° are placed by the point
they denote on the sphere, which is what the haversine formula measures.
Towers with a NaN or negative range, and NaN coordinates, never join.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellwise.functions.geo import EARTH_RADIUS_M, haversine_m
from cellwise.runtime import reliable_checkpoint

# Longitude cells around the globe at the finest level, and the number of
# levels; level l cells are 4^l times as wide as level 0 cells.
FINEST_LON_CELLS = 1 << 16
LEVELS = 9
BASE_CELL_DEG = 360.0 / FINEST_LON_CELLS

# Widening of every tower box, in degrees, absolute and relative to the radius.
PAD_DEG = 1e-7
PAD_REL = 1e-9

# A box may span up to this many cells of its level in longitude.
MAX_LON_SPAN_CELLS = 4


def cell_size(level) -> Column:
    return F.lit(BASE_CELL_DEG) * F.pow(F.lit(4.0), level)


def lon_cells(level) -> Column:
    return F.call_function("shiftright", F.lit(FINEST_LON_CELLS), level * 2)


def canonical_lat(lat: Column) -> Column:
    """Latitude folded into [-90, 90]: 95 names the same point as 85 (across the pole)."""
    return F.degrees(F.asin(F.sin(F.radians(lat))))


def canonical_lon(lon: Column, lat: Column) -> Column:
    """Longitude in [-180, 180), turned by 180° when the latitude crossed a pole."""
    flip = F.when(F.cos(F.radians(lat)) < 0, F.lit(180.0)).otherwise(F.lit(0.0))
    return F.pmod(lon + flip + 180.0, F.lit(360.0)) - 180.0


def _lon_index(lon_c: Column, size: Column) -> Column:
    return F.floor((lon_c + 180.0) / size)


def _lat_index(lat_c: Column, size: Column) -> Column:
    return F.floor((lat_c + 90.0) / size)


def _reach_box(lat: Column, r: Column) -> tuple[Column, Column, Column, Column]:
    """Half height and half width in degrees of the box around a reach of ``r`` metres, whether it holds a pole, and its grid level."""
    lat_c = canonical_lat(lat)
    delta = r / EARTH_RADIUS_M
    half_h = F.degrees(delta) * (1 + PAD_REL) + PAD_DEG
    polar = (lat_c + half_h >= 90.0) | (lat_c - half_h <= -90.0)
    half_w = F.when(polar, F.lit(180.0)).otherwise(
        F.degrees(F.asin(F.least(F.lit(1.0), F.sin(delta) / F.cos(F.radians(lat_c))))) * (1 + PAD_REL) + PAD_DEG
    )
    need = F.greatest(half_h, half_w / MAX_LON_SPAN_CELLS)
    level = F.least(
        F.lit(LEVELS - 1),
        F.greatest(F.lit(0), F.ceil(F.log(4.0, need / BASE_CELL_DEG)).cast("int")),
    )
    return half_h, half_w, polar, F.coalesce(level, F.lit(0))


def tower_cells(towers: DataFrame, lon: str, lat: str, range_col: str) -> DataFrame:
    """Explode towers into the grid cells their reach touches, adding _lvl, _cx, _cy."""
    r = F.col(range_col)
    usable = (
        ~F.isnan(r) & (r >= 0) & ~F.isnan(F.col(lon)) & ~F.isnan(F.col(lat))
        & F.col(lon).isNotNull() & F.col(lat).isNotNull()
    )
    half_h, half_w, polar, level = _reach_box(F.col(lat), r)
    t = towers.where(usable).select(
        "*",
        canonical_lat(F.col(lat)).alias("_lat_c"),
        canonical_lon(F.col(lon), F.col(lat)).alias("_lon_c"),
        half_h.alias("_hh"),
        half_w.alias("_hw"),
        polar.alias("_polar"),
        level.alias("_lvl"),
    )
    size = cell_size(F.col("_lvl"))
    n = lon_cells(F.col("_lvl"))
    lat_max = F.call_function("shiftright", n, F.lit(1))
    y0 = F.greatest(F.lit(0).cast("long"), _lat_index(F.col("_lat_c") - F.col("_hh"), size))
    y1 = F.least(lat_max.cast("long"), _lat_index(F.col("_lat_c") + F.col("_hh"), size))
    x0 = _lon_index(F.col("_lon_c") - F.col("_hw"), size)
    x1 = _lon_index(F.col("_lon_c") + F.col("_hw"), size)
    full = F.col("_polar") | ((x1 - x0 + 1) >= n)
    xs = F.when(full, F.sequence(F.lit(0).cast("long"), (n - 1).cast("long"))).otherwise(
        F.transform(F.sequence(x0, x1), lambda x: F.pmod(x, n.cast("long")))
    )
    exploded = t.select(
        "*",
        F.explode(F.sequence(y0, y1)).alias("_cy"),
    ).select("*", F.explode(xs).alias("_cx"))
    return exploded.drop("_lat_c", "_lon_c", "_hh", "_hw", "_polar")


def tower_levels(towers: DataFrame, lat: str, range_col: str, lon: str = "lon") -> list[int]:
    """The grid levels a tower table uses (at most ``LEVELS`` small integers).

    A projection and a partial aggregate of at most nine values per task:
    it reads two columns and shuffles almost nothing.
    """
    return levels_for_radii(towers, lat, range_col, [0.0])[0.0]


def levels_for_radii(towers: DataFrame, lat: str, range_col: str, radii) -> dict[float, list[int]]:
    """Grid levels used when every range is widened by each of ``radii`` (one small job)."""
    r = F.col(range_col)
    usable = ~F.isnan(r) & ~F.isnan(F.col(lat)) & F.col(lat).isNotNull()
    widened = towers.where(usable).select(
        F.col(lat).alias("_lat"), F.explode(F.array(*[F.lit(float(x)) for x in radii])).alias("_rho"), r.alias("_r")
    ).where(F.col("_r") + F.col("_rho") >= 0)
    found = widened.select("_rho", _reach_box(F.col("_lat"), F.col("_r") + F.col("_rho"))[3].alias("_lvl")).distinct()
    out: dict[float, list[int]] = {float(x): [] for x in radii}
    for row in found.collect():
        out[float(row["_rho"])].append(int(row["_lvl"]))
    return {k: sorted(v) for k, v in out.items()}


def spot_cells(spots: DataFrame, lon: str, lat: str, levels: list[int], parts: int = 1) -> DataFrame:
    """Give each spot its one cell at every level in ``levels``, each cell cut into ``parts`` by ``parts``."""
    s = spots.where(
        F.col(lon).isNotNull() & F.col(lat).isNotNull() & ~F.isnan(F.col(lon)) & ~F.isnan(F.col(lat))
    )
    lat_c = canonical_lat(F.col(lat))
    lon_c = canonical_lon(F.col(lon), F.col(lat))
    per_level = []
    for lvl in levels:
        size = BASE_CELL_DEG * (4.0**lvl) / parts
        n = (FINEST_LON_CELLS >> (2 * lvl)) * parts
        per_level.append(
            F.struct(
                F.lit(lvl).alias("_lvl"),
                F.pmod(_lon_index(lon_c, F.lit(size)), F.lit(n).cast("long")).alias("_cx"),
                _lat_index(lat_c, F.lit(size)).alias("_cy"),
            )
        )
    return s.select("*", F.explode(F.array(*per_level)).alias("_cell")).select(
        "*", "_cell._lvl", "_cell._cx", "_cell._cy"
    ).drop("_cell")


def range_join(
    spots: DataFrame,
    towers: DataFrame,
    *,
    spot_lon: str = "lon",
    spot_lat: str = "lat",
    tower_lon: str = "tower_lon",
    tower_lat: str = "tower_lat",
    range_col: str = "range_m",
    keys: list[tuple[str, str]] | None = None,
    levels: list[int] | None = None,
    distance_col: str = "distance_m",
) -> DataFrame:
    """Every (spot, tower) pair where the spot lies within the tower's range.

    ``spots`` and ``towers`` must have disjoint column names; the result has
    all columns of both plus ``distance_col`` (haversine metres). ``keys``
    adds equality conditions (spot column, tower column), such as the radio.
    ``levels`` may be given when known, else they are read from the towers
    (a small aggregate of at most nine values).
    """
    overlap = set(spots.columns) & set(towers.columns)
    if overlap:
        raise ValueError(f"spot and tower columns overlap: {sorted(overlap)}")
    if levels is None:
        levels = tower_levels(towers, tower_lat, range_col, lon=tower_lon)
    if not levels:
        levels = [0]
    t = tower_cells(towers, tower_lon, tower_lat, range_col)
    s = spot_cells(spots, spot_lon, spot_lat, levels)
    t = t.withColumnRenamed("_lvl", "_t_lvl").withColumnRenamed("_cx", "_t_cx").withColumnRenamed("_cy", "_t_cy")
    cond = (
        (F.col("_lvl") == F.col("_t_lvl")) & (F.col("_cx") == F.col("_t_cx")) & (F.col("_cy") == F.col("_t_cy"))
    )
    for spot_key, tower_key in keys or []:
        cond = cond & (F.col(spot_key) == F.col(tower_key))
    d = haversine_m(F.col(spot_lon), F.col(spot_lat), F.col(tower_lon), F.col(tower_lat))
    joined = s.join(t, cond, "inner").select("*", d.alias(distance_col))
    hit = (F.col(distance_col) - F.col(range_col)) <= 0
    return joined.where(hit).drop("_lvl", "_cx", "_cy", "_t_lvl", "_t_cx", "_t_cy")


# The reach tests of a cell are settled in this many parts by as many.
PARTS = 4
# Open parts are cut into four by four again, up to so many parts along a cell, as long as more pairs than these are left to test.
FINEST_PARTS = 256
FEW_TESTS = 5_000_000
# The columns that name a part of a cell.
PLACE = ["_lvl", "_cx", "_cy"]


# The columns that name the cell a part belongs to.
CELL = ["_lvl", "_px", "_py"]


def _on_sphere(lon: Column, lat: Column, angle: Column) -> list[Column]:
    """A point on the unit sphere, and the sine and cosine of half an angle."""
    lon, lat = F.radians(lon), F.radians(lat)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat), F.sin(angle / 2), F.cos(angle / 2)]


def _occupied_parts(spot_parts: DataFrame, parts: int = PARTS) -> DataFrame:
    """The parts of cells that hold spots, with their cells, and as ``_part`` their middle and half diagonal on the sphere."""
    parent = [F.call_function("shiftright", F.col(c), F.lit(2)).alias(p) for c, p in (("_cx", "_px"), ("_cy", "_py"))]
    size = cell_size(F.col("_lvl")) / parts
    lat = F.lit(-90.0) + (F.col("_cy") + 0.5) * size
    # No parallel within the part is longer than this share of the equator.
    widest = F.least(F.lit(1.0), F.abs(F.cos(F.radians(lat))) + F.radians(size) / 2)
    half = 2 * F.asin(F.least(F.lit(1.0), F.sin(F.radians(size) / 4) * F.sqrt(1 + widest * widest))) + BOUND_SLACK_M / EARTH_RADIUS_M
    middle = _on_sphere(F.lit(-180.0) + (F.col("_cx") + 0.5) * size, lat, half)
    return spot_parts.select("_lvl", "_cx", "_cy").distinct().select("*", *parent, F.array(*middle).alias("_part"))


def _towers_on_sphere(towers: DataFrame) -> DataFrame:
    """Towers with their place and range on the sphere as ``_tower``."""
    angle = F.least(F.col("range_m") / EARTH_RADIUS_M, F.lit(math.pi))
    return towers.withColumn("_tower", F.array(*_on_sphere(F.col("tower_lon"), F.col("tower_lat"), angle)))


def _cells_in_reach(towers: DataFrame) -> DataFrame:
    """Towers with the cells that their reach touches, and as ``_tower`` their place and range on the sphere."""
    return tower_cells(_towers_on_sphere(towers), "tower_lon", "tower_lat", "range_m").withColumnsRenamed({"_cx": "_px", "_cy": "_py"})


def _parts_in_reach(spot_parts: DataFrame, towers: DataFrame) -> DataFrame:
    """(tower columns, _lvl, _cx, _cy, _whole): the parts of cells with spots that each tower's reach touches.

    ``_whole`` is true if the tower reaches all of the part. By the triangle inequality that holds when the distance
    to its middle plus its half diagonal is within the range.
    """
    return _parts_of_cells(_occupied_parts(spot_parts), _cells_in_reach(towers))


def _parts_of_cells(occupied: DataFrame, t: DataFrame) -> DataFrame:
    """As :func:`_parts_in_reach`, for towers that come with the cells to look at.

    Distances are compared as straight lines through the sphere, so that no pair needs a sine. With half the range a
    and half the half diagonal h, the part is touched up to the line of sin(a + h) and filled up to that of sin(a - h).
    """
    part, tower = ([F.col(c)[i] for i in range(5)] for c in ("_part", "_tower"))
    line = sum(((p - q) * (p - q) for p, q in zip(part[:3], tower[:3])), F.lit(0.0)) / 4
    outer, inner = tower[3] * part[4] + tower[4] * part[3], tower[3] * part[4] - tower[4] * part[3]
    around = tower[4] * part[4] - tower[3] * part[3] <= 0  # a + h goes past the far side of the globe
    touched = t.join(occupied, CELL).where(around | (line <= outer * outer))
    return touched.withColumn("_whole", (inner >= 0) & (line <= inner * inner)).drop("_px", "_py", "_part", "_tower")


def reached_one_by_one(spot_parts: DataFrame, edges: DataFrame) -> DataFrame:
    """Spots with the towers that reach them, of those that touch their part of a cell."""
    distance = haversine_m("lon", "lat", "tower_lon", "tower_lat")
    return spot_parts.join(edges, PLACE).where(distance - F.col("range_m") <= 0)


def settle_finer_parts(
    spot_parts: DataFrame, edges: DataFrame, closed: Callable[[DataFrame], DataFrame]
) -> tuple[list[tuple[DataFrame, DataFrame]], DataFrame, DataFrame]:
    """Cut the parts that towers touch without filling them into finer ones, while that saves many tests of single spots.

    Spots and towers that both get denser would otherwise be tested pair by pair along all edges of reach. ``closed``
    picks, from the towers that fill parts, the columns and values of what needs no further look there. Returns the
    spots and filling towers of each cut, to be joined by part, and the spots and towers that are left to test.
    """
    checkpoint = reliable_checkpoint(spot_parts.sparkSession)
    filled, parts = [], PARTS
    while parts < FINEST_PARTS:
        held = spot_parts.groupBy(*PLACE).agg(F.count("*").alias("_spots"))
        load = edges.groupBy(*PLACE).agg(F.count("*").alias("_towers")).join(held, PLACE)
        tests, rows = load.agg(F.sum(F.col("_spots") * F.col("_towers")), F.sum(F.col("_spots") + F.col("_towers"))).first()
        if (tests or 0) <= max(FEW_TESTS, 4 * (rows or 0)):
            break
        parts *= 4
        size, n = cell_size(F.col("_lvl")) / parts, lon_cells(F.col("_lvl")).cast("long") * parts
        x = F.pmod(_lon_index(canonical_lon(F.col("lon"), F.col("lat")), size), n)
        still = spot_parts.join(edges.select(*PLACE).distinct(), PLACE, "left_semi")
        spot_parts = checkpoint(still.withColumns({"_cx": x, "_cy": _lat_index(canonical_lat(F.col("lat")), size)}))
        towers = _towers_on_sphere(edges.drop("_whole")).withColumnsRenamed({"_cx": "_px", "_cy": "_py"})
        touched = checkpoint(_parts_of_cells(_occupied_parts(spot_parts, parts), towers))
        whole = touched.where("_whole")
        filled.append((spot_parts, whole))
        done = closed(whole)
        edges = touched.where("not _whole").join(done, done.columns, "left_anti")
    return filled, spot_parts, edges


def parts_touched(spots: DataFrame, towers: DataFrame, levels: list[int] | None = None) -> tuple[DataFrame, DataFrame]:
    """The spots with the parts of cells that they lie in, and the towers with the parts that they touch or fill.

    The second table is written to the checkpoint folder, since each use of this splits it into whole and other parts.
    """
    levels = levels or tower_levels(towers, "tower_lat", "range_m", lon="tower_lon") or [0]
    spot_parts = spot_cells(spots, "lon", "lat", levels, PARTS)
    return spot_parts, reliable_checkpoint(spots.sparkSession)(_parts_in_reach(spot_parts, towers))


def _widest_by_part(towers: DataFrame, by: list[str]) -> DataFrame:
    """Of the towers with the same ``by`` that stand in one part of a cell of their own level, the one with the widest range."""
    size = cell_size(F.col("_lvl")) / PARTS
    placed = towers.withColumn("_lvl", _reach_box(F.col("tower_lat"), F.col("range_m"))[3])
    x, y = F.floor(F.col("tower_lon") / size).alias("_x"), F.floor(F.col("tower_lat") / size).alias("_y")
    site = F.max(F.struct("range_m", "tower_lon", "tower_lat")).alias("_site")
    return placed.where(~F.isnan("range_m")).groupBy(*by, "_lvl", x, y).agg(site).select(*by, "_site.*")


def reached(spots: DataFrame, towers: DataFrame, by: list[str], levels: list[int] | None = None) -> DataFrame:
    """(by…, lon, lat): the spots that some tower with these values of ``by`` reaches. Rows may repeat.

    ``spots`` has lon and lat, ``towers`` has ``by``, tower_lon, tower_lat and range_m. Where one tower reaches a
    whole part of a cell, its spots are settled by an equi-join, however many towers overlap there. Only spots in
    parts that no tower with the same ``by`` fills are tested against single towers.

    Where towers stand close together, those with the widest range in their surroundings fill most parts. They go
    first. The others are then left out of all cells where no part is open, so their number hardly matters there.
    """
    checkpoint = reliable_checkpoint(spots.sparkSession)
    levels = levels or tower_levels(towers, "tower_lat", "range_m", lon="tower_lon") or [0]
    spot_parts = spot_cells(spots.select("lon", "lat"), "lon", "lat", levels, PARTS)
    occupied = checkpoint(_occupied_parts(spot_parts))
    first = _parts_of_cells(occupied, _cells_in_reach(_widest_by_part(towers, by)))
    first = checkpoint(first.where("_whole").select(*by, *PLACE).distinct())
    parts = first.join(occupied, PLACE).groupBy(*by, *CELL).agg(F.count("*").alias("_filled"))
    full = parts.join(occupied.groupBy(*CELL).agg(F.count("*").alias("_parts")), CELL).where("_filled = _parts")
    full = checkpoint(full.select(*by, *CELL))
    if full.count() <= BROADCAST_MAX_CELLS:
        full = F.broadcast(full)
    others = _cells_in_reach(towers).join(full, [*by, *CELL], "left_anti")
    touched = checkpoint(_parts_of_cells(occupied, others).join(first, [*by, *PLACE], "left_anti"))
    later = touched.where("_whole").select(*by, *PLACE).distinct()
    edges = touched.where("not _whole").join(later, [*by, *PLACE], "left_anti")
    found = spot_parts.join(first.unionByName(later), PLACE).select(*by, "lon", "lat")
    filled, spot_parts, edges = settle_finer_parts(spot_parts, edges, lambda whole: whole.select(*by, *PLACE).distinct())
    for finer, whole in filled:
        found = found.unionByName(finer.join(whole.select(*by, *PLACE).distinct(), PLACE).select(*by, "lon", "lat"))
    return found.unionByName(reached_one_by_one(spot_parts, edges).select(*by, "lon", "lat"))


def reach_counts(spots: DataFrame, towers: DataFrame, by: list[str], levels: list[int] | None = None) -> DataFrame:
    """(by…, lon, lat, n): numbers that add up to the sum of ``n`` over the towers that reach each spot.

    As :func:`reached`, but the towers that fill a part of a cell are added up once for all of its spots.
    """
    spot_parts, touched = parts_touched(spots.select("lon", "lat"), towers, levels)
    # Every tower counts, so nothing is closed by others.
    filled, last, edges = settle_finer_parts(spot_parts, touched.where("not _whole"), lambda whole: whole.select(*PLACE).limit(0))
    found = reached_one_by_one(last, edges).select(*by, "lon", "lat", "n")
    for placed, whole in [(spot_parts, touched.where("_whole")), *filled]:
        sums = whole.groupBy(*by, *PLACE).agg(F.sum("n").alias("n"))
        found = found.unionByName(placed.join(sums, PLACE).select(*by, "lon", "lat", "n"))
    return found


# Slack, in metres, added to every pruning test of the margin search so that
# rounding in the distance formula never drops the best cell.
BOUND_SLACK_M = 1.0

# Largest number of cell rows of one level sent whole to every task in the
# margin search (about 100 bytes each).
BROADCAST_MAX_CELLS = 100_000


def _finest_cell(lon: Column, lat: Column) -> tuple[Column, Column]:
    lat_c = canonical_lat(lat)
    lon_c = canonical_lon(lon, lat)
    x = F.pmod(_lon_index(lon_c, F.lit(BASE_CELL_DEG)), F.lit(FINEST_LON_CELLS).cast("long"))
    return x, _lat_index(lat_c, F.lit(BASE_CELL_DEG))


def _bounds(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Summarise sites or finer cells, at ``_at`` with a reach of ``_k`` from there, by the cells named in the rows."""
    size = cell_size(F.col("_lvl"))
    middle = {"_clon": F.lit(-180.0) + (F.col("_cx") + 0.5) * size, "_clat": F.least(F.lit(90.0), F.lit(-90.0) + (F.col("_cy") + 0.5) * size)}
    past = F.col("_range") - haversine_m(middle["_clon"], middle["_clat"], "_lon", "_lat")
    return rows.groupBy(*keys, "_lvl", "_cx", "_cy").agg(
        F.max(haversine_m(middle["_clon"], middle["_clat"], "_at_lon", "_at_lat") + F.col("_k")).alias("_k"),
        *[F.max_by(c, past).alias(c) for c in ("_lon", "_lat", "_range")],
    ).withColumns(middle)


def cell_bounds(
    sites: DataFrame, keys: list[str], checkpoint, lon: str = "lon", lat: str = "lat", range_col: str = "range_m"
) -> DataFrame:
    """Summarise sites per grid cell at every level, for bounding margins.

    For a cell with reference point c, ``_k`` is at least the largest
    ``distance(c, site) + range`` over its sites, so by the triangle
    inequality every site in the cell has margin at least
    ``distance(p, c) - _k`` from any point p. ``_lon``, ``_lat`` and
    ``_range`` are one real site of the cell (one reaching far past c), whose
    margin is an upper bound for the cell's best. Coarser cells are summarised
    from the finest ones, so the sites themselves are read once.
    """
    x, y = _finest_cell(F.col(lon), F.col(lat))
    site = {"_lon": F.col(lon), "_lat": F.col(lat), "_range": F.col(range_col), "_at_lon": F.col(lon), "_at_lat": F.col(lat), "_k": F.col(range_col)}
    rows = sites.select(*keys, F.lit(0).alias("_lvl"), x.alias("_cx"), y.alias("_cy"), *[c.alias(n) for n, c in site.items()])
    finest = checkpoint(_bounds(rows, keys))
    up = [F.call_function("shiftright", F.col(c), F.col("_up") * 2).alias(c) for c in ("_cx", "_cy")]
    above = finest.select("*", F.explode(F.sequence(F.lit(1), F.lit(LEVELS - 1))).alias("_up")).select(
        *keys, F.col("_up").alias("_lvl"), *up, "_lon", "_lat", "_range", F.col("_clon").alias("_at_lon"), F.col("_clat").alias("_at_lat"), "_k"
    )
    return finest.unionByName(checkpoint(_bounds(above, keys)))


def _small_levels(bounds: DataFrame) -> set[int]:
    """The levels with so few cells that they can be sent whole to every task."""
    return {row["_lvl"] for row in bounds.groupBy("_lvl").count().where(F.col("count") <= BROADCAST_MAX_CELLS).collect()}


def _cells_below(kept: DataFrame, bounds: DataFrame, lvl: int, keys: list[str], point: list[str], small: bool) -> DataFrame:
    """Replace each point's cells by their populated children at level ``lvl``.

    ``_lb`` is a lower bound of the margin of any site in the child, ``_m`` the margin of one of them. ``keys`` are
    compared if the points have them, else every point meets the cells of all keys. Other columns stay.
    """
    up = [F.call_function("shiftright", F.col(c), F.lit(2)).alias(p) for c, p in (("_cx", "_px"), ("_cy", "_py"))]
    children = bounds.where(F.col("_lvl") == lvl).select(
        *[F.col(k).alias(f"_s_{k}") for k in keys], *up, F.col("_cx").alias("_ccx"), F.col("_cy").alias("_ccy"),
        "_clon", "_clat", "_k", "_lon", "_lat", "_range",
    )
    cond = (F.col("_cx") == F.col("_px")) & (F.col("_cy") == F.col("_py"))
    for k in set(keys) & set(kept.columns):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_s_{k}"))
    lon, lat = point
    rest = [c for c in kept.columns if c not in (*keys, lon, lat, "_cx", "_cy")]
    # The distance to the far side of the globe can be NaN by rounding; such a cell stays.
    bound = F.nanvl(haversine_m(lon, lat, "_clon", "_clat") - F.col("_k"), F.lit(float("-inf")))
    return kept.join(F.broadcast(children) if small else children, cond).select(
        *[F.col(f"_s_{k}").alias(k) for k in keys], lon, lat, F.col("_ccx").alias("_cx"), F.col("_ccy").alias("_cy"),
        bound.alias("_lb"), (haversine_m(lon, lat, "_lon", "_lat") - F.col("_range")).alias("_m"), *rest,
    )


# From this level down, the search for a tower that reaches a spot ends where one is found; above, cells are only left out.
FIRST_TESTED_LEVEL = 4


def reach_index(towers: DataFrame, by: list[str]) -> tuple[DataFrame, DataFrame]:
    """The towers that can reach anything, and the bounds of their reach by cell, for :func:`find_reached`."""
    placed = [F.col(c).isNotNull() & ~F.isnan(c) for c in ("tower_lon", "tower_lat", "range_m")]
    usable = towers.where(placed[0] & placed[1] & placed[2] & (F.col("range_m") >= 0))
    return usable, cell_bounds(usable, by, reliable_checkpoint(towers.sparkSession), "tower_lon", "tower_lat")


def find_reached(spots: DataFrame, index: tuple[DataFrame, DataFrame], by: list[str]) -> DataFrame:
    """(by…, lon, lat) as :func:`reached`, for few different values of ``by``: each spot looks for one tower of each.

    The search goes down the grid. A cell is left out if none of its towers can reach the spot, and the search ends as
    soon as one tower does. So the work grows with the spots and with the towers, not with the pairs of both.
    """
    towers, bounds = index
    checkpoint = reliable_checkpoint(spots.sparkSession)
    small = _small_levels(bounds)
    top = F.lit(0).cast("long")
    left = spots.where("lon is not null and lat is not null and not isnan(lon) and not isnan(lat)").select("lon", "lat", top.alias("_cx"), top.alias("_cy"))
    found = None
    for lvl in range(LEVELS - 1, -1, -1):
        cells = _cells_below(left, bounds, lvl, by, ["lon", "lat"], lvl in small)
        cells = cells.where((F.col("_lb") <= BOUND_SLACK_M) | (F.col("_m") <= 0))
        if lvl > FIRST_TESTED_LEVEL:
            left = cells.drop("_lb", "_m")
            continue
        best = F.min(F.nanvl("_m", F.lit(float("inf")))).over(Window.partitionBy(*by, "lon", "lat"))
        cells = cells.withColumn("_best", best).where("_best > 0 or _best = _m")
        cells = checkpoint(cells.select(*by, "lon", "lat", "_cx", "_cy", (F.col("_best") <= 0).alias("_hit")))
        hits = cells.where("_hit").select(*by, "lon", "lat")
        found = hits if found is None else found.unionByName(hits)
        left = cells.where("not _hit").drop("_hit")
    x, y = _finest_cell(F.col("tower_lon"), F.col("tower_lat"))
    finest = towers.select(*[F.col(k).alias(f"_s_{k}") for k in by], "tower_lon", "tower_lat", "range_m", x.alias("_sx"), y.alias("_sy"))
    cond = (F.col("_cx") == F.col("_sx")) & (F.col("_cy") == F.col("_sy"))
    for k in by:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_s_{k}"))
    last = left.join(finest, cond).where(haversine_m("lon", "lat", "tower_lon", "tower_lat") - F.col("range_m") <= 0)
    return found.unionByName(last.select(*by, "lon", "lat").distinct())


def smallest_margin(
    points: DataFrame,
    sites: DataFrame,
    keys: list[str],
    checkpoint,
    lon: str = "lon",
    lat: str = "lat",
    range_col: str = "range_m",
) -> DataFrame:
    """(points' keys, lon, lat, margin_m): the smallest distance-minus-range to a site with the same keys.

    Exact branch and bound down the grid. Every point starts in the one
    cell of the top level; at each level its kept cells are replaced by
    their populated children, each child gets a lower bound on the margin
    of any site inside it and an upper bound from one real site, and a
    child survives only if its lower bound does not exceed the point's best
    upper bound so far. The cell holding the best site always survives, so
    the final join of kept finest cells with their sites finds the exact
    minimum. Each level is one equi-join on (keys, parent cell) and one
    window over the point; per point only the cells near its answer stay,
    so no point is paired with every site. Points with no site of their
    keys, or NaN coordinates, are absent; NaN margins are ignored.

    At the coarse levels nearly every point shares a few parent cells, so a
    shuffled join would send them all to one task. Levels with at most
    ``BROADCAST_MAX_CELLS`` populated cells are sent to the points instead.
    """
    point_cols = [*keys, lon, lat]
    bounds = cell_bounds(sites, keys, checkpoint, lon, lat, range_col)
    small = _small_levels(bounds)
    inf = F.lit(float("inf"))
    kept = points.where(~F.isnan(lon) & ~F.isnan(lat)).select(
        *point_cols, F.lit(0).cast("long").alias("_cx"), F.lit(0).cast("long").alias("_cy"), inf.alias("_ub")
    )
    per_point = Window.partitionBy(*point_cols)
    for lvl in range(LEVELS - 1, -1, -1):
        # What the level above already rules out isn't shuffled.
        cand = _cells_below(kept, bounds, lvl, keys, [lon, lat], lvl in small).where(F.col("_lb") <= F.col("_ub") + F.lit(BOUND_SLACK_M))
        ub = F.least(F.col("_ub"), F.min(F.when(~F.isnan("_m"), F.col("_m"))).over(per_point))
        cand = cand.select(*point_cols, "_cx", "_cy", "_lb", ub.alias("_ub"))
        kept = cand.where(F.col("_lb") <= F.col("_ub") + F.lit(BOUND_SLACK_M)).select(*point_cols, "_cx", "_cy", "_ub")
        # As long as cells are sent to the tasks, points stay where the first level put them.
        if lvl == 0 or lvl - 1 not in small:
            kept = checkpoint(kept)
    x0, y0 = _finest_cell(F.col(lon), F.col(lat))
    finest = sites.select(
        *[F.col(k).alias(f"_s_{k}") for k in keys],
        F.col(lon).alias("_s_lon"),
        F.col(lat).alias("_s_lat"),
        F.col(range_col).alias("_s_range"),
        x0.alias("_sx"),
        y0.alias("_sy"),
    )
    cond = (F.col("_cx") == F.col("_sx")) & (F.col("_cy") == F.col("_sy"))
    for k in keys:
        cond = cond & (F.col(k) == F.col(f"_s_{k}"))
    margin = haversine_m(F.col(lon), F.col(lat), F.col("_s_lon"), F.col("_s_lat")) - F.col("_s_range")
    pairs = kept.join(finest, cond, "inner").select(*point_cols, margin.alias("margin_m"))
    return pairs.where(~F.isnan("margin_m")).groupBy(*point_cols).agg(F.min("margin_m").alias("margin_m"))
