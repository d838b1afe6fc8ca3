"""Distances on degrees: great-circle metres and planar degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used by the coverage jobs.
EARTH_RADIUS_M = 6371000.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lon1, lat1, lon2, lat2) -> Column:
    """Great-circle distance in metres between two points given in degrees.

    a = sin²(Δlat/2) + cos(lat1)·cos(lat2)·sin²(Δlon/2),
    d = R · 2 · atan2(√a, √(1−a)).
    """
    lon1, lat1, lon2, lat2 = map(_col, (lon1, lat1, lon2, lat2))
    half_dlat = F.radians(lat2 - lat1) / 2
    half_dlon = F.radians(lon2 - lon1) / 2
    s_lat = F.sin(half_dlat)
    s_lon = F.sin(half_dlon)
    a = s_lat * s_lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * s_lon * s_lon
    return F.lit(EARTH_RADIUS_M) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def euclidean(x1, y1, x2, y2) -> Column:
    """Planar distance on raw degrees, with no wrap at ±180°."""
    x1, y1, x2, y2 = map(_col, (x1, y1, x2, y2))
    dx = x1 - x2
    dy = y1 - y2
    return F.sqrt(dx * dx + dy * dy)


def margin_m(distance_m, range_m) -> Column:
    """How far a point lies outside a tower's range (negative: inside)."""
    return _col(distance_m) - _col(range_m)


def in_range(distance_m, range_m) -> Column:
    """True when distance minus range is at most zero.

    Written as a subtraction on purpose: a NaN distance or range gives a NaN
    margin, and ``NaN <= 0`` is false, so NaN never counts as in range.
    """
    return margin_m(distance_m, range_m) <= 0
