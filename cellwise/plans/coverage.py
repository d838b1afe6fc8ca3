"""Coverage jobs: which radio types reach each spot, and views built on that."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.operators import coverage as cov
from cellwise.operators import area_share, planning
from cellwise.operators.coverage_refresh import refresh_coverage as update_coverage
from cellwise.operators.coverage_refresh import write_coverage
from cellwise.operators.spatial import range_join as grid_range_join
from cellwise.operators.towers import TOWER_KEY
from cellwise.runtime import reliable_checkpoint, scratch_path
from cellwise.sources.files import render_rows
from cellwise.sources.spots import BERLIN
from cellwise.sources.spots import random_spots as make_random_spots
from cellwise.sources.spots import read_spots as read_spot_table
from cellwise.sources.tables import read_table, table_path
from cellwise.sources.towers import read_towers


def _towers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_towers(spark, table_path(data_dir, "cell_towers"))


def _spots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_spot_table(spark, table_path(data_dir, "spots"))


def spot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every distinct spot, whether any GSM, UMTS and LTE tower reaches it (all carriers)."""
    return cov.spot_coverage(_towers(spark, data_dir), _spots(spark, data_dir))


def range_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (spot, tower) pair with the spot inside the tower's own range, all radios."""
    towers = _towers(spark, data_dir).select(
        "radio", "mnc", "cell_id", F.col("lon").alias("tower_lon"), F.col("lat").alias("tower_lat"), "range_m"
    )
    pairs = grid_range_join(_spots(spark, data_dir).select("spot_id", "lon", "lat"), towers)
    return pairs.select("spot_id", "radio", "mnc", "cell_id", "tower_lon", "tower_lat", "range_m", "distance_m")


def refresh_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coverage written from one tower export, brought up to date with the later one."""
    folder = scratch_path(spark, "coverage")
    write_coverage(_towers(spark, data_dir), _spots(spark, data_dir), f"{folder}/earlier")
    later = read_towers(spark, table_path(data_dir, "cell_towers_later"))
    return update_coverage(f"{folder}/earlier", later, f"{folder}/later")


def radio_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every distinct spot, whether any LTE tower reaches it."""
    return cov.radio_coverage(_towers(spark, data_dir), _spots(spark, data_dir), "LTE")


def coverage_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spots that each radio gained and lost between the earlier and the later tower export."""
    later = read_towers(spark, table_path(data_dir, "cell_towers_later"))
    return cov.coverage_change(_towers(spark, data_dir), later, _spots(spark, data_dir))


def coverage_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every carrier and distinct spot, whether its GSM, UMTS and LTE towers reach it."""
    return cov.coverage_by_carrier(_towers(spark, data_dir), _spots(spark, data_dir))


def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct spots counted by their combination of coverage flags."""
    return cov.coverage_summary(spot_coverage(spark, data_dir))


def towers_in_range_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every distinct spot, how many GSM, UMTS and LTE tower rows reach it."""
    return cov.towers_in_range_counts(_towers(spark, data_dir), _spots(spark, data_dir))


def nearest_tower_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every distinct spot and radio, the smallest distance minus range over its towers."""
    return cov.nearest_tower_margin(
        _towers(spark, data_dir), _spots(spark, data_dir), checkpoint=reliable_checkpoint(spark)
    )


def coverage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct spots each radio reached at the midpoint of the towers' creation span, now, and gained since.

    The cutoff is the middle of the earliest and latest creation time in the
    table (one small aggregate); towers created by then form the earlier
    network.
    """
    raw = read_table(spark, data_dir, "cell_towers").select(
        "radio", "mnc", "lon", "lat", "range_m", "created"
    )
    span = raw.agg(F.min(F.unix_micros("created")).alias("lo"), F.max(F.unix_micros("created")).alias("hi")).first()
    if span["lo"] is None:
        cutoff = F.lit(None).cast("timestamp")
    else:
        cutoff = F.timestamp_micros(F.lit((span["lo"] + span["hi"]) // 2))
    return cov.coverage_growth(raw, _spots(spark, data_dir), F.col("created") <= cutoff)


def carrier_coverage_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every carrier, the distinct spots its GSM, UMTS, LTE or any towers reach."""
    return cov.carrier_coverage_share(_towers(spark, data_dir), _spots(spark, data_dir))


def area_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every carrier area, its eligible tower rows and the distinct spots they reach."""
    towers = read_table(spark, data_dir, "cell_towers").select("radio", "mcc", "mnc", "area", "lon", "lat", "range_m")
    return cov.area_reach(towers, _spots(spark, data_dir))


def dead_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct spots no GSM, UMTS or LTE tower reaches."""
    return cov.dead_spots(_towers(spark, data_dir), _spots(spark, data_dir))


def covered_area_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of the default city box that each carrier covers with GSM, UMTS and LTE, to within 0.01."""
    towers = read_table(spark, data_dir, "cell_towers").select("mnc", "radio", "lon", "lat", "range_m")
    return area_share.covered_share(cov.eligible_towers(towers), ["mnc", "radio"], BERLIN)


def tower_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The towers whose failure would open dead spots, with the number of spots that depend on each."""
    towers = read_table(spark, data_dir, "cell_towers").select(*TOWER_KEY, "lon", "lat", "range_m")
    return planning.tower_outage_impact(towers, _spots(spark, data_dir))


def lte_rollout_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 100 GSM and UMTS towers to upgrade to LTE, in the order in which they close most gaps."""
    towers = read_table(spark, data_dir, "cell_towers").select(*TOWER_KEY, "lon", "lat", "range_m")
    return planning.upgrade_plan(towers, _spots(spark, data_dir))


def new_tower_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead spots to build towers on, each reaching 5 km, so that every dead spot gets coverage."""
    towers = read_table(spark, data_dir, "cell_towers").select(*TOWER_KEY, "lon", "lat", "range_m")
    return planning.new_tower_sites(towers, _spots(spark, data_dir))


def render_coverage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coverage result as the comma-separated lines printed without an output path."""
    return render_rows(spot_coverage(spark, data_dir))


def read_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spots to check as (spot_id, lon, lat), repeated coordinates kept."""
    return _spots(spark, data_dir)


def random_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniform stand-in coordinates in the default box, one per spot row, from seed 0."""
    return make_random_spots(_spots(spark, data_dir).select("spot_id"), seed=0)


# Reference statements in DuckDB SQL over the same tables: a full cross
# product of distinct spots and eligible towers with the haversine test.
_PAIRS = """
s AS (SELECT DISTINCT lon, lat FROM spots),
t AS (SELECT radio, mnc, mcc, area, lon AS tlon, lat AS tlat, range_m FROM cell_towers
      WHERE radio IN ('GSM', 'UMTS', 'LTE')),
a AS (SELECT s.lon, s.lat, t.*,
             sin(radians(t.tlat - s.lat) / 2) * sin(radians(t.tlat - s.lat) / 2)
             + cos(radians(s.lat)) * cos(radians(t.tlat))
               * sin(radians(t.tlon - s.lon) / 2) * sin(radians(t.tlon - s.lon) / 2) AS h
      FROM s CROSS JOIN t),
p AS (SELECT *, 6371000.0 * 2 * atan2(sqrt(h), sqrt(1 - h)) - range_m AS margin FROM a)
"""

SPOT_COVERAGE_SQL = "WITH " + _PAIRS + """
SELECT lon, lat,
       CAST(max(CASE WHEN radio = 'GSM' AND margin <= 0 THEN 1 ELSE 0 END) AS INT) AS gsm,
       CAST(max(CASE WHEN radio = 'UMTS' AND margin <= 0 THEN 1 ELSE 0 END) AS INT) AS umts,
       CAST(max(CASE WHEN radio = 'LTE' AND margin <= 0 THEN 1 ELSE 0 END) AS INT) AS lte
FROM p GROUP BY lon, lat
"""

COVERAGE_GROWTH_SQL = """
WITH s AS (SELECT DISTINCT lon, lat FROM spots),
b AS (SELECT (min(epoch_us(created)) + max(epoch_us(created))) // 2 AS cut FROM cell_towers),
t AS (SELECT radio, lon AS tlon, lat AS tlat, range_m, epoch_us(created) <= (SELECT cut FROM b) AS early
      FROM cell_towers WHERE radio IN ('GSM', 'UMTS', 'LTE')),
a AS (SELECT s.lon, s.lat, t.*,
             sin(radians(t.tlat - s.lat) / 2) * sin(radians(t.tlat - s.lat) / 2)
             + cos(radians(s.lat)) * cos(radians(t.tlat))
               * sin(radians(t.tlon - s.lon) / 2) * sin(radians(t.tlon - s.lon) / 2) AS h
      FROM s CROSS JOIN t),
p AS (SELECT *, 6371000.0 * 2 * atan2(sqrt(h), sqrt(1 - h)) - range_m AS margin FROM a),
c AS (SELECT radio, lon, lat, bool_or(margin <= 0 AND early) AS before FROM p WHERE margin <= 0 GROUP BY 1, 2, 3),
r AS (SELECT radio, count(*) AS now, count(*) FILTER (WHERE before) AS before FROM c GROUP BY 1),
k AS (SELECT unnest(['GSM', 'UMTS', 'LTE']) AS radio)
SELECT k.radio, (SELECT count(*) FROM s) AS n_spots,
       coalesce(r.before, 0) AS covered_at_cutoff, coalesce(r.now, 0) AS covered_now,
       coalesce(r.now, 0) - coalesce(r.before, 0) AS gained
FROM k LEFT JOIN r ON r.radio = k.radio
"""

DEAD_SPOTS_SQL = "WITH " + _PAIRS + """
SELECT lon, lat FROM p GROUP BY lon, lat HAVING NOT bool_or(margin <= 0)
"""

COVERAGE_SUMMARY_SQL = "WITH " + _PAIRS + """,
c AS (SELECT lon, lat,
             max(CASE WHEN radio = 'GSM' AND margin <= 0 THEN 1 ELSE 0 END) AS gsm,
             max(CASE WHEN radio = 'UMTS' AND margin <= 0 THEN 1 ELSE 0 END) AS umts,
             max(CASE WHEN radio = 'LTE' AND margin <= 0 THEN 1 ELSE 0 END) AS lte
      FROM p GROUP BY lon, lat)
SELECT CAST(gsm AS INT) AS gsm, CAST(umts AS INT) AS umts, CAST(lte AS INT) AS lte, count(*) AS n_spots
FROM c GROUP BY 1, 2, 3
"""

RADIO_COVERAGE_SQL = """
WITH s AS (SELECT DISTINCT lon, lat FROM spots),
t AS (SELECT lon AS tlon, lat AS tlat, range_m FROM cell_towers WHERE radio = 'LTE'),
a AS (SELECT s.lon, s.lat, t.range_m,
             sin(radians(t.tlat - s.lat) / 2) * sin(radians(t.tlat - s.lat) / 2)
             + cos(radians(s.lat)) * cos(radians(t.tlat))
               * sin(radians(t.tlon - s.lon) / 2) * sin(radians(t.tlon - s.lon) / 2) AS h
      FROM s CROSS JOIN t)
SELECT s.lon, s.lat, coalesce(bool_or(6371000.0 * 2 * atan2(sqrt(a.h), sqrt(1 - a.h)) - a.range_m <= 0), false) AS covered
FROM s LEFT JOIN a ON s.lon = a.lon AND s.lat = a.lat
GROUP BY s.lon, s.lat
"""

TOWERS_IN_RANGE_COUNTS_SQL = "WITH " + _PAIRS + """
SELECT lon, lat,
       CAST(sum(CASE WHEN radio = 'GSM' AND margin <= 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_gsm,
       CAST(sum(CASE WHEN radio = 'UMTS' AND margin <= 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_umts,
       CAST(sum(CASE WHEN radio = 'LTE' AND margin <= 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_lte
FROM p GROUP BY lon, lat
"""

COVERAGE_BY_CARRIER_SQL = "WITH " + _PAIRS + """,
m AS (SELECT DISTINCT mnc FROM t),
hits AS (SELECT mnc, lon, lat,
                max(CASE WHEN radio = 'GSM' AND margin <= 0 THEN 1 ELSE 0 END) AS gsm,
                max(CASE WHEN radio = 'UMTS' AND margin <= 0 THEN 1 ELSE 0 END) AS umts,
                max(CASE WHEN radio = 'LTE' AND margin <= 0 THEN 1 ELSE 0 END) AS lte
         FROM p GROUP BY mnc, lon, lat)
SELECT m.mnc, s.lon, s.lat,
       CAST(coalesce(h.gsm, 0) AS INT) AS gsm, CAST(coalesce(h.umts, 0) AS INT) AS umts,
       CAST(coalesce(h.lte, 0) AS INT) AS lte
FROM m CROSS JOIN s LEFT JOIN hits h ON h.mnc = m.mnc AND h.lon = s.lon AND h.lat = s.lat
"""

CARRIER_COVERAGE_SHARE_SQL = "WITH " + _PAIRS + """,
per AS (SELECT mnc, lon, lat,
               max(CASE WHEN radio = 'GSM' AND margin <= 0 THEN 1 ELSE 0 END) AS gsm,
               max(CASE WHEN radio = 'UMTS' AND margin <= 0 THEN 1 ELSE 0 END) AS umts,
               max(CASE WHEN radio = 'LTE' AND margin <= 0 THEN 1 ELSE 0 END) AS lte
        FROM p GROUP BY mnc, lon, lat)
SELECT mnc, (SELECT count(*) FROM s) AS n_spots,
       CAST(sum(gsm) AS BIGINT) AS gsm_spots, CAST(sum(umts) AS BIGINT) AS umts_spots,
       CAST(sum(lte) AS BIGINT) AS lte_spots, CAST(sum(greatest(gsm, umts, lte)) AS BIGINT) AS any_spots
FROM per GROUP BY mnc
"""

AREA_REACH_SQL = "WITH " + _PAIRS + """,
n AS (SELECT mcc, mnc, area, count(*) AS n_towers FROM t GROUP BY 1, 2, 3),
r AS (SELECT mcc, mnc, area, count(DISTINCT (lon, lat)) AS n_spots FROM p WHERE margin <= 0 GROUP BY 1, 2, 3)
SELECT n.mcc, n.mnc, n.area, n.n_towers, CAST(coalesce(r.n_spots, 0) AS BIGINT) AS n_spots
FROM n LEFT JOIN r USING (mcc, mnc, area)
"""

NEAREST_TOWER_MARGIN_SQL = "WITH " + _PAIRS + """,
radios AS (SELECT unnest(['GSM', 'UMTS', 'LTE']) AS radio),
best AS (SELECT lon, lat, radio, min(margin) AS margin_m FROM p WHERE NOT isnan(margin) GROUP BY 1, 2, 3)
SELECT s.lon, s.lat, radios.radio, best.margin_m
FROM s CROSS JOIN radios LEFT JOIN best ON best.lon = s.lon AND best.lat = s.lat AND best.radio = radios.radio
"""

RANGE_JOIN_SQL = """
WITH a AS (SELECT s.spot_id, s.lon, s.lat, t.radio, t.mnc, t.cell_id, t.lon AS tower_lon, t.lat AS tower_lat, t.range_m,
                  sin(radians(t.lat - s.lat) / 2) * sin(radians(t.lat - s.lat) / 2)
                  + cos(radians(s.lat)) * cos(radians(t.lat))
                    * sin(radians(t.lon - s.lon) / 2) * sin(radians(t.lon - s.lon) / 2) AS h
           FROM spots s CROSS JOIN cell_towers t),
d AS (SELECT *, 6371000.0 * 2 * atan2(sqrt(h), sqrt(1 - h)) AS distance_m FROM a)
SELECT spot_id, radio, mnc, cell_id, tower_lon, tower_lat, range_m, distance_m
FROM d WHERE distance_m - range_m <= 0
"""

READ_SPOTS_SQL = "SELECT spot_id, lon, lat FROM spots"
