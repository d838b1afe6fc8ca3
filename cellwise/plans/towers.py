"""Tower table jobs: reading, validation, merging re-exports and inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwise.operators import towers as ops
from cellwise.runtime import scratch_path
from cellwise.sources.tables import read_table, table_path
from cellwise.sources.towers import read_towers as read_tower_export


def read_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six columns both tower jobs use, failing on a null required field."""
    return read_tower_export(spark, table_path(data_dir, "cell_towers"))


def validate_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tower rows the jobs would misread, one row per failed check."""
    return ops.validate_towers(read_table(spark, data_dir, "cell_towers"))


def latest_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per tower from repeated exports."""
    return ops.latest_towers(read_table(spark, data_dir, "cell_towers"))


def latest_towers_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged table of the earlier export, written, with the later export merged into it and written again."""
    root = scratch_path(spark, "towers")
    latest_towers(spark, data_dir).write.parquet(f"{root}/merged-1")
    merged = ops.merge_towers(spark.read.parquet(f"{root}/merged-1"), read_table(spark, data_dir, "cell_towers_later"))
    merged.write.parquet(f"{root}/merged-2")
    return spark.read.parquet(f"{root}/merged-2")


def tower_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Towers added, gone, moved or given another range between the earlier and the later export."""
    return ops.tower_changes(read_table(spark, data_dir, "cell_towers"), read_table(spark, data_dir, "cell_towers_later"))


def clean_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tower rows fit for the coverage and clustering jobs; the others are written beside them with their reasons."""
    root = scratch_path(spark, "clean-towers")
    ops.write_split(read_table(spark, data_dir, "cell_towers"), f"{root}/clean", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/clean")


def towers_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct cells and per-radio rows for every carrier area."""
    return ops.towers_per_area(read_table(spark, data_dir, "cell_towers"))


READ_TOWERS_SQL = "SELECT radio, mnc, cell_id, lon, lat, range_m FROM cell_towers"

# NaN is tested through its text form: the Parquet reader of some DuckDB
# versions drops NaN rows when isnan() is pushed into the scan.
VALIDATE_TOWERS_SQL = """
WITH c AS (
  SELECT radio, mcc, mnc, area, cell_id, lon, lat, range_m,
         [CASE WHEN radio IS NULL OR radio NOT IN ('GSM', 'UMTS', 'LTE', 'CDMA', 'NR') THEN 'bad_radio' END,
          CASE WHEN lat IS NULL OR lower(CAST(lat AS VARCHAR)) = 'nan' OR lat < -90 OR lat > 90 THEN 'bad_lat' END,
          CASE WHEN lon IS NULL OR lower(CAST(lon AS VARCHAR)) = 'nan' OR lon < -180 OR lon > 180 THEN 'bad_lon' END,
          CASE WHEN lower(CAST(range_m AS VARCHAR)) = 'nan' OR range_m < 0 THEN 'bad_range' END] AS rs
  FROM cell_towers)
SELECT radio, mcc, mnc, area, cell_id, lon, lat, range_m, reason
FROM (SELECT *, unnest(rs) AS reason FROM c) WHERE reason IS NOT NULL
"""

TOWERS_PER_AREA_SQL = """
SELECT mcc, mnc, area, count(*) AS n_rows,
       count(DISTINCT (radio, cell_id)) FILTER (WHERE radio IS NOT NULL AND cell_id IS NOT NULL) AS n_cells,
       count(*) FILTER (WHERE radio = 'GSM') AS n_gsm,
       count(*) FILTER (WHERE radio = 'UMTS') AS n_umts,
       count(*) FILTER (WHERE radio = 'LTE') AS n_lte
FROM cell_towers GROUP BY mcc, mnc, area
"""

_CURRENT_TOWERS = """
SELECT radio, mcc, mnc, area, cell_id, lon, lat, range_m FROM {table}
QUALIFY row_number() OVER (PARTITION BY radio, mcc, mnc, area, cell_id
  ORDER BY updated DESC NULLS LAST, samples DESC NULLS LAST, lon DESC, lat DESC, range_m DESC) = 1
"""

TOWER_CHANGES_SQL = f"""
WITH a AS ({_CURRENT_TOWERS.format(table="cell_towers")}), b AS ({_CURRENT_TOWERS.format(table="cell_towers_later")}),
j AS (SELECT coalesce(a.radio, b.radio) AS radio, coalesce(a.mcc, b.mcc) AS mcc, coalesce(a.mnc, b.mnc) AS mnc,
             coalesce(a.area, b.area) AS area, coalesce(a.cell_id, b.cell_id) AS cell_id,
             CASE WHEN a.radio IS NULL THEN 'added' WHEN b.radio IS NULL THEN 'gone'
                  WHEN a.lon <> b.lon OR a.lat <> b.lat OR a.range_m <> b.range_m THEN 'changed' END AS change,
             pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2) AS h,
             a.range_m AS range_before, b.range_m AS range_after
      FROM a FULL JOIN b ON a.radio = b.radio AND a.mcc = b.mcc AND a.mnc = b.mnc AND a.area = b.area AND a.cell_id = b.cell_id)
SELECT radio, mcc, mnc, area, cell_id, change,
       CASE WHEN change = 'changed' THEN 2 * 6371000.0 * atan2(sqrt(h), sqrt(1 - h)) END AS moved_m, range_before, range_after
FROM j WHERE change IS NOT NULL
"""
