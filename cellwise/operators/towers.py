"""Tower table operators: carrier and radio filters, points, inventory and merging."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwise.functions.geo import haversine_m

# Radio types the coverage jobs distinguish, compared exactly.
COVERAGE_RADIOS = ("GSM", "UMTS", "LTE")

# Radio types a clean export may hold.
KNOWN_RADIOS = ("GSM", "UMTS", "LTE", "CDMA", "NR")

# A tower is identified by these columns in repeated exports.
TOWER_KEY = ["radio", "mcc", "mnc", "area", "cell_id"]


def filter_carriers(towers: DataFrame, mncs: Iterable[int] = ()) -> DataFrame:
    """Keep towers of the listed network codes; an empty list keeps all."""
    mncs = [int(m) for m in mncs]
    return towers.where(F.col("mnc").isin(mncs)) if mncs else towers


def filter_radio(towers: DataFrame, radios: Iterable[str], exclude: bool = False) -> DataFrame:
    """Keep (or drop) towers whose radio is exactly one of ``radios``."""
    cond = F.col("radio").isin(list(radios))
    return towers.where(~cond if exclude else cond)


def tower_points(towers: DataFrame, with_id: bool = False) -> DataFrame:
    """Project towers to points (lon, lat), or to centres named by cell id."""
    if with_id:
        return towers.select(F.col("cell_id").alias("centroid_id"), "lon", "lat")
    return towers.select("lon", "lat")


def usable_range() -> F.Column:
    """A range that can reach anything: not NaN and not negative."""
    return ~F.isnan("range_m") & (F.col("range_m") >= 0)


def reach_sites(towers: DataFrame, by: list[str]) -> DataFrame:
    """Collapse towers to one row per (by…, lon, lat) holding the largest usable range.

    Reach only grows with the range, so for yes/no coverage the largest range
    at a position decides. Repeated rows and re-exports collapse here, before
    any join, with map-side partial aggregation.
    """
    return (
        towers.where(usable_range())
        .groupBy(*by, "lon", "lat")
        .agg(F.max("range_m").alias("range_m"))
    )


def weighted_sites(towers: DataFrame, by: list[str]) -> DataFrame:
    """Collapse towers to distinct (by…, lon, lat, range_m) with their row count ``n``."""
    return towers.where(usable_range()).groupBy(*by, "lon", "lat", "range_m").agg(F.count("*").alias("n"))


def towers_per_area(towers: DataFrame) -> DataFrame:
    """Rows, distinct (radio, cell_id) cells and per-radio rows for each carrier area."""
    counts = towers.groupBy("mcc", "mnc", "area").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("radio") == "GSM").alias("n_gsm"),
        F.count_if(F.col("radio") == "UMTS").alias("n_umts"),
        F.count_if(F.col("radio") == "LTE").alias("n_lte"),
    )
    # Distinct cells: first collapse to distinct (area, radio, cell_id) so the
    # second aggregate only counts keys, which partial aggregation keeps small.
    cells = (
        towers.select("mcc", "mnc", "area", "radio", "cell_id")
        .where(F.col("radio").isNotNull() & F.col("cell_id").isNotNull())
        .distinct()
        .groupBy("mcc", "mnc", "area")
        .agg(F.count("*").alias("n_cells"))
    )
    return counts.join(cells, ["mcc", "mnc", "area"], "left").select(
        "mcc",
        "mnc",
        "area",
        "n_rows",
        F.coalesce("n_cells", F.lit(0)).cast("long").alias("n_cells"),
        F.col("n_gsm").cast("long").alias("n_gsm"),
        F.col("n_umts").cast("long").alias("n_umts"),
        F.col("n_lte").cast("long").alias("n_lte"),
    )


# Checks a tower row must pass before the coverage and clustering jobs read it,
# in the order reported.
def tower_problems() -> list[tuple[str, F.Column]]:
    return [
        ("bad_radio", ~F.coalesce(F.col("radio").isin(list(KNOWN_RADIOS)), F.lit(False))),
        ("bad_lat", ~F.coalesce(F.col("lat").between(-90.0, 90.0), F.lit(False))),
        ("bad_lon", ~F.coalesce(F.col("lon").between(-180.0, 180.0), F.lit(False))),
        ("bad_range", F.coalesce(F.isnan("range_m") | (F.col("range_m") < 0), F.lit(False))),
    ]


VALIDATION_COLUMNS = ["radio", "mcc", "mnc", "area", "cell_id", "lon", "lat", "range_m"]


def validate_towers(towers: DataFrame) -> DataFrame:
    """One row per failed check of every tower row: its columns and the reason.

    A row failing two checks gives two rows; rows passing all give none.
    Implemented as one pass: the failing reasons of a row form an array that
    is exploded, so clean rows produce nothing.
    """
    problems = tower_problems()
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in problems]),
        lambda x: x.isNotNull(),
    )
    return towers.select(*VALIDATION_COLUMNS, F.explode(reasons).alias("reason"))


def clean_towers(towers: DataFrame) -> DataFrame:
    """The rows that pass every check of :func:`validate_towers`."""
    ok = None
    for _, cond in tower_problems():
        ok = ~cond if ok is None else (ok & ~cond)
    return towers.where(ok)


def latest_towers(towers: DataFrame) -> DataFrame:
    """One current row per tower: the row with the greatest ``updated``.

    Null ``updated`` is older than any time; ties go to the greatest
    ``samples`` (null lowest). ``n_rows`` counts the input rows of the tower.
    Implemented as one aggregate with ``max_by`` over a struct of the order
    keys, so every tower is reduced map-side before the shuffle and a tower
    with very many re-exports never gathers its rows in one place.
    """
    order = F.struct(
        F.col("updated").isNotNull().alias("has_updated"),
        F.col("updated"),
        F.col("samples").isNotNull().alias("has_samples"),
        F.col("samples"),
    )
    cols = [c for c in towers.columns if c not in TOWER_KEY and c != "n_rows"]
    row = F.struct(*[F.col(c) for c in cols])
    weight = F.col("n_rows") if "n_rows" in towers.columns else F.lit(1).cast("long")
    agg = towers.groupBy(*TOWER_KEY).agg(
        F.max_by(row, order).alias("_row"),
        F.sum(weight).alias("n_rows"),
    )
    return agg.select(*TOWER_KEY, *[F.col(f"_row.{c}").alias(c) for c in cols], F.col("n_rows").cast("long"))


def merge_towers(merged: DataFrame, export: DataFrame) -> DataFrame:
    """Merge another export into a table made by :func:`latest_towers`.

    The result is that of :func:`latest_towers` over the rows of all exports, in whatever order they come.
    """
    return latest_towers(merged.unionByName(export.withColumn("n_rows", F.lit(1).cast("long"))))


def tower_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """(radio, mcc, mnc, area, cell_id, change, moved_m, range_before, range_after): towers that differ between two exports.

    A tower's last updated row counts in each export, ties going to more samples, then to the greater position and
    range. ``change`` is added, gone or changed; ``moved_m`` is null unless changed. Both exports go through one
    aggregate, so each tower is reduced before the shuffle and no join is needed.
    """
    current = F.struct("updated", "samples", "lon", "lat", "range_m")
    none = F.lit(None)
    columns = [*TOWER_KEY, "updated", "samples", "lon", "lat", "range_m"]
    rows = before.select(*columns, F.lit(False).alias("_later")).unionByName(after.select(*columns, F.lit(True).alias("_later")))
    both = rows.groupBy(*TOWER_KEY).agg(
        F.max(F.when(~F.col("_later"), current)).alias("old"), F.max(F.when(F.col("_later"), current)).alias("new")
    )
    stayed = F.col("old.lon").eqNullSafe(F.col("new.lon")) & F.col("old.lat").eqNullSafe(F.col("new.lat"))
    same = stayed & F.col("old.range_m").eqNullSafe(F.col("new.range_m"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "gone").when(~same, "changed")
    moved = F.when(stayed, 0.0).otherwise(haversine_m("old.lon", "old.lat", "new.lon", "new.lat"))
    return both.withColumn("change", change).where("change is not null").select(
        *TOWER_KEY, "change", F.when(F.col("change") == "changed", moved).otherwise(none).alias("moved_m"),
        F.col("old.range_m").alias("range_before"), F.col("new.range_m").alias("range_after"),
    )


def write_split(towers: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write the rows that pass every check, and apart from them the others, once each, with all their ``reasons``."""
    clean_towers(towers).write.parquet(clean_path)
    reasons = F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in tower_problems()]))
    towers.withColumn("reasons", reasons).where(F.size("reasons") > 0).write.parquet(quarantine_path)


def seed_candidates(towers: DataFrame) -> DataFrame:
    """LTE rows (exact radio), repeated rows included: the k-means seeds."""
    return towers.where(F.col("radio") == "LTE")


def cluster_points(towers: DataFrame) -> DataFrame:
    """Every row that is not exactly 'LTE', repeated rows included."""
    return towers.where(~(F.col("radio") == "LTE") | F.col("radio").isNull())


__all__ = [
    "COVERAGE_RADIOS",
    "KNOWN_RADIOS",
    "filter_carriers",
    "filter_radio",
    "tower_points",
    "reach_sites",
    "weighted_sites",
    "towers_per_area",
    "validate_towers",
    "clean_towers",
    "latest_towers",
    "merge_towers",
    "tower_changes",
    "write_split",
]
