"""Radio coverage of spots: which GSM, UMTS and LTE towers reach each location.

All coverage questions share one plan shape:

1. collapse spots to distinct (lon, lat) — repeated coordinates, however hot,
   are reduced map-side before any shuffle;
2. collapse towers to reach sites (largest usable range per position and
   radio, or per carrier too) — the reach test only grows with the range;
3. :func:`cellwise.operators.spatial.find_reached` finds the reached spots: each
   looks down the grid for one tower that reaches it. With very many groups of
   towers, :func:`cellwise.operators.spatial.reached` settles parts of cells;
4. one aggregate per spot turns them into flags or counts; spots out of reach
   enter that same aggregate as zero rows through a union, so no outer join
   is needed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwise.operators.spatial import find_reached, reach_counts, reach_index, reached, smallest_margin, tower_levels
from cellwise.runtime import reliable_checkpoint
from cellwise.operators.towers import (
    COVERAGE_RADIOS,
    filter_carriers,
    filter_radio,
    reach_sites,
    usable_range,
    weighted_sites,
)


def distinct_spots(spots: DataFrame) -> DataFrame:
    """Distinct (lon, lat) of the spots; ids are ignored."""
    return spots.select("lon", "lat").distinct()


def eligible_towers(towers: DataFrame, mncs: Iterable[int] = ()) -> DataFrame:
    """Towers of the chosen carriers whose radio is exactly GSM, UMTS or LTE."""
    return filter_radio(filter_carriers(towers, mncs), COVERAGE_RADIOS)


def _as_tower_side(sites: DataFrame) -> DataFrame:
    return sites.withColumnsRenamed({"lon": "tower_lon", "lat": "tower_lat"})


def _any_row(df: DataFrame) -> DataFrame:
    """A DataFrame with one row if ``df`` has any row, else none."""
    return df.limit(1).select(F.lit(1).alias("_any"))


def reached_spots(spots_xy: DataFrame, sites: DataFrame, by: list[str]) -> DataFrame:
    """(by…, lon, lat) of the distinct spots that sites with these values of ``by`` reach. Rows may repeat."""
    return find_reached(spots_xy, site_index(sites, by), by)


def site_index(sites: DataFrame, by: list[str]) -> tuple[DataFrame, DataFrame]:
    """What a search for the sites that reach spots needs of them; it can serve several searches."""
    return reach_index(_as_tower_side(sites), by)


def _reached_by_group(xy: DataFrame, towers: DataFrame, by: list[str]) -> DataFrame:
    """As :func:`reached_spots`, for groups so many that spots can't look for a tower of each."""
    return reached(xy, _as_tower_side(reach_sites(towers, by)), by, tower_levels(towers, "lat", "range_m"))


def _flag(radio: str) -> F.Column:
    return (F.col("radio") == radio).cast("int")


def spot_coverage(towers: DataFrame, spots: DataFrame, mncs: Iterable[int] = ()) -> DataFrame:
    """(lon, lat, gsm, umts, lte) for every distinct spot; flags are 0 or 1.

    A spot reached by no eligible tower is kept as zeros. If no eligible
    tower exists at all, the result is empty.
    """
    elig = eligible_towers(towers, mncs)
    xy = distinct_spots(spots)
    # Spots take part only when some eligible tower exists: a semi join
    # against at most one row (broadcast) keeps the rule declarative.
    xy = xy.withColumn("_any", F.lit(1)).join(F.broadcast(_any_row(elig)), "_any", "left_semi").drop("_any")
    return flags_for_spots(xy, site_index(reach_sites(elig, ["radio"]), ["radio"]))


def flags_for_spots(xy: DataFrame, index: tuple[DataFrame, DataFrame]) -> DataFrame:
    """(lon, lat, gsm, umts, lte) for distinct spots ``xy`` against the :func:`site_index` of reach sites by radio.

    Every spot also enters the final aggregate as a zero row, so unreached
    spots stay.
    """
    hits = find_reached(xy, index, ["radio"]).select("lon", "lat", _flag("GSM").alias("gsm"), _flag("UMTS").alias("umts"), _flag("LTE").alias("lte"))
    zeros = xy.select("lon", "lat", F.lit(0).alias("gsm"), F.lit(0).alias("umts"), F.lit(0).alias("lte"))
    return (
        hits.unionByName(zeros)
        .groupBy("lon", "lat")
        .agg(*[F.max(c).cast("int").alias(c) for c in ("gsm", "umts", "lte")])
    )


def radio_coverage(towers: DataFrame, spots: DataFrame, radio: str = "LTE", mncs: Iterable[int] = ()) -> DataFrame:
    """(lon, lat, covered) for every distinct spot and one radio type.

    Without any tower of that radio every spot is false.
    """
    sites = reach_sites(filter_radio(filter_carriers(towers, mncs), [radio]), ["radio"])
    xy = distinct_spots(spots)
    hits = reached_spots(xy, sites, ["radio"]).select(
        "lon", "lat", F.lit(True).alias("covered")
    )
    zeros = xy.select("lon", "lat", F.lit(False).alias("covered"))
    return hits.unionByName(zeros).groupBy("lon", "lat").agg(F.bool_or("covered").alias("covered"))


def union_coverage(gsm: DataFrame, umts: DataFrame, lte: DataFrame) -> DataFrame:
    """Pad each radio's (lon, lat, covered) into a flag triple and concatenate, keeping duplicates."""

    def pad(df, slot):
        flags = [(F.col("covered") if i == slot else F.lit(False)).alias(n) for i, n in enumerate(("gsm", "umts", "lte"))]
        return df.select("lon", "lat", *flags)

    return pad(gsm, 0).unionByName(pad(umts, 1)).unionByName(pad(lte, 2))


def merge_coverage(flags: DataFrame) -> DataFrame:
    """OR the flag triples per spot and encode them as 0 or 1."""
    return flags.groupBy("lon", "lat").agg(*[F.bool_or(c).cast("int").alias(c) for c in ("gsm", "umts", "lte")])


def dead_spots(towers: DataFrame, spots: DataFrame, mncs: Iterable[int] = ()) -> DataFrame:
    """Distinct spots reached by no eligible tower: coverage rows with three zeros."""
    cov = spot_coverage(towers, spots, mncs)
    return cov.where((F.col("gsm") == 0) & (F.col("umts") == 0) & (F.col("lte") == 0)).select("lon", "lat")


def coverage_summary(coverage: DataFrame) -> DataFrame:
    """Number of distinct spots per combination of the three flags."""
    return coverage.groupBy("gsm", "umts", "lte").agg(F.count("*").alias("n_spots"))


def towers_in_range_counts(towers: DataFrame, spots: DataFrame, mncs: Iterable[int] = ()) -> DataFrame:
    """(lon, lat, n_gsm, n_umts, n_lte): eligible tower rows reaching each distinct spot.

    Towers are collapsed to distinct (radio, position, range) with their
    multiplicity ``n`` before the join, so repeated rows are counted by
    weight instead of joined one by one.
    """
    elig = eligible_towers(towers, mncs)
    xy = distinct_spots(spots)
    counts = reach_counts(xy, _as_tower_side(weighted_sites(elig, ["radio"])), ["radio"], tower_levels(elig, "lat", "range_m"))
    cols = {"GSM": "n_gsm", "UMTS": "n_umts", "LTE": "n_lte"}
    hits = counts.select(
        "lon", "lat", *[F.when(F.col("radio") == r, F.col("n")).otherwise(0).alias(c) for r, c in cols.items()]
    )
    zeros = xy.select("lon", "lat", *[F.lit(0).cast("long").alias(c) for c in cols.values()])
    return hits.unionByName(zeros).groupBy("lon", "lat").agg(*[F.sum(c).cast("long").alias(c) for c in cols.values()])


def coverage_by_carrier(towers: DataFrame, spots: DataFrame) -> DataFrame:
    """(mnc, lon, lat, gsm, umts, lte) for every carrier with an eligible tower and every distinct spot.

    The rows of one carrier equal :func:`spot_coverage` with that carrier alone.
    """
    elig = eligible_towers(towers)
    xy = distinct_spots(spots)
    hits = _reached_by_group(xy, elig, ["mnc", "radio"]).select(
        "mnc", "lon", "lat",
        _flag("GSM").alias("gsm"), _flag("UMTS").alias("umts"), _flag("LTE").alias("lte"),
    )
    # The carrier codes stay in the plan, as one array for all spots.
    carriers = elig.agg(F.collect_set("mnc")).scalar()
    zeros = xy.select(
        F.explode(carriers).alias("mnc"),
        "lon", "lat", F.lit(0).alias("gsm"), F.lit(0).alias("umts"), F.lit(0).alias("lte"),
    )
    return (
        hits.unionByName(zeros)
        .groupBy("mnc", "lon", "lat")
        .agg(*[F.max(c).cast("int").alias(c) for c in ("gsm", "umts", "lte")])
    )


def carrier_coverage_share(towers: DataFrame, spots: DataFrame) -> DataFrame:
    """Per carrier: all distinct spots, and those its GSM, UMTS, LTE (or any) towers reach.

    Works from the reached spots only: the carrier × spot zeros of
    :func:`coverage_by_carrier` are never built.
    """
    elig = eligible_towers(towers)
    xy = distinct_spots(spots)
    hits = _reached_by_group(xy, elig, ["mnc", "radio"])
    per_spot = hits.groupBy("mnc", "lon", "lat").agg(
        *[F.max(_flag(r)).alias(r.lower()) for r in COVERAGE_RADIOS]
    )
    totals = per_spot.groupBy("mnc").agg(
        F.sum("gsm").alias("gsm_spots"),
        F.sum("umts").alias("umts_spots"),
        F.sum("lte").alias("lte_spots"),
        F.count("*").alias("any_spots"),
    )
    carriers = elig.select("mnc").where(F.col("mnc").isNotNull()).distinct()
    n_spots = xy.agg(F.count("*").alias("n")).scalar()
    return carriers.join(totals, "mnc", "left").select(
        "mnc",
        n_spots.cast("long").alias("n_spots"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("gsm_spots", "umts_spots", "lte_spots", "any_spots")],
    )


def area_reach(towers: DataFrame, spots: DataFrame) -> DataFrame:
    """Per (mcc, mnc, area) with eligible towers: tower rows and distinct spots reached."""
    elig = eligible_towers(towers)
    key = ["mcc", "mnc", "area"]
    n_towers = elig.groupBy(*key).agg(F.count("*").alias("n_towers"))
    hits = _reached_by_group(distinct_spots(spots), elig, key)
    found = hits.distinct().groupBy(*key).agg(F.count("*").alias("n_spots"))
    return n_towers.join(found, key, "left").select(
        *key, "n_towers", F.coalesce("n_spots", F.lit(0)).cast("long").alias("n_spots")
    )


def coverage_growth(towers: DataFrame, spots: DataFrame, existed: F.Column) -> DataFrame:
    """(radio, n_spots, covered_at_cutoff, covered_now, gained) per radio.

    ``existed`` tells, per tower row, whether the tower was part of the
    earlier network (for example, created by a cutoff date). Counts are of
    distinct spots: reached by some tower of the radio in the earlier
    network, by some tower now, and reached now but not before. Earlier
    towers take part twice, once for each state of the network. Every radio
    gets a row, with zeros where nothing is reached.
    """
    elig = eligible_towers(towers).where(usable_range())
    states = F.when(existed, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))
    sites = reach_sites(elig.withColumn("early", F.explode(states)), ["radio", "early"])
    xy = distinct_spots(spots)
    hits = reached_spots(xy, sites, ["radio", "early"])
    per_spot = hits.groupBy("lon", "lat", "radio").agg(F.max(F.col("early").cast("int")).alias("_early"))
    per_radio = per_spot.groupBy("radio").agg(
        F.count("*").alias("covered_now"), F.sum("_early").alias("covered_at_cutoff")
    )
    radios = F.explode(F.array(*[F.lit(r) for r in COVERAGE_RADIOS])).alias("radio")
    n_spots = xy.agg(F.count("*").alias("n_spots")).select(radios, "n_spots")
    now = F.coalesce("covered_now", F.lit(0)).cast("long")
    before = F.coalesce("covered_at_cutoff", F.lit(0)).cast("long")
    return n_spots.join(per_radio, "radio", "left").select(
        "radio",
        F.col("n_spots").cast("long").alias("n_spots"),
        before.alias("covered_at_cutoff"),
        now.alias("covered_now"),
        (now - before).alias("gained"),
    )


def nearest_tower_margin(towers: DataFrame, spots: DataFrame, checkpoint=None) -> DataFrame:
    """(lon, lat, radio, margin_m): the smallest distance-minus-range per distinct spot and radio.

    Null when the radio has no tower with a usable margin. Towers collapse
    to sites (largest range per position and radio: at one position the
    largest range gives the smallest margin), then an exact branch and
    bound down the grid (:func:`cellwise.operators.spatial.smallest_margin`)
    finds each spot's best site without pairing remote spots with every
    tower. Intermediate levels are written to the checkpoint folder
    (``checkpoint``, by default the session's) so each level starts from a
    short plan.
    """
    ck = checkpoint or reliable_checkpoint(towers.sparkSession)
    # Negative ranges stay (their margin is distance plus the deficit); only
    # NaN margins are ignored.
    sites = ck(
        eligible_towers(towers)
        .where(~F.isnan("range_m") & ~F.isnan("lon") & ~F.isnan("lat"))
        .groupBy("radio", "lon", "lat")
        .agg(F.max("range_m").alias("range_m"))
    )
    radios = F.explode(F.array(*[F.lit(r) for r in COVERAGE_RADIOS])).alias("radio")
    open_pairs = distinct_spots(spots).select("lon", "lat", radios)
    best = smallest_margin(open_pairs, sites, ["radio"], ck)
    # Spots with NaN coordinates or no site of the radio get a null margin.
    return open_pairs.join(best, ["lon", "lat", "radio"], "left").select("lon", "lat", "radio", "margin_m")


__all__ = [
    "spot_coverage",
    "radio_coverage",
    "union_coverage",
    "merge_coverage",
    "dead_spots",
    "coverage_summary",
    "towers_in_range_counts",
    "coverage_by_carrier",
    "carrier_coverage_share",
    "area_reach",
    "nearest_tower_margin",
    "coverage_growth",
    "usable_range",
]


def coverage_change(before: DataFrame, after: DataFrame, spots: DataFrame) -> DataFrame:
    """(radio, spots_before, spots_after, gained, lost): one row per radio for two exports of a network.

    Each export stands on its own, so a tower missing from the later one no longer covers anything.
    """
    flags = ("gsm", "umts", "lte")
    sides = [
        spot_coverage(towers, spots).select("lon", "lat", *[(F.col(flag) * weight).alias(flag) for flag in flags])
        for towers, weight in ((before, 1), (after, 2))
    ]
    both = sides[0].unionByName(sides[1]).groupBy("lon", "lat").agg(*[F.sum(flag).alias(flag) for flag in flags])
    # 1: covered only before, 2: only after, 3: both times.
    counts = both.agg(*[F.count_if(F.col(flag) == state).alias(f"{flag}{state}") for flag in flags for state in (1, 2, 3)])
    rows = [
        F.struct(
            F.lit(flag.upper()).alias("radio"), (F.col(f"{flag}1") + F.col(f"{flag}3")).alias("spots_before"),
            (F.col(f"{flag}2") + F.col(f"{flag}3")).alias("spots_after"), F.col(f"{flag}2").alias("gained"), F.col(f"{flag}1").alias("lost"),
        )
        for flag in flags
    ]
    return counts.select(F.inline(F.array(*rows)))
