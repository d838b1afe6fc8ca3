"""Spot coverage kept current while spots arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.operators.coverage import eligible_towers, flags_for_spots, site_index
from cellwise.operators.towers import reach_sites
from cellwise.sources.spots import SPOT_SCHEMA
from cellwise.streaming.common import batch_folder_sink, read_sink, read_stream, run_to_end

COVERAGE_COLUMNS = ["lon", "lat", "gsm", "umts", "lte"]


def stream_spot_coverage(
    spark: SparkSession,
    towers: DataFrame,
    spots_path: str,
    output: str,
    checkpoint: str,
    checkpoint_df=None,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
):
    """Coverage rows for spots as they arrive, each distinct (lon, lat) written once.

    The tower side is prepared once: reach sites are computed and written
    to the checkpoint folder, with the bounds of their reach. Arriving spots
    pass a streaming ``dropDuplicates`` on (lon, lat), whose state sits in
    the checkpoint, so a spot seen again later adds nothing; each batch's
    new spots are looked up in the prepared sites.
    """
    elig = eligible_towers(towers)
    sites = reach_sites(elig, ["radio"])
    if checkpoint_df is not None:
        sites = checkpoint_df(sites)
    index = site_index(sites, ["radio"])
    has_towers = not elig.isEmpty()
    spots = read_stream(spark, spots_path, SPOT_SCHEMA, "parquet", max_files_per_trigger)
    new_spots = spots.select("lon", "lat").dropDuplicates(["lon", "lat"])

    def transform(batch: DataFrame) -> DataFrame:
        if not has_towers:
            batch.write.format("noop").mode("overwrite").save()  # the stream's state is only saved with a batch read to its end
            return batch.select(*COVERAGE_COLUMNS[:2], *[F.lit(0).alias(c) for c in COVERAGE_COLUMNS[2:]]).limit(0)
        return flags_for_spots(batch, index)

    writer = new_spots.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        batch_folder_sink(output, transform)
    )
    return run_to_end(writer, trigger)


def read_coverage_output(spark: SparkSession, output: str) -> DataFrame:
    return read_sink(spark, output, "lon double, lat double, gsm int, umts int, lte int").select(*COVERAGE_COLUMNS)
