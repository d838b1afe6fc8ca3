"""Locations to check for coverage, and stand-in random locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPOT_SCHEMA = T.StructType(
    [
        T.StructField("spot_id", T.LongType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

# CSV spot files hold longitude then latitude; one spare column lets files
# with a trailing field load.
SPOT_CSV_SCHEMA = T.StructType(
    [
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("_extra", T.StringType()),
    ]
)

# The default box for stand-in spots, in degrees: lon 13.084130–13.753934,
# lat 52.370734–52.681835 (the city of Berlin).
BERLIN = (13.084130, 13.753934, 52.370734, 52.681835)


def read_spots(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read spots as (spot_id, lon, lat); repeated coordinates are kept.

    Parquet input carries ``spot_id``. CSV input is ``lon,lat`` with a header
    line that is skipped; its rows get ids from ``monotonically_increasing_id``.
    """
    if fmt == "csv":
        df = (
            spark.read.schema(SPOT_CSV_SCHEMA)
            .option("header", True)
            .option("mode", "FAILFAST")
            .csv(path)
        )
        return df.select(F.monotonically_increasing_id().alias("spot_id"), "lon", "lat")
    return spark.read.schema(SPOT_SCHEMA).parquet(path).select("spot_id", "lon", "lat")


def _unit_uniform(seed: int, key: F.Column, axis: str) -> F.Column:
    """A uniform number in [0, 1] from a hash of (seed, key, axis).

    It depends only on its inputs, never on partitioning or task order. The
    top 53 bits of an xxhash64 give an exact double grid over [0, 1].
    """
    h = F.xxhash64(F.lit(int(seed)), key, F.lit(axis))
    bits = F.shiftrightunsigned(h, 11)
    return bits.cast("double") / float((1 << 53) - 1)


def _clamp(c: F.Column, lo: float, hi: float) -> F.Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def random_spots(spots: DataFrame, bbox=BERLIN, seed: int = 0, key: str = "spot_id") -> DataFrame:
    """Uniform random stand-in coordinates in ``bbox``, one per input row, by key."""
    lon0, lon1, lat0, lat1 = bbox
    k = F.col(key)
    return spots.select(
        k.alias(key),
        _clamp(F.lit(lon0) + _unit_uniform(seed, k, "lon") * (lon1 - lon0), lon0, lon1).alias("lon"),
        _clamp(F.lit(lat0) + _unit_uniform(seed, k, "lat") * (lat1 - lat0), lat0, lat1).alias("lat"),
    )


def write_spots(spots: DataFrame, path: str) -> None:
    """Write spots as CSV with a header, longitude before latitude."""
    spots.select("lon", "lat").write.mode("overwrite").option("header", True).csv(path)
