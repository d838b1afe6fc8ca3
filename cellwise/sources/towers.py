"""Cell tower exports: explicit schemas, columns bound by export position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column order of a tower export. The jobs read radio (0), mnc (2),
# cell_id (4), lon (6), lat (7) and range_m (8).
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("radio", T.StringType()),
        T.StructField("mcc", T.IntegerType()),
        T.StructField("mnc", T.IntegerType()),
        T.StructField("area", T.IntegerType()),
        T.StructField("cell_id", T.LongType()),
        T.StructField("unit", T.IntegerType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("range_m", T.DoubleType()),
        T.StructField("samples", T.IntegerType()),
        T.StructField("changeable", T.IntegerType()),
        T.StructField("created", T.TimestampType()),
        T.StructField("updated", T.TimestampType()),
        T.StructField("average_signal", T.IntegerType()),
    ]
)

JOB_COLUMNS = ["radio", "mnc", "cell_id", "lon", "lat", "range_m"]
REQUIRED_COLUMNS = ["radio", "mnc", "cell_id", "lon", "lat"]


def require_not_null(df: DataFrame, columns: list[str], what: str) -> DataFrame:
    """Fail the job, returning nothing, if a required column holds a null.

    The check is a ``raise_error`` inside a filter predicate, so it runs in
    the executors while the rows stream past, costs no extra pass, and
    cannot be pruned away like an unused column.
    """
    cond = None
    for c in columns:
        cond = F.col(c).isNull() if cond is None else (cond | F.col(c).isNull())
    message = f"{what}: null in a required column {columns}"
    return df.where(F.when(cond, F.raise_error(F.lit(message)).cast("boolean")).otherwise(F.lit(True)))


def project_towers(df: DataFrame) -> DataFrame:
    """The six columns both tower jobs use, failing on missing required values."""
    return require_not_null(df.select(*JOB_COLUMNS), REQUIRED_COLUMNS, "towers")


def read_towers(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a tower export with a fixed schema and give radio, mnc, cell_id, lon, lat, range_m.

    ``fmt="csv"`` reads the export as CSV: the header line is skipped and
    fields are bound by position (radio 0, mnc 2, cell_id 4, lon 6, lat 7,
    range_m 8). Fields past the fourteenth are ignored. Malformed numbers
    fail the job.
    """
    if fmt == "csv":
        extra = [T.StructField(f"_extra{i}", T.StringType()) for i in range(4)]
        df = (
            spark.read.schema(T.StructType(EXPORT_SCHEMA.fields + extra))
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("enforceSchema", True)
            .csv(path)
        )
    else:
        df = spark.read.schema(EXPORT_SCHEMA).parquet(path)
    return project_towers(df)
