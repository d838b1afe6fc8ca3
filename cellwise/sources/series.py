"""Measurement series: ``<platform>-<metric>.csv`` files with a header line.

The same data arrives in three shapes, all read into one long table
(platform, metric, file_path, line_no, ts, value):

* a table of raw lines (file_path, line_no, time, value), as the files
  were captured;
* a tree of raw CSV files, bound by position, first line skipped;
* the partitioned folder (``platform=…/metric=…``) the collectors append to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellwise.functions.measures import duration_seconds, epoch_seconds

SERIES_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("time", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# Raw series files are read as text fields bound by position.
SERIES_CSV_SCHEMA = T.StructType(
    [
        T.StructField("time", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("_extra", T.StringType()),
    ]
)

# Rows appended by the collectors.
SERIES_FOLDER_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("platform", T.StringType()),
        T.StructField("metric", T.StringType()),
    ]
)

# Base name of a series file: platform (no hyphen), a hyphen, then the metric.
FILE_NAME_PATTERN = r"([^/]*)$"


def file_platform(file_path) -> F.Column:
    base = F.regexp_extract(F.col(file_path) if isinstance(file_path, str) else file_path, FILE_NAME_PATTERN, 1)
    return F.substring_index(base, "-", 1)


def file_metric(file_path) -> F.Column:
    c = F.col(file_path) if isinstance(file_path, str) else file_path
    base = F.regexp_extract(c, FILE_NAME_PATTERN, 1)
    rest = F.regexp_extract(base, r"^[^-]*-(.*)$", 1)
    return F.regexp_replace(rest, r"\.csv$", "")


def clean_series_lines(lines: DataFrame) -> DataFrame:
    """Turn raw series lines into (platform, metric, file_path, line_no, ts, value).

    Line 1 of every file is its header and is skipped whatever it says.
    ``ts`` is null unless the time is whole epoch seconds; ``value`` is the
    trimmed text read as a number, with 'XmY' read as 60·X+Y seconds.
    Repeated lines are kept.
    """
    return lines.where(F.col("line_no") > 1).select(
        file_platform("file_path").alias("platform"),
        file_metric("file_path").alias("metric"),
        "file_path",
        "line_no",
        epoch_seconds("time").alias("ts"),
        duration_seconds("value").alias("value"),
    )


def read_series_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SERIES_LINES_SCHEMA).parquet(path)


def read_series_files(spark: SparkSession, root: str) -> DataFrame:
    """Read a tree of raw ``<platform>-<metric>.csv`` files.

    Fields are bound by position and the first line of every file is
    skipped, whatever it says (damaged headers included). Line numbers of
    the data lines are not known to the CSV reader and come back null.
    """
    df = (
        spark.read.schema(SERIES_CSV_SCHEMA)
        .option("header", True)
        .option("enforceSchema", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*-*.csv")
        .csv(root)
    )
    path = F.col("_metadata.file_path")
    return df.select(
        file_platform(path).alias("platform"),
        file_metric(path).alias("metric"),
        path.alias("file_path"),
        F.lit(None).cast("int").alias("line_no"),
        epoch_seconds(F.trim("time")).alias("ts"),
        duration_seconds("value").alias("value"),
    )


def read_series_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read the partitioned series folder the collectors append to."""
    return (
        spark.read.schema(SERIES_FOLDER_SCHEMA)
        .option("header", True)
        .option("basePath", root)
        .csv(root)
    )
