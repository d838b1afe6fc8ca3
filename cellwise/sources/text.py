"""Plain text as one record per line, in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TEXT_SCHEMA = T.StructType([T.StructField("text", T.StringType())])

TEXT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)


def read_lines(spark: SparkSession, path: str, streaming: bool = False, glob: str | None = None) -> DataFrame:
    """Read plain text files as ``text``, one row per line, with a fixed schema.

    As a stream the folder is watched; each new file is picked up once and
    the checkpoint of the writing query remembers which files were read.
    """
    reader = spark.readStream if streaming else spark.read
    # Lines end at '\n' only, so a carriage return before it stays in the text.
    reader = reader.schema(TEXT_SCHEMA).option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.text(path).withColumnRenamed("value", "text")


def read_text_lines(
    spark: SparkSession, path: str, streaming: bool = False, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a table of text lines (line_id, file_name, line_no, text, arrived_at).

    As a stream, ``max_files_per_trigger`` bounds each micro-batch.
    """
    if not streaming:
        return spark.read.schema(TEXT_LINES_SCHEMA).parquet(path)
    reader = spark.readStream.schema(TEXT_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
