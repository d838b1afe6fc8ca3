"""CSV sinks and the printed form of results."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with headerless, comma-separated rows."""
    df.write.mode("overwrite").option("header", False).csv(path)


def _field(c: Column, dtype: str) -> Column:
    # Doubles print in Java's shortest round-trip form, so a field read back
    # as a double equals the value written.
    if dtype == "boolean":
        return c.cast("int").cast("string")
    return c.cast("string")


def render_rows(df: DataFrame) -> DataFrame:
    """One text line per row: fields joined by commas, no blanks, no header."""
    fields = [_field(F.col(name), dtype) for name, dtype in df.dtypes]
    return df.select(F.concat_ws(",", *fields).alias("line"))


def print_rows(df: DataFrame, out=None) -> None:
    """Print a result when no output path is given, streaming rows partition by partition."""
    import sys

    out = out or sys.stdout
    for row in _lines(render_rows(df)):
        print(row, file=out)


def _lines(df: DataFrame) -> Iterator[str]:
    for row in df.toLocalIterator():
        yield row["line"]


def write_stream_csv(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Append every emitted row of a stream to a headerless CSV folder.

    The file sink is exactly-once: its commit log inside ``path`` lists the
    files of finished batches, and the checkpoint remembers the input read.
    """
    writer = (
        df.writeStream.format("csv")
        .option("header", False)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()
