"""Shared pieces of the streaming jobs: table streams and idempotent batch sinks."""

from __future__ import annotations

import posixpath
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Read a table as a stream with a fixed schema.

    ``path`` may be a folder (every file in it) or one file. New files are
    picked up once; the writing query's checkpoint remembers which were read.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(exact_pattern(path))


def exact_pattern(path: str) -> str:
    """A path pattern that matches just ``path``.

    A stream's plain path must be a folder, but what a pattern matches may be
    a file too, so one form serves tables of either kind.
    """
    folder, name = posixpath.split(path.rstrip("/"))
    escaped = re.sub(r"([\\*?\[\]{}^])", r"\\\1", name)
    pattern = f"{escaped[:-1]}[{name[-1]}]" if name[-1].isalnum() else escaped
    return posixpath.join(folder, pattern)


def read_sink(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet") -> DataFrame:
    """What a stream has written to ``path``; no rows if its input was empty and it wrote nothing."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def run_to_end(writer, trigger: dict | None = None):
    """Start a stream writer, process everything available, and wait for it to stop."""
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    query.awaitTermination()
    return query


def batch_folder_sink(root: str, transform=None):
    """A ``foreachBatch`` function writing each micro-batch to ``root/batch_id=<id>``.

    Re-running a batch after a failure overwrites that batch's own folder,
    so the sink is exactly-once together with the query's checkpoint.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")

    return write


# Batches, or merged folders of the level below, that are merged into one folder.
MERGED = 8


def merging_folder_sink(root: str, keys: list[str], total: str):
    """A ``foreachBatch`` function for rows (keys…, total) of which totals are wanted over all batches.

    Each micro-batch adds its own sums to ``root/level=0/number=<batch id>``. When eight folders of one level are
    complete, their sums are merged into one folder of the next. So no batch touches what all earlier ones wrote, a
    reader finds few folders however many batches there were, and running a batch again only writes its own again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.groupBy(*keys).agg(F.sum(total).alias(total))
        rows.write.mode("overwrite").parquet(f"{root}/level=0/number={batch_id}")
        level, done = 1, batch_id + 1
        while done % MERGED == 0:
            done //= MERGED
            below = [f"{root}/level={level - 1}/number={n}" for n in range((done - 1) * MERGED, done * MERGED)]
            merged = batch.sparkSession.read.schema(rows.schema).parquet(*below).groupBy(*keys).agg(F.sum(total).alias(total))
            merged.write.mode("overwrite").parquet(f"{root}/level={level}/number={done - 1}")
            level += 1

    return write


def read_merged(spark: SparkSession, root: str, keys: list[str], total: str, schema: str) -> DataFrame:
    """The totals that :func:`merging_folder_sink` keeps below ``root``, from the fewest folders that hold all batches."""
    last = read_sink(spark, f"{root}/level=0", f"{schema}, number long").select(F.max("number")).first()[0]
    done, level, folders = 0 if last is None else last + 1, 0, []
    while done:
        folders += [f"{root}/level={level}/number={n}" for n in range(done // MERGED * MERGED, done)]
        done, level = done // MERGED, level + 1
    rows = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    return rows.groupBy(*keys).agg(F.sum(total).alias(total))
