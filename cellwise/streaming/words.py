"""Streaming word counts: a running count per occurrence and live totals."""

from __future__ import annotations

import sys

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cellwise.operators.words import words
from cellwise.sources.files import write_stream_csv
from cellwise.sources.text import TEXT_LINES_SCHEMA, TEXT_SCHEMA
from cellwise.streaming.common import batch_folder_sink, merging_folder_sink, read_merged, read_sink, read_stream, run_to_end

# Functions of this module run inside Python workers; they travel with the
# task by value, so executors need only pandas and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RUNNING_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])
RANGE_SCHEMA = T.StructType([T.StructField(name, t) for name, t in (("word", T.StringType()), ("first", T.LongType()), ("last", T.LongType()))])
STATE_SCHEMA = T.StructType([T.StructField("seen", T.LongType())])

# Running counts that one row is expanded into at a time.
CHUNK_COUNTS = 10_000


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row (word, n) per distinct word of each batch."""
    for batch in batches:
        counts = batch.column(0).value_counts()
        yield pa.RecordBatch.from_arrays([counts.field("values"), counts.field("counts")], ["word", "n"])


def _next_range(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """For m new occurrences of a word seen n times before, the range n+1 … n+m."""
    (word,) = key
    seen = state.get[0] if state.exists else 0
    last = seen + sum(int(b["n"].sum()) for b in batches)
    state.update((last,))
    yield pd.DataFrame({"word": [word], "first": [seen + 1], "last": [last]})


def stream_running_counts(word_stream: DataFrame) -> DataFrame:
    """(word, count) for every occurrence: the word's count so far, this one included.

    Keyed state holds one number per word in the state store, is kept in
    the checkpoint and never expires, so counts continue across restarts.

    Occurrences are counted where they arrive, and the state gives each word
    one range of new counts. Ranges are cut into chunks that are dealt over
    the tasks before they become rows, so a frequent word isn't one task's work.
    """
    counted = word_stream.select("word").mapInArrow(_count_words, "word string, n long")
    ranges = counted.groupBy("word").applyInPandasWithState(
        _next_range, RANGE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    chunks = ranges.select("word", "last", F.explode(F.sequence("first", "last", F.lit(CHUNK_COUNTS))).alias("start"))
    end = F.least(F.col("last"), F.col("start") + (CHUNK_COUNTS - 1))
    return chunks.repartition("word", "start").select("word", F.explode(F.sequence("start", end)).alias("count"))


def text_stream(spark: SparkSession, path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines as a stream: a table of text lines (Parquet) or plain text files."""
    if fmt == "text":
        # Lines end at '\n' only, so carriage returns stay in the text.
        raw = read_stream(spark, path, TEXT_SCHEMA, "text", max_files_per_trigger, {"lineSep": "\n"})
        return raw.withColumnRenamed("value", "text")
    return read_stream(spark, path, TEXT_LINES_SCHEMA, "parquet", max_files_per_trigger)


def word_count_job(
    spark: SparkSession,
    input_path: str,
    output: str,
    checkpoint: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
):
    """Stream lines, emit every word occurrence's running count, append as headerless CSV.

    A stop and restart with the same ``checkpoint`` continues the counts with
    no row lost or repeated.
    """
    lines = text_stream(spark, input_path, fmt, max_files_per_trigger)
    occ = words(lines, keep=())
    query = write_stream_csv(stream_running_counts(occ), output, checkpoint, trigger)
    query.awaitTermination()
    return query


def read_word_count_output(spark: SparkSession, output: str) -> DataFrame:
    return read_sink(spark, output, RUNNING_SCHEMA, "csv")


def stream_word_totals(
    spark: SparkSession,
    input_path: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
):
    """Keep every word's total current: after each batch the changed totals are published.

    The aggregate runs in update mode, so each batch emits only the words it
    changed; each batch's changes land in their own folder under ``output``.
    """
    occ = words(text_stream(spark, input_path, "parquet", max_files_per_trigger), keep=())
    totals = occ.groupBy("word").agg(F.count("*").alias("count"))
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_folder_sink(output))
    )
    return run_to_end(writer, trigger)


def current_totals(spark: SparkSession, output: str) -> DataFrame:
    """The latest published total of every word (its row from the highest batch)."""
    changes = read_sink(spark, output, "word string, count long, batch_id int")
    return changes.groupBy("word").agg(F.max_by("count", "batch_id").cast("long").alias("count"))


def stream_daily_word_counts(
    spark: SparkSession,
    input_path: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
):
    """Count words by the UTC day on which their line arrived, while lines stream in.

    A late line adds to its own day however late it comes, so no day is ever closed. Each batch writes what it adds,
    and the sums are merged from time to time; no state of all days and words is kept between batches.
    """
    lines = text_stream(spark, input_path, "parquet", max_files_per_trigger)
    day = F.date_from_unix_date(F.floor(F.unix_micros("arrived_at") / F.lit(86_400_000_000)).cast("int")).alias("day")
    occurrences = words(lines.select(day, "text"), keep=("day",)).select("day", "word", F.lit(1).cast("long").alias("count"))
    writer = occurrences.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merging_folder_sink(output, ["day", "word"], "count"))
    return run_to_end(writer, trigger)


def daily_word_counts(spark: SparkSession, output: str) -> DataFrame:
    """(day, word, count) over all batches so far."""
    return read_merged(spark, output, ["day", "word"], "count", "day date, word string, count long")
