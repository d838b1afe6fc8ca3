"""Streaming jobs run to the end of their input, with the result read back as a table.

Each job streams one table of the data folder, keeps its checkpoint and
output in a fresh folder below the session's checkpoint root, processes
everything available (``availableNow``) and returns what the sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellwise.runtime import reliable_checkpoint, scratch_path
from cellwise.sources.series import read_series_folder
from cellwise.sources.tables import table_path
from cellwise.sources.towers import read_towers
from cellwise.streaming import coverage as cov_stream
from cellwise.streaming import measurements as meas_stream
from cellwise.streaming import words as word_stream
from cellwise.streaming.common import read_sink, read_stream, run_to_end
from cellwise.sources.text import TEXT_LINES_SCHEMA


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of every word occurrence, streamed from the text lines and written as CSV."""
    root = scratch_path(spark, "word-count")
    word_stream.word_count_job(spark, table_path(data_dir, "text_lines"), f"{root}/out", f"{root}/checkpoint")
    return word_stream.read_word_count_output(spark, f"{root}/out")


def stream_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed running sum over the word stream: one (word, count) row per occurrence."""
    return word_count_job(spark, data_dir)


def stream_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word's total, kept current batch by batch while text lines stream in."""
    root = scratch_path(spark, "word-totals")
    word_stream.stream_word_totals(spark, table_path(data_dir, "text_lines"), f"{root}/out", f"{root}/checkpoint")
    return word_stream.current_totals(spark, f"{root}/out")


def stream_daily_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word's count per day of arrival, kept current while text lines stream in."""
    root = scratch_path(spark, "daily-words")
    word_stream.stream_daily_word_counts(spark, table_path(data_dir, "text_lines"), f"{root}/out", f"{root}/checkpoint")
    return word_stream.daily_word_counts(spark, f"{root}/out")


def stream_spot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage of every distinct spot, computed as spots stream in against the tower table."""
    root = scratch_path(spark, "spot-coverage")
    towers = read_towers(spark, table_path(data_dir, "cell_towers"))
    cov_stream.stream_spot_coverage(
        spark,
        towers,
        table_path(data_dir, "spots"),
        f"{root}/out",
        f"{root}/checkpoint",
        checkpoint_df=reliable_checkpoint(spark),
    )
    return cov_stream.read_coverage_output(spark, f"{root}/out")


def append_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series rows appended from streamed benchmark logs, read back from the series folder."""
    root = scratch_path(spark, "series")
    meas_stream.append_measurements(spark, table_path(data_dir, "bench_logs"), f"{root}/series", f"{root}/checkpoint")
    return read_series_folder(spark, f"{root}/series").select("run_id", "platform", "metric", "ts", "value")


def read_lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text lines read as a stream into a Parquet folder, then read back."""
    root = scratch_path(spark, "lines")
    lines = read_stream(spark, table_path(data_dir, "text_lines"), TEXT_LINES_SCHEMA).select("line_id", "text")
    run_to_end(
        lines.writeStream.format("parquet").option("path", f"{root}/out").option("checkpointLocation", f"{root}/checkpoint")
    )
    return read_sink(spark, f"{root}/out", "line_id long, text string")
