"""Benchmark logs appended to the series folder as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cellwise.operators.benchmarks import collect_benchmark_series
from cellwise.streaming.common import read_stream, run_to_end

BENCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("platform", T.StringType()),
        T.StructField("tool", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
    ]
)


def append_measurements(
    spark: SparkSession,
    logs_path: str,
    series_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
):
    """Stream captured logs and append one series row per run to ``series_root``.

    Runs are de-duplicated by run_id with state kept in the checkpoint, so a
    run seen again in a later batch adds nothing. The file sink writes CSV
    with a header, partitioned by platform and metric (a new series is a new
    partition), and commits each batch's files once.
    """
    logs = read_stream(spark, logs_path, BENCH_LOG_SCHEMA, "parquet", max_files_per_trigger)
    rows = collect_benchmark_series(logs).select("run_id", "ts", "value", "platform", "metric")
    writer = (
        rows.writeStream.format("csv")
        .option("header", True)
        .option("path", series_root)
        .option("checkpointLocation", checkpoint)
        .partitionBy("platform", "metric")
        .outputMode("append")
    )
    return run_to_end(writer, trigger)
