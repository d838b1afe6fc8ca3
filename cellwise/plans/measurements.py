"""Measurement jobs: series files, tool logs and timed runs into comparable series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwise.functions.measures import duration_seconds as parse_duration
from cellwise.functions.measures import epoch_seconds
from cellwise.operators import benchmarks as bench
from cellwise.operators import series as ops
from cellwise.operators.resampling import platform_differences as compare_with_intervals
from cellwise.operators.shifts import performance_shifts as find_shifts
from cellwise.runtime import scratch_path
from cellwise.sources.series import clean_series_lines, file_metric, read_series_folder, read_series_lines
from cellwise.sources.tables import read_table, table_path

BASELINE_PLATFORM = "native"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_series_lines(spark, table_path(data_dir, "series_lines"))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_series_lines(_lines(spark, data_dir))


def read_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The series lines as one long, cleaned table (header lines skipped, repeats kept)."""
    return _clean(spark, data_dir)


def series_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series data lines whose time or value cannot be read, with the reason."""
    return ops.quarantine_lines(_lines(spark, data_dir), epoch_seconds, parse_duration)


def duration_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download times of the nginx series, in seconds."""
    lines = _lines(spark, data_dir)
    nginx = lines.where((F.col("line_no") > 1) & (file_metric("file_path") == "nginx"))
    return nginx.select("file_path", "line_no", F.col("value").alias("raw"), parse_duration("value").alias("seconds"))


def series_lower_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' lower median and value count."""
    return ops.lower_median(_clean(spark, data_dir), ["platform", "metric"])


def update_series_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """The existing series with the values of all logs and timed runs appended, as read back from the series folder."""
    folder = f"{scratch_path(spark, 'series-folder')}/series"
    old = _clean(spark, data_dir).where("value is not null").withColumn("run_id", F.lit(None).cast("long"))
    bench.write_series(old, folder)
    logs = bench.collect_benchmark_series(read_table(spark, data_dir, "bench_logs"))
    runs = bench.timed_run_series(read_table(spark, data_dir, "timed_runs"))
    bench.append_new_runs(logs.unionByName(runs), folder)
    return read_series_folder(spark, folder).select("platform", "metric", "ts", "value")


def series_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the lower medians of the early and late halves of its time span and their change."""
    return ops.series_drift(_clean(spark, data_dir))


def approx_series_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' median from a quantile sketch (rank error far under 1%)."""
    return ops.approx_median(_clean(spark, data_dir), ["platform", "metric"])


def compare_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level, spread and ratio to the 'native' platform per metric."""
    return ops.compare_platforms(_clean(spark, data_dir), BASELINE_PLATFORM)


def platform_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which platforms truly differ from 'native' per metric, by 95% bootstrap intervals of the ratio of means."""
    return compare_with_intervals(_clean(spark, data_dir), BASELINE_PLATFORM)


def rank_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platforms ranked per metric by lower median, best first."""
    return ops.rank_platforms(series_lower_medians(spark, data_dir))


def compare_virtualization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower medians per virtualization kind relative to machines without one."""
    platforms = read_table(spark, data_dir, "platforms")
    return ops.compare_virtualization(_clean(spark, data_dir), platforms)


def series_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per series file: header, line counts, unreadable lines and time span."""
    return ops.series_inventory(_lines(spark, data_dir), _clean(spark, data_dir))


def out_of_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series lines whose time is earlier than that of the preceding timed line."""
    return ops.out_of_order_lines(_clean(spark, data_dir))


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bench_logs")


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "timed_runs")


def extract_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw and parsed measured value of every captured log."""
    return bench.extract_metrics(_logs(spark, data_dir))


def collect_benchmark_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series rows from captured logs: one per run with a value."""
    return bench.collect_benchmark_series(_logs(spark, data_dir))


def log_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose log yields no value, with the log's last line."""
    return bench.log_parse_failures(_logs(spark, data_dir))


def run_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elapsed milliseconds and truncated MB/s of every timed run."""
    return bench.run_throughput(_runs(spark, data_dir))


def timed_run_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series rows from timed runs: MB/s for disk runs, nanoseconds for fork runs."""
    return bench.timed_run_series(_runs(spark, data_dir))


def _all_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """(platform, metric, ts, value) from series files, tool logs and timed runs."""
    columns = ["platform", "metric", "ts", "value"]
    return (
        _clean(spark, data_dir).select(*columns).where(F.col("value").isNotNull())
        .unionByName(collect_benchmark_series(spark, data_dir).select(*columns))
        .unionByName(timed_run_series(spark, data_dir).select(*columns))
    )


def machine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower median per platform and metric over all three measurement sources."""
    return ops.lower_median(_all_values(spark, data_dir), ["platform", "metric"])


def performance_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the level of a series changed for good, over all three measurement sources."""
    return find_shifts(_all_values(spark, data_dir))


# Reference statements in DuckDB SQL over the same tables.
_CLEAN = r"""
clean AS (
  SELECT split_part(regexp_extract(file_path, '([^/]*)$', 1), '-', 1) AS platform,
         regexp_replace(regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '^[^-]*-(.*)$', 1), '\.csv$', '') AS metric,
         file_path, line_no,
         CASE WHEN regexp_matches(time, '^-?[0-9]+$') THEN to_timestamp(CAST(time AS BIGINT)) END AS ts,
         CASE WHEN regexp_matches(trim(value), '^(?:([0-9]+)m)?([0-9]+(?:\.[0-9]+)?)$')
              THEN coalesce(TRY_CAST(nullif(regexp_extract(trim(value), '^(?:([0-9]+)m)?([0-9]+(?:\.[0-9]+)?)$', 1), '') AS DOUBLE), 0) * 60
                   + CAST(regexp_extract(trim(value), '^(?:([0-9]+)m)?([0-9]+(?:\.[0-9]+)?)$', 2) AS DOUBLE) END AS value
  FROM series_lines WHERE line_no > 1)
"""

READ_MEASUREMENTS_SQL = "WITH " + _CLEAN + "SELECT platform, metric, file_path, line_no, ts, value FROM clean"

SERIES_LOWER_MEDIANS_SQL = "WITH " + _CLEAN + """
SELECT platform, metric, count(value) AS n, quantile_disc(value, 0.5) AS lower_median
FROM clean WHERE value IS NOT NULL GROUP BY 1, 2
"""

SERIES_DRIFT_SQL = "WITH " + _CLEAN + """,
v AS (SELECT platform, metric, epoch(ts) AS t, value FROM clean WHERE ts IS NOT NULL AND value IS NOT NULL),
span AS (SELECT platform, metric, (min(t) + max(t)) / 2.0 AS mid FROM v GROUP BY 1, 2),
h AS (SELECT v.platform, v.metric, CASE WHEN v.t < s.mid THEN 'early' ELSE 'late' END AS half, v.value
      FROM v JOIN span s ON s.platform = v.platform AND s.metric = v.metric),
m AS (SELECT platform, metric, half, count(*) AS n, quantile_disc(value, 0.5) AS lm FROM h GROUP BY 1, 2, 3)
SELECT s.platform, s.metric,
       coalesce(e.n, 0) AS n_early, e.lm AS early_lower_median,
       coalesce(l.n, 0) AS n_late, l.lm AS late_lower_median,
       CASE WHEN e.lm <> 0 THEN l.lm / e.lm - 1 END AS relative_change,
       CASE WHEN s.metric IN ('cpu', 'disk-random-read', 'disk-random-write', 'disk-sequential-read', 'disk-sequential-write')
            THEN l.lm < e.lm
            WHEN s.metric IN ('mem', 'fork', 'nginx') THEN l.lm > e.lm END AS got_worse
FROM span s
LEFT JOIN m e ON e.platform = s.platform AND e.metric = s.metric AND e.half = 'early'
LEFT JOIN m l ON l.platform = s.platform AND l.metric = s.metric AND l.half = 'late'
"""

COMPARE_PLATFORMS_SQL = "WITH " + _CLEAN + """,
a AS (SELECT metric, platform, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS stddev
      FROM clean WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT a.metric, a.platform, a.n, a.mean, a.stddev,
       CASE WHEN a.platform = 'native' THEN 1.0 WHEN b.mean <> 0 THEN a.mean / b.mean END AS ratio
FROM a LEFT JOIN a b ON b.metric = a.metric AND b.platform = 'native'
"""

RANK_PLATFORMS_SQL = "WITH " + _CLEAN + """,
m AS (SELECT platform, metric, quantile_disc(value, 0.5) AS lower_median FROM clean WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT metric, platform, lower_median,
       CAST(rank() OVER (PARTITION BY metric ORDER BY CASE WHEN metric IN ('mem', 'fork', 'nginx') THEN lower_median ELSE -lower_median END) AS INT) AS rank
FROM m WHERE metric IN ('cpu', 'disk-random-read', 'disk-random-write', 'disk-sequential-read', 'disk-sequential-write', 'mem', 'fork', 'nginx')
"""

COMPARE_VIRTUALIZATION_SQL = "WITH " + _CLEAN + """,
j AS (SELECT c.metric, p.virtualization, c.platform, c.value FROM clean c JOIN platforms p USING (platform) WHERE c.value IS NOT NULL),
m AS (SELECT metric, virtualization, count(DISTINCT platform) AS n_platforms, count(*) AS n, quantile_disc(value, 0.5) AS lower_median
      FROM j GROUP BY 1, 2)
SELECT m.metric, m.virtualization, m.n_platforms, m.n, m.lower_median,
       CASE WHEN b.lower_median <> 0 THEN m.lower_median / b.lower_median END AS ratio
FROM m LEFT JOIN m b ON b.metric = m.metric AND b.virtualization = 'none'
"""

SERIES_QUARANTINE_SQL = "WITH " + _CLEAN + """
SELECT s.file_path, s.line_no, s.time, s.value, 'bad_time' AS reason
FROM series_lines s WHERE s.line_no > 1 AND NOT regexp_matches(s.time, '^-?[0-9]+$')
UNION ALL
SELECT s.file_path, s.line_no, s.time, s.value, 'bad_value'
FROM series_lines s WHERE s.line_no > 1 AND NOT regexp_matches(trim(s.value), '^(?:([0-9]+)m)?([0-9]+(?:\\.[0-9]+)?)$')
"""

SERIES_INVENTORY_SQL = "WITH " + _CLEAN + """,
h AS (SELECT file_path, max(time || ',' || value) AS header FROM series_lines WHERE line_no = 1 GROUP BY 1),
b AS (SELECT file_path, any_value(platform) AS platform, any_value(metric) AS metric, count(*) AS n_lines,
             count(*) FILTER (WHERE ts IS NULL OR value IS NULL) AS n_bad, min(ts) AS first_ts, max(ts) AS last_ts
      FROM clean GROUP BY 1)
SELECT b.file_path, b.platform, b.metric, h.header, b.n_lines, b.n_bad, b.first_ts, b.last_ts
FROM b LEFT JOIN h USING (file_path)
"""

OUT_OF_ORDER_LINES_SQL = "WITH " + _CLEAN + """,
x AS (SELECT DISTINCT file_path, line_no, ts FROM clean WHERE ts IS NOT NULL),
l AS (SELECT *, lag(ts) OVER (PARTITION BY file_path ORDER BY line_no) AS prev_ts FROM x)
SELECT file_path, line_no, ts, prev_ts, CAST(epoch(prev_ts) - epoch(ts) AS BIGINT) AS lag_seconds
FROM l WHERE ts < prev_ts
"""

DURATION_SECONDS_SQL = """
SELECT file_path, line_no, value AS raw,
       CASE WHEN regexp_matches(trim(value), '^(?:([0-9]+)m)?([0-9]+(?:\\.[0-9]+)?)$')
            THEN coalesce(TRY_CAST(nullif(regexp_extract(trim(value), '^(?:([0-9]+)m)?([0-9]+(?:\\.[0-9]+)?)$', 1), '') AS DOUBLE), 0) * 60
                 + CAST(regexp_extract(trim(value), '^(?:([0-9]+)m)?([0-9]+(?:\\.[0-9]+)?)$', 2) AS DOUBLE) END AS seconds
FROM series_lines
WHERE line_no > 1 AND regexp_replace(regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '^[^-]*-(.*)$', 1), '\\.csv$', '') = 'nginx'
"""

RUN_THROUGHPUT_SQL = """
WITH r AS (SELECT run_id, kind, megabytes,
                  CASE WHEN end_ns IS NOT NULL THEN CAST(trunc((end_ns - start_ns) / 1000000.0) AS BIGINT) END AS elapsed_ms
           FROM timed_runs)
SELECT run_id, kind, elapsed_ms,
       CASE WHEN megabytes IS NOT NULL AND elapsed_ms > 0
            THEN CAST((CAST(megabytes AS BIGINT) * 1000000) // elapsed_ms AS DOUBLE) / 1000 END AS mb_per_s
FROM r
"""

_LOG_VALUES = r"""
once AS (SELECT DISTINCT run_id, platform, tool, captured_at, text FROM bench_logs),
r AS (SELECT *,
        CASE tool
          WHEN 'linpack' THEN regexp_extract(text, '(\S+)\s*\z', 1)
          WHEN 'memsweep' THEN CASE WHEN position('seconds: ' IN text) > 0
                                    THEN regexp_extract(substr(text, position('seconds: ' IN text) + 9), '^([0-9.]+)', 1) END
          WHEN 'fio' THEN CASE WHEN position('iops=' IN text) > 0
                               THEN regexp_extract(substr(text, position('iops=' IN text) + 5), '^[ \t]*([0-9.]+)', 1) END
          WHEN 'wget' THEN regexp_extract(text, '=([0-9hm.]+)s', 1)
        END AS raw0,
        CASE tool
          WHEN 'linpack' THEN 'cpu' WHEN 'memsweep' THEN 'mem' WHEN 'wget' THEN 'nginx'
          WHEN 'fio' THEN CASE WHEN regexp_matches(regexp_extract(text, '([^\n]*)iops=', 1), '^[ \t]*read:')
                               THEN 'disk-random-read' ELSE 'disk-random-write' END
        END AS metric
      FROM once),
v AS (SELECT *, nullif(raw0, '') AS raw,
        CASE WHEN tool = 'wget' THEN
               CASE WHEN regexp_matches(trim(raw0), '^(?:([0-9]+)m)?([0-9]+(?:\.[0-9]+)?)$')
                    THEN coalesce(TRY_CAST(nullif(regexp_extract(trim(raw0), '^(?:([0-9]+)m)?([0-9]+(?:\.[0-9]+)?)$', 1), '') AS DOUBLE), 0) * 60
                         + CAST(regexp_extract(trim(raw0), '^(?:([0-9]+)m)?([0-9]+(?:\.[0-9]+)?)$', 2) AS DOUBLE) END
             WHEN regexp_matches(raw0, '^[0-9]+(?:\.[0-9]+)?$') THEN CAST(raw0 AS DOUBLE) END AS value
      FROM r)
"""

COLLECT_BENCHMARK_SERIES_SQL = "WITH " + _LOG_VALUES + """
SELECT run_id, platform, metric, date_trunc('second', captured_at) AS ts, value FROM v WHERE value IS NOT NULL
"""

LOG_PARSE_FAILURES_SQL = "WITH " + _LOG_VALUES + r"""
SELECT run_id, platform, tool, captured_at,
       regexp_extract(regexp_replace(text, '\s+\z', ''), '([^\n]*)\z', 1) AS last_line
FROM v WHERE value IS NULL
"""

EXTRACT_METRICS_SQL = (
    "WITH " + _LOG_VALUES.replace("SELECT DISTINCT run_id, platform, tool, captured_at, text FROM bench_logs",
                                  "SELECT run_id, platform, tool, captured_at, text FROM bench_logs")
    + "SELECT run_id, tool, raw, value FROM v"
)

TIMED_RUN_SERIES_SQL = """
WITH r AS (SELECT run_id, platform, kind, megabytes, start_ns, end_ns,
                  CASE WHEN end_ns IS NOT NULL THEN CAST(trunc((end_ns - start_ns) / 1000000.0) AS BIGINT) END AS ms
           FROM timed_runs),
v AS (SELECT run_id, platform, kind AS metric, to_timestamp(CAST(trunc(start_ns / 1000000000.0) AS BIGINT)) AS ts,
             CASE WHEN starts_with(kind, 'disk-') THEN
                    CASE WHEN megabytes IS NOT NULL AND ms > 0
                         THEN CAST((CAST(megabytes AS BIGINT) * 1000000) // ms AS DOUBLE) / 1000 END
                  WHEN end_ns - start_ns > 0 THEN CAST(end_ns - start_ns AS DOUBLE) END AS value
      FROM r)
SELECT * FROM v WHERE value IS NOT NULL
"""

MACHINE_REPORT_SQL = "WITH " + _CLEAN + "," + _LOG_VALUES + """,
runs AS (SELECT platform, kind AS metric,
                CASE WHEN starts_with(kind, 'disk-') THEN
                       CASE WHEN megabytes IS NOT NULL AND trunc((end_ns - start_ns) / 1000000.0) > 0
                            THEN CAST((CAST(megabytes AS BIGINT) * 1000000) // CAST(trunc((end_ns - start_ns) / 1000000.0) AS BIGINT) AS DOUBLE) / 1000 END
                     WHEN end_ns - start_ns > 0 THEN CAST(end_ns - start_ns AS DOUBLE) END AS value
         FROM timed_runs),
allv AS (SELECT platform, metric, value FROM clean WHERE value IS NOT NULL
         UNION ALL SELECT platform, metric, value FROM v WHERE value IS NOT NULL
         UNION ALL SELECT platform, metric, value FROM runs WHERE value IS NOT NULL)
SELECT platform, metric, count(*) AS n, quantile_disc(value, 0.5) AS lower_median FROM allv GROUP BY 1, 2
"""
