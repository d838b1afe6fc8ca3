"""Named jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds one Parquet file per table (``cell_towers.parquet``,
``spots.parquet``, ``text_lines.parquet``, ``series_lines.parquet``,
``bench_logs.parquet``, ``timed_runs.parquet``, ``platforms.parquet``).
Module-level ``*_SQL`` constants restate a job in plain SQL over the same
tables, as an independent reference for tests.
"""
