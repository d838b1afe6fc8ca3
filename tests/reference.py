"""Run reference SQL with DuckDB over a data folder and compare with a Spark result."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["cell_towers", "cell_towers_later", "spots", "text_lines", "series_lines", "bench_logs", "timed_runs", "platforms"]


def connect(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v + 1e-11, digits)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def bag(rows, digits=6):
    out = [tuple(_norm(x, digits) for x in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def assert_same(df, con, sql, digits=6):
    got = bag([tuple(r) for r in df.collect()], digits)
    exp = bag(con.execute(sql).fetchall(), digits)
    assert len(got) == len(exp)
    assert got == exp
