"""Run a job on Spark and its oracle SQL on DuckDB over the same tables, and compare."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

from pedalcube import jobs, streaming_jobs
from pedalcube.oracle import compose

TABLES = ["ride_log", "feed_lines", "ride_resend", "station_watch"]


def duck(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 6) if math.isfinite(v) else v)
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize())
    if v is None:
        return ("", "")
    if isinstance(v, (dt.datetime, dt.date)):
        return ("t", v.isoformat())
    return (type(v).__name__, v)


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        return a is not None and b is not None and decimal.Decimal(a) == decimal.Decimal(b)
    return a == b


def job(name: str):
    return getattr(jobs, name, None) or getattr(streaming_jobs, name)


def compare(spark, tables_dir: str, name: str) -> str | None:
    """None when the job matches its oracle, else a description of the difference."""
    df = job(name)(spark, tables_dir)
    got = [tuple(r) for r in df.collect()]
    names, want = duck(tables_dir, compose(name))
    if df.columns != names:
        return f"columns {df.columns} != {names}"
    if len(got) != len(want):
        return f"{len(got)} rows != {len(want)} rows"
    key = lambda row: tuple(_norm(v) for v in row)
    for g, w in zip(sorted(got, key=key), sorted(want, key=key)):
        if len(g) != len(w) or not all(_same(a, b) for a, b in zip(g, w)):
            return f"row {g} != {w}"
    return None
