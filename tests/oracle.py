"""Compare a Spark job's rows with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["monitor_sites", "hourly_payloads", "history_log", "current_polls", "saved_models"]


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    result = con.execute(sql)
    cols = [d[0] for d in result.description]
    return cols, result.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def canonical(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(df, data_dir: str, sql: str, digits: int = 9) -> list[str]:
    """Differences between the job's rows and the reference rows (empty when equal)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    a, b = canonical(s_rows, digits), canonical(d_rows, digits)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs reference {len(b)}")
    sa, sb = set(a), set(b)
    only_s = [r for r in a if r not in sb][:3]
    only_d = [r for r in b if r not in sa][:3]
    if only_s or only_d:
        problems.append(f"only in spark: {only_s}")
        problems.append(f"only in reference: {only_d}")
    return problems
