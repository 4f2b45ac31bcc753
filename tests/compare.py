"""Compare a Spark result with a DuckDB result, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "trade_prints", "book_snapshots", "dense_trades", "dense_books", "kline_pages", "quote_ticks", "step_trace", "fill_log", "episode_log",
    "training_log", "eval_log", "sweep_runs", "rollouts", "policy_weights",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, digits - 1 - mag)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def normalized(rows, digits: int = 9):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def close(a, b, rel: float = 1e-7, abs_tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "nan" or b == "nan":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def diff(spark_df, con, sql: str, rel: float = 1e-7, abs_tol: float = 1e-9, show: int = 5) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when they agree)."""
    cols = spark_df.columns
    s_rows = normalized([tuple(r[c] for c in cols) for r in spark_df.collect()])
    d = con.execute(sql)
    d_cols = [x[0] for x in d.description]
    d_rows = normalized(d.fetchall())
    problems = []
    if [c.lower() for c in d_cols] != [c.lower() for c in cols]:
        problems.append(f"columns differ: spark={cols} sql={d_cols}")
        return problems
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark={len(s_rows)} sql={len(d_rows)}")
    bad = 0
    for a, b in zip(s_rows, d_rows):
        if not all(close(x, y, rel, abs_tol) for x, y in zip(a, b)):
            bad += 1
            if bad <= show:
                problems.append(f"spark={a}\n  sql={b}")
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
