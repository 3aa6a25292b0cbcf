"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the raw tables of ``folder`` as views."""
    con = duckdb.connect()
    for t in ("scoring_orders", "financial_risk", "ae_weights"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare(spark_df, con, sql: str, digits: int = 9, rel: float = 1e-6, abs_tol: float = 1e-9) -> list[str]:
    """Problems found between the two results (empty when they agree)."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c], digits) for c in cols) for r in spark_df.collect()]
    res = con.sql(sql)
    dcols = [c.lower() for c in res.columns]
    problems = []
    if [c.lower() for c in cols] != dcols:
        problems.append(f"columns differ: spark={cols} sql={dcols}")
        return problems
    want = [tuple(_norm(v, digits) for v in r) for r in res.fetchall()]
    if len(got) != len(want):
        problems.append(f"row count differs: spark={len(got)} sql={len(want)}")
    got.sort(key=_key)
    want.sort(key=_key)
    for a, b in zip(got, want):
        if not _close(a, b, rel, abs_tol):
            problems.append(f"row differs:\n  spark={a}\n  sql  ={b}")
            if len(problems) > 3:
                break
    return problems
