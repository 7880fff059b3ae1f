"""Compare a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from tests.conftest import TABLES


def duck(location: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{location}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, r, strict=True)) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return v
    return v


def _same(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
        return decimal.Decimal(str(a)) == decimal.Decimal(str(b))
    return _norm(a) == _norm(b)


def diff(spark_rows: list[dict], duck_rows: list[dict], key: list[str]) -> list[str]:
    """Human-readable differences between two row sets, matched on ``key``."""
    problems = []

    def keyed(rows):
        out = {}
        for r in rows:
            k = tuple(_norm(r[c]) for c in key)
            if k in out:
                problems.append(f"duplicate key {k}")
            out[k] = r
        return out

    s, d = keyed(spark_rows), keyed(duck_rows)
    for k in sorted(set(s) - set(d), key=str)[:5]:
        problems.append(f"only in spark: {k}")
    for k in sorted(set(d) - set(s), key=str)[:5]:
        problems.append(f"only in reference: {k}")
    if len(s) != len(d):
        problems.append(f"row counts differ: spark {len(s)} reference {len(d)}")
    for k in set(s) & set(d):
        for c, v in s[k].items():
            if c not in d[k]:
                problems.append(f"column {c} missing in reference")
                continue
            if not _same(v, d[k][c]):
                problems.append(f"{k} {c}: spark {v!r} reference {d[k][c]!r}")
                if len(problems) > 20:
                    return problems
    return problems
