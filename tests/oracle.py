"""Helpers to compare a Spark job with its DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("order_exports", "roster_sheets", "menu_samples")


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return float(f"{float(v):.9g}")
    except ImportError:
        pass
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def compare(spark_df, con, sql: str, max_report: int = 5) -> list[str]:
    """Differences between the Spark result and the SQL result, as messages (empty when equal)."""
    scols, srows = rows_of_spark(spark_df)
    dcols, drows = rows_of_duck(con, sql)
    problems = []
    if scols != dcols:
        problems.append(f"columns differ: spark {scols} vs sql {dcols}")
        common = [c for c in scols if c in dcols]
        srows = [tuple(r[scols.index(c)] for c in common) for r in srows]
        drows = [tuple(r[dcols.index(c)] for c in common) for r in drows]
        scols = common
    if len(srows) != len(drows):
        problems.append(f"row counts differ: spark {len(srows)} vs sql {len(drows)}")
    srows.sort(key=_key)
    drows.sort(key=_key)
    bad = 0
    for a, b in zip(srows, drows):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            bad += 1
            if bad <= max_report:
                diff = {c: (x, y) for c, x, y in zip(scols, a, b) if not _close(x, y)}
                problems.append(f"row differs: {diff}")
    if bad:
        problems.append(f"{bad} differing rows of {len(srows)}")
    return problems
