"""Comparison of Spark results with DuckDB reference SQL, as bags."""

import datetime as dt
import math

import duckdb

from optionlake.schemas import LANDED


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 8))
    if isinstance(v, (dt.datetime, dt.date)):
        return (3, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    return (5, v)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_bag(df, con, sql: str, tol: float = 2e-6):
    """Spark DataFrame ``df`` equals the rows of ``sql``: same column names,
    same multiset of rows, floats within ``tol``."""
    got_rows = [tuple(r) for r in df.collect()]
    rel = con.sql(sql)
    want_cols = rel.columns
    want_rows = [tuple(r) for r in rel.fetchall()]
    assert df.columns == want_cols, (df.columns, want_cols)
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))
    key = lambda r: tuple(_norm(v) for v in r)
    got_rows.sort(key=key)
    want_rows.sort(key=key)
    bad = [(g, w) for g, w in zip(got_rows, want_rows) if not all(_close(a, b, tol) for a, b in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
