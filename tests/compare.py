"""Compare a Spark result with a DuckDB statement of the expected rows over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["cover_plots", "cover_types", "movie_catalog", "rating_lines", "broker_messages"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return round(float(v), places)
    except Exception:
        pass
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of_spark(df, places=6):
    return [tuple(_norm(v, places) for v in r) for r in df.collect()]


def rows_of_duck(con, sql, places=6):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(v, places) for v in r) for r in res.fetchall()]


def assert_same(df, con, sql, places=6, ordered=False):
    cols, expected = rows_of_duck(con, sql, places)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got = rows_of_spark(df, places)
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    assert len(got) == len(expected), f"{len(got)} rows != {len(expected)}"
    for g, e in zip(got, expected):
        assert g == e, f"{g} != {e}"
