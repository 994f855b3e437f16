"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _norm(value.asDict(), digits)
    return value


def rows_of(df, digits: int = 6):
    cols = df.columns
    return cols, [tuple(_norm(r[c], digits) for c in cols) for r in df.collect()]


def assert_same(df, data_dir: str, sql: str, digits: int = 6, ordered: bool = False):
    cols, got = rows_of(df, digits)
    dcols, want = duck(data_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in dcols], (cols, dcols)
    want = [tuple(_norm(v, digits) for v in r) for r in want]
    if ordered:
        assert got == want
    else:
        assert Counter(got) == Counter(want), _diff(got, want)


def _diff(got, want):
    g, w = Counter(got), Counter(want)
    return f"only spark: {list((g - w).items())[:5]} only duckdb: {list((w - g).items())[:5]}"
