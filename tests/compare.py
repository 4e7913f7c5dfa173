"""Helpers that compare Spark results with DuckDB results row by row."""

from __future__ import annotations

import math

import duckdb

TABLES = ("observations", "release_update", "search_requests", "territory_districts")


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, digits))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("num", round(float(v), digits))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x, digits) for x in v))
    if v is None:
        return ("null",)
    return ("v", v)


def normalise(rows, digits=6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 6, columns=None):
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    cols = columns or d_cols
    assert list(spark_df.columns) == list(d_cols) or columns, (spark_df.columns, d_cols)
    s_rows = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    idx = [d_cols.index(c) for c in cols]
    d_rows = [tuple(r[i] for i in idx) for r in d_rows]
    s, d = normalise(s_rows, digits), normalise(d_rows, digits)
    assert len(s) == len(d), f"row count {len(s)} != {len(d)}"
    for a, b in zip(s, d):
        assert a == b, f"spark {a}\nduckdb {b}"
