"""Comparing a Spark result with a SQL statement run by DuckDB over the same Parquet files."""

import math
import os

import duckdb


def duck(sql, folder):
    """Run ``sql`` in DuckDB with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 3)) if isinstance(v, float) else str(v)) for v in row)


def rows_close(a, b, rel=1e-7, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and isinstance(b, float) and (math.isinf(a) or math.isinf(b)):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (list, tuple)) or isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(rows_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_matches_sql(df, sql, folder, rel=1e-7, abs_=1e-6):
    """The Spark result ``df`` equals ``sql`` over the tables of ``folder``, as a bag of rows."""
    cols, expected = duck(sql, folder)
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols, (df.columns, cols)
    assert len(got) == len(expected), (len(got), len(expected))
    got_s = sorted((tuple(_norm(v) for v in r) for r in got), key=_sort_key)
    exp_s = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    for g, e in zip(got_s, exp_s):
        assert all(rows_close(x, y, rel, abs_) for x, y in zip(g, e)), (g, e)
