"""Run SQL over a folder of Parquet tables in DuckDB and compare row sets."""

import math
import os


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(float(a) - float(b)) <= 1e-6 * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((x is None, round(x, 4) if isinstance(x, float) else str(x)) for x in row)


def sql_rows(tables_dir, sql, columns):
    import duckdb
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    rel = con.sql(sql)
    idx = [rel.columns.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_rows(got, want):
    """Both hold the same rows, in any order, with doubles equal to six digits."""
    got = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    want = sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    bad = [(a, b) for a, b in zip(got, want) if not _close(a, b)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:2]}"


def assert_same_rows(df, tables_dir, sql):
    assert_rows(df.collect(), sql_rows(tables_dir, sql, df.columns))
