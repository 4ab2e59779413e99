"""DuckDB over the parquet tables, and an order-free row comparison."""

import datetime as _dt
import math
import os

import duckdb

TABLES = (
    "registry", "vital_status", "vitals", "specimens", "scans", "scan_types",
    "sample_requests", "manifest", "ch_calls", "body_comp",
)


def run_sql(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, _dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(df, folder, sql):
    cols, drows = run_sql(folder, sql)
    got = sorted((tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=_key)
    want = sorted((tuple(norm(v) for v in r) for r in drows), key=_key)
    assert len(got) == len(want)
    assert got == want
