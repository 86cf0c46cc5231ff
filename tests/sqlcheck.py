"""Run SQL restatements in DuckDB over the stored tables and compare with Spark results."""

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["raw_listings", "legacy_listings", "listing_pages", "municipalities", "neighborhoods", "tracts", "gazetteer"]


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v).value
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).value
    if hasattr(v, "tolist") and not isinstance(v, str):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if pd.isna(v) if not isinstance(v, (list, tuple, dict)) else False:
        return None
    return v


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def rows(df: pd.DataFrame, columns, key):
    out = []
    for rec in df[list(columns)].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    idx = [list(columns).index(k) for k in key]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in (r[i] for i in idx)))


def assert_same(spark_df, sql: str, data_dir: str, key):
    got = spark_df.toPandas()
    want = duck(sql, data_dir)
    columns = list(got.columns)
    assert set(columns) == set(want.columns), (set(columns) ^ set(want.columns))
    a, b = rows(got, columns, key), rows(want, columns, key)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from SQL"
    for x, y in zip(a, b):
        assert all(_same(p, q) for p, q in zip(x, y)), f"\nspark {x}\nsql   {y}"
