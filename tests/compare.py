"""Compare a Spark result with a DuckDB statement over the same stored tables."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from airlens.plans import oracles
from airlens.sources.tables import TABLES, table_path


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    return v


def duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = table_path(data_dir, t)
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con, con.execute(sql)


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def oracle_rows(data_dir, name, columns):
    con, res = duck(data_dir, oracles.statement(name))
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in res.fetchall()]


def assert_same(spark_df, data_dir, name):
    got = rows_of(spark_df)
    want = oracle_rows(data_dir, name, spark_df.columns)
    cg, cw = Counter(got), Counter(want)
    missing = list((cw - cg).elements())[:5]
    extra = list((cg - cw).elements())[:5]
    assert not missing and not extra, (
        f"{name}: {len(got)} rows vs {len(want)} oracle rows\n"
        f"oracle only: {missing}\nspark only: {extra}"
    )
    return len(got)
