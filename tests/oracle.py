"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd
import datetime


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return ("num", round(v + 0.0, 6))
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return ("num", round(float(v), 6))
    try:
        if pd.isna(v):
            return ("null",)
    except (TypeError, ValueError):
        pass
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, datetime.date):
        return ("date", v.isoformat())
    return ("val", v)


def normalized(rows, positions) -> list[tuple]:
    out = [tuple(_norm(r[i]) for i in positions) for r in rows]
    out.sort(key=repr)
    return out


def assert_same_rows(spark_df, folder: str, sql: str, columns=None):
    columns = list(columns or spark_df.columns)
    got = spark_df.select(*columns).collect()
    want_cols, want = duckdb_rows(folder, sql)
    missing = [c for c in columns if c not in want_cols]
    assert not missing, f"columns missing from the SQL result: {missing}"
    g = normalized(got, range(len(columns)))
    w = normalized(want, [want_cols.index(c) for c in columns])
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs duckdb {len(w)}"
    bad = [(a, b) for a, b in zip(g, w) if a != b]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
