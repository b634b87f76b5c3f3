"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("works", "snapshot_lines", "images", "fetch_log", "manifest_files", "customer_orders",
          "stop_words", "gazetteer", "lexicon", "modifiers", "easy_words")


def run_duckdb(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, float)) or hasattr(value, "dtype") and getattr(value, "ndim", 1) == 0:
        try:
            f = float(value)
        except (TypeError, ValueError):
            return value
        return None if math.isnan(f) else round(f, 6)
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, pd.Timestamp):
        return value.tz_localize(None) if value.tzinfo else value
    return value


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in df.itertuples(index=False, name=None)]
    return sorted(out, key=repr)


def assert_same(spark_df, sql: str, root: str) -> None:
    got = spark_df.toPandas()
    want = run_duckdb(sql, root)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows(got), rows(want)
    if g != w:
        only_g = [r for r in g if r not in set(w)][:3]
        only_w = [r for r in w if r not in set(g)][:3]
        raise AssertionError(f"{len(g)} rows vs {len(w)} expected; only in result: {only_g}; only expected: {only_w}")
