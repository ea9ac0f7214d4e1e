"""Comparison helpers shared by the tests."""

import datetime as dt
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("assets", "price_ticks", "chart_pages", "candle_pages", "sentiment_feed", "trend_lines",
          "panel_history", "score_requests", "served_predictions")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with the landed tables as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and np.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        text = pd.Timestamp(v).isoformat()
        return text[:-9] if text.endswith("T00:00:00") else text
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def records(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for row in df[list(columns)].itertuples(index=False):
        out.append(tuple(_norm(v) for v in row))
    return out


def assert_same_rows(spark_pdf: pd.DataFrame, oracle_pdf: pd.DataFrame, rtol=1e-9, atol=1e-12):
    """Same columns and the same multiset of rows; floats within tolerance."""
    assert list(spark_pdf.columns) == list(oracle_pdf.columns), (list(spark_pdf.columns), list(oracle_pdf.columns))
    cols = list(spark_pdf.columns)
    a = records(spark_pdf, cols)
    b = records(oracle_pdf, cols)
    assert len(a) == len(b), (len(a), len(b))

    def key(r):
        return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in r)

    a.sort(key=key)
    b.sort(key=key)
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= atol + rtol * max(abs(x), abs(y)), (c, ra, rb)
            else:
                assert x == y, (c, ra, rb)
