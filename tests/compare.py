"""Helpers to compare a Spark result with a DuckDB reference as multisets."""

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["payloads", "landed_items", "seen_hashes", "collection_runs", "feed_sources",
          "search_terms", "lemma_lexicon", "search_queries"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows(pdf: pd.DataFrame, columns=None):
    cols = columns or list(pdf.columns)
    out = []
    for rec in pdf[cols].itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and pd.isna(x)) else x)
                         if not isinstance(x, (list, tuple)) else _norm(x) for x in rec))
    return sorted(out, key=repr)


def spark_rows(df, columns=None):
    return rows(df.toPandas(), columns)


def duck_rows(con, sql, columns=None):
    return rows(con.sql(sql).df(), columns)
