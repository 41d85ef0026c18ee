"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

import datetime
import math
import os

import duckdb

TABLES = ("image_files", "search_runs", "saved_models", "predict_runs", "run_scores", "embeddings")


def duck(base):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, datetime.datetime):
        return round(value.timestamp(), 3)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if hasattr(value, "tolist"):
        return norm(value.tolist())
    return value


def spark_rows(df):
    cols = df.columns
    return cols, sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def duck_rows(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    index = [names.index(c) for c in cols]
    return sorted((tuple(norm(row[i]) for i in index) for row in rel.fetchall()), key=repr)
