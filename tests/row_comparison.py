"""Row comparison of a Spark result with a DuckDB query over the stored tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("payments", "model_scores", "training_history")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def normalize(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "as_tuple") and hasattr(value, "quantize"):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    return value


def normalized_rows(rows) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, sql: str, tables_dir: str):
    """The DataFrame and the DuckDB query return the same columns and rows (any order)."""
    con = duck(tables_dir)
    rel = con.sql(sql)
    expected = normalized_rows(rel.fetchall())
    actual = normalized_rows(spark_df.collect())
    assert spark_df.columns == list(rel.columns)
    assert len(actual) == len(expected)
    mismatches = [(a, e) for a, e in zip(actual, expected) if a != e]
    assert not mismatches, mismatches[:5]
