"""Helpers that compare a Spark DataFrame with a DuckDB query, as multisets."""

from __future__ import annotations

import datetime as dt
import json
import os

import duckdb
from pyspark.sql import DataFrame, Row


def data_root() -> str:
    """The folder holding the sf0.001, sf0.01, sf0.1 and odd table sets."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``tables`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(tables)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables, f)}')")
    return con


def norm(value, json_text: bool = False):
    """A hashable, order-free-comparable form of a result value."""
    if isinstance(value, Row):
        return tuple(sorted((k, norm(v)) for k, v in value.asDict().items()))
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, (bytearray, memoryview)):
        return bytes(value)
    if json_text and isinstance(value, str):
        return norm(json.loads(value))
    if isinstance(value, float):
        return float(f"{value:.12g}")  # sums may run in another order
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def spark_rows(df: DataFrame, json_cols=()) -> list[tuple]:
    cols = df.columns
    return sorted(
        (tuple(norm(r[c], c in json_cols) for c in cols) for r in df.collect()), key=_key
    )


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, json_cols=()) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    rows = [tuple(norm(v, c in json_cols) for c, v in zip(cols, r)) for r in rel.fetchall()]
    return cols, sorted(rows, key=_key)


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, json_cols=()) -> int:
    """Assert equal column names and equal row multisets; return the row count."""
    cols, expected = duck_rows(con, sql, json_cols)
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = spark_rows(df, json_cols)
    if got != expected:
        missing = [r for r in expected if r not in got][:5]
        extra = [r for r in got if r not in expected][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; missing {missing}; unexpected {extra}"
        )
    return len(got)
