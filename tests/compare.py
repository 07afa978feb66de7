"""Helpers to compare a Spark result with DuckDB's result of cross-check SQL, as multisets."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["flight_legs", "carrier_codes", "airports", "job_event_log", "leg_reports"]

_DUCK_TYPES = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string",
               "BOOLEAN": "boolean", "DATE": "date", "TIMESTAMP": "timestamp_ntz"}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_result(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[pd.DataFrame, list[str]]:
    rel = con.sql(sql)
    types = [_DUCK_TYPES.get(str(t), str(t)) for t in rel.types]
    return rel.df(), types


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, float):
        return (1, f"{round(v, 6):.6f}")
    return (1, str(v))


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        text = str(v)
        return text[:10] if text.endswith(" 00:00:00") else text
    if isinstance(v, (bool,)):
        return bool(v)
    try:
        import numpy as np
        if isinstance(v, np.generic):
            return v.item()
    except ImportError:
        pass
    if v is pd.NA:
        return None
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple(_key(v) for v in r))


def same_value(a, b, rel: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if hasattr(a, "isoformat") or hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same_rows(spark_df, con, sql: str, rel: float = 1e-9) -> None:
    """Same column names, types and rows (as a multiset) as DuckDB's result of ``sql``."""
    expected, types = duck_result(con, sql)
    got_types = [f.dataType.simpleString() for f in spark_df.schema.fields]
    assert list(spark_df.columns) == list(expected.columns), (spark_df.columns, expected.columns)
    assert got_types == types, (got_types, types)
    got = rows_of(spark_df.toPandas())
    exp = rows_of(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert all(same_value(x, y, rel) for x, y in zip(g, e)), (g, e)
