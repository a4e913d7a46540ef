"""Comparison helpers for tests: Spark results against DuckDB or brute-force answers."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd

PLANS_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "ratewise", "plans")


def normalise(value, places: int = 6):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, decimal.Decimal):
        return round(float(value), places)
    if isinstance(value, float):
        return round(value, places)
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, places) for v in value)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, datetime.date):
        return datetime.datetime(value.year, value.month, value.day)
    return value


def as_rows(pdf: pd.DataFrame, columns: list[str], places: int = 6) -> list[tuple]:
    rows = [tuple(normalise(v, places) for v in r) for r in pdf[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=repr)


def duck(data_dir: str, tables: list[str]) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def oracle(data_dir: str, sql_file: str, tables: list[str]) -> pd.DataFrame:
    with open(os.path.join(PLANS_DIR, sql_file)) as fh:
        sql = fh.read()
    return duck(data_dir, tables).execute(sql).fetchdf()


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)
