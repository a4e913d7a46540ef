"""Reading the raw input tables.

Every raw table is one Parquet dataset named after the table inside a data
folder.  Readers only name the folder and table; projection and filters that
the operators apply later are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table of the data folder, with the files it has now."""
    return spark.read.parquet(table_path(data_dir, name))


def read_optional(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet dataset at ``path``, or an empty relation of ``schema`` when it is absent.

    Optional sources (a telemetry feed not enabled in a workspace, a table not
    created yet) yield typed empty results instead of failing the job.
    """
    try:
        df = spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _as_date(value: str | date | datetime) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(value)


def utc_day_window(ts: str | Column, start: str | date, end: str | date) -> Column:
    """Inclusive range of UTC calendar days on a timestamp, written as a half-open range on the
    raw column so that Parquet row-group statistics can prune it."""
    col = F.col(ts) if isinstance(ts, str) else ts
    lo = _as_date(start)
    hi = _as_date(end) + timedelta(days=1)
    return (col >= F.lit(datetime(lo.year, lo.month, lo.day))) & (col < F.lit(datetime(hi.year, hi.month, hi.day)))


def read_window(df: DataFrame, ts: str, start: str | date, end: str | date, tenant_col: str | None = None,
                tenant: object | None = None) -> DataFrame:
    """Rows whose timestamp falls on a UTC day in ``[start, end]``, optionally for one tenant."""
    out = df.where(utc_day_window(ts, start, end))
    if tenant_col is not None and tenant is not None:
        out = out.where(F.col(tenant_col) == F.lit(tenant))
    return out
