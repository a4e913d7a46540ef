"""Writing tables: versioned snapshots, append-only logs and insert-only merges.

Plain Parquet has no row updates, so mutable records are rebuilt as whole
snapshots and logs only ever grow.  Nothing is ever deleted: each snapshot is
written to a new version folder and then recorded in the table's append-only
version log, and readers take the newest recorded version.  A snapshot may
therefore be derived from the table it replaces, a crashed write leaves the
previous version current, and older versions stay readable for audit.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from ratewise.session import TABLES_DIR_CONF, checkpoint_root, fresh_store_path

VERSION_LOG = "_versions"


def _missing(err: AnalysisException) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


class TableStore:
    """A folder of named Parquet tables, one sub-folder per table.

    A snapshot table ``t`` keeps its versions in ``t/v=<version>`` and their order in
    the log ``t/_versions``; a log table ``t`` is a plain Parquet folder that only
    receives appends.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _current_version(self, name: str) -> str | None:
        try:
            log = self.spark.read.parquet(os.path.join(self.path(name), VERSION_LOG))
        except AnalysisException as err:
            if _missing(err):
                return None
            raise
        row = log.agg(F.max("version")).first()
        return row[0] if row else None

    def read(self, name: str) -> DataFrame:
        """The newest snapshot of a snapshot table, or the whole of a log table."""
        version = self._current_version(name)
        if version is not None:
            return self.spark.read.parquet(os.path.join(self.path(name), f"v={version}"))
        return self.spark.read.parquet(self.path(name))

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """The table, or an empty relation of ``schema`` when it was never written."""
        try:
            df = self.read(name)
        except AnalysisException as err:
            if _missing(err):
                return self.spark.createDataFrame([], schema)
            raise
        return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def exists(self, name: str) -> bool:
        try:
            self.read(name).schema
        except AnalysisException as err:
            if _missing(err):
                return False
            raise
        return True

    def write_snapshot(self, name: str, df: DataFrame) -> DataFrame:
        """Make ``df`` the table's new current version and return it as written.

        The new version goes to its own folder, so ``df`` may read the current
        version; the version log is appended only after the data is fully written.
        """
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        version = f"{stamp}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(os.path.join(self.path(name), f"v={version}"))
        entry = self.spark.createDataFrame(
            [(version, datetime.now(timezone.utc))], "version string, written_at timestamp"
        )
        entry.write.mode("append").parquet(os.path.join(self.path(name), VERSION_LOG))
        return self.spark.read.parquet(os.path.join(self.path(name), f"v={version}"))

    def append_rows(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Append to a log table under its existing column order and types."""
        if self.exists(name):
            df = df.to(self.read(name).schema)
        df.write.mode("append").partitionBy(*partition_by).parquet(self.path(name))

    def insert_new(self, name: str, source: DataFrame, key: Sequence[str], among: Column | None = None) -> DataFrame:
        """Insert-only merge into a log table: append source rows whose key the table lacks.

        The source must already hold one row per key.  ``among`` may narrow the table to the rows that can have
        keys of the source; files and row groups without any are then not read.  Returns the rows appended,
        materialised before the append so that they do not change once it lands.
        """
        if self.exists(name):
            target = self.read(name)
            target = target if among is None else target.where(among)
            fresh = source.join(target.select(*key), list(key), "left_anti").to(target.schema)
        else:
            fresh = source
        checkpoint_root(source.sparkSession)
        fresh = fresh.checkpoint(eager=True)
        fresh.write.mode("append").parquet(self.path(name))
        return fresh


def lasting_store(spark: SparkSession) -> TableStore | None:
    """The store in the folder that ``ratewise.tables.dir`` names, which all jobs share; None without that setting."""
    folder = spark.conf.get(TABLES_DIR_CONF, None)
    return TableStore(spark, folder) if folder else None


def default_store(spark: SparkSession, label: str) -> TableStore:
    """The lasting store, or for a trial run without one an empty store of its own."""
    return lasting_store(spark) or TableStore(spark, fresh_store_path(spark, label))


def ensure_columns(df: DataFrame, columns: Mapping[str, DataType | str]) -> DataFrame:
    """Add each missing column as a typed null; present columns are left as they are.

    Safe to repeat: a second call finds every column and changes nothing.
    """
    existing = {c.lower() for c in df.columns}
    extra = {name: F.lit(None).cast(dtype) for name, dtype in columns.items() if name.lower() not in existing}
    return df.withColumns(extra) if extra else df


def table_changes(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Row-level differences between two snapshots of a keyed table.

    One row per key that differs: ``insert`` (only in new), ``delete`` (only in
    old) or ``update`` (non-key values differ, nulls equal to nulls), with the
    differing column names in table column order.  A full outer join on the key
    co-partitions both snapshots, so the work spreads by key.
    """
    key = list(key)
    value_cols = [c for c in new.columns if c not in key]
    o = old.select(*key, F.struct(*[F.col(c) for c in value_cols]).alias("_old"), F.lit(True).alias("_in_old"))
    n = new.select(*key, F.struct(*[F.col(c) for c in value_cols]).alias("_new"), F.lit(True).alias("_in_new"))
    joined = o.join(n, key, "full_outer")
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in value_cols]),
        lambda x: x.isNotNull(),
    )
    change_type = (
        F.when(F.col("_in_old").isNull(), F.lit("insert"))
        .when(F.col("_in_new").isNull(), F.lit("delete"))
        .otherwise(F.lit("update"))
    )
    out = joined.select(
        *key,
        change_type.alias("change_type"),
        F.when(F.col("_in_old").isNotNull() & F.col("_in_new").isNotNull(), diffs)
        .otherwise(F.array().cast("array<string>"))
        .alias("changed_columns"),
    )
    return out.where((F.col("change_type") != "update") | (F.size("changed_columns") > 0))
