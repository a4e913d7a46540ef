"""Results kept in a store for lookups, so that a question about one customer doesn't rate all usage again.

A result is written in ranges of a key, with the smallest and largest key of every file in a log.
A lookup reads only the files whose range its key falls in.  Every result also carries a
stamp of the raw files that it was made from.  Once any of them changes, the next lookup builds it anew.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratewise.sources.store import TableStore, lasting_store
from ratewise.sources.tables import table_path

RESULTS = "served_results"
FILES = "served_files"
RESULT_SCHEMA = (StructType().add("name", "string").add("stamp", "string").add("folder", "string")
                 .add("written_at", "timestamp"))
FILE_SCHEMA = StructType().add("folder", "string").add("file", "string").add("low", "long").add("high", "long")


def input_stamp(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> str:
    """A text that changes with the files of raw tables: their paths, lengths and times of change.

    Only the file listing is read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
             .load([table_path(data_dir, name) for name in tables]))
    print_ = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, total = files.agg(F.count("*"), F.sum(print_)).first()
    return f"{count}:{total}"


def _build(store: TableStore, name: str, stamp: str, rows: DataFrame, key: str | None) -> str:
    """Write a result; its log entry comes last, so a build that fails halfway leaves nothing to read."""
    folder = f"{name}/{uuid.uuid4().hex}"
    if key:
        rows = rows.repartitionByRange(F.expr(key)).sortWithinPartitions(F.expr(key))
    rows.write.parquet(store.path(folder))
    if key:
        written = store.spark.read.parquet(store.path(folder))
        store.append_rows(FILES, written.groupBy(F.expr("_metadata.file_name").alias("file")).agg(
            F.min(F.expr(key)).cast("bigint").alias("low"), F.max(F.expr(key)).cast("bigint").alias("high"))
            .select(F.lit(folder).alias("folder"), "file", "low", "high"))
    store.append_rows(RESULTS, store.spark.createDataFrame(
        [(name, stamp, folder, datetime.now(timezone.utc))], RESULT_SCHEMA))
    return folder


def served(spark: SparkSession, data_dir: str, name: str, inputs: Sequence[str], build: Callable[[], DataFrame],
           store: TableStore | None = None, key: str | None = None, low: int | None = None, high: int | None = None,
           parameters: str = "") -> DataFrame:
    """The rows that ``build`` makes of the raw tables ``inputs``, from the store if it has them for the present files.

    ``key`` is an SQL expression for a whole number.  With ``low`` and ``high``, rows outside that range may
    be missing, and only files that overlap it are read.  ``parameters`` names what else the result
    depends on.  Without a store or a lasting one in the session's settings, ``build`` answers directly.
    """
    store = store or lasting_store(spark)
    if store is None:
        return build()
    stamp = f"{input_stamp(spark, data_dir, inputs)} {parameters}"
    known = (store.read_or_empty(RESULTS, RESULT_SCHEMA).where((F.col("name") == name) & (F.col("stamp") == stamp))
             .orderBy(F.col("written_at").desc()).first())
    folder = known["folder"] if known else _build(store, name, stamp, build(), key)
    path = store.path(folder)
    if key is None or low is None or high is None:
        return spark.read.parquet(path)
    files = store.read_or_empty(FILES, FILE_SCHEMA).where(
        (F.col("folder") == folder) & (F.col("low") <= high) & (F.col("high") >= low)).select("file").collect()
    if not files:
        return spark.read.parquet(path).where(F.lit(False))
    return spark.read.parquet(*(os.path.join(path, f["file"]) for f in files))


def served_for_customer(spark: SparkSession, data_dir: str, name: str, inputs: Sequence[str],
                        build: Callable[[], DataFrame], customer: int | None, store: TableStore | None = None,
                        parameters: str = "") -> DataFrame:
    """``served`` rows in ranges of ``customer_id``, at least all those of ``customer``; all rows for none."""
    return served(spark, data_dir, name, inputs, build, store, "customer_id", customer, customer, parameters)
