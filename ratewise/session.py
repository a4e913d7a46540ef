"""Session settings and the shared storage root for written tables.

Billing months and day buckets are calendar values in UTC, so every job runs
with the session time zone pinned to UTC.  Written tables and checkpoints go
to the shared folder named by ``spark.checkpoint.dir``; a run that finds it
unset on a local master (tests, a laptop) gets a private temporary folder,
while a cluster without it is a configuration error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

TABLES_DIR_CONF = "ratewise.tables.dir"
BATCH_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_AT_ONCE = 1_000


# Settings for a large cluster: many initial shuffle partitions that adaptive execution
# coalesces to about the advisory size, bigger scan splits, skew splitting on, and a
# broadcast threshold that still keeps every broadcast side small.  Stream state lives in
# RocksDB, so that it may outgrow the memory of executors.
CLUSTER_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_cluster_session(app_name: str = "ratewise") -> SparkSession:
    """A session for a cluster; the master and ``spark.checkpoint.dir`` come from the submit config."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in CLUSTER_SETTINGS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def build_session(master: str = "local[*]", app_name: str = "ratewise", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings every ratewise job assumes."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC; calendar months and days are UTC throughout."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def hand_over_few_texts(spark: SparkSession) -> None:
    """Let Python tasks of the session get at most ``TEXTS_AT_ONCE`` rows at once.

    Spark and Python each hold a whole batch, which takes much memory where rows are long texts.
    """
    if not 0 < int(spark.conf.get(BATCH_ROWS_CONF)) <= TEXTS_AT_ONCE:
        spark.conf.set(BATCH_ROWS_CONF, str(TEXTS_AT_ONCE))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set to a private temporary one only on a local master."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="ratewise-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def fresh_store_path(spark: SparkSession, label: str) -> str:
    """A new, empty table folder for one run of a job, beside the checkpoints."""
    return os.path.join(checkpoint_root(spark), "ratewise-tables", f"{label}-{uuid.uuid4().hex[:12]}")
