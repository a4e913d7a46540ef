"""Anomaly detection, alert dispatch and monitoring jobs.

The anomaly table and the alert log live in a :class:`TableStore`, so daily
runs see the previous run's acknowledgements and delivered alerts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from ratewise.functions.ids import parse_whole_id_literal
from ratewise.operators import anomalies as an
from ratewise.plans.billing import BILLING_INPUTS, INVOICE_TABLE, invoice_incremental_run, raw_invoices
from ratewise.session import checkpoint_root
from ratewise.sources.served import served_for_customer
from ratewise.sources.store import TableStore, default_store
from ratewise.sources.tables import read_table

ANOMALY_TABLE = "billing_anomalies"
SCORED_TABLE = "scored_invoices"
ALERT_TABLE = "billing_monitoring_state"
DEFAULT_AS_OF = datetime(2027, 1, 1)

ACK_FIELDS = [
    StructField("acknowledged_by", StringType()),
    StructField("acknowledged_user", StringType()),
    StructField("acknowledged_at", TimestampType()),
    StructField("acknowledgement_reason", StringType()),
]


def _store(spark: SparkSession, store: TableStore | None, label: str = "monitoring") -> TableStore:
    return store or default_store(spark, label)


def detected_anomalies(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Anomalies of the current invoices (not written)."""
    return an.detect_anomalies(raw_invoices(spark, data_dir), as_of)


def anomaly_detection_run(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                          store: TableStore | None = None) -> DataFrame:
    """Score invoices, replace the anomaly table and keep acknowledgements of surviving ids."""
    store = _store(spark, store)
    fresh = detected_anomalies(spark, data_dir, as_of)
    previous_schema = StructType([StructField("anomaly_id", StringType()), *ACK_FIELDS])
    previous = store.read_or_empty(ANOMALY_TABLE, previous_schema)
    table = an.carry_acknowledgements(fresh, previous)
    written = store.write_snapshot(ANOMALY_TABLE, table)
    return written.select(*an.ANOMALY_COLUMNS)


def anomaly_refresh_run(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, store: TableStore | None = None,
                        arrivals: DataFrame | None = None) -> DataFrame:
    """Take in newly arrived usage files and score only the customers whose invoices they changed.

    The invoices of the last scoring are kept beside the anomaly table.  A customer is scored again if any
    invoice has more events than then, so a run that stopped after the invoices is completed by the
    next one.  Returns the anomalies raised, withdrawn or repriced.
    """
    store = _store(spark, store)
    if not store.exists(SCORED_TABLE):
        invoice_incremental_run(spark, data_dir, store, read_table(spark, data_dir, "usage_arrivals").limit(0))
        _score_changed(store, as_of)
    invoice_incremental_run(spark, data_dir, store, arrivals)
    return _score_changed(store, as_of)


def _score_changed(store: TableStore, as_of: datetime) -> DataFrame:
    invoices = store.read(INVOICE_TABLE)
    now = invoices.select("customer_id", "event_month", "total_charges", "event_count")
    before = store.read_or_empty(SCORED_TABLE, now.schema)
    changed = now.join(before, ["customer_id", "event_month", "event_count"], "left_anti").select("customer_id").distinct()
    checkpoint_root(store.spark)
    changed = changed.checkpoint()
    found = an.detect_anomalies(invoices.join(changed, "customer_id", "left_semi"), as_of)
    stored = store.read_or_empty(ANOMALY_TABLE, StructType([*found.schema.fields, *ACK_FIELDS]))
    old = stored.join(changed, "customer_id", "left_semi")
    fresh = an.carry_acknowledgements(found, old).select(*stored.columns).checkpoint()
    changes = an.anomaly_changes(old, fresh, before, now).checkpoint()
    if not changed.isEmpty() or not store.exists(SCORED_TABLE):
        store.write_snapshot(ANOMALY_TABLE, stored.join(changed, "customer_id", "left_anti").unionByName(fresh))
        store.write_snapshot(SCORED_TABLE, now)
    return changes


def current_anomalies(spark: SparkSession, data_dir: str, store: TableStore, as_of: datetime) -> DataFrame:
    """The stored anomaly table, produced by a detection run when the store has none."""
    if store.exists(ANOMALY_TABLE):
        return store.read(ANOMALY_TABLE)
    return anomaly_detection_run(spark, data_dir, as_of, store)


def alert_log(store: TableStore) -> DataFrame:
    return store.read_or_empty(ALERT_TABLE, an.ALERT_SCHEMA)


def alert_dispatch_run(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                       store: TableStore | None = None) -> DataFrame:
    """Append one alert per anomaly without a delivered alert; returns the rows appended."""
    store = _store(spark, store)
    anomalies = current_anomalies(spark, data_dir, store, as_of)
    new_alerts = an.build_alerts(an.unalerted(anomalies, alert_log(store)), as_of)
    return store.insert_new(ALERT_TABLE, new_alerts, ["alert_id"])


def monitoring_summary(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                       store: TableStore | None = None) -> DataFrame:
    store = _store(spark, store)
    return an.monitoring_summary(current_anomalies(spark, data_dir, store, as_of), alert_log(store))


def monitoring_status_window(spark: SparkSession, data_dir: str, since_hours: int = 24,
                             as_of: datetime = DEFAULT_AS_OF, store: TableStore | None = None) -> DataFrame:
    summary = monitoring_summary(spark, data_dir, as_of, store)
    return an.monitoring_status_window(summary, since_hours, as_of)


def recent_alert_counts(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                        store: TableStore | None = None) -> DataFrame:
    """Alerts per type in the hour before ``as_of``, after this run's dispatch."""
    store = _store(spark, store)
    alert_dispatch_run(spark, data_dir, as_of, store)
    return an.recent_alert_counts(alert_log(store), as_of)


def served_anomalies(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, customer: str | None = None,
                     store: TableStore | None = None) -> DataFrame:
    """Anomalies for lookups, at least those of ``customer``; a store keeps them until usage changes."""
    return served_for_customer(spark, data_dir, "served_anomalies", BILLING_INPUTS,
                               lambda: detected_anomalies(spark, data_dir, as_of), parse_whole_id_literal(customer),
                               store, str(as_of))


def top_anomalies_lookup(spark: SparkSession, data_dir: str, customer: str = "", k: int = 50,
                         as_of: datetime = DEFAULT_AS_OF, store: TableStore | None = None) -> DataFrame:
    return an.top_anomalies(served_anomalies(spark, data_dir, as_of, customer, store), customer, k)


def anomaly_counts(spark: SparkSession, data_dir: str, by: str = "type", as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return an.anomaly_counts(detected_anomalies(spark, data_dir, as_of), by)


def alert_backlog(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                  store: TableStore | None = None) -> DataFrame:
    store = _store(spark, store)
    return an.alert_backlog(current_anomalies(spark, data_dir, store, as_of), alert_log(store))

