"""Streaming jobs: running charge estimates and closed-month usage, plus reports on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators.analytics import ranked_top
from ratewise.plans.billing import raw_invoices
from ratewise.session import prepare
from ratewise.sources.store import TableStore, default_store
from ratewise.sources.tables import read_table
from ratewise.streaming import running as rs
from ratewise.streaming import warnings as ws

ENRICHED_TABLE = "billing_events_streaming"
SEEN_TABLE = "billing_events_counted"
RUNNING_TABLE = "billing_monthly_running"
CLOSED_TABLE = "billing_monthly_closed"
DATA_EVENTS_TABLE = "allowance_events_counted"
WARNING_TABLE = "allowance_warnings"


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rs.stream_customers(read_table(spark, data_dir, "subscribers"), read_table(spark, data_dir, "rate_plans"))


def run_enrichment(spark: SparkSession, data_dir: str, store: TableStore, source_path: str | None = None,
                   max_files_per_trigger: int | None = None) -> None:
    """Process every event file not yet seen into the enriched event table.

    The source is a folder of usage event files (``source_path``), or by default the
    data folder's usage event file.
    """
    prepare(spark)
    # The pattern makes Spark take the table as one file or as a folder of part files.
    folder = source_path or f"{data_dir}/usage_events.parque[t]"
    query = rs.start_enrichment(
        spark, folder, _customers(spark, data_dir),
        store.path(ENRICHED_TABLE), store.path("_checkpoints/enrichment"),
        max_files_per_trigger=max_files_per_trigger,
    )
    query.awaitTermination()


def running_charge_stream(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                          source_path: str | None = None) -> DataFrame:
    """Run the enrichment and running-estimate streams to the end of the available input
    (resuming from their checkpoints) and return the current estimate table."""
    store = store or default_store(spark, "streaming")
    run_enrichment(spark, data_dir, store, source_path)
    query = rs.start_running_estimate(
        spark, store.path(ENRICHED_TABLE), store.path(SEEN_TABLE), store.path(RUNNING_TABLE), store.path("_checkpoints/running")
    )
    query.awaitTermination()
    return rs.current_estimates(store.read(RUNNING_TABLE))


def closed_month_usage(spark: SparkSession, data_dir: str, grace_seconds: int = rs.DEFAULT_GRACE_SECONDS,
                       store: TableStore | None = None, source_path: str | None = None) -> DataFrame:
    """Run the bounded-state monthly usage stream; returns the months closed so far."""
    store = store or default_store(spark, "streaming")
    run_enrichment(spark, data_dir, store, source_path)
    query = rs.start_closed_months(
        spark, store.path(ENRICHED_TABLE), store.path(CLOSED_TABLE), store.path("_checkpoints/closed"), grace_seconds
    )
    query.awaitTermination()
    return store.read_or_empty(CLOSED_TABLE, spark.createDataFrame([], rs.CLOSED_OUTPUT).schema)


def running_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch form of the running estimate (equal to the stream's final result)."""
    prepare(spark)
    return rs.running_estimates_batch(
        read_table(spark, data_dir, "usage_events"), read_table(spark, data_dir, "subscribers"),
        read_table(spark, data_dir, "rate_plans"),
    )


def top_running_spend(spark: SparkSession, data_dir: str, month: str = "2026-12", k: int = 10) -> DataFrame:
    """Customers with the highest live charge estimate in a month."""
    rows = running_estimates(spark, data_dir).where(
        (F.col("event_month") == F.lit(month)) & F.col("estimated_total_charge").isNotNull()
    )
    per_customer = rows.groupBy("customer_id").agg(
        F.sum("estimated_total_charge").alias("estimated_total_charge"),
        F.count_distinct("device_id").alias("device_count"),
    )
    top = ranked_top(per_customer, [F.col("estimated_total_charge").desc(), F.col("customer_id")], k)
    return top.select("rank", "customer_id", "estimated_total_charge", "device_count")


def estimate_vs_billed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: live estimate against the final invoice total, and who is on each side."""
    est = running_estimates(spark, data_dir).select(
        "event_month", "customer_id", F.col("estimated_total_charge").alias("est"),
        F.lit(None).cast("double").alias("bill"), F.lit(1).alias("estimated"),
    )
    bill = raw_invoices(spark, data_dir).select(
        "event_month", "customer_id", F.lit(None).cast("double").alias("est"),
        F.col("total_charges").cast("double").alias("bill"), F.lit(None).cast("int").alias("estimated"),
    )
    both = est.unionByName(bill)
    per_customer = both.groupBy("event_month", "customer_id").agg(
        F.sum("est").alias("est"), F.sum("bill").alias("bill"),
        F.count("estimated").alias("n_est"), F.count(F.col("bill")).alias("n_bill"),
    )
    agg = per_customer.groupBy("event_month").agg(
        F.coalesce(F.sum("est"), F.lit(0.0)).alias("estimated_total"),
        F.coalesce(F.sum("bill"), F.lit(0.0)).alias("billed_total"),
        F.count_if(F.col("n_est") > 0).alias("customers_estimated"),
        F.count_if(F.col("n_bill") > 0).alias("customers_billed"),
        F.count_if((F.col("n_est") > 0) & (F.col("n_bill") > 0)).alias("customers_both"),
    )
    return agg.select(
        "event_month", "estimated_total", "billed_total",
        (F.col("billed_total") - F.col("estimated_total")).alias("gap_usd"),
        "customers_estimated", "customers_billed", "customers_both",
    )


def allowance_warning_stream(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                             source_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Warn customers who reach 80 and 100 percent of their data allowance; returns when each threshold was reached.

    Reads all event files not yet seen.  The warnings given so far are in the store's warning table.
    """
    prepare(spark)
    store = store or default_store(spark, "streaming")
    ws.start_allowance_warnings(
        spark, source_path or f"{data_dir}/usage_events.parque[t]", read_table(spark, data_dir, "subscribers"),
        read_table(spark, data_dir, "rate_plans"), store.path(DATA_EVENTS_TABLE), store.path(WARNING_TABLE),
        store.path("_checkpoints/allowance"), max_files_per_trigger,
    ).awaitTermination()
    return ws.reached_thresholds(ws.counted_events(spark, store.path(DATA_EVENTS_TABLE)))
