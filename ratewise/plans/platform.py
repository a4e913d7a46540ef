"""Platform telemetry jobs: incremental log ingestion, cost, reliability and operational KPIs.

Raw telemetry sources are optional: a workspace without one of them still gets
every report, with null columns where that source would have contributed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import telemetry as tel
from ratewise.session import prepare
from ratewise.sources.store import TableStore, default_store
from ratewise.sources.tables import read_optional, table_path, utc_day_window

DEFAULT_AS_OF = datetime(2027, 1, 1)
SPAN_START = date(2024, 1, 1)
SPAN_END = date(2026, 12, 31)

RAW_SCHEMAS = {
    "platform_usage": (
        "record_id string, workspace_id bigint, sku_name string, usage_start_time timestamp, "
        "usage_end_time timestamp, usage_date date, usage_quantity double, usage_unit string, "
        "usage_metadata struct<job_id:string,cluster_id:string,endpoint_name:string,warehouse_id:string>, "
        "billing_origin_product string, usage_type string"
    ),
    "list_prices": (
        "sku_name string, currency_code string, usage_unit string, price_start_time timestamp, "
        "price_end_time timestamp, pricing struct<default:double,promotional:double>"
    ),
    "job_runs": (
        "run_id bigint, job_id bigint, workspace_id bigint, job_name string, creator_user_name string, "
        "run_name string, run_type string, trigger_type string, period_start_time timestamp, "
        "period_end_time timestamp, result_state string, run_duration_seconds bigint"
    ),
    "query_history": (
        "statement_id string, workspace_id bigint, compute struct<type:string,warehouse_id:string>, "
        "execution_status string, statement_type string, total_duration_ms bigint, execution_duration_ms bigint, "
        "waiting_at_capacity_duration_ms bigint, read_rows bigint, produced_rows bigint, start_time timestamp, "
        "end_time timestamp, client_application string"
    ),
}
LATENCY_STATEMENTS = "warehouse_statement_latency"
LATENCY_HOURS = "warehouse_latency_hours"


def raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw telemetry source, or an empty typed relation when it is absent."""
    prepare(spark)
    schema = spark.createDataFrame([], RAW_SCHEMAS[name]).schema
    return read_optional(spark, table_path(data_dir, name), schema)


def _load(spark: SparkSession, store: TableStore | None, table: str, fresh: DataFrame, key: list[str],
          among: Column | None = None) -> DataFrame:
    store = store or default_store(spark, "telemetry")
    store.insert_new(table, fresh, key, among)
    return store.read(table)


def platform_usage_ingest(spark: SparkSession, data_dir: str, start_date: date = SPAN_START,
                          end_date: date = SPAN_END, workspace_id: int | None = None,
                          as_of: datetime = DEFAULT_AS_OF, store: TableStore | None = None) -> DataFrame:
    """Insert-only load of compute-unit records of a date window; returns the target table."""
    fresh = tel.flatten_usage(raw(spark, data_dir, "platform_usage"), as_of, start_date, end_date, workspace_id)
    return _load(spark, store, "telemetry_usage", fresh.select(*tel.USAGE_COLUMNS), ["record_id"],
                 utc_day_window("usage_start_time", start_date, end_date))


def job_run_ingest(spark: SparkSession, data_dir: str, start_date: date = SPAN_START, end_date: date = SPAN_END,
                   workspace_id: int | None = None, as_of: datetime = DEFAULT_AS_OF,
                   store: TableStore | None = None) -> DataFrame:
    fresh = tel.flatten_runs(raw(spark, data_dir, "job_runs"), as_of, start_date, end_date, workspace_id)
    return _load(spark, store, "telemetry_job_runs", fresh.select(*tel.RUN_COLUMNS), ["run_id"])


def query_history_ingest(spark: SparkSession, data_dir: str, warehouse_id: str, start_date: date = SPAN_START,
                         end_date: date = SPAN_END, workspace_id: int | None = None,
                         as_of: datetime = DEFAULT_AS_OF, store: TableStore | None = None) -> DataFrame:
    fresh = tel.flatten_statements(raw(spark, data_dir, "query_history"), as_of, warehouse_id, start_date, end_date,
                                   workspace_id)
    return _load(spark, store, "telemetry_queries", fresh.select(*tel.STATEMENT_COLUMNS), ["statement_id"],
                 utc_day_window("start_time", start_date, end_date))


def usage(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return tel.flatten_usage(raw(spark, data_dir, "platform_usage"), as_of)


def runs(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return tel.flatten_runs(raw(spark, data_dir, "job_runs"), as_of)


def statements(spark: SparkSession, data_dir: str, start_date: date | None = None, end_date: date | None = None,
               as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return tel.flatten_statements(raw(spark, data_dir, "query_history"), as_of, None, start_date, end_date)


def daily_platform_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return tel.daily_platform_cost(usage(spark, data_dir), raw(spark, data_dir, "list_prices"))


def job_run_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each job costs per month, and how much of it went into failed runs."""
    span = (DEFAULT_AS_OF, SPAN_START, SPAN_END)
    return tel.job_run_cost(tel.flatten_usage(raw(spark, data_dir, "platform_usage"), *span),
                            raw(spark, data_dir, "list_prices"), tel.flatten_runs(raw(spark, data_dir, "job_runs"), *span))


def latest_run_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return tel.latest_run_state(runs(spark, data_dir))


def job_reliability(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                    billing_jobs: Sequence[str] = tel.BILLING_JOB_NAMES) -> DataFrame:
    return tel.job_reliability(runs(spark, data_dir), as_of, billing_jobs)


def job_reliability_ranking(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                            billing_only: bool = False) -> DataFrame:
    return tel.job_reliability_ranking(job_reliability(spark, data_dir, as_of), billing_only)


def failing_billing_jobs(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                         billing_jobs: Sequence[str] = tel.BILLING_JOB_NAMES) -> DataFrame:
    return tel.failing_billing_jobs(job_reliability(spark, data_dir, as_of, billing_jobs))


def warehouse_hourly_utilization(spark: SparkSession, data_dir: str, start_date: date = SPAN_START,
                                 end_date: date = SPAN_END) -> DataFrame:
    return tel.warehouse_hourly_utilization(statements(spark, data_dir, start_date, end_date))


LATENCY_KEYS = ["warehouse_id", "hour"]


def warehouse_latency_report(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                             arrived: DataFrame | None = None) -> DataFrame:
    """Load statements not yet known, bring the latency summaries of their hours up to date, and report from these.

    An hour is summarised again when it holds more statements than its newest summary, so late
    statements count, and a load that stopped halfway is made good by the next.  ``arrived`` are all of
    ``query_history`` unless given.
    """
    prepare(spark)
    store = store or default_store(spark, "platform")
    new = (arrived if arrived is not None else raw(spark, data_dir, "query_history")).where("total_duration_ms is not null")
    store.insert_new(LATENCY_STATEMENTS, new.dropDuplicates(["statement_id"]).select(
        "statement_id", F.col("compute.warehouse_id").alias("warehouse_id"), F.date_trunc("hour", "start_time").alias("hour"),
        "total_duration_ms"), ["statement_id"])
    loaded = store.read(LATENCY_STATEMENTS)
    known = store.read_or_empty(LATENCY_HOURS, tel.latency_summaries(loaded).schema)
    held = loaded.groupBy(*LATENCY_KEYS).agg(F.count(F.lit(1)).alias("held"))
    summed = known.groupBy(*LATENCY_KEYS).agg(F.max("statement_count").alias("summed"))

    def same_hour(a: DataFrame, b: DataFrame) -> Column:
        return a["warehouse_id"].eqNullSafe(b["warehouse_id"]) & (a["hour"] == b["hour"])

    grown = held.join(summed, same_hour(held, summed) & (F.col("held") <= F.col("summed")), "left_anti")
    store.append_rows(LATENCY_HOURS, tel.latency_summaries(loaded.join(grown, same_hour(loaded, grown), "left_semi")))
    newest = store.read(LATENCY_HOURS).groupBy(*LATENCY_KEYS).agg(
        F.max("statement_count").alias("count"), F.max_by("durations", "statement_count").alias("durations"))
    return tel.latency_report(newest.withColumnRenamed("count", "statement_count"))


def daily_job_status(spark: SparkSession, data_dir: str, pattern: str = "anomaly") -> DataFrame:
    return tel.daily_job_status(runs(spark, data_dir), pattern)


def daily_query_health(spark: SparkSession, data_dir: str, start_date: date = SPAN_START,
                       end_date: date = SPAN_END) -> DataFrame:
    return tel.daily_query_health(warehouse_hourly_utilization(spark, data_dir, start_date, end_date))


def daily_cost_spikes(spark: SparkSession, data_dir: str, start_date: date = SPAN_START,
                      end_date: date = SPAN_END) -> DataFrame:
    records = tel.flatten_usage(raw(spark, data_dir, "platform_usage"), DEFAULT_AS_OF, start_date, end_date)
    cost = tel.daily_platform_cost(records, raw(spark, data_dir, "list_prices"))
    return tel.daily_cost_spikes(spark, cost, start_date, end_date)


def operational_kpis(spark: SparkSession, data_dir: str, start_date: date = SPAN_START, end_date: date = SPAN_END,
                     as_of: datetime = DEFAULT_AS_OF,
                     billing_jobs: Sequence[str] = tel.BILLING_JOB_NAMES) -> DataFrame:
    """The operational KPI days (not written)."""
    started = F.to_date("start_time").between(F.lit(start_date), F.lit(end_date))
    return tel.operational_kpis(
        daily_cost_spikes(spark, data_dir, start_date, end_date),
        tel.daily_job_status(runs(spark, data_dir).where(started), "anomaly"),
        daily_query_health(spark, data_dir, start_date, end_date),
        job_reliability(spark, data_dir, as_of, billing_jobs),
    )


def operational_kpi_build(spark: SparkSession, data_dir: str, start_date: date = SPAN_START,
                          end_date: date = SPAN_END, as_of: datetime = DEFAULT_AS_OF,
                          billing_jobs: Sequence[str] = tel.BILLING_JOB_NAMES,
                          store: TableStore | None = None) -> DataFrame:
    """Replace the operational KPI table for a day range."""
    store = store or default_store(spark, "telemetry")
    kpis = operational_kpis(spark, data_dir, start_date, end_date, as_of, billing_jobs)
    return store.write_snapshot("telemetry_operational_kpis", kpis)


def recent_operational_kpis(spark: SparkSession, data_dir: str, days: int = 30,
                            as_of: date = SPAN_END) -> DataFrame:
    """The last days of the operational KPIs; reads these and the week before, which their cost is measured against."""
    start = max(SPAN_START, as_of - timedelta(days=days + 7))
    return tel.recent_operational_kpis(operational_kpis(spark, data_dir, start), days, as_of)


def platform_week_summary(spark: SparkSession, data_dir: str, as_of: date = SPAN_END) -> DataFrame:
    kpis = operational_kpis(spark, data_dir, as_of - timedelta(days=13), as_of)
    return tel.platform_week_summary(kpis, as_of)
