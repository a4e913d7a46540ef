"""Platform telemetry: compute usage and cost, job reliability and SQL warehouse health.

Raw logs are reduced before anything else: one row per record, run or
statement id, then one row per day or hour.  Percentiles use Spark's
bounded-memory approximate sketch where an error bound is acceptable and the
exact ``percentile_disc`` only per job over a 30-day window.  Day spines are
generated with ``sequence``; their windows see one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions import metering as m
from ratewise.functions.money import round_half_up
from ratewise.session import checkpoint_root
from ratewise.sources.tables import utc_day_window

BILLING_JOB_NAMES = ("billing_anomaly_scan", "billing_assistant_agent")
ASSISTANT_CLIENT = "Data Assistant"
AGENT_CLIENT_MARK = "serving"

USAGE_COLUMNS = [
    "record_id", "workspace_id", "usage_date", "usage_start_time", "usage_end_time", "sku_name", "usage_quantity",
    "usage_unit", "billing_origin_product", "job_id", "cluster_id", "endpoint_name", "warehouse_id", "usage_type",
    "ingested_at",
]
RUN_COLUMNS = [
    "run_id", "job_id", "workspace_id", "job_name", "creator_user_name", "run_name", "run_type", "trigger_type",
    "start_time", "end_time", "result_state", "run_duration_minutes", "ingested_at",
]
STATEMENT_COLUMNS = [
    "statement_id", "workspace_id", "warehouse_id", "execution_status", "statement_type", "total_duration_ms",
    "execution_duration_ms", "waiting_at_capacity_ms", "read_rows", "produced_rows", "start_time", "end_time",
    "client_application", "ingested_at",
]


def _window(df: DataFrame, ts: str, start, end, workspace_id) -> DataFrame:
    if start is not None and end is not None:
        df = df.where(utc_day_window(ts, start, end))
    if workspace_id is not None:
        df = df.where(F.col("workspace_id") == F.lit(workspace_id))
    return df


def flatten_usage(raw: DataFrame, as_of: datetime, start=None, end=None, workspace_id=None) -> DataFrame:
    """Compute-unit records in a UTC day window, one per record id, metadata flattened."""
    rows = _window(raw, "usage_start_time", start, end, workspace_id).dropDuplicates(["record_id"])
    md = F.col("usage_metadata")
    return rows.select(
        "record_id", "workspace_id",
        F.to_date("usage_start_time").alias("usage_date"),
        "usage_start_time", "usage_end_time", "sku_name", "usage_quantity", "usage_unit", "billing_origin_product",
        md["job_id"].alias("job_id"), md["cluster_id"].alias("cluster_id"),
        md["endpoint_name"].alias("endpoint_name"), md["warehouse_id"].alias("warehouse_id"),
        "usage_type",
        F.lit(as_of).cast("timestamp").alias("ingested_at"),
    )


def flatten_runs(raw: DataFrame, as_of: datetime, start=None, end=None, workspace_id=None) -> DataFrame:
    """One row per run id in the window: a finished row beats a running one, then the latest end."""
    rows = _window(raw, "period_start_time", start, end, workspace_id)
    others = [c for c in rows.columns if c != "run_id"]
    order = F.struct(
        F.col("result_state").isNotNull(),
        F.coalesce(F.col("period_end_time"), F.lit(datetime(1, 1, 1)).cast("timestamp")),
        F.coalesce(F.col("run_duration_seconds"), F.lit(-1)),
        F.coalesce(F.col("job_name"), F.lit("")),
        F.coalesce(F.col("creator_user_name"), F.lit("")),
    )
    best = rows.groupBy("run_id").agg(F.max_by(F.struct(*others), order).alias("r")).select("run_id", "r.*")
    return best.select(
        "run_id", "job_id", "workspace_id", "job_name", "creator_user_name", "run_name", "run_type", "trigger_type",
        F.col("period_start_time").alias("start_time"), F.col("period_end_time").alias("end_time"), "result_state",
        (F.col("run_duration_seconds") / 60.0).alias("run_duration_minutes"),
        F.lit(as_of).cast("timestamp").alias("ingested_at"),
    )


def flatten_statements(raw: DataFrame, as_of: datetime, warehouse_id: str | None = None, start=None, end=None,
                       workspace_id=None) -> DataFrame:
    """SQL statements (of one warehouse, if given) in the window, one per statement id."""
    rows = _window(raw, "start_time", start, end, workspace_id)
    if warehouse_id is not None:
        rows = rows.where(F.col("compute.warehouse_id") == F.lit(warehouse_id))
    rows = rows.dropDuplicates(["statement_id"])
    return rows.select(
        "statement_id", "workspace_id", F.col("compute.warehouse_id").alias("warehouse_id"), "execution_status",
        "statement_type", "total_duration_ms", "execution_duration_ms",
        F.col("waiting_at_capacity_duration_ms").alias("waiting_at_capacity_ms"), "read_rows", "produced_rows",
        "start_time", "end_time", "client_application", F.lit(as_of).cast("timestamp").alias("ingested_at"),
    )


COST_KEYS = ["usage_date", "sku_name", "usage_type", "job_id", "warehouse_id", "endpoint_name"]


def day_prices(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """``list_price_per_unit`` for every SKU and day of ``usage`` that has one.

    It is the non-null default of the period holding the day's midnight (latest start wins).
    """
    days = usage.select("sku_name", "usage_date").distinct()
    card = (
        prices.where(F.col("pricing.default").isNotNull()).select(
            F.col("sku_name").alias("_sku"), "price_start_time", "price_end_time",
            F.col("pricing.default").alias("price"),
        )
    )
    midnight = F.col("usage_date").cast("timestamp")
    covered = days.join(
        card,
        (F.col("sku_name") == F.col("_sku"))
        & (F.col("price_start_time") <= midnight)
        & (F.col("price_end_time").isNull() | (midnight < F.col("price_end_time"))),
        "inner",
    )
    return covered.groupBy("sku_name", "usage_date").agg(
        F.max_by("price", F.struct("price_start_time", "price")).alias("list_price_per_unit")
    )


def daily_platform_cost(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Daily units and list-price cost by SKU, usage type, job, warehouse and endpoint.

    Units are summed first, so the price join sees one row per SKU and day, never one per record.
    """
    daily = usage.groupBy(*COST_KEYS).agg(F.sum("usage_quantity").alias("units"))
    out = daily.join(day_prices(daily, prices), ["sku_name", "usage_date"], "left")
    return out.select(
        *COST_KEYS, "units", "list_price_per_unit",
        F.coalesce(F.col("units") * F.col("list_price_per_unit"), F.lit(0.0)).alias("estimated_cost_usd"),
    )


HOUR = 3600


def _by_hour(df: DataFrame, start: str, end: str) -> DataFrame:
    """``df`` once for every hour that its time span touches; a row without a span keeps a null hour."""
    first, last = F.unix_seconds(start), F.unix_seconds(end)
    hours = F.when(F.col(start) < F.col(end), F.sequence(F.floor(first / HOUR), F.floor(last / HOUR)))
    return df.select("*", F.explode_outer(hours).alias("hour"))


def job_run_cost(usage: DataFrame, prices: DataFrame, runs: DataFrame) -> DataFrame:
    """Monthly list-price cost of each job, divided by the outcome of the runs that caused it.

    A record's cost goes to the runs of its job in proportion to how long they overlap it.  Records and
    runs meet by job and hour, so that a job with many runs is spread over tasks and never compares all
    its records with all its runs.
    """
    cost = F.coalesce(F.col("usage_quantity") * F.col("list_price_per_unit"), F.lit(0.0))
    records = usage.where("job_id is not null")
    priced = records.join(day_prices(records, prices), ["sku_name", "usage_date"], "left").select(
        "record_id", "job_id", m.event_month("usage_start_time").alias("event_month"), cost.alias("cost"),
        F.col("usage_start_time").alias("_from"), F.col("usage_end_time").alias("_to"))
    ran = _by_hour(runs.where("start_time < end_time").select(
        F.col("job_id").cast("string").alias("_job"), "start_time", "end_time", "result_state"), "start_time", "end_time")
    ran = ran.withColumnRenamed("hour", "_hour")
    pieces = _by_hour(priced, "_from", "_to")
    begin, end = F.greatest("_from", "start_time"), F.least("_to", "end_time")
    # Two spans may share several hours: they count in the one in which their overlap begins.
    meets = ((F.col("job_id") == F.col("_job")) & (F.col("hour") == F.col("_hour")) & (begin < end)
             & (F.col("hour") == F.floor(F.unix_seconds(begin) / HOUR)))
    length = F.when(F.col("_hour").isNotNull(), F.unix_micros(end) - F.unix_micros(begin))
    state = F.col("result_state")
    outcomes = {"succeeded": state == "SUCCESS", "failed": state.isin("FAILED", "TIMED_OUT")}
    shared = pieces.join(ran, meets, "left").groupBy("record_id", "job_id", "event_month", "cost").agg(
        F.sum(length).alias("_all"), *(F.coalesce(F.sum(F.when(c, length)), F.lit(0)).alias(n) for n, c in outcomes.items()))

    def part(micros: Column) -> Column:
        return F.sum(F.coalesce(F.col("cost") * F.try_divide(micros, F.col("_all")), F.lit(0.0)))

    return shared.groupBy("job_id", "event_month").agg(
        F.sum("cost").alias("total_usd"), part(F.col("succeeded")).alias("succeeded_usd"), part(F.col("failed")).alias("failed_usd"),
        part(F.col("_all") - F.col("succeeded") - F.col("failed")).alias("other_usd"),
        F.sum(F.when(F.col("_all").isNull(), F.col("cost")).otherwise(0.0)).alias("unassigned_usd"),
    )


def latest_run_state(runs: DataFrame) -> DataFrame:
    """Each job's most recently started run (ties: larger run id) and its state."""
    latest = runs.groupBy("job_id").agg(
        F.max_by(F.struct("run_id", "start_time", "result_state"), F.struct("start_time", "run_id")).alias("r")
    )
    return latest.select(
        "job_id", F.col("r.run_id").alias("last_run_id"), F.col("r.start_time").alias("last_start_time"),
        F.col("r.result_state").alias("last_run_state"),
    )


def job_reliability(runs: DataFrame, as_of: datetime, billing_jobs: Sequence[str] = BILLING_JOB_NAMES) -> DataFrame:
    """Thirty-day reliability per job, with an exact 95th percentile of run minutes."""
    now = F.lit(as_of).cast("timestamp")
    first_day = F.date_sub(now.cast("date"), 30)
    recent = runs.where((F.to_date("start_time") >= first_day) & (F.col("start_time") < now))
    started = F.struct("start_time", "run_id")
    agg = recent.groupBy("job_id").agg(
        F.max_by("job_name", F.when(F.col("job_name").isNotNull(), started)).alias("job_name"),
        F.count(F.lit(1)).alias("run_count"),
        F.count_if(F.col("result_state") == "SUCCESS").alias("success_count"),
        F.count_if(F.col("result_state").isin("FAILED", "TIMED_OUT")).alias("failure_count"),
        F.avg("run_duration_minutes").alias("avg_duration_minutes"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY run_duration_minutes)").alias("p95_duration_minutes"),
        F.max("end_time").alias("last_run_ts"),
        F.max_by("result_state", started).alias("last_run_state"),
    )
    return agg.select(
        "job_id", "job_name", "run_count", "success_count", "failure_count", "avg_duration_minutes",
        F.col("p95_duration_minutes").cast("double").alias("p95_duration_minutes"), "last_run_ts", "last_run_state",
        round_half_up(F.col("success_count") / F.col("run_count") * 100.0, 1).alias("success_rate_pct"),
        F.coalesce(F.col("job_name").isin(*billing_jobs), F.lit(False)).alias("is_billing_job"),
    )


def job_reliability_ranking(reliability: DataFrame, billing_only: bool = False) -> DataFrame:
    """Billing jobs first, then least reliable first, ranked from 1 (one row per job)."""
    rows = reliability.where(F.col("is_billing_job")) if billing_only else reliability
    order = [F.col("is_billing_job").desc(), F.col("success_rate_pct").asc(), F.col("job_id").asc()]
    # Partitions of sorted rows are numbered side by side; only one count of each meets in a single window.
    checkpoint_root(rows.sparkSession)
    numbered = rows.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")).checkpoint()
    before = F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_first")).select(
        "_part", (F.coalesce(before, F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return numbered.join(parts, "_part").select(
        (F.col("_row") + F.col("_shift")).cast("int").alias("rank"),
        "job_id", "job_name", "is_billing_job", "success_rate_pct", "failure_count", "run_count",
    ).orderBy("rank")


def failing_billing_jobs(reliability: DataFrame) -> DataFrame:
    return reliability.where(F.col("is_billing_job") & (F.col("failure_count") > 0)).select(
        "job_id", "job_name", "run_count", "failure_count", "success_rate_pct", "last_run_state"
    ).orderBy("success_rate_pct", "job_id")


PERCENTILE_ACCURACY = 10000


def warehouse_hourly_utilization(statements: DataFrame) -> DataFrame:
    """Per warehouse and UTC hour: counts, failures, duration percentiles, sums, assistant and agent counts.

    Percentiles come from ``percentile_approx`` with a relative rank error of 1/10000,
    inside the 0.1% bound and with per-group memory that does not grow with the group.
    """
    dur = F.col("total_duration_ms")
    agg = statements.groupBy("warehouse_id", F.date_trunc("hour", "start_time").alias("hour_bucket")).agg(
        F.count(F.lit(1)).alias("query_count"),
        F.count_if(F.col("execution_status") != "FINISHED").alias("failed_query_count"),
        F.percentile_approx(dur, [0.5, 0.95, 0.99], PERCENTILE_ACCURACY).alias("_p"),
        F.sum(F.coalesce(dur, F.lit(0))).alias("total_duration_ms_sum"),
        F.sum(F.coalesce(F.col("waiting_at_capacity_ms"), F.lit(0))).alias("total_queuing_ms"),
        F.count_if(F.col("client_application") == ASSISTANT_CLIENT).alias("assistant_query_count"),
        F.count_if(F.col("client_application").contains(AGENT_CLIENT_MARK)).alias("agent_query_count"),
    )
    return agg.select(
        "warehouse_id", "hour_bucket", "query_count", "failed_query_count",
        F.col("_p")[0].cast("bigint").alias("p50_duration_ms"),
        F.col("_p")[1].cast("bigint").alias("p95_duration_ms"),
        F.col("_p")[2].cast("bigint").alias("p99_duration_ms"),
        F.col("total_duration_ms_sum").cast("bigint").alias("total_duration_ms_sum"),
        F.col("total_queuing_ms").cast("bigint").alias("total_queuing_ms"),
        "assistant_query_count", "agent_query_count",
    )


# Rank error of quantiles about 0.2% with this many values kept for each level of a sketch.
SKETCH_K = 2000


def latency_summaries(statements: DataFrame) -> DataFrame:
    """Per warehouse and hour the number of statements with a duration and a sketch of their durations."""
    return statements.groupBy("warehouse_id", "hour").agg(
        F.count(F.lit(1)).alias("statement_count"), F.expr(f"kll_sketch_agg_bigint(total_duration_ms, {SKETCH_K})").alias("durations"))


def latency_report(summaries: DataFrame) -> DataFrame:
    """Latency percentiles of every warehouse by UTC day and by week from Monday, from hourly summaries alone."""
    periods = F.array(*(F.struct(F.lit(p).alias("period"), F.date_trunc(p, "hour").cast("date").alias("period_start"))
                        for p in ("day", "week")))
    merged = summaries.select("warehouse_id", "statement_count", "durations", F.inline(periods)).groupBy(
        "warehouse_id", "period", "period_start").agg(
        F.sum("statement_count").alias("statement_count"), F.expr("kll_merge_agg_bigint(durations)").alias("durations"))
    at = F.expr("kll_sketch_get_quantile_bigint(durations, array(0.5D, 0.95D, 0.99D))")
    return merged.withColumn("at", at).select(
        "warehouse_id", "period", "period_start", "statement_count",
        *(F.col("at")[i].alias(name) for i, name in enumerate(("p50_ms", "p95_ms", "p99_ms"))))


def daily_job_status(runs: DataFrame, pattern: str = "anomaly") -> DataFrame:
    """Per UTC day with a run of a job whose name contains ``pattern``: count and last state."""
    matching = runs.where(F.col("job_name").contains(pattern))
    return matching.groupBy(F.to_date("start_time").alias("run_date")).agg(
        F.lit(True).alias("ran"),
        F.count(F.lit(1)).alias("run_count"),
        F.max_by("result_state", F.struct("start_time", "run_id")).alias("last_state"),
    )


def daily_query_health(hourly: DataFrame) -> DataFrame:
    """Per UTC day: mean assistant p50 latency, assistant query count and queuing percent."""
    agg = hourly.groupBy(F.to_date("hour_bucket").alias("kpi_date")).agg(
        F.avg(F.when(F.col("assistant_query_count") > 0, F.col("p50_duration_ms"))).alias("avg_assistant_latency_ms"),
        F.sum("assistant_query_count").cast("bigint").alias("assistant_query_count"),
        F.sum("total_queuing_ms").alias("_q"),
        F.sum("total_duration_ms_sum").alias("_d"),
    )
    pct = F.col("_q").cast("double") / F.greatest(F.col("_d"), F.lit(1)).cast("double") * 100.0
    return agg.select(
        "kpi_date", F.col("avg_assistant_latency_ms").cast("double"), "assistant_query_count",
        round_half_up(pct, 2).alias("warehouse_queuing_pct"),
    )


def day_spine(spark, start: date, end: date) -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("kpi_date")
    )


def daily_cost_spikes(spark, daily_cost: DataFrame, start: date, end: date) -> DataFrame:
    """Daily units against the mean of the seven preceding days of the day list, flagged above 50%."""
    totals = daily_cost.groupBy(F.col("usage_date").alias("kpi_date")).agg(
        F.sum("units").alias("total_units"), F.sum("estimated_cost_usd").alias("total_cost_usd")
    )
    days = day_spine(spark, start, end).join(totals, "kpi_date", "left")
    # One row per calendar day: the ordered window sees a bounded day list.
    prior = F.avg("total_units").over(Window.orderBy("kpi_date").rowsBetween(-7, -1))
    with_prior = days.withColumn("avg_prior_7d", prior)
    pct = round_half_up(
        (F.col("total_units") - F.col("avg_prior_7d")) / F.col("avg_prior_7d") * 100.0, 1
    )
    out = with_prior.withColumn("units_vs_prior_7d_pct", F.when(F.col("avg_prior_7d") > 0, pct))
    return out.select(
        "kpi_date", "total_units", "total_cost_usd", "avg_prior_7d", "units_vs_prior_7d_pct",
        F.coalesce(F.col("units_vs_prior_7d_pct") > 50, F.lit(False)).alias("cost_anomaly_flag"),
    )


def operational_kpis(spikes: DataFrame, job_status: DataFrame, health: DataFrame, reliability: DataFrame) -> DataFrame:
    """One row per day of the spike list joined to job status and query health; gaps stay null
    except the two flags, which default to false.  Every day carries the mean success rate of
    the billing jobs in ``reliability``."""
    billing_success_rate = reliability.where(F.col("is_billing_job")).agg(F.avg("success_rate_pct")).scalar()
    days = spikes.join(
        job_status.select(F.col("run_date").alias("kpi_date"), F.col("ran").alias("anomaly_detection_ran"),
                          F.col("last_state").alias("anomaly_detection_state")),
        "kpi_date", "left",
    ).join(health, "kpi_date", "left")
    return days.select(
        "kpi_date", "total_units", "total_cost_usd",
        billing_success_rate.alias("billing_job_success_rate"),
        F.coalesce(F.col("anomaly_detection_ran"), F.lit(False)).alias("anomaly_detection_ran"),
        "anomaly_detection_state", "avg_assistant_latency_ms", "assistant_query_count", "warehouse_queuing_pct",
        "units_vs_prior_7d_pct", "cost_anomaly_flag",
    )


def recent_operational_kpis(kpis: DataFrame, days: int, as_of: date | datetime) -> DataFrame:
    start = F.date_sub(F.lit(as_of).cast("date"), int(days))
    return kpis.where(F.col("kpi_date") >= start).select(
        "kpi_date", "total_units", "total_cost_usd", "billing_job_success_rate", "anomaly_detection_ran",
        "avg_assistant_latency_ms", "warehouse_queuing_pct", "cost_anomaly_flag",
    ).orderBy(F.col("kpi_date").desc())


def platform_week_summary(kpis: DataFrame, as_of: date) -> DataFrame:
    """This week (7 days ending at ``as_of``) against the 7 days before: units, cost, flags, latency."""
    end = F.lit(as_of).cast("date")
    this_week = (F.col("kpi_date") > F.date_sub(end, 7)) & (F.col("kpi_date") <= end)
    prior_week = (F.col("kpi_date") > F.date_sub(end, 14)) & (F.col("kpi_date") <= F.date_sub(end, 7))
    lat = F.col("avg_assistant_latency_ms")
    agg = kpis.where(prior_week | this_week).agg(
        F.sum(F.when(this_week, F.col("total_units"))).alias("units_7d"),
        F.sum(F.when(this_week, F.col("total_cost_usd"))).alias("cost_7d"),
        F.count_if(this_week & F.col("cost_anomaly_flag")).alias("flagged_days"),
        F.avg(F.when(this_week, lat)).alias("latency_7d"),
        F.avg(F.when(prior_week, lat)).alias("latency_prior_7d"),
    )
    return agg.select(
        end.alias("week_end"), "units_7d", "cost_7d", "flagged_days", "latency_7d", "latency_prior_7d",
        F.when(F.col("latency_prior_7d") > 0,
               (F.col("latency_7d") - F.col("latency_prior_7d")) / F.col("latency_prior_7d") * 100.0)
        .alias("latency_change_pct"),
    )

