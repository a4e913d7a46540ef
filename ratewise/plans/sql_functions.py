"""The parameterised lookups as SQL table functions, for SQL users and assistants.

:func:`register_lookup_functions` publishes the billing tables of a data folder
as temporary views and defines one temporary SQL table function per lookup.
A function body is a plain query over the views, so Spark analyses it like any
other query and pushes the id predicate into the scan.  Ids arrive as text;
text that is not a whole number matches no row.  Call the functions with
literal arguments; for many ids at once use the DataFrame lookups, which run
as one join.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from ratewise.operators import anomalies, canonical, lookups
from ratewise.operators import commands as cmd
from ratewise.plans import agent, billing, finance, monitoring, platform
from ratewise.sources.store import default_store
from ratewise.sources.tables import read_table


def _matches(column: str, parameter: str) -> str:
    """SQL for a column equal to the whole number that a text parameter names."""
    return f"{column} = CASE WHEN trim({parameter}) RLIKE '^[+-]?[0-9]+$' THEN try_cast(trim({parameter}) AS BIGINT) END"


# Name: parameters, view, columns returned, and the rest of the query.
FUNCTIONS = {
    "lookup_customer": (
        "id STRING", "rw_subscribers", "customer_id, device_id, plan, contract_start_dt",
        f"WHERE {_matches('customer_id', 'id')}"),
    "lookup_customer_pii": (
        "id STRING", "rw_subscribers", "customer_id, customer_name, device_id, phone_number, email, plan, contract_start_dt",
        f"WHERE {_matches('customer_id', 'id')}"),
    "lookup_billing_items": (
        "device STRING", "rw_billable_events", "device_id, event_ts, event_type, minutes, bytes_transferred",
        f"WHERE {_matches('device_id', 'device')} "
        "ORDER BY event_ts DESC, event_type, minutes, bytes_transferred LIMIT 100"),
    "lookup_billing_plans": (
        "", "rw_rate_card",
        "plan_key, plan_id, plan_name, contract_in_months, monthly_charges_dollars, calls_text, internet_speed_mbps, "
        "data_limit_gb, data_outside_allowance_per_mb, roam_data_charges_per_mb, roam_call_charges_per_min, "
        "roam_text_charges, international_call_charge_per_min, international_text_charge",
        "ORDER BY plan_key"),
    "lookup_billing": (
        "customer STRING", "rw_invoice", "customer_id, event_month, plan_name, monthly_charges, total_charges",
        f"WHERE {_matches('customer_id', 'customer')} ORDER BY event_month DESC"),
    "lookup_billing_anomalies": (
        "customer STRING", "rw_anomalies", "customer_id, event_month, anomaly_type, total_charges, anomaly_detail",
        f"WHERE customer = '' OR {_matches('customer_id', 'customer')} "
        "ORDER BY total_charges DESC, customer_id, event_month, anomaly_type LIMIT 50"),
    "get_monitoring_status": (
        "since_hours INT, as_of TIMESTAMP", "rw_monitoring_summary",
        "event_month, anomaly_type, total_anomalies, alerted_count, pending_alert_count, last_detection_ts, last_alert_ts",
        "WHERE since_hours = 0 OR last_detection_ts >= as_of - make_dt_interval(0, since_hours) "
        "ORDER BY event_month DESC, anomaly_type"),
    "lookup_open_disputes": (
        "customer STRING", "rw_disputes", "dispute_id, customer_id, status, disputed_amount_usd, created_at",
        "WHERE status NOT IN ('RESOLVED_CREDIT', 'RESOLVED_NO_ACTION', 'CLOSED') "
        f"AND (customer = '' OR {_matches('customer_id', 'customer')}) ORDER BY created_at DESC, dispute_id LIMIT 50"),
    "lookup_write_audit": (
        "hours INT, as_of TIMESTAMP", "rw_writes",
        "operation_id, action_type, target_record_id, initiating_user, executed_at, final_status",
        "WHERE executed_at BETWEEN as_of - make_dt_interval(0, hours) AND as_of "
        "ORDER BY executed_at DESC, operation_id LIMIT 100"),
    "lookup_customer_erp_profile": (
        "id STRING", "rw_account_dims",
        "customer_id, erp_account_id, account_type, credit_rating, payment_terms_days, account_status",
        f"WHERE {_matches('customer_id', 'id')}"),
    "lookup_revenue_attribution": (
        "customer STRING, month STRING", "rw_revenue_attribution",
        "customer_id, event_month, billed_total_usd, erp_recognized_revenue_usd, erp_collected_revenue_usd, "
        "erp_overdue_revenue_usd, has_erp_match, revenue_variance_usd, revenue_variance_pct",
        f"WHERE {_matches('customer_id', 'customer')} AND (month = '' OR event_month = month) ORDER BY event_month DESC"),
    "get_finance_operations_summary": (
        "months INT, as_of DATE", "rw_finance_summary",
        "event_month, account_type, erp_segment, customer_count, total_billed_usd, total_erp_revenue_usd, "
        "total_overdue_usd, opex_ratio_pct, overdue_ar_ratio_pct",
        "WHERE event_month BETWEEN date_format(add_months(as_of, -months), 'yyyy-MM') AND date_format(as_of, 'yyyy-MM') "
        "ORDER BY event_month DESC, total_billed_usd DESC, account_type, erp_segment"),
    "lookup_operational_kpis": (
        "days INT, as_of DATE", "rw_operational_kpis",
        "kpi_date, total_units, total_cost_usd, billing_job_success_rate, anomaly_detection_ran, "
        "avg_assistant_latency_ms, warehouse_queuing_pct, cost_anomaly_flag",
        "WHERE kpi_date >= date_sub(as_of, days) ORDER BY kpi_date DESC"),
    "lookup_job_reliability": (
        "billing_only BOOLEAN", "rw_job_reliability",
        "job_id, job_name, is_billing_job, success_rate_pct, failure_count, run_count",
        "WHERE is_billing_job OR NOT billing_only ORDER BY is_billing_job DESC, success_rate_pct, job_id"),
}


def register_lookup_functions(spark: SparkSession, data_dir: str, as_of: datetime = monitoring.DEFAULT_AS_OF) -> list[str]:
    """Publish the billing views of ``data_dir`` as of a time and define the lookup table functions."""
    subscribers = read_table(spark, data_dir, "subscribers")
    detected = monitoring.served_anomalies(spark, data_dir, as_of)
    alerts = monitoring.alert_log(default_store(spark, "monitoring"))
    views = {
        "rw_subscribers": subscribers,
        "rw_billable_events": billing.billable(spark, data_dir),
        "rw_rate_card": lookups.rate_card(read_table(spark, data_dir, "rate_plans")),
        "rw_invoice": billing.served_invoices(spark, data_dir),
        "rw_anomalies": detected,
        "rw_monitoring_summary": anomalies.monitoring_summary(detected, alerts),
        "rw_disputes": agent.disputes(spark, data_dir),
        "rw_writes": cmd.writes(cmd.audit_trail(agent.decisions(spark, data_dir), detected)),
        "rw_account_dims": finance.customer_account_dims(spark, data_dir),
        "rw_revenue_attribution": finance.served_attribution(spark, data_dir),
        "rw_finance_summary": finance.served_finance_summary(spark, data_dir),
        "rw_operational_kpis": platform.operational_kpis(spark, data_dir, as_of=as_of),
        "rw_job_reliability": platform.job_reliability(spark, data_dir, as_of),
        "rw_customer_profile": canonical.governed_view(canonical.canonical_customer_profile(subscribers)),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    for name, (parameters, view, columns, rest) in FUNCTIONS.items():
        returned = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in views[view].select(*columns.split(", ")).schema)
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS TABLE ({returned}) "
                  f"RETURN SELECT {columns} FROM {view} {rest}")
    return sorted(FUNCTIONS)
