"""The lookup table functions agree with the DataFrame lookups."""

from __future__ import annotations

from datetime import date, datetime

from ratewise.plans import agent, billing, finance, monitoring, platform, sql_functions

NEW_YEAR = datetime(2027, 1, 1)
LAST_DAY = date(2026, 12, 31)


def test_sql_lookups(spark, sf0001):
    names = sql_functions.register_lookup_functions(spark, sf0001)
    assert "lookup_billing" in names
    customer = billing.raw_invoices(spark, sf0001).orderBy("customer_id").first()["customer_id"]
    via_sql = spark.sql(f"SELECT * FROM lookup_billing(' {customer} ')").collect()
    via_df = billing.customer_billing_history(spark, sf0001, str(customer)).collect()
    assert [r["event_month"] for r in via_sql] == [r["event_month"] for r in via_df]
    assert spark.sql("SELECT * FROM lookup_billing('7.6')").count() == 0
    assert spark.sql("SELECT * FROM lookup_customer('abc')").count() == 0
    assert spark.sql(f"SELECT * FROM lookup_customer('{customer}')").count() == 1
    assert spark.sql("SELECT * FROM lookup_billing_plans()").count() == 12
    assert spark.sql("SELECT * FROM lookup_billing_anomalies('')").count() <= 50
    assert spark.sql("SELECT * FROM lookup_open_disputes('')").count() <= 50
    assert spark.sql(f"SELECT * FROM lookup_customer_erp_profile('{customer}')").count() == 1


def test_reports_as_sql_functions(spark, sf0001):
    sql_functions.register_lookup_functions(spark, sf0001, NEW_YEAR)
    customer = finance.attribution(spark, sf0001).orderBy("customer_id").first()["customer_id"]
    device = spark.table("rw_billable_events").first()["device_id"]
    latest = spark.table("rw_writes").agg({"executed_at": "max"}).first()[0]
    same = {
        f"lookup_revenue_attribution('{customer}', '')": finance.revenue_attribution_lookup(spark, sf0001, str(customer)),
        f"lookup_billing_items('{device}')": billing.recent_device_events(spark, sf0001, device),
        "get_monitoring_status(0, TIMESTAMP '2027-01-01')": monitoring.monitoring_status_window(spark, sf0001, 0, NEW_YEAR),
        f"lookup_write_audit(720, TIMESTAMP '{latest}')": agent.write_audit_recent(spark, sf0001, 720, latest),
        "get_finance_operations_summary(3, DATE '2026-12-31')": finance.finance_summary_recent(spark, sf0001, 3, LAST_DAY),
        "lookup_operational_kpis(5, DATE '2026-12-31')": platform.recent_operational_kpis(spark, sf0001, 5, LAST_DAY),
    }
    assert_same(spark, same)
    assert spark.sql(f"SELECT email FROM lookup_customer_pii('{customer}')").count() == 1

    december = datetime(2026, 12, 1)
    sql_functions.register_lookup_functions(spark, sf0001, december)
    assert_same(spark, {"lookup_job_reliability(false)": platform.job_reliability_ranking(spark, sf0001, december)})


def assert_same(spark, calls):
    """Each SQL function call returns the rows of the DataFrame beside it, in the same order."""
    for call, expected in calls.items():
        via_sql = spark.sql(f"SELECT * FROM {call}")
        columns = [c for c in via_sql.columns if c in expected.columns]
        assert len(columns) >= len(via_sql.columns) - 1

        def rows(df, columns=columns):
            return [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.select(*columns).collect()]

        found = rows(via_sql)
        assert found and found == rows(expected), call
