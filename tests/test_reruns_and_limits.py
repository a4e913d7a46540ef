"""Inputs beyond usual sizes, tables that grow, and jobs that run again."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from ratewise.functions.ids import parse_whole_id, parse_whole_id_literal
from ratewise.functions.money import mean, printed_decimal
from ratewise.operators import analytics
from ratewise.operators import commands as cmd
from ratewise.plans import governance, streaming
from ratewise.plans.billing import raw_invoices
from ratewise.sources.store import TableStore
from ratewise.sources.tables import read_table


def test_ids_of_any_length(spark):
    texts = ["0" * 30 + "42", "9223372036854775807", "9223372036854775808", "-" + "0" * 20 + "7", "1.0"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_whole_id("t")).collect()] == [42, 2**63 - 1, None, -7, None]
    assert [parse_whole_id_literal(t) for t in texts] == [42, 2**63 - 1, None, -7, None]


def test_small_rates_and_means_keep_their_digits(spark):
    df = spark.createDataFrame([(0.0000125, "0.01"), (0.0, "0"), (0.0, "0")], "rate double, usd string")
    assert str(df.select(printed_decimal("rate")).first()[0]) == "0.0000125000"
    assert df.select(mean(F.col("usd").cast("decimal(18,2)"))).first()[0] == 0.01 / 3


def test_more_than_a_thousand_plans(spark, sf0001):
    plans = read_table(spark, sf0001, "rate_plans")
    many = plans.crossJoin(spark.range(100)).withColumn("plan_key", (F.col("plan_key") + F.col("id") * 100).cast("int")).drop("id")
    assert many.count() == 1200
    invoice = raw_invoices(spark, sf0001)
    few = analytics.plan_recommendation(invoice, plans, "2027-01").select("customer_id", "best_plan_key", "best_cost")
    assert few.exceptAll(analytics.plan_recommendation(invoice, many, "2027-01").select(few.columns)).count() == 0


def test_a_table_that_grows_is_read_anew(spark, scratch):
    path = os.path.join(scratch, "orders.parquet")
    spark.range(3).write.parquet(path)
    assert read_table(spark, scratch, "orders").count() == 3
    spark.range(4).write.mode("append").parquet(path)
    assert read_table(spark, scratch, "orders").count() == 7


def test_escalations_outlive_a_replay(spark):
    created = datetime(2026, 1, 1)
    row = ("DSP-a", 1, "AGENT_CREATED", "OPEN", "", 5.0, "agent", created, created)
    folded = spark.createDataFrame([row], cmd.DISPUTE_SCHEMA)
    snapshot, _, _ = cmd.escalate(folded, datetime(2026, 2, 1))
    assert cmd.with_escalations(folded, snapshot).collect() == snapshot.collect()
    resolved = folded.withColumns({"status": F.lit("CLOSED"), "updated_at": F.lit(datetime(2026, 3, 1))})
    assert cmd.with_escalations(resolved, snapshot).first()["status"] == "CLOSED"


def test_validation_reports_an_absent_table(spark, sf0001, scratch):
    for name in ("rate_plans", "subscribers", "erp_accounts", "erp_orders"):
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), os.path.join(scratch, f"{name}.parquet"))
    passed = {r["check_name"]: r["passed"] for r in governance.domain_validation(spark, scratch).collect()}
    assert not passed["usage_events:exists"] and not passed["invoice_analytics_view:no_pii"]
    assert passed["rate_plans:exists"] and passed["canonical_customer_profile:no_pii"]


EVENTS = "device_id long, event_type string, minutes decimal(7,2), bytes_transferred decimal(12,0), event_ts timestamp"


def _folder(spark, sf0001, scratch, days):
    """Subscribers and rates as given, and made-up texts of one subscriber on the given days."""
    holder = read_table(spark, sf0001, "subscribers").where("plan = 1").orderBy("customer_id").first()
    start = datetime(2026, 1, 1)
    rows = [(holder["device_id"], "texts_roaming", None, None, start + timedelta(days=d)) for d in days]
    spark.createDataFrame(rows, EVENTS).repartition(2).write.mode("append").parquet(os.path.join(scratch, "usage_events.parquet"))
    read_table(spark, sf0001, "subscribers").where(F.col("customer_id") == holder["customer_id"]).withColumn(
        "contract_start_dt", F.lit("2025-01-01").cast("date")).write.mode("ignore").parquet(os.path.join(scratch, "subscribers.parquet"))


def test_stream_over_a_folder_keeps_all_usage_when_a_rate_changes(spark, sf0001, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    plans = os.path.join(scratch, "rate_plans.parquet")
    _folder(spark, sf0001, scratch, [1, 2, 3])
    read_table(spark, sf0001, "rate_plans").write.parquet(plans)
    assert [r["record_count"] for r in streaming.running_charge_stream(spark, scratch, store).collect()] == [3]
    dearer = read_table(spark, sf0001, "rate_plans").withColumn("roam_call_charges_per_min", F.lit(9.0))
    dearer.write.mode("overwrite").parquet(plans)
    _folder(spark, sf0001, scratch, [4, 5])
    assert [r["record_count"] for r in streaming.running_charge_stream(spark, scratch, store).collect()] == [5]


def test_a_late_row_of_an_open_month_counts(spark, sf0001, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    read_table(spark, sf0001, "rate_plans").write.parquet(os.path.join(scratch, "rate_plans.parquet"))
    one_day = 86400
    _folder(spark, sf0001, scratch, [25])
    assert streaming.closed_month_usage(spark, scratch, one_day, store).count() == 0
    _folder(spark, sf0001, scratch, [2])  # older than the grace period, in the same month
    streaming.closed_month_usage(spark, scratch, one_day, store)
    _folder(spark, sf0001, scratch, [100])
    closed = streaming.closed_month_usage(spark, scratch, one_day, store)
    assert [(r["event_month"], r["record_count"]) for r in closed.collect()] == [("2026-01", 2)]
