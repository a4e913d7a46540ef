"""Named billing analytics on built invoices, and plan recommendation against brute-force re-rating."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ratewise.operators import analytics, rating
from ratewise.sources.tables import read_table

INVOICE = ("customer_id bigint, event_month string, plan_key int, plan_name string, monthly_charges decimal(18,2), "
           "total_charges decimal(18,2), data_charges_outside_allowance decimal(18,2), "
           "roaming_data_charges decimal(18,2), roaming_call_charges decimal(18,2), "
           "roaming_text_charges decimal(18,2), international_call_charges decimal(18,2), "
           "international_text_charges decimal(18,2)")


def _inv(spark, rows):
    d = Decimal
    return spark.createDataFrame(
        [(c, m, p, f"Plan {p}", d("10"), d(str(t)), d("0"), d(str(r)), d("0"), d("0"), d("0"), d("0"))
         for c, m, p, t, r in rows], INVOICE)


def test_charge_trend_fills_gap_months(spark):
    inv = _inv(spark, [(1, "2024-01", 1, 20, 0), (2, "2024-01", 1, 30, 0), (1, "2024-03", 1, 25, 0)])
    rows = {r["event_month"]: r for r in analytics.charge_trend(inv).collect()}
    assert list(sorted(rows)) == ["2024-01", "2024-02", "2024-03"]
    assert rows["2024-02"]["amount"] == Decimal("0.00") and rows["2024-02"]["change_pct"] == -100.0
    assert rows["2024-03"]["change_pct"] is None and rows["2024-03"]["change_usd"] == Decimal("25.00")
    assert rows["2024-01"]["prior_amount"] is None


def test_top_spenders_ties_and_zero_amounts(spark):
    inv = _inv(spark, [(3, "2024-01", 1, 50, 0), (2, "2024-01", 1, 50, 0), (1, "2024-01", 1, 10, 5),
                       (4, "2024-01", 1, 5, 0)])
    top = [(r["rank"], r["customer_id"]) for r in analytics.top_spenders(inv, "total", k=2).orderBy("rank").collect()]
    assert top == [(1, 2), (2, 3)]
    roaming = analytics.top_spenders(inv, "roaming", k=3).orderBy("rank").collect()
    assert [r["customer_id"] for r in roaming] == [1, 2, 3]
    assert roaming[1]["amount"] == Decimal("0.00")
    ranged = analytics.top_spenders(inv, "total", "2024-02", "2024-12", k=3)
    assert ranged.count() == 0


def test_plan_summary_has_overall_row(spark):
    inv = _inv(spark, [(1, "2024-01", 1, 20, 0), (1, "2024-02", 1, 40, 0), (2, "2024-01", 2, 30, 3)])
    rows = {r["plan_key"]: r for r in analytics.plan_summary(inv).collect()}
    assert set(rows) == {1, 2, None}
    assert rows[None]["plan_name"] is None and rows[None]["customer_count"] == 2 and rows[None]["invoice_count"] == 3
    assert rows[1]["avg_total_charges"] == 30.0 and rows[2]["avg_roaming"] == 3.0


def test_high_bill_customers_strictly_above(spark):
    inv = _inv(spark, [(1, "2024-01", 1, 100, 0), (2, "2024-02", 1, 100.01, 0), (2, "2024-01", 1, 150, 0)])
    rows = {r["customer_id"]: r for r in analytics.high_bill_customers(inv, 100).collect()}
    assert set(rows) == {2}
    assert rows[2]["months_over"] == 2 and rows[2]["first_month_over"] == "2024-01"


def test_plan_recommendation_matches_brute_force_rerating(spark, sf0001):
    subs = read_table(spark, sf0001, "subscribers")
    plans = read_table(spark, sf0001, "rate_plans")
    events = read_table(spark, sf0001, "usage_events")
    as_of, months = "2026-07", 6
    invoices = rating.invoices(subs, plans, events)
    got = {r["customer_id"]: r for r in analytics.plan_recommendation(invoices, plans, as_of, months).collect()}
    kept = {r["customer_id"] for r in invoices.where((F.col("event_month") >= "2026-01") &
                                                     (F.col("event_month") < as_of)).select("customer_id").collect()}
    assert set(got) == kept
    costs: dict[int, list[tuple[Decimal, int]]] = {}
    for p in [r["plan_key"] for r in plans.collect()]:
        on_p = rating.invoices(subs.where(F.col("plan").isNotNull() & F.col("plan").isin(
            [r["plan_key"] for r in plans.collect()])).withColumn("plan", F.lit(p)), plans, events)
        window = on_p.where((F.col("event_month") >= "2026-01") & (F.col("event_month") < as_of))
        for r in window.groupBy("customer_id").agg(F.sum("total_charges").alias("c")).collect():
            costs.setdefault(r["customer_id"], []).append((r["c"], p))
    for customer, row in got.items():
        best_cost, best_plan = min(costs[customer])
        assert (row["best_cost"], row["best_plan_key"]) == (best_cost, best_plan)
        assert row["saving"] == row["current_cost"] - row["best_cost"]
