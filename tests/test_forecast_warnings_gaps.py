"""Bill forecasts, allowance warnings and revenue without an invoice."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from ratewise.operators import analytics
from ratewise.operators import telemetry as tel
from ratewise.plans import billing, streaming
from ratewise.plans import finance as finance_jobs
from ratewise.sources.store import TableStore
from ratewise.sources.tables import read_table
from ratewise.streaming import warnings as ws


def test_forecast_is_the_median_of_the_newest_bills(spark):
    bills = [(1, f"2025-{i:02d}", 500.0) for i in range(1, 6)] + [(1, f"2026-{i:02d}", float(i)) for i in range(1, 13)]
    bills += [(2, "2026-12", 7.0), (2, "2027-01", 900.0), (3, "2027-01", 5.0)]
    out = analytics.bill_forecast(spark.createDataFrame(bills, "customer_id bigint, event_month string, total_charges double"), "2027-01")
    assert sorted(map(tuple, out.collect())) == [(1, "2027-01", 17, 6.5), (2, "2027-01", 1, 7.0)]


def test_forecast_beats_the_last_bill(spark, sf001):
    totals = {(r[0], r[1]): float(r[2]) for r in
              billing.raw_invoices(spark, sf001).select("customer_id", "event_month", "total_charges").collect()}
    forecasts = billing.bill_forecast(spark, sf001).collect()
    month = max(m for _, m in totals)
    last = {c: totals[c, m] for c, m in sorted(totals, key=lambda k: k[1]) if m < month}
    assert {r["customer_id"] for r in forecasts} == set(last) and {r["event_month"] for r in forecasts} == {month}
    billed = [(r["forecast_usd"], last[r["customer_id"]], totals[r["customer_id"], month])
              for r in forecasts if (r["customer_id"], month) in totals]
    assert sum(abs(f - t) for f, _, t in billed) < sum(abs(p - t) for _, p, t in billed)


def test_revenue_gaps_and_matched_revenue_add_up(spark, sf001):
    gaps = finance_jobs.erp_revenue_without_invoice(spark, sf001)
    matched = finance_jobs.attribution(spark, sf001).agg(F.sum("erp_recognized_revenue_usd")).first()[0]
    every = read_table(spark, sf001, "erp_orders").distinct().agg(F.sum("recognized_revenue_usd")).first()[0]
    assert abs(gaps.agg(F.sum("recognized_usd")).first()[0] + matched - every) < 0.01
    assert gaps.groupBy("customer_id", "event_month").count().where("count > 1").isEmpty()


def test_cost_is_divided_among_overlapping_runs(spark):
    t = datetime(2026, 1, 1, 10)
    half = timedelta(minutes=30)
    usage = spark.createDataFrame(
        [("a", "7", "S", date(2026, 1, 1), 4.0, t, t + 5 * half), ("b", "7", "S", date(2026, 1, 1), 1.0, t + 9 * half, t + 10 * half),
         ("c", "7", "free", date(2026, 1, 1), 1.0, t, t), ("d", None, "S", date(2026, 1, 1), 1.0, t, t + half)],
        "record_id string, job_id string, sku_name string, usage_date date, usage_quantity double, usage_start_time timestamp, "
        "usage_end_time timestamp")
    prices = spark.createDataFrame([("S", datetime(2025, 1, 1), None, (2.0,))],
                                   "sku_name string, price_start_time timestamp, price_end_time timestamp, pricing struct<default:double>")
    runs = spark.createDataFrame(
        [(7, t - 9 * half, t + half, "SUCCESS"), (7, t + half, t + 4 * half, "TIMED_OUT"), (7, t + 5 * half, t + 6 * half, "SUCCESS"),
         (7, t, None, None), (8, t, t + half, "FAILED")], "job_id bigint, start_time timestamp, end_time timestamp, result_state string")
    assert list(map(tuple, tel.job_run_cost(usage, prices, runs).collect())) == [("7", "2026-01", 10.0, 2.0, 6.0, 0.0, 2.0)]


def test_warnings_are_given_once_and_survive_restarts(spark, scratch):
    t = datetime(2026, 1, 5)
    subscribers = spark.createDataFrame([(1, 10, "p1", "A", date(2025, 1, 1)), (2, 20, "p2", "U", date(2025, 1, 1))],
                                        "customer_id bigint, device_id bigint, phone_number string, plan string, contract_start_dt date")
    plans = spark.createDataFrame([("A", "a", "1"), ("U", "u", "UNLIMITED")], "plan_key string, plan_name string, data_limit_gb string")
    part = 1 << 29

    def arrive(rows):
        spark.createDataFrame([(d, "data_local", None, b, t + timedelta(hours=h)) for d, b, h in rows],
                              "device_id bigint, event_type string, minutes decimal(7,2), bytes_transferred bigint, event_ts timestamp"
                              ).withColumn("bytes_transferred", F.col("bytes_transferred").cast("decimal(12,0)")
                              ).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        paths = [f"{scratch}/{name}" for name in ("events", "warnings", "checkpoint")]
        ws.start_allowance_warnings(spark, f"{scratch}/in", subscribers, plans, *paths).awaitTermination()
        given = ws.given_warnings(spark, paths[1]).orderBy("threshold_pct").collect()
        final = ws.reached_thresholds(ws.counted_events(spark, paths[0])).orderBy("threshold_pct").collect()
        return [[(r["threshold_pct"], (r["reached_at"] - t).total_seconds() / 3600, int(r["used_bytes"])) for r in rows]
                for rows in (given, final)]

    assert arrive([(10, part, 1), (10, part, 1), (20, 9 * part, 1), (10, None, 2)]) == [[], []]
    given, final = arrive([(10, part, 30), (10, part, 1)])
    assert given == final == [(80, 30, 2 * part), (100, 30, 2 * part)]
    given, final = arrive([(10, part, 3), (10, part, 50)])
    assert given == [(80, 30, 2 * part), (100, 30, 2 * part)] and final == [(80, 3, 2 * part), (100, 3, 2 * part)]


def test_warnings_do_not_depend_on_batches(spark, sf0001, scratch):
    read_table(spark, sf0001, "usage_events").repartition(4).write.parquet(f"{scratch}/in")
    parts = streaming.allowance_warning_stream(spark, sf0001, TableStore(spark, f"{scratch}/a"), f"{scratch}/in", 1)
    whole = streaming.allowance_warning_stream(spark, sf0001, TableStore(spark, f"{scratch}/b"))
    assert sorted(map(tuple, parts.collect())) == sorted(map(tuple, whole.collect())) != []
