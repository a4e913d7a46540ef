"""Anomalies and latency summaries that follow new files, against full runs."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from ratewise.operators import anomalies as an
from ratewise.operators import rating
from ratewise.plans import monitoring, platform
from ratewise.sources.store import TableStore
from ratewise.sources.tables import read_table, utc_day_window

AS_OF = monitoring.DEFAULT_AS_OF
KEY = ["customer_id", "event_month", "anomaly_type"]


def test_anomalies_after_late_files_equal_a_full_run(spark, sf0001, scratch):
    store = TableStore(spark, scratch)
    arrivals = read_table(spark, sf0001, "usage_arrivals")
    monitoring.anomaly_refresh_run(spark, sf0001, AS_OF, store, arrivals.limit(0))
    old = store.read(monitoring.ANOMALY_TABLE)
    acknowledged = {"acknowledged_by": F.lit("made up"), "acknowledged_at": F.lit(datetime(2026, 1, 1))}
    store.write_snapshot(monitoring.ANOMALY_TABLE, old.withColumns(acknowledged))
    old = {tuple(r[k] for k in KEY): r for r in old.collect()}

    changes = monitoring.anomaly_refresh_run(spark, sf0001, AS_OF, store).collect()
    usage = read_table(spark, sf0001, "usage_events")
    invoices = rating.invoices(read_table(spark, sf0001, "subscribers"), read_table(spark, sf0001, "rate_plans"),
                               usage.unionByName(arrivals.select(*usage.columns)))
    full = an.detect_anomalies(invoices, AS_OF)
    table = store.read(monitoring.ANOMALY_TABLE)
    assert sorted(table.select(full.columns).collect()) == sorted(full.collect())
    new = {tuple(r[k] for k in KEY): r for r in table.collect()}
    assert all((r["acknowledged_by"] == "made up") == (k in old) for k, r in new.items())

    expected = {k: "RAISED" for k in new.keys() - old.keys()} | {k: "WITHDRAWN" for k in old.keys() - new.keys()}
    expected |= {k: "REPRICED" for k in new.keys() & old.keys() if new[k]["total_charges"] != old[k]["total_charges"]}
    assert expected and {tuple(r[k] for k in KEY): r["change"] for r in changes} == expected
    assert monitoring.anomaly_refresh_run(spark, sf0001, AS_OF, store).count() == 0


def test_latency_percentiles_come_from_hourly_summaries(spark, sf0001, scratch):
    store = TableStore(spark, scratch)
    history = read_table(spark, sf0001, "query_history")
    late = F.crc32(F.col("statement_id").cast("binary")) % 3 == 0
    platform.warehouse_latency_report(spark, sf0001, store, history.where(~late))
    got = platform.warehouse_latency_report(spark, sf0001, store).collect()

    groups = defaultdict(list)
    for r in history.dropDuplicates(["statement_id"]).where("total_duration_ms is not null").collect():
        day = r["start_time"].date()
        for period, start in (("day", day), ("week", day - timedelta(days=day.weekday()))):
            groups[r["compute"]["warehouse_id"], period, start].append(r["total_duration_ms"])
    assert {(r["warehouse_id"], r["period"], r["period_start"]): r["statement_count"] for r in got} == {
        k: len(v) for k, v in groups.items()}
    for r in got:
        values = sorted(groups[r["warehouse_id"], r["period"], r["period_start"]])
        allowed = -(-len(values) // 100)
        for percent, name in ((50, "p50_ms"), (95, "p95_ms"), (99, "p99_ms")):
            exact = -(-len(values) * percent // 100) - 1
            assert values[max(0, exact - allowed)] <= r[name] <= values[min(len(values) - 1, exact + allowed)]
    summaries = store.read(platform.LATENCY_HOURS).count()
    platform.warehouse_latency_report(spark, sf0001, store)
    assert store.read(platform.LATENCY_HOURS).count() == summaries


def test_a_days_load_meets_only_rows_of_that_day(spark, sf0001, scratch):
    store = TableStore(spark, scratch)
    first, second = date(2025, 3, 1), date(2025, 3, 14)
    for start, end in ((first, second), (first, first), (first, first + timedelta(days=20)), (second, second)):
        loaded = platform.platform_usage_ingest(spark, sf0001, start, end, store=store)
    whole = platform.platform_usage_ingest(spark, sf0001, first, first + timedelta(days=20), store=TableStore(spark, scratch + "-whole"))
    assert whole.count() > 0 and sorted(loaded.select("record_id").collect()) == sorted(whole.select("record_id").collect())
    plan = loaded.where(utc_day_window("usage_start_time", first, first))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(usage_start_time" in plan
