"""Finance attribution, account defaults, FX direction, fan-out checks and platform KPIs."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from ratewise.operators import quality
from ratewise.operators import telemetry as tel
from ratewise.plans import platform
from ratewise.sources.store import TableStore, table_changes

INVOICE = ("customer_id bigint, event_month string, plan_name string, monthly_charges decimal(18,2), "
           "total_charges decimal(18,2), roaming_data_charges decimal(18,2), roaming_call_charges decimal(18,2), "
           "roaming_text_charges decimal(18,2), international_call_charges decimal(18,2), "
           "international_text_charges decimal(18,2)")


def test_fanout_check_flags_growth(spark):
    base = spark.range(100)
    grown = spark.range(106)
    checks = quality.fanout_rows({"ok": (base, base), "grown": (grown, base)})
    rows = {r["check_name"]: r for r in checks.collect()}
    assert rows["ok"]["passed"] and not rows["grown"]["passed"]
    with pytest.raises(quality.FanoutError, match="grown"):
        quality.raise_on_failed(checks)


def test_table_changes(spark):
    old = spark.createDataFrame([(1, "a", None), (2, "b", 1), (3, "c", 1)], "k int, x string, y int")
    new = spark.createDataFrame([(1, "a", None), (2, "B", 2), (4, "d", 1)], "k int, x string, y int")
    rows = {r["k"]: (r["change_type"], list(r["changed_columns"])) for r in table_changes(old, new, ["k"]).collect()}
    assert rows == {2: ("update", ["x", "y"]), 3: ("delete", []), 4: ("insert", [])}


def test_cost_spike_flag_boundary(spark):
    def spikes(last):
        days = [(date(2024, 1, d), 100.0) for d in range(1, 8)] + [(date(2024, 1, 8), last)]
        cost = spark.createDataFrame([(d, u, u) for d, u in days],
                                     "usage_date date, units double, estimated_cost_usd double")
        return {r["kpi_date"]: r for r in tel.daily_cost_spikes(spark, cost, date(2024, 1, 1), date(2024, 1, 9))
                .collect()}
    assert spikes(150.0)[date(2024, 1, 8)]["cost_anomaly_flag"] is False
    hot = spikes(151.0)
    assert hot[date(2024, 1, 8)]["cost_anomaly_flag"] is True
    assert hot[date(2024, 1, 8)]["units_vs_prior_7d_pct"] == 51.0
    assert hot[date(2024, 1, 9)]["total_units"] is None and hot[date(2024, 1, 9)]["cost_anomaly_flag"] is False


def test_usage_ingest_is_insert_only(spark, sf0001, scratch):
    store = TableStore(spark, scratch)
    first = platform.platform_usage_ingest(spark, sf0001, date(2024, 1, 1), date(2025, 6, 30), store=store).count()
    again = platform.platform_usage_ingest(spark, sf0001, date(2024, 1, 1), date(2025, 6, 30), store=store).count()
    assert first == again > 0
    more = platform.platform_usage_ingest(spark, sf0001, store=store)
    assert more.count() >= first
    assert more.select("record_id").distinct().count() == more.count()


def test_missing_source_gives_empty_typed_result(spark, scratch):
    df = platform.platform_usage_ingest(spark, scratch, store=TableStore(spark, scratch + "/store"))
    assert df.count() == 0 and "job_id" in df.columns


def test_day_price_uses_period_holding_midnight(spark):
    usage = spark.createDataFrame([
        (date(2024, 1, 1), "SKU", "T", None, None, None, 2.0),
        (date(2024, 1, 2), "SKU", "T", None, None, None, 2.0),
        (date(2024, 1, 2), "FREE", "T", None, None, None, 2.0),
    ], "usage_date date, sku_name string, usage_type string, job_id string, warehouse_id string, "
       "endpoint_name string, usage_quantity double")
    prices = spark.createDataFrame([
        ("SKU", "USD", "U", datetime(2023, 1, 1), datetime(2024, 1, 2), (1.0, None)),
        ("SKU", "USD", "U", datetime(2024, 1, 2), None, (3.0, None)),
        ("SKU", "USD", "U", datetime(2024, 1, 2), None, (None, None)),
    ], "sku_name string, currency_code string, usage_unit string, price_start_time timestamp, "
       "price_end_time timestamp, pricing struct<default:double,promotional:double>")
    rows = {(r["usage_date"], r["sku_name"]): r for r in tel.daily_platform_cost(usage, prices).collect()}
    assert rows[(date(2024, 1, 1), "SKU")]["estimated_cost_usd"] == 2.0
    assert rows[(date(2024, 1, 2), "SKU")]["estimated_cost_usd"] == 6.0
    assert rows[(date(2024, 1, 2), "FREE")]["estimated_cost_usd"] == 0.0
    assert rows[(date(2024, 1, 2), "FREE")]["list_price_per_unit"] is None


def test_conform_erp_types_parquet_sources(spark, sf0001):
    from ratewise.sources.external import ERP_COLUMNS, conform_erp
    from ratewise.sources.tables import read_table

    views = conform_erp({name: read_table(spark, sf0001, name) for name in ERP_COLUMNS})
    for name, columns in ERP_COLUMNS.items():
        assert views[name].columns == list(columns)
        assert spark.table(name).count() == read_table(spark, sf0001, name).count()


def test_hourly_percentiles_within_rank_bound(spark, sf001):
    import bisect
    import math

    from pyspark.sql import functions as F

    statements = platform.statements(spark, sf001)
    hourly = {(r["warehouse_id"], r["hour_bucket"]): r for r in
              tel.warehouse_hourly_utilization(statements).collect()}
    groups: dict = {}
    for r in statements.select("warehouse_id", F.date_trunc("hour", "start_time").alias("h"),
                               "total_duration_ms").collect():
        groups.setdefault((r["warehouse_id"], r["h"]), []).append(r["total_duration_ms"])
    assert set(groups) == set(hourly)
    for key, values in groups.items():
        durations = sorted(v for v in values if v is not None)
        row = hourly[key]
        assert row["query_count"] == len(values)
        if not durations:
            assert row["p50_duration_ms"] is None
            continue
        slack = max(1, math.ceil(0.001 * len(durations)))
        for q, col in [(0.5, "p50_duration_ms"), (0.95, "p95_duration_ms"), (0.99, "p99_duration_ms")]:
            value = row[col]
            assert value in durations
            exact = max(1, math.ceil(q * len(durations)))
            lo, hi = bisect.bisect_left(durations, value) + 1, bisect.bisect_right(durations, value)
            assert lo - slack <= exact <= hi + slack
