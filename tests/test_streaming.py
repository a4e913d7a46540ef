"""The running estimate stream equals its batch form across batches and a restart."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import as_rows, spark_rows
from ratewise.functions import metering as m
from ratewise.plans import streaming
from ratewise.sources.store import TableStore
from ratewise.streaming import running as rs

COLUMNS = rs.RUNNING_COLUMNS
SORT = ["customer_id", "device_id", "event_month"]


def _split_events(sf_dir: str, folder: str, parts: int) -> list[str]:
    table = pq.read_table(os.path.join(sf_dir, "usage_events.parquet"))
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _rows(df):
    rows = spark_rows(df.drop("last_event_ts"))
    return as_rows(rows, [c for c in COLUMNS if c != "last_event_ts"], places=6)


def test_stream_equals_batch_across_restart(spark, sf0001, scratch):
    source = os.path.join(scratch, "incoming")
    os.makedirs(source)
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    paths = _split_events(sf0001, staged, 3)
    store = TableStore(spark, os.path.join(scratch, "store"))
    for p in paths[:2]:
        os.link(p, os.path.join(source, os.path.basename(p)))
    streaming.running_charge_stream(spark, sf0001, store=store, source_path=source)
    os.link(paths[2], os.path.join(source, os.path.basename(paths[2])))
    final = streaming.running_charge_stream(spark, sf0001, store=store, source_path=source)
    batch = streaming.running_estimates(spark, sf0001).select(*COLUMNS)
    assert _rows(final) == _rows(batch)
    again = streaming.running_charge_stream(spark, sf0001, store=store, source_path=source)
    assert _rows(again) == _rows(batch)
    enriched = store.read(streaming.ENRICHED_TABLE)
    assert "ingested_at" in enriched.columns
    assert not os.path.exists(store.path("_checkpoints/running/state"))


def test_batches_count_late_rows_and_copies_once_and_can_run_again(spark, scratch):
    from datetime import datetime
    from decimal import Decimal

    seen, usage = os.path.join(scratch, "seen"), os.path.join(scratch, "usage")

    def run(batch_id, *days):
        # Made-up events of one customer; a day may be null in minutes, too.
        events = spark.createDataFrame(
            [(10, "call_mins_roaming", None if day == 9 else Decimal(day), Decimal(0), datetime(2024, month, day)) for month, day in days],
            rs.EVENT_SCHEMA)
        plan = {"customer_id": 1, "plan_name": "P", "fee": 5.0, "limit_gb": 1.0, "unlimited": False, "r_overage": 0.0,
                "r_roam_data": 0.0, "r_roam_call": 1.0, "r_intl_call": 0.0}
        enriched = events.select("*", *(F.lit(v).alias(k) for k, v in plan.items()), m.event_month().alias("event_month"),
                                 F.lit(datetime(2025, 1, 1 + batch_id)).alias("ingested_at"))
        rs.merge_usage_batch(enriched, batch_id, seen, usage)
        estimates = rs.current_estimates(spark.read.parquet(usage)).collect()
        return {r["event_month"]: (r["record_count"], r["call_mins_roaming"], r["estimated_total_charge"]) for r in estimates}

    assert run(0, (1, 2), (1, 2), (2, 3), (2, 9)) == {"2024-01": (1, 2, 7.0), "2024-02": (2, 3, 8.0)}
    after = {"2024-01": (2, 6, 11.0), "2024-02": (2, 3, 8.0)}
    assert run(1, (1, 2), (1, 4), (2, 9)) == after
    assert run(1, (1, 2), (1, 4), (2, 9)) == after
    assert run(2, (1, 4)) == after


def test_closed_months_are_final_and_late_rows_ignored(spark, sf0001, scratch):
    out = streaming.closed_month_usage(spark, sf0001, grace_seconds=3 * 86400,
                                       store=TableStore(spark, os.path.join(scratch, "closed")))
    closed = {(r["customer_id"], r["device_id"], r["event_month"]): r for r in out.collect()}
    batch = {(r["customer_id"], r["device_id"], r["event_month"]): r
             for r in streaming.running_estimates(spark, sf0001).collect()}
    assert closed, "some months must close"
    assert set(closed) <= set(batch)
    latest_month = max(k[2] for k in batch)
    assert all(k[2] < latest_month for k in closed)
    for key, row in closed.items():
        assert row["record_count"] == batch[key]["record_count"]
        assert row["call_mins_roaming"] == batch[key]["call_mins_roaming"]
        assert row["data_local_mb"] == pytest.approx(batch[key]["data_local_mb"])


def test_late_row_after_close_is_ignored(spark, scratch):
    # A made-up subscriber and plan for the test.
    from datetime import date, datetime
    from decimal import Decimal

    subs = spark.createDataFrame([(1, "Made Up", 10, 5, None, 1, date(2020, 1, 1))],
                                 "customer_id bigint, customer_name string, device_id bigint, phone_number bigint, "
                                 "email string, plan int, contract_start_dt date")
    plans = spark.createDataFrame([(1, "P", 5.0, "UNLIMITED", 0.0, 0.1, 0.5, 0.2, 0.3)],
                                  "plan_key int, plan_name string, monthly_charges_dollars double, data_limit_gb string, "
                                  "data_outside_allowance_per_mb double, roam_data_charges_per_mb double, "
                                  "roam_call_charges_per_min double, roam_text_charges double, "
                                  "international_call_charge_per_min double")
    customers = rs.stream_customers(subs, plans)

    def batch(name, rows):
        df = spark.createDataFrame(
            [(10, "texts_roaming", Decimal("0"), Decimal("0"), ts) for ts in rows], rs.EVENT_SCHEMA)
        df.coalesce(1).write.parquet(os.path.join(scratch, "in", name))

    def run():
        out = rs.closed_month_usage(rs.enrich(spark.readStream.schema(rs.EVENT_SCHEMA)
                                              .option("recursiveFileLookup", "true")
                                              .option("maxFilesPerTrigger", 1)
                                              .parquet(os.path.join(scratch, "in")), customers), 86400)
        q = (out.writeStream.format("parquet").outputMode("append").option("path", os.path.join(scratch, "out"))
             .option("checkpointLocation", os.path.join(scratch, "ckpt")).trigger(availableNow=True).start())
        q.awaitTermination()
        return {r["event_month"]: r["record_count"] for r in spark.read.parquet(os.path.join(scratch, "out")).collect()}

    batch("a", [datetime(2024, 1, 10), datetime(2024, 1, 20), datetime(2024, 2, 5), datetime(2024, 3, 5)])
    assert run() == {"2024-01": 2}
    batch("b", [datetime(2024, 1, 25), datetime(2024, 4, 10)])
    assert run() == {"2024-01": 2, "2024-02": 1}
