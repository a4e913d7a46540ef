"""Lookups on served results: equal to a fresh run, few files read, and rebuilt when raw files change."""

from __future__ import annotations

import os
import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ratewise.plans import agent, billing, finance, monitoring
from ratewise.sources import served
from ratewise.sources.store import TableStore
from ratewise.sources.tables import read_table

TABLES = ["subscribers", "rate_plans", "usage_events", "erp_accounts", "erp_orders", "procurement_costs", "agent_actions"]


@pytest.fixture()
def data(sf0001, scratch):
    folder = os.path.join(scratch, "data")
    os.mkdir(folder)
    for name in TABLES:
        shutil.copyfile(os.path.join(sf0001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
        os.chmod(os.path.join(folder, f"{name}.parquet"), 0o644)
    return folder


@pytest.fixture()
def store(spark, scratch):
    return TableStore(spark, os.path.join(scratch, "store"))


def files_read(df):
    return {os.path.basename(f) for f in df.inputFiles()}


def test_lookups_equal_a_fresh_run_and_read_no_usage(spark, data, store):
    customer = str(read_table(spark, data, "subscribers").agg(F.min("customer_id")).first()[0])
    latest = read_table(spark, data, "agent_actions").agg(F.max("ts")).first()[0]
    lookups = {
        "invoices": lambda **s: billing.customer_billing_history(spark, data, customer, **s),
        "anomalies": lambda **s: monitoring.top_anomalies_lookup(spark, data, **s),
        "one customer's anomalies": lambda **s: monitoring.top_anomalies_lookup(spark, data, customer, **s),
        "attribution": lambda **s: finance.revenue_attribution_lookup(spark, data, customer, **s),
        "summary": lambda **s: finance.finance_summary_recent(spark, data, **s),
        "audit": lambda **s: agent.write_audit_recent(spark, data, 24 * 90, latest, **s),
        "activity": lambda **s: agent.agent_activity(spark, data, latest, **s),
    }
    for name, lookup in lookups.items():
        answer = lookup(store=store)
        assert answer.collect() == lookup().collect(), name
        assert "usage_events.parquet" not in files_read(answer), name


def test_a_customer_is_looked_up_in_few_files(spark, data, store):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ids = [r[0] for r in billing.raw_invoices(spark, data).select("customer_id").distinct().orderBy("customer_id").collect()]
        for customer in (ids[0], ids[len(ids) // 2], ids[-1]):
            history = billing.customer_billing_history(spark, data, str(customer), store)
            assert history.count() > 0
            assert len(files_read(history)) == 1
        assert store.read(served.FILES).count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for odd in ("", "x", "999999999999"):
        assert billing.customer_billing_history(spark, data, odd, store).count() == 0


def test_changed_raw_files_are_rated_again(spark, data, store):
    customer = billing.raw_invoices(spark, data).agg(F.min("customer_id")).first()[0]
    before = billing.customer_billing_history(spark, data, str(customer), store).collect()
    fewer = read_table(spark, data, "usage_events").where(F.col("event_ts") < F.lit(datetime(2025, 1, 1))).toPandas()
    schema = read_table(spark, data, "usage_events").schema
    changed = spark.createDataFrame(fewer, schema).coalesce(1)
    changed.write.parquet(os.path.join(data, "new"))
    part = next(f for f in os.listdir(os.path.join(data, "new")) if f.endswith(".parquet"))
    shutil.copyfile(os.path.join(data, "new", part), os.path.join(data, "usage_events.parquet"))
    after = billing.customer_billing_history(spark, data, str(customer), store).collect()
    assert len(after) < len(before)
    assert after == billing.customer_billing_history(spark, data, str(customer)).collect()
    assert store.read(served.RESULTS).count() == 2


def test_a_result_without_rows_is_served(spark, data, store):
    builds = []

    def build():
        builds.append(1)
        return spark.range(0).withColumnRenamed("id", "customer_id")

    for _ in range(2):
        assert served.served_for_customer(spark, data, "none", ["rate_plans"], build, 5, store).count() == 0
    assert len(builds) == 1
