"""Work is dealt over tasks so that none needs more memory when there are more rows."""

from __future__ import annotations

import glob
import os
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ratewise.operators import rating, retrieval
from ratewise.plans import streaming
from ratewise.sources.store import TableStore


@pytest.fixture()
def large_tables(spark):
    """Joins and shuffles as for tables that are too large to broadcast or to put into one task."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_events_of_a_busy_device_are_spread_over_tasks(spark, large_tables):
    # Made-up usage of one device: each event comes twice.
    events = spark.createDataFrame(
        [(10, "texts_roaming", Decimal(0), Decimal(0), datetime(2024, month, day))
         for month in range(1, 13) for day in (1, 2) for _ in range(2)],
        "device_id bigint, event_type string, minutes decimal(7,2), bytes_transferred decimal(12,0), event_ts timestamp")
    pricing = spark.createDataFrame([(10, 1, 1, date(2024, 1, 2))] * 2,
                                    "device_id bigint, customer_id bigint, plan_key int, contract_start_dt date")
    found = rating.billable_events(events, pricing).withColumn("task", F.spark_partition_id()).collect()
    assert len(found) == len({r["event_ts"] for r in found}) == 23
    assert len({r["task"] for r in found}) > 1


def test_search_tasks_follow_the_number_of_documents(spark, monkeypatch):
    monkeypatch.setattr(retrieval, "DOCUMENTS_IN_TASK", 2)
    documents = spark.createDataFrame([(i, f"bill {i}") for i in range(40)], "doc_id bigint, text string")
    queries = spark.createDataFrame([(1, "bill 7")], "item_id bigint, text string")
    scores = retrieval.bm25_scores(queries, documents, "item_id", ["doc_id"])
    assert scores.rdd.getNumPartitions() == 21
    assert scores.orderBy(F.desc("score")).first()["doc_id"] == 7 and scores.count() == 40


def test_events_of_open_months_lie_on_disk(spark, sf0001, scratch):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    store = TableStore(spark, os.path.join(scratch, "closed"))
    streaming.closed_month_usage(spark, sf0001, store=store)
    state = store.path("_checkpoints/closed/state")
    assert glob.glob(f"{state}/**/*.changelog", recursive=True) or glob.glob(f"{state}/**/*.zip", recursive=True)
    assert spark.conf.get(key, None) == before
