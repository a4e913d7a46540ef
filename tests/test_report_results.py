"""Reports over small tables whose results are worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from ratewise.operators import canonical, quality
from ratewise.operators import commands as cmd
from ratewise.operators import telemetry as tel
from ratewise.plans import agent, monitoring, platform
from ratewise.session import TABLES_DIR_CONF

NOON = datetime(2026, 3, 2, 12)
# Made-up users and requests for the tests.
ANN, BOB = "ann@example.com", "bob@example.com"


def _audit(spark, writes):
    """Audit rows of ``(operation, action, user, final status, time)``; no second row without a status."""
    rows = []
    for operation, action, user, status, at in writes:
        for phase, result in ((1, "PENDING"), (2, status)):
            if result:
                rows.append((operation, phase, None, action, "t", f"record {operation}", 7, result, user, "p", None, None, at))
    return spark.createDataFrame(rows, cmd.AUDIT_SCHEMA)


def test_recent_writes_and_activity(spark):
    audit = _audit(spark, [
        ("a", cmd.CREATE, ANN, "SUCCESS", NOON),
        ("b", cmd.CREATE, BOB, "FAILED", NOON - timedelta(hours=24)),
        ("c", cmd.ACK, ANN, None, NOON),
        ("d", cmd.ACK, ANN, "SUCCESS", NOON - timedelta(hours=24, seconds=1)),
        ("e", cmd.ACK, ANN, "SUCCESS", NOON + timedelta(seconds=1)),
    ])
    recent = [(r["operation_id"], r["target_record_id"], r["initiating_user"], r["final_status"])
              for r in cmd.write_audit_recent(audit, 24, NOON).collect()]
    assert recent == [("a", "record a", ANN, "SUCCESS"), ("c", "record c", ANN, None), ("b", "record b", BOB, "FAILED")]
    assert [r[0] for r in cmd.write_audit_recent(audit, 24, NOON, k=1).collect()] == ["a"]
    assert sorted(map(tuple, cmd.agent_activity(audit, NOON).collect())) == [(cmd.ACK, 1, 0, 0, 1), (cmd.CREATE, 2, 1, 1, 2)]


def test_tool_access_needs_identity_persona_and_grant(spark):
    log = spark.createDataFrame(
        [(1, None, "care", "STAGE"), (2, ANN, None, "STAGE"), (3, ANN, "CARE", "STAGE"), (4, ANN, "finance", "STAGE"),
         (5, ANN, "finance", "CANCEL"), (6, ANN, "care", "STAGE")],
        "action_id long, user_email string, persona string, phase string")
    personas = spark.createDataFrame([("care",), ("finance",)], "persona string")
    allowed = spark.createDataFrame([("care", cmd.REQUEST_TOOL), ("finance", cmd.CONFIRM_TOOL)], "persona string, tool string")
    reasons = {r["action_id"]: (r["decision"], r["reason"]) for r in cmd.tool_access_audit(log, personas, allowed).collect()}
    assert reasons == {
        1: ("DENIED", "no_identity"), 2: ("DENIED", "unknown_persona"), 3: ("DENIED", "unknown_persona"),
        4: ("DENIED", "tool_not_allowed"), 5: ("ALLOWED", None), 6: ("ALLOWED", None)}


def test_quarantine_names_missing_columns(spark):
    log = spark.createDataFrame(
        [(1, "STAGE", cmd.CREATE, None, 7, None, None, ANN), (2, "STAGE", cmd.UPDATE, None, 7, None, None, ANN),
         (3, "STAGE", None, None, None, None, " ", ANN), (4, "CONFIRM", None, None, None, None, None, None),
         (5, "CANCEL", None, None, None, None, None, ""), (6, "STAGE", cmd.UPDATE, "d", 7, "OPEN", None, None)],
        "action_id long, phase string, action string, target_id string, customer_id long, new_status string, "
        "reason string, user_email string")
    clean, bad = quality.split_flagged(quality.flag_missing(log, "phase", agent.command_rules()))
    assert {r["action_id"]: r["reasons"] for r in bad.collect()} == {
        1: ["reason"], 2: ["target_id", "new_status"], 3: ["action", "customer_id"], 4: ["user_email"]}
    assert sorted(r["action_id"] for r in clean.collect()) == [5, 6]


def test_dispute_history_keeps_every_status(spark):
    rows = [("x", 7, "t", "CLOSED", "d", 1.0, ANN, NOON, NOON), ("y", 7, "t", "OPEN", "d", 2.0, ANN, NOON, NOON),
            ("z", 7, "t", "OPEN", "d", 3.0, ANN, NOON + timedelta(days=1), NOON), ("w", 8, "t", "OPEN", "d", 4.0, ANN, NOON, NOON)]
    disputes = spark.createDataFrame(rows, cmd.DISPUTE_SCHEMA)
    assert [r["dispute_id"] for r in cmd.dispute_history(disputes, "7").collect()] == ["z", "x", "y"]
    assert cmd.dispute_history(disputes, "").count() == 0


def test_billing_events_turn_missing_quantities_into_zero(spark):
    events = spark.createDataFrame(
        [(5, "call", Decimal("1.50"), None, NOON, date(2026, 1, 1)), (5, "data", None, Decimal(9), NOON, date(2026, 1, 1))],
        "device_id long, event_type string, minutes decimal(7,2), bytes_transferred decimal(12,0), event_ts timestamp, "
        "contract_start_dt date")
    got = sorted(tuple(r)[:4] for r in canonical.canonical_billing_events(events).collect())
    assert got == [("5", "call", Decimal("1.50"), Decimal(0)), ("5", "data", Decimal(0), Decimal(9))]


def test_statements_of_one_warehouse_load_once(spark, scratch):
    schema = platform.RAW_SCHEMAS["query_history"]

    def statement(name, warehouse, at):
        return (name, 1, ("SQL", warehouse), "FINISHED", "SELECT", 10, 8, 2, 1, 1, at, at, "client")

    rows = [statement("a", "w", NOON), statement("a", "w", NOON), statement("b", "v", NOON),
            statement("c", "w", datetime(2026, 3, 2, 23, 59, 59)), statement("d", "w", datetime(2026, 3, 3))]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/query_history.parquet")
    spark.conf.set(TABLES_DIR_CONF, f"{scratch}/tables")
    try:
        for last, expected in ((2, ["a", "c"]), (2, ["a", "c"]), (3, ["a", "c", "d"])):
            loaded = platform.query_history_ingest(spark, scratch, "w", date(2026, 3, 2), date(2026, 3, last))
            assert sorted(r["statement_id"] for r in loaded.collect()) == expected
        assert {(r["warehouse_id"], r["waiting_at_capacity_ms"]) for r in loaded.collect()} == {("w", 2)}
    finally:
        spark.conf.unset(TABLES_DIR_CONF)


def test_query_health_of_a_day(spark):
    hourly = spark.createDataFrame(
        [(NOON, 100, 2, 30, 1000), (NOON + timedelta(hours=1), 300, 1, 0, 1000), (NOON, 999, 0, 0, 400),
         (NOON + timedelta(days=1), 50, 0, 0, 0)],
        "hour_bucket timestamp, p50_duration_ms long, assistant_query_count long, total_queuing_ms long, "
        "total_duration_ms_sum long")
    assert sorted(map(tuple, tel.daily_query_health(hourly).collect())) == [
        (date(2026, 3, 2), 200.0, 3, 1.25), (date(2026, 3, 3), None, 0, 0.0)]


def test_operational_kpis_and_week(spark):
    first = date(2026, 3, 1)
    days = [(first + timedelta(days=i), 10.0, 1.0, None, None, i == 13) for i in range(14)]
    spikes = spark.createDataFrame(days, "kpi_date date, total_units double, total_cost_usd double, avg_prior_7d double, "
                                         "units_vs_prior_7d_pct double, cost_anomaly_flag boolean")
    status = spark.createDataFrame([(first, True, 2, "FAILED")], "run_date date, ran boolean, run_count long, last_state string")
    health = spark.createDataFrame([(first, 100.0, 4, 0.5), (first + timedelta(days=9), 150.0, 1, 0.0)],
                                   "kpi_date date, avg_assistant_latency_ms double, assistant_query_count long, "
                                   "warehouse_queuing_pct double")
    reliability = spark.createDataFrame([(True, 90.0), (True, 80.0), (False, 1.0)], "is_billing_job boolean, success_rate_pct double")
    kpis = tel.operational_kpis(spikes, status, health, reliability)
    rows = {r["kpi_date"]: r for r in kpis.collect()}
    assert len(rows) == 14 and {r["billing_job_success_rate"] for r in rows.values()} == {85.0}
    assert rows[first]["anomaly_detection_ran"] and rows[first]["anomaly_detection_state"] == "FAILED"
    second = rows[first + timedelta(days=1)]
    assert second["anomaly_detection_ran"] is False and second["assistant_query_count"] is None

    none = tel.operational_kpis(spikes, status, health, reliability.where("false"))
    assert none.first()["billing_job_success_rate"] is None
    recent = [r["kpi_date"] for r in tel.recent_operational_kpis(kpis, 2, date(2026, 3, 14)).collect()]
    assert recent == [date(2026, 3, 14), date(2026, 3, 13), date(2026, 3, 12)]
    week = tel.platform_week_summary(kpis, date(2026, 3, 14)).first()
    assert tuple(week) == (date(2026, 3, 14), 70.0, 7.0, 1, 150.0, 100.0, 50.0)


def test_recent_kpis_equal_the_whole_build(spark, sf0001):
    last = date(2026, 12, 31)
    recent = platform.recent_operational_kpis(spark, sf0001, 20, last)
    whole = tel.recent_operational_kpis(platform.operational_kpis(spark, sf0001), 20, last)

    def rows(df):
        return [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()]

    assert rows(recent) == rows(whole) and len(rows(recent)) == 21


@pytest.mark.parametrize("billing_only", [False, True])
def test_jobs_rank_over_all_partitions(spark, billing_only):
    jobs = [(i, f"job {i}", 10, i % 3, i % 5 == 0, float(i * 7 % 4)) for i in range(500)]
    reliability = spark.createDataFrame(jobs, "job_id long, job_name string, run_count long, failure_count long, "
                                              "is_billing_job boolean, success_rate_pct double").repartition(7)
    expected = sorted((j for j in jobs if j[4] or not billing_only), key=lambda j: (not j[4], j[5], j[0]))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = tel.job_reliability_ranking(reliability, billing_only).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [(r["rank"], r["job_id"]) for r in ranked] == [(n, j[0]) for n, j in enumerate(expected, 1)]


def test_alerts_are_remembered_between_runs(spark, sf0001, scratch):
    spark.conf.set(TABLES_DIR_CONF, scratch)
    try:
        assert monitoring.alert_dispatch_run(spark, sf0001).count() > 0
        assert monitoring.alert_dispatch_run(spark, sf0001).count() == 0
    finally:
        spark.conf.unset(TABLES_DIR_CONF)
