"""Agent write commands: confirmation outcomes, dispute folding, escalation and audit."""

from __future__ import annotations

from datetime import datetime, timedelta

from ratewise.operators import commands as cmd
from ratewise.plans import agent
from ratewise.sources.store import TableStore

LOG = (
    "action_id bigint, token string, phase string, action string, target_id string, customer_id bigint, "
    "event_month string, new_status string, disputed_amount_usd double, reason string, user_email string, "
    "persona string, user_groups array<string>, session_id string, request_id string, ts timestamp"
)
T0 = datetime(2026, 1, 1, 12, 0, 0)
# Made-up users and requests for the test.
USER = "someone@example.com"


def _stage(i, token, action, target=None, status=None, ts=T0, reason="r"):
    return (i, token, "STAGE", action, target, 7, None, status, 10.0, reason, USER, "billing_ops", [], "s", f"q{i}", ts)


def _confirm(i, token, ts, user=USER, phase="CONFIRM"):
    return (i, token, phase, None, None, None, None, None, None, None, user, "billing_ops", [], "s", f"q{i}", ts)


def _outcomes(spark, rows):
    df = cmd.confirmed_commands(spark.createDataFrame(rows, LOG))
    return {r["token"]: r for r in df.collect()}


def test_outcomes(spark):
    rows = [
        _stage(1, "ok", cmd.CREATE), _confirm(2, "ok", T0 + timedelta(seconds=600)),
        _confirm(3, "ok", T0 + timedelta(seconds=700)),
        _stage(4, "late", cmd.CREATE), _confirm(5, "late", T0 + timedelta(seconds=601)),
        _stage(6, "cancel", cmd.CREATE), _confirm(7, "cancel", T0 + timedelta(seconds=5), phase="CANCEL"),
        _confirm(8, "cancel", T0 + timedelta(seconds=10)),
        _stage(9, "nouser", cmd.CREATE), _confirm(10, "nouser", T0 + timedelta(seconds=10), user=None),
        _stage(11, "pending", cmd.CREATE),
        _stage(12, "badstatus", cmd.UPDATE, "DSP-ok", "Resolved please"),
        _confirm(13, "badstatus", T0 + timedelta(seconds=1)),
        _confirm(14, "orphan", T0),
        _stage(15, "dup", cmd.CREATE), _stage(16, "dup", cmd.CREATE), _confirm(17, "dup", T0 + timedelta(seconds=1)),
    ]
    out = _outcomes(spark, rows)
    assert out["ok"]["outcome"] == "CONFIRMED" and out["ok"]["confirm_ts"] == T0 + timedelta(seconds=600)
    assert out["late"]["outcome"] == "EXPIRED"
    assert out["cancel"]["outcome"] == "CANCELLED"
    assert out["nouser"]["outcome"] == "NO_USER"
    assert out["pending"]["outcome"] == "PENDING"
    assert out["badstatus"]["outcome"] == "REJECTED"
    assert "orphan" not in out
    assert out["dup"]["outcome"] == "CONFIRMED"


def test_updates_apply_only_to_disputes_that_exist_then(spark):
    rows = [
        _stage(1, "upd_early", cmd.UPDATE, "DSP-c", "UNDER_REVIEW", ts=T0),
        _confirm(2, "upd_early", T0 + timedelta(seconds=1)),
        _stage(3, "c", cmd.CREATE, ts=T0 + timedelta(seconds=5)),
        _confirm(4, "c", T0 + timedelta(seconds=10)),
        _stage(5, "upd", cmd.UPDATE, "DSP-c", "CLOSED", ts=T0 + timedelta(seconds=20)),
        _confirm(6, "upd", T0 + timedelta(seconds=30)),
    ]
    decisions = cmd.confirmed_commands(spark.createDataFrame(rows, LOG))
    disputes = cmd.apply_disputes(decisions).collect()
    assert len(disputes) == 1
    d = disputes[0]
    assert (d["dispute_id"], d["status"], d["updated_at"]) == ("DSP-c", "CLOSED", T0 + timedelta(seconds=30))
    assert d["created_at"] == T0 + timedelta(seconds=10)
    anomalies = spark.createDataFrame([("x",)], "anomaly_id string")
    audit = {(r["operation_id"], r["phase_seq"]): r for r in cmd.audit_trail(decisions, anomalies).collect()}
    assert audit[("upd_early", 2)]["result_status"] == "FAILED"
    assert audit[("upd", 2)]["result_status"] == "SUCCESS"
    assert audit[("c", 1)]["result_status"] == "PENDING"
    assert audit[("c", 2)]["target_record_id"] == "DSP-c"


def test_overdue_boundary_and_escalation_rerun(spark):
    as_of = datetime(2026, 2, 1)
    rows = [
        ("DSP-a", 1, "AGENT_CREATED", "OPEN", "d", 1.0, "agent", as_of - timedelta(days=5), as_of - timedelta(days=5)),
        ("DSP-b", 2, "AGENT_CREATED", "UNDER_REVIEW", "d", 1.0, "agent", as_of - timedelta(days=5, seconds=1),
         as_of - timedelta(days=5, seconds=1)),
        ("DSP-c", 3, "AGENT_CREATED", "CLOSED", "d", 1.0, "agent", as_of - timedelta(days=50), as_of),
    ]
    disputes = spark.createDataFrame(rows, cmd.DISPUTE_SCHEMA)
    overdue = [r["dispute_id"] for r in cmd.overdue_disputes(disputes, as_of).collect()]
    assert overdue == ["DSP-b"]
    snapshot, escalated, audit = cmd.escalate(disputes, as_of)
    assert [r["previous_status"] for r in escalated.collect()] == ["UNDER_REVIEW"]
    assert audit.count() == 1
    by_id = {r["dispute_id"]: r for r in snapshot.collect()}
    assert by_id["DSP-b"]["status"] == "ESCALATED" and by_id["DSP-b"]["created_at"] == rows[1][7]
    _, again, _ = cmd.escalate(snapshot, as_of)
    assert again.count() == 0


def test_replaying_the_log_changes_nothing(spark, sf0001, scratch):
    store = TableStore(spark, scratch)
    first = sorted(map(tuple, agent.agent_write_apply(spark, sf0001, store=store).collect()))
    audit_rows = store.read(agent.AUDIT_TABLE).count()
    second = sorted(map(tuple, agent.agent_write_apply(spark, sf0001, store=store).collect()))
    assert first == second
    assert store.read(agent.AUDIT_TABLE).count() == audit_rows
    ops = store.read(agent.AUDIT_TABLE).groupBy("operation_id").count()
    assert ops.where("count != 2").count() == 0


def test_escalation_job_rerun_changes_nothing(spark, sf0001, scratch):
    store = TableStore(spark, scratch)
    as_of = datetime(2027, 1, 1)
    first = agent.dispute_aging_escalation(spark, sf0001, as_of, store=store).count()
    audit_rows = store.read(agent.AUDIT_TABLE).count()
    assert audit_rows == first
    assert agent.dispute_aging_escalation(spark, sf0001, as_of, store=store).count() == 0
    assert store.read(agent.AUDIT_TABLE).count() == audit_rows
    statuses = {r["status"] for r in store.read(agent.DISPUTE_TABLE).collect()}
    assert "OPEN" not in statuses or first == 0


def test_a_log_applied_in_parts_equals_the_whole(spark, sf0001, scratch):
    rows = [  # a made-up log whose commands straddle the ends of its parts
        _stage(1, "a", cmd.CREATE), _confirm(2, "a", T0 + timedelta(seconds=100)),
        _stage(3, "b", cmd.CREATE, ts=T0 + timedelta(seconds=90)), _confirm(4, "b", T0 + timedelta(seconds=690)),
        _stage(5, "u", cmd.UPDATE, "DSP-a", "CLOSED", ts=T0 + timedelta(seconds=500)), _confirm(6, "u", T0 + timedelta(seconds=900)),
        _stage(7, "again", cmd.CREATE), _stage(8, "again", cmd.CREATE, ts=T0 + timedelta(seconds=2000)),
        _confirm(9, "again", T0 + timedelta(seconds=2010)),
        _confirm(10, "void", T0, phase="CANCEL"), _stage(11, "void", cmd.CREATE, ts=T0 + timedelta(seconds=2000)),
        _confirm(12, "void", T0 + timedelta(seconds=2010)),
        _stage(13, "early", cmd.UPDATE, "DSP-late", "CLOSED", ts=T0), _confirm(14, "early", T0 + timedelta(seconds=10)),
        _stage(15, "late", cmd.CREATE, ts=T0 + timedelta(seconds=1990)), _confirm(16, "late", T0 + timedelta(seconds=2020)),
    ]
    log = spark.createDataFrame(rows, LOG)
    anomalies = spark.createDataFrame([("x",)], "anomaly_id string")
    whole = cmd.confirmed_commands(log)
    disputes, audit, after = spark.createDataFrame([], cmd.DISPUTE_SCHEMA), [], None
    for seconds in (95, 600, 899, 2005, 3000):
        upto = T0 + timedelta(seconds=seconds)
        part = cmd.newly_confirmed(log, after, upto)
        audit += cmd.audit_trail(part, anomalies, disputes).collect()
        disputes, after = cmd.apply_disputes(part, disputes).checkpoint(), upto
    assert sorted(map(tuple, disputes.collect())) == sorted(map(tuple, cmd.apply_disputes(whole).collect()))
    assert sorted(map(repr, audit)) == sorted(map(repr, cmd.audit_trail(whole, anomalies).collect()))
    assert {r["dispute_id"] for r in disputes.collect()} == {"DSP-a", "DSP-b", "DSP-late"}


def test_refreshes_build_the_tables_of_a_full_run(spark, sf0001, scratch):
    full, parts = TableStore(spark, f"{scratch}/full"), TableStore(spark, f"{scratch}/parts")
    agent.agent_write_apply(spark, sf0001, store=full)
    for upto in (datetime(2025, 3, 1), datetime(2026, 2, 1), None, None):
        agent.agent_write_refresh(spark, sf0001, upto, store=parts)
    for table in (agent.DISPUTE_TABLE, agent.AUDIT_TABLE, agent.ANOMALY_TABLE):
        expected = full.read(table)
        assert sorted(map(repr, parts.read(table).select(expected.columns).collect())) == sorted(map(repr, expected.collect()))
