"""Jobs over the agent's write-command log: decisions, disputes, acknowledgements and audit."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from ratewise.operators import anomalies as an
from ratewise.operators import commands as cmd
from ratewise.operators import quality
from ratewise.plans.billing import BILLING_INPUTS, invoice_run
from ratewise.plans.monitoring import (
    ANOMALY_TABLE,
    DEFAULT_AS_OF,
    anomaly_detection_run,
    detected_anomalies,
)
from ratewise.session import checkpoint_root, prepare
from ratewise.sources.served import served
from ratewise.sources.store import TableStore, default_store
from ratewise.sources.tables import read_table

DISPUTE_TABLE = "billing_disputes"
AUDIT_TABLE = "billing_write_audit"
APPLIED_TABLE = "agent_actions_applied"

CONFIRMED_COLUMNS = [
    "token", "action", "target_id", "customer_id", "new_status", "reason", "stage_ts", "outcome", "confirm_ts",
    "confirmed_by", "confirm_request_id", "persona",
]


def decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return cmd.confirmed_commands(read_table(spark, data_dir, "agent_actions"))


def confirmed_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every staged write command."""
    return decisions(spark, data_dir).select(*CONFIRMED_COLUMNS)


def disputes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dispute table folded from the command log (not written)."""
    return cmd.apply_disputes(decisions(spark, data_dir))


def agent_write_apply(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                      store: TableStore | None = None) -> DataFrame:
    """Apply confirmed commands: new dispute snapshot, acknowledgements on the anomaly table,
    and two audit rows per command appended once (replays append nothing)."""
    store = store or default_store(spark, "agent")
    decided = decisions(spark, data_dir)
    checkpoint_root(spark)
    decided = decided.checkpoint(eager=True)

    if not store.exists(ANOMALY_TABLE):
        anomaly_detection_run(spark, data_dir, as_of, store)
    anomalies = store.read(ANOMALY_TABLE)
    store.insert_new(AUDIT_TABLE, cmd.audit_trail(decided, anomalies.select("anomaly_id")),
                     ["operation_id", "phase_seq"])
    acks = cmd.acknowledgements(decided, anomalies)
    base = anomalies.drop(*an.ACK_COLUMNS)
    acked = base.join(acks.drop("token"), "anomaly_id", "left").select(*base.columns, *an.ACK_COLUMNS)
    store.write_snapshot(ANOMALY_TABLE, acked)
    folded = cmd.apply_disputes(decided)
    if store.exists(DISPUTE_TABLE):
        folded = cmd.with_escalations(folded, store.read(DISPUTE_TABLE))
    return store.write_snapshot(DISPUTE_TABLE, folded)


def agent_write_refresh(spark: SparkSession, data_dir: str, upto: datetime | None = None, as_of: datetime = DEFAULT_AS_OF,
                        store: TableStore | None = None) -> DataFrame:
    """Apply the commands confirmed since the last refresh to disputes, acknowledgements and audit.

    Takes the log in order, up to ``upto`` (by default its newest row), and decides only what is new; the
    tables equal those of ``agent_write_apply`` over the log so far.  How far the log is applied is written
    last, so a refresh that failed is repeated, with the same result.  Rows that reach the log with a time
    up to an earlier refresh are left to ``agent_write_apply``.
    """
    prepare(spark)
    store = store or default_store(spark, "agent")
    log = read_table(spark, data_dir, "agent_actions")
    mark_schema = StructType([StructField("applied_upto", TimestampType())])
    after = store.read_or_empty(APPLIED_TABLE, mark_schema).agg(F.max("applied_upto")).first()[0]
    upto = upto or log.agg(F.max("ts")).first()[0]
    current = store.read_or_empty(DISPUTE_TABLE, cmd.DISPUTE_SCHEMA)
    if upto is None:
        return current
    checkpoint_root(spark)
    confirmed = cmd.newly_confirmed(log, after, upto).checkpoint()
    if not store.exists(ANOMALY_TABLE):
        anomaly_detection_run(spark, data_dir, as_of, store)
    anomalies = store.read(ANOMALY_TABLE)
    store.insert_new(AUDIT_TABLE, cmd.audit_trail(confirmed, anomalies.select("anomaly_id"), current), ["operation_id", "phase_seq"])
    acks = cmd.acknowledgements(confirmed, anomalies).drop("token")
    if not acks.isEmpty():
        new = acks.select("anomaly_id", F.struct(*an.ACK_COLUMNS).alias("_new"))
        acked = anomalies.join(new, "anomaly_id", "left").withColumns(
            {c: F.when(F.col("_new").isNotNull(), F.col("_new")[c]).otherwise(F.col(c)) for c in an.ACK_COLUMNS})
        store.write_snapshot(ANOMALY_TABLE, acked.select(anomalies.columns))
    written = store.write_snapshot(DISPUTE_TABLE, cmd.with_escalations(cmd.apply_disputes(confirmed, current), current))
    store.write_snapshot(APPLIED_TABLE, spark.createDataFrame([(upto,)], mark_schema))
    return written


def anomaly_acknowledgements(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return cmd.acknowledgements(decisions(spark, data_dir), detected_anomalies(spark, data_dir, as_of))


def write_audit_trail(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Two audit rows per applied command; the log is read once, and its decisions are used three times."""
    checkpoint_root(spark)
    return cmd.audit_trail(decisions(spark, data_dir).checkpoint(), detected_anomalies(spark, data_dir, as_of))


def _audit_of_last(spark: SparkSession, data_dir: str, hours: int, as_of: datetime, store: TableStore | None) -> DataFrame:
    """The audit trail, at least that of the last ``hours``; which writes succeeded doesn't depend on ``as_of``."""
    end = as_of if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc)
    high = round(end.timestamp() * 1_000_000)
    return served(spark, data_dir, "served_write_audit", [*BILLING_INPUTS, "agent_actions"],
                  lambda: write_audit_trail(spark, data_dir, as_of), store, "unix_micros(executed_at)",
                  high - hours * 3_600_000_000, high)


def overdue_disputes(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 5) -> DataFrame:
    return cmd.overdue_disputes(disputes(spark, data_dir), as_of, days)


def dispute_aging_escalation(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 5,
                             store: TableStore | None = None) -> DataFrame:
    """Escalate overdue disputes, write the new snapshot and audit each change."""
    store = store or default_store(spark, "agent")
    if not store.exists(DISPUTE_TABLE):
        store.write_snapshot(DISPUTE_TABLE, disputes(spark, data_dir))
    snapshot, escalated, audit = cmd.escalate(store.read(DISPUTE_TABLE), as_of, days)
    checkpoint_root(spark)
    escalated = escalated.checkpoint(eager=True)
    audit = audit.checkpoint(eager=True)
    store.write_snapshot(DISPUTE_TABLE, snapshot)
    store.append_rows(AUDIT_TABLE, audit)
    return escalated


def open_disputes_lookup(spark: SparkSession, data_dir: str, customer: str = "", k: int = 50) -> DataFrame:
    return cmd.open_disputes(disputes(spark, data_dir), customer, k)


def dispute_history(spark: SparkSession, data_dir: str, customer: str) -> DataFrame:
    return cmd.dispute_history(disputes(spark, data_dir), customer)


def write_audit_recent(spark: SparkSession, data_dir: str, hours: int = 24, as_of: datetime = DEFAULT_AS_OF,
                       k: int = 100, store: TableStore | None = None) -> DataFrame:
    """The newest writes of the last hours, from the served audit trail if there is a store."""
    return cmd.write_audit_recent(_audit_of_last(spark, data_dir, hours, as_of, store), hours, as_of, k)


def dispute_backlog(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return cmd.dispute_backlog(disputes(spark, data_dir), as_of)


def agent_activity(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                   store: TableStore | None = None) -> DataFrame:
    """Writes of the last day by type and outcome, from the served audit trail if there is a store."""
    return cmd.agent_activity(_audit_of_last(spark, data_dir, 24, as_of, store), as_of)


def anomaly_exposure(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    anomalies = detected_anomalies(spark, data_dir, as_of)
    return an.anomaly_exposure(anomalies, cmd.acknowledgements(decisions(spark, data_dir)))


def dispute_resolution_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmd.dispute_resolution_metrics(decisions(spark, data_dir))


def dispute_evidence(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF,
                     store: TableStore | None = None) -> DataFrame:
    """Unresolved disputes with the disputed month's invoice and anomalies; usage is rated once for both."""
    invoices = invoice_run(spark, data_dir, store)
    return cmd.dispute_evidence(decisions(spark, data_dir), invoices, an.detect_anomalies(invoices, as_of))


def tool_access_audit(spark: SparkSession, data_dir: str, personas: list[str],
                      allowed: list[tuple[str, str]]) -> DataFrame:
    """Allowed or denied, per logged request, under a persona list and (persona, tool) grants."""
    prepare(spark)
    persona_df = spark.createDataFrame([(p,) for p in personas], "persona string")
    allowed_df = spark.createDataFrame(list(allowed), "persona string, tool string")
    return cmd.tool_access_audit(read_table(spark, data_dir, "agent_actions"), persona_df, allowed_df)


def command_rules() -> list[quality.RequiredRule]:
    """Required columns of the command log by phase: stages need action, customer and reason
    (status updates need target and new status instead of reason); confirms and cancels a user."""
    is_update = F.col("action") == cmd.UPDATE
    return [
        quality.RequiredRule("STAGE", F.coalesce(~is_update, F.lit(True)), ["action", "customer_id", "reason"]),
        quality.RequiredRule("STAGE", is_update, ["action", "customer_id", "target_id", "new_status"]),
        quality.RequiredRule("CONFIRM", None, ["user_email"]),
        quality.RequiredRule("CANCEL", None, ["user_email"]),
    ]


def not_null_quarantine(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Split the command log into clean rows and quarantined rows with reasons; returns the quarantine."""
    prepare(spark)
    store = store or default_store(spark, "quality")
    log = read_table(spark, data_dir, "agent_actions")
    flagged = quality.flag_missing(log, "phase", command_rules())
    checkpoint_root(spark)
    flagged = flagged.checkpoint(eager=True)
    clean, quarantined = quality.split_flagged(flagged)
    store.write_snapshot("agent_actions_clean", clean)
    written = store.write_snapshot("agent_actions_quarantine", quarantined)
    return written.select("action_id", "phase", "reasons")
