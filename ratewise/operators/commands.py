"""Agent write commands: confirmation, application, disputes and audit.

The billing assistant stages a write (acknowledge an anomaly, create a dispute,
change a dispute's status) and a user confirms or cancels it.  Instead of one
SQL statement per record, the whole command log is folded into tables in one
job: the log is hash-partitioned by token once, and deduplication, the
per-token window and the per-token decision all reuse that partitioning.
Replaying the same log yields the same snapshot, so the fold is idempotent.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ratewise.operators.lookups import id_filter

ACK = "acknowledge_anomaly"
CREATE = "create_dispute"
UPDATE = "update_dispute_status"
ACTIONS = (ACK, CREATE, UPDATE)
DISPUTE_STATUSES = ("OPEN", "UNDER_REVIEW", "ESCALATED", "RESOLVED_CREDIT", "RESOLVED_NO_ACTION", "CLOSED")
RESOLVED = ("RESOLVED_CREDIT", "RESOLVED_NO_ACTION", "CLOSED")
CONFIRM_WINDOW_SECONDS = 600
EXECUTING_PRINCIPAL = "billing-agent"

DISPUTE_SCHEMA = StructType(
    [
        StructField("dispute_id", StringType()),
        StructField("customer_id", LongType()),
        StructField("dispute_type", StringType()),
        StructField("status", StringType()),
        StructField("description", StringType()),
        StructField("disputed_amount_usd", DoubleType()),
        StructField("created_by", StringType()),
        StructField("created_at", TimestampType()),
        StructField("updated_at", TimestampType()),
    ]
)

AUDIT_SCHEMA = StructType(
    [
        StructField("operation_id", StringType()),
        StructField("phase_seq", IntegerType()),
        StructField("audit_id", StringType()),
        StructField("action_type", StringType()),
        StructField("target_table", StringType()),
        StructField("target_record_id", StringType()),
        StructField("customer_id", LongType()),
        StructField("result_status", StringType()),
        StructField("initiating_user", StringType()),
        StructField("executing_principal", StringType()),
        StructField("persona", StringType()),
        StructField("request_id", StringType()),
        StructField("executed_at", TimestampType()),
    ]
)


def _first(cond: Column, value: Column, order: Column) -> Column:
    """``value`` of the row with the smallest ``order`` among rows meeting ``cond``."""
    return F.min_by(value, F.when(cond, order))


def confirmed_commands(log: DataFrame) -> DataFrame:
    """Decide each staged command: CONFIRMED, REJECTED, CANCELLED, EXPIRED, NO_USER or PENDING."""
    by_token = log.repartition("token")
    events = by_token.groupBy("token", "phase", "ts").agg(
        F.min_by(
            F.struct("action", "target_id", "customer_id", "event_month", "new_status", "reason", "user_email",
                     "persona", "request_id", "disputed_amount_usd"),
            "action_id",
        ).alias("e")
    ).select("token", "phase", "ts", "e.*")

    is_stage = F.col("phase") == "STAGE"
    is_confirm = F.col("phase") == "CONFIRM"
    is_cancel = F.col("phase") == "CANCEL"
    w = Window.partitionBy("token")
    rows = events.withColumns(
        {
            "stage_ts": F.min(F.when(is_stage, F.col("ts"))).over(w),
            "first_cancel_ts": F.min(F.when(is_cancel, F.col("ts"))).over(w),
        }
    )
    deadline = F.col("stage_ts") + F.make_dt_interval(secs=F.lit(CONFIRM_WINDOW_SECONDS))
    in_time = (F.col("ts") > F.col("stage_ts")) & (F.col("ts") <= deadline)
    not_cancelled = F.col("first_cancel_ts").isNull() | (F.col("first_cancel_ts") > F.col("ts"))
    has_user = F.col("user_email").isNotNull()
    valid = is_confirm & has_user & in_time & not_cancelled
    late = is_confirm & has_user & (F.col("ts") > deadline)

    stage = F.struct("action", "target_id", "customer_id", "event_month", "new_status", "reason", "persona",
                     "disputed_amount_usd")
    confirm = F.struct(F.col("ts").alias("confirm_ts"), F.col("user_email").alias("confirmed_by"),
                       F.col("request_id").alias("confirm_request_id"), F.col("persona").alias("confirm_persona"))
    per_token = rows.groupBy("token").agg(
        F.count_if(is_stage).alias("_stages"),
        F.min("stage_ts").alias("stage_ts"),
        _first(is_stage, stage, F.col("ts")).alias("s"),
        _first(valid, confirm, F.col("ts")).alias("c"),
        F.count_if(is_cancel).alias("_cancels"),
        F.count_if(late).alias("_late"),
        F.count_if(is_confirm & ~has_user).alias("_nouser"),
    ).where(F.col("_stages") > 0)

    well_formed = F.col("s.action").isin(*ACTIONS) & (
        (F.col("s.action") != UPDATE) | F.coalesce(F.col("s.new_status").isin(*DISPUTE_STATUSES), F.lit(False))
    )
    outcome = (
        F.when(F.col("c").isNotNull() & well_formed, F.lit("CONFIRMED"))
        .when(F.col("c").isNotNull(), F.lit("REJECTED"))
        .when(F.col("_cancels") > 0, F.lit("CANCELLED"))
        .when(F.col("_late") > 0, F.lit("EXPIRED"))
        .when(F.col("_nouser") > 0, F.lit("NO_USER"))
        .otherwise(F.lit("PENDING"))
    )
    return per_token.select(
        "token",
        F.col("s.action").alias("action"),
        F.col("s.target_id").alias("target_id"),
        F.col("s.customer_id").alias("customer_id"),
        F.col("s.new_status").alias("new_status"),
        F.col("s.reason").alias("reason"),
        "stage_ts",
        outcome.alias("outcome"),
        F.col("c.confirm_ts").alias("confirm_ts"),
        F.col("c.confirmed_by").alias("confirmed_by"),
        F.col("c.confirm_request_id").alias("confirm_request_id"),
        F.col("s.persona").alias("persona"),
        F.col("c.confirm_persona").alias("confirm_persona"),
        F.col("s.disputed_amount_usd").alias("disputed_amount_usd"),
        F.col("s.event_month").alias("event_month"),
    )


def newly_confirmed(log: DataFrame, after: datetime | None, upto: datetime) -> DataFrame:
    """The commands confirmed later than ``after`` and no later than ``upto``, decided as by the whole log.

    A confirmation follows its stage within ten minutes, so only the rows since ten minutes before
    ``after`` are decided.  Of older rows the tokens are read: one staged or cancelled by then can't be
    confirmed any more.
    """
    rows = log.where(F.col("ts") <= F.lit(upto).cast("timestamp"))
    if after is None:
        return _applied(confirmed_commands(rows))
    mark = F.lit(after).cast("timestamp")
    since = mark - F.make_dt_interval(secs=F.lit(CONFIRM_WINDOW_SECONDS))
    settled = rows.where((F.col("ts") <= since) & F.col("phase").isin("STAGE", "CANCEL")).select("token")
    fresh = rows.where(F.col("ts") > since).join(settled, "token", "left_anti")
    return _applied(confirmed_commands(fresh)).where(F.col("confirm_ts") > mark)


def _applied(decisions: DataFrame) -> DataFrame:
    return decisions.where(F.col("outcome") == "CONFIRMED")


def dispute_id_of(token: Column) -> Column:
    return F.concat(F.lit("DSP-"), token)


def _creations(applied: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """The disputes that commands create, after those that the ``current`` table holds already."""
    created = applied.where(F.col("action") == CREATE).select(
        dispute_id_of(F.col("token")).alias("dispute_id"),
        "customer_id",
        F.lit("AGENT_CREATED").alias("dispute_type"),
        F.lit("OPEN").alias("status"),
        F.col("reason").alias("description"),
        "disputed_amount_usd",
        F.lit("agent").alias("created_by"),
        F.col("confirm_ts").alias("created_at"),
        F.col("confirm_ts").alias("updated_at"),
        F.col("token").alias("_created_token"),
    )
    if current is None:
        return created
    earlier = current.join(created.select("dispute_id"), "dispute_id", "left_anti")
    token = F.substring("dispute_id", F.lit(len("DSP-") + 1), F.length("dispute_id"))
    return earlier.withColumn("_created_token", token).unionByName(created)


def _status_updates(applied: DataFrame, creations: DataFrame) -> DataFrame:
    """Every confirmed status update with whether its dispute existed when it ran."""
    updates = applied.where(F.col("action") == UPDATE).select(
        "token", "target_id", "new_status", "confirm_ts"
    )
    created = creations.select(
        F.col("dispute_id").alias("target_id"), F.col("created_at").alias("_c_ts"), "_created_token"
    )
    joined = updates.join(created, "target_id", "left")
    exists_then = F.col("_c_ts").isNotNull() & (
        (F.col("_c_ts") < F.col("confirm_ts"))
        | ((F.col("_c_ts") == F.col("confirm_ts")) & (F.col("_created_token") < F.col("token")))
    )
    return joined.withColumn("applied", exists_then)


def apply_disputes(decisions: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """The dispute table after applying every confirmed create and status update in order.

    With the ``current`` table, the commands continue it; they must be later than those it holds.
    """
    applied = _applied(decisions)
    creations = _creations(applied, current)
    updates = _status_updates(applied, creations).where(F.col("applied"))
    last = updates.groupBy("target_id").agg(
        F.max_by(F.struct("new_status", "confirm_ts"), F.struct("confirm_ts", "token")).alias("u")
    )
    out = creations.join(last, creations["dispute_id"] == last["target_id"], "left")
    return out.select(
        "dispute_id", "customer_id", "dispute_type",
        F.coalesce(F.col("u.new_status"), F.col("status")).alias("status"),
        "description", "disputed_amount_usd", "created_by", "created_at",
        F.coalesce(F.col("u.confirm_ts"), F.col("updated_at")).alias("updated_at"),
    ).to(DISPUTE_SCHEMA)


def acknowledgements(decisions: DataFrame, anomalies: DataFrame | None = None) -> DataFrame:
    """One acknowledgement per anomaly id: the latest confirmed command wins.

    With ``anomalies``, only ids that this table holds are returned.
    """
    matched = _applied(decisions).where(F.col("action") == ACK)
    if anomalies is not None:
        current = anomalies.select(F.col("anomaly_id").alias("target_id")).distinct()
        matched = matched.join(current, "target_id", "left_semi")
    latest = matched.groupBy("target_id").agg(
        F.max_by(F.struct("confirmed_by", "confirm_ts", "reason", "token"), F.struct("confirm_ts", "token")).alias("a")
    )
    return latest.select(
        F.col("target_id").alias("anomaly_id"),
        F.lit("agent").alias("acknowledged_by"),
        F.col("a.confirmed_by").alias("acknowledged_user"),
        F.col("a.confirm_ts").alias("acknowledged_at"),
        F.col("a.reason").alias("acknowledgement_reason"),
        F.col("a.token").alias("token"),
    )


def audit_trail(decisions: DataFrame, anomalies: DataFrame, disputes: DataFrame | None = None) -> DataFrame:
    """Two audit rows per applied command: PENDING, then SUCCESS or FAILED.

    Status updates may name disputes that the commands create or that ``disputes`` holds already.
    """
    applied = _applied(decisions)
    creations = _creations(applied, disputes)
    update_state = _status_updates(applied, creations).select("token", F.col("applied").alias("_update_ok"))
    current = anomalies.select(F.col("anomaly_id").alias("target_id"), F.lit(True).alias("_anomaly_ok")).distinct()
    cmds = applied.join(update_state, "token", "left").join(current, "target_id", "left")
    ok = (
        F.when(F.col("action") == CREATE, F.lit(True))
        .when(F.col("action") == UPDATE, F.coalesce(F.col("_update_ok"), F.lit(False)))
        .otherwise(F.coalesce(F.col("_anomaly_ok"), F.lit(False)))
    )
    target_table = F.when(F.col("action") == ACK, F.lit("billing_anomalies")).otherwise(F.lit("billing_disputes"))
    target_record = F.when(F.col("action") == CREATE, dispute_id_of(F.col("token"))).otherwise(F.col("target_id"))
    phases = F.array(
        F.struct(F.lit(1).alias("phase_seq"), F.lit("PENDING").alias("result_status")),
        F.struct(F.lit(2).alias("phase_seq"),
                 F.when(ok, F.lit("SUCCESS")).otherwise(F.lit("FAILED")).alias("result_status")),
    )
    rows = cmds.select(
        "token", "action", "customer_id", "confirmed_by", "confirm_persona", "confirm_request_id", "confirm_ts",
        target_table.alias("target_table"), target_record.alias("target_record_id"), F.inline(phases),
    )
    return rows.select(
        F.col("token").alias("operation_id"),
        F.col("phase_seq").cast("int").alias("phase_seq"),
        F.sha2(F.concat_ws("|", F.col("token"), F.col("phase_seq").cast("string")), 256).alias("audit_id"),
        F.col("action").alias("action_type"),
        "target_table",
        "target_record_id",
        "customer_id",
        "result_status",
        F.col("confirmed_by").alias("initiating_user"),
        F.lit(EXECUTING_PRINCIPAL).alias("executing_principal"),
        F.col("confirm_persona").alias("persona"),
        F.col("confirm_request_id").alias("request_id"),
        F.col("confirm_ts").alias("executed_at"),
    ).to(AUDIT_SCHEMA)


def dispute_resolution_metrics(decisions: DataFrame) -> DataFrame:
    """Hours from a dispute's creation to its first resolved status, by type and month of creation.

    The median is the smallest time that at least half of the resolved disputes don't exceed.
    """
    applied = _applied(decisions)
    creations = _creations(applied)
    resolved = _status_updates(applied, creations).where(F.col("applied") & F.col("new_status").isin(*RESOLVED))
    first = resolved.groupBy(F.col("target_id").alias("dispute_id")).agg(F.min("confirm_ts").alias("resolved_at"))
    hours = (F.unix_micros("resolved_at") - F.unix_micros("created_at")) / F.lit(3_600_000_000)
    return creations.join(first, "dispute_id", "left").withColumn("hours", hours).groupBy(
        "dispute_type", F.date_format("created_at", "yyyy-MM").alias("created_month")
    ).agg(
        F.count(F.lit(1)).alias("dispute_count"),
        F.count("resolved_at").alias("resolved_count"),
        F.avg("hours").alias("avg_hours"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY hours)").alias("median_hours"),
        F.max("hours").alias("max_hours"),
    )


def dispute_evidence(decisions: DataFrame, invoice: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Every unresolved dispute with the invoice and the anomaly types of the disputed month.

    A dispute without a month, or of a month without an invoice, keeps its row with a null total.
    """
    months = _applied(decisions).where(F.col("action") == CREATE).select(
        dispute_id_of(F.col("token")).alias("dispute_id"), "event_month")
    open_disputes = apply_disputes(decisions).where(~F.col("status").isin(*RESOLVED)).join(months, "dispute_id")
    month = ["customer_id", "event_month"]
    flagged = anomalies.groupBy(*month).agg(F.array_sort(F.collect_set("anomaly_type")).alias("anomaly_types"))
    share = F.try_divide(F.col("disputed_amount_usd"), F.col("invoice_total").cast("double")) * 100
    return (
        open_disputes.join(invoice.select(*month, F.col("total_charges").alias("invoice_total")), month, "left")
        .join(flagged, month, "left")
        .select("dispute_id", "customer_id", "status", "event_month", "disputed_amount_usd", "invoice_total",
                share.alias("disputed_share_pct"),
                F.coalesce("anomaly_types", F.array().cast("array<string>")).alias("anomaly_types"))
    )


def with_escalations(folded: DataFrame, current: DataFrame) -> DataFrame:
    """Disputes folded from the command log, with the escalations of the ``current`` table that no later
    command has changed."""
    escalated = current.where(F.col("status") == "ESCALATED").select(
        "dispute_id", F.col("status").alias("_status"), F.col("updated_at").alias("_updated_at"))
    kept = F.col("_updated_at") > F.col("updated_at")
    return folded.join(escalated, "dispute_id", "left").withColumns({
        "status": F.when(kept, F.col("_status")).otherwise(F.col("status")),
        "updated_at": F.when(kept, F.col("_updated_at")).otherwise(F.col("updated_at")),
    }).drop("_status", "_updated_at").to(DISPUTE_SCHEMA)


def overdue_disputes(disputes: DataFrame, as_of: datetime, days: int = 5) -> DataFrame:
    """OPEN or UNDER_REVIEW disputes created strictly before ``as_of`` minus ``days`` x 24 h."""
    now = F.lit(as_of).cast("timestamp")
    cutoff = now - F.make_dt_interval(days=F.lit(int(days)))
    age_days = F.floor((F.unix_micros(now) - F.unix_micros(F.col("created_at"))) / F.lit(86_400_000_000))
    return (
        disputes.where(F.col("status").isin("OPEN", "UNDER_REVIEW") & (F.col("created_at") < cutoff))
        .select("dispute_id", "customer_id", "dispute_type", "status", "created_at",
                age_days.cast("int").alias("age_days"))
        .orderBy("created_at", "dispute_id")
    )


def escalate(disputes: DataFrame, as_of: datetime, days: int = 5) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Move overdue disputes to ESCALATED.

    Returns the new whole dispute snapshot, the escalated rows (with
    previous_status) and one audit row per escalation.  Only status and
    updated_at change; a rerun at the same ``as_of`` finds nothing overdue.
    """
    now = F.lit(as_of).cast("timestamp")
    overdue = overdue_disputes(disputes, as_of, days).select("dispute_id", F.lit(True).alias("_due"))
    marked = disputes.join(overdue, "dispute_id", "left")
    due = F.coalesce(F.col("_due"), F.lit(False))
    snapshot = marked.select(
        "dispute_id", "customer_id", "dispute_type",
        F.when(due, F.lit("ESCALATED")).otherwise(F.col("status")).alias("status"),
        "description", "disputed_amount_usd", "created_by", "created_at",
        F.when(due, now).otherwise(F.col("updated_at")).alias("updated_at"),
    ).to(DISPUTE_SCHEMA)
    escalated = marked.where(due).select(
        "dispute_id", "customer_id", F.col("status").alias("previous_status"), F.lit("ESCALATED").alias("status"),
        "created_at", now.alias("updated_at"), "description",
    )
    stamp = F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss")
    audit = escalated.select(
        F.concat(F.lit("ESC-"), F.col("dispute_id"), F.lit("-"), stamp).alias("operation_id"),
        F.lit(1).cast("int").alias("phase_seq"),
        F.sha2(F.concat_ws("|", F.lit("escalation"), F.col("dispute_id"), stamp), 256).alias("audit_id"),
        F.lit("escalate_dispute").alias("action_type"),
        F.lit("billing_disputes").alias("target_table"),
        F.col("dispute_id").alias("target_record_id"),
        "customer_id",
        F.lit("SUCCESS").alias("result_status"),
        F.lit(None).cast("string").alias("initiating_user"),
        F.lit("dispute-aging-job").alias("executing_principal"),
        F.lit(None).cast("string").alias("persona"),
        F.lit(None).cast("string").alias("request_id"),
        now.alias("executed_at"),
    ).to(AUDIT_SCHEMA)
    return snapshot, escalated, audit


def open_disputes(disputes: DataFrame, customer: str = "", k: int = 50) -> DataFrame:
    """A customer's (or everyone's, '') newest ``k`` unresolved disputes."""
    rows = disputes.where(~F.col("status").isin(*RESOLVED) & id_filter("customer_id", customer))
    return (
        rows.select("dispute_id", "customer_id", "status", "disputed_amount_usd", "created_at", "updated_at")
        .orderBy(F.col("created_at").desc(), F.col("dispute_id"))
        .limit(k)
    )


def dispute_history(disputes: DataFrame, customer: str) -> DataFrame:
    """All disputes of a customer in every status, newest first."""
    rows = disputes.where(id_filter("customer_id", customer) if customer else F.lit(False))
    return rows.select(
        "dispute_id", "customer_id", "status", "description", "disputed_amount_usd", "created_at", "updated_at"
    ).orderBy(F.col("created_at").desc(), F.col("dispute_id"))


def writes(audit: DataFrame) -> DataFrame:
    """One row per write with its final status, null if it has none.  Both audit rows of a write carry the same time."""
    pending, final = F.col("phase_seq") == 1, F.col("phase_seq") == 2
    begun = [F.min(F.when(pending, F.col(c))).alias(c) for c in ("action_type", "target_record_id", "initiating_user")]
    return audit.groupBy("operation_id", "executed_at").agg(
        *begun, F.min(F.when(final, F.col("result_status"))).alias("final_status"))


def _recent_writes(audit: DataFrame, hours: int, as_of: datetime) -> DataFrame:
    """The writes of the ``hours`` up to ``as_of``, both ends included."""
    end = F.lit(as_of).cast("timestamp")
    return writes(audit).where(F.col("executed_at").between(end - F.make_dt_interval(hours=F.lit(int(hours))), end))


def write_audit_recent(audit: DataFrame, hours: int, as_of: datetime, k: int = 100) -> DataFrame:
    """The newest ``k`` writes of the last ``hours`` with their final status."""
    return (
        _recent_writes(audit, hours, as_of)
        .select("operation_id", "action_type", "target_record_id", "initiating_user", "executed_at", "final_status")
        .orderBy(F.col("executed_at").desc(), F.col("operation_id"))
        .limit(k)
    )


def dispute_backlog(disputes: DataFrame, as_of: datetime) -> DataFrame:
    """Open disputes by type and status: count, amount and customers waiting over seven days."""
    now = F.lit(as_of).cast("timestamp")
    week_ago = now - F.make_dt_interval(days=F.lit(7))
    rows = disputes.where(F.col("status").isin("OPEN", "UNDER_REVIEW", "ESCALATED") & (F.col("created_at") <= now))
    return rows.groupBy("dispute_type", "status").agg(
        F.count(F.lit(1)).alias("dispute_count"),
        F.sum("disputed_amount_usd").alias("amount_usd"),
        F.count_distinct(F.when(F.col("created_at") < week_ago, F.col("customer_id"))).alias("customers_over_7d"),
    )


def agent_activity(audit: DataFrame, as_of: datetime) -> DataFrame:
    """Writes of the 24 hours up to ``as_of`` per action type, with final outcomes."""
    return _recent_writes(audit, 24, as_of).groupBy("action_type").agg(
        F.count(F.lit(1)).alias("operations"),
        F.count_if(F.col("final_status") == "SUCCESS").alias("succeeded"),
        F.count_if(F.col("final_status") == "FAILED").alias("failed"),
        F.count_distinct("initiating_user").alias("users"),
    )


REQUEST_TOOL = "request_write_confirmation"
CONFIRM_TOOL = "confirm_write_operation"


def tool_access_audit(log: DataFrame, personas: DataFrame, allowed: DataFrame) -> DataFrame:
    """Label each logged request ALLOWED or DENIED by identity, persona and tool list.

    ``personas`` has one column ``persona``; ``allowed`` has (persona, tool) pairs.
    Unknown or missing personas are denied.
    """
    tool = F.when(F.col("phase") == "STAGE", F.lit(REQUEST_TOOL)).otherwise(F.lit(CONFIRM_TOOL))
    reqs = log.select("action_id", "user_email", "persona", tool.alias("tool"))
    known = personas.select("persona", F.lit(True).alias("_known")).distinct()
    pairs = allowed.select("persona", "tool", F.lit(True).alias("_allowed")).distinct()
    joined = reqs.join(known, "persona", "left").join(pairs, ["persona", "tool"], "left")
    reason = (
        F.when(F.col("user_email").isNull(), F.lit("no_identity"))
        .when(F.col("_known").isNull(), F.lit("unknown_persona"))
        .when(F.col("_allowed").isNull(), F.lit("tool_not_allowed"))
    )
    return joined.select(
        "action_id", "user_email", "persona", "tool",
        F.when(reason.isNull(), F.lit("ALLOWED")).otherwise(F.lit("DENIED")).alias("decision"),
        reason.alias("reason"),
    )

