"""Billing anomaly detection, alerting and monitoring.

Detection scores every invoice month against the customer's own history (all
of its months, the scored one included).  One window pass per customer yields
the baselines; the four rules become one array of candidate rows that is
filtered and inlined, so the invoice plan is evaluated once, not once per rule.
Multiplier rules compare exactly in decimals: value x months > k x sum.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ratewise.functions.money import MONEY_TYPE, round_half_up
from ratewise.operators.analytics import ranked_top
from ratewise.operators.lookups import id_filter
from ratewise.operators.rating import with_subtotals

TOTAL_SPIKE = "total_charge_spike"
ROAMING_SPIKE = "roaming_spike"
INTERNATIONAL_SPIKE = "international_spike"
OVERAGE_SPIKE = "data_overage_spike"
ANOMALY_TYPES = (TOTAL_SPIKE, ROAMING_SPIKE, INTERNATIONAL_SPIKE, OVERAGE_SPIKE)

ANOMALY_COLUMNS = [
    "anomaly_id", "customer_id", "event_month", "anomaly_type", "plan_name", "total_charges", "anomaly_detail",
    "detected_at",
]
ACK_COLUMNS = ["acknowledged_by", "acknowledged_user", "acknowledged_at", "acknowledgement_reason"]

ALERT_SCHEMA = StructType(
    [
        StructField("alert_id", StringType()),
        StructField("anomaly_id", StringType()),
        StructField("customer_id", LongType()),
        StructField("event_month", StringType()),
        StructField("anomaly_type", StringType()),
        StructField("severity", StringType()),
        StructField("alert_channel", StringType()),
        StructField("alert_sent_ts", TimestampType()),
        StructField("alert_content", StringType()),
        StructField("recipient", StringType()),
        StructField("was_delivered", BooleanType()),
        StructField("delivery_error", StringType()),
    ]
)


def _fmt2(c: Column) -> Column:
    """A decimal amount as text with two places, rounded half up."""
    return F.coalesce(F.round(c.cast("decimal(38,6)"), 2).cast("string"), F.lit("n/a"))


def _fmt1(c: Column) -> Column:
    """A double score or ratio as text with one place, rounded half up on its decimal value."""
    return F.coalesce(round_half_up(c, 1).cast("decimal(38,1)").cast("string"), F.lit("n/a"))


def anomaly_id(customer: Column, month: Column, kind: Column) -> Column:
    return F.concat_ws("-", customer.cast("string"), month, kind)


def detect_anomalies(invoice: DataFrame, as_of: datetime, min_months: int = 2, z_threshold: float = 2.0,
                     roaming_k: int = 3, international_k: int = 3, overage_k: int = 3) -> DataFrame:
    """Invoice months whose total, roaming, international or overage charges spike."""
    by_customer = Window.partitionBy("customer_id")
    base = with_subtotals(invoice).select(
        "customer_id", "event_month", "plan_name", "total_charges", "roaming_total", "international_total", "overage",
        F.count(F.lit(1)).over(by_customer).alias("n"),
        F.avg("total_charges").over(by_customer).alias("mean_total"),
        F.stddev_samp(F.col("total_charges").cast("double")).over(by_customer).alias("sd_total"),
        F.sum("roaming_total").over(by_customer).alias("sum_roaming"),
        F.sum("international_total").over(by_customer).alias("sum_international"),
        F.sum("overage").over(by_customer).alias("sum_overage"),
    ).where(F.col("n") >= min_months)

    n = F.col("n")
    z = F.try_divide(F.col("total_charges").cast("double") - F.col("mean_total").cast("double"), F.col("sd_total"))

    def ratio_rule(kind: str, value: str, total: str, k: int, label: str) -> Column:
        mean = F.col(total) / n
        fires = (F.col(total) > 0) & (F.col(value) * n > F.lit(k) * F.col(total))
        ratio = F.try_divide(F.col(value).cast("double"), mean.cast("double"))
        detail = F.concat(
            F.lit(f"{label} "), _fmt2(F.col(value)), F.lit(" vs customer mean "), _fmt2(mean),
            F.lit(" ("), _fmt1(ratio), F.lit("x)"),
        )
        if kind == OVERAGE_SPIKE:
            detail = F.concat(detail, F.lit(" on plan "), F.coalesce(F.col("plan_name"), F.lit("unknown")))
        return F.struct(F.lit(kind).alias("anomaly_type"), fires.alias("fires"), detail.alias("anomaly_detail"))

    total_rule = F.struct(
        F.lit(TOTAL_SPIKE).alias("anomaly_type"),
        ((F.col("sd_total") > 0) & (z > F.lit(z_threshold))).alias("fires"),
        F.concat(
            F.lit("Total charges "), _fmt2(F.col("total_charges")), F.lit(" vs customer mean "),
            _fmt2(F.col("mean_total")), F.lit(" (z-score "), _fmt1(z), F.lit(")"),
        ).alias("anomaly_detail"),
    )
    rules = F.array(
        total_rule,
        ratio_rule(ROAMING_SPIKE, "roaming_total", "sum_roaming", roaming_k, "Roaming charges"),
        ratio_rule(INTERNATIONAL_SPIKE, "international_total", "sum_international", international_k,
                   "International charges"),
        ratio_rule(OVERAGE_SPIKE, "overage", "sum_overage", overage_k, "Data overage charges"),
    )
    fired = base.select(
        "customer_id", "event_month", "plan_name", "total_charges",
        F.inline(F.filter(rules, lambda r: r["fires"])),
    )
    return fired.select(
        anomaly_id(F.col("customer_id"), F.col("event_month"), F.col("anomaly_type")).alias("anomaly_id"),
        "customer_id", "event_month", "anomaly_type", "plan_name",
        F.col("total_charges").cast(MONEY_TYPE).alias("total_charges"),
        "anomaly_detail",
        F.lit(as_of).cast("timestamp").alias("detected_at"),
    )


def anomaly_changes(old: DataFrame, new: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Anomalies that were raised, withdrawn or repriced between two detections, with their invoice's two totals.

    ``before`` and ``after`` are the invoices that each detection saw.
    """
    key = ["customer_id", "event_month", "anomaly_type"]
    both = old.select(*key, F.lit(True).alias("was")).join(new.select(*key, F.lit(True).alias("is")), key, "full")
    month = ["customer_id", "event_month"]
    priced = both.join(before.select(*month, F.col("total_charges").alias("previous_total_charges")), month, "left").join(
        after.select(*month, "total_charges"), month, "left")
    change = (F.when(F.col("was").isNull(), "RAISED").when(F.col("is").isNull(), "WITHDRAWN")
              .when(~F.col("previous_total_charges").eqNullSafe(F.col("total_charges")), "REPRICED"))
    return priced.select(*key, change.alias("change"), "previous_total_charges", "total_charges").where("change is not null")


def carry_acknowledgements(anomalies: DataFrame, previous: DataFrame) -> DataFrame:
    """Keep acknowledgements of anomaly ids that are still present after a rerun."""
    acks = previous.where(F.col("acknowledged_at").isNotNull()).select("anomaly_id", *ACK_COLUMNS)
    return anomalies.join(acks, "anomaly_id", "left")


def severity(total: Column) -> Column:
    """CRITICAL above 200, HIGH above 100, otherwise (or unknown) MEDIUM."""
    return F.when(total > 200, F.lit("CRITICAL")).when(total > 100, F.lit("HIGH")).otherwise(F.lit("MEDIUM"))


def delivered_alerts(alerts: DataFrame) -> DataFrame:
    """One row per anomaly id with a delivered alert, with its latest send time."""
    return alerts.where(F.col("was_delivered")).groupBy("anomaly_id").agg(
        F.max("alert_sent_ts").alias("last_alert_ts")
    )


def unalerted(anomalies: DataFrame, alerts: DataFrame) -> DataFrame:
    """Anomalies without a delivered alert; undelivered attempts do not count."""
    return anomalies.join(delivered_alerts(alerts).select("anomaly_id"), "anomaly_id", "left_anti")


def build_alerts(pending: DataFrame, as_of: datetime) -> DataFrame:
    """One dashboard alert per pending anomaly, sent at ``as_of``."""
    sent = F.lit(as_of).cast("timestamp")
    content = F.concat_ws(
        "\n",
        F.concat(F.lit("Billing anomaly: "), F.col("anomaly_type")),
        F.concat(F.lit("Customer: "), F.col("customer_id").cast("string")),
        F.concat(F.lit("Month: "), F.col("event_month")),
        F.concat(F.lit("Detail: "), F.coalesce(F.col("anomaly_detail"), F.lit(""))),
        F.concat(F.lit("Detected: "), F.coalesce(F.date_format("detected_at", "yyyy-MM-dd HH:mm:ss"), F.lit(""))),
        F.concat(F.lit("Anomaly id: "), F.col("anomaly_id")),
    )
    return pending.select(
        F.sha2(F.concat_ws("|", F.col("anomaly_id"), F.date_format(sent, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")), 256)
        .alias("alert_id"),
        "anomaly_id",
        "customer_id",
        "event_month",
        "anomaly_type",
        severity(F.col("total_charges")).alias("severity"),
        F.lit("dashboard").alias("alert_channel"),
        sent.alias("alert_sent_ts"),
        content.alias("alert_content"),
        F.lit("system").alias("recipient"),
        F.lit(True).alias("was_delivered"),
        F.lit(None).cast("string").alias("delivery_error"),
    ).to(ALERT_SCHEMA)


def monitoring_summary(anomalies: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per month and type: anomalies, alerted, pending, last detection and last delivered alert."""
    delivered = delivered_alerts(alerts)
    joined = anomalies.select("anomaly_id", "event_month", "anomaly_type", "detected_at").join(
        delivered, "anomaly_id", "left"
    )
    agg = joined.groupBy("event_month", "anomaly_type").agg(
        F.count_distinct("anomaly_id").alias("total_anomalies"),
        F.count_distinct(F.when(F.col("last_alert_ts").isNotNull(), F.col("anomaly_id"))).alias("alerted_count"),
        F.max("detected_at").alias("last_detection_ts"),
        F.max("last_alert_ts").alias("last_alert_ts"),
    )
    return agg.select(
        "event_month", "anomaly_type", "total_anomalies", "alerted_count",
        (F.col("total_anomalies") - F.col("alerted_count")).alias("pending_alert_count"),
        "last_detection_ts", "last_alert_ts",
    )


def monitoring_status_window(summary: DataFrame, since_hours: int, as_of: datetime) -> DataFrame:
    """Summary rows last detected within ``since_hours`` of ``as_of`` (0: all), newest month first."""
    rows = summary
    if since_hours:
        start = F.lit(as_of).cast("timestamp") - F.make_dt_interval(hours=F.lit(int(since_hours)))
        rows = rows.where(F.col("last_detection_ts") >= start)
    return rows.orderBy(F.col("event_month").desc(), F.col("anomaly_type").asc())


def recent_alert_counts(alerts: DataFrame, as_of: datetime) -> DataFrame:
    """Alerts per anomaly type sent in the hour up to ``as_of`` (delivered or not)."""
    end = F.lit(as_of).cast("timestamp")
    start = end - F.make_dt_interval(hours=F.lit(1))
    return (
        alerts.where((F.col("alert_sent_ts") >= start) & (F.col("alert_sent_ts") <= end))
        .groupBy("anomaly_type")
        .agg(F.count(F.lit(1)).alias("alert_count"))
        .orderBy(F.col("alert_count").desc(), F.col("anomaly_type").asc())
    )


def top_anomalies(anomalies: DataFrame, customer: str = "", k: int = 50) -> DataFrame:
    """The ``k`` anomalies with the highest total charges for a customer id text, or everyone ('')."""
    rows = anomalies.where(id_filter("customer_id", customer))
    order = [F.col("total_charges").desc(), F.col("customer_id"), F.col("event_month"), F.col("anomaly_type")]
    return ranked_top(rows, order, k).select(
        "rank", "customer_id", "event_month", "anomaly_type", "plan_name", "total_charges", "anomaly_detail"
    )


def anomaly_counts(anomalies: DataFrame, by: str = "type") -> DataFrame:
    """Anomaly, customer and month counts per anomaly type or per customer."""
    if by == "type":
        group = F.col("anomaly_type")
    elif by == "customer":
        group = F.col("customer_id").cast("string")
    else:
        raise ValueError("by must be 'type' or 'customer'")
    return (
        anomalies.groupBy(group.alias("group"))
        .agg(
            F.count(F.lit(1)).alias("anomaly_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.count_distinct("event_month").alias("month_count"),
        )
        .orderBy(F.col("anomaly_count").desc(), F.col("group"))
    )


def alert_backlog(anomalies: DataFrame, alerts: DataFrame) -> DataFrame:
    """Customers with anomalies still waiting for a delivered alert."""
    return unalerted(anomalies, alerts).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("pending_count"),
        F.min("event_month").alias("oldest_pending_month"),
        F.max("total_charges").cast(MONEY_TYPE).alias("max_pending_total"),
    )


def anomaly_exposure(anomalies: DataFrame, acknowledgements: DataFrame) -> DataFrame:
    """Quarterly billed amount at risk, each invoice counted once, and unacknowledged exposure by severity."""
    acked = acknowledgements.select("anomaly_id", F.lit(True).alias("_acked")).distinct()
    flagged = anomalies.join(acked, "anomaly_id", "left")
    per_invoice = flagged.groupBy("customer_id", "event_month").agg(
        F.max("total_charges").alias("total_charges"),
        F.count(F.lit(1)).alias("n_anomalies"),
        F.count_if(F.col("_acked").isNull()).alias("n_unacked"),
    )
    month = F.to_date(F.col("event_month"), "yyyy-MM")
    quarter = F.concat(F.year(month).cast("string"), F.lit("-Q"), F.quarter(month).cast("string"))
    return per_invoice.groupBy(quarter.alias("quarter"), severity(F.col("total_charges")).alias("severity")).agg(
        F.count(F.lit(1)).alias("invoices_at_risk"),
        F.sum("total_charges").cast(MONEY_TYPE).alias("billed_at_risk"),
        F.sum("n_anomalies").cast("bigint").alias("anomaly_count"),
        F.sum("n_unacked").cast("bigint").alias("unacknowledged_count"),
        F.coalesce(F.sum(F.when(F.col("n_unacked") > 0, F.col("total_charges"))), F.lit(0))
        .cast(MONEY_TYPE)
        .alias("unacknowledged_billed"),
    )
