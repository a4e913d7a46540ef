"""Anomaly rules, alert severities and the alert log on built invoices."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from ratewise.operators import anomalies as an
from ratewise.plans import monitoring
from ratewise.sources.store import TableStore

AS_OF = datetime(2027, 1, 1)
INVOICE = (
    "customer_id bigint, event_month string, plan_name string, total_charges decimal(18,2), "
    "data_charges_outside_allowance decimal(18,2), roaming_data_charges decimal(18,2), "
    "roaming_call_charges decimal(18,2), roaming_text_charges decimal(18,2), "
    "international_call_charges decimal(18,2), international_text_charges decimal(18,2)"
)


def _invoices(spark, customer, totals, roaming=None):
    roaming = roaming or [0] * len(totals)
    rows = [
        (customer, f"2024-{i + 1:02d}", "Plan", Decimal(str(t)), Decimal("0"), Decimal(str(r)), Decimal("0"),
         Decimal("0"), Decimal("0"), Decimal("0"))
        for i, (t, r) in enumerate(zip(totals, roaming))
    ]
    return spark.createDataFrame(rows, INVOICE)


def _types(df, kind):
    return sorted(r["event_month"] for r in df.where(df.anomaly_type == kind).collect())


def test_total_spike_needs_z_above_two(spark):
    flagged = an.detect_anomalies(_invoices(spark, 1, [20, 20, 20, 20, 20, 100]), AS_OF)
    assert _types(flagged, an.TOTAL_SPIKE) == ["2024-06"]
    not_flagged = an.detect_anomalies(_invoices(spark, 2, [20, 20, 20, 20, 100]), AS_OF)
    assert _types(not_flagged, an.TOTAL_SPIKE) == []


def test_constant_bills_never_flag(spark):
    assert an.detect_anomalies(_invoices(spark, 3, [30, 30, 30]), AS_OF).count() == 0


def test_roaming_multiplier_is_exact(spark):
    three = an.detect_anomalies(_invoices(spark, 4, [10, 10, 19], [0, 0, 9]), AS_OF)
    assert _types(three, an.ROAMING_SPIKE) == []
    four = an.detect_anomalies(_invoices(spark, 5, [10, 10, 10, 19], [0, 0, 0, 9]), AS_OF)
    assert _types(four, an.ROAMING_SPIKE) == ["2024-04"]


def test_single_month_customer_is_not_scored(spark):
    assert an.detect_anomalies(_invoices(spark, 6, [500]), AS_OF).count() == 0


def test_severity_thresholds(spark):
    df = spark.createDataFrame([(Decimal("100.00"),), (Decimal("100.01"),), (Decimal("200.00"),),
                                (Decimal("200.01"),), (None,)], "t decimal(18,2)")
    got = [r[0] for r in df.select(an.severity(df.t)).collect()]
    assert got == ["MEDIUM", "HIGH", "HIGH", "CRITICAL", "MEDIUM"]


def test_undelivered_alert_leaves_anomaly_pending(spark):
    anomalies = an.detect_anomalies(_invoices(spark, 1, [20, 20, 20, 20, 20, 100]), AS_OF)
    alert = an.build_alerts(anomalies, AS_OF).withColumn("was_delivered", an.F.lit(False))
    assert an.unalerted(anomalies, alert).count() == anomalies.count()
    summary = an.monitoring_summary(anomalies, alert).first()
    assert summary["alerted_count"] == 0 and summary["pending_alert_count"] == summary["total_anomalies"]


def test_alert_dispatch_appends_once(spark, sf0001, scratch):
    store = TableStore(spark, scratch)
    first = monitoring.alert_dispatch_run(spark, sf0001, AS_OF, store)
    n = first.count()
    assert n > 0 and first.select("anomaly_id").distinct().count() == n
    second = monitoring.alert_dispatch_run(spark, sf0001, AS_OF, store)
    assert second.count() == 0
    assert store.read(monitoring.ALERT_TABLE).count() == n
    summary = monitoring.monitoring_summary(spark, sf0001, AS_OF, store)
    totals = summary.agg(an.F.sum("total_anomalies"), an.F.sum("alerted_count"), an.F.sum("pending_alert_count")).first()
    assert totals[0] == totals[1] + totals[2] and totals[2] == 0
