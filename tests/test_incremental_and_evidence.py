"""Incremental rating, the usage audit, bill changes, shared billing schema, dispute reports and tags."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from helpers import as_rows, duck, spark_rows
from ratewise.operators import analytics, canonical, governance, rating
from ratewise.operators import commands as cmd
from ratewise.plans import billing
from ratewise.sources.store import TableStore
from ratewise.sources.tables import read_table
from test_commands import LOG

D = Decimal


def test_incremental_run_in_parts_equals_a_full_run(spark, sf0001, scratch):
    store = TableStore(spark, scratch)
    arrivals = read_table(spark, sf0001, "usage_arrivals")
    files = sorted(r[0] for r in arrivals.select("file_name").distinct().collect())
    newest, rest = arrivals.where(arrivals.file_name == files[-1]), arrivals.where(arrivals.file_name != files[-1])
    before = {(r.customer_id, r.event_month): r for r in billing.raw_invoices(spark, sf0001).collect()}
    first = billing.invoice_incremental_run(spark, sf0001, store, newest).count()
    second = billing.invoice_incremental_run(spark, sf0001, store, rest).count()

    usage = read_table(spark, sf0001, "usage_events")
    full = rating.invoices(read_table(spark, sf0001, "subscribers"), read_table(spark, sf0001, "rate_plans"),
                           usage.unionByName(arrivals.select(*usage.columns)))
    assert sorted(store.read(billing.INVOICE_TABLE).collect()) == sorted(full.collect())

    version = store.read(billing.INVOICE_TABLE).inputFiles()
    assert billing.invoice_incremental_run(spark, sf0001, store).count() == 0
    assert store.read(billing.INVOICE_TABLE).inputFiles() == version

    changed = {(r.customer_id, r.event_month): r for r in billing.invoice_incremental_run(spark, sf0001).collect()}
    expected = {}
    for r in full.collect():
        old = before.get((r.customer_id, r.event_month))
        if old is None or old.event_count < r.event_count:
            expected[r.customer_id, r.event_month] = (
                *r, old and old.total_charges, r.event_count - (old.event_count if old else 0))
    assert first and second and {k: tuple(r) for k, r in changed.items()} == expected


def test_incremental_run_completes_an_update_that_stopped_after_the_events(spark, sf0001, scratch):
    store = TableStore(spark, scratch)
    none = read_table(spark, sf0001, "usage_arrivals").limit(0)
    assert billing.invoice_incremental_run(spark, sf0001, store, none).count() == 0
    old = spark.createDataFrame(store.read(billing.INVOICE_TABLE).collect(), store.read(billing.INVOICE_TABLE).schema)
    expected = sorted(billing.invoice_incremental_run(spark, sf0001, store).collect(), key=str)
    store.write_snapshot(billing.INVOICE_TABLE, old)
    assert sorted(billing.invoice_incremental_run(spark, sf0001, store).collect(), key=str) == expected


USAGE = "device_id bigint, event_type string, minutes decimal(7,2), bytes_transferred decimal(12,0), event_ts timestamp"
HOLDERS = ("customer_id bigint, customer_name string, device_id bigint, phone_number bigint, email string, plan int, "
           "contract_start_dt date")


def test_usage_outcomes_name_the_first_cause(spark):
    start, ts = date(2024, 1, 10), datetime(2024, 1, 20)
    subscribers = spark.createDataFrame([
        (1, "a", 10, 100, None, 1, start), (2, "b", 10, 101, None, 1, start),
        (3, "c", 11, 100, None, 9, start), (4, "d", 12, 102, None, None, start), (5, "e", 13, 103, None, 9, start),
    ], HOLDERS)
    plans = spark.createDataFrame([(1,)], "plan_key int")
    rows = [(10, "call", D("1.50"), None, ts)] * 3 + [
        (10, "call", D("2.00"), D(5), datetime(2024, 1, 9, 23, 59)), (11, "call", None, None, ts),
        (12, "call", None, None, ts), (13, "call", None, None, ts), (99, None, None, D(7), ts)]
    got = rating.usage_outcomes(spark.createDataFrame(rows, USAGE), subscribers, plans).collect()
    assert sorted((r.event_type or "", r.outcome, r.event_count, r.minutes, r.bytes_transferred) for r in got) == [
        ("", "UNKNOWN_DEVICE", 1, 0, 7), ("call", "BEFORE_CONTRACT", 1, 2, 5), ("call", "BILLED", 1, D("1.5"), 0),
        ("call", "DUPLICATE", 2, 3, 0), ("call", "NO_PLAN", 2, 0, 0), ("call", "SHARED_PHONE", 1, 0, 0)]


def test_usage_outcomes_add_up(spark, sf001):
    audit = billing.unbilled_usage_audit(spark, sf001).collect()
    assert sum(r.event_count for r in audit) == read_table(spark, sf001, "usage_events").count()
    billed, invoiced = {}, {}
    for r in audit:
        if r.outcome == "BILLED":
            billed[r.event_month] = billed.get(r.event_month, 0) + r.event_count
    for r in billing.raw_invoices(spark, sf001).collect():
        invoiced[r.event_month] = invoiced.get(r.event_month, 0) + r.event_count
    assert billed == invoiced


def test_bill_changes_name_the_charge_that_moved_most(spark):
    charges = " decimal(18,2), ".join(rating.CHARGE_COLUMNS)
    schema = f"customer_id bigint, event_month string, total_charges decimal(18,2), {charges} decimal(18,2)"
    months = [("2024-01", 10, 0, 0, 0, 0, 0, 0), ("2024-03", 13, 0, 2, 2, 0, 0, -1), ("2024-04", 13, 4, 0, 0, 0, 0, -1),
              ("2024-05", 9, 0, 0, 0, 0, 0, -1)]
    rows = [(1, m, *map(D, amounts)) for m, *amounts in months] + [(2, "2024-01", *[D(1)] * 7)]
    got = analytics.bill_change_drivers(spark.createDataFrame(rows, schema)).orderBy("event_month").collect()
    assert [tuple(r) for r in got] == [
        (1, "2024-03", "2024-01", 13, 3, "roaming_data_charges", 2), (1, "2024-04", "2024-03", 13, 0, None, None),
        (1, "2024-05", "2024-04", 9, -4, "data_charges_outside_allowance", -4)]


def test_partner_bills_share_the_billing_schema(spark):
    six = "struct<a:decimal(12,2),b:decimal(12,2),c:decimal(12,2),d:decimal(12,2),e:decimal(12,2),f:decimal(12,2)>"
    schema = (f"account_id bigint, domain string, period_start date, plan_name string, base_amount decimal(12,2), "
              f"media {six}, water {six}, total_amount decimal(12,2)")
    day, charges = date(2024, 2, 29), (D(1), None, D(3), D(4), D(5), D(6))
    rows = [(1, "media", day, "x", D(2), charges, charges, D(9))] * 2 + [
        (1, "media", day, "y", None, None, charges, D(1)), (2, "water", day, "x", D(1), None, charges, D(1))]
    summary = canonical.partner_billing_summary(spark.createDataFrame(rows, schema))
    assert summary.drop("domain").dtypes == canonical.canonical_billing_summary(
        spark.createDataFrame([], "customer_id bigint, event_month string, plan_name string, monthly_charges int, "
                              + ", ".join(f"{c} int" for c in [*rating.CHARGE_COLUMNS, "total_charges"]))).dtypes
    got = {(r.domain, r.plan_name): tuple(r)[2:] for r in analytics.plan_summary_by_domain(summary).collect()}
    assert got == {
        ("media", "x"): (1, 1, 2, 9, 1, 0, 3, 4, 5, 6), ("media", "y"): (1, 1, 0, 1, 0, 0, 0, 0, 0, 0),
        ("media", None): (1, 2, 1, 5, 0.5, 0, 1.5, 2, 2.5, 3), ("water", "x"): (1, 1, 1, 1, 1, 0, 3, 4, 5, 6),
        ("water", None): (1, 1, 1, 1, 1, 0, 3, 4, 5, 6)}
    with pytest.raises(ValueError, match="5 charge categories"):
        canonical.partner_billing_summary(spark.createDataFrame([], schema.replace(",f:decimal(12,2)", "")))
    stray = spark.createDataFrame([(1, "gas", day, "x", D(2), None, None, D(9))], schema)
    with pytest.raises(Exception, match="no charge categories for domain gas"):
        canonical.partner_billing_summary(stray).collect()


def _log(spark, commands):
    """A made-up log in which every command is staged and confirmed a minute later."""
    names = [c.split()[0] for c in LOG.replace("array<string>", "array_string").split(", ")]
    rows = []
    for token, staged, fields in commands:
        for phase, ts in (("STAGE", staged), ("CONFIRM", staged.replace(minute=1))):
            row = dict.fromkeys(names) | {"action_id": len(rows), "token": token, "phase": phase, "ts": ts,
                                          "user_email": "made-up@example.com"}
            rows.append(tuple((row | (fields if phase == "STAGE" else {})).values()))
    return cmd.confirmed_commands(spark.createDataFrame(rows, LOG))


def test_dispute_reports(spark):
    def create(month, amount):
        return {"action": cmd.CREATE, "customer_id": 1, "event_month": month, "disputed_amount_usd": amount, "reason": "r"}

    def update(token, status):
        return {"action": cmd.UPDATE, "target_id": f"DSP-{token}", "new_status": status, "reason": "r"}

    decisions = _log(spark, [
        ("a", datetime(2024, 1, 1, 0), create("2023-12", 5.0)), ("b", datetime(2024, 1, 1, 0), create(None, 1.0)),
        ("c", datetime(2024, 1, 1, 0), create("2023-11", None)), ("d", datetime(2024, 2, 1, 0), create("2023-12", 30.0)),
        ("e", datetime(2024, 1, 1, 2), update("a", "CLOSED")), ("f", datetime(2024, 1, 1, 3), update("a", "OPEN")),
        ("g", datetime(2024, 1, 1, 9), update("a", "CLOSED")), ("h", datetime(2024, 1, 1, 12), update("c", "CLOSED")),
        ("i", datetime(2024, 1, 1, 13), update("a", "UNDER_REVIEW")),
    ])
    metrics = cmd.dispute_resolution_metrics(decisions).orderBy("created_month").collect()
    assert [tuple(r) for r in metrics] == [
        ("AGENT_CREATED", "2024-01", 3, 2, 7.0, 2.0, 12.0), ("AGENT_CREATED", "2024-02", 1, 0, None, None, None)]

    invoice = spark.createDataFrame([(1, "2023-12", D(20))],
                                    "customer_id bigint, event_month string, total_charges decimal(18,2)")
    anomalies = spark.createDataFrame([(1, "2023-12", "b_spike"), (1, "2023-12", "a_spike")],
                                      "customer_id bigint, event_month string, anomaly_type string")
    evidence = cmd.dispute_evidence(decisions, invoice, anomalies).orderBy("dispute_id").collect()
    assert [tuple(r) for r in evidence] == [
        ("DSP-a", 1, "UNDER_REVIEW", "2023-12", 5.0, D(20), 25.0, ["a_spike", "b_spike"]),
        ("DSP-b", 1, "OPEN", None, 1.0, None, None, []),
        ("DSP-d", 1, "OPEN", "2023-12", 30.0, D(20), 150.0, ["a_spike", "b_spike"])]


def test_current_tags_and_policy(spark):
    assets = spark.createDataFrame([("c", "s", "t"), ("c", "s", "t"), ("c", "s", "u"), ("c", "z", "v")],
                                   "catalog_name string, schema_name string, table_name string")
    t1, t2 = datetime(2024, 1, 1), datetime(2024, 1, 2)
    log = spark.createDataFrame([
        (1, "c", "s", "t", "gov.pii.level", "low", t2), (2, "c", "s", "*", "gov.pii.level", "high", t1),
        (3, "c", "s", "t", "gov.pii.level", "medium", t2), (4, "c", "s", "gone", "gov.pii.level", "low", t2),
        (5, "c", None, None, "gov.audit.required", " True ", t1), (6, "c", "z", "v", "gov.allowed.personas", "", t1),
    ], "assignment_id bigint, catalog_name string, schema_name string, table_name string, tag_name string, "
       "tag_value string, tagged_at timestamp")
    tags = governance.current_tags(assets, log)
    assert sorted((r.table_name or "", r.tag_value) for r in tags.collect()) == [
        ("", " True "), ("t", "medium"), ("u", "high"), ("v", "")]
    policy = governance.effective_policy(assets.distinct(), tags).collect()
    assert sorted((r.table_name, r.pii_level, r.audit_required, r.policy_source) for r in policy) == [
        ("t", "medium", False, "object"), ("u", "high", False, "object"), ("v", "none", True, "catalog")]


def test_plan_summary_of_partner_bills_matches_sql(spark, sf001):
    sql = """
        SELECT domain, plan_name, count(DISTINCT account_id) AS customer_count, count(*) AS invoice_count,
               CAST(sum(total_amount) AS DOUBLE) / count(*) AS avg_total_charges,
               CAST(sum(coalesce(saas.archive_fee, utility.peak_amount, 0)) AS DOUBLE) / count(*) AS avg_charge_category_2
        FROM (SELECT DISTINCT * FROM partner_bills) GROUP BY GROUPING SETS ((domain, plan_name), (domain))"""
    expected = duck(sf001, ["partner_bills"]).execute(sql).fetchdf()
    got = spark_rows(billing.plan_summary_by_domain(spark, sf001).where("domain != 'telco'"))
    assert as_rows(got, list(expected.columns)) == as_rows(expected, list(expected.columns))
