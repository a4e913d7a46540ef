"""Billing jobs over a data folder of raw tables.

Each function takes a Spark session and the folder holding the raw Parquet
tables (rate_plans, subscribers, usage_events, ...) and returns a DataFrame.
Jobs that maintain a table (the invoice run) write it into a
:class:`~ratewise.sources.store.TableStore` and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.ids import parse_whole_id_literal
from ratewise.functions.metering import EVENT_COLUMNS, event_month
from ratewise.operators import analytics, canonical, lookups, rating
from ratewise.session import checkpoint_root, prepare
from ratewise.sources.served import served_for_customer
from ratewise.sources.store import TableStore, default_store
from ratewise.sources.tables import read_table

INVOICE_TABLE = "invoice"
BILLABLE_TABLE = "billable_events"
SUMMARY_TABLE = "billing_summary"
CUSTOMER_MONTH = ["customer_id", "event_month"]
BILLING_INPUTS = ["subscribers", "rate_plans", "usage_events"]


def raw_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices computed from the raw rate card, subscribers and usage events (not written)."""
    prepare(spark)
    return rating.invoices(
        read_table(spark, data_dir, "subscribers"),
        read_table(spark, data_dir, "rate_plans"),
        read_table(spark, data_dir, "usage_events"),
    )


def billable(spark: SparkSession, data_dir: str, keep_unknown_plans: bool = False) -> DataFrame:
    """Billable usage events with their customer, exact copies once."""
    prepare(spark)
    pricing = rating.customer_pricing(
        rating.dedupe_customers(read_table(spark, data_dir, "subscribers")),
        read_table(spark, data_dir, "rate_plans"),
        keep_unknown_plans,
    )
    return rating.billable_events(read_table(spark, data_dir, "usage_events"), pricing)


def invoice_run(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rate every billable event into monthly invoices and replace the invoice table."""
    store = store or default_store(spark, "billing")
    return store.write_snapshot(INVOICE_TABLE, raw_invoices(spark, data_dir))


def _rate(events: DataFrame, plans: DataFrame) -> DataFrame:
    return rating.price_usage(rating.monthly_usage(events, ["customer_id", "plan_key"]), plans)


def _add_billable(store: TableStore, events: DataFrame) -> None:
    """Append to the billable events, in folders by month and files by ranges of customers."""
    dated = events.withColumn("month_number", F.date_format("event_ts", "yyyyMM").cast("int"))
    store.append_rows(BILLABLE_TABLE, dated.repartitionByRange("month_number", "customer_id", "event_ts"),
                      ["month_number"])


def invoice_incremental_run(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                            arrivals: DataFrame | None = None) -> DataFrame:
    """Re-rate the customer-months that newly arrived usage files add to, and update the invoice table.

    New billable events join the stored ones, and only months with arrivals are read again.  An invoice
    changes when its stored events outnumber those it was rated on, so a run repeated after a failure
    completes the update, and one repeated after success changes nothing.  Returns the changed invoices
    with their previous total and number of new events.  A store without events starts from
    ``usage_events``; ``arrivals`` are all of ``usage_arrivals`` unless given.
    """
    store = store or default_store(spark, "billing")
    prepare(spark)
    plans = read_table(spark, data_dir, "rate_plans")
    if not store.exists(BILLABLE_TABLE):
        _add_billable(store, billable(spark, data_dir))
        store.write_snapshot(INVOICE_TABLE, _rate(store.read(BILLABLE_TABLE), plans))
    invoices = store.read(INVOICE_TABLE)

    arrived = arrivals if arrivals is not None else read_table(spark, data_dir, "usage_arrivals")
    pricing = rating.customer_pricing(rating.dedupe_customers(read_table(spark, data_dir, "subscribers")), plans)
    checkpoint_root(spark)
    arrived = rating.billable_events(arrived.select(*EVENT_COLUMNS), pricing).checkpoint()
    # One number for each calendar month with arrivals: it limits the folders that are read.
    months = [r[0] for r in arrived.select(F.date_format("event_ts", "yyyyMM").cast("int")).distinct().collect()]

    def stored() -> DataFrame:
        return store.read(BILLABLE_TABLE).where(F.col("month_number").isin(months)).select(*arrived.columns)

    _add_billable(store, arrived.subtract(stored()).checkpoint())
    touched = arrived.select("customer_id", event_month().alias("event_month")).distinct()
    again = stored().withColumn("event_month", event_month()).join(touched, CUSTOMER_MONTH, "left_semi")
    before = invoices.select(*CUSTOMER_MONTH, F.col("total_charges").alias("previous_total_charges"),
                             F.col("event_count").alias("_events"))
    added = F.col("event_count") - F.coalesce("_events", F.lit(0))
    changed = _rate(again.drop("event_month"), plans).join(before, CUSTOMER_MONTH, "left").withColumn(
        "new_event_count", added).where(F.col("new_event_count") > 0).drop("_events").checkpoint()
    if not changed.isEmpty():
        kept = invoices.join(changed, CUSTOMER_MONTH, "left_anti")
        store.write_snapshot(INVOICE_TABLE, kept.unionByName(changed.select(*invoices.columns)))
    return changed.select(*rating.INVOICE_COLUMNS, "previous_total_charges", "new_event_count")


def unbilled_usage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage rows by month, type and outcome: billed, or the first cause that keeps them off an invoice."""
    prepare(spark)
    return rating.usage_outcomes(*(read_table(spark, data_dir, t) for t in ("usage_events", "subscribers", "rate_plans")))


def bill_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.bill_change_drivers(raw_invoices(spark, data_dir))


def plan_summary_by_domain(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Publish the bills of all domains in one summary table, and summarise them by plan."""
    store = store or default_store(spark, "billing")
    telco = canonical_billing_summary(spark, data_dir).withColumn("domain", F.lit("telco"))
    partners = canonical.partner_billing_summary(read_table(spark, data_dir, "partner_bills"))
    return analytics.plan_summary_by_domain(store.write_snapshot(SUMMARY_TABLE, telco.unionByName(partners)))


def monthly_device_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metered monthly usage per device, before pricing."""
    prepare(spark)
    return rating.device_monthly_usage(
        read_table(spark, data_dir, "subscribers"),
        read_table(spark, data_dir, "rate_plans"),
        read_table(spark, data_dir, "usage_events"),
    )


def plan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.plan_summary(raw_invoices(spark, data_dir))


def top_spenders(spark: SparkSession, data_dir: str, measure: str = "total", from_month: str | None = None,
                 to_month: str | None = None, k: int = 10) -> DataFrame:
    return analytics.top_spenders(raw_invoices(spark, data_dir), measure, from_month, to_month, k)


def charge_trend(spark: SparkSession, data_dir: str, measure: str = "total") -> DataFrame:
    return analytics.charge_trend(raw_invoices(spark, data_dir), measure)


def high_bill_customers(spark: SparkSession, data_dir: str, limit: float = 100) -> DataFrame:
    return analytics.high_bill_customers(raw_invoices(spark, data_dir), limit)


def contract_length_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.contract_length_comparison(
        raw_invoices(spark, data_dir), read_table(spark, data_dir, "rate_plans")
    )


def overage_incidence(spark: SparkSession, data_dir: str,
                      category: str = "data_charges_outside_allowance") -> DataFrame:
    return analytics.overage_incidence(raw_invoices(spark, data_dir), category)


def plan_recommendation(spark: SparkSession, data_dir: str, as_of_month: str = "2027-01", months: int = 6) -> DataFrame:
    return analytics.plan_recommendation(
        raw_invoices(spark, data_dir), read_table(spark, data_dir, "rate_plans"), as_of_month, months
    )


def served_invoices(spark: SparkSession, data_dir: str, customer: str | None = None,
                    store: TableStore | None = None) -> DataFrame:
    """Invoices for lookups, at least those of ``customer``; a store keeps them until usage changes."""
    return served_for_customer(spark, data_dir, "served_invoices", BILLING_INPUTS, lambda: raw_invoices(spark, data_dir),
                               parse_whole_id_literal(customer), store)


def customer_billing_history(spark: SparkSession, data_dir: str, customer: str, store: TableStore | None = None) -> DataFrame:
    return lookups.customer_billing_history(served_invoices(spark, data_dir, customer, store), customer)


def recent_device_events(spark: SparkSession, data_dir: str, device_id: int, k: int = 100) -> DataFrame:
    return lookups.recent_device_events(billable(spark, data_dir), device_id, k)


def rate_card_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.rate_card(read_table(spark, data_dir, "rate_plans"))


def canonical_billing_summary(spark: SparkSession, data_dir: str,
                              mapping: canonical.DomainMapping = canonical.TELECOM) -> DataFrame:
    return canonical.canonical_billing_summary(raw_invoices(spark, data_dir), mapping)


def canonical_customer_profile(spark: SparkSession, data_dir: str,
                               mapping: canonical.DomainMapping = canonical.TELECOM) -> DataFrame:
    return canonical.canonical_customer_profile(read_table(spark, data_dir, "subscribers"), mapping)


def canonical_service_catalog(spark: SparkSession, data_dir: str,
                              mapping: canonical.DomainMapping = canonical.TELECOM) -> DataFrame:
    return canonical.canonical_service_catalog(read_table(spark, data_dir, "rate_plans"), mapping)


def canonical_billing_events(spark: SparkSession, data_dir: str,
                             mapping: canonical.DomainMapping = canonical.TELECOM) -> DataFrame:
    return canonical.canonical_billing_events(billable(spark, data_dir), mapping)


def invoice_analytics_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return canonical.invoice_analytics_view(
        raw_invoices(spark, data_dir),
        read_table(spark, data_dir, "subscribers"),
        read_table(spark, data_dir, "rate_plans"),
    )


def customer_lookup(spark: SparkSession, data_dir: str, requests: DataFrame) -> DataFrame:
    return lookups.customer_lookup(requests, read_table(spark, data_dir, "subscribers"))


def customer_pii_lookup(spark: SparkSession, data_dir: str, requests: DataFrame) -> DataFrame:
    return lookups.customer_pii_lookup(requests, read_table(spark, data_dir, "subscribers"))


def bill_forecast(spark: SparkSession, data_dir: str, month: str | None = None) -> DataFrame:
    """What every customer's bill will be in ``month``, by default the latest month with an invoice.

    Only usage from before the month is read for the forecasts.
    """
    prepare(spark)
    subscribers, plans, events = (read_table(spark, data_dir, t) for t in BILLING_INPUTS)
    if month is None:
        pricing = rating.customer_pricing(rating.dedupe_customers(subscribers), plans)
        month = rating.held_events(events, pricing).agg(F.date_format(F.max("event_ts"), "yyyy-MM")).first()[0] or ""
    earlier = events.where(F.col("event_ts") < F.try_to_timestamp(F.lit(month), F.lit("yyyy-MM")))
    return analytics.bill_forecast(rating.invoices(subscribers, plans, earlier), month)
