"""Finance jobs: ERP reconciliation, account dimensions, procurement and FX reports."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.ids import parse_whole_id_literal
from ratewise.operators import finance as fin
from ratewise.operators import quality, rating
from ratewise.operators.lookups import id_filter
from ratewise.plans.billing import BILLING_INPUTS, raw_invoices
from ratewise.session import checkpoint_root, prepare
from ratewise.sources.served import served, served_for_customer
from ratewise.sources.store import TableStore, default_store, table_changes
from ratewise.sources.tables import read_table

DEFAULT_AS_OF = datetime(2027, 1, 1)
MAX_FANOUT = 1.05
ATTRIBUTION_INPUTS = [*BILLING_INPUTS, "erp_accounts", "erp_orders"]


def customer_account_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return fin.account_dims(read_table(spark, data_dir, "subscribers"), read_table(spark, data_dir, "erp_accounts"))


def procurement_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return fin.procurement_monthly(read_table(spark, data_dir, "procurement_costs"))


def fx_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return fin.fx_daily(read_table(spark, data_dir, "fx_rates"))


def attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue attribution of the current invoices (not written)."""
    return fin.revenue_attribution(
        raw_invoices(spark, data_dir),
        customer_account_dims(spark, data_dir),
        fin.erp_monthly(read_table(spark, data_dir, "erp_orders")),
    )


def finance_operations_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return fin.finance_summary(attribution(spark, data_dir), procurement_monthly(spark, data_dir))


def erp_revenue_reconciliation(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write account dimensions, revenue attribution and the finance summary; fail before the
    attribution is published when it has more than 1.05 x the invoice rows.  Returns the attribution table."""
    store = store or default_store(spark, "finance")
    invoices = store.write_snapshot("invoice", raw_invoices(spark, data_dir))
    dims = store.write_snapshot("customer_account_dims", customer_account_dims(spark, data_dir))
    checkpoint_root(spark)
    orders = fin.erp_monthly(read_table(spark, data_dir, "erp_orders"))
    attr = fin.revenue_attribution(invoices, dims, orders).checkpoint()
    quality.raise_on_failed(quality.fanout_rows({"attribution_vs_invoice": (attr, invoices)}, MAX_FANOUT))
    attr = store.write_snapshot("gold_revenue_attribution", attr)
    store.write_snapshot("gold_finance_operations_summary", fin.finance_summary(attr, procurement_monthly(spark, data_dir)))
    return attr.select(*fin.ATTRIBUTION_COLUMNS)


def conformed_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return fin.conformed_kpis(
        attribution(spark, data_dir), procurement_monthly(spark, data_dir), customer_account_dims(spark, data_dir)
    )


def customer_erp_profile(spark: SparkSession, data_dir: str, customer: str) -> DataFrame:
    dims = customer_account_dims(spark, data_dir)
    rows = dims.where(id_filter("customer_id", customer) if customer else F.lit(False))
    return rows.select(
        "customer_id", "erp_account_id", "account_type", "credit_rating", "payment_terms_days", "account_status",
        "ar_balance_usd", "overdue_balance_usd", "lifetime_value_usd", "erp_segment",
    )


def served_attribution(spark: SparkSession, data_dir: str, customer: str | None = None,
                       store: TableStore | None = None) -> DataFrame:
    """Revenue attribution for lookups, at least that of ``customer``; a store keeps it until its inputs change."""
    return served_for_customer(spark, data_dir, "served_attribution", ATTRIBUTION_INPUTS,
                               lambda: attribution(spark, data_dir), parse_whole_id_literal(customer), store)


def served_finance_summary(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The finance summary for lookups; a store keeps it until its inputs change."""
    return served(spark, data_dir, "served_finance_summary", [*ATTRIBUTION_INPUTS, "procurement_costs"],
                  lambda: finance_operations_summary(spark, data_dir), store)


def revenue_attribution_lookup(spark: SparkSession, data_dir: str, customer: str, month: str = "",
                               store: TableStore | None = None) -> DataFrame:
    attributed = served_attribution(spark, data_dir, customer, store)
    rows = attributed.where(id_filter("customer_id", customer) if customer else F.lit(False))
    if month:
        rows = rows.where(F.col("event_month") == F.lit(month))
    return rows.select(
        "customer_id", "event_month", "billed_total_usd", "erp_recognized_revenue_usd", "erp_collected_revenue_usd",
        "erp_overdue_revenue_usd", "has_erp_match", "revenue_variance_usd", "revenue_variance_pct",
    ).orderBy(F.col("event_month").desc())


def finance_summary_recent(spark: SparkSession, data_dir: str, months: int = 12,
                           as_of: date | datetime = DEFAULT_AS_OF, store: TableStore | None = None) -> DataFrame:
    return fin.finance_summary_recent(served_finance_summary(spark, data_dir, store), months, as_of)


def revenue_variance(spark: SparkSession, data_dir: str, by: str = "month") -> DataFrame:
    return fin.revenue_variance(attribution(spark, data_dir), by)


def overdue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return fin.overdue_by_segment(finance_operations_summary(spark, data_dir))


def opex_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return fin.opex_trend(finance_operations_summary(spark, data_dir))


def procurement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return fin.procurement_trend(procurement_monthly(spark, data_dir))


def fx_history(spark: SparkSession, data_dir: str, currency: str = "EUR", days: int = 30,
               as_of: date | datetime = date(2026, 12, 31)) -> DataFrame:
    return fin.fx_history(fx_daily_rates(spark, data_dir), currency, days, as_of)


def join_fanout_check(spark: SparkSession, data_dir: str, max_ratio: float = MAX_FANOUT,
                      store: TableStore | None = None) -> DataFrame:
    """Fan-out of attribution against invoices, and of invoices joined to every ERP account row
    of their customer; writes the check rows, then raises naming any failed check."""
    store = store or default_store(spark, "quality")
    invoices = raw_invoices(spark, data_dir)
    raw_join = invoices.join(read_table(spark, data_dir, "erp_accounts").select("customer_id"), "customer_id", "inner")
    checks = quality.fanout_rows(
        {
            "attribution_vs_invoice": (attribution(spark, data_dir), invoices),
            "invoice_join_erp_accounts": (raw_join, invoices),
        },
        max_ratio,
    )
    written = store.write_snapshot("join_fanout_checks", checks)
    quality.raise_on_failed(written)
    return written


def table_change_feed(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Row-level inserts, updates and deletes between two snapshots of a keyed table."""
    return table_changes(old, new, key)


def receivables_aging(spark: SparkSession, data_dir: str, as_of: date = date(2026, 12, 31)) -> DataFrame:
    """What customers still owe, by account type, segment and days past due."""
    prepare(spark)
    return fin.receivables_aging(read_table(spark, data_dir, "erp_orders"), read_table(spark, data_dir, "erp_accounts"), as_of)


def erp_revenue_without_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue that the ERP recognised for months in which the customer got no invoice, with the cause."""
    prepare(spark)
    subscribers, plans = read_table(spark, data_dir, "subscribers"), read_table(spark, data_dir, "rate_plans")
    kept = rating.dedupe_customers(subscribers)
    billed = rating.billed_months(read_table(spark, data_dir, "usage_events"), rating.customer_pricing(kept, plans))
    return fin.revenue_without_invoice(read_table(spark, data_dir, "erp_orders"), billed, subscribers, kept, plans)
