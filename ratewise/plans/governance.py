"""Governance jobs: governed views with their policy tag, tag upkeep and table checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ratewise.operators import canonical, governance, lookups, quality
from ratewise.plans.billing import raw_invoices
from ratewise.session import checkpoint_root, prepare
from ratewise.sources.store import TableStore, default_store
from ratewise.sources.tables import read_table

TAG_TABLE = "governance_tags"
ACCESS_LOG = "asset_access_log"
DEFAULT_AS_OF = datetime(2027, 1, 1)

# Documented columns of the billing input tables.
DOCUMENTED_COLUMNS = {
    "rate_plans": [
        "plan_key", "plan_id", "plan_name", "contract_in_months", "monthly_charges_dollars", "calls_text",
        "internet_speed_mbps", "data_limit_gb", "data_outside_allowance_per_mb", "roam_data_charges_per_mb",
        "roam_call_charges_per_min", "roam_text_charges", "international_call_charge_per_min",
        "international_text_charge",
    ],
    "subscribers": ["customer_id", "customer_name", "device_id", "phone_number", "email", "plan", "contract_start_dt"],
    "usage_events": ["device_id", "event_type", "minutes", "bytes_transferred", "event_ts"],
    "erp_accounts": [
        "customer_id", "erp_account_id", "account_type", "credit_rating", "payment_terms_days", "account_status",
        "ar_balance_usd", "overdue_balance_usd", "lifetime_value_usd", "erp_region", "erp_segment",
        "erp_source_system", "ingested_at",
    ],
    "erp_orders": [
        "customer_id", "order_month", "erp_order_id", "recognized_revenue_usd", "order_type", "revenue_category",
        "collection_status", "ingested_at",
    ],
}


def governed_customer_view(spark: SparkSession, data_dir: str, identity_mode: str = "required",
                           pii_level: str = "high", store: TableStore | None = None,
                           catalog: str = "billing", schema: str = "canonical",
                           tagged_at: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The canonical customer profile, redacted when the policy demands it, written with its
    projection-policy tag."""
    prepare(spark)
    store = store or default_store(spark, "governance")
    profile = canonical.canonical_customer_profile(read_table(spark, data_dir, "subscribers"))
    view = canonical.governed_view(profile, identity_mode, pii_level)
    policy = "redacted" if len(view.columns) < len(profile.columns) else "full"
    written = store.write_snapshot("governed_customer_view", view)
    store.append_rows(TAG_TABLE, governance.projection_tag(catalog, schema, "governed_customer_view", policy,
                                                           tagged_at, spark))
    return written


def policy_access_audit(spark: SparkSession, data_dir: str, requests: DataFrame, persona_groups: Mapping[str, Sequence[str]],
                        store: TableStore | None = None) -> DataFrame:
    """Judge requests for data assets by the tags in force at their time, and log the allowed ones that a policy wants logged."""
    prepare(spark)
    store = store or default_store(spark, "governance")
    personas = spark.createDataFrame([(p, list(g)) for p, g in persona_groups.items()], "persona string, groups array<string>")
    checkpoint_root(spark)
    judged = governance.audit_access(requests, read_table(spark, data_dir, "governance_tags"), personas).checkpoint()
    logged = judged.where("decision = 'ALLOWED' and audit_required").drop("reason", "audit_required")
    store.insert_new(ACCESS_LOG, logged, ["action_id"])
    return judged.drop("audit_required")


def _read_or_none(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    try:
        df = read_table(spark, data_dir, name)
        df.schema
        return df
    except AnalysisException:
        return None


def domain_validation(spark: SparkSession, data_dir: str,
                      tables: Sequence[str] = ("rate_plans", "subscribers", "usage_events", "erp_accounts",
                                               "erp_orders"),
                      required: Mapping[str, Sequence[str]] = DOCUMENTED_COLUMNS) -> DataFrame:
    """Pass/fail rows: each table exists, has rows and its documented columns; no governed output
    exposes a personal column.  An output whose tables are absent has a failed row."""
    prepare(spark)
    found = {name: _read_or_none(spark, data_dir, name) for name in tables}
    governed: dict[str, DataFrame | None] = dict.fromkeys(
        ("invoice_analytics_view", "customer_lookup", "canonical_customer_profile"))
    subscribers, plans = _read_or_none(spark, data_dir, "subscribers"), _read_or_none(spark, data_dir, "rate_plans")
    if subscribers is not None:
        no_requests = spark.createDataFrame([], "request string")
        governed["customer_lookup"] = lookups.customer_lookup(no_requests, subscribers)
        governed["canonical_customer_profile"] = canonical.governed_view(canonical.canonical_customer_profile(subscribers))
        if plans is not None and found.get("usage_events") is not None:
            governed["invoice_analytics_view"] = canonical.invoice_analytics_view(
                raw_invoices(spark, data_dir), subscribers, plans)
    return quality.table_contract_checks(spark, found, required, governed)


def _tags(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The registered assets, each once, and the tags in force."""
    prepare(spark)
    assets = read_table(spark, data_dir, "data_assets").select(*governance.ASSET_KEYS).distinct()
    return assets, governance.current_tags(assets, read_table(spark, data_dir, "governance_tags"))


def governance_tag_apply(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Apply the log of tag assignments and replace the table of current tags."""
    store = store or default_store(spark, "governance")
    return store.write_snapshot("current_tags", _tags(spark, data_dir)[1])


def tag_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered assets that lack a required governance tag."""
    return governance.tag_coverage(*_tags(spark, data_dir))


def tag_snapshot_export(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """All governance tags in force, stamped with the time of the export."""
    return governance.export_tags(_tags(spark, data_dir)[1], as_of)


def effective_asset_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The access policy that each registered asset's tags resolve to."""
    return governance.effective_policy(*_tags(spark, data_dir))
