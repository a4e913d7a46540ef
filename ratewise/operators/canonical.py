"""Domain-neutral views, so telecom, SaaS and utility billing share one schema.

A :class:`DomainMapping` names, for one industry, which source column plays
each canonical role.  The canonical functions only select, rename and cast,
so Catalyst prunes every unused source column at the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratewise.functions.money import MONEY_TYPE

CHARGE_CATEGORIES = 6


@dataclass(frozen=True)
class DomainMapping:
    """Source column names for the four canonical shapes of one billing domain."""

    name: str
    # billing summary
    customer_id: str
    event_month: str
    plan_name: str
    base_charge: str
    total_charges: str
    charge_categories: tuple[str, str, str, str, str, str]
    charge_labels: tuple[str, str, str, str, str, str]
    # customer profile
    profile_customer_id: str
    customer_name: str
    account_identifier: str
    product_identifier: str
    plan_key: str
    start_date: str
    # service catalog
    catalog_plan_key: str
    catalog_plan_id: str
    catalog_plan_name: str
    monthly_fee: str
    feature_1_label: str
    feature_1_col: str
    feature_2_label: str
    feature_2_col: str
    overage_rate: str
    premium_rate_1: str
    premium_rate_2: str | None
    # billing events
    event_product_identifier: str
    event_category: str
    quantity_1: str
    quantity_2: str
    event_ts: str
    event_start_date: str
    confidential: tuple[str, ...] = field(default_factory=tuple)


TELECOM = DomainMapping(
    name="telecom",
    customer_id="customer_id",
    event_month="event_month",
    plan_name="plan_name",
    base_charge="monthly_charges",
    total_charges="total_charges",
    charge_categories=(
        "data_charges_outside_allowance",
        "roaming_data_charges",
        "roaming_call_charges",
        "roaming_text_charges",
        "international_call_charges",
        "international_text_charges",
    ),
    charge_labels=(
        "Data overage",
        "Roaming data",
        "Roaming calls",
        "Roaming texts",
        "International calls",
        "International texts",
    ),
    profile_customer_id="customer_id",
    customer_name="customer_name",
    account_identifier="phone_number",
    product_identifier="device_id",
    plan_key="plan",
    start_date="contract_start_dt",
    catalog_plan_key="plan_key",
    catalog_plan_id="plan_id",
    catalog_plan_name="plan_name",
    monthly_fee="monthly_charges_dollars",
    feature_1_label="data_limit_gb",
    feature_1_col="data_limit_gb",
    feature_2_label="internet_speed_mbps",
    feature_2_col="internet_speed_mbps",
    overage_rate="data_outside_allowance_per_mb",
    premium_rate_1="roam_data_charges_per_mb",
    premium_rate_2="international_call_charge_per_min",
    event_product_identifier="device_id",
    event_category="event_type",
    quantity_1="minutes",
    quantity_2="bytes_transferred",
    event_ts="event_ts",
    event_start_date="contract_start_dt",
    confidential=("customer_name", "phone_number", "email"),
)


def canonical_billing_summary(invoice: DataFrame, mapping: DomainMapping = TELECOM) -> DataFrame:
    """Base charge, exactly six charge categories (null as 0) and total per invoice."""
    cats = [
        F.coalesce(F.col(src).cast(MONEY_TYPE), F.lit(0).cast(MONEY_TYPE)).alias(f"charge_category_{i}")
        for i, src in enumerate(mapping.charge_categories, start=1)
    ]
    return invoice.select(
        F.col(mapping.customer_id).cast("bigint").alias("customer_id"),
        F.col(mapping.event_month).cast("string").alias("event_month"),
        F.col(mapping.plan_name).cast("string").alias("plan_name"),
        F.coalesce(F.col(mapping.base_charge).cast(MONEY_TYPE), F.lit(0).cast(MONEY_TYPE)).alias("base_charge"),
        *cats,
        F.col(mapping.total_charges).cast(MONEY_TYPE).alias("total_charges"),
    )


def canonical_customer_profile(customers: DataFrame, mapping: DomainMapping = TELECOM) -> DataFrame:
    """Customers in the neutral shape: id, name, account and product identifiers, plan, start."""
    return customers.select(
        F.col(mapping.profile_customer_id).cast("bigint").alias("customer_id"),
        F.col(mapping.customer_name).cast("string").alias("customer_name"),
        F.col(mapping.account_identifier).cast("string").alias("account_identifier"),
        F.col(mapping.product_identifier).cast("string").alias("product_identifier"),
        F.col(mapping.plan_key).cast("int").alias("plan_key"),
        F.col(mapping.start_date).cast("date").alias("start_date"),
    )


def canonical_service_catalog(plans: DataFrame, mapping: DomainMapping = TELECOM) -> DataFrame:
    """The rate card as plan, two labelled features, overage rate and two premium rates."""
    premium_2 = F.col(mapping.premium_rate_2).cast("double") if mapping.premium_rate_2 else F.lit(None).cast("double")
    return plans.select(
        F.col(mapping.catalog_plan_key).cast("int").alias("plan_key"),
        F.col(mapping.catalog_plan_id).cast("string").alias("plan_id"),
        F.col(mapping.catalog_plan_name).cast("string").alias("plan_name"),
        F.col(mapping.monthly_fee).cast("double").alias("monthly_fee"),
        F.lit(mapping.feature_1_label).alias("feature_1_label"),
        F.col(mapping.feature_1_col).cast("string").alias("feature_1_value"),
        F.lit(mapping.feature_2_label).alias("feature_2_label"),
        F.col(mapping.feature_2_col).cast("string").alias("feature_2_value"),
        F.col(mapping.overage_rate).cast("double").alias("overage_rate"),
        F.col(mapping.premium_rate_1).cast("double").alias("premium_rate_1"),
        premium_2.alias("premium_rate_2"),
    )


def canonical_billing_events(billable: DataFrame, mapping: DomainMapping = TELECOM) -> DataFrame:
    """Billable events as product, category, two quantities (null as 0), time and start date."""
    q1_type = billable.schema[mapping.quantity_1].dataType.simpleString()
    q2_type = billable.schema[mapping.quantity_2].dataType.simpleString()
    return billable.select(
        F.col(mapping.event_product_identifier).cast("string").alias("product_identifier"),
        F.col(mapping.event_category).cast("string").alias("category"),
        F.coalesce(F.col(mapping.quantity_1), F.lit(0).cast(q1_type)).alias("quantity_1"),
        F.coalesce(F.col(mapping.quantity_2), F.lit(0).cast(q2_type)).alias("quantity_2"),
        F.col(mapping.event_ts).alias("event_ts"),
        F.col(mapping.event_start_date).cast("date").alias("start_date"),
    )


INVOICE_ANALYTICS_COLUMNS = [
    "customer_id", "event_month", "plan_key", "plan_name", "contract_start_dt", "contract_in_months",
    "data_limit_gb", "monthly_charges", "data_local_mb", "data_roaming_mb", "call_mins_roaming",
    "texts_roaming", "call_mins_international", "texts_international", "event_count",
    "data_charges_outside_allowance", "roaming_data_charges", "roaming_call_charges", "roaming_text_charges",
    "international_call_charges", "international_text_charges", "total_charges",
]


def invoice_analytics_view(invoice: DataFrame, customers: DataFrame, plans: DataFrame) -> DataFrame:
    """An allow-listed invoice view for ad-hoc analytics: no personal data, no unit rates.

    The invoice's customer is unique in ``customers``; the customer side is
    projected to two columns before the join, so no personal column ever
    enters the plan.
    """
    starts = customers.select("customer_id", "contract_start_dt")
    terms = plans.select("plan_key", "contract_in_months", "data_limit_gb")
    return invoice.join(starts, "customer_id", "left").join(terms, "plan_key", "left").select(
        *INVOICE_ANALYTICS_COLUMNS
    )


def governed_view(profile: DataFrame, identity_mode: str = "required", pii_level: str = "high",
                  personal: tuple[str, ...] = ("customer_name", "account_identifier")) -> DataFrame:
    """Drop personal columns when the asset requires identity and rates its personal data high."""
    if identity_mode == "required" and pii_level == "high":
        return profile.drop(*personal)
    return profile


def partner_billing_summary(bills: DataFrame) -> DataFrame:
    """Partner bills of every domain in the columns of :func:`canonical_billing_summary`, after ``domain``.

    A domain's charges are the fields, in order, of the struct column named after it; every such
    struct must have exactly six.  Exact copies of a bill count once and null amounts are 0.  A bill
    of a domain without a struct fails the job.
    """
    charges = {f.name: f.dataType.fieldNames() for f in bills.schema if isinstance(f.dataType, StructType)}
    for domain, names in charges.items():
        if len(names) != CHARGE_CATEGORIES:
            raise ValueError(f"domain {domain} maps {len(names)} charge categories, not {CHARGE_CATEGORIES}")

    def amount(c: Column) -> Column:
        return F.coalesce(c.cast(MONEY_TYPE), F.lit(0).cast(MONEY_TYPE))

    unmapped = F.raise_error(F.concat(F.lit("no charge categories for domain "), F.coalesce("domain", F.lit("null"))))
    categories = F.coalesce(
        *[F.when(F.col("domain") == domain, F.array(*[amount(F.col(domain)[n]) for n in names]))
          for domain, names in charges.items()],
        unmapped.cast(f"array<{MONEY_TYPE}>"))
    return bills.distinct().withColumn("_c", categories).select(
        "domain", F.col("account_id").cast("bigint").alias("customer_id"),
        F.date_format("period_start", "yyyy-MM").alias("event_month"), "plan_name",
        amount(F.col("base_amount")).alias("base_charge"),
        *[F.col("_c")[i].alias(f"charge_category_{i + 1}") for i in range(CHARGE_CATEGORIES)],
        amount(F.col("total_amount")).alias("total_charges"))
