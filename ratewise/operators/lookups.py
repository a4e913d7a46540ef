"""Parameterised lookups served to users and the billing assistant.

Keyed lookups accept a DataFrame of request texts, so a batch of ids runs as
one join instead of one query per id.  Ids arrive as text and must be whole
numbers; anything else matches nothing.  Filters on a literal id are pushed
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from ratewise.functions.ids import parse_whole_id, parse_whole_id_literal

PUBLIC_CUSTOMER_COLUMNS = ["customer_id", "device_id", "plan", "contract_start_dt"]
SUBSCRIBER_COLUMNS = ["customer_id", "customer_name", "device_id", "phone_number", "email", "plan", "contract_start_dt"]


def _matched_requests(requests: DataFrame, subscribers: DataFrame, columns: list[str]) -> DataFrame:
    wanted = requests.select(F.col("request").cast("string").alias("request")).distinct()
    wanted = wanted.withColumn("_id", parse_whole_id("request")).where(F.col("_id").isNotNull())
    return wanted.join(subscribers.select(*columns), F.col("_id") == subscribers["customer_id"], "inner").select(
        "request", *columns
    )


def customer_lookup(requests: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Customers by requested id text, without name, phone or email."""
    return _matched_requests(requests, subscribers, PUBLIC_CUSTOMER_COLUMNS)


def customer_pii_lookup(requests: DataFrame, subscribers: DataFrame) -> DataFrame:
    """The full subscriber record for privileged callers, one row per distinct matching request."""
    return _matched_requests(requests, subscribers, SUBSCRIBER_COLUMNS)


def id_filter(column: str, customer: str | None) -> Column:
    """Predicate for an optional customer id parameter: '' or None means every customer,
    a malformed id matches nothing."""
    if customer is None or str(customer) == "":
        return F.lit(True)
    parsed = parse_whole_id_literal(customer)
    if parsed is None:
        return F.lit(False)
    return F.col(column) == F.lit(parsed)


def customer_billing_history(invoice: DataFrame, customer: str) -> DataFrame:
    """A customer's monthly charge breakdown, newest month first."""
    cols = [
        "customer_id", "event_month", "plan_name", "monthly_charges", "data_charges_outside_allowance",
        "roaming_data_charges", "roaming_call_charges", "roaming_text_charges", "international_call_charges",
        "international_text_charges", "total_charges",
    ]
    if not customer:
        return invoice.select(*cols).where(F.lit(False))
    return invoice.where(id_filter("customer_id", customer)).select(*cols).orderBy(F.col("event_month").desc())


def recent_device_events(billable: DataFrame, device_id: int, k: int = 100) -> DataFrame:
    """The latest ``k`` billable events of a device, ranked from 1."""
    order = [
        F.col("event_ts").desc(),
        F.col("event_type").asc_nulls_first(),
        F.col("minutes").asc_nulls_first(),
        F.col("bytes_transferred").asc_nulls_first(),
    ]
    rows = billable.where(F.col("device_id") == F.lit(device_id)).select(
        "device_id", "event_type", "minutes", "bytes_transferred", "event_ts"
    )
    top = rows.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "device_id", "event_type", "minutes", "bytes_transferred", "event_ts")


RATE_CARD_SCHEMA = StructType(
    [
        StructField("plan_key", IntegerType()),
        StructField("plan_id", StringType()),
        StructField("plan_name", StringType()),
        StructField("contract_in_months", IntegerType()),
        StructField("monthly_charges_dollars", DoubleType()),
        StructField("calls_text", StringType()),
        StructField("internet_speed_mbps", StringType()),
        StructField("data_limit_gb", StringType()),
        StructField("data_outside_allowance_per_mb", DoubleType()),
        StructField("roam_data_charges_per_mb", DoubleType()),
        StructField("roam_call_charges_per_min", DoubleType()),
        StructField("roam_text_charges", DoubleType()),
        StructField("international_call_charge_per_min", DoubleType()),
        StructField("international_text_charge", DoubleType()),
    ]
)
RATE_CARD_REQUIRED = [f.name for f in RATE_CARD_SCHEMA.fields if f.name != "internet_speed_mbps"]


class RateCardError(ValueError):
    """A rate card whose columns or rows break the fixed rate card schema."""


def validate_rate_card(plans: DataFrame) -> DataFrame:
    """Reject a rate card that breaks the fixed schema: wrong columns or types, a null
    required field, or a plan key used twice.  The card is a small fixed table."""
    got = {f.name.lower(): f.dataType for f in plans.schema.fields}
    problems = []
    for f in RATE_CARD_SCHEMA.fields:
        if f.name not in got:
            problems.append(f"missing column {f.name}")
        elif got[f.name] != f.dataType:
            problems.append(f"column {f.name} is {got[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise RateCardError("; ".join(problems))
    bad_null = F.lit(False)
    for c in RATE_CARD_REQUIRED:
        bad_null = bad_null | F.col(c).isNull()
    stats = plans.agg(
        F.count_if(bad_null).alias("nulls"),
        (F.count(F.lit(1)) - F.count_distinct("plan_key")).alias("dupes"),
    ).first()
    if stats["nulls"] or stats["dupes"]:
        raise RateCardError(f"{stats['nulls']} rows with null required fields, {stats['dupes']} repeated plan keys")
    return plans.select(*[F.col(f.name) for f in RATE_CARD_SCHEMA.fields])


def rate_card(plans: DataFrame) -> DataFrame:
    """The rate card as served: fee as a two-place decimal, ordered by plan key."""
    card = validate_rate_card(plans)
    return card.withColumn(
        "monthly_charges_dollars", F.round(F.col("monthly_charges_dollars").cast("string").cast("decimal(20,6)"), 2)
        .cast("decimal(10,2)")
    ).orderBy("plan_key")


def read_rate_card_json(spark, path: str) -> DataFrame:
    """A JSON Lines rate card read under the fixed schema (no inference)."""
    return spark.read.schema(RATE_CARD_SCHEMA).option("mode", "FAILFAST").json(path)
