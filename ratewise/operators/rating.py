"""Rating usage into monthly invoices.

customers --dedupe--> kept customers --plan join--> pricing
usage events --billable filter, exact-copy dedupe--> billable events
billable events --meter, group by customer and month--> monthly usage
monthly usage --price with the plan--> invoices

The plan is two shuffles on the event side.  The first deals events by device and
month: there they meet their customer and lose exact copies, and even a device
that sends a tenth of all usage is spread over many tasks.  The next groups by
customer and month after a map-side partial aggregate.  Dimension joins carry no
broadcast hint: the planner broadcasts a side only under
spark.sql.autoBroadcastJoinThreshold, and adaptive execution re-plans with the
measured size of the finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions import metering as m
from ratewise.functions.money import LIMIT_TYPE, MB_TYPE, MONEY_TYPE, RATE_TYPE, cents, limit_gb, printed_decimal

# The months of a device are dealt over so many parts, and a task takes about so many events.
MONTH_PARTS = 36
EVENTS_IN_TASK = 500_000

PLAN_RATE_COLUMNS = [
    "data_outside_allowance_per_mb",
    "roam_data_charges_per_mb",
    "roam_call_charges_per_min",
    "roam_text_charges",
    "international_call_charge_per_min",
    "international_text_charge",
]

CHARGE_COLUMNS = [
    "data_charges_outside_allowance",
    "roaming_data_charges",
    "roaming_call_charges",
    "roaming_text_charges",
    "international_call_charges",
    "international_text_charges",
]
ROAMING_CHARGES = ["roaming_data_charges", "roaming_call_charges", "roaming_text_charges"]
INTERNATIONAL_CHARGES = ["international_call_charges", "international_text_charges"]

USAGE_COLUMNS = [
    "data_local_mb",
    "data_roaming_mb",
    "call_mins_roaming",
    "texts_roaming",
    "call_mins_international",
    "texts_international",
    "event_count",
]

INVOICE_COLUMNS = [
    "customer_id", "event_month", "plan_key", "plan_name", "monthly_charges",
    *USAGE_COLUMNS, *CHARGE_COLUMNS, "total_charges",
]


def dedupe_customers(subscribers: DataFrame) -> DataFrame:
    """One customer per device, then one per phone number, keeping the lowest customer_id.

    A device or number reassigned to a new subscriber stays with its first holder.
    """
    by_device = Window.partitionBy("device_id")
    by_phone = Window.partitionBy("phone_number")
    first_pass = subscribers.withColumn("_keep", F.min("customer_id").over(by_device)).where(
        F.col("customer_id") == F.col("_keep")
    )
    second_pass = first_pass.withColumn("_keep", F.min("customer_id").over(by_phone)).where(
        F.col("customer_id") == F.col("_keep")
    )
    return second_pass.drop("_keep")


def priced_plans(plans: DataFrame) -> DataFrame:
    """The rate card with fee, allowance and rates as exact decimals."""
    return plans.select(
        "plan_key",
        "plan_name",
        "contract_in_months",
        "data_limit_gb",
        printed_decimal("monthly_charges_dollars", MONEY_TYPE).alias("monthly_fee"),
        limit_gb("data_limit_gb").alias("limit_gb"),
        *[printed_decimal(c, RATE_TYPE).alias(f"r_{c}") for c in PLAN_RATE_COLUMNS],
    )


def customer_pricing(customers: DataFrame, plans: DataFrame, keep_unknown_plans: bool = False) -> DataFrame:
    """Kept customers with their plan; unknown or null plans drop unless ``keep_unknown_plans``."""
    plan_side = plans.select("plan_key", "plan_name")
    how = "left" if keep_unknown_plans else "inner"
    return customers.select("customer_id", "device_id", "plan", "contract_start_dt").join(
        plan_side, customers["plan"] == plan_side["plan_key"], how
    )


def _held_by_month(events: DataFrame, pricing: DataFrame) -> DataFrame:
    """``held_events`` with the ``month_part`` by which, and by device, they are dealt over tasks.

    Every holder is listed once for each part, so that months of a busy device meet it in different tasks.
    The number of tasks follows that of the events, so that none needs more memory when there are more of them.
    """
    part = F.pmod(F.year("event_ts") * 12 + F.month("event_ts"), F.lit(MONTH_PARTS))
    dated = events.select(*m.EVENT_COLUMNS, part.alias("month_part"))
    if not events.isStreaming:  # a stream can't be counted, and its batches are small
        tasks = max(events.sparkSession.sparkContext.defaultParallelism, events.count() // EVENTS_IN_TASK + 1)
        dated = dated.repartition(tasks, "device_id", "month_part")
    holders = (
        pricing.select(
            "device_id", "customer_id", "plan_key", "contract_start_dt",
            F.col("contract_start_dt").cast("timestamp").alias("_start"),
            F.explode(F.sequence(F.lit(0), F.lit(MONTH_PARTS - 1))).alias("month_part"),
        )
    )
    return dated.join(holders, ["device_id", "month_part"]).where(F.col("event_ts") >= F.col("_start")).select(
        "device_id", "event_type", "minutes", "bytes_transferred", "event_ts",
        "customer_id", "plan_key", "contract_start_dt", "month_part",
    )


def held_events(events: DataFrame, pricing: DataFrame) -> DataFrame:
    """Events of a kept customer's device at or after contract start midnight, exact copies included."""
    return _held_by_month(events, pricing).drop("month_part")


def billable_events(events: DataFrame, pricing: DataFrame) -> DataFrame:
    """The held events that are billed: exact copies once."""
    return _held_by_month(events, pricing).distinct().drop("month_part")


def billed_months(events: DataFrame, pricing: DataFrame) -> DataFrame:
    """The ``customer_id, event_month`` pairs that get an invoice; nothing is rated to find them."""
    return held_events(events, pricing).select("customer_id", m.event_month().alias("event_month")).distinct()


def monthly_usage(billable: DataFrame, keys: list[str]) -> DataFrame:
    """Metered usage per ``keys`` and event month: MB to 3 places, rounded-up call minutes, text and event counts."""
    grouped = billable.withColumn("event_month", m.event_month()).groupBy(*keys, "event_month").agg(*m.metered_sums())
    return grouped.select(
        *keys,
        "event_month",
        m.mb_rounded("bytes_local").alias("data_local_mb"),
        m.mb_rounded("bytes_roaming").alias("data_roaming_mb"),
        "call_mins_roaming",
        "texts_roaming",
        "call_mins_international",
        "texts_international",
        "event_count",
    )


def charges_for(rates: dict[str, F.Column], limit: F.Column) -> dict[str, F.Column]:
    """The six charges of a usage row priced with decimal ``rates``, each rounded to cents.

    ``rates`` maps each plan rate column name to a decimal Column (a joined plan's
    column or a literal); ``limit`` is the allowance in GB, null when unlimited.
    Overage is (local MB - allowance x 1024) x rate when positive; local calls
    and texts are free.
    """
    excess = F.col("data_local_mb") - limit * F.lit(1024)
    overage = F.when(limit.isNull() | (excess <= 0), F.lit(0)).otherwise(
        excess * rates["data_outside_allowance_per_mb"]
    )

    def count(c: str) -> F.Column:
        return F.col(c).cast("decimal(18,0)")

    return {
        "data_charges_outside_allowance": cents(overage),
        "roaming_data_charges": cents(F.col("data_roaming_mb") * rates["roam_data_charges_per_mb"]),
        "roaming_call_charges": cents(count("call_mins_roaming") * rates["roam_call_charges_per_min"]),
        "roaming_text_charges": cents(count("texts_roaming") * rates["roam_text_charges"]),
        "international_call_charges": cents(
            count("call_mins_international") * rates["international_call_charge_per_min"]
        ),
        "international_text_charges": cents(count("texts_international") * rates["international_text_charge"]),
    }


def price_usage(usage: DataFrame, plans: DataFrame) -> DataFrame:
    """Invoices: base fee plus the six charges for each customer-month of usage."""
    rated = usage.join(priced_plans(plans), "plan_key", "inner")
    charges = charges_for({c: F.col(f"r_{c}") for c in PLAN_RATE_COLUMNS}, F.col("limit_gb"))
    total = F.col("monthly_fee")
    for name in CHARGE_COLUMNS:
        total = total + charges[name]
    return rated.select(
        "customer_id",
        "event_month",
        "plan_key",
        "plan_name",
        F.col("monthly_fee").cast(MONEY_TYPE).alias("monthly_charges"),
        F.col("data_local_mb").cast(MB_TYPE),
        F.col("data_roaming_mb").cast(MB_TYPE),
        *USAGE_COLUMNS[2:],
        *[charges[c].alias(c) for c in CHARGE_COLUMNS],
        total.cast(MONEY_TYPE).alias("total_charges"),
    )


def invoices(subscribers: DataFrame, plans: DataFrame, events: DataFrame) -> DataFrame:
    """One invoice per customer and month with billable usage."""
    pricing = customer_pricing(dedupe_customers(subscribers), plans)
    usage = monthly_usage(billable_events(events, pricing), ["customer_id", "plan_key"])
    return price_usage(usage, plans)


def device_monthly_usage(subscribers: DataFrame, plans: DataFrame, events: DataFrame) -> DataFrame:
    """Metered usage per device and month before pricing, with the device's kept customer."""
    pricing = customer_pricing(dedupe_customers(subscribers), plans)
    usage = monthly_usage(billable_events(events, pricing), ["device_id", "customer_id"])
    return usage.select("device_id", "event_month", "customer_id", *USAGE_COLUMNS)


def device_holders(subscribers: DataFrame, plans: DataFrame) -> DataFrame:
    """The first holder of every device, with why its usage can't be billed (null when it can)."""
    first = subscribers.groupBy("device_id").agg(
        F.min_by(F.struct("customer_id", "phone_number", "plan", "contract_start_dt"), "customer_id").alias("s")
    ).select("device_id", "s.*")
    numbered = first.withColumn("_first", F.min("customer_id").over(Window.partitionBy("phone_number")))
    known = plans.select(F.col("plan_key").alias("plan"), F.lit(True).alias("_known"))
    reason = F.when(F.col("customer_id") > F.col("_first"), F.lit("SHARED_PHONE")).when(
        F.col("_known").isNull(), F.lit("NO_PLAN"))
    return numbered.join(known, "plan", "left").select(
        "device_id", F.col("contract_start_dt").cast("timestamp").alias("contract_start"), reason.alias("unbilled_reason"),
        F.lit(True).alias("held"))


def usage_outcomes(events: DataFrame, subscribers: DataFrame, plans: DataFrame) -> DataFrame:
    """Every usage row, counted once as billed or under the first cause that keeps it off an invoice.

    Identical rows are folded to one with its number of copies before the join; the copies beyond the
    first are counted as duplicates after the totals are formed.
    """
    distinct = events.groupBy(*m.EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("_rows"))
    outcome = (
        F.when(F.col("held").isNull(), F.lit("UNKNOWN_DEVICE"))
        .when(F.col("unbilled_reason").isNotNull(), F.col("unbilled_reason"))
        .when(F.col("event_ts") < F.col("contract_start"), F.lit("BEFORE_CONTRACT"))
        .otherwise(F.lit("BILLED"))
    )
    copies = F.col("_rows") - 1

    def total(measure: str, times: F.Column, dtype: str) -> F.Column:
        amount = F.coalesce(F.col(measure), F.lit(0)).cast(dtype)
        return F.sum(amount * times.cast("decimal(12,0)"))

    totals = distinct.join(device_holders(subscribers, plans), "device_id", "left").groupBy(
        m.event_month().alias("event_month"), "event_type", outcome.alias("_outcome")
    ).agg(
        F.count(F.lit(1)).alias("n"), total("minutes", F.lit(1), "decimal(12,2)").alias("minutes"),
        total("bytes_transferred", F.lit(1), "decimal(16,0)").alias("bytes"),
        F.sum(copies).alias("n_copies"), total("minutes", copies, "decimal(12,2)").alias("copied_minutes"),
        total("bytes_transferred", copies, "decimal(16,0)").alias("copied_bytes"),
    )
    parts = F.array(
        F.struct(F.col("_outcome").alias("outcome"), "n", "minutes", "bytes"),
        F.struct(F.lit("DUPLICATE").alias("outcome"), F.col("n_copies").alias("n"),
                 F.col("copied_minutes").alias("minutes"), F.col("copied_bytes").alias("bytes")),
    )
    return totals.select("event_month", "event_type", F.inline(parts)).where(F.col("n") > 0).groupBy(
        "event_month", "event_type", "outcome"
    ).agg(
        F.sum("n").cast("bigint").alias("event_count"),
        F.sum("minutes").cast("decimal(18,2)").alias("minutes"),
        F.sum("bytes").cast("decimal(28,0)").alias("bytes_transferred"),
    )


def with_subtotals(invoice: DataFrame) -> DataFrame:
    """Adds roaming_total, international_total and overage subtotals of an invoice."""
    roaming = sum((F.col(c) for c in ROAMING_CHARGES[1:]), F.col(ROAMING_CHARGES[0]))
    international = F.col(INTERNATIONAL_CHARGES[0]) + F.col(INTERNATIONAL_CHARGES[1])
    return invoice.withColumns(
        {
            "roaming_total": roaming.cast(MONEY_TYPE),
            "international_total": international.cast(MONEY_TYPE),
            "overage": F.col("data_charges_outside_allowance"),
        }
    )


__all__ = [
    "CHARGE_COLUMNS",
    "INVOICE_COLUMNS",
    "LIMIT_TYPE",
    "billable_events",
    "billed_months",
    "charges_for",
    "customer_pricing",
    "dedupe_customers",
    "device_holders",
    "device_monthly_usage",
    "held_events",
    "invoices",
    "monthly_usage",
    "price_usage",
    "priced_plans",
    "usage_outcomes",
    "with_subtotals",
]
