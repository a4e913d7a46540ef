"""Named billing analytics over the invoice table.

Each function answers one recurring business question.  Top-k reports order
and limit first (Spark plans a TakeOrderedAndProject, no global sort) and only
then number the at most k surviving rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.money import MONEY_TYPE, RATE_TYPE, limit_gb, mean, printed_decimal
from ratewise.operators.rating import (
    CHARGE_COLUMNS,
    INTERNATIONAL_CHARGES,
    PLAN_RATE_COLUMNS,
    ROAMING_CHARGES,
    charges_for,
)

MEASURES = ("total", "overage", "roaming", "international")


def _sum_cols(names: Sequence[str]) -> Column:
    total = F.col(names[0])
    for n in names[1:]:
        total = total + F.col(n)
    return total


def measure_column(measure: str) -> Column:
    """The invoice amount a report ranks or trends: total bill or one charge category."""
    if measure == "total":
        return F.col("total_charges")
    if measure == "overage":
        return F.col("data_charges_outside_allowance")
    if measure == "roaming":
        return _sum_cols(ROAMING_CHARGES)
    if measure == "international":
        return _sum_cols(INTERNATIONAL_CHARGES)
    raise ValueError(f"measure must be one of {MEASURES}, got {measure!r}")


def ranked_top(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of a total order, numbered from 1 (limit first, then number)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def plan_summary(invoice: DataFrame) -> DataFrame:
    """Per plan and overall: customers, invoices, mean bill and mean category charges."""
    agg = invoice.rollup("plan_key", "plan_name").agg(
        F.grouping_id().alias("_gid"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.count(F.lit(1)).alias("invoice_count"),
        mean("total_charges").alias("avg_total_charges"),
        mean("data_charges_outside_allowance").alias("avg_overage"),
        mean(_sum_cols(ROAMING_CHARGES)).alias("avg_roaming"),
        mean(_sum_cols(INTERNATIONAL_CHARGES)).alias("avg_international"),
    )
    return agg.where(F.col("_gid").isin(0, 3)).drop("_gid")


def top_spenders(invoice: DataFrame, measure: str = "total", from_month: str | None = None,
                 to_month: str | None = None, k: int = 10) -> DataFrame:
    """The k customers with the largest summed measure over an inclusive month range."""
    rows = invoice
    if from_month:
        rows = rows.where(F.col("event_month") >= from_month)
    if to_month:
        rows = rows.where(F.col("event_month") <= to_month)
    per_customer = rows.groupBy("customer_id").agg(
        F.sum(measure_column(measure)).cast(MONEY_TYPE).alias("amount"),
        F.count(F.lit(1)).alias("invoice_count"),
    )
    top = ranked_top(per_customer, [F.col("amount").desc(), F.col("customer_id").asc()], k)
    return top.select("rank", "customer_id", "amount", "invoice_count")


def charge_trend(invoice: DataFrame, measure: str = "total") -> DataFrame:
    """Month-over-month change of a measure across all customers, gap months as 0."""
    monthly = invoice.groupBy("event_month").agg(
        F.sum(measure_column(measure)).alias("_amount"), F.count(F.lit(1)).alias("_count")
    )
    # Every month also stands for the gap up to the next one, so that invoices are rated once.
    month = F.to_date("event_month", "yyyy-MM")
    last = F.coalesce(F.add_months(F.lead(month).over(Window.orderBy("event_month")), -1), month)
    filled = monthly.withColumn("_last", last).select(
        "_amount", "_count", F.posexplode(F.sequence(month, "_last", F.expr("INTERVAL 1 MONTH"))).alias("_gap", "_month"))
    full = filled.select(
        F.date_format("_month", "yyyy-MM").alias("event_month"),
        F.when(F.col("_gap") == 0, F.coalesce("_amount", F.lit(0))).otherwise(F.lit(0)).cast(MONEY_TYPE).alias("amount"),
        F.when(F.col("_gap") == 0, F.col("_count")).otherwise(F.lit(0)).cast("bigint").alias("invoice_count"),
    )
    # One row per calendar month: the un-partitioned window sees a few dozen rows.
    prior = F.lag("amount").over(Window.orderBy("event_month"))
    out = full.withColumn("prior_amount", prior.cast(MONEY_TYPE))
    return out.select(
        "event_month",
        "amount",
        "prior_amount",
        (F.col("amount") - F.col("prior_amount")).cast(MONEY_TYPE).alias("change_usd"),
        F.when(
            F.col("prior_amount") > 0,
            (F.col("amount") - F.col("prior_amount")).cast("double") / F.col("prior_amount").cast("double") * 100.0,
        ).alias("change_pct"),
        "invoice_count",
    )


def high_bill_customers(invoice: DataFrame, limit: float = 100) -> DataFrame:
    """Customers with at least one bill strictly above ``limit``."""
    over = F.col("total_charges") > F.lit(limit)
    agg = invoice.groupBy("customer_id").agg(
        F.count_if(over).alias("months_over"),
        F.min(F.when(over, F.col("event_month"))).alias("first_month_over"),
        F.max("total_charges").alias("max_total_charges"),
    )
    return agg.where(F.col("months_over") > 0)


def contract_length_comparison(invoice: DataFrame, plans: DataFrame) -> DataFrame:
    """Mean monthly bill by the plan's contract length."""
    lengths = plans.select("plan_key", "contract_in_months")
    return (
        invoice.join(lengths, "plan_key", "inner")
        .groupBy("contract_in_months")
        .agg(
            F.count_distinct("customer_id").alias("customer_count"),
            F.count(F.lit(1)).alias("invoice_count"),
            mean("total_charges").alias("avg_total_charges"),
            mean("monthly_charges").alias("avg_monthly_charges"),
        )
    )


def overage_incidence(invoice: DataFrame, category: str = "data_charges_outside_allowance") -> DataFrame:
    """How many invoices carry a given charge category, by plan and month."""
    if category not in CHARGE_COLUMNS:
        raise ValueError(f"category must be one of {CHARGE_COLUMNS}, got {category!r}")
    agg = invoice.groupBy("plan_key", "event_month").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.count_if(F.col(category) > 0).alias("charged_count"),
        F.sum(category).cast(MONEY_TYPE).alias("charged_usd"),
    )
    return agg.select(
        "plan_key",
        "event_month",
        "invoice_count",
        "charged_count",
        (F.col("charged_count") / F.col("invoice_count") * 100.0).alias("charged_pct"),
        "charged_usd",
    )


def plan_recommendation(invoice: DataFrame, plans: DataFrame, as_of_month: str, months: int = 6) -> DataFrame:
    """Re-price each customer's recent months on every plan and name the cheapest.

    Every recent month meets every plan, as the question asks; costs are summed per customer and
    plan before any shuffle, and the cheapest plan is one more aggregate.
    """
    card = plans.select(
        F.col("plan_key").alias("_plan_key"),
        printed_decimal("monthly_charges_dollars", MONEY_TYPE).alias("_fee"),
        limit_gb("data_limit_gb").alias("_limit_gb"),
        *[printed_decimal(c, RATE_TYPE).alias(f"_{c}") for c in PLAN_RATE_COLUMNS],
    )
    start = F.date_format(F.add_months(F.to_date(F.lit(as_of_month), "yyyy-MM"), -months), "yyyy-MM")
    recent = invoice.where((F.col("event_month") >= start) & (F.col("event_month") < F.lit(as_of_month)))
    charges = charges_for({c: F.col(f"_{c}") for c in PLAN_RATE_COLUMNS}, F.col("_limit_gb"))
    month_cost = F.col("_fee") + _sum_exprs([charges[c] for c in CHARGE_COLUMNS])
    per_plan = recent.crossJoin(card).groupBy("customer_id", "_plan_key").agg(
        F.count(F.lit(1)).cast("int").alias("months_used"),
        F.max("plan_key").alias("current_plan_key"),
        F.sum("total_charges").cast(MONEY_TYPE).alias("current_cost"),
        F.sum(month_cost).cast(MONEY_TYPE).alias("_cost"),
    )
    best = F.struct(F.col("_cost").alias("cost"), F.col("_plan_key").alias("plan_key"))
    per_customer = per_plan.groupBy("customer_id").agg(
        F.first("months_used").alias("months_used"),
        F.first("current_plan_key").alias("current_plan_key"),
        F.first("current_cost").alias("current_cost"),
        F.min(best).alias("best"),
    )
    return per_customer.select(
        "customer_id", "months_used", "current_plan_key", "current_cost",
        F.col("best.plan_key").cast("int").alias("best_plan_key"),
        F.col("best.cost").alias("best_cost"),
        (F.col("current_cost") - F.col("best.cost")).cast(MONEY_TYPE).alias("saving"),
    )


def _sum_exprs(cols: Sequence[Column]) -> Column:
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def bill_change_drivers(invoice: DataFrame) -> DataFrame:
    """How far each invoice moved from the customer's previous one, and the charge that moved it most.

    Equal changes go to the charge that an invoice lists first.
    """
    previous = Window.partitionBy("customer_id").orderBy("event_month")
    before = F.lag(F.struct("event_month", "total_charges", *CHARGE_COLUMNS)).over(previous)
    rows = invoice.select("customer_id", "event_month", "total_charges", *CHARGE_COLUMNS, before.alias("p")).where(
        F.col("p").isNotNull())
    change = F.col("total_charges") - F.col("p.total_charges")
    moves = {c: F.col(c) - F.col(f"p.{c}") for c in CHARGE_COLUMNS}
    furthest = F.when(change > 0, F.greatest(*moves.values())).when(change < 0, F.least(*moves.values()))
    driver = F.coalesce(*[F.when(move == F.col("_furthest"), F.lit(c)) for c, move in moves.items()])
    return rows.withColumn("_furthest", furthest).select(
        "customer_id", "event_month", F.col("p.event_month").alias("previous_month"), "total_charges",
        change.cast(MONEY_TYPE).alias("change_usd"), driver.alias("top_driver"),
        F.col("_furthest").cast(MONEY_TYPE).alias("driver_change_usd"))


def plan_summary_by_domain(summary: DataFrame) -> DataFrame:
    """Customers, bills and mean amounts per domain and plan, and per domain over all plans (null plan)."""
    amounts = ["base_charge", "total_charges", *[f"charge_category_{i}" for i in range(1, 7)]]
    grouped = summary.groupingSets(
        [[F.col("domain"), F.col("plan_name")], [F.col("domain")]], F.col("domain"), F.col("plan_name")
    ).agg(
        F.count_distinct("customer_id").alias("customer_count"), F.count(F.lit(1)).alias("invoice_count"),
        *[mean(a).alias(f"avg_{a}") for a in amounts], F.grouping("plan_name").alias("_all_plans"))
    return grouped.where(F.col("plan_name").isNotNull() | (F.col("_all_plans") == 1)).drop("_all_plans")


FORECAST_MONTHS = 12


def bill_forecast(invoice: DataFrame, month: str) -> DataFrame:
    """The bill to expect in ``month`` from each customer's earlier invoices: the median of the newest twelve.

    Most months cost the plan's fee, and a few hold a large one-off charge.  The median passes over those,
    where the last bill or a mean would repeat them.
    """
    newest_first = F.reverse(F.array_sort(F.collect_list(F.struct("event_month", F.col("total_charges").cast("double").alias("usd")))))
    past = invoice.where(F.col("event_month") < month).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("history_months"), newest_first.alias("_bills"))
    usd = F.array_sort(F.slice(F.col("_bills.usd"), 1, FORECAST_MONTHS))
    n = F.size(usd)
    median = (usd[F.floor((n - 1) / 2).cast("int")] + usd[F.floor(n / 2).cast("int")]) / 2
    return past.select("customer_id", F.lit(month).alias("event_month"), "history_months",
                       F.greatest(median, F.lit(0.0)).alias("forecast_usd"))
