"""Warnings to customers who are about to use up their plan's data allowance.

The stream keeps the local data events it has seen in a table with folders by month, and no state
of its own.  Each micro-batch adds its new events, sums up the customer-months that they belong
to, and appends a warning for every threshold that these reach for the first time.  A warning
stays as it was given; :func:`reached_thresholds` over all events tells when each was truly reached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.functions import metering as m
from ratewise.functions.money import limit_gb
from ratewise.operators.rating import customer_pricing, dedupe_customers, held_events
from ratewise.session import checkpoint_root
from ratewise.sources.tables import read_optional
from ratewise.streaming.running import read_event_stream

THRESHOLDS = (80, 100)
BYTES_PER_GB = 1 << 30
COUNTED_SCHEMA = ("customer_id bigint, device_id bigint, minutes decimal(7,2), bytes_transferred decimal(12,0), "
                  "event_ts timestamp, allowance decimal(28,4), month_number int, batch_id bigint")
EVENT_KEY = ["device_id", "minutes", "bytes_transferred", "event_ts"]
WARNING_KEY = ["customer_id", "event_month", "threshold_pct"]
WARNING_SCHEMA = ("customer_id bigint, event_month string, threshold_pct int, reached_at timestamp, "
                  "used_bytes decimal(28,0), batch_id bigint")


def data_events(events: DataFrame, subscribers: DataFrame, plans: DataFrame) -> DataFrame:
    """Local data events of customers with a limited plan, with the allowance in bytes; copies are kept."""
    limits = plans.select("plan_key", (limit_gb("data_limit_gb") * BYTES_PER_GB).cast("decimal(28,4)").alias("allowance"))
    pricing = customer_pricing(dedupe_customers(subscribers), plans)
    held = held_events(events.where(m.is_type(m.DATA_LOCAL)), pricing)
    return held.join(limits.where("allowance is not null"), "plan_key").select(
        "customer_id", *EVENT_KEY, "allowance", F.date_format("event_ts", "yyyyMM").cast("int").alias("month_number"))


def reached_thresholds(events: DataFrame, thresholds: tuple[int, ...] = THRESHOLDS) -> DataFrame:
    """When each customer's data use of a month first reaches each share of the allowance.

    Takes distinct events.  Use is summed by day first, and only the day on which a threshold is
    reached is looked at instant by instant, so that no task lines up a customer's whole month.
    """
    month = ["customer_id", "month_number"]
    used = F.coalesce(F.sum("bytes_transferred"), F.lit(0)).cast("decimal(28,0)")
    instants = events.groupBy(*month, "event_ts").agg(used.alias("used"), F.max("allowance").alias("allowance"))
    days = instants.groupBy(*month, F.to_date("event_ts").alias("day")).agg(
        F.sum("used").cast("decimal(28,0)").alias("used"), F.max("allowance").alias("allowance"))
    by_day = Window.partitionBy(*month).orderBy("day")
    goal = F.col("allowance") * F.col("threshold_pct") / 100
    first_day = (
        days.withColumn("total", F.sum("used").over(by_day).cast("decimal(28,0)"))
        .withColumn("threshold_pct", F.explode(F.array(*map(F.lit, thresholds)))).where(F.col("total") >= goal).groupBy(*month, "threshold_pct")
        .agg(F.min("day").alias("day"), F.min_by(F.col("total") - F.col("used"), "day").alias("before"))
    )
    by_instant = Window.partitionBy(*month, "threshold_pct").orderBy("event_ts")
    total = (F.col("before") + F.sum("used").over(by_instant)).cast("decimal(28,0)")
    return (
        instants.withColumn("day", F.to_date("event_ts")).join(first_day, [*month, "day"])
        .select(*month, "threshold_pct", "event_ts", "allowance", total.alias("total")).where(F.col("total") >= goal)
        .groupBy(*month, "threshold_pct").agg(F.min("event_ts").alias("reached_at"), F.min_by("total", "event_ts").alias("used_bytes"))
        .select("customer_id", m.event_month("reached_at").alias("event_month"), "threshold_pct", "reached_at", "used_bytes")
    )


def _typed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return read_optional(spark, path, spark.createDataFrame([], schema).schema)


def counted_events(spark: SparkSession, path: str) -> DataFrame:
    """The distinct data events that the stream has seen."""
    return _typed(spark, path, COUNTED_SCHEMA)


def given_warnings(spark: SparkSession, path: str) -> DataFrame:
    """The warnings that the stream has appended so far."""
    return _typed(spark, path, WARNING_SCHEMA)


def warn_batch(batch: DataFrame, batch_id: int, events_path: str, warnings_path: str) -> None:
    """Count the new events of a micro-batch and append the warnings that they cause.

    Both tables keep what a batch adds under its ``batch_id``, and a batch that runs again after a
    failure writes only what its first run left out.
    """
    spark = batch.sparkSession
    checkpoint_root(spark)
    unique = batch.dropDuplicates(["customer_id", *EVENT_KEY]).checkpoint()
    months = [r[0] for r in unique.select("month_number").distinct().collect()]
    seen = counted_events(spark, events_path).where(F.col("month_number").isin(months))
    if seen.where(F.col("batch_id") == batch_id).isEmpty():
        same = F.lit(True)
        for column in ["customer_id", *EVENT_KEY]:
            same = same & unique[column].eqNullSafe(seen[column])
        new = unique.join(seen, same, "left_anti").withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        new.write.mode("append").partitionBy("month_number", "batch_id").parquet(events_path)
    warned = given_warnings(spark, warnings_path)
    if not warned.where(F.col("batch_id") == batch_id).isEmpty():
        return
    touched = unique.select("customer_id", "month_number").distinct()
    current = counted_events(spark, events_path).where(F.col("month_number").isin(months)).join(
        touched, ["customer_id", "month_number"], "left_semi")
    fresh = reached_thresholds(current).join(warned, WARNING_KEY, "left_anti")
    fresh.withColumn("batch_id", F.lit(batch_id).cast("bigint")).checkpoint().write.mode("append").partitionBy(
        "batch_id").parquet(warnings_path)


def start_allowance_warnings(spark: SparkSession, source_folder: str, subscribers: DataFrame, plans: DataFrame, events_path: str,
                             warnings_path: str, checkpoint_path: str, max_files_per_trigger: int | None = None,
                             available_now: bool = True):
    """Watch usage event files and append a warning, once, for every threshold that a customer reaches."""
    stream = data_events(read_event_stream(spark, source_folder, max_files_per_trigger=max_files_per_trigger), subscribers, plans)
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: warn_batch(batch, batch_id, events_path, warnings_path)
    ).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
