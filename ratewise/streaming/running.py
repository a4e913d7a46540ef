"""Running monthly usage and charge estimates from a stream of usage events.

The same column logic serves a streaming and a static DataFrame, so the live
estimate can be checked against its batch form.  Estimates are deliberately
simpler than invoices: megabytes are not rounded and texts are not charged.

Two stream shapes are offered:

* :func:`start_running_estimate` keeps every month open (late rows always
  update their month), like a ledger; events and usage lie in tables, not in
  stream state.
* :func:`start_closed_months` bounds state: a month closes a fixed grace
  period after it ends (by event time), is emitted once, and rows arriving
  later are ignored.

No Python runs in the tasks of either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratewise.functions import metering as m
from ratewise.functions.money import LIMIT_TYPE
from ratewise.operators.rating import billable_events, dedupe_customers
from ratewise.session import checkpoint_root
from ratewise.sources.tables import read_optional

EVENT_SCHEMA = (
    "device_id bigint, event_type string, minutes decimal(7,2), bytes_transferred decimal(12,0), event_ts timestamp"
)

RUNNING_COLUMNS = [
    "customer_id", "device_id", "event_month", "plan_name", "data_local_mb", "data_roaming_mb", "call_mins_roaming",
    "call_mins_international", "texts_roaming", "texts_international", "last_event_ts", "record_count",
    "estimated_overage_charge", "estimated_roaming_charge", "estimated_intl_charge", "estimated_total_charge",
]


def stream_customers(subscribers: DataFrame, plans: DataFrame) -> DataFrame:
    """Kept customers with their plan's fee and rates as doubles; unknown plans keep null rates."""
    card = plans.select(
        F.col("plan_key"), "plan_name",
        F.col("monthly_charges_dollars").alias("fee"),
        F.trim("data_limit_gb").try_cast(LIMIT_TYPE).cast("double").alias("limit_gb"),
        (F.upper(F.trim("data_limit_gb")) == "UNLIMITED").alias("unlimited"),
        F.col("data_outside_allowance_per_mb").alias("r_overage"),
        F.col("roam_data_charges_per_mb").alias("r_roam_data"),
        F.col("roam_call_charges_per_min").alias("r_roam_call"),
        F.col("international_call_charge_per_min").alias("r_intl_call"),
    )
    kept = dedupe_customers(subscribers).select("customer_id", "device_id", "plan", "contract_start_dt")
    return kept.join(card, kept["plan"] == card["plan_key"], "left").drop("plan", "plan_key")


def enrich(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Events of held devices at or after contract start, with customer, month, rates and ingest time."""
    holders = customers.withColumn("_start", F.col("contract_start_dt").cast("timestamp"))
    joined = events.join(
        holders, (events["device_id"] == holders["device_id"]) & (events["event_ts"] >= holders["_start"]), "inner"
    )
    return joined.select(
        events["device_id"], "event_type", "minutes", "bytes_transferred", "event_ts",
        "customer_id", "plan_name", "fee", "limit_gb", "unlimited", "r_overage", "r_roam_data", "r_roam_call",
        "r_intl_call",
        m.event_month("event_ts").alias("event_month"),
        F.current_timestamp().alias("ingested_at"),
    )


PLAN_KEYS = ["plan_name", "fee", "limit_gb", "unlimited", "r_overage", "r_roam_data", "r_roam_call", "r_intl_call"]


RUNNING_KEYS = ["customer_id", "device_id", "event_month"]
SUMS = ["bytes_local", "bytes_roaming", "call_mins_roaming", "call_mins_international", "texts_roaming",
        "texts_international", "record_count"]


def _metered() -> list[Column]:
    """Bytes, rounded-up call minutes, texts, last event and number of the distinct events of a group."""
    return [
        F.sum(m.bytes_of(m.DATA_LOCAL)).alias("bytes_local"),
        F.sum(m.bytes_of(m.DATA_ROAMING)).alias("bytes_roaming"),
        F.sum(m.call_minutes_of(m.CALL_ROAMING)).alias("call_mins_roaming"),
        F.sum(m.call_minutes_of(m.CALL_INTERNATIONAL)).alias("call_mins_international"),
        F.count_if(m.is_type(m.TEXT_ROAMING)).alias("texts_roaming"),
        F.count_if(m.is_type(m.TEXT_INTERNATIONAL)).alias("texts_international"),
        F.max("event_ts").alias("last_event_ts"),
        F.count(F.lit(1)).alias("record_count"),
    ]


def usage_of(unique: DataFrame) -> DataFrame:
    """Per customer, device and month of distinct events: bytes, rounded-up call minutes, texts, last event, count.

    ``plan`` holds the plan and rates of the newest events, those of ``priced_at``.
    """
    return unique.groupBy(*RUNNING_KEYS).agg(
        F.max_by(F.struct(*PLAN_KEYS), "ingested_at").alias("plan"),
        F.max("ingested_at").alias("priced_at"),
        *_metered(),
    )


def merged_usage(parts: DataFrame) -> DataFrame:
    """The usage that several parts of the events add up to; a changed rate re-prices the whole month."""
    return parts.groupBy(*RUNNING_KEYS).agg(
        F.max_by("plan", "priced_at").alias("plan"), F.max("last_event_ts").alias("last_event_ts"),
        *(F.sum(c).alias(c) for c in SUMS))


def running_estimate(usage: DataFrame) -> DataFrame:
    """Overage, roaming, international and total estimates; null where the plan is unknown."""
    usage = usage.select("*", "plan.*")
    local_mb = m.mb_exact("bytes_local")
    roaming_mb = m.mb_exact("bytes_roaming")
    roam_mins = F.coalesce(F.col("call_mins_roaming"), F.lit(0)).cast("bigint")
    intl_mins = F.coalesce(F.col("call_mins_international"), F.lit(0)).cast("bigint")
    overage = F.when(F.col("unlimited") | F.col("limit_gb").isNull(), F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), (local_mb - F.col("limit_gb") * 1024.0) * F.col("r_overage"))
    )
    overage = F.when(F.col("r_overage").isNull(), F.lit(None).cast("double")).otherwise(overage)
    roaming = roaming_mb * F.col("r_roam_data") + roam_mins * F.col("r_roam_call")
    intl = intl_mins * F.col("r_intl_call")
    return usage.select(
        "customer_id", "device_id", "event_month", "plan_name",
        local_mb.alias("data_local_mb"), roaming_mb.alias("data_roaming_mb"),
        roam_mins.alias("call_mins_roaming"), intl_mins.alias("call_mins_international"),
        F.col("texts_roaming").cast("bigint"), F.col("texts_international").cast("bigint"),
        "last_event_ts", F.col("record_count").cast("bigint"),
        overage.alias("estimated_overage_charge"),
        roaming.alias("estimated_roaming_charge"),
        intl.alias("estimated_intl_charge"),
        (F.col("fee") + overage + roaming + intl).alias("estimated_total_charge"),
    )


def running_estimates_batch(events: DataFrame, subscribers: DataFrame, plans: DataFrame) -> DataFrame:
    """The batch form of the running estimate over a static event table.

    Plans join the monthly sums, so that events carry no rates while exact copies are dropped.
    """
    customers = stream_customers(subscribers, plans)
    holders = customers.withColumn("plan_key", F.lit(None).cast("int"))
    usage = billable_events(events, holders).withColumn("event_month", m.event_month()).groupBy(*RUNNING_KEYS).agg(*_metered())
    rates = customers.select("device_id", F.struct(*PLAN_KEYS).alias("plan")).dropDuplicates(["device_id"])
    return running_estimate(usage.join(rates, "device_id"))


def read_event_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Usage event files arriving in ``folder`` (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_enrichment(spark: SparkSession, source_folder: str, customers: DataFrame, table_path: str,
                     checkpoint_path: str, available_now: bool = True, max_files_per_trigger: int | None = None,
                     file_glob: str | None = None):
    """Stream raw events into the enriched event table (append, exactly once per source file)."""
    enriched = enrich(read_event_stream(spark, source_folder, file_glob, max_files_per_trigger), customers)
    writer = enriched.writeStream.format("parquet").option("path", table_path).option(
        "checkpointLocation", checkpoint_path
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


ENRICHED_SCHEMA = (
    EVENT_SCHEMA + ", customer_id bigint, plan_name string, fee double, limit_gb double, unlimited boolean, "
    "r_overage double, r_roam_data double, r_roam_call double, r_intl_call double, event_month string, "
    "ingested_at timestamp"
)


def merge_usage_batch(batch: DataFrame, batch_id: int, seen_path: str, usage_path: str) -> None:
    """Add the events of a micro-batch that no earlier one had to the usage table.

    Events are kept in folders by month, and a batch is compared with those of its own months only.  What
    it adds is appended under its ``batch_id``.  A batch that runs again after a failure finds the same new
    events, and writes only what its first run left out.
    """
    spark = batch.sparkSession
    seen_schema = spark.createDataFrame([], EVENT_SCHEMA + ", month_number int, batch_id bigint").schema
    month = F.date_format("event_ts", "yyyyMM").cast("int")
    unique = batch.dropDuplicates(m.EVENT_COLUMNS).withColumn("month_number", month)
    months = [r[0] for r in unique.select("month_number").distinct().collect()]
    seen = read_optional(spark, seen_path, seen_schema).where(F.col("month_number").isin(months))
    earlier = seen.where(F.col("batch_id") < batch_id)
    same = F.lit(True)
    for column in m.EVENT_COLUMNS:
        same = same & unique[column].eqNullSafe(earlier[column])
    checkpoint_root(spark)
    new = unique.join(earlier, same, "left_anti").withColumn("batch_id", F.lit(batch_id).cast("bigint")).checkpoint()
    if seen.where(F.col("batch_id") == batch_id).isEmpty():
        new.select(seen_schema.names).write.mode("append").partitionBy("month_number", "batch_id").parquet(seen_path)
    usage = usage_of(new).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    if read_optional(spark, usage_path, StructType([seen_schema["batch_id"]])).where(F.col("batch_id") == batch_id).isEmpty():
        usage.write.mode("append").partitionBy("batch_id").parquet(usage_path)


def start_running_estimate(spark: SparkSession, enriched_path: str, seen_path: str, usage_path: str, checkpoint_path: str,
                           available_now: bool = True):
    """Keep the running usage table current from the enriched event table.

    The stream has no state of its own, however many events and months it has seen: exact copies are
    found among the stored events of their month, so that late rows always count, and count once.
    """
    writer = spark.readStream.schema(ENRICHED_SCHEMA).parquet(enriched_path).writeStream.foreachBatch(
        lambda batch, batch_id: merge_usage_batch(batch, batch_id, seen_path, usage_path)).option(
        "checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_estimates(usage: DataFrame) -> DataFrame:
    """The newest estimate per customer, device and month from what each batch added."""
    return running_estimate(merged_usage(usage))


# ------------------------------------------------------------------ bounded state

CLOSED_OUTPUT = (
    "customer_id bigint, device_id bigint, event_month string, data_local_mb double, data_roaming_mb double, "
    "call_mins_roaming bigint, call_mins_international bigint, texts_roaming bigint, texts_international bigint, "
    "last_event_ts timestamp, record_count bigint, closes_at timestamp"
)


DEFAULT_GRACE_SECONDS = 45 * 86400
LONGEST_MONTH_SECONDS = 31 * 86400


def closed_month_usage(enriched: DataFrame, grace_seconds: int = DEFAULT_GRACE_SECONDS) -> DataFrame:
    """Monthly usage per customer and device, emitted once when the month closes.

    Every event counts at the end of its month, and the watermark trails the newest
    month end by the grace period and one month more.  So a row is ignored only if its month
    ended at least the grace period before the newest event, however old the row is.  Append
    mode emits a month once and then drops its state; exact copies are removed while their
    month is open.
    """
    month_end = F.add_months(F.date_trunc("month", "event_ts"), 1).cast("timestamp")
    delay = int(grace_seconds) + LONGEST_MONTH_SECONDS
    rows = (enriched.withColumn("closes_at", month_end).withWatermark("closes_at", f"{delay} seconds")
            .dropDuplicatesWithinWatermark(m.EVENT_COLUMNS))
    grouped = rows.groupBy("customer_id", "device_id", "event_month", "closes_at").agg(*_metered())
    return grouped.select(
        "customer_id", "device_id", "event_month",
        m.mb_exact("bytes_local").alias("data_local_mb"), m.mb_exact("bytes_roaming").alias("data_roaming_mb"),
        F.coalesce(F.col("call_mins_roaming"), F.lit(0)).cast("bigint").alias("call_mins_roaming"),
        F.coalesce(F.col("call_mins_international"), F.lit(0)).cast("bigint").alias("call_mins_international"),
        F.col("texts_roaming").cast("bigint"), F.col("texts_international").cast("bigint"),
        "last_event_ts", F.col("record_count").cast("bigint"), "closes_at",
    )


# The events of open months outgrow the memory of executors, so they lie on disk.  Nothing needs a count of them.
CLOSED_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_closed_months(spark: SparkSession, enriched_path: str, table_path: str, checkpoint_path: str,
                        grace_seconds: int = DEFAULT_GRACE_SECONDS, available_now: bool = True):
    """Append the usage of each month to the closed table once it closes; the session's own state settings stay as they are."""
    enriched = spark.readStream.schema(ENRICHED_SCHEMA).parquet(enriched_path)
    out = closed_month_usage(enriched, grace_seconds)
    writer = out.writeStream.format("parquet").outputMode("append").option("path", table_path).option(
        "checkpointLocation", checkpoint_path
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    before = {key: spark.conf.get(key, None) for key in CLOSED_STATE}
    try:
        for key, value in CLOSED_STATE.items():
            spark.conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
