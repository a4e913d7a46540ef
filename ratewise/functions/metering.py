"""Metering expressions shared by the batch invoice run and the streaming estimate.

Usage event types rated by the billing plans (the voicemail type and null types
are metered only as events):

    data_local, data_roaming, call_mins_local, call_mins_roaming,
    call_mins_international, texts_local, texts_roaming, texts_international
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATA_LOCAL = "data_local"
DATA_ROAMING = "data_roaming"
CALL_LOCAL = "call_mins_local"
CALL_ROAMING = "call_mins_roaming"
CALL_INTERNATIONAL = "call_mins_international"
TEXT_LOCAL = "texts_local"
TEXT_ROAMING = "texts_roaming"
TEXT_INTERNATIONAL = "texts_international"

BYTES_PER_MB = 1048576

EVENT_COLUMNS = ["device_id", "event_type", "minutes", "bytes_transferred", "event_ts"]


def event_month(ts: str | Column = "event_ts") -> Column:
    """``yyyy-MM`` of a timestamp in the session time zone (UTC for ratewise jobs)."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyy-MM")


def bytes_of(kind: str) -> Column:
    return F.when(F.col("event_type") == kind, F.col("bytes_transferred"))


def call_minutes_of(kind: str) -> Column:
    """Minutes of one call type, each call rounded up to a whole minute."""
    return F.when(F.col("event_type") == kind, F.ceil(F.col("minutes")).cast("bigint"))


def is_type(kind: str) -> Column:
    return F.col("event_type") == kind


def metered_sums() -> list[Column]:
    """Partial-aggregatable per-group sums of the six rated measures and the event count."""
    return [
        F.sum(bytes_of(DATA_LOCAL)).alias("bytes_local"),
        F.sum(bytes_of(DATA_ROAMING)).alias("bytes_roaming"),
        F.coalesce(F.sum(call_minutes_of(CALL_ROAMING)), F.lit(0)).cast("bigint").alias("call_mins_roaming"),
        F.count_if(is_type(TEXT_ROAMING)).alias("texts_roaming"),
        F.coalesce(F.sum(call_minutes_of(CALL_INTERNATIONAL)), F.lit(0)).cast("bigint").alias("call_mins_international"),
        F.count_if(is_type(TEXT_INTERNATIONAL)).alias("texts_international"),
        F.count(F.lit(1)).alias("event_count"),
    ]


def mb_rounded(total_bytes: str | Column) -> Column:
    """Bytes as MB rounded half up to 3 places, computed in integers: (b*1000 + 2^19) div 2^20."""
    b = F.coalesce(F.col(total_bytes) if isinstance(total_bytes, str) else total_bytes, F.lit(0))
    thousandths = (b.cast("decimal(30,0)") * F.lit(1000) + F.lit(BYTES_PER_MB // 2)) / F.lit(BYTES_PER_MB)
    return (F.floor(thousandths).cast("decimal(30,0)") / F.lit(1000)).cast("decimal(18,3)")


def mb_exact(total_bytes: str | Column) -> Column:
    """Bytes as unrounded MB (double), as the live estimate uses them."""
    b = F.coalesce(F.col(total_bytes) if isinstance(total_bytes, str) else total_bytes, F.lit(0))
    return b.cast("double") / F.lit(float(BYTES_PER_MB))
