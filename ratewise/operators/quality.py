"""Data checks: join fan-out, required-column quarantine and table contracts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

FANOUT_SCHEMA = StructType(
    [
        StructField("check_name", StringType()),
        StructField("base_rows", LongType()),
        StructField("result_rows", LongType()),
        StructField("ratio", DoubleType()),
        StructField("passed", BooleanType()),
    ]
)


class FanoutError(RuntimeError):
    """A join grew its base relation by more than the allowed ratio."""


def fanout_rows(checks: Mapping[str, tuple[DataFrame, DataFrame]], max_ratio: float = 1.05) -> DataFrame:
    """One row per named (result, base) pair: row counts, ratio and whether it is within ``max_ratio``.

    Each count is a distributed aggregate; only the one-row totals meet in the union.
    """
    parts = []
    for name, (result, base) in checks.items():
        sides = base.select(F.lit(1).alias("_b"), F.lit(0).alias("_r")).unionByName(
            result.select(F.lit(0).alias("_b"), F.lit(1).alias("_r"))
        )
        parts.append(sides.agg(
            F.lit(name).alias("check_name"),
            F.coalesce(F.sum("_b"), F.lit(0)).cast("bigint").alias("base_rows"),
            F.coalesce(F.sum("_r"), F.lit(0)).cast("bigint").alias("result_rows"),
        ))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    ratio = F.when(F.col("base_rows") > 0, F.col("result_rows") / F.col("base_rows"))
    return rows.select(
        "check_name", "base_rows", "result_rows", ratio.alias("ratio"),
        ((F.col("base_rows") == 0) | (ratio <= F.lit(max_ratio))).alias("passed"),
    ).to(FANOUT_SCHEMA)


def raise_on_failed(checks: DataFrame) -> None:
    """Raise naming every failed check (the small result table is read on the driver)."""
    failed = [r["check_name"] for r in checks.where(~F.col("passed")).select("check_name").collect()]
    if failed:
        raise FanoutError("join fan-out check failed: " + ", ".join(failed))


@dataclass(frozen=True)
class RequiredRule:
    """Columns that must be present on rows of one phase (and an optional extra condition)."""

    phase: str
    condition: Column | None
    columns: Sequence[str]


def flag_missing(df: DataFrame, phase_col: str, rules: Sequence[RequiredRule]) -> DataFrame:
    """Adds ``reasons``: the required columns a row lacks, in the order the rule lists them.

    Empty or blank strings count as present; only nulls are missing.
    """
    reasons = F.array().cast("array<string>")
    for rule in rules:
        applies = F.col(phase_col) == F.lit(rule.phase)
        if rule.condition is not None:
            applies = applies & F.coalesce(rule.condition, F.lit(False))
        missing = F.filter(
            F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in rule.columns]), lambda x: x.isNotNull()
        )
        reasons = F.when(applies, missing).otherwise(reasons)
    return df.withColumn("reasons", reasons)


def split_flagged(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean rows (no reasons, without the column) and quarantined rows (with reasons)."""
    bad = F.size("reasons") > 0
    return flagged.where(~bad).drop("reasons"), flagged.where(bad)


CHECK_SCHEMA = StructType(
    [
        StructField("check_name", StringType()),
        StructField("passed", BooleanType()),
        StructField("detail", StringType()),
    ]
)


def table_contract_checks(spark: SparkSession, tables: Mapping[str, DataFrame | None],
                          required: Mapping[str, Sequence[str]],
                          governed: Mapping[str, DataFrame | None],
                          personal: Sequence[str] = ("customer_name", "phone_number", "email")) -> DataFrame:
    """Pass or fail rows: each table exists, has rows and its documented columns; each governed
    output exposes no personal column.  ``None`` stands for a table that could not be read."""
    rows: list[DataFrame] = []
    static: list[tuple[str, bool, str]] = []
    for name, df in tables.items():
        if df is None:
            static.append((f"{name}:exists", False, "table not found"))
            static.append((f"{name}:non_empty", False, "table not found"))
            static.append((f"{name}:columns", False, "table not found"))
            continue
        static.append((f"{name}:exists", True, "found"))
        have = {c.lower() for c in df.columns}
        missing = [c for c in required.get(name, []) if c.lower() not in have]
        static.append((f"{name}:columns", not missing,
                       "missing: " + ", ".join(missing) if missing else "all documented columns present"))
        count = df.agg(F.count(F.lit(1)).alias("n"))
        rows.append(count.select(
            F.lit(f"{name}:non_empty").alias("check_name"),
            (F.col("n") > 0).alias("passed"),
            F.concat(F.lit("rows: "), F.col("n").cast("string")).alias("detail"),
        ))
    for name, df in governed.items():
        if df is None:
            static.append((f"{name}:no_pii", False, "its tables were not found"))
            continue
        leaked = [c for c in df.columns if c.lower() in {p.lower() for p in personal}]
        static.append((f"{name}:no_pii", not leaked,
                       "leaked: " + ", ".join(leaked) if leaked else "no personal columns"))
    out = spark.createDataFrame(static, CHECK_SCHEMA)
    for r in rows:
        out = out.unionByName(r.to(CHECK_SCHEMA))
    return out
