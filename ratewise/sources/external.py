"""Reading ERP tables in place from an external relational database over JDBC.

Each table is read in parallel partitions over a numeric column's range, so
the database serves several range scans at once and filters and projections
that Spark pushes down run inside the database.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class JdbcTable:
    """One external table and how to split its scan."""

    table: str
    partition_column: str | None = None
    lower_bound: int | None = None
    upper_bound: int | None = None
    num_partitions: int = 8


# Typed projections of the four ERP tables, as the finance jobs read them.
ERP_COLUMNS = {
    "erp_accounts": {
        "customer_id": "bigint", "erp_account_id": "string", "account_type": "string", "credit_rating": "string",
        "payment_terms_days": "int", "account_status": "string", "ar_balance_usd": "double",
        "overdue_balance_usd": "double", "lifetime_value_usd": "double", "erp_region": "string",
        "erp_segment": "string", "erp_source_system": "string", "ingested_at": "timestamp",
    },
    "erp_orders": {
        "customer_id": "bigint", "order_month": "string", "erp_order_id": "string",
        "recognized_revenue_usd": "double", "order_type": "string", "revenue_category": "string",
        "collection_status": "string", "ingested_at": "timestamp",
    },
    "procurement_costs": {
        "cost_month": "string", "cost_category": "string", "po_number": "string", "vendor_name": "string",
        "cost_usd": "double", "cost_type": "string", "approval_status": "string", "ingested_at": "timestamp",
    },
    "fx_rates": {
        "rate_date": "date", "from_currency": "string", "to_currency": "string", "exchange_rate": "double",
        "rate_source": "string", "ingested_at": "timestamp",
    },
}


def read_external(spark: SparkSession, url: str, spec: JdbcTable, properties: Mapping[str, str]) -> DataFrame:
    """One external table, split into range partitions when a partition column is given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", spec.table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if spec.partition_column is not None:
        reader = (
            reader.option("partitionColumn", spec.partition_column)
            .option("lowerBound", str(spec.lower_bound))
            .option("upperBound", str(spec.upper_bound))
            .option("numPartitions", str(spec.num_partitions))
        )
    return reader.load()


def conform_erp(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Typed views of the four ERP tables, hiding whether they come from files or a database.

    Each table is projected to its documented columns and types and registered as a
    temporary view of the same name.
    """
    views = {}
    for name, columns in ERP_COLUMNS.items():
        typed = tables[name].select(*[F.col(c).cast(t).alias(c) for c, t in columns.items()])
        typed.createOrReplaceTempView(name)
        views[name] = typed
    return views


def read_external_erp(spark: SparkSession, url: str, specs: Mapping[str, JdbcTable],
                      properties: Mapping[str, str]) -> dict[str, DataFrame]:
    """The four ERP tables read in place over JDBC and registered as typed temporary views."""
    return conform_erp({name: read_external(spark, url, specs[name], properties) for name in ERP_COLUMNS})
