"""Named tables of the lake and the current-snapshot rule.

The lake's tables are Parquet datasets kept under one folder, one dataset
per table name.  ``read_table`` reads one by name; callers select columns and
filter, and Catalyst pushes both into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_TABLES = ("raw_customers", "raw_products", "raw_orders", "raw_order_items", "raw_clickstream")

# Columns each raw dataset carries in its files (partition and file ids excluded).
RAW_FIELDS = {
    "customers": ["customer_id", "customer_name", "email", "country"],
    "products": ["product_id", "product_name", "category", "unit_price", "active_flag"],
    "orders": ["order_id", "customer_id", "order_ts", "store_region", "status", "discount_code"],
    "order_items": ["order_id", "product_id", "quantity", "unit_price", "line_total",
                    "discount_code"],
    "clickstream": ["session_id", "customer_id", "event_timestamp", "event_type", "page_url",
                    "device_type"],
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table from a folder of Parquet datasets."""
    return spark.read.parquet(table_path(tables_dir, name))


def small_table(spark: SparkSession, rows: Iterable[tuple], schema: T.StructType | str) -> DataFrame:
    """A table of the few ``rows`` that a job holds, such as an entry of its log.

    As an Arrow table they become part of the plan.  From a list of rows Spark would
    start a Python worker for every such table, which takes longer than to store it.
    """
    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = list(zip(*rows)) or [()] * len(fields)
    return spark.createDataFrame(
        pa.table([pa.array(column) for column in columns], names=fields.names), fields)


def current_snapshot(df: DataFrame, date_col: str = "dt") -> DataFrame:
    """Rows of the latest snapshot: those whose ``date_col`` equals the table's
    greatest value.  The greatest value is a scalar subquery, so on a table
    partitioned by the date it becomes a partition filter.
    """
    latest = df.select(F.max(date_col)).scalar()
    return df.where(F.col(date_col) == latest)
