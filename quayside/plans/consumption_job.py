"""The curated-to-consumption job: daily category revenue by order date.

The job recomputes the whole summary from the curated order lines and the
current product snapshot and replaces the stored table (a static overwrite),
so a rerun never appends and a date that lost all its rows disappears.  For
runs that only add files, ``RevenueRefreshJob`` in ``quayside.streaming``
recomputes just the dates the new files touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quayside.operators.revenue import daily_category_revenue, known_product_items
from quayside.session import work_dir
from quayside.sources.tables import read_table

SUMMARY_SCHEMA = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("total_orders", T.LongType()),
    T.StructField("total_quantity", T.LongType()),
    T.StructField("total_revenue", T.DoubleType()),
    T.StructField("order_date", T.DateType()),
])


def run_consumption_job(curated_items: DataFrame, products: DataFrame, out_path: str) -> None:
    """Write daily category revenue partitioned by ``order_date``, replacing
    the previous contents."""
    summary = daily_category_revenue(curated_items, products)
    (summary.select(*SUMMARY_SCHEMA.fieldNames())
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("order_date").parquet(out_path))


def read_consumption(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(out_path).select(
        "order_date", "category", "total_orders", "total_quantity", "total_revenue")


def consumption_revenue_job_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the job over the curated order lines (lines whose product exists
    in the current snapshot) and read the stored table back."""
    items = read_table(spark, tables_dir, "raw_order_items")
    products = read_table(spark, tables_dir, "raw_products")
    out = f"{work_dir(spark, 'consumption')}/daily_category_revenue"
    run_consumption_job(known_product_items(items, products), products, out)
    return read_consumption(spark, out)
