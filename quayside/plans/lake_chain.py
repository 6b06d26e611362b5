"""The whole lake as one chain, from the landed raw zone to the warehouse.

Each job reads only what the one before wrote: the quality job the raw zone,
the consumption revenue and the star schema the curated zone, and the stored
revenue view the star tables.  Every output is replaced, so a second run
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans import consumption_job, quality_job, star_load
from quayside.sources.files import ORDER_ITEM_FIELDS, scan_raw


def run_lake(spark: SparkSession, raw_root: str, dq_rules: DataFrame, out_root: str) -> DataFrame:
    """Run all jobs and return the revenue of the consumption zone beside the warehouse's.

    The two differ where a product has conflicting rows: consumption counts
    each of its categories, the warehouse leaves the product out.
    """
    raw = {name: scan_raw(spark, raw_root, name)
           for name in ("orders", "order_items", "customers", "products")}
    zones = quality_job.QualityOutputs(f"{out_root}/lake")
    quality_job.run_quality_job(
        spark, orders=raw["orders"], items=raw["order_items"], customers=raw["customers"],
        products=raw["products"], dq_rules=dq_rules, out_root=zones.root)
    items = quality_job.read_zone(spark, zones.root, "order_items", ORDER_ITEM_FIELDS,
                                  "curated").drop("zone")
    customers = spark.read.parquet(zones.zone("curated", "customers"))
    products = spark.read.parquet(zones.zone("curated", "products"))

    revenue_path = f"{out_root}/consumption/daily_category_revenue"
    consumption_job.run_consumption_job(items, products, revenue_path)

    star_root = f"{out_root}/star"
    names = star_load.load_star(spark, customers, products, items, star_root)
    view = star_load.create_revenue_view(
        spark, spark.table(names["fact_order_items"]), spark.table(names[star_load.PRODUCT_SLICES]),
        spark.table(names["dim_date"]), star_root, on=star_load.SLICE_KEYS)
    return compare_revenue(consumption_job.read_consumption(spark, revenue_path),
                           star_load.read_revenue_view(spark, view))


def compare_revenue(consumption: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Consumption revenue with ``warehouse_revenue`` of the same date and category."""
    stored = warehouse.select(F.col("date_key"), F.col("category").alias("_category"),
                              F.col("revenue").alias("warehouse_revenue"))
    return consumption.join(
        stored, (F.col("order_date") == F.col("date_key"))
        & F.col("category").eqNullSafe(F.col("_category")), "left").drop("date_key", "_category")
