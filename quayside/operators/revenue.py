"""Revenue aggregates over order lines and products.

Joins here are plain equi-joins on ``product_id``; no broadcast is forced.
The product side is a de-duplicated projection of one snapshot, so Catalyst
(statically, from file sizes) or adaptive execution (at run time, from the
shuffled size) turns the join into a broadcast hash join when that side is
under ``spark.sql.autoBroadcastJoinThreshold`` and keeps a sort-merge join
otherwise.  A hot product on the line side is split by adaptive skew-join
handling; the aggregates combine map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import cents, money_sum
from quayside.operators.ordering import number_rows
from quayside.sources.tables import current_snapshot


def current_product_ids(products: DataFrame) -> DataFrame:
    """Distinct non-null ``product_id`` of the current product snapshot."""
    return (current_snapshot(products).select("product_id")
            .where(F.col("product_id").isNotNull()).distinct())


def current_product_categories(products: DataFrame) -> DataFrame:
    """Distinct (product_id, category) pairs of the current snapshot."""
    return (current_snapshot(products).select("product_id", "category")
            .where(F.col("product_id").isNotNull()).distinct())


def known_product_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines whose product_id exactly equals a current product id.

    A semi join: copies of a line are kept and never multiplied.
    """
    return items.join(current_product_ids(products), "product_id", "left_semi") \
        .select(*items.columns)


def unknown_product_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with a null product_id or one no current product has."""
    return items.join(current_product_ids(products), "product_id", "left_anti") \
        .select(*items.columns)


def enrich_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with product name, category, list price and active flag.

    Lines without a current product drop out; a product with several distinct
    rows yields one line per version.
    """
    versions = (current_snapshot(products)
                .where(F.col("product_id").isNotNull())
                .select("product_id", "product_name", "category",
                        F.col("unit_price").alias("list_price"), "active_flag")
                .distinct())
    return items.join(versions, "product_id", "inner").select(
        *items.columns, "product_name", "category", "list_price", "active_flag")


def revenue_measures(order_col: str = "order_id", qty_col: str = "quantity",
                     total_col: str = "line_total", revenue_name: str = "total_revenue"):
    """Distinct orders, units and exact revenue of a group of order lines."""
    return [
        F.countDistinct(order_col).alias("total_orders"),
        F.sum(qty_col).cast("bigint").alias("total_quantity"),
        money_sum(total_col).alias(revenue_name),
    ]


def daily_category_revenue(items: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and revenue per landing date and product category.

    Lines join every distinct (product_id, category) of the current product
    snapshot; categories are compared as exact text and null is a group.
    """
    lines = items.select("dt", "product_id", "order_id", "quantity", "line_total")
    joined = lines.join(current_product_categories(products), "product_id", "inner")
    return (joined.groupBy(F.col("dt").alias("order_date"), "category")
            .agg(*revenue_measures()))


def category_revenue(fact: DataFrame, dim_product: DataFrame,
                     on: tuple[str, ...] = ("product_id",)) -> DataFrame:
    """Revenue per category over the fact joined to the product dimension."""
    joined = fact.select(*on, "line_total").join(
        dim_product.select(*on, "category"), [*on], "inner")
    return joined.groupBy("category").agg(money_sum("line_total").alias("revenue"))


def top_categories(items: DataFrame, products: DataFrame, k: int | None = None) -> DataFrame:
    """Categories ranked by revenue over all lines with a known, non-null category.

    Ranks are positions in a range-partitioned sort of the aggregated
    categories (no single-partition window); the optional ``k`` keeps the
    best ``k``.
    """
    cats = current_product_categories(products).where(F.col("category").isNotNull())
    revenue = (items.select("product_id", "line_total").join(cats, "product_id", "inner")
               .groupBy("category").agg(money_sum("line_total").alias("revenue")))
    order = [F.col("revenue").desc_nulls_last(), F.col("category").asc()]
    ranked = number_rows(revenue, order, "rank").withColumn("rank", F.col("rank").cast("int"))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select("category", "revenue", "rank")


def latest_order_status(orders: DataFrame) -> DataFrame:
    """One row per non-null order_id with the status of its latest landed row
    (a correction landing later wins), lower-cased and trimmed.  Rows landed on
    the same date are ordered by their status text, so the choice is
    deterministic.  Combined map-side: a busy order id never sits in one task.
    """
    status = F.lower(F.trim(F.col("status")))
    latest = (orders.where(F.col("order_id").isNotNull())
              .groupBy("order_id")
              .agg(F.max(F.struct(F.col("dt"), F.coalesce(status, F.lit("")).alias("s"),
                                  status.isNull().alias("missing"))).alias("last")))
    return latest.select(
        "order_id",
        F.when(F.col("last.missing"), F.lit(None).cast("string"))
         .otherwise(F.col("last.s")).alias("order_status"))


def revenue_by_status(items: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Daily category revenue split by the order's latest status.

    Lines pair with current product categories as in the daily revenue;
    a line whose order has no row, or whose latest status is null, counts
    under ``unknown``.
    """
    lines = items.select("dt", "product_id", "order_id", "quantity", "line_total")
    joined = (lines.join(current_product_categories(products), "product_id", "inner")
              .join(latest_order_status(orders), "order_id", "left")
              .withColumn("order_status",
                          F.coalesce(F.col("order_status"), F.lit("unknown"))))
    return (joined.groupBy(F.col("dt").alias("order_date"), "category", "order_status")
            .agg(*revenue_measures()))


def revenue_by_catalog_status(items: DataFrame, products: DataFrame) -> DataFrame:
    """Lines and revenue per landing date and catalog status of the product.

    Every line counts once: the left join keeps lines without a current
    product as ``unknown``, and each product has one row.  A product is
    ``active`` if any of its rows says so, else ``inactive`` if any says that,
    else ``unflagged``.
    """
    active = F.col("active_flag")
    status = (current_snapshot(products).where(F.col("product_id").isNotNull())
              .groupBy("product_id").agg(
                  F.when(F.bool_or(active), "active").when(F.bool_or(~active), "inactive")
                  .otherwise("unflagged").alias("catalog_status")))
    return (items.select("dt", "product_id", "line_total").join(status, "product_id", "left")
            .groupBy(F.col("dt").alias("order_date"),
                     F.coalesce("catalog_status", F.lit("unknown")).alias("catalog_status"))
            .agg(F.count(F.lit(1)).alias("line_count"), money_sum("line_total").alias("revenue")))


def customer_value(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, revenue and last order date of every ordering customer.

    An order counts once for each customer its header rows name, however often
    it landed.  Lines are summed per order before they meet the headers.
    """
    per_order = (items.where(F.col("order_id").isNotNull()).groupBy("order_id")
                 .agg(F.sum(cents("line_total")).alias("_cents")))
    headers = (orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "order_id")
               .agg(F.max("dt").alias("dt")))
    known = (current_snapshot(customers).select("customer_id")
             .where(F.col("customer_id").isNotNull()).distinct()
             .withColumn("known_customer", F.lit(True)))
    return (headers.join(per_order, "order_id", "left").groupBy("customer_id")
            .agg(F.count("order_id").alias("orders"),
                 (F.sum("_cents") / F.lit(100.0)).cast("double").alias("revenue"),
                 F.max("dt").alias("last_order_dt"))
            .join(known, "customer_id", "left")
            .withColumn("known_customer", F.coalesce("known_customer", F.lit(False))))
