"""Revenue reports over the raw order lines and the current product snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import revenue
from quayside.sources.tables import read_table

# Expected result of daily_category_revenue_report, written for DuckDB over
# the same tables: used by the tests as an independent statement of the query.
DAILY_CATEGORY_REVENUE_SQL = """
WITH cur AS (
  SELECT DISTINCT product_id, category FROM raw_products
  WHERE dt = (SELECT max(dt) FROM raw_products) AND product_id IS NOT NULL)
SELECT i.dt AS order_date, c.category,
       count(DISTINCT i.order_id)::BIGINT AS total_orders,
       sum(i.quantity)::BIGINT AS total_quantity,
       sum(CAST(i.line_total AS DECIMAL(18,2)))::DOUBLE AS total_revenue
FROM raw_order_items i JOIN cur c ON i.product_id = c.product_id
GROUP BY 1, 2
"""

ENRICHED_ORDER_ITEMS_SQL = """
WITH cur AS (
  SELECT DISTINCT product_id, product_name, category, unit_price AS list_price, active_flag
  FROM raw_products WHERE dt = (SELECT max(dt) FROM raw_products) AND product_id IS NOT NULL)
SELECT i.order_id, i.product_id, i.quantity, i.unit_price, i.line_total, i.discount_code,
       i.dt, i.file_id, c.product_name, c.category, c.list_price, c.active_flag
FROM raw_order_items i JOIN cur c ON i.product_id = c.product_id
"""

TOP_CATEGORIES_SQL = """
WITH cur AS (
  SELECT DISTINCT product_id, category FROM raw_products
  WHERE dt = (SELECT max(dt) FROM raw_products) AND product_id IS NOT NULL),
rev AS (
  SELECT c.category, sum(CAST(i.line_total AS DECIMAL(18,2)))::DOUBLE AS revenue
  FROM raw_order_items i JOIN cur c ON i.product_id = c.product_id
  WHERE c.category IS NOT NULL GROUP BY 1)
SELECT category, revenue,
       CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, category ASC) AS INTEGER) AS rank
FROM rev
"""


def daily_category_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, units and revenue per landing date and category (the flagship)."""
    items = read_table(spark, tables_dir, "raw_order_items")
    products = read_table(spark, tables_dir, "raw_products")
    return revenue.daily_category_revenue(items, products)


def enriched_order_items_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with their current product's attributes."""
    items = read_table(spark, tables_dir, "raw_order_items")
    products = read_table(spark, tables_dir, "raw_products")
    return revenue.enrich_items(items, products)


def top_categories_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories ranked by revenue, lines without a known category dropped."""
    items = read_table(spark, tables_dir, "raw_order_items")
    products = read_table(spark, tables_dir, "raw_products")
    return revenue.top_categories(items, products)


NET_REVENUE_BY_CATEGORY_SQL = """
WITH cur AS (
  SELECT DISTINCT product_id, category FROM raw_products
  WHERE dt = (SELECT max(dt) FROM raw_products) AND product_id IS NOT NULL),
o AS (
  SELECT order_id,
         max({'dt': dt, 's': coalesce(lower(trim(status)), ''), 'm': status IS NULL}) AS last
  FROM raw_orders WHERE order_id IS NOT NULL GROUP BY 1),
st AS (SELECT order_id, CASE WHEN last.m THEN NULL ELSE last.s END AS order_status FROM o)
SELECT i.dt AS order_date, c.category, coalesce(st.order_status, 'unknown') AS order_status,
       count(DISTINCT i.order_id)::BIGINT AS total_orders,
       sum(i.quantity)::BIGINT AS total_quantity,
       sum(CAST(i.line_total AS DECIMAL(18,2)))::DOUBLE AS total_revenue
FROM raw_order_items i JOIN cur c ON i.product_id = c.product_id
LEFT JOIN st ON st.order_id = i.order_id
GROUP BY 1, 2, 3
"""


def net_revenue_by_category_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily category revenue split by order status (completed, returned,
    cancelled, ...), so revenue net of returns and cancellations can be read
    off directly."""
    items = read_table(spark, tables_dir, "raw_order_items")
    products = read_table(spark, tables_dir, "raw_products")
    orders = read_table(spark, tables_dir, "raw_orders")
    return revenue.revenue_by_status(items, products, orders)


REVENUE_BY_CATALOG_STATUS_SQL = """
WITH p AS (
  SELECT product_id, CASE WHEN bool_or(active_flag) THEN 'active'
                          WHEN bool_or(NOT active_flag) THEN 'inactive' ELSE 'unflagged' END AS s
  FROM raw_products WHERE dt = (SELECT max(dt) FROM raw_products) AND product_id IS NOT NULL
  GROUP BY 1)
SELECT i.dt AS order_date, coalesce(p.s, 'unknown') AS catalog_status,
       count(*)::BIGINT AS line_count, sum(CAST(i.line_total AS DECIMAL(18,2)))::DOUBLE AS revenue
FROM raw_order_items i LEFT JOIN p ON p.product_id = i.product_id GROUP BY 1, 2
"""

CUSTOMER_VALUE_SQL = """
WITH o AS (SELECT DISTINCT customer_id, order_id FROM raw_orders
           WHERE customer_id IS NOT NULL AND order_id IS NOT NULL),
v AS (SELECT o.customer_id, count(DISTINCT o.order_id)::BIGINT AS orders,
             sum(CAST(i.line_total AS DECIMAL(18,2)))::DOUBLE AS revenue
      FROM o LEFT JOIN raw_order_items i ON i.order_id = o.order_id GROUP BY 1),
c AS (SELECT customer_id, max(dt) AS last_order_dt FROM raw_orders
      WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT c.customer_id, coalesce(v.orders, 0) AS orders, v.revenue, c.last_order_dt,
       EXISTS (SELECT 1 FROM raw_customers r WHERE r.customer_id = c.customer_id
               AND r.dt = (SELECT max(dt) FROM raw_customers)) AS known_customer
FROM c LEFT JOIN v ON v.customer_id = c.customer_id
"""


def revenue_by_catalog_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per landing date of active, inactive and unknown products,
    which shows what reports by category leave out."""
    return revenue.revenue_by_catalog_status(read_table(spark, tables_dir, "raw_order_items"),
                                             read_table(spark, tables_dir, "raw_products"))


def customer_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, revenue and last order date of every customer, to rank them."""
    return revenue.customer_value(read_table(spark, tables_dir, "raw_orders"),
                                  read_table(spark, tables_dir, "raw_order_items"),
                                  read_table(spark, tables_dir, "raw_customers"))
