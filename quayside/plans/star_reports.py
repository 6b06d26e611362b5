"""Star-schema reports: loads, dimensions, rejects, rule checks and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import star
from quayside.operators.revenue import category_revenue, known_product_items
from quayside.plans import star_load
from quayside.session import work_dir
from quayside.sources.tables import current_snapshot, read_table

REFRESH_CUTOFF = "2026-07-18 00:00:00"

_CUR = "SELECT * FROM {t} WHERE dt = (SELECT max(dt) FROM {t})"
_KNOWN_FACT = """
SELECT i.* FROM raw_order_items i
WHERE i.product_id IN (SELECT product_id FROM raw_products
                       WHERE dt = (SELECT max(dt) FROM raw_products))"""

DIM_CUSTOMER_SQL = f"""
WITH d AS (SELECT DISTINCT customer_id, customer_name, email, country
           FROM ({_CUR.format(t='raw_customers')})),
k AS (SELECT customer_id FROM d WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) = 1)
SELECT customer_id, customer_name, email, NULL::VARCHAR AS city, NULL::VARCHAR AS state, country
FROM d WHERE customer_id IN (SELECT customer_id FROM k)
"""

DIM_PRODUCT_SQL = f"""
WITH d AS (SELECT DISTINCT product_id, product_name, category, unit_price, active_flag
           FROM ({_CUR.format(t='raw_products')})),
k AS (SELECT product_id FROM d WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) = 1)
SELECT product_id, product_name, category, CAST(unit_price AS DECIMAL(10,2)) AS unit_price,
       active_flag
FROM d WHERE product_id IN (SELECT product_id FROM k)
"""

FACT_ORDER_ITEMS_SQL = f"""
SELECT product_id, order_id, CAST(quantity AS INTEGER) AS quantity, unit_price, line_total,
       discount_code, dt FROM ({_KNOWN_FACT})
"""

DIM_DATE_SQL = f"""
SELECT DISTINCT dt AS date_key, year(dt)::INTEGER AS year, month(dt)::INTEGER AS month,
       day(dt)::INTEGER AS day, quarter(dt)::INTEGER AS quarter
FROM ({_KNOWN_FACT}) WHERE dt IS NOT NULL
"""

LOAD_STAR_SCHEMA_SQL = f"""
SELECT 'dim_customer' AS table_name, (SELECT count(*) FROM ({DIM_CUSTOMER_SQL}))::BIGINT AS row_count
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM ({DIM_PRODUCT_SQL}))::BIGINT
UNION ALL SELECT 'fact_order_items', (SELECT count(*) FROM ({_KNOWN_FACT}))::BIGINT
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM ({DIM_DATE_SQL}))::BIGINT
"""

REVENUE_VIEW_SQL = f"""
SELECT f.dt AS date_key, p.category, count(DISTINCT f.order_id)::BIGINT AS total_orders,
       sum(f.quantity)::BIGINT AS total_quantity,
       sum(CAST(f.line_total AS DECIMAL(18,2)))::DOUBLE AS revenue
FROM ({_KNOWN_FACT}) f JOIN ({DIM_PRODUCT_SQL}) p ON f.product_id = p.product_id
GROUP BY 1, 2
"""

CATEGORY_REVENUE_SQL = f"""
SELECT p.category, sum(CAST(f.line_total AS DECIMAL(18,2)))::DOUBLE AS revenue
FROM ({_KNOWN_FACT}) f JOIN ({DIM_PRODUCT_SQL}) p ON f.product_id = p.product_id
GROUP BY 1
"""


def _rejects_sql(t: str, key: str, cols: str, dim: str) -> str:
    return f"""
SELECT '{dim}' AS dimension, {key} AS key_value,
       CASE WHEN {key} IS NULL THEN 'null_key' ELSE 'conflicting_rows' END AS reason,
       count(*)::BIGINT AS versions
FROM (SELECT DISTINCT {cols} FROM ({_CUR.format(t=t)}))
GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"""


DIMENSION_REJECTS_SQL = (
    _rejects_sql("raw_customers", "customer_id", "customer_id, customer_name, email, country",
                 "dim_customer")
    + "\nUNION ALL" +
    _rejects_sql("raw_products", "product_id",
                 "product_id, product_name, category, unit_price, active_flag", "dim_product"))


def _count_sql(target: str, src: str, column: str, rule: str, cond: str) -> str:
    return (f"SELECT '{target}' AS target_table, '{column}' AS column_name, '{rule}' AS rule, "
            f"count(*) FILTER (WHERE {cond})::BIGINT AS violations FROM ({src})")


_C, _P = _CUR.format(t="raw_customers"), _CUR.format(t="raw_products")
SCHEMA_VIOLATIONS_SQL = "\nUNION ALL ".join([
    _count_sql("dim_customer", _C, "customer_id", "not_null", "customer_id IS NULL"),
    _count_sql("dim_customer", _C, "customer_id", "max_length", "length(customer_id) > 50"),
    _count_sql("dim_customer", _C, "customer_name", "max_length",
               "length(customer_name) > 200"),
    _count_sql("dim_customer", _C, "email", "max_length", "length(email) > 200"),
    _count_sql("dim_customer", _C, "country", "max_length", "length(country) > 100"),
    _count_sql("dim_product", _P, "product_id", "not_null", "product_id IS NULL"),
    _count_sql("dim_product", _P, "product_id", "max_length", "length(product_id) > 50"),
    _count_sql("dim_product", _P, "product_name", "max_length", "length(product_name) > 200"),
    _count_sql("dim_product", _P, "category", "max_length", "length(category) > 100"),
    _count_sql("dim_product", _P, "unit_price", "numeric_range",
               "abs(round(unit_price, 2)) >= 100000000"),
    _count_sql("fact_order_items", "SELECT * FROM raw_order_items", "product_id", "max_length",
               "length(product_id) > 50"),
    _count_sql("fact_order_items", "SELECT * FROM raw_order_items", "order_id", "max_length",
               "length(order_id) > 50"),
    _count_sql("fact_order_items", "SELECT * FROM raw_order_items", "discount_code",
               "max_length", "length(discount_code) > 100"),
    _count_sql("fact_order_items", "SELECT * FROM raw_order_items", "quantity",
               "numeric_range", "quantity NOT BETWEEN -2147483648 AND 2147483647"),
])


def _raw(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, "raw_customers"),
            read_table(spark, tables_dir, "raw_products"),
            read_table(spark, tables_dir, "raw_order_items"))


def load_star_schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the four star tables and report each one's row count."""
    customers, products, items = _raw(spark, tables_dir)
    names = star_load.load_star(spark, customers, products, items, work_dir(spark, "star"))
    # A copy of the product dimension, not a table of the schema.
    names.pop(star_load.PRODUCT_SLICES)
    return star_load.table_row_counts(spark, names)


def _load_one(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    customers, products, items = _raw(spark, tables_dir)
    root = work_dir(spark, "star")
    tables = star_load.build_star(customers, products, items)
    table = star_load.write_star_table(spark, name, tables[name], root)
    if name.startswith("dim_"):
        star_load.rejected_keys(customers, products).write.mode("overwrite") \
            .parquet(f"{root}/rejects")
    return spark.table(table)


def load_dim_customer_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored customer dimension."""
    return _load_one(spark, tables_dir, "dim_customer")


def load_dim_product_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored product dimension."""
    return _load_one(spark, tables_dir, "dim_product")


def load_fact_order_items_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored order-items fact."""
    return _load_one(spark, tables_dir, "fact_order_items").drop("slice")


def build_dim_date_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date dimension of the landing dates present in the fact."""
    customers, products, items = _raw(spark, tables_dir)
    return star.dim_date(known_product_items(items, products))


def dimension_rejects_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys left out of the customer and product dimensions."""
    customers, products, _ = _raw(spark, tables_dir)
    return star_load.rejected_keys(customers, products)


def schema_violations_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each warehouse column rule, per target table."""
    customers, products, items = _raw(spark, tables_dir)
    return (star.violation_counts(current_snapshot(customers), "dim_customer", star.DIM_CUSTOMER)
            .unionByName(star.violation_counts(current_snapshot(products), "dim_product",
                                               star.DIM_PRODUCT))
            .unionByName(star.violation_counts(items, "fact_order_items",
                                               star.FACT_ORDER_ITEMS)))


def category_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per category over the fact joined to the product dimension."""
    customers, products, items = _raw(spark, tables_dir)
    fact = known_product_items(items, products)
    return category_revenue(fact, star.dim_product(products))


def create_revenue_view_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store daily category revenue over the star join and read it back."""
    customers, products, items = _raw(spark, tables_dir)
    fact = star.fact_order_items(known_product_items(items, products))
    table = star_load.create_revenue_view(spark, fact, star.dim_product(products),
                                          star.dim_date(fact), work_dir(spark, "star"))
    return star_load.read_revenue_view(spark, table)


def refresh_revenue_view_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the summary from order-item files that arrived before the
    cut-off, then refresh only the dates that later files touched."""
    customers, products, items = _raw(spark, tables_dir)
    files = read_table(spark, tables_dir, "landed_files").where(
        F.col("dataset") == "order_items")
    cutoff = F.lit(REFRESH_CUTOFF).cast("timestamp_ntz")
    early = files.where(F.col("arrived_at") < cutoff).select("file_id")
    late = files.where(F.col("arrived_at") >= cutoff).select("dt")
    dim_p = star.dim_product(products)
    all_fact = star.fact_order_items(
        known_product_items(items, products).join(files.select("file_id"), "file_id",
                                                  "left_semi"))
    early_fact = star.fact_order_items(
        known_product_items(items.join(early, "file_id", "left_semi"), products))
    root = work_dir(spark, "star")
    table = star_load.create_revenue_view(spark, early_fact, dim_p, star.dim_date(early_fact),
                                          root)
    star_load.refresh_revenue_view(spark, table, all_fact, dim_p, late)
    return star_load.read_revenue_view(spark, table)


def bucketed_fact_product_join_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category revenue over fact and product tables stored bucketed alike by
    product and slice; the join is a sort-merge join on the stored buckets, so no
    rows move between workers for it, and a best-seller's lines are in several."""
    customers, products, items = _raw(spark, tables_dir)
    root = work_dir(spark, "star")
    tables = star_load.build_star(customers, products, items)
    fact = star_load.write_star_table(spark, "fact_order_items", tables["fact_order_items"], root)
    dim = star_load.write_star_table(spark, star_load.PRODUCT_SLICES, tables["dim_product"], root)
    return bucketed_category_revenue(spark, fact, dim)


def bucketed_category_revenue(spark: SparkSession, fact_table: str,
                              dim_table: str) -> DataFrame:
    """Category revenue over two stored tables bucketed by product and slice."""
    fact = spark.table(fact_table)
    dim = spark.table(dim_table).hint("merge")
    return category_revenue(fact, dim, star_load.SLICE_KEYS)


CUSTOMER_EMAIL_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT dt, customer_id, customer_name, email, country FROM raw_customers),
s AS (SELECT dt, customer_id, any_value(email) AS email FROM v WHERE customer_id IS NOT NULL
      GROUP BY 1, 2 HAVING count(*) = 1),
d AS (SELECT dt, lag(dt) OVER (ORDER BY dt) AS previous_dt FROM (SELECT DISTINCT dt FROM raw_customers))
SELECT c.customer_id, d.previous_dt, c.dt, p.email AS previous_email, c.email
FROM s c JOIN d ON d.dt = c.dt
JOIN s p ON p.customer_id = c.customer_id AND p.dt = d.previous_dt
WHERE c.email IS DISTINCT FROM p.email
"""


def customer_email_changes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose email changed from one snapshot to the next."""
    customers = read_table(spark, tables_dir, "raw_customers")
    return star.attribute_changes(customers, "customer_id", star.CUSTOMER_COLUMNS, "email")


PRODUCT_HISTORY_SQL = """
WITH d AS (SELECT dt, row_number() OVER (ORDER BY dt) AS no, lead(dt) OVER (ORDER BY dt) AS next_dt
           FROM (SELECT DISTINCT dt FROM raw_products)),
r AS (SELECT DISTINCT dt, product_id, product_name, category, unit_price, active_flag
      FROM raw_products WHERE product_id IS NOT NULL),
s AS (SELECT r.*, {'n': product_name, 'c': category, 'p': unit_price, 'a': active_flag}::VARCHAR AS v,
             count(*) OVER (PARTITION BY dt, product_id) AS k FROM r),
t AS (SELECT s.*, d.no, d.next_dt, lag(d.no) OVER w AS before, lag(v) OVER w AS old
      FROM s JOIN d USING (dt) WHERE k = 1 WINDOW w AS (PARTITION BY product_id ORDER BY d.no)),
u AS (SELECT *, sum(CASE WHEN before = no - 1 AND old = v THEN 0 ELSE 1 END)
                OVER (PARTITION BY product_id ORDER BY no) AS version FROM t)
SELECT product_id, arg_max({'x': product_name}, no).x AS product_name,
       arg_max({'x': category}, no).x AS category,
       arg_max({'x': unit_price}, no).x::DECIMAL(10,2) AS unit_price,
       arg_max({'x': active_flag}, no).x AS active_flag, min(dt) AS valid_from,
       arg_max({'x': next_dt}, no).x AS valid_to, arg_max({'x': next_dt}, no).x IS NULL AS is_current
FROM u GROUP BY product_id, version
"""


def load_product_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product dimension with history: the earlier snapshots, then the latest one."""
    products = read_table(spark, tables_dir, "raw_products")
    root = f"{work_dir(spark, 'star')}/dim_product_history"
    latest = products.select(F.max("dt")).scalar()
    star_load.load_product_history(spark, products.where(F.col("dt") < latest), root)
    star_load.load_product_history(spark, products, root)
    return star_load.read_product_history(spark, root)
