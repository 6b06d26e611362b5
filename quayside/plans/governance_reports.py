"""Governed reads of the customer dimension and tag-based column access."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.operators import governance, star
from quayside.session import work_dir
from quayside.sources.tables import read_table

STAR_SCHEMA = "retail_star"
PREVIEW_ROWS = 10

# Lake tables that carry sensitivity tags, mapped to the raw tables whose
# columns they expose.
TAGGED_SOURCES = {"customers": "raw_customers", "orders": "raw_orders",
                  "order_items": "raw_order_items", "clickstream": "raw_clickstream"}

_DIM_CUSTOMER_SQL = """
WITH cur AS (SELECT * FROM raw_customers WHERE dt = (SELECT max(dt) FROM raw_customers)),
d AS (SELECT DISTINCT customer_id, customer_name, email, country FROM cur),
k AS (SELECT customer_id FROM d WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) = 1)
SELECT * FROM d WHERE customer_id IN (SELECT customer_id FROM k)"""

_READERS_SQL = """
WITH m AS (SELECT grantee AS user_name, object_name AS role FROM access_grants
           WHERE privilege = 'MEMBER' AND object_type = 'role'),
u AS (SELECT DISTINCT grantee AS user_name FROM access_grants WHERE grantee_type = 'user'),
ok AS (
  SELECT u.user_name FROM u
  WHERE EXISTS (SELECT 1 FROM m JOIN access_grants g ON g.grantee = m.role
                WHERE m.user_name = u.user_name AND g.privilege = 'USAGE'
                  AND g.object_type = 'schema' AND g.object_name = 'retail_star')
    AND EXISTS (SELECT 1 FROM m JOIN access_grants g ON g.grantee = m.role
                WHERE m.user_name = u.user_name AND g.privilege = 'SELECT'
                  AND g.object_type = 'table' AND g.object_name = 'retail_star.dim_customer')),
mk AS (
  SELECT m.user_name, p.mask_value,
         row_number() OVER (PARTITION BY m.user_name
                            ORDER BY p.priority DESC, p.policy_name) AS r
  FROM m JOIN mask_policies p ON p.role_name = m.role
  WHERE p.table_name = 'dim_customer' AND p.column_name = 'email')
SELECT ok.user_name, mk.mask_value FROM ok LEFT JOIN mk ON mk.user_name = ok.user_name AND mk.r = 1
"""

GOVERNED_CUSTOMER_READ_SQL = f"""
WITH r AS ({_READERS_SQL}), d AS ({_DIM_CUSTOMER_SQL})
SELECT r.user_name, d.customer_id, d.customer_name, coalesce(r.mask_value, d.email) AS email,
       d.country
FROM r, d
"""

GOVERNED_CUSTOMER_PREVIEW_SQL = f"""
WITH r AS ({_READERS_SQL}),
d AS (SELECT *, row_number() OVER (ORDER BY customer_id) AS rk FROM ({_DIM_CUSTOMER_SQL}))
SELECT r.user_name, d.rk::INTEGER AS rank, d.customer_name,
       coalesce(r.mask_value, d.email) AS email
FROM r, d WHERE d.rk <= 10
"""

CUSTOMERS_PER_DOMAIN_SQL = f"""
WITH r AS ({_READERS_SQL}), d AS ({_DIM_CUSTOMER_SQL}),
v AS (SELECT r.user_name, coalesce(r.mask_value, d.email) AS email FROM r, d)
SELECT user_name, split_part(email, '@', -1) AS email_domain, count(*)::BIGINT AS customers
FROM v GROUP BY 1, 2
"""


def _dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.dim_customer(read_table(spark, tables_dir, "raw_customers")).select(
        "customer_id", "customer_name", "email", "country")


def _policies(spark: SparkSession, tables_dir: str):
    grants = read_table(spark, tables_dir, "access_grants")
    masks = read_table(spark, tables_dir, "mask_policies")
    return list(governance.resolve_policies(grants).values()), masks


def governed_customer_read_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every permitted user's read of the customer dimension, masks applied."""
    policies, masks = _policies(spark, tables_dir)
    return governance.governed_reads(_dim_customer(spark, tables_dir), STAR_SCHEMA,
                                     "dim_customer", policies, masks)


def governed_customer_preview_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each permitted user's first ten customers by id, masks applied.

    The ten rows are taken once (a top-k over the dimension, each task keeping
    its own ten) and then repeated per user.
    """
    top = (_dim_customer(spark, tables_dir).orderBy("customer_id").limit(PREVIEW_ROWS)
           .withColumn("rank", F.row_number().over(Window.orderBy("customer_id")).cast("int")))
    policies, masks = _policies(spark, tables_dir)
    views = governance.governed_reads(top, STAR_SCHEMA, "dim_customer", policies, masks)
    return views.select("user_name", "rank", "customer_name", "email")


def governed_sql_views_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per e-mail domain, by the same SQL on each permitted user's view."""
    path = f"{work_dir(spark, 'governed')}/dim_customer"
    _dim_customer(spark, tables_dir).write.parquet(path)
    policies, masks = _policies(spark, tables_dir)
    reports = []
    for policy in policies:
        if policy.may_read(STAR_SCHEMA, "dim_customer"):
            view = governance.create_user_view(spark.read.parquet(path), STAR_SCHEMA,
                                               "dim_customer", policy, masks)
            reports.append(spark.sql(
                f"SELECT :user AS user_name, substring_index(email, '@', -1) AS email_domain, "
                f"count(*) AS customers FROM {view} GROUP BY 2", args={"user": policy.user}))
    if not reports:
        return spark.createDataFrame([], "user_name string, email_domain string, customers bigint")
    return reduce(DataFrame.unionByName, reports)


def governed_visible_columns_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and tagged table, the columns a SELECT * returns."""
    grants = read_table(spark, tables_dir, "access_grants")
    tags = read_table(spark, tables_dir, "column_tags")
    tables = {name: read_table(spark, tables_dir, raw) for name, raw in TAGGED_SOURCES.items()}
    tables["dim_customer"] = star.conform(_dim_customer(spark, tables_dir), star.DIM_CUSTOMER,
                                          "dim_customer")
    tagged = governance.effective_tags(tags)
    rows = []
    for user, policy in governance.resolve_policies(grants).items():
        for name in sorted(tagged):
            if name not in tables:
                continue
            columns = tables[name].columns
            shown = governance.govern_columns(tables[name], tagged[name], policy).columns
            rows.extend((user, name, c, columns.index(c) + 1) for c in shown)
    return spark.createDataFrame(rows, "user_name string, table_name string, "
                                       "column_name string, position int")
