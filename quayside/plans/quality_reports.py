"""Quality reports: rule outcomes, row verdicts, routing counts and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import quality
from quayside.operators.revenue import unknown_product_items
from quayside.plans import quality_job
from quayside.session import work_dir
from quayside.sources.files import ORDER_FIELDS, ORDER_ITEM_FIELDS, sink_partitioned
from quayside.sources.tables import current_snapshot, read_table

ORDER_ROW_OUTCOMES_SQL = """
WITH rep AS (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL
             GROUP BY 1 HAVING count(*) > 1),
f AS (
  SELECT o.*, o.order_id IS NULL AS f1, o.customer_id IS NULL AS f2, o.status IS NULL AS f3,
         o.order_id IN (SELECT order_id FROM rep) AS f4
  FROM raw_orders o)
SELECT order_id, customer_id, order_ts, store_region, status, discount_code, dt, file_id,
       CASE WHEN f1 OR f2 OR f3 OR coalesce(f4, false) THEN 'Failed' ELSE 'Passed' END AS verdict,
       list_filter([CASE WHEN f1 THEN 'IsComplete "order_id"' END,
                    CASE WHEN f2 THEN 'IsComplete "customer_id"' END,
                    CASE WHEN f3 THEN 'IsComplete "status"' END,
                    CASE WHEN coalesce(f4, false) THEN 'IsUnique "order_id"' END],
                   lambda x: x IS NOT NULL) AS failed_rules
FROM f
"""

_OUTCOME = """
SELECT '{rs}' AS ruleset, '{rule}' AS rule, count_if({fail})::BIGINT AS failed_rows,
       CASE WHEN count(*) = 0 THEN 1.0
            ELSE (count(*) - count_if({fail})) / count(*) END::DOUBLE AS metric,
       CASE WHEN count_if({fail}) = 0 THEN 'Passed' ELSE 'Failed' END AS outcome
FROM {src}"""


def _complete(rs, src, col):
    return _OUTCOME.format(rs=rs, rule=f'IsComplete "{col}"', fail=f"{col} IS NULL", src=src)


def _unique(rs, src, col):
    fail = (f"({col} IS NOT NULL AND count(*) OVER (PARTITION BY {col}) > 1)")
    inner = f"(SELECT {fail} AS fail FROM {src}) u"
    return _OUTCOME.format(rs=rs, rule=f'IsUnique "{col}"', fail="fail", src=inner)


_CUR_C = "(SELECT * FROM raw_customers WHERE dt = (SELECT max(dt) FROM raw_customers)) c"
_CUR_P = "(SELECT * FROM raw_products WHERE dt = (SELECT max(dt) FROM raw_products)) p"

RULE_OUTCOMES_SQL = "\nUNION ALL".join([
    _complete("orders", "raw_orders", "order_id"),
    _complete("orders", "raw_orders", "customer_id"),
    _complete("orders", "raw_orders", "status"),
    _unique("orders", "raw_orders", "order_id"),
    _complete("order_items", "raw_order_items", "order_id"),
    _complete("order_items", "raw_order_items", "product_id"),
    _complete("order_items", "raw_order_items", "quantity"),
    _complete("order_items", "raw_order_items", "unit_price"),
    _complete("order_items", "raw_order_items", "line_total"),
    _complete("customers", _CUR_C, "customer_id"),
    _complete("customers", _CUR_C, "customer_name"),
    _unique("customers", _CUR_C, "customer_id"),
    _complete("products", _CUR_P, "product_id"),
    _complete("products", _CUR_P, "product_name"),
    _unique("products", _CUR_P, "product_id"),
])

ROUTE_ORDERS_SQL = f"""
SELECT dt, CASE WHEN verdict = 'Passed' THEN 'curated' ELSE 'quarantine' END AS zone,
       count(*)::BIGINT AS rows
FROM ({ORDER_ROW_OUTCOMES_SQL}) GROUP BY 1, 2
"""

_KNOWN_IDS = ("(SELECT DISTINCT product_id FROM raw_products "
              "WHERE dt = (SELECT max(dt) FROM raw_products) AND product_id IS NOT NULL)")

ROUTE_ITEMS_SQL = f"""
SELECT i.dt, CASE WHEN k.product_id IS NOT NULL THEN 'curated' ELSE 'quarantine' END AS zone,
       count(*)::BIGINT AS rows
FROM raw_order_items i LEFT JOIN {_KNOWN_IDS} k ON i.product_id = k.product_id
GROUP BY 1, 2
"""

QUARANTINED_ITEMS_SQL = f"""
SELECT i.* FROM raw_order_items i
WHERE NOT EXISTS (SELECT 1 FROM {_KNOWN_IDS} k WHERE k.product_id = i.product_id)
"""

QUALITY_METRICS_SQL = f"""
WITH items AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE i.product_id IN {_KNOWN_IDS}) AS valid
  FROM raw_order_items i),
bad AS (SELECT count(*) FILTER (WHERE verdict = 'Failed') AS b FROM ({ORDER_ROW_OUTCOMES_SQL}))
SELECT 'OrderItemsDataQualityScore' AS metric_name,
       (CASE WHEN n = 0 THEN 100.0 ELSE valid * 100.0 / n END)::DOUBLE AS value,
       'Percent' AS unit, 'raw_to_curated' AS job_name FROM items
UNION ALL SELECT 'OrderItemsQuarantinedRowCount', (n - valid)::DOUBLE, 'Count',
       'raw_to_curated' FROM items
UNION ALL SELECT 'OrdersQuarantinedRowCount', b::DOUBLE, 'Count', 'raw_to_curated' FROM bad
"""

REPEATED_CUSTOMER_IDS_SQL = """
WITH cur AS (SELECT * FROM raw_customers WHERE dt = (SELECT max(dt) FROM raw_customers))
SELECT customer_id, count(*)::BIGINT AS rows,
       count(DISTINCT (customer_id, customer_name, email, country, dt, file_id))::BIGINT
         AS distinct_versions
FROM cur WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

QUARANTINE_REASONS_SQL = f"""
SELECT dt, r AS rule, count(*)::BIGINT AS failed_rows
FROM ({ORDER_ROW_OUTCOMES_SQL}), unnest(failed_rules) AS t(r)
GROUP BY 1, 2
"""


def _orders_and_rules(spark: SparkSession, tables_dir: str):
    orders = read_table(spark, tables_dir, "raw_orders")
    rules = quality.rules_of(read_table(spark, tables_dir, "dq_rules"), "orders", orders.columns)
    return orders, rules


def dq_rule_outcomes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outcome row per rule of every ruleset in ``dq_rules``."""
    def read(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name)

    rulesets = quality_job.load_rulesets(read("dq_rules"))
    return quality_job.rule_results(read("raw_orders"), read("raw_order_items"),
                                    read("raw_customers"), read("raw_products"), rulesets)


def dq_row_outcomes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw order row with its verdict and failing rule names."""
    orders, rules = _orders_and_rules(spark, tables_dir)
    return quality_job.check_orders(orders, rules)


def quarantine_reasons_by_day_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing date and rule, how many order rows fail it."""
    orders, rules = _orders_and_rules(spark, tables_dir)
    return quality.failures_by_day(orders, rules)


def _zone_counts_by_day(stored: DataFrame) -> DataFrame:
    return stored.groupBy("dt", "zone").agg(F.count(F.lit(1)).alias("rows"))


def dq_route_orders_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route raw orders by verdict; rows per landing date and zone as written."""
    orders, rules = _orders_and_rules(spark, tables_dir)
    root = work_dir(spark, "route-orders")
    quality_job.store_checked(orders, rules, quality_job.QualityOutputs(root).dataset("orders"))
    return _zone_counts_by_day(quality_job.read_zone(spark, root, "orders", ORDER_FIELDS))


def dq_route_items_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route raw order lines by product existence; rows per date and zone."""
    items = read_table(spark, tables_dir, "raw_order_items")
    products = read_table(spark, tables_dir, "raw_products")
    root = work_dir(spark, "route-items")
    quality_job.store_routed(items, products, [], quality_job.QualityOutputs(root).dataset("order_items"))
    return _zone_counts_by_day(quality_job.read_zone(spark, root, "order_items", ORDER_ITEM_FIELDS))


def dq_metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The job's three metrics over all raw orders and lines, stored in a
    metrics table keyed by job and run, then read back."""
    orders, rules = _orders_and_rules(spark, tables_dir)
    items = read_table(spark, tables_dir, "raw_order_items")
    products = read_table(spark, tables_dir, "raw_products")
    root = work_dir(spark, "dq-metrics")
    # Only columns that a rule or the routing needs are read.
    checked = quality_job.check_orders(orders.select(*{r.column: 0 for r in rules}), rules)
    routed = quality_job.route_items(items.select("order_id", "product_id"), products)
    metrics = quality.quality_metrics(routed, checked, quality_job.JOB_NAME)
    out = quality_job.QualityOutputs(root)
    sink_partitioned(metrics.withColumn("run_id", F.lit(0).cast("bigint")), out.metrics,
                     ["job_name", "run_id"])
    return (quality_job.read_metrics(spark, root).where(F.col("run_id") == 0)
            .select("metric_name", "value", "unit", "job_name"))


def quarantined_items_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines whose product is unknown or null, unchanged."""
    items = read_table(spark, tables_dir, "raw_order_items")
    products = read_table(spark, tables_dir, "raw_products")
    return unknown_product_items(items, products)


def repeated_customer_ids_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids on more than one row of the current snapshot."""
    customers = current_snapshot(read_table(spark, tables_dir, "raw_customers"))
    return (customers.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct(F.struct(*customers.columns)).alias("distinct_versions"))
            .where(F.col("rows") > 1))
