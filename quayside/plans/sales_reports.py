"""Sales reports: baskets, price changes, advertising and incomplete orders.

The SQL beside each report states its result for DuckDB over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import sales
from quayside.sources.tables import read_table

BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM raw_order_items
           WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY 1),
p AS (SELECT x.product_id AS a, y.product_id AS b, count(*) AS together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT p.a, p.b, together, na.orders, nb.orders,
       together::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (na.orders * nb.orders)
FROM p JOIN n na ON na.product_id = p.a JOIN n nb ON nb.product_id = p.b
"""

PRICE_CHANGE_SQL = """
WITH s AS (SELECT dt, lag(dt) OVER (ORDER BY dt) AS prev, lead(dt) OVER (ORDER BY dt) AS next
           FROM (SELECT DISTINCT dt FROM raw_products)),
p AS (SELECT product_id, dt, min(unit_price) AS price FROM raw_products
      WHERE product_id IS NOT NULL GROUP BY 1, 2
      HAVING count(*) = count(unit_price) AND min(unit_price) = max(unit_price)),
c AS (SELECT new.product_id, s.dt, s.prev, old.price AS old_price, new.price AS new_price,
             coalesce(s.next, (SELECT max(dt) + 1 FROM raw_order_items)) AS stop
      FROM s JOIN p new ON new.dt = s.dt
      JOIN p old ON old.dt = s.prev AND old.product_id = new.product_id AND old.price != new.price)
SELECT product_id, dt, old_price, new_price, (dt - prev)::INT,
       (SELECT coalesce(sum(quantity), 0) FROM raw_order_items i
        WHERE i.product_id = c.product_id AND i.dt >= prev AND i.dt < c.dt)::BIGINT,
       greatest(0, coalesce(stop - dt, 0))::INT,
       (SELECT coalesce(sum(quantity), 0) FROM raw_order_items i
        WHERE i.product_id = c.product_id AND i.dt >= c.dt AND i.dt < stop)::BIGINT
FROM c
"""

INCOMPLETE_ORDERS_SQL = """
WITH h AS (SELECT order_id, CASE WHEN count(*) = 1 AND count(customer_id) = 1 AND count(status) = 1
                                 THEN 'curated' ELSE 'quarantine' END AS zone
           FROM raw_orders WHERE order_id IS NOT NULL GROUP BY 1),
k AS (SELECT DISTINCT product_id FROM raw_products
      WHERE dt = (SELECT max(dt) FROM raw_products) AND product_id IS NOT NULL),
l AS (SELECT order_id, count(*) AS n, sum(line_total::DECIMAL(18,2))::DOUBLE AS revenue,
             CASE count(k.product_id) WHEN count(*) THEN 'curated' WHEN 0 THEN 'quarantine'
                                      ELSE 'split' END AS zone
      FROM raw_order_items i LEFT JOIN k ON i.product_id = k.product_id
      WHERE order_id IS NOT NULL GROUP BY 1)
SELECT coalesce(h.order_id, l.order_id), coalesce(h.zone, 'missing'), coalesce(l.zone, 'missing'),
       coalesce(n, 0)::BIGINT, revenue
FROM h FULL JOIN l ON h.order_id = l.order_id
WHERE h.zone IS DISTINCT FROM 'curated' OR l.zone IS DISTINCT FROM 'curated'
"""

AD_CAMPAIGN_SQL = r"""
WITH a AS (
  SELECT session_id, customer_id, regexp_extract(page_url, '^/ads/([^/?#]+)', 1) AS campaign,
         CASE WHEN regexp_matches(event_timestamp, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$')
              THEN try_cast(event_timestamp AS TIMESTAMP) END AS t
  FROM raw_clickstream WHERE lower(event_type) = 'click_ad'),
ads AS (SELECT * FROM a WHERE t IS NOT NULL AND campaign != ''),
o AS (
  SELECT order_id, customer_id,
         min(CASE WHEN regexp_matches(order_ts, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$')
                  THEN try_cast(replace(order_ts, 'T', ' ') AS TIMESTAMP) END) AS t
  FROM raw_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT order_id, campaign, row_number() OVER (
           PARTITION BY order_id, o.customer_id ORDER BY ads.t DESC, campaign) AS place
  FROM o JOIN ads ON o.customer_id = ads.customer_id
                 AND ads.t <= o.t AND o.t <= ads.t + INTERVAL 168 HOUR),
credited AS (SELECT DISTINCT order_id, campaign FROM ranked WHERE place = 1),
r AS (SELECT order_id, sum(line_total::DECIMAL(18,2)) AS revenue FROM raw_order_items GROUP BY 1),
c AS (SELECT campaign, count(*) AS orders, sum(revenue)::DOUBLE AS revenue
      FROM credited LEFT JOIN r USING (order_id) GROUP BY 1),
s AS (SELECT campaign, count(DISTINCT session_id) AS n FROM ads GROUP BY 1)
SELECT s.campaign, n, coalesce(orders, 0)::BIGINT, revenue FROM s LEFT JOIN c USING (campaign)
"""


def products_bought_together_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products in the same orders, for recommendations."""
    return sales.products_bought_together(read_table(spark, tables_dir, "raw_order_items"))


def price_change_effect_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold before and after every price change."""
    return sales.price_change_effect(read_table(spark, tables_dir, "raw_products"),
                                     read_table(spark, tables_dir, "raw_order_items"))


def incomplete_orders_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose header and lines did not both reach the curated zone."""
    return sales.incomplete_orders(read_table(spark, tables_dir, "raw_orders"),
                                   read_table(spark, tables_dir, "raw_order_items"),
                                   read_table(spark, tables_dir, "raw_products"))


def ad_campaign_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue of the orders that each ad campaign led to."""
    return sales.ad_campaign_revenue(read_table(spark, tables_dir, "raw_clickstream"),
                                     read_table(spark, tables_dir, "raw_orders"),
                                     read_table(spark, tables_dir, "raw_order_items"))
