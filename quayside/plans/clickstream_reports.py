"""Clickstream session reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import parse_event_ts, parse_order_ts
from quayside.sources.tables import read_table

# Per session: parsed first and last event time, seconds between them, event
# rows (copies counted), the smallest non-null customer id, and whether the
# session added to cart or started checkout (event type compared without case).
SESSION_SUMMARY_SQL = r"""
WITH c AS (
  SELECT *, CASE WHEN regexp_matches(event_timestamp,
                                     '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$')
                 THEN try_cast(event_timestamp AS TIMESTAMP) END AS t
  FROM raw_clickstream)
SELECT session_id, min(customer_id) AS customer_id, min(t) AS first_event_time,
       max(t) AS last_event_time,
       (epoch_ms(max(t)) - epoch_ms(min(t))) / 1000.0 AS duration_seconds,
       count(*)::BIGINT AS events,
       bool_or(lower(event_type) = 'add_to_cart') AS added_to_cart,
       bool_or(lower(event_type) = 'checkout_start') AS reached_checkout
FROM c GROUP BY 1
"""


def session_summary(clicks: DataFrame) -> DataFrame:
    """One row per session.  Every measure combines map-side, so a session
    with very many events never sits whole in one task."""
    event_type = F.lower(F.col("event_type"))
    t = parse_event_ts("event_timestamp")
    per = clicks.select("session_id", "customer_id", t.alias("t"), event_type.alias("e"))
    agg = per.groupBy("session_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("t").alias("first_event_time"),
        F.max("t").alias("last_event_time"),
        F.count(F.lit(1)).alias("events"),
        F.bool_or(F.col("e") == "add_to_cart").alias("added_to_cart"),
        F.bool_or(F.col("e") == "checkout_start").alias("reached_checkout"))
    micros = (F.unix_micros(F.col("last_event_time").cast("timestamp"))
              - F.unix_micros(F.col("first_event_time").cast("timestamp")))
    return agg.select("session_id", "customer_id", "first_event_time", "last_event_time",
                      (micros / F.lit(1_000_000.0)).alias("duration_seconds"),
                      "events", "added_to_cart", "reached_checkout")


def clickstream_session_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per web session: time span, events, and how far down the funnel it got."""
    return session_summary(read_table(spark, tables_dir, "raw_clickstream"))


# Checkout sessions per landing date of their first checkout event, and how
# many were followed by an order of the same customer within one day.
SESSION_ORDER_CONVERSION_SQL = r"""
WITH c AS (
  SELECT session_id, customer_id, dt,
         CASE WHEN regexp_matches(event_timestamp,
                                  '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$')
              THEN try_cast(event_timestamp AS TIMESTAMP) END AS t
  FROM raw_clickstream WHERE lower(event_type) = 'checkout_start'),
m AS (SELECT session_id, min({'t': t, 'dt': dt, 'c': customer_id}) AS f
      FROM c WHERE t IS NOT NULL GROUP BY 1),
s AS (SELECT session_id, f.t AS t, f.dt AS dt, f.c AS customer_id FROM m),
o AS (
  SELECT customer_id,
         CASE WHEN regexp_matches(order_ts, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$')
              THEN try_cast(replace(order_ts, 'T', ' ') AS TIMESTAMP) END AS ot
  FROM raw_orders WHERE customer_id IS NOT NULL)
SELECT s.dt, count(*)::BIGINT AS checkout_sessions,
       count_if(EXISTS (SELECT 1 FROM o WHERE o.customer_id = s.customer_id
                        AND o.ot >= s.t AND o.ot <= s.t + INTERVAL 1 DAY))::BIGINT
         AS converted_sessions
FROM s GROUP BY 1
"""


def first_checkouts(clicks: DataFrame) -> DataFrame:
    """Per session with a parseable checkout_start event: the first such
    event's time, landing date and customer (null for anonymous sessions).
    A copy of that event landing on two dates counts under the earlier one."""
    t = parse_event_ts("event_timestamp")
    events = (clicks.where(F.lower("event_type") == "checkout_start")
              .select("session_id", "customer_id", "dt", t.alias("t"))
              .where(F.col("t").isNotNull()))
    first = events.groupBy("session_id").agg(
        F.min(F.struct("t", "dt", "customer_id")).alias("first"))
    return first.select("session_id", F.col("first.t").alias("t"),
                        F.col("first.dt").alias("dt"),
                        F.col("first.customer_id").alias("customer_id"))


def order_time_bounds(orders: DataFrame) -> DataFrame:
    """Earliest and latest parsed order time per customer and calendar day."""
    parsed = orders.select("customer_id", parse_order_ts("order_ts").alias("ot")) \
        .where(F.col("customer_id").isNotNull() & F.col("ot").isNotNull())
    return parsed.groupBy("customer_id", F.to_date("ot").alias("day")).agg(
        F.min("ot").alias("first_ot"), F.max("ot").alias("last_ot"))


def session_order_conversion(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """Checkout sessions per landing date and how many were followed by an
    order of the same customer within one day of the first checkout event.

    An order in [t, t + 1 day] exists exactly when the customer's latest
    order on t's calendar day is at or after t, or their earliest order on
    the next day is at or before t + 1 day.  Orders are therefore reduced to
    one row per customer and day before two equi-joins, so a customer with
    very many sessions and orders never produces session-order pairs.
    """
    # Anonymous sessions match no order; their own ids spread them over the tasks.
    visitor = F.struct(F.col("customer_id").isNull().alias("anonymous"),
                       F.coalesce("customer_id", "session_id").alias("id"))
    sessions = first_checkouts(clicks).select(
        visitor.alias("visitor"), F.to_date("t").alias("day"), "t", "dt")
    customer = F.struct(F.lit(False).alias("anonymous"), F.col("customer_id").alias("id"))
    bounds = order_time_bounds(orders).withColumn("visitor", customer)
    same_day = bounds.select("visitor", "day", F.col("last_ot").alias("same_last"))
    next_day = bounds.select("visitor", F.date_sub("day", 1).alias("day"),
                             F.col("first_ot").alias("next_first"))
    joined = (sessions.join(same_day, ["visitor", "day"], "left")
              .join(next_day, ["visitor", "day"], "left"))
    converted = ((F.col("same_last") >= F.col("t"))
                 | (F.col("next_first") <= F.col("t") + F.expr("INTERVAL 1 DAY")))
    return joined.groupBy("dt").agg(
        F.count(F.lit(1)).alias("checkout_sessions"),
        F.count_if(F.coalesce(converted, F.lit(False))).cast("bigint")
         .alias("converted_sessions"))


def session_order_conversion_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checkout sessions per landing date and how many led to an order."""
    return session_order_conversion(read_table(spark, tables_dir, "raw_clickstream"),
                                    read_table(spark, tables_dir, "raw_orders"))


PRODUCT_FUNNEL_SQL = r"""
WITH e AS (SELECT regexp_extract(page_url, '^/products/([^/?#]+)', 1) AS product_id, session_id,
                  lower(event_type) AS t
           FROM raw_clickstream WHERE lower(event_type) IN ('view_item', 'add_to_cart')),
c AS (SELECT product_id, count(DISTINCT session_id) FILTER (t = 'view_item') AS v,
             count(DISTINCT session_id) FILTER (t = 'add_to_cart') AS k
      FROM e WHERE product_id != '' GROUP BY 1),
o AS (SELECT product_id, count(DISTINCT order_id) AS n FROM raw_order_items
      WHERE product_id IS NOT NULL GROUP BY 1)
SELECT coalesce(c.product_id, o.product_id) AS product_id, coalesce(v, 0)::BIGINT AS view_sessions,
       coalesce(k, 0)::BIGINT AS cart_sessions, coalesce(n, 0)::BIGINT AS orders
FROM c FULL JOIN o ON c.product_id = o.product_id
"""


def product_funnel(clicks: DataFrame, items: DataFrame) -> DataFrame:
    """Per product the sessions that viewed it, those that put it in the cart, and its orders.

    The product of an event is the path part after ``/products/``.  Sessions and
    orders are made distinct first, spread by their ids, so a best-seller is
    no hot spot.
    """
    event = F.lower("event_type")
    seen = (clicks.where(event.isin("view_item", "add_to_cart"))
            .select(F.regexp_extract("page_url", r"^/products/([^/?#]+)", 1).alias("product_id"),
                    "session_id", event.alias("event"))
            .where("product_id != ''").distinct()
            .groupBy("product_id").agg(
                F.count(F.when(F.col("event") == "view_item", F.col("session_id"))).alias("viewed"),
                F.count(F.when(F.col("event") == "add_to_cart", F.col("session_id"))).alias("carted")))
    bought = (items.where(F.col("product_id").isNotNull()).select("product_id", "order_id").distinct()
              .groupBy("product_id").agg(F.count("order_id").alias("bought")))

    def number(name: str, alias: str):
        return F.coalesce(name, F.lit(0)).cast("bigint").alias(alias)

    return seen.join(bought, "product_id", "full").select(
        "product_id", number("viewed", "view_sessions"), number("carted", "cart_sessions"),
        number("bought", "orders"))


def product_funnel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, carts and orders per product, to find products seen but not bought."""
    return product_funnel(read_table(spark, tables_dir, "raw_clickstream"),
                          read_table(spark, tables_dir, "raw_order_items"))
