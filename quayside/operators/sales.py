"""Analyses of sales: baskets, price changes, advertising and incomplete orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.columns import cents, parse_event_ts, parse_order_ts
from quayside.operators.quality import route_by_reference
from quayside.operators.revenue import current_product_ids

#: An order is credited to an ad clicked at most this many days before it.
CREDIT_DAYS = 7


def _amount(total: Column | str) -> Column:
    """Whole cents as an amount with two decimals."""
    return (F.col(total) / F.lit(100.0)).cast("double")


def products_bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance.

    Pairs come from a join of distinct order lines with themselves, so that an order of
    very many products can be split between tasks, which a list per order could not.
    ``lift`` is 1 for products that meet as often as independent ones would.
    """
    baskets = (items.where("order_id is not null and product_id is not null")
               .select("order_id", "product_id").distinct())
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    everything = baskets.agg(F.count_distinct("order_id").alias("_baskets"))
    first = baskets.withColumnRenamed("product_id", "product_a")
    second = baskets.withColumnRenamed("product_id", "product_b")
    pairs = (first.join(second, "order_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    together, total = F.col("orders_together").cast("double"), everything.scalar()
    return (pairs.join(orders.toDF("product_a", "orders_a"), "product_a")
            .join(orders.toDF("product_b", "orders_b"), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (together * total / (F.col("orders_a").cast("double") * F.col("orders_b")))
                    .alias("lift")))


def snapshot_periods(products: DataFrame, items: DataFrame) -> DataFrame:
    """``dt``, ``previous`` and ``days`` of each product snapshot.

    A snapshot is in force until the day before the next one, the last one until the last
    day of ``items``.  There is one row per snapshot date, so the table is small.
    """
    last_day = items.agg(F.max("dt")).scalar()
    return (products.agg(F.sort_array(F.collect_set("dt")).alias("all"))
            .select("all", F.posexplode("all").alias("at", "dt"))
            .select("dt", F.get("all", F.col("at") - 1).alias("previous"),
                    F.greatest(F.lit(0), F.coalesce(
                        F.date_diff(F.get("all", F.col("at") + 1), "dt"),
                        F.date_diff(last_day, "dt") + 1)).alias("days")))


def price_change_effect(products: DataFrame, items: DataFrame) -> DataFrame:
    """Units sold before and after each price change between two product snapshots.

    A product has a price in a snapshot if all its rows there state the same one.  Units
    are summed per product and snapshot period, so no change meets single order lines.
    """
    periods = snapshot_periods(products, items)
    prices = (products.where("product_id is not null").groupBy("product_id", "dt")
              .agg(F.min("unit_price").alias("price"), F.max("unit_price").alias("_highest"),
                   F.bool_or(F.isnull("unit_price")).alias("_unknown"))
              .where("price = _highest and not _unknown").select("product_id", "dt", "price"))
    days = periods.where("days > 0").select(
        F.col("dt").alias("_snapshot"),
        F.explode(F.sequence("dt", F.expr("date_add(dt, days - 1)"))).alias("dt"))
    units = (items.where("product_id is not null").select("product_id", "dt", "quantity")
             .join(F.broadcast(days), "dt").groupBy("product_id", F.col("_snapshot").alias("dt"))
             .agg(F.sum("quantity").alias("units")))
    in_turn = Window.partitionBy("product_id").orderBy("dt")

    def before(name: str) -> Column:
        return F.lag(name).over(in_turn)

    return (prices.join(F.broadcast(periods), "dt").join(units, ["product_id", "dt"], "left")
            .withColumn("units", F.coalesce("units", F.lit(0)))
            .select("product_id", F.col("dt").alias("changed_on"), "previous", "price",
                    before("dt").alias("_priced"), before("price").alias("old_price"),
                    before("days").alias("days_before"), before("units").alias("units_before"),
                    F.col("days").alias("days_after"), F.col("units").alias("units_after"))
            .where("_priced = previous and old_price != price")
            .select("product_id", "changed_on", "old_price", F.col("price").alias("new_price"),
                    "days_before", "units_before", "days_after", "units_after"))


def incomplete_orders(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Orders of which the header, a line or both are not in the curated zone.

    Headers are curated if they are complete and unique, lines if their product is known.
    ``header_zone`` and ``lines_zone`` say where each part is; lines can be ``split``.
    """
    complete = F.col("customer_id").isNotNull() & F.col("status").isNotNull()
    headers = (orders.where("order_id is not null").groupBy("order_id")
               .agg(F.when((F.count(F.lit(1)) == 1) & F.bool_and(complete), "curated")
                    .otherwise("quarantine").alias("header_zone")))
    lines = items.where("order_id is not null").select("order_id", "product_id", "line_total")
    known = F.count_if("known")
    lines = (route_by_reference(lines, current_product_ids(products), "product_id")
             .groupBy("order_id").agg(
                 F.count(F.lit(1)).alias("line_count"), F.sum(cents("line_total")).alias("_cents"),
                 F.when(known == F.count(F.lit(1)), "curated").when(known == 0, "quarantine")
                 .otherwise("split").alias("lines_zone")))
    missing = F.lit("missing")
    return (headers.join(lines, "order_id", "full")
            .select("order_id", F.coalesce("header_zone", missing).alias("header_zone"),
                    F.coalesce("lines_zone", missing).alias("lines_zone"),
                    F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
                    _amount("_cents").alias("revenue"))
            .where("header_zone != 'curated' or lines_zone != 'curated'"))


def credited_orders(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """``order_id`` and ``campaign``: the last ad that the customer clicked before ordering.

    ``clicks`` has ``customer_id``, ``t`` and ``campaign``; ``orders`` has ``order_id``,
    ``customer_id`` and ``t``.  Both meet per customer and day.  The last click of a day is
    copied into the next days on which it can still count, so that a customer with very
    many clicks is divided by days and no click is paired with every order.
    """
    # At the same time the least campaign counts.
    clicks = (clicks.where("customer_id is not null").groupBy("customer_id", "t")
              .agg(F.min("campaign").alias("campaign"))
              .select("customer_id", F.to_date("t").alias("day"), "t",
                      F.struct("t", "campaign").alias("click")))
    later = (clicks.groupBy("customer_id", "day").agg(F.max("click").alias("click"))
             .select("customer_id", F.explode(F.sequence(
                 F.date_add("day", 1), F.date_add("day", CREDIT_DAYS))).alias("day"),
                 F.col("click.t").alias("t"), "click"))
    events = clicks.unionByName(later).withColumn("order_id", F.lit(None).cast("string"))
    events = events.unionByName(
        orders.select("order_id", "customer_id", F.to_date("t").alias("day"), "t"),
        allowMissingColumns=True)
    so_far = (Window.partitionBy("customer_id", "day").orderBy("t", F.col("order_id").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (events.withColumn("last", F.last("click", ignorenulls=True).over(so_far))
            .where(F.col("order_id").isNotNull()
                   & (F.col("t") <= F.col("last.t") + F.make_dt_interval(F.lit(CREDIT_DAYS))))
            .select("order_id", "last.campaign").distinct())


def ad_campaign_revenue(clicks: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Sessions, credited orders and their revenue per clicked ad campaign.

    The campaign is the path part after ``/ads/``.  Clicks without a customer count as
    sessions, but no order can be credited to them.
    """
    ads = (clicks.where(F.lower("event_type") == "click_ad")
           .select("session_id", "customer_id", parse_event_ts("event_timestamp").alias("t"),
                   F.regexp_extract("page_url", r"^/ads/([^/?#]+)", 1).alias("campaign"))
           .where("t is not null and campaign != ''"))
    ordered = (orders.where("order_id is not null and customer_id is not null")
               .groupBy("order_id", "customer_id").agg(F.min(parse_order_ts("order_ts")).alias("t"))
               .where("t is not null"))
    per_order = (items.where("order_id is not null").groupBy("order_id")
                 .agg(F.sum(cents("line_total")).alias("_cents")))
    credited = (credited_orders(ads, ordered).join(per_order, "order_id", "left")
                .groupBy("campaign").agg(F.count(F.lit(1)).alias("orders"),
                                         F.sum("_cents").alias("_cents")))
    # Sessions are made distinct first, so a campaign that all click is spread over tasks.
    sessions = (ads.select("campaign", "session_id").distinct()
                .groupBy("campaign").agg(F.count("session_id").alias("click_sessions")))
    return sessions.join(credited, "campaign", "left").select(
        "campaign", "click_sessions", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        _amount("_cents").alias("revenue"))
