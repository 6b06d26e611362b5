"""Row-level lake reports: parsed times, ordering, sampling, keys, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import (
    dataset_from_file_name,
    date_parts,
    parse_event_ts,
    parse_order_ts,
    raw_object_key,
)
from quayside.operators.ordering import number_rows, sample_rows
from quayside.sources.tables import current_snapshot, read_table

SAMPLE_SIZE = 100
SAMPLE_SEED = 7

PARSE_ORDER_TIMESTAMPS_SQL = r"""
WITH p AS (
  SELECT order_id, order_ts, dt,
         CASE WHEN regexp_matches(order_ts, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$')
              THEN try_cast(replace(order_ts, 'T', ' ') AS TIMESTAMP) END AS order_time
  FROM raw_orders)
SELECT order_id, order_ts, dt, order_time, CAST(order_time AS DATE) AS order_date,
       CAST(dt - CAST(order_time AS DATE) AS INTEGER) AS lag_days
FROM p
"""

ORDER_DATE_PARTS_SQL = f"""
SELECT DISTINCT order_date, year(order_date)::INTEGER AS year,
       month(order_date)::INTEGER AS month, day(order_date)::INTEGER AS day,
       quarter(order_date)::INTEGER AS quarter
FROM ({PARSE_ORDER_TIMESTAMPS_SQL}) WHERE order_date IS NOT NULL
"""

CLICKSTREAM_TIME_ORDER_SQL = r"""
SELECT row_number() OVER (ORDER BY
         CASE WHEN regexp_matches(event_timestamp,
                                  '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$')
              THEN try_cast(event_timestamp AS TIMESTAMP) END ASC NULLS LAST,
         session_id ASC NULLS LAST, customer_id ASC NULLS LAST,
         event_timestamp ASC NULLS LAST, event_type ASC NULLS LAST, page_url ASC NULLS LAST,
         device_type ASC NULLS LAST, dt ASC NULLS LAST, file_id ASC NULLS LAST)::BIGINT AS seq,
       session_id, customer_id, event_timestamp, event_type, page_url, device_type, dt, file_id
FROM raw_clickstream
"""

RAW_OBJECT_KEYS_SQL = """
SELECT file_id, regexp_extract(file_name, '^(.*?)_day[0-9]', 1) AS dataset_from_name,
       'raw/' || regexp_extract(file_name, '^(.*?)_day[0-9]', 1) || '/dt=' ||
       strftime(dt, '%Y-%m-%d') || '/' || file_name AS object_key
FROM landed_files
"""

INCONSISTENT_LINE_TOTALS_SQL = """
SELECT *, (quantity * CAST(unit_price AS DECIMAL(18,2)))::DOUBLE AS expected_line_total
FROM raw_order_items
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND line_total IS NOT NULL
  AND CAST(line_total AS DECIMAL(18,2)) <> quantity * CAST(unit_price AS DECIMAL(18,2))
"""


def parsed_order_times(orders: DataFrame) -> DataFrame:
    """order_id, order_ts, dt, order_time, order_date and lag_days (days from
    the order date to the landing date)."""
    order_time = parse_order_ts("order_ts")
    return orders.select(
        "order_id", "order_ts", "dt", order_time.alias("order_time"),
    ).withColumn("order_date", F.to_date("order_time")) \
        .withColumn("lag_days", F.datediff("dt", "order_date").cast("int"))


def parse_order_timestamps_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order times parsed, with how many days each order landed late."""
    return parsed_order_times(read_table(spark, tables_dir, "raw_orders"))


def order_date_parts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar parts of every distinct order date in the raw order times."""
    dates = (parsed_order_times(read_table(spark, tables_dir, "raw_orders"))
             .select("order_date").where(F.col("order_date").isNotNull()).distinct())
    return dates.select("order_date", *date_parts("order_date"))


def clickstream_time_order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All click events numbered in time order (ties broken by every column)."""
    clicks = read_table(spark, tables_dir, "raw_clickstream")
    keyed = clicks.withColumn("_event_time", parse_event_ts("event_timestamp"))
    order = [F.col("_event_time").asc_nulls_last(), F.col("session_id").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in clicks.columns if c != "session_id"]
    return number_rows(keyed, order).drop("_event_time")


def sample_customers_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable sample of 100 rows of the current customer snapshot."""
    customers = current_snapshot(read_table(spark, tables_dir, "raw_customers"))
    return sample_rows(customers, SAMPLE_SIZE, SAMPLE_SEED)


def raw_object_keys_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object key of each landed file, dataset taken from the file name."""
    files = read_table(spark, tables_dir, "landed_files")
    dataset = dataset_from_file_name("file_name")
    return files.select("file_id", dataset.alias("dataset_from_name"),
                        raw_object_key(dataset, F.col("dt"), F.col("file_name"))
                        .alias("object_key"))


def inconsistent_line_totals(items: DataFrame) -> DataFrame:
    """Lines whose stored total differs from quantity x unit price, both taken
    to the cent and computed in decimals."""
    price = F.col("unit_price").try_cast("decimal(18,2)")
    expected = F.col("quantity").cast("decimal(20,0)") * price
    stored = F.col("line_total").try_cast("decimal(18,2)")
    complete = (F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
                & F.col("line_total").isNotNull())
    return (items.where(complete & (stored != expected))
            .withColumn("expected_line_total", expected.cast("double")))


def inconsistent_line_totals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines whose line total does not match quantity x price."""
    return inconsistent_line_totals(read_table(spark, tables_dir, "raw_order_items"))


# Rows landing more than this many days after the order date count as late.
LATE_AFTER_DAYS = 3

ORDERS_BY_BUSINESS_DATE_SQL = f"""
WITH p AS ({PARSE_ORDER_TIMESTAMPS_SQL})
SELECT order_date, count(*)::BIGINT AS order_rows,
       count(DISTINCT order_id)::BIGINT AS distinct_orders,
       count(DISTINCT dt)::BIGINT AS landing_days,
       count_if(lag_days > 3)::BIGINT AS late_rows
FROM p WHERE order_date IS NOT NULL GROUP BY 1
"""


def orders_by_business_date(orders: DataFrame) -> DataFrame:
    """Order rows per order date (parsed from the order time) rather than per
    landing date: rows, distinct orders, how many landing dates they arrived
    on, and how many arrived more than ``LATE_AFTER_DAYS`` days late."""
    parsed = parsed_order_times(orders).where(F.col("order_date").isNotNull())
    return parsed.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.countDistinct("order_id").alias("distinct_orders"),
        F.countDistinct("dt").alias("landing_days"),
        F.count_if(F.col("lag_days") > LATE_AFTER_DAYS).cast("bigint").alias("late_rows"))


def orders_by_business_date_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order volume by the date orders were placed, with late arrivals."""
    return orders_by_business_date(read_table(spark, tables_dir, "raw_orders"))
