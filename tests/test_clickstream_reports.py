"""Clickstream session summary against DuckDB."""

from quayside.plans import clickstream_reports as cr
from tests.conftest import assert_same_rows, duck_rows


def test_session_summary_matches_duckdb(spark, mid_dir):
    assert_same_rows(cr.clickstream_session_summary_report(spark, mid_dir),
                     duck_rows(mid_dir, cr.SESSION_SUMMARY_SQL))


def test_session_summary_on_odd_rows(spark, odd_dir):
    assert_same_rows(cr.clickstream_session_summary_report(spark, odd_dir),
                     duck_rows(odd_dir, cr.SESSION_SUMMARY_SQL))


def test_session_order_conversion_matches_duckdb(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        assert_same_rows(cr.session_order_conversion_report(spark, folder),
                         duck_rows(folder, cr.SESSION_ORDER_CONVERSION_SQL))


def test_conversion_window_edges(spark):
    from pyspark.sql import functions as F
    # made-up sessions and orders for the test; checkout at 2026-07-08 23:00:00.000
    clicks = spark.createDataFrame(
        [(s, c, "2026-07-08 23:00:00.000", "checkout_start", "/c", "Mobile", "2026-07-09")
         for s, c in [("S1", "C1"), ("S2", "C2"), ("S3", "C3"), ("S4", "C4"), ("S5", None)]],
        "session_id string, customer_id string, event_timestamp string, event_type string, "
        "page_url string, device_type string, dt string").withColumn("dt", F.col("dt").cast("date"))
    orders = spark.createDataFrame(
        [("C1", "2026-07-08 23:00:00"),   # at the checkout: counts
         ("C2", "2026-07-09T23:00:00"),   # exactly one day later: counts
         ("C3", "2026-07-09 23:00:01"),   # one second too late
         ("C3", "2026-07-08 22:59:59"),   # just before: does not count
         ("C4", "not a time")],
        "customer_id string, order_ts string")
    row = cr.session_order_conversion(clicks, orders).first()
    assert (row.checkout_sessions, row.converted_sessions) == (5, 2)
