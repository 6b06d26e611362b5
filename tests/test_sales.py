"""Sales reports against DuckDB, and the edges of ad credits and price periods."""

import datetime as dt

import pytest

from quayside.operators import sales
from quayside.plans import sales_reports as sr
from tests.conftest import assert_same_rows, duck_rows

REPORTS = {
    "together": (sr.products_bought_together_report, sr.BOUGHT_TOGETHER_SQL),
    "prices": (sr.price_change_effect_report, sr.PRICE_CHANGE_SQL),
    "incomplete": (sr.incomplete_orders_report, sr.INCOMPLETE_ORDERS_SQL),
    "ads": (sr.ad_campaign_revenue_report, sr.AD_CAMPAIGN_SQL),
}


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_duckdb(spark, mid_dir, odd_dir, name):
    report, sql = REPORTS[name]
    for folder in (mid_dir, odd_dir):
        expected = duck_rows(folder, sql)
        assert expected or folder == odd_dir
        assert_same_rows(report(spark, folder), expected)


def test_order_is_credited_to_the_last_click_within_seven_days(spark):
    # Clicks and orders made up for the test.
    def at(day, hour, second=0):
        return dt.datetime(2026, 7, day, hour, 0, second)

    clicks = spark.createDataFrame(
        [("C1", at(1, 12), "old"), ("C1", at(3, 9), "new"), ("C1", at(3, 9), "also"),
         ("C2", at(1, 12), "week"), (None, at(1, 12), "nobody")],
        "customer_id string, t timestamp_ntz, campaign string")
    orders = spark.createDataFrame(
        [("before", "C1", at(1, 11)), ("same", "C1", at(1, 12)), ("next", "C1", at(2, 8)),
         ("tie", "C1", at(3, 9)), ("edge", "C2", at(8, 12)), ("late", "C2", at(8, 12, 1))],
        "order_id string, customer_id string, t timestamp_ntz")
    found = {tuple(r) for r in sales.credited_orders(clicks, orders).collect()}
    assert found == {("same", "old"), ("next", "old"), ("tie", "also"), ("edge", "week")}


def test_price_periods_with_a_gap_and_a_last_snapshot_after_all_lines(spark):
    # Prices and lines made up for the test.
    def day(n):
        return dt.date(2026, 7, n)

    products = spark.createDataFrame(
        [("P", day(1), 1.0), ("P", day(4), 2.0), ("P", day(9), 3.0), ("Q", day(1), 1.0),
         ("Q", day(9), 2.0), ("R", day(4), 1.0), ("R", day(4), 2.0), ("R", day(9), 3.0)],
        "product_id string, dt date, unit_price double")
    items = spark.createDataFrame(
        [("P", day(3), 5), ("P", day(4), 7), ("P", day(6), None), ("P", day(6), 1)],
        "product_id string, dt date, quantity int")
    assert_same_rows(sales.price_change_effect(products, items),
                     [("P", day(4), 1.0, 2.0, 3, 5, 5, 8), ("P", day(9), 2.0, 3.0, 5, 8, 0, 0)])


def test_no_rows(spark, small_dir):
    from quayside.sources.tables import read_table
    clicks, orders, items, products = (
        read_table(spark, small_dir, name).limit(0)
        for name in ("raw_clickstream", "raw_orders", "raw_order_items", "raw_products"))
    assert sales.products_bought_together(items).isEmpty()
    assert sales.price_change_effect(products, items).isEmpty()
    assert sales.incomplete_orders(orders, items, products).isEmpty()
    assert sales.ad_campaign_revenue(clicks, orders, items).isEmpty()
