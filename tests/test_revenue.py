"""Revenue reports against independent DuckDB statements of the same queries."""

import pytest

from quayside.plans import revenue_reports as rr
from tests.conftest import assert_same_rows, duck_rows


@pytest.mark.parametrize("func,sql", [
    (rr.daily_category_revenue_report, rr.DAILY_CATEGORY_REVENUE_SQL),
    (rr.enriched_order_items_report, rr.ENRICHED_ORDER_ITEMS_SQL),
    (rr.top_categories_report, rr.TOP_CATEGORIES_SQL),
])
def test_matches_duckdb(spark, mid_dir, func, sql):
    assert_same_rows(func(spark, mid_dir), duck_rows(mid_dir, sql))


def test_flagship_schema(spark, small_dir):
    df = rr.daily_category_revenue_report(spark, small_dir)
    assert [f.name for f in df.schema.fields] == [
        "order_date", "category", "total_orders", "total_quantity", "total_revenue"]
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "date", "string", "bigint", "bigint", "double"]


def test_consumption_job_rerun_replaces(spark, small_dir, tmp_path):
    from quayside.operators.revenue import known_product_items
    from quayside.plans import consumption_job as cj
    from quayside.sources.tables import read_table
    items = read_table(spark, small_dir, "raw_order_items")
    products = read_table(spark, small_dir, "raw_products")
    out = str(tmp_path / "consumption")
    cj.run_consumption_job(known_product_items(items, products), products, out)
    cj.run_consumption_job(known_product_items(items, products), products, out)
    assert_same_rows(cj.read_consumption(spark, out),
                     duck_rows(small_dir, rr.DAILY_CATEGORY_REVENUE_SQL))
    # a rerun over fewer dates drops the dates that are gone
    first = items.select("dt").orderBy("dt").first()[0]
    cj.run_consumption_job(known_product_items(items.where(items.dt == first), products),
                           products, out)
    assert {r.order_date for r in cj.read_consumption(spark, out).collect()} == {first}


def test_net_revenue_by_category(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        assert_same_rows(rr.net_revenue_by_category_report(spark, folder),
                         duck_rows(folder, rr.NET_REVENUE_BY_CATEGORY_SQL))


def test_latest_status_wins(spark):
    from pyspark.sql import functions as F
    from quayside.operators.revenue import latest_order_status
    # made-up order rows: a correction lands later with another status
    df = spark.createDataFrame(
        [("O1", "Completed", "2026-07-08"), ("O1", "returned", "2026-07-10"),
         ("O2", None, "2026-07-09"), ("O3", " Cancelled ", "2026-07-09"), (None, "x", "2026-07-09")],
        "order_id string, status string, dt string").withColumn("dt", F.col("dt").cast("date"))
    got = {r.order_id: r.order_status for r in latest_order_status(df).collect()}
    assert got == {"O1": "returned", "O2": None, "O3": "cancelled"}
