"""Jobs that change stored tables: retries, late files and newer snapshots."""

import pytest
from pyspark.sql import functions as F

from quayside.plans import clickstream_reports, export_reports, release_job, revenue_reports, star_load
from quayside.plans import star_reports
from quayside.sources import redelivery
from quayside.sources.tables import read_table
from quayside.streaming.order_table import merge_versions, order_versions
from tests.conftest import assert_same_rows, duck_rows


@pytest.mark.parametrize("report,sql", [
    (revenue_reports.customer_value_report, revenue_reports.CUSTOMER_VALUE_SQL),
    (revenue_reports.revenue_by_catalog_status_report,
     revenue_reports.REVENUE_BY_CATALOG_STATUS_SQL),
    (clickstream_reports.product_funnel_report, clickstream_reports.PRODUCT_FUNNEL_SQL),
    (export_reports.clickstream_replay_export_report, export_reports.CLICKSTREAM_REPLAY_SQL),
    (star_reports.load_product_history_report, star_reports.PRODUCT_HISTORY_SQL),
    (release_job.quarantine_release_report, release_job.QUARANTINE_RELEASE_SQL),
    (redelivery.land_redelivered_files_report, redelivery.REDELIVERED_FILES_SQL),
])
def test_matches_duckdb(spark, odd_dir, report, sql):
    assert_same_rows(report(spark, odd_dir), duck_rows(odd_dir, sql))


def test_history_is_the_same_loaded_one_by_one_or_at_once(spark, small_dir, tmp_path):
    products = read_table(spark, small_dir, "raw_products")
    days = sorted(r["dt"] for r in products.select("dt").distinct().collect())
    for day in [*days, days[-1]]:
        star_load.load_product_history(spark, products.where(F.col("dt") <= day),
                                       str(tmp_path / "steps"))
    star_load.load_product_history(spark, products, str(tmp_path / "once"))
    assert_same_rows(star_load.read_product_history(spark, str(tmp_path / "steps")),
                     star_load.read_product_history(spark, str(tmp_path / "once")).collect())


def test_second_release_changes_nothing(spark, small_dir, tmp_path):
    items = read_table(spark, small_dir, "raw_order_items")
    following = read_table(spark, small_dir, "products_next")
    zones = release_job.ItemZones(spark, str(tmp_path), items.schema)
    zones.load(items, read_table(spark, small_dir, "raw_products"))
    zones.release(following)
    first = zones.curated().drop("release").collect(), zones.quarantined().collect()
    zones.release(following)
    assert_same_rows(zones.curated().drop("release"), first[0])
    assert_same_rows(zones.quarantined(), first[1])
    assert len(first[0]) + len(first[1]) == items.count()


def test_order_versions_merge_in_any_sequence(spark):
    # made-up orders: O1 corrected, O2 in conflict on its last date
    orders = spark.createDataFrame(
        [("O1", "C", None, None, "Completed", None, "2026-07-08"),
         ("O1", "C", None, None, "Returned", None, "2026-07-09"),
         ("O2", "C", None, None, "Completed", None, "2026-07-08"),
         ("O2", "C", None, None, None, None, "2026-07-08"),
         (None, "C", None, None, None, None, "2026-07-08")],
        "order_id string, customer_id string, order_ts string, store_region string, "
        "status string, discount_code string, dt string").withColumn("dt", F.col("dt").cast("date"))
    versions = order_versions(orders)
    late = merge_versions(versions.where("dt = '2026-07-09'"))
    merged = merge_versions(late.unionByName(versions).unionByName(versions)).collect()
    got = {r.order_id: (r.low == r.high, r.high.status, str(r.first_dt)) for r in merged}
    assert got == {"O1": (True, "Returned", "2026-07-08"), "O2": (False, "Completed", "2026-07-08")}
