"""Profiles, distributions and inventory reports against DuckDB or brute force."""

import math

import numpy as np
import pytest

from quayside.plans import profile_reports as pr
from quayside.sources.tables import read_table
from tests.conftest import assert_same_rows, duck_rows


@pytest.mark.parametrize("func,sql", [
    (pr.table_counts_report, pr.TABLE_COUNTS_SQL),
    (pr.duplicate_row_counts_report, pr.DUPLICATE_ROW_COUNTS_SQL),
    (pr.null_rates_report, pr.NULL_RATES_SQL),
    (pr.profile_columns_report, pr.PROFILE_COLUMNS_SQL),
    (pr.lake_profile_report, pr.LAKE_PROFILE_REPORT_SQL),
    (pr.null_rate_matrix_report, pr.NULL_RATE_MATRIX_SQL),
    (pr.line_total_histogram_report, pr.LINE_TOTAL_HISTOGRAM_SQL),
    (pr.partition_scan_report, pr.PARTITION_SCAN_REPORT_SQL),
    (pr.order_volume_by_day_report, pr.ORDER_VOLUME_BY_DAY_SQL),
])
def test_matches_duckdb(spark, mid_dir, func, sql):
    assert_same_rows(func(spark, mid_dir), duck_rows(mid_dir, sql))


def test_profiles_on_odd_rows(spark, odd_dir):
    for func, sql in [(pr.duplicate_row_counts_report, pr.DUPLICATE_ROW_COUNTS_SQL),
                      (pr.profile_columns_report, pr.PROFILE_COLUMNS_SQL),
                      (pr.line_total_histogram_report, pr.LINE_TOTAL_HISTOGRAM_SQL)]:
        assert_same_rows(func(spark, odd_dir), duck_rows(odd_dir, sql))


def test_density_matches_brute_force(spark, small_dir):
    got = {r["point_index"]: (r["point"], r["density"])
           for r in pr.line_total_density_report(spark, small_dir).collect()}
    values = np.array([r[0] for r in read_table(spark, small_dir, "raw_order_items")
                       .select("line_total").where("line_total IS NOT NULL").collect()])
    n = len(values)
    h = values.std(ddof=1) * n ** (-0.2)
    lo, hi = values.min(), values.max()
    assert sorted(got) == list(range(200))
    for k in (0, 1, 57, 123, 199):
        g = lo + k * (hi - lo) / 199
        want = np.exp(-0.5 * ((g - values) / h) ** 2).sum() / (n * h * math.sqrt(2 * math.pi))
        assert math.isclose(got[k][0], g, rel_tol=1e-12)
        assert math.isclose(got[k][1], want, rel_tol=1e-9)


def test_category_spelling_variants(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        assert_same_rows(pr.category_spelling_variants_report(spark, folder),
                         duck_rows(folder, pr.CATEGORY_SPELLING_VARIANTS_SQL))


def test_canonical_category_rules(spark):
    df = spark.createDataFrame([("Home &amp; Kitchen",), ("home and\tkitchen",),
                                ("  HOME  &  KITCHEN ",), ("Brandy",)], "category string")
    got = [r.c for r in df.select(pr.canonical_category().alias("c")).collect()]
    assert got == ["home & kitchen", "home & kitchen", "home & kitchen", "brandy"]


def test_large_whole_numbers_are_labelled_exactly(spark):
    from quayside.operators.profiling import profile_report
    table = spark.createDataFrame([(9007199254740993, 1.5), (-3, None)], "id long, price double")
    labels = {r["column_name"]: r["label"] for r in profile_report({"t": table}).collect()}
    assert labels == {"id": "[-3 to 9007199254740993]", "price": "[1.50 to 1.50]"}
