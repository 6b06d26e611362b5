"""Parsed times, ordering, sampling, object keys and line-total checks."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from quayside.operators.ordering import number_rows, sample_rows
from quayside.plans import lake_reports as lr
from quayside.sources.tables import current_snapshot, read_table
from tests.conftest import assert_same_rows, duck_rows


@pytest.mark.parametrize("func,sql", [
    (lr.parse_order_timestamps_report, lr.PARSE_ORDER_TIMESTAMPS_SQL),
    (lr.order_date_parts_report, lr.ORDER_DATE_PARTS_SQL),
    (lr.clickstream_time_order_report, lr.CLICKSTREAM_TIME_ORDER_SQL),
    (lr.raw_object_keys_report, lr.RAW_OBJECT_KEYS_SQL),
    (lr.inconsistent_line_totals_report, lr.INCONSISTENT_LINE_TOTALS_SQL),
])
def test_matches_duckdb(spark, mid_dir, func, sql):
    assert_same_rows(func(spark, mid_dir), duck_rows(mid_dir, sql))


def test_odd_rows(spark, odd_dir):
    for func, sql in [(lr.parse_order_timestamps_report, lr.PARSE_ORDER_TIMESTAMPS_SQL),
                      (lr.clickstream_time_order_report, lr.CLICKSTREAM_TIME_ORDER_SQL)]:
        assert_same_rows(func(spark, odd_dir), duck_rows(odd_dir, sql))


def test_timestamp_edge_cases(spark):
    # made-up order times for the test: both layouts, impossible dates and junk
    df = spark.createDataFrame(
        [("a", "2026-07-05 04:09:17"), ("b", "2026-07-05T04:09:17"), ("c", "2026-02-30 01:00:00"),
         ("d", "2026-07-05"), ("e", "garbage"), ("f", None), ("g", " 2026-07-05 04:09:17")],
        "order_id string, order_ts string").withColumn("dt", F.lit("2026-07-08").cast("date"))
    got = {r.order_id: (r.order_time, r.lag_days) for r in lr.parsed_order_times(df).collect()}
    assert got["a"][1] == 3 and got["b"][0] == got["a"][0]
    assert all(got[k] == (None, None) for k in "cdefg")


def test_numbering_is_dense_and_ordered(spark):
    df = spark.range(0, 5000, 1, 7).select(((F.col("id") * 7919) % 1000).alias("k"),
                                           F.col("id"))
    numbered = number_rows(df, [F.col("k"), F.col("id")], partitions=5).collect()
    seqs = sorted(r.seq for r in numbered)
    assert seqs == list(range(1, 5001))
    by_seq = [(r.k, r.id) for r in sorted(numbered, key=lambda r: r.seq)]
    assert by_seq == sorted(by_seq)


def test_sample_is_exact_and_repeatable(spark, mid_dir):
    customers = current_snapshot(read_table(spark, mid_dir, "raw_customers"))
    first = sample_rows(customers, 100, 7).collect()
    again = sample_rows(customers.repartition(5), 100, 7).collect()
    assert len(first) == 100 and Counter(first) == Counter(again)
    population = Counter(customers.collect())
    assert all(population[row] >= n for row, n in Counter(first).items())
    assert sample_rows(customers.limit(30), 100, 7).count() == 30


def test_orders_by_business_date(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        assert_same_rows(lr.orders_by_business_date_report(spark, folder),
                         duck_rows(folder, lr.ORDERS_BY_BUSINESS_DATE_SQL))
