"""Column functions against exact Python arithmetic."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.functions.columns import (
    ORDER_TS_PATTERN,
    cents,
    dataset_from_file_name,
    half_up_hundredths,
    line_total,
    money_sum,
    null_pct_text,
    parse_ntz,
    timestamp_text,
)


def expected_pct(n: int, d: int) -> Decimal:
    return (Decimal(100 * n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(1, 10**9)), min_size=1,
                max_size=40))
def test_half_up_percentages(spark, pairs):
    pairs = [(min(n, d), d) for n, d in pairs]
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    h = half_up_hundredths(F.col("n"), F.col("d"))
    rows = df.select("n", "d", h.alias("h"), null_pct_text(h).alias("txt")).collect()
    for r in rows:
        want = expected_pct(r.n, r.d)
        assert Decimal(r.h) / 100 == want
        assert r.txt == f"{want:.2f}%"


def test_exact_ties_round_up(spark):
    # 1/8 = 12.5 %, 1/16 = 6.25 %, 1/32 = 3.125 % -> 3.13 %, 1/160 = 0.625 % -> 0.63 %
    df = spark.createDataFrame([(1, 8), (1, 16), (1, 32), (1, 160), (0, 5)], "n bigint, d bigint")
    got = [r.t for r in df.select(null_pct_text(half_up_hundredths(F.col("n"), F.col("d")))
                                  .alias("t")).collect()]
    assert got == ["12.50%", "6.25%", "3.13%", "0.63%", "0.00%"]


def test_money_sum_is_exact_and_skips_nulls(spark):
    # made-up line totals that drift when summed as binary doubles
    values = [0.1, 0.2, 0.3, 19.99, 1199.76, None] * 50
    df = spark.createDataFrame([(v,) for v in values], "x double")
    total = df.agg(money_sum("x").alias("s")).first().s
    exact = sum(Decimal(str(v)) for v in values if v is not None)
    assert total == float(exact)
    assert df.where("x IS NULL").agg(money_sum("x").alias("s")).first().s is None
    assert df.select(cents("x").alias("c")).where("c = 1999").count() == 50


def test_dataset_from_file_name(spark):
    names = ["orders_day3_000_002.json", "order_items_day12_001_000.json",
             "customers_day1_000_000.csv", "clickstream_dayX_day2_000.json"]
    df = spark.createDataFrame([(n,) for n in names], "f string")
    got = [r.d for r in df.select(dataset_from_file_name("f").alias("d")).collect()]
    assert got == ["orders", "order_items", "customers", "clickstream_dayX"]


def test_percentages_of_large_tables_round_half_up(spark):
    row = spark.range(1).select(
        half_up_hundredths(F.lit(500), F.lit(10_000_001)).alias("below"),
        half_up_hundredths(F.lit(500), F.lit(10_000_000)).alias("half"),
        half_up_hundredths(F.lit(1), F.lit(0)).alias("none")).first()
    assert (row["below"], row["half"], row["none"]) == (0, 1, None)


def test_times_with_a_line_feed_are_not_parsed(spark):
    df = spark.createDataFrame([("2026-07-08 10:00:00\n",), ("2026-07-08 10:00:00",)], "t string")
    assert [r[0] is None for r in df.select(parse_ntz("t", ORDER_TS_PATTERN)).collect()] == [True, False]


def test_line_total_is_exact_to_the_cent(spark):
    # made-up quantities and prices
    items = spark.createDataFrame([(2, 19.99), (1, 5.0), (3, 1.005), (1, None)],
                                  "quantity bigint, unit_price double")
    got = [r.t for r in items.select(line_total("quantity", "unit_price").alias("t")).collect()]
    assert got == [39.98, 5.0, 3.03, None]


def test_timestamp_text(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 7, 5, 23, 59, 59), 1.25)],
                               "base timestamp_ntz, off double")
    row = df.select(timestamp_text("base", "off").alias("s"),
                    timestamp_text("base", "off", millis=True).alias("ms")).first()
    assert row.s == "2026-07-06 00:00:00" and row.ms == "2026-07-06 00:00:00.250"
