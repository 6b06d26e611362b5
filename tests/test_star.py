"""Star-schema loads, rule checks and the stored revenue summary."""

import pytest

from quayside.plans import star_reports as sr
from tests.conftest import assert_same_rows, duck_rows


@pytest.mark.parametrize("func,sql", [
    (sr.load_dim_customer_report, sr.DIM_CUSTOMER_SQL),
    (sr.load_dim_product_report, sr.DIM_PRODUCT_SQL),
    (sr.load_fact_order_items_report, sr.FACT_ORDER_ITEMS_SQL),
    (sr.build_dim_date_report, sr.DIM_DATE_SQL),
    (sr.load_star_schema_report, sr.LOAD_STAR_SCHEMA_SQL),
    (sr.dimension_rejects_report, sr.DIMENSION_REJECTS_SQL),
    (sr.schema_violations_report, sr.SCHEMA_VIOLATIONS_SQL),
    (sr.category_revenue_report, sr.CATEGORY_REVENUE_SQL),
    (sr.create_revenue_view_report, sr.REVENUE_VIEW_SQL),
    (sr.refresh_revenue_view_report, sr.REVENUE_VIEW_SQL),
    (sr.bucketed_fact_product_join_report, sr.CATEGORY_REVENUE_SQL),
])
def test_matches_duckdb(spark, mid_dir, func, sql):
    assert_same_rows(func(spark, mid_dir), duck_rows(mid_dir, sql))


def test_refresh_drops_emptied_dates_and_keeps_others(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F
    from quayside.operators import star
    from quayside.operators.revenue import known_product_items
    from quayside.plans import star_load
    from quayside.sources.tables import read_table
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        items = read_table(spark, small_dir, "raw_order_items")
        products = read_table(spark, small_dir, "raw_products")
        fact = star.fact_order_items(known_product_items(items, products))
        dim_p = star.dim_product(products)
        table = star_load.create_revenue_view(spark, fact, dim_p, star.dim_date(fact),
                                              str(tmp_path / "star"))
        days = sorted(r.dt for r in fact.select("dt").distinct().collect())
        gone, kept = days[0], days[1:]
        before = {tuple(r) for r in star_load.read_revenue_view(spark, table)
                  .where(F.col("date_key") != gone).collect()}
        touched = spark.createDataFrame([(gone,)], "dt date")
        star_load.refresh_revenue_view(spark, table, fact.where(F.col("dt") != gone), dim_p,
                                       touched)
        after = star_load.read_revenue_view(spark, table).collect()
        assert {r.date_key for r in after} == set(kept)
        assert {tuple(r) for r in after} == before
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def test_customer_email_changes(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        assert_same_rows(sr.customer_email_changes_report(spark, folder),
                         duck_rows(folder, sr.CUSTOMER_EMAIL_CHANGES_SQL))


def test_email_change_rules(spark):
    from quayside.operators import star
    # made-up customer snapshots for the test
    rows = [("2026-07-08", "C1", "a@x"), ("2026-07-15", "C1", "b@x"),
            ("2026-07-08", "C2", None), ("2026-07-15", "C2", "c@x"),
            ("2026-07-08", "C3", "d@x"), ("2026-07-15", "C3", "d@x"), ("2026-07-15", "C3", "d@x"),
            ("2026-07-08", "C4", "e@x"), ("2026-07-15", "C4", "f@x"), ("2026-07-15", "C4", "g@x"),
            ("2026-07-15", "C5", "h@x"), ("2026-07-21", "C5", "i@x")]
    df = spark.createDataFrame(rows, "dt string, customer_id string, email string") \
        .selectExpr("CAST(dt AS DATE) AS dt", "customer_id", "email")
    got = {(r.customer_id, str(r.previous_dt), str(r.dt))
           for r in star.attribute_changes(df, "customer_id", ["customer_id", "email"],
                                           "email").collect()}
    assert got == {("C1", "2026-07-08", "2026-07-15"), ("C2", "2026-07-08", "2026-07-15"),
                   ("C5", "2026-07-15", "2026-07-21")}


def test_conform_rejects_rule_breaks(spark):
    from pyspark.errors import PySparkException
    from quayside.operators import star
    # made-up dimension rows for the test: one name longer than 200 characters
    ok = spark.createDataFrame([("C1", "Ana", None, "NA")],
                               "customer_id string, customer_name string, email string, "
                               "country string")
    out = star.conform(ok, star.DIM_CUSTOMER, "dim_customer")
    assert out.columns == ["customer_id", "customer_name", "email", "city", "state", "country"]
    assert out.first().country == "NA"
    too_long = spark.createDataFrame([("C2", "x" * 201, None, "GB")], ok.schema)
    with pytest.raises(PySparkException, match="dim_customer.customer_name breaks max_length"):
        star.conform(too_long, star.DIM_CUSTOMER, "dim_customer").collect()
    no_key = spark.createDataFrame([(None, "Bo", None, "GB")], ok.schema)
    with pytest.raises(PySparkException, match="customer_id breaks not_null"):
        star.conform(no_key, star.DIM_CUSTOMER, "dim_customer").collect()


def test_dim_customer_is_stored_range_sorted(spark, mid_dir):
    from pyspark.sql import functions as F
    stored = sr.load_dim_customer_report(spark, mid_dir)
    per_file = (stored.withColumn("f", F.input_file_name())
                .groupBy("f").agg(F.min("customer_id").alias("lo"),
                                  F.max("customer_id").alias("hi"),
                                  F.collect_list("customer_id").alias("ids"))
                .orderBy("lo").collect())
    for left, right in zip(per_file, per_file[1:]):
        assert left.hi < right.lo
    for row in per_file:
        assert row.ids == sorted(row.ids)


def test_a_best_seller_is_spread_over_buckets(spark, tmp_path):
    from pyspark.sql import functions as F
    from quayside.plans import star_load
    # made-up order lines: half of them are of one product
    lines = spark.range(8000).select(
        F.when(F.col("id") % 2 == 0, "P0").otherwise(F.concat(F.lit("P"), "id")).alias("product_id"),
        F.concat(F.lit("O"), "id").alias("order_id"), F.lit(1.0).alias("line_total"))
    products = lines.select("product_id").distinct().withColumn("category", F.lit("Home"))
    root = str(tmp_path / "star")
    fact = star_load.write_star_table(spark, "fact_order_items", lines, root, 16, "spread_star")
    dim = star_load.write_star_table(spark, star_load.PRODUCT_SLICES, products, root, 16, "spread_star")
    files = spark.table(fact).groupBy(F.input_file_name().alias("file")).count().collect()
    assert len(files) == 16 and max(f["count"] for f in files) < 8000 / 4
    revenue = sr.bucketed_category_revenue(spark, fact, dim)
    assert [tuple(r) for r in revenue.collect()] == [("Home", 8000.0)]
    plan = revenue._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange" in line and "product_id" in line]
    spark.sql("DROP DATABASE spread_star CASCADE")
