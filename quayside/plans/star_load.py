"""Warehouse load: star-schema tables, the stored revenue summary and its refresh.

Tables are written as catalog tables over Parquet folders under a star root:

* ``dim_customer`` range-partitioned and sorted by ``customer_id``;
* ``dim_product`` range-partitioned and sorted by ``product_id``;
* ``fact_order_items`` bucketed by ``product_id`` and ``slice``, a hash of the order:
  the lines of a best-seller are spread over several buckets, so no task writes or
  joins them all;
* ``product_slices``: ``dim_product`` once for every slice, bucketed alike, so the
  fact-to-product join reads matching buckets side by side without an exchange;
* ``dim_date`` sorted by ``date_key``;
* ``mv_daily_category_revenue`` partitioned by ``date_key``: the stored
  summary, refreshed per date with partition overwrites.

Every write replaces the table, so a rerun never doubles rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import star
from quayside.operators.revenue import known_product_items
from quayside.sources.stored import current_version, read_stored, replace_table
from quayside.sources.tables import current_snapshot

STAR_DB = "retail_star"
VIEW_TABLE = "mv_daily_category_revenue"
PRODUCT_SLICES = "product_slices"
#: Buckets that the lines of one product are spread over, at most.
SLICES = 8
#: What the fact and ``product_slices`` are bucketed by and joined on.
SLICE_KEYS = ("product_id", "slice")


def default_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_database(spark: SparkSession, star_root: str, db: str = STAR_DB) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{star_root}/{db}.db'")


def write_sorted_table(df: DataFrame, table: str, path: str, sort_cols: list[str]) -> None:
    """Range-partition and sort by ``sort_cols`` so each file covers a key
    range and Parquet statistics can skip row groups."""
    (df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
     .write.mode("overwrite").option("path", path).format("parquet").saveAsTable(table))


def write_bucketed_table(df: DataFrame, table: str, path: str, keys: tuple[str, ...],
                         buckets: int) -> None:
    """Hash-bucket by ``keys`` into ``buckets`` files, each sorted by them.  Rows are
    first moved to the task of their bucket, so that not every task writes a file
    to every bucket.  Tables bucketed alike on the join keys are joined bucket by
    bucket with no shuffle."""
    (df.repartition(buckets, *keys).write.mode("overwrite").option("path", path).format("parquet")
     .bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(table))


def sliced_fact(fact: DataFrame) -> DataFrame:
    """``fact`` with the slice of each line; the lines of an order stay together."""
    return fact.withColumn("slice", F.pmod(F.xxhash64("order_id"), F.lit(SLICES)).cast("int"))


def product_slices(products: DataFrame) -> DataFrame:
    """Every product once for each slice that its lines can be in."""
    return products.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))


def build_star(customers: DataFrame, products: DataFrame,
               items: DataFrame) -> dict[str, DataFrame]:
    """The four star tables as DataFrames (nothing is written)."""
    fact = star.fact_order_items(known_product_items(items, products))
    return {
        "dim_customer": star.dim_customer(customers),
        "dim_product": star.dim_product(products),
        "fact_order_items": fact,
        "dim_date": star.dim_date(fact),
    }


def rejected_keys(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Keys left out of the dimensions, with the reason."""
    return star.dimension_rejects(
        current_snapshot(customers), "customer_id", star.CUSTOMER_COLUMNS, "dim_customer"
    ).unionByName(star.dimension_rejects(
        current_snapshot(products), "product_id", star.PRODUCT_COLUMNS, "dim_product"))


def write_star_table(spark: SparkSession, name: str, df: DataFrame, star_root: str,
                     buckets: int | None = None, db: str = STAR_DB) -> str:
    """Write one star table with its layout; returns the qualified name.

    ``df`` has the declared columns; ``product_slices`` is made from ``dim_product``.
    """
    ensure_database(spark, star_root, db)
    table, path = f"{db}.{name}", f"{star_root}/{name}"
    n = buckets or default_buckets(spark)
    if name == "dim_customer":
        write_sorted_table(df, table, path, ["customer_id"])
    elif name == "dim_product":
        write_sorted_table(df, table, path, ["product_id"])
    elif name == PRODUCT_SLICES:
        write_bucketed_table(product_slices(df), table, path, SLICE_KEYS, n)
    elif name == "fact_order_items":
        write_bucketed_table(sliced_fact(df), table, path, SLICE_KEYS, n)
    elif name == "dim_date":
        write_sorted_table(df, table, path, ["date_key"])
    else:
        raise ValueError(f"unknown star table {name}")
    return table


def load_star(spark: SparkSession, customers: DataFrame, products: DataFrame,
              items: DataFrame, star_root: str, buckets: int | None = None,
              db: str = STAR_DB) -> dict[str, str]:
    """Write dimensions, then the fact, then the date dimension and the sliced products
    read from the stored tables; the rejected dimension keys go to ``<star_root>/rejects``."""
    tables = build_star(customers, products, items)
    names = {}
    for name in ("dim_customer", "dim_product", "fact_order_items"):
        names[name] = write_star_table(spark, name, tables[name], star_root, buckets, db)
    stored_fact = spark.table(names["fact_order_items"])
    names["dim_date"] = write_star_table(spark, "dim_date", star.dim_date(stored_fact),
                                         star_root, buckets, db)
    names[PRODUCT_SLICES] = write_star_table(
        spark, PRODUCT_SLICES, spark.table(names["dim_product"]), star_root, buckets, db)
    rejected_keys(customers, products).write.mode("overwrite").parquet(f"{star_root}/rejects")
    return names


def table_row_counts(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    """Row count of each stored table."""
    parts = [spark.table(full).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(short).alias("table_name"), "row_count")
             for short, full in names.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def create_revenue_view(spark: SparkSession, fact: DataFrame, products: DataFrame,
                        dates: DataFrame, star_root: str, db: str = STAR_DB,
                        on: tuple[str, ...] = ("product_id",)) -> str:
    """Store daily category revenue over the star join as a table
    partitioned by ``date_key``; returns its qualified name.  Over the stored fact and
    ``product_slices``, joined on ``SLICE_KEYS``, no line moves for the join."""
    ensure_database(spark, star_root, db)
    table = f"{db}.{VIEW_TABLE}"
    summary = star.revenue_by_date_category(fact, products, dates, on)
    (summary.select("category", "total_orders", "total_quantity", "revenue", "date_key")
     .write.mode("overwrite").option("path", f"{star_root}/{VIEW_TABLE}")
     .option("partitionOverwriteMode", "dynamic")
     .format("parquet").partitionBy("date_key").saveAsTable(table))
    return table


def refresh_revenue_view(spark: SparkSession, table: str, fact: DataFrame,
                         products: DataFrame, touched_dates: DataFrame) -> None:
    """Recompute the stored summary for ``touched_dates`` (column ``dt``) only.

    The touched dates' rows are recomputed from the fact restricted to those
    dates (a semi join, which prunes partitions on a date-partitioned fact)
    and replace their partitions; partitions of other dates are not touched.
    A touched date that no longer has rows is emptied with a static partition
    overwrite, so it disappears from the summary.
    """
    dates = touched_dates.select(F.col("dt").alias("date_key")).distinct()
    fact_part = fact.join(dates.withColumnRenamed("date_key", "dt"), "dt", "left_semi")
    summary = star.revenue_by_date_category(fact_part, products, dates)
    fresh = summary.select("category", "total_orders", "total_quantity", "revenue",
                           "date_key")
    # The summary has a row per date and category; kept, so that it is computed once.
    fresh.persist()
    try:
        # the table carries partitionOverwriteMode=dynamic, so only the dates in
        # ``fresh`` are replaced, whatever the session's default mode is
        fresh.write.option("partitionOverwriteMode", "dynamic").insertInto(table, overwrite=True)
        emptied = dates.join(fresh.select("date_key").distinct(), "date_key", "left_anti").collect()
    finally:
        fresh.unpersist()
    for row in emptied:
        day = row["date_key"].isoformat()
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (date_key = DATE'{day}') "
                  "SELECT CAST(NULL AS STRING), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), "
                  "CAST(NULL AS DOUBLE) WHERE false")


def read_revenue_view(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select("date_key", "category", "total_orders",
                                     "total_quantity", "revenue")


PRODUCT_HISTORY_SCHEMA = ("product_id string, product_name string, category string, "
                          "unit_price decimal(10,2), active_flag boolean, valid_from date, "
                          "valid_to date, is_current boolean")


def load_product_history(spark: SparkSession, products: DataFrame, root: str) -> None:
    """Bring the stored product history up to the latest snapshot of ``products``.

    Only snapshots later than the last one loaded are read.  Versions still
    valid stand for that last snapshot: each goes on, or ends where the new
    snapshots differ.  Without a new snapshot nothing changes.
    """
    latest = products.select(F.max("dt")).first()[0]
    last = current_version(spark, root)
    if latest is None or (last and last["label"] >= latest.isoformat()):
        return
    if last is None:
        history = star.product_versions(products)
    else:
        loaded = F.lit(date.fromisoformat(last["label"]))
        stored = read_stored(spark, root, PRODUCT_HISTORY_SCHEMA)
        valid = stored.where("is_current")
        columns = [*star.PRODUCT_COLUMNS, "dt"]
        after = star.product_versions(
            valid.withColumn("dt", loaded).withColumn("unit_price", F.col("unit_price").cast("double"))
            .select(*columns).unionByName(products.where(F.col("dt") > loaded).select(*columns)))
        begun = valid.select("product_id", F.col("valid_from").alias("_begun"))
        history = stored.where("not is_current").unionByName(
            after.join(begun, "product_id", "left")
            .withColumn("valid_from", F.when(F.col("valid_from") == loaded, F.col("_begun"))
                        .otherwise(F.col("valid_from"))).drop("_begun"))
    replace_table(history, root, label=latest.isoformat())


def read_product_history(spark: SparkSession, root: str) -> DataFrame:
    return read_stored(spark, root, PRODUCT_HISTORY_SCHEMA)
