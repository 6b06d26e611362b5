"""Profiling reports over the five raw tables and the landed-file inventory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import distribution, profiling
from quayside.sources.tables import RAW_TABLES, current_snapshot, read_table

SCAN_REPORT_DATE = "2026-07-09"

# Column names and SQL types of the raw tables, in table order; used to spell
# out the DuckDB statements of the profiles below.
RAW_COLUMNS = {
    "raw_customers": [("customer_id", "string"), ("customer_name", "string"),
                      ("email", "string"), ("country", "string"), ("dt", "date"),
                      ("file_id", "bigint")],
    "raw_products": [("product_id", "string"), ("product_name", "string"),
                     ("category", "string"), ("unit_price", "double"),
                     ("active_flag", "boolean"), ("dt", "date"), ("file_id", "bigint")],
    "raw_orders": [("order_id", "string"), ("customer_id", "string"), ("order_ts", "string"),
                   ("store_region", "string"), ("status", "string"),
                   ("discount_code", "string"), ("dt", "date"), ("file_id", "bigint")],
    "raw_order_items": [("order_id", "string"), ("product_id", "string"),
                        ("quantity", "bigint"), ("unit_price", "double"),
                        ("line_total", "double"), ("discount_code", "string"),
                        ("dt", "date"), ("file_id", "bigint")],
    "raw_clickstream": [("session_id", "string"), ("customer_id", "string"),
                        ("event_timestamp", "string"), ("event_type", "string"),
                        ("page_url", "string"), ("device_type", "string"), ("dt", "date"),
                        ("file_id", "bigint")],
}


def _null_rate_row(table: str, col: str, dtype: str) -> str:
    missing = f"{col} IS NULL" + (f" OR isnan({col})" if dtype == "double" else "")
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
            f"(((20000 * count_if({missing}) + count(*)) // (2 * count(*))) / 100.0)::DOUBLE "
            f"AS null_pct FROM {table}")


TABLE_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count, "
    f"{len(cols)}::INTEGER AS column_count FROM {t}" for t, cols in RAW_COLUMNS.items())

DUPLICATE_ROW_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) - "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))::BIGINT AS duplicate_rows"
    for t in RAW_COLUMNS)

NULL_RATES_SQL = "\nUNION ALL ".join(
    _null_rate_row(t, c, d) for t, cols in RAW_COLUMNS.items() for c, d in cols)

_RANGED = ("bigint", "double", "boolean")


def _profile_row(t: str, c: str, d: str) -> str:
    pct = f"((20000 * count_if({c} IS NULL) + count(*)) // (2 * count(*))) / 100.0"
    if d in _RANGED:
        expr = f"CAST({c} AS INTEGER)" if d == "boolean" else c
        rest = (f"min({expr})::DOUBLE AS min_value, max({expr})::DOUBLE AS max_value, "
                f"NULL::BIGINT AS distinct_values")
    else:
        rest = (f"NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, "
                f"count(DISTINCT {c})::BIGINT AS distinct_values")
    return (f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{d}' AS data_type, "
            f"({pct})::DOUBLE AS null_pct, {rest} FROM {t}")


PROFILE_COLUMNS_SQL = "\nUNION ALL ".join(
    _profile_row(t, c, d) for t, cols in RAW_COLUMNS.items() for c, d in cols)

LAKE_PROFILE_REPORT_SQL = f"""
WITH p AS ({PROFILE_COLUMNS_SQL}),
n AS (SELECT *, round(null_pct * 100)::BIGINT AS h FROM p)
SELECT table_name, column_name, data_type,
       printf('%d.%02d%%', h // 100, h % 100) AS null_pct,
       CASE WHEN min_value IS NULL AND (distinct_values IS NULL OR distinct_values = 0)
              THEN '[All values Null]'
            WHEN data_type = 'bigint'
              THEN '[' || min_value::BIGINT || ' to ' || max_value::BIGINT || ']'
            WHEN data_type = 'double'
              THEN '[' || printf('%.2f', min_value) || ' to ' || printf('%.2f', max_value) || ']'
            WHEN data_type = 'boolean'
              THEN '[' || (min_value > 0)::VARCHAR || ' to ' || (max_value > 0)::VARCHAR || ']'
            ELSE '[' || distinct_values || ' distinct clean values]' END AS label
FROM n
"""

NULL_RATE_MATRIX_SQL = f"""
WITH r AS ({NULL_RATES_SQL})
SELECT column_name,
       coalesce(max(null_pct) FILTER (WHERE table_name = 'raw_customers'), 0.0) AS raw_customers,
       coalesce(max(null_pct) FILTER (WHERE table_name = 'raw_products'), 0.0) AS raw_products,
       coalesce(max(null_pct) FILTER (WHERE table_name = 'raw_orders'), 0.0) AS raw_orders,
       coalesce(max(null_pct) FILTER (WHERE table_name = 'raw_order_items'), 0.0)
         AS raw_order_items,
       coalesce(max(null_pct) FILTER (WHERE table_name = 'raw_clickstream'), 0.0)
         AS raw_clickstream
FROM r GROUP BY 1
"""

LINE_TOTAL_HISTOGRAM_SQL = """
WITH v AS (SELECT line_total AS v FROM raw_order_items WHERE line_total IS NOT NULL),
s AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 50 AS w FROM v),
b AS (SELECT CASE WHEN s.w = 0 THEN 1
                  ELSE least(50, greatest(1, (SELECT max(k) FROM range(1, 52) t(k)
                                               WHERE s.lo + (k - 1) * s.w <= v.v))) END AS bin
      FROM v, s)
SELECT r.k::INTEGER AS bin, s.lo + (r.k - 1) * s.w AS lower, s.lo + r.k * s.w AS upper,
       (SELECT count(*) FROM b WHERE b.bin = r.k)::BIGINT AS count
FROM range(1, 51) r(k), s
"""

PARTITION_SCAN_REPORT_SQL = f"""
SELECT dataset, sum(size_bytes)::BIGINT AS total_bytes,
       coalesce(sum(size_bytes) FILTER (WHERE dt = DATE '{SCAN_REPORT_DATE}'), 0)::BIGINT
         AS partition_bytes,
       ((20000 * (sum(size_bytes) - coalesce(sum(size_bytes) FILTER
          (WHERE dt = DATE '{SCAN_REPORT_DATE}'), 0)) + sum(size_bytes))
        // (2 * sum(size_bytes)) / 100.0)::DOUBLE AS reduction_pct
FROM landed_files GROUP BY 1
"""

ORDER_VOLUME_BY_DAY_SQL = """
SELECT dt, count(*)::BIGINT AS order_rows, count(DISTINCT order_id)::BIGINT AS distinct_orders
FROM raw_orders GROUP BY 1
"""


def raw_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in RAW_TABLES}


def table_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of each raw table."""
    return profiling.table_counts(raw_tables(spark, tables_dir))


def duplicate_row_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-row copies beyond the first in each raw table."""
    return profiling.duplicate_rows(raw_tables(spark, tables_dir))


def null_rates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of missing values per raw table and column."""
    return profiling.null_rates(raw_tables(spark, tables_dir))


def profile_columns_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, null share and range or distinct count per raw column."""
    return profiling.profile_columns(raw_tables(spark, tables_dir))


def lake_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile as report text per raw table and column."""
    return profiling.profile_report(raw_tables(spark, tables_dir))


def null_rate_matrix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null percentages with one row per column name, one column per table."""
    rates = profiling.null_rates(raw_tables(spark, tables_dir))
    return profiling.null_rate_matrix(rates, list(RAW_TABLES))


def line_total_histogram_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifty equal-width bins of order line totals, empty bins included."""
    items = read_table(spark, tables_dir, "raw_order_items")
    return distribution.histogram(spark, items, "line_total", 50)


def line_total_density_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of order line totals on 200 points."""
    items = read_table(spark, tables_dir, "raw_order_items")
    return distribution.kernel_density(spark, items, "line_total", 200)


def partition_scan_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of a full scan against one landing date, per dataset."""
    files = read_table(spark, tables_dir, "landed_files")
    return profiling.partition_scan_report(files, SCAN_REPORT_DATE)


def order_volume_by_day_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows and distinct orders per landing date."""
    return profiling.order_volume_by_day(read_table(spark, tables_dir, "raw_orders"))


# A category's canonical spelling: HTML '&amp;' and the word 'and' (any case)
# read as '&', runs of spaces or tabs become one space, ends are trimmed, and
# letters are lower-cased.
CATEGORY_SPELLING_VARIANTS_SQL = r"""
WITH cur AS (SELECT category FROM raw_products
             WHERE dt = (SELECT max(dt) FROM raw_products) AND category IS NOT NULL),
c AS (
  SELECT category,
         lower(trim(regexp_replace(
           regexp_replace(replace(category, '&amp;', '&'), '(?i)\band\b', '&', 'g'),
           '\s+', ' ', 'g'))) AS canonical_category
  FROM cur)
SELECT canonical_category, category, count(*)::BIGINT AS products,
       (count(*) OVER (PARTITION BY canonical_category))::BIGINT AS variants
FROM (SELECT canonical_category, category FROM c) GROUP BY 1, 2
"""


def canonical_category(col: str = "category") -> Column:
    """The canonical spelling of a category (see the SQL above)."""
    text = F.replace(F.col(col), F.lit("&amp;"), F.lit("&"))
    text = F.regexp_replace(text, r"(?i)\band\b", "&")
    text = F.regexp_replace(text, r"\s+", " ")
    return F.lower(F.trim(text))


def category_spelling_variants_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each exact category text of the current product snapshot with its
    canonical spelling, its product rows, and how many spellings share that
    canonical form."""
    products = current_snapshot(read_table(spark, tables_dir, "raw_products"))
    spelled = (products.where(F.col("category").isNotNull())
               .select("category", canonical_category().alias("canonical_category"))
               .groupBy("canonical_category", "category")
               .agg(F.count(F.lit(1)).alias("products")))
    variants = spelled.groupBy("canonical_category").agg(F.count(F.lit(1)).alias("variants"))
    return spelled.join(variants, "canonical_category").select(
        "canonical_category", "category", "products", "variants")
