"""Star-schema building blocks: column rules, dimensions, fact and dates.

Tables are declared as ordered column specs.  ``conform`` fits a DataFrame to a
spec by column *name* (never by position), casts to the declared types, and
makes the load fail when a value breaks a rule: a null in a NOT NULL column,
text longer than its declared length, or a number outside its declared type.
Parquet itself enforces none of these, so the checks are expressions in the
same projection (``raise_error``), evaluated while the rows are written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.columns import date_parts
from quayside.operators.revenue import revenue_measures
from quayside.sources.tables import current_snapshot


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    sql_type: str
    max_length: int | None = None
    not_null: bool = False


DIM_CUSTOMER = (
    ColumnSpec("customer_id", "string", 50, True),
    ColumnSpec("customer_name", "string", 200),
    ColumnSpec("email", "string", 200),
    ColumnSpec("city", "string", 100),
    ColumnSpec("state", "string", 100),
    ColumnSpec("country", "string", 100),
)
DIM_PRODUCT = (
    ColumnSpec("product_id", "string", 50, True),
    ColumnSpec("product_name", "string", 200),
    ColumnSpec("category", "string", 100),
    ColumnSpec("unit_price", "decimal(10,2)"),
    ColumnSpec("active_flag", "boolean"),
)
FACT_ORDER_ITEMS = (
    ColumnSpec("product_id", "string", 50),
    ColumnSpec("order_id", "string", 50),
    ColumnSpec("quantity", "int"),
    ColumnSpec("unit_price", "double"),
    ColumnSpec("line_total", "double"),
    ColumnSpec("discount_code", "string", 100),
    ColumnSpec("dt", "date"),
)
DIM_DATE = (
    ColumnSpec("date_key", "date", None, True),
    ColumnSpec("year", "int"),
    ColumnSpec("month", "int"),
    ColumnSpec("day", "int"),
    ColumnSpec("quarter", "int"),
)
TABLE_SPECS = {"dim_customer": DIM_CUSTOMER, "dim_product": DIM_PRODUCT,
               "fact_order_items": FACT_ORDER_ITEMS, "dim_date": DIM_DATE}

# Dimension source columns and keys.
CUSTOMER_COLUMNS = ["customer_id", "customer_name", "email", "country"]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "unit_price", "active_flag"]

NOT_NULL, MAX_LENGTH, NUMERIC_RANGE = "not_null", "max_length", "numeric_range"


def _range_violation(value: Column, sql_type: str) -> Column | None:
    """True when a non-null value does not fit the declared numeric type."""
    if sql_type in ("int", "bigint", "smallint") or sql_type.startswith("decimal"):
        return value.isNotNull() & value.try_cast(sql_type).isNull()
    return None


def rule_checks(spec: tuple[ColumnSpec, ...],
                source_columns: list[str]) -> list[tuple[str, str, Column]]:
    """(column, rule, violation) for every rule of ``spec`` whose column exists
    in the source.  Nulls pass length and range rules."""
    checks = []
    for col in spec:
        if col.name not in source_columns:
            continue
        value = F.col(col.name)
        if col.not_null:
            checks.append((col.name, NOT_NULL, value.isNull()))
        if col.max_length is not None:
            checks.append((col.name, MAX_LENGTH, F.length(value) > col.max_length))
        violation = _range_violation(value, col.sql_type)
        if violation is not None:
            checks.append((col.name, NUMERIC_RANGE, violation))
    return checks


def violation_counts(df: DataFrame, target: str, spec: tuple[ColumnSpec, ...]) -> DataFrame:
    """Rows breaking each rule of ``spec`` (zero counts included), one agg."""
    checks = rule_checks(spec, df.columns)
    counts = df.agg(*[F.count_if(F.coalesce(v, F.lit(False))).alias(f"_v{i}")
                      for i, (_, _, v) in enumerate(checks)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"),
                              F.col(f"_v{i}").cast("bigint").alias("violations"))
                     for i, (c, r, _) in enumerate(checks)])
    return counts.select(F.lit(target).alias("target_table"), F.inline(rows))


def conform(df: DataFrame, spec: tuple[ColumnSpec, ...], table: str) -> DataFrame:
    """Fit ``df`` to a declared table by column name: missing columns are
    null, values are cast to the declared types, and any rule violation fails
    the job with an error naming the table, column and rule."""
    out = []
    for col in spec:
        value = F.col(col.name) if col.name in df.columns else F.lit(None)
        checks = rule_checks((col,), [col.name])
        for _, rule, violation in checks:
            if col.name not in df.columns and rule != NOT_NULL:
                continue
            bad = violation if col.name in df.columns else F.lit(True)
            value = F.when(F.coalesce(bad, F.lit(False)),
                           F.raise_error(F.lit(f"{table}.{col.name} breaks {rule}"))) \
                .otherwise(value)
        out.append(value.cast(col.sql_type).alias(col.name))
    return df.select(*out)


def dimension_versions(snapshot: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per key of a snapshot (exact copies collapsed): ``versions`` = distinct
    rows with that key and ``row`` = one of them.  Two aggregations, both
    combined map-side, so a key with many copies never sits in one task."""
    distinct = snapshot.select(*columns).distinct()
    others = [c for c in columns if c != key]
    return distinct.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.first(F.struct(*others)).alias("row"))


def dimension_rows(snapshot: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Rows of keys that are non-null and have exactly one distinct version."""
    v = dimension_versions(snapshot, key, columns)
    return v.where(F.col(key).isNotNull() & (F.col("versions") == 1)).select(key, "row.*")


def dimension_rejects(snapshot: DataFrame, key: str, columns: list[str],
                      dimension: str) -> DataFrame:
    """Keys left out of a dimension: the null key and keys with conflicting
    versions."""
    v = dimension_versions(snapshot, key, columns)
    return (v.where(F.col(key).isNull() | (F.col("versions") > 1))
            .select(F.lit(dimension).alias("dimension"),
                    F.col(key).alias("key_value"),
                    F.when(F.col(key).isNull(), F.lit("null_key"))
                     .otherwise(F.lit("conflicting_rows")).alias("reason"),
                    F.col("versions").cast("bigint").alias("versions")))


def dim_customer(customers: DataFrame) -> DataFrame:
    """Customer dimension from the current customer snapshot."""
    rows = dimension_rows(current_snapshot(customers), "customer_id", CUSTOMER_COLUMNS)
    return conform(rows, DIM_CUSTOMER, "dim_customer")


def dim_product(products: DataFrame) -> DataFrame:
    """Product dimension from the current product snapshot, price DECIMAL(10,2)."""
    rows = dimension_rows(current_snapshot(products), "product_id", PRODUCT_COLUMNS)
    return conform(rows, DIM_PRODUCT, "dim_product")


def fact_order_items(known_items: DataFrame) -> DataFrame:
    """Fact rows from curated order lines, matched to the table by name."""
    return conform(known_items, FACT_ORDER_ITEMS, "fact_order_items")


def dim_date(fact: DataFrame, date_col: str = "dt") -> DataFrame:
    """One row per non-null date present in the fact, with its parts."""
    dates = fact.select(F.col(date_col).alias("date_key")).where(
        F.col("date_key").isNotNull()).distinct()
    return dates.select("date_key", *date_parts("date_key"))


def revenue_by_date_category(fact: DataFrame, products: DataFrame, dates: DataFrame,
                             on: tuple[str, ...] = ("product_id",)) -> DataFrame:
    """Daily category revenue over the star join: fact to product on
    ``on`` and to the date dimension on dt = date_key.

    The date dimension has one row per calendar day present in the fact, so
    its size is bounded by the number of days covered (a few thousand rows
    for decades of data); it is broadcast, as the replicated dimension it is.
    """
    joined = (fact.select("dt", *on, "order_id", "quantity", "line_total")
              .join(products.select(*on, "category"), [*on], "inner")
              .join(F.broadcast(dates.select("date_key")),
                    F.col("dt") == F.col("date_key"), "inner"))
    return joined.groupBy("date_key", "category").agg(*revenue_measures(revenue_name="revenue"))


def attribute_changes(snapshots: DataFrame, key: str, columns: list[str],
                      attribute: str, date_col: str = "dt") -> DataFrame:
    """Keys whose ``attribute`` differs between consecutive snapshots.

    Within each snapshot exact copies are collapsed and only keys with a
    single version are compared (null keys and conflicting versions are
    dimension rejects), so each key pairs at most one row with one row.  The
    previous snapshot of each date comes from the table's distinct snapshot
    dates, a list bounded by the number of snapshots.  Nulls compare as
    values: a change from or to null counts.
    """
    versions = snapshots.select(date_col, *columns).distinct()
    single = (versions.groupBy(date_col, key)
              .agg(F.count(F.lit(1)).alias("_versions"), F.first(attribute).alias(attribute))
              .where(F.col(key).isNotNull() & (F.col("_versions") == 1))
              .drop("_versions"))
    dates = snapshots.select(date_col).distinct()
    previous = dates.select(
        F.col(date_col),
        F.lag(date_col).over(Window.orderBy(date_col)).alias("previous_dt"))
    current = single.join(F.broadcast(previous), date_col)
    earlier = single.select(F.col(key), F.col(date_col).alias("previous_dt"),
                            F.col(attribute).alias(f"previous_{attribute}"))
    joined = current.join(earlier, [key, "previous_dt"], "inner")
    return (joined.where(~F.col(attribute).eqNullSafe(F.col(f"previous_{attribute}")))
            .select(key, "previous_dt", F.col(date_col).alias(date_col),
                    f"previous_{attribute}", attribute))


def product_versions(products: DataFrame) -> DataFrame:
    """Every version of a product over the snapshots, with the dates it was valid.

    Within a snapshot exact copies count once, and a product that is still on
    several rows is absent.  A version lasts as long as successive snapshots
    hold the same values; ``valid_to`` is the first snapshot after it, or null.
    """
    # One row per snapshot.
    by_date = Window.orderBy("dt")
    snapshots = products.where(F.col("dt").isNotNull()).select("dt").distinct().select(
        "dt", F.row_number().over(by_date).alias("_no"), F.lead("dt").over(by_date).alias("_next"))
    values = F.struct("product_name", "category",
                      F.col("unit_price").cast("decimal(10,2)").alias("unit_price"), "active_flag")
    single = (products.select("dt", *PRODUCT_COLUMNS).distinct()
              .where(F.col("product_id").isNotNull()).groupBy("dt", "product_id")
              .agg(F.count(F.lit(1)).alias("_rows"), F.first(values).alias("_values"))
              .where("_rows = 1"))
    # The windows hold one row per snapshot of a product.
    along = Window.partitionBy("product_id").orderBy("_no")
    goes_on = ((F.lag("_no").over(along) == F.col("_no") - 1)
               & F.lag("_values").over(along).eqNullSafe(F.col("_values")))
    return (single.join(snapshots, "dt")
            .withColumn("_new", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
            .withColumn("_version", F.sum("_new").over(along))
            .groupBy("product_id", "_version")
            .agg(F.first("_values").alias("_values"), F.min("dt").alias("valid_from"),
                 F.max_by("_next", "_no").alias("valid_to"))
            .select("product_id", "_values.*", "valid_from", "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))
