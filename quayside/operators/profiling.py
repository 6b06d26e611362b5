"""Table profiling: counts, copies, null rates, ranges and distinct counts.

Each table is scanned once for its row count, null counts and numeric ranges
(one aggregate).  Exact distinct counts of the text-like columns come from one
unpivot of those columns into (column, value) pairs followed by a two-level
aggregation, so a wide table needs one extra shuffle rather than one per
column, and a frequent value is combined map-side before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.columns import half_up_hundredths, null_pct_text, to_double_hundredths

RANGE_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
               T.DecimalType, T.BooleanType)
WHOLE_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _is_range_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, RANGE_TYPES)


def _missing(field: T.StructField):
    c = F.col(field.name)
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _as_double(field: T.StructField):
    c = F.col(field.name)
    if isinstance(field.dataType, T.BooleanType):
        c = c.cast("int")
    return c.cast("double")


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and columns of each table."""
    return union_all([
        df.agg(F.count(F.lit(1)).alias("row_count"))
          .select(F.lit(name).alias("table_name"), "row_count",
                  F.lit(len(df.columns)).cast("int").alias("column_count"))
        for name, df in tables.items()])


def duplicate_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Whole-row copies beyond the first, nulls comparing equal."""
    frames = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0))
                                 .cast("bigint").alias("duplicate_rows"))
                      .select(F.lit(name).alias("table_name"), "duplicate_rows"))
    return union_all(frames)


def _column_stats(name: str, df: DataFrame) -> DataFrame:
    """One row per column: position, type, nulls, rows, min and max."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(_missing(f)).alias(f"_null_{i}"))
        if _is_range_type(f.dataType):
            aggs.append(F.min(_as_double(f)).alias(f"_min_{i}"))
            aggs.append(F.max(_as_double(f)).alias(f"_max_{i}"))
        if isinstance(f.dataType, WHOLE_TYPES):
            aggs.append(F.min(f.name).cast("bigint").alias(f"_least_{i}"))
            aggs.append(F.max(f.name).cast("bigint").alias(f"_most_{i}"))
    per_column = F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(_is_range_type(f.dataType)).alias("ranged"),
            F.col(f"_null_{i}").alias("nulls"),
            (F.col(f"_min_{i}") if _is_range_type(f.dataType)
             else F.lit(None).cast("double")).alias("min_value"),
            (F.col(f"_max_{i}") if _is_range_type(f.dataType)
             else F.lit(None).cast("double")).alias("max_value"),
            *[(F.col(f"_{bound}_{i}") if isinstance(f.dataType, WHOLE_TYPES)
               else F.lit(None).cast("bigint")).alias(bound) for bound in ("least", "most")],
        ) for i, f in enumerate(fields)])
    return (df.agg(*aggs).select("_rows", F.inline(per_column))
            .withColumn("table_name", F.lit(name)))


def _distinct_counts(name: str, df: DataFrame) -> DataFrame | None:
    """Exact distinct non-null values of every non-range column."""
    text_fields = [f for f in df.schema.fields if not _is_range_type(f.dataType)]
    if not text_fields:
        return None
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                               F.col(f.name).cast("string").alias("value"))
                      for f in text_fields])
    values = df.select(F.inline(pairs)).where(F.col("value").isNotNull())
    return (values.distinct()
            .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
            .withColumn("table_name", F.lit(name)))


def column_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: position, data_type, null hundredths of a
    percent, rows, nulls, min/max (range types, as DOUBLE; those of whole numbers also
    exactly, as ``least`` and ``most``) and exact distinct
    count of non-null values (other types; 0 when all are null)."""
    frames = []
    for name, df in tables.items():
        stats = _column_stats(name, df)
        distinct = _distinct_counts(name, df)
        if distinct is not None:
            stats = stats.join(distinct, ["table_name", "column_name"], "left")
        else:
            stats = stats.withColumn("distinct_values", F.lit(None).cast("bigint"))
        frames.append(stats.select(
            "table_name", "column_name", "position", "data_type", "ranged", "_rows", "nulls",
            half_up_hundredths(F.col("nulls"), F.col("_rows")).alias("null_hundredths"),
            "min_value", "max_value", "least", "most",
            F.when(~F.col("ranged"), F.coalesce(F.col("distinct_values"), F.lit(0)))
             .cast("bigint").alias("distinct_values")))
    return union_all(frames)


def null_rates(tables: dict[str, DataFrame]) -> DataFrame:
    """Percentage of missing values per table and column (two decimals)."""
    return column_profiles(tables).select(
        "table_name", "column_name",
        to_double_hundredths(F.col("null_hundredths")).alias("null_pct"))


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Numeric profile per table and column."""
    return column_profiles(tables).select(
        "table_name", "column_name", "data_type",
        to_double_hundredths(F.col("null_hundredths")).alias("null_pct"),
        "min_value", "max_value", "distinct_values")


def profile_report(tables: dict[str, DataFrame]) -> DataFrame:
    """The profile as report text: null share such as ``7.90%`` and a label
    ``[MIN to MAX]``, ``[N distinct clean values]`` or ``[All values Null]``."""
    p = column_profiles(tables)
    all_null = F.col("nulls") == F.col("_rows")
    bound = {
        "double": lambda c: F.format_string("%.2f", c),
        "boolean": lambda c: F.when(c > 0, F.lit("true")).otherwise(F.lit("false")),
    }
    range_label = F.lit(None).cast("string")
    for type_name, fmt in bound.items():
        range_label = F.when(F.col("data_type") == type_name,
                             F.concat(F.lit("["), fmt(F.col("min_value")), F.lit(" to "),
                                      fmt(F.col("max_value")), F.lit("]"))).otherwise(range_label)
    # Large whole numbers are not exact as DOUBLE.
    range_label = F.when(F.col("least").isNotNull(), F.concat(
        F.lit("["), F.col("least").cast("string"), F.lit(" to "), F.col("most").cast("string"),
        F.lit("]"))).otherwise(range_label)
    generic_range = F.concat(F.lit("["), F.col("min_value").cast("string"), F.lit(" to "),
                             F.col("max_value").cast("string"), F.lit("]"))
    label = (F.when(all_null, F.lit("[All values Null]"))
             .when(F.col("ranged"), F.coalesce(range_label, generic_range))
             .otherwise(F.concat(F.lit("["), F.col("distinct_values").cast("string"),
                                 F.lit(" distinct clean values]"))))
    return p.select("table_name", "column_name", "data_type",
                    null_pct_text(F.col("null_hundredths")).alias("null_pct"),
                    label.alias("label"))


def null_rate_matrix(rates: DataFrame, table_names: list[str], fill: float = 0.0) -> DataFrame:
    """One row per column name and one column per table; absent cells get
    ``fill`` (so by default 0 means both "no nulls" and "no such column")."""
    return (rates.groupBy("column_name").pivot("table_name", table_names)
            .agg(F.first("null_pct")).fillna(fill, subset=table_names))


def order_volume_by_day(orders: DataFrame) -> DataFrame:
    """Order rows and distinct non-null order ids per landing date."""
    return orders.groupBy("dt").agg(F.count(F.lit(1)).alias("order_rows"),
                                    F.countDistinct("order_id").alias("distinct_orders"))


def partition_scan_report(files: DataFrame, dt: str) -> DataFrame:
    """Bytes of each dataset against bytes of one landing date, with the
    saving a partition filter gives, from the landed-file inventory."""
    day = F.col("dt") == F.lit(dt).cast("date")
    sums = files.groupBy("dataset").agg(
        F.sum("size_bytes").cast("bigint").alias("total_bytes"),
        F.coalesce(F.sum(F.when(day, F.col("size_bytes"))), F.lit(0)).cast("bigint")
         .alias("partition_bytes"))
    saving = half_up_hundredths(F.col("total_bytes") - F.col("partition_bytes"),
                                F.col("total_bytes"))
    return sums.select("dataset", "total_bytes", "partition_bytes",
                       to_double_hundredths(saving).alias("reduction_pct"))


def file_sizes_by_partition(spark: SparkSession, root: str) -> DataFrame:
    """Sizes of the files under a ``dt=``-partitioned folder, listed with the
    binary-file source selecting only path, length and ``dt`` (file contents
    are never read)."""
    return (spark.read.format("binaryFile").load(root)
            .select("path", F.col("length").alias("size_bytes"), "dt"))
