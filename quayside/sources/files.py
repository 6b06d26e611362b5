"""File readers and writers for the lake zones.

Readers take declared schemas: raw text formats are never inferred in jobs,
so a missing field is null instead of a changed schema, and a day that gained
a column reads the same as one that lacks it.  Writers overwrite only the
partitions they write (dynamic partition overwrite), so a rerun replaces its
own output instead of appending to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.session import list_paths_together, path_exists, stored_bytes
from quayside.sources.csv_blocks import scan_csv_blocks

# Declared superset schemas of the raw datasets as they sit in the files.
CUSTOMER_FIELDS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("country", T.StringType()),
])
PRODUCT_FIELDS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("active_flag", T.BooleanType()),
])
ORDER_FIELDS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_ts", T.StringType()),
    T.StructField("store_region", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("discount_code", T.StringType()),
])
ORDER_ITEM_FIELDS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("line_total", T.DoubleType()),
    T.StructField("discount_code", T.StringType()),
])
CLICK_FIELDS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("event_timestamp", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("device_type", T.StringType()),
])

RAW_SCHEMAS = {
    "customers": CUSTOMER_FIELDS,
    "products": PRODUCT_FIELDS,
    "orders": ORDER_FIELDS,
    "order_items": ORDER_ITEM_FIELDS,
    "clickstream": CLICK_FIELDS,
}
RAW_FORMATS = {"customers": "csv", "products": "csv", "orders": "json",
               "order_items": "json", "clickstream": "json"}
DT_FIELD = T.StructField("dt", T.DateType())

# CSV options that keep text exactly: no trimming on either side, quotes
# doubled inside quoted values, null written as an empty unquoted field and an
# empty string as "".  On reading, the parser turns an unquoted empty field
# into null by itself; ``nullValue`` is set to a control character that never
# occurs in text so that a quoted empty field stays an empty string.  The
# two-letter code NA is text either way.
CSV_READ = {"header": "true", "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false", "nullValue": "\u0001", "escape": '"',
            "mode": "FAILFAST", "multiLine": "true", "encoding": "UTF-8"}
CSV_WRITE = {"header": "true", "ignoreLeadingWhiteSpace": "false",
             "ignoreTrailingWhiteSpace": "false", "nullValue": "", "emptyValue": '""',
             "escape": '"', "encoding": "UTF-8"}


def with_dt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [DT_FIELD])


def task_bytes(spark: SparkSession) -> int:
    """How much of its files Spark gives to one task."""
    return int(spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get("spark.sql.files.maxPartitionBytes")))


def scan_csv(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None,
             base_path: str | None = None) -> DataFrame:
    """CSV with a header.  With a schema nothing is inferred; ``dt=`` folders
    below ``path`` (or ``base_path``) become a ``dt`` column when the schema
    names it.

    Quoted fields may hold line breaks, so Spark's reader gives each file to one task.
    Files that exceed a task's share together are read in blocks instead, with the
    same rows.
    """
    paths = [path] if isinstance(path, str) else path
    if schema is not None and sum(stored_bytes(spark, p) for p in paths) > task_bytes(spark):
        return scan_csv_blocks(spark, path, schema, CSV_READ, base_path)
    reader = spark.read.options(**CSV_READ)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.csv(path)


def scan_jsonl(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None,
               base_path: str | None = None) -> DataFrame:
    """JSON lines, one object per line; absent fields read as null."""
    list_paths_together(spark)
    reader = spark.read.option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.json(path)


def scan_raw(spark: SparkSession, raw_root: str, dataset: str) -> DataFrame:
    """One raw dataset laid out as ``<raw_root>/<dataset>/dt=<date>/<files>``,
    read with its declared schema and ``dt`` recovered from the folder names."""
    path = f"{raw_root.rstrip('/')}/{dataset}"
    schema = with_dt(RAW_SCHEMAS[dataset])
    if RAW_FORMATS[dataset] == "csv":
        return scan_csv(spark, path, schema)
    return scan_jsonl(spark, path, schema)


def scan_evolved_parquet(spark: SparkSession, path: str,
                         schema: T.StructType | None = None) -> DataFrame:
    """Parquet files of several dates whose columns grew over time.

    With a declared superset schema, files lacking a column read it as null;
    without one, the footers of all files are merged (``mergeSchema``), so the
    result never depends on which file is read first.
    """
    if schema is not None:
        return spark.read.schema(schema).parquet(path)
    return spark.read.option("mergeSchema", "true").parquet(path)


def sink_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with a header; text is written unchanged (no trimming)."""
    df.write.mode(mode).options(**CSV_WRITE).csv(path)


def sink_jsonl(df: DataFrame, path: str, mode: str = "overwrite",
               keep_nulls: bool = True) -> None:
    """JSON lines; with ``keep_nulls`` every key is written, nulls as null."""
    (df.write.mode(mode).option("ignoreNullFields", str(not keep_nulls).lower())
     .json(path))


def sink_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def sink_partitioned(df: DataFrame, path: str, keys: list[str] | tuple[str, ...],
                     sort_within: list[str] | None = None, whole: bool = False,
                     measures: dict[str, Column] | None = None,
                     columns: list[str] | None = None) -> dict[str, int]:
    """Parquet partitioned by ``keys``; only the partitions present in ``df``
    are replaced, so reruns are idempotent and other partitions stay.  With
    ``whole`` the output at ``path`` is replaced as a whole.

    Rows are clustered with Spark's ``REBALANCE`` hint on the keys: adaptive
    execution splits a key holding a large share of the rows (a busy date)
    over several tasks and merges small ones, so each partition folder gets a
    few files near the advisory size instead of one file per task per key.

    ``measures`` are aggregates over all rows, found while they are written, and are
    returned.  ``columns`` are the ones to write, if ``measures`` need further ones.
    """
    keys = list(keys)
    data = df.hint("rebalance", *keys) if keys else df
    if sort_within:
        data = data.sortWithinPartitions(*keys, *sort_within)
    seen = Observation()
    if measures:
        # Behind the exchange, so that rows of repeated tasks count once.
        data = data.observe(seen, *[column.alias(name) for name, column in measures.items()])
    if columns:
        data = data.select(*columns)
    (data.write.mode("overwrite")
     .option("partitionOverwriteMode", "static" if whole else "dynamic")
     .partitionBy(*keys).parquet(path))
    return seen.get if measures else {}


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written Parquet output with its schema (works when nothing was
    written yet, where inference would fail)."""
    return spark.read.schema(schema).parquet(path)


def scan_manifest(spark: SparkSession, entries: DataFrame, root: str, fmt: str,
                  schema: T.StructType, base_path: str | None = None) -> DataFrame:
    """Read exactly the files a load manifest lists.

    ``entries`` holds the manifest's ``url`` (relative to ``root``) and
    ``mandatory`` columns.  Each distinct url is read once.  A listed file
    that does not exist fails the whole read when it is mandatory and is
    skipped otherwise.  ``base_path`` keeps ``dt=`` folders as a column.
    A manifest is a short list of file names, so it is read to the driver.
    """
    listed = entries.groupBy("url").agg(F.max(F.col("mandatory").cast("int")).alias("m"))
    paths = []
    for row in listed.orderBy("url").collect():
        path = f"{root.rstrip('/')}/{row['url']}"
        if path_exists(spark, path):
            paths.append(path)
        elif row["m"] == 1:
            raise FileNotFoundError(f"mandatory manifest file is missing: {path}")
    if not paths:
        return spark.createDataFrame([], schema)
    if fmt == "csv":
        return scan_csv(spark, paths, schema, base_path)
    if fmt == "json":
        return scan_jsonl(spark, paths, schema, base_path)
    return spark.read.schema(schema).option("basePath", base_path or root).parquet(*paths)

