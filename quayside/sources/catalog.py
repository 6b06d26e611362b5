"""Catalog registration of lake folders as external tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import partition_folders


def _location(spark: SparkSession, table: str) -> str | None:
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect():
        if row["col_name"] == "Location":
            return row["data_type"]
    return None


def _same_place(a: str | None, b: str) -> bool:
    def norm(p):
        return (p or "").replace("file://", "").replace("file:", "").rstrip("/")
    return norm(a) == norm(b)


def _new_folders(spark: SparkSession, table: str, path: str) -> list[str]:
    """Partition folders below ``path`` that ``table`` does not know yet; ``path`` itself
    if it has none."""
    folders = partition_folders(spark, path)
    if not folders:
        return [path]
    known = {row["partition"] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    return [f"{path}/{name}" for name in folders if name not in known]


def _add_new_columns(spark: SparkSession, table: str, path: str, fmt: str) -> None:
    """Declare the columns that files of new partitions have and ``table`` lacks."""
    folders = _new_folders(spark, table, path)
    if not folders:
        return
    known = {name.lower() for name in spark.table(table).columns}
    stored = spark.read.format(fmt).option("mergeSchema", "true").load(folders).schema
    new = [f"`{f.name}` {f.dataType.simpleString()}" for f in stored if f.name.lower() not in known]
    if new:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(new)})")


def register_external_tables(spark: SparkSession, database: str, lake_root: str,
                             datasets: list[str], fmt: str = "parquet") -> list[str]:
    """Register ``<lake_root>/<dataset>`` folders as external tables of
    ``database``, read in place (nothing is copied), and recover their
    ``dt=`` partitions.

    Rerunning is safe: existing tables are kept (or re-pointed when their
    folder moved), and partitions written since the last run are added, with their
    new columns.  Partitions that the table knows are not inspected again.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} "
              f"LOCATION '{lake_root.rstrip('/')}/_catalog/{database}.db'")
    names = []
    for dataset in datasets:
        table = f"{database}.{dataset}"
        path = f"{lake_root.rstrip('/')}/{dataset}"
        if spark.catalog.tableExists(table) and not _same_place(_location(spark, table), path):
            spark.sql(f"DROP TABLE {table}")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING {fmt} LOCATION '{path}'")
        _add_new_columns(spark, table, path, fmt)
        spark.catalog.recoverPartitions(table)
        spark.catalog.refreshTable(table)
        names.append(table)
    return names


def list_tables(spark: SparkSession, database: str) -> list[str]:
    return sorted(t.name for t in spark.catalog.listTables(database))


def table_summary(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """database, table_name, partitions (distinct dt) and row_count of each
    registered table, read by name."""
    parts = []
    for name in tables:
        short = name.split(".")[-1]
        parts.append(spark.table(f"{database}.{short}")
                     .agg(F.countDistinct("dt").alias("partitions"),
                          F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(database).alias("database"), F.lit(short).alias("table_name"),
                             F.col("partitions").cast("bigint"), F.col("row_count").cast("bigint")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def rows_of_day(df: DataFrame, day: str, columns: list[str]) -> DataFrame:
    """Rows of one landing date.  On a ``dt``-partitioned table the filter is
    a partition filter, so only that date's folder is listed and read."""
    return df.where(F.col("dt") == F.lit(day).cast("date")).select(*columns)


def union_by_name(frames: list[DataFrame], columns: list[str] | None = None) -> DataFrame:
    """Append frames by column name; a column a frame lacks is null there.
    Nothing is de-duplicated."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out.select(*columns) if columns else out
