"""Release of quarantined order lines when a newer product snapshot lands.

Each release adds a folder to the curated zone, ``release=<n>/dt=<date>``, and
replaces the quarantine.  The new quarantine's log row makes both valid at
once: curated folders above its number are not read, and a retry writes them
again, so no line is lost, doubled or in both zones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.operators.quality import route_by_reference
from quayside.operators.revenue import current_product_ids
from quayside.session import work_dir
from quayside.sources.stored import current_version, read_stored, replace_table
from quayside.sources.tables import read_table

QUARANTINE_RELEASE_SQL = """
WITH cur AS (SELECT product_id FROM raw_products WHERE dt = (SELECT max(dt) FROM raw_products)
             AND product_id IS NOT NULL),
nxt AS (SELECT product_id FROM products_next WHERE product_id IS NOT NULL),
i AS (SELECT *, coalesce(product_id IN (SELECT product_id FROM cur), false) AS known,
             coalesce(product_id IN (SELECT product_id FROM nxt), false) AS later
      FROM raw_order_items)
SELECT * EXCLUDE (known, later),
       CASE WHEN known OR later THEN 'curated' ELSE 'quarantine' END AS zone,
       (NOT known AND later) AS released
FROM i
"""


class ItemZones:
    """The curated and the quarantined order lines under one folder."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.curated_root = f"{root.rstrip('/')}/curated/order_items"
        self.quarantine_root = f"{root.rstrip('/')}/quarantine/order_items"
        self.schema = schema

    def _store(self, items: DataFrame, product_ids: DataFrame) -> None:
        """Lines with a known product go to a new curated folder, the others to quarantine."""
        last = current_version(self.spark, self.quarantine_root)
        release = last["number"] + 1 if last else 0
        routed = route_by_reference(items, product_ids, "product_id")
        (routed.where("known").drop("known").write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy("dt")
         .parquet(f"{self.curated_root}/release={release}"))
        replace_table(routed.where("not known").drop("known"), self.quarantine_root, keys=("dt",))

    def load(self, items: DataFrame, products: DataFrame) -> None:
        """Route all lines by the current product snapshot; only for empty zones."""
        if current_version(self.spark, self.quarantine_root) is not None:
            raise ValueError(f"{self.quarantine_root} already holds lines")
        self._store(items, current_product_ids(products))

    def release(self, products: DataFrame) -> None:
        """Move quarantined lines whose product ``products`` holds to curated."""
        self._store(self.quarantined(), current_product_ids(products))

    def quarantined(self) -> DataFrame:
        return read_stored(self.spark, self.quarantine_root, self.schema)

    def curated(self) -> DataFrame:
        """Curated lines with the number of the release that added them, 0 for the first load."""
        last = current_version(self.spark, self.quarantine_root)
        schema = T.StructType([*self.schema.fields, T.StructField("release", T.LongType())])
        if last is None:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).parquet(self.curated_root)
                .where(F.col("release") <= last["number"]))


def quarantine_release_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both zones after the next product snapshot released its order lines."""
    items = read_table(spark, tables_dir, "raw_order_items")
    zones = ItemZones(spark, work_dir(spark, "release"), items.schema)
    zones.load(items, read_table(spark, tables_dir, "raw_products"))
    zones.release(read_table(spark, tables_dir, "products_next"))
    columns = items.columns
    curated = zones.curated().select(*columns, F.lit("curated").alias("zone"),
                                     (F.col("release") > 0).alias("released"))
    return curated.unionByName(zones.quarantined().select(
        *columns, F.lit("quarantine").alias("zone"), F.lit(False).alias("released")))
