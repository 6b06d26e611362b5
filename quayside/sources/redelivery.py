"""Files that a source delivers again under the same path.

A delivery with the checksum of the one before it is skipped; any other
replaces all lines of its file.  Every delivery's lines have their own folder,
``dt=<date>/delivery_id=<id>``, and the delivery log says which delivery of a
file is valid.  Unchanged files are not touched, lines of different deliveries
never mix, and a retry only writes its own folders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.session import work_dir
from quayside.sources.files import ORDER_ITEM_FIELDS, sink_partitioned
from quayside.sources.stored import read_stored, replace_table
from quayside.sources.tables import read_table

LOG_SCHEMA = ("delivery_id long, file_id long, delivered_at timestamp_ntz, outcome string, "
              "valid boolean")
LINE_SCHEMA = T.StructType([*ORDER_ITEM_FIELDS.fields, T.StructField("file_id", T.LongType()),
                            T.StructField("dt", T.DateType()),
                            T.StructField("delivery_id", T.LongType())])

REDELIVERED_FILES_SQL = """
WITH d AS (SELECT *, row_number() OVER w AS place, lag(checksum) OVER w AS before
           FROM file_deliveries WINDOW w AS (PARTITION BY file_id ORDER BY delivered_at, delivery_id)),
v AS (SELECT file_id, max(place) AS place FROM d
      WHERE place = 1 OR checksum IS DISTINCT FROM before GROUP BY 1),
s AS (SELECT d.file_id, d.delivery_id, d.place, l.dt FROM d JOIN v USING (file_id, place)
      JOIN landed_files l ON l.file_id = d.file_id)
SELECT i.order_id, i.product_id, i.quantity, i.unit_price, i.line_total, i.discount_code, s.dt,
       s.file_id, s.delivery_id
FROM s JOIN raw_order_items i ON i.file_id = s.file_id WHERE s.place = 1
UNION ALL
SELECT i.order_id, i.product_id, i.quantity, i.unit_price, i.line_total, i.discount_code, s.dt,
       s.file_id, s.delivery_id
FROM s JOIN redelivered_items i ON i.delivery_id = s.delivery_id WHERE s.place > 1
"""


def judge_deliveries(deliveries: DataFrame) -> DataFrame:
    """Each delivery with its ``outcome`` (landed, replaced or skipped), and
    whether it is the ``valid`` one of its file.

    The windows run over the deliveries of one file, a handful of rows.
    """
    files = Window.partitionBy("file_id")
    in_order = files.orderBy("delivered_at", "delivery_id")
    outcome = (F.when(F.col("_place") == 1, "landed")
               .when(F.col("checksum").eqNullSafe(F.col("_before")), "skipped")
               .otherwise("replaced"))
    return (deliveries.withColumn("_place", F.row_number().over(in_order))
            .withColumn("_before", F.lag("checksum").over(in_order))
            .withColumn("outcome", outcome)
            .withColumn("_last", F.max(F.when(F.col("outcome") != "skipped", F.col("_place")))
                        .over(files))
            .select("delivery_id", "file_id", "delivered_at", "outcome",
                    (F.col("_place") == F.col("_last")).alias("valid")))


class DeliveredItems:
    """Order lines of the latest contents of every delivered file."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.lines_root = f"{root.rstrip('/')}/order_items"
        self.log_root = f"{root.rstrip('/')}/deliveries"

    def log(self) -> DataFrame:
        return read_stored(self.spark, self.log_root, LOG_SCHEMA)

    def land(self, deliveries: DataFrame, lines: DataFrame) -> None:
        """Store the valid deliveries that are not stored yet.

        ``deliveries`` lists all so far; ``lines`` holds their lines with
        ``file_id``, ``dt`` and ``delivery_id``.
        """
        judged = judge_deliveries(deliveries)
        stored = self.log().where("valid").select("delivery_id")
        new = judged.where("valid").join(stored, "delivery_id", "left_anti")
        changed = lines.select(*LINE_SCHEMA.fieldNames()).join(
            new.select("delivery_id"), "delivery_id", "left_semi")
        sink_partitioned(changed, self.lines_root, ["dt", "delivery_id"])
        replace_table(judged, self.log_root)

    def lines(self) -> DataFrame:
        valid = self.log().where("valid").select("delivery_id")
        return (self.spark.read.schema(LINE_SCHEMA).parquet(self.lines_root)
                .join(valid, "delivery_id", "left_semi"))


def delivered_lines(deliveries: DataFrame, files: DataFrame, first: DataFrame,
                    later: DataFrame) -> DataFrame:
    """Lines of every delivery: of a file's first one from ``first`` (by
    file_id), of the others from ``later`` (by delivery_id)."""
    columns = ORDER_ITEM_FIELDS.fieldNames()
    known = (judge_deliveries(deliveries).select("delivery_id", "file_id", "outcome")
             .join(files.select("file_id", "dt"), "file_id"))
    place = ["file_id", "dt", "delivery_id"]
    return (first.select(*columns, "file_id")
            .join(known.where("outcome = 'landed'"), "file_id").select(*columns, *place)
            .unionByName(later.join(known.where("outcome != 'landed'"), "delivery_id")
                         .select(*columns, *place)))


def land_redelivered_files_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines in the raw zone after all deliveries of their files."""
    deliveries = read_table(spark, tables_dir, "file_deliveries")
    zone = DeliveredItems(spark, work_dir(spark, "deliveries"))
    zone.land(deliveries, delivered_lines(
        deliveries, read_table(spark, tables_dir, "landed_files"),
        read_table(spark, tables_dir, "raw_order_items"),
        read_table(spark, tables_dir, "redelivered_items")))
    return zone.lines().select(*ORDER_ITEM_FIELDS.fieldNames(), "dt", "file_id", "delivery_id")
