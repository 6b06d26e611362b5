"""A table with one current row per order, kept up to date as order files arrive.

An order's current version is what its latest landing date says.  Per order
the stored table holds that date, the smallest and the largest of its different
rows on that date, and the first date seen.  Two such records of an order merge
into one whatever their sequence, and merging one twice changes nothing: late
files never overwrite newer versions, and a retried batch repeats none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.sources.files import DT_FIELD, ORDER_FIELDS
from quayside.streaming.merged_table import MergedTable
from quayside.streaming.raw_stream import parse_lines, raw_lines_stream, run_available

DETAILS = T.StructType([f for f in ORDER_FIELDS.fields if f.name != "order_id"])
VERSION_SCHEMA = T.StructType([
    ORDER_FIELDS["order_id"], DT_FIELD, T.StructField("low", DETAILS),
    T.StructField("high", DETAILS), T.StructField("first_dt", T.DateType())])


def order_versions(orders: DataFrame) -> DataFrame:
    """Each order row as a version of its order; rows without an order_id are left out."""
    details = F.struct(*DETAILS.fieldNames())
    return orders.where(F.col("order_id").isNotNull()).select(
        "order_id", "dt", details.alias("low"), details.alias("high"),
        F.col("dt").alias("first_dt"))


def merge_versions(versions: DataFrame) -> DataFrame:
    """One version per order.  Both steps combine before the shuffle, so an
    order with very many rows is no hot spot."""
    by_date = versions.groupBy("order_id", "dt").agg(
        F.min("low").alias("low"), F.max("high").alias("high"), F.min("first_dt").alias("first_dt"))
    return by_date.groupBy("order_id").agg(
        F.max(F.struct("dt", "low", "high")).alias("last"), F.min("first_dt").alias("first_dt")
    ).select("order_id", "last.*", "first_dt")


class OrderTableJob:
    """Merges newly arrived order files into the stored table."""

    def __init__(self, spark: SparkSession, raw_root: str, state_root: str):
        self.spark = spark
        self.raw_root = raw_root
        self.checkpoint = f"{state_root.rstrip('/')}/checkpoint"
        self.versions = MergedTable(spark, f"{state_root.rstrip('/')}/orders", VERSION_SCHEMA,
                                    merge_versions)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        self.versions.add(order_versions(parse_lines(batch, "orders")), batch_id)

    def run(self) -> None:
        """Merge every order file that arrived since the last run."""
        stream = raw_lines_stream(self.spark, self.raw_root, ["orders"])
        run_available(stream.writeStream.foreachBatch(self._process), self.checkpoint)

    def current_orders(self) -> DataFrame:
        """One row per order whose latest date holds a single version."""
        return (self.versions.read().where(F.col("low").eqNullSafe(F.col("high")))
                .select("order_id", "low.*", "dt", "first_dt"))

    def conflicts(self) -> DataFrame:
        """Orders with different rows on their latest date, and two of these rows."""
        return self.versions.read().where(~F.col("low").eqNullSafe(F.col("high")))
