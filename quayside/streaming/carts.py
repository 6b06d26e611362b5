"""Products left in the carts of web sessions, kept up to date as click files arrive.

Per session and product the stored table holds the latest cart event, and per session
whether checkout started and which customers were seen.  A removal or a checkout that
arrives later thus withdraws a cart that was reported before, however late its file is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.columns import parse_event_ts
from quayside.streaming.merged_table import MergedTable
from quayside.streaming.raw_stream import dataset_stream, run_available

CART_SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType()),
    # Null for what concerns the session alone.
    T.StructField("product_id", T.StringType()),
    T.StructField("last", T.StructType([T.StructField("t", T.TimestampNTZType()),
                                        T.StructField("removed", T.BooleanType())])),
    T.StructField("checkout", T.BooleanType()),
    T.StructField("low_customer", T.StringType()),
    T.StructField("high_customer", T.StringType()),
])


def cart_records(clicks: DataFrame) -> DataFrame:
    """What each click says about its session's cart; clicks without a session are left out.

    The product is the path part after ``/products/``.  Cart events without a product or
    a valid time count for the session only.
    """
    event, t = F.lower("event_type"), parse_event_ts("event_timestamp")
    product = F.regexp_extract("page_url", r"^/products/([^/?#]+)", 1)
    in_cart = event.isin("add_to_cart", "remove_from_cart") & t.isNotNull() & (product != "")
    removed = event == "remove_from_cart"
    return clicks.where("session_id is not null").select(
        "session_id", F.when(in_cart, product).alias("product_id"),
        F.when(in_cart, F.struct(t.alias("t"), removed.alias("removed"))).alias("last"),
        F.coalesce(event == "checkout_start", F.lit(False)).alias("checkout"),
        F.col("customer_id").alias("low_customer"), F.col("customer_id").alias("high_customer"))


def merge_carts(records: DataFrame) -> DataFrame:
    """One record per session and product.  At equal times a removal is the later event."""
    return records.groupBy("session_id", "product_id").agg(
        F.max("last").alias("last"), F.bool_or("checkout").alias("checkout"),
        F.min("low_customer").alias("low_customer"), F.max("high_customer").alias("high_customer"))


def abandoned(carts: DataFrame) -> DataFrame:
    """Products still in the cart of sessions that never started checkout.

    ``customer_id`` is null if the session has no customer or several.
    """
    sessions = (carts.groupBy("session_id")
                .agg(F.bool_or("checkout").alias("_bought"), F.min("low_customer").alias("_low"),
                     F.max("high_customer").alias("_high"))
                .where("not _bought"))
    return (carts.where("product_id is not null and not last.removed").join(sessions, "session_id")
            .select("session_id", "product_id",
                    F.when(F.col("_low") == F.col("_high"), F.col("_low")).alias("customer_id"),
                    F.col("last.t").alias("added_at")))


class CartJob:
    """Merges newly arrived click files into the stored carts."""

    def __init__(self, spark: SparkSession, raw_root: str, state_root: str):
        self.spark = spark
        self.raw_root = raw_root
        self.checkpoint = f"{state_root.rstrip('/')}/checkpoint"
        self.carts = MergedTable(spark, f"{state_root.rstrip('/')}/carts", CART_SCHEMA, merge_carts)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        self.carts.add(cart_records(batch), batch_id)

    def run(self) -> None:
        """Read every click file that arrived since the last run."""
        clicks = dataset_stream(self.spark, self.raw_root, "clickstream")
        run_available(clicks.writeStream.foreachBatch(self._process), self.checkpoint)

    def abandoned(self) -> DataFrame:
        return abandoned(self.carts.read())
