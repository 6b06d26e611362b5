"""Exports of lake tables to text formats, read back to prove the round trip."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.columns import parse_event_ts
from quayside.session import work_dir
from quayside.sources.files import CLICK_FIELDS, scan_csv, scan_jsonl, sink_csv, sink_jsonl, with_dt
from quayside.sources.tables import current_snapshot, read_table

PRODUCT_EXPORT_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("active_flag", T.BooleanType()),
    T.StructField("dt", T.DateType()),
])


def export_csv(df: DataFrame, path: str) -> None:
    """One CSV folder with a header line in each file; text kept exactly."""
    sink_csv(df, path)


def export_jsonl(df: DataFrame, path: str) -> None:
    """JSON lines with every column present as a key, nulls as null."""
    sink_jsonl(df, path, keep_nulls=True)


def export_products_csv_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the current product snapshot as CSV and read it back."""
    products = current_snapshot(read_table(spark, tables_dir, "raw_products"))
    rows = products.select(*PRODUCT_EXPORT_SCHEMA.fieldNames())
    path = f"{work_dir(spark, 'export')}/products_csv"
    export_csv(rows, path)
    return scan_csv(spark, path, PRODUCT_EXPORT_SCHEMA)


def export_clickstream_jsonl_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export clickstream as JSON lines that keep nulls, and read it back."""
    clicks = read_table(spark, tables_dir, "raw_clickstream")
    path = f"{work_dir(spark, 'export')}/clickstream_jsonl"
    export_jsonl(clicks, path)
    return scan_jsonl(spark, path, clicks.schema)


REPLAY_FROM = date(2026, 8, 1)

CLICKSTREAM_REPLAY_SQL = r"""
WITH s AS (SELECT DATE '2026-08-01' - min(dt) AS days FROM raw_clickstream),
c AS (SELECT *, CASE WHEN regexp_matches(event_timestamp,
                                         '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$')
                     THEN try_cast(event_timestamp AS TIMESTAMP) END AS t
      FROM raw_clickstream)
SELECT session_id, customer_id,
       strftime(t + to_days(s.days::INTEGER), '%Y-%m-%d %H:%M:%S.%g') AS event_timestamp,
       event_type, page_url, device_type, (c.dt + s.days::INTEGER)::DATE AS dt
FROM c, s
"""


def moved_clicks(clicks: DataFrame, first_day: date) -> DataFrame:
    """``clicks`` moved by whole days so that the earliest landing date is ``first_day``.

    The time of day stays as it is printed; an event time that is not valid
    becomes null.
    """
    days = F.date_diff(F.lit(first_day), clicks.select(F.min("dt")).scalar())
    moved = F.concat(F.date_add(F.to_date(parse_event_ts("event_timestamp")), days).cast("string"),
                     F.substr("event_timestamp", F.lit(11)))
    return clicks.select(*[moved.alias(c) if c == "event_timestamp" else F.col(c)
                           for c in CLICK_FIELDS.fieldNames()], F.date_add("dt", days).alias("dt"))


def export_replay(clicks: DataFrame, path: str) -> None:
    """JSON lines under ``dt=<date>``, nulls kept, the lines of a date in time order.

    Rows are sorted by ranges, so the files of a date follow each other in time.
    """
    order = ["dt", "event_timestamp", "session_id"]
    (clicks.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite")
     .option("ignoreNullFields", "false").partitionBy("dt").json(path))


def clickstream_replay_export_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the clickstream as a replay on later dates, and read it back."""
    path = f"{work_dir(spark, 'export')}/clickstream_replay"
    export_replay(moved_clicks(read_table(spark, tables_dir, "raw_clickstream"), REPLAY_FROM), path)
    return scan_jsonl(spark, path, with_dt(CLICK_FIELDS))
