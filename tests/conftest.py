"""Shared fixtures: one local Spark session and the test-table folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import json
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from quayside.session import build_session
from quayside.sources.tables import RAW_TABLES

CONTROL_TABLES = ("landed_files", "load_manifests", "column_tags", "access_grants",
                  "mask_policies", "dq_rules", "products_next", "file_deliveries",
                  "redelivered_items")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="quayside-test-ckpt-")
    session = build_session(master="local[4]", app_name="quayside-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": ckpt,
                                   "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="wh-")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in RAW_TABLES + CONTROL_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.10g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, expected_rows):
    got = as_multiset(tuple(r) for r in spark_df.collect())
    want = as_multiset(expected_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def write_lines(path, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(json.dumps(r) + "\n" for r in rows))


@pytest.fixture()
def lake(spark, tmp_path):
    # made-up orders, lines, products and rules for the test
    products = spark.createDataFrame(
        [("P1", "Lamp", "Home", 10.0, True, "2026-07-08"),
         ("P2", "Mug", "Kitchen", 2.5, True, "2026-07-08")],
        "product_id string, product_name string, category string, unit_price double, "
        "active_flag boolean, dt string").withColumn("dt", F.col("dt").cast("date"))
    customers = spark.createDataFrame([("C1", "Ana", "a@x", "NA", "2026-07-08")],
                                      "customer_id string, customer_name string, email string, "
                                      "country string, dt string") \
        .withColumn("dt", F.col("dt").cast("date"))
    rules = spark.createDataFrame(
        [("orders", "IsComplete", "order_id"), ("orders", "IsComplete", "customer_id"),
         ("orders", "IsComplete", "status"), ("orders", "IsUnique", "order_id"),
         ("order_items", "IsComplete", "product_id")],
        "ruleset string, rule_type string, column_name string")
    return {"raw": tmp_path / "raw", "state": tmp_path / "state", "products": products,
            "customers": customers, "rules": rules}
