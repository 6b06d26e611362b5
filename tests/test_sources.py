"""Readers, writers, manifests and landing on small files built in the test."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from quayside.plans.star_load import write_bucketed_table
from quayside.session import list_paths_together
from quayside.sources import catalog
from quayside.sources.files import (
    CUSTOMER_FIELDS,
    ORDER_FIELDS,
    scan_csv,
    scan_evolved_parquet,
    scan_jsonl,
    scan_manifest,
    sink_csv,
    sink_partitioned,
    with_dt,
)
from quayside.sources.tables import small_table
from tests.conftest import write_lines

# made-up customer rows for the test: stray spaces, quotes, tabs, commas,
# accents, an empty string, nulls and the country code NA
CUSTOMERS = [
    ("CUST_1", " Ana  ", "ana@example.com", "NA"),
    ("CUST_2", 'Bo "B" Li', None, "GB"),
    ("CUST_3", "Ça\tva, oui", "", None),
    ("CUST_3", "Ça\tva, oui", "", None),
    (None, "Nobody", "n@example.com", "US"),
]


def test_csv_round_trip_keeps_text_exactly(spark, tmp_path):
    df = spark.createDataFrame(CUSTOMERS, CUSTOMER_FIELDS)
    sink_csv(df, str(tmp_path / "customers"))
    back = scan_csv(spark, str(tmp_path / "customers"), CUSTOMER_FIELDS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(CUSTOMERS, key=str)
    header = next(p for p in (tmp_path / "customers").iterdir() if p.suffix == ".csv")
    assert header.read_text(encoding="utf-8").splitlines()[0] == \
        "customer_id,customer_name,email,country"


def test_jsonl_superset_schema_fills_absent_fields(spark, tmp_path):
    day1 = tmp_path / "orders" / "dt=2026-07-08"
    day2 = tmp_path / "orders" / "dt=2026-07-09"
    day1.mkdir(parents=True)
    day2.mkdir(parents=True)
    # made-up order lines: the first day has no discount_code field at all
    (day1 / "a.json").write_text(json.dumps({"order_id": "O1", "status": "Completed"}) + "\n")
    (day2 / "b.json").write_text(json.dumps({"order_id": "O2", "status": "Returned",
                                             "discount_code": "SAVE10"}) + "\n")
    rows = scan_jsonl(spark, str(tmp_path / "orders"), with_dt(ORDER_FIELDS)).collect()
    got = {(r.order_id, r.discount_code, r.dt) for r in rows}
    assert got == {("O1", None, dt.date(2026, 7, 8)), ("O2", "SAVE10", dt.date(2026, 7, 9))}


def test_evolved_parquet_keeps_new_column(spark, tmp_path):
    root = tmp_path / "items"
    spark.createDataFrame([("O2", "SAVE10")], "order_id string, discount_code string") \
        .write.parquet(str(root / "dt=2026-07-09"))
    spark.createDataFrame([("O1",)], "order_id string").write.parquet(str(root / "dt=2026-07-08"))
    rows = scan_evolved_parquet(spark, str(root)).select("order_id", "discount_code", "dt")
    assert {tuple(r) for r in rows.collect()} == {
        ("O1", None, dt.date(2026, 7, 8)), ("O2", "SAVE10", dt.date(2026, 7, 9))}


def test_partitioned_sink_replaces_only_its_dates(spark, tmp_path):
    path = str(tmp_path / "t")
    def make(rows):
        return spark.createDataFrame(rows, "k string, dt string") \
            .withColumn("dt", F.col("dt").cast("date"))

    sink_partitioned(make([("a", "2026-07-08"), ("b", "2026-07-09")]), path, ["dt"])
    sink_partitioned(make([("c", "2026-07-09")]), path, ["dt"])
    assert sorted(r.k for r in spark.read.parquet(path).collect()) == ["a", "c"]


def test_manifest_reads_listed_files_once(spark, tmp_path):
    base = tmp_path / "raw" / "customers"
    df = spark.createDataFrame(CUSTOMERS[:2], CUSTOMER_FIELDS).coalesce(1)
    sink_csv(df, str(base / "dt=2026-07-08"))
    part = next(p.name for p in (base / "dt=2026-07-08").iterdir() if p.suffix == ".csv")
    url = f"raw/customers/dt=2026-07-08/{part}"
    entries = spark.createDataFrame(
        [("m", url, True), ("m", url, True), ("m", "raw/customers/dt=2026-07-09/x.csv", False)],
        "manifest_name string, url string, mandatory boolean")
    rows = scan_manifest(spark, entries, str(tmp_path), "csv", with_dt(CUSTOMER_FIELDS),
                         base_path=str(base)).collect()
    assert len(rows) == 2 and {r.dt for r in rows} == {dt.date(2026, 7, 8)}
    broken = entries.union(spark.createDataFrame(
        [("m", "raw/customers/dt=2026-07-10/y.csv", True)], entries.schema))
    with pytest.raises(FileNotFoundError):
        scan_manifest(spark, broken, str(tmp_path), "csv", with_dt(CUSTOMER_FIELDS))


def test_files_are_looked_up_by_one_task_for_each_core(spark):
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.unset(setting)
    try:
        list_paths_together(spark)
        assert int(spark.conf.get(setting)) == spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set(setting, before)


def test_rows_of_day_prunes_partitions(spark, tmp_path):
    path = str(tmp_path / "lake")
    spark.createDataFrame([("a", "2026-07-08"), ("b", "2026-07-09")], "order_id string, dt string") \
        .withColumn("dt", F.col("dt").cast("date")).write.partitionBy("dt").parquet(path)
    df = catalog.rows_of_day(spark.read.parquet(path), "2026-07-09", ["order_id"])
    assert [r.order_id for r in df.collect()] == ["b"]
    assert "PartitionFilters: [isnotnull(dt" in \
        df._jdf.queryExecution().executedPlan().toString()


def test_registered_tables_gain_columns_of_later_dates(spark, tmp_path):
    items = tmp_path / "items"
    spark.sql("SELECT 1 AS id").write.parquet(str(items / "dt=2026-07-01"))
    catalog.register_external_tables(spark, "columns_added", str(tmp_path), ["items"])
    spark.sql("SELECT 2 AS id, 'TEN' AS discount_code").write.parquet(str(items / "dt=2026-07-02"))
    catalog.register_external_tables(spark, "columns_added", str(tmp_path), ["items"])
    assert catalog._new_folders(spark, "columns_added.items", str(items)) == []
    rows = spark.table("columns_added.items").orderBy("id").select("id", "discount_code").collect()
    assert [tuple(r) for r in rows] == [(1, None), (2, "TEN")]


def test_bucketed_tables_have_one_file_per_bucket(spark, tmp_path):
    path = tmp_path / "bucketed"
    write_bucketed_table(spark.range(0, 1000, 1, 16), "one_file_per_bucket", str(path), ("id",), 4)
    assert len(list(path.glob("*.parquet"))) == 4
    assert spark.table("one_file_per_bucket").count() == 1000
    spark.sql("DROP TABLE one_file_per_bucket")


@pytest.mark.parametrize("block, files", [("2000b", 2), ("150b", 1)])
def test_large_csv_files_are_read_in_blocks(spark, tmp_path, block, files):
    # made-up customers; line breaks, quotes and commas inside fields
    rng = random.Random(3)
    fields = ["", '""', "NA", '5" pipe', " a ", '"x,\n\n""y"', '"' + "long\n" * 40 + '"', '"\n"', "é"]
    for n in range(files):
        folder = tmp_path / f"dt=2026-07-0{n + 1}"
        folder.mkdir()
        rows = [f"C{i}," + ",".join(rng.choices(fields, k=3)) + "\n" for i in range(120)]
        (folder / "a.csv").write_text("customer_id,customer_name,email,country\n" + "".join(rows), "utf-8")
    whole = sorted(map(str, scan_csv(spark, str(tmp_path), with_dt(CUSTOMER_FIELDS)).collect()))
    settings = {"spark.sql.files.maxPartitionBytes": block, "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = scan_csv(spark, str(tmp_path), with_dt(CUSTOMER_FIELDS))
        assert sorted(map(str, found.collect())) == whole and len(whole) == 120 * files
        assert found.where("dt is null").count() == 0
        assert found.select(F.spark_partition_id()).distinct().count() > 4
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_many_small_files_are_listed_in_few_tasks(spark, tmp_path):
    files = [tmp_path / f"orders/dt=2026-07-08/part_{n}.json" for n in range(150)]
    for n, file in enumerate(files):
        write_lines(file, [{"order_id": f"O{n}"}])
    spark.sparkContext.setJobGroup("listing", "")
    try:
        rows = scan_jsonl(spark, [str(f) for f in files], with_dt(ORDER_FIELDS), str(tmp_path / "orders"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    tasks = [tracker.getStageInfo(stage).numTasks for job in tracker.getJobIdsForGroup("listing")
             for stage in tracker.getJobInfo(job).stageIds]
    assert tasks and max(tasks) <= 4 * spark.sparkContext.defaultParallelism
    assert rows.where("dt = '2026-07-08'").count() == 150


def test_small_tables_need_no_python_worker(spark):
    schema = "run_no int, dataset string, read_on date"
    rows = [(1, "orders", dt.date(2026, 7, 8)), (2, None, None)]
    table = small_table(spark, rows, schema)
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "LocalTableScan" in plan and "ExistingRDD" not in plan
    assert [tuple(r) for r in table.collect()] == rows
    empty = small_table(spark, [], schema)
    assert empty.schema == table.schema and empty.count() == 0
