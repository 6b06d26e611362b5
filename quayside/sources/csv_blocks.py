"""Reading large CSV files in blocks, although quoted fields may hold line breaks.

Whether a line begins a record depends on all quotes before it.  The read takes three steps:

1. Every block of a file is read once, to see whether a quoted field is open at its end
   if one was open at its start, and if none was.
2. Followed from block to block, this tells for every block whether it starts inside a field.
3. Every task then joins the lines of its blocks to records.  The few records that go on
   in another block are put together from their parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.session import ship_package

WHOLE, GOES_ON, BEGINS, HEADER_BEGINS = range(4)


def ends_open(line: str, is_open: bool) -> bool:
    """Whether a quoted field is open after ``line``, if one was open before it or not."""
    if '"' not in line:
        return is_open
    at = 0
    while True:
        if not is_open and line[at:at + 1] == '"':
            is_open, at = True, at + 1
        if is_open:
            at = line.find('"', at)
            while at >= 0 and line[at + 1:at + 2] == '"':
                at = line.find('"', at + 2)
            if at < 0:
                return True
            is_open = False
        at = line.find(",", at) + 1
        if not at:
            return False


def _block_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """file, block, and whether a field is open at its end if none or one was at its start."""
    ends: dict[tuple[int, int], list[bool]] = {}
    for batch in batches:
        for file, block, line in zip(*(batch[c].to_pylist() for c in ("file", "block", "value"))):
            before = ends.setdefault((file, block), [False, True])
            if line:
                before[:] = [ends_open(line, is_open) for is_open in before]
    rows = [(*key, *states) for key, states in ends.items()]
    yield pa.RecordBatch.from_pylist(
        [dict(zip(("file", "block", "if_closed", "if_open"), row)) for row in rows],
        pa.schema({"file": pa.int64(), "block": pa.int64(), "if_closed": pa.bool_(), "if_open": pa.bool_()}))


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines joined to records; the header of each file is left out."""
    part: list[str] = []
    kind, is_open, last = WHOLE, False, None

    def row(kind: int) -> tuple:
        record = "\n".join(part)
        part.clear()
        return (record.removesuffix("\r") if kind == WHOLE else record, kind, *last)

    for batch in batches:
        out = []
        lines, starts, *others = (column.to_pylist() for column in batch.columns)
        for line, starts_open, *key in zip(lines, starts, *others):
            if last is None or key[:2] != last[:2]:
                if part:
                    out.append(row(kind))
                is_open, last = starts_open, key
                # A block at the start of its file begins with the header.
                kind = GOES_ON if is_open else BEGINS if key[1] else HEADER_BEGINS
            part.append(line)
            is_open = ends_open(line, is_open)
            if not is_open:
                found = row(WHOLE if kind == BEGINS else kind)
                if kind != HEADER_BEGINS:
                    out.append(found)
                kind = BEGINS
        yield _as_batch(out, batch)
    if part:
        yield _as_batch([row(kind)], batch)


def _as_batch(rows: list[tuple], like: pa.RecordBatch) -> pa.RecordBatch:
    schema = pa.schema([("record", pa.string()), ("kind", pa.int32()), *list(like.schema)[2:]])
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)


def scan_csv_blocks(spark: SparkSession, path: str | list[str], schema: T.StructType,
                    options: dict[str, str], base_path: str | None = None) -> DataFrame:
    """CSV files with a header, each read by as many tasks as it has blocks.

    The rows are those of Spark's ``multiLine`` reader with the same ``options``.  Lines end
    with a line feed, after a carriage return or not, and fields are separated by commas.
    """
    ship_package(spark)
    reader = spark.read.option("lineSep", "\n")
    text = (reader.option("basePath", base_path) if base_path else reader).text(path)
    folders = [c for c in text.columns if c != "value"]
    lines = text.select("value", F.xxhash64("_metadata.file_path").alias("file"),
                        F.col("_metadata.file_block_start").alias("block"), *folders)
    ends = lines.select("file", "block", F.when(F.contains("value", F.lit('"')), F.col("value"))
                        .alias("value")).mapInArrow(
        _block_ends, "file long, block long, if_closed boolean, if_open boolean")

    def follow(seen, block):
        was_open = seen["is_open"]
        return F.struct(
            F.when(was_open, block["if_open"]).otherwise(block["if_closed"]).alias("is_open"),
            F.concat(seen["starts"], F.array(F.struct(
                block["block"].alias("_block"), was_open.alias("starts_open")))).alias("starts"))

    # A file has one entry for each block of it.
    first = F.struct(F.lit(False).alias("is_open"),
                     F.array().cast("array<struct<_block:bigint,starts_open:boolean>>").alias("starts"))
    blocks = (ends.groupBy(F.col("file").alias("_file"))
              .agg(F.array_sort(F.collect_list(F.struct("block", "if_closed", "if_open"))).alias("ends"))
              .select("_file", F.inline(F.aggregate("ends", first, follow)["starts"])))
    # One short row for each block of many megabytes; the join keeps the order of the lines.
    placed = lines.join(F.broadcast(blocks), (F.col("file") == F.col("_file"))
                        & (F.col("block") == F.col("_block")))
    carried = ["file", "block", *folders]
    types = "".join(f", `{c}` {text.schema[c].dataType.simpleString()}" for c in folders)
    records = placed.select("value", "starts_open", *carried).mapInArrow(
        _records, f"record string, kind int, file long, block long{types}")

    parts = records.where(F.col("kind") != WHOLE)
    in_order = Window.partitionBy("file").orderBy("block", "kind")
    joined = (parts.withColumn("_record", F.sum((F.col("kind") >= BEGINS).cast("int")).over(in_order))
              .groupBy("file", "_record", *folders)
              .agg(F.array_sort(F.collect_list(F.struct("block", "kind", "record"))).alias("parts"),
                   F.max("kind").alias("kind")).where(F.col("kind") != HEADER_BEGINS)
              .select(F.regexp_replace(F.array_join("parts.record", "\n"), "\r$", "").alias("record"),
                      *folders))
    fields = T.StructType([f for f in schema if f.name not in folders])
    parsed = F.from_csv("record", fields.simpleString()[7:-1].replace(":", " "), options)
    return (records.where(F.col("kind") == WHOLE).select("record", *folders).unionByName(joined)
            .where("record != ''").select(parsed.alias("_row"), *folders)
            .select(*[F.col(f.name if f.name in folders else f"_row.{f.name}").cast(f.dataType)
                      .alias(f.name) for f in schema]))
