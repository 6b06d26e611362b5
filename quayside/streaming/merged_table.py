"""A stored table whose records merge in any sequence.

Every batch adds its own records and leaves all earlier files as they are, so a run costs
what arrived, not what is stored.  Readers merge the records of a key.  After a number of
batches they are folded into one version, so that readers do not merge ever more of them.
Merging a record twice must change nothing: a batch that is repeated then changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.session import path_exists
from quayside.sources.files import sink_partitioned
from quayside.sources.stored import current_version, read_stored, replace_table


class MergedTable:
    """Records of ``schema`` below ``root``; ``merge`` leaves one for each key."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 merge: Callable[[DataFrame], DataFrame], fold_after: int = 32):
        self.spark = spark
        self.schema = schema
        self.merge = merge
        self.fold_after = fold_after
        self.batches = f"{root.rstrip('/')}/batches"
        self.folded = f"{root.rstrip('/')}/folded"

    def _last_folded(self) -> int:
        version = current_version(self.spark, self.folded)
        return int(version["label"]) if version else -1

    def add(self, records: DataFrame, batch_id: int) -> None:
        """Store the records of a batch; repeating a batch replaces them."""
        sink_partitioned(self.merge(records).withColumn("batch", F.lit(batch_id).cast("long")),
                         self.batches, ["batch"])
        if batch_id - self._last_folded() >= self.fold_after:
            replace_table(self.read(), self.folded, label=str(batch_id))

    def read(self) -> DataFrame:
        """One record for each key."""
        records = read_stored(self.spark, self.folded, self.schema)
        if path_exists(self.spark, self.batches):
            fields = [*self.schema.fields, T.StructField("batch", T.LongType())]
            later = (self.spark.read.schema(T.StructType(fields)).parquet(self.batches)
                     .where(F.col("batch") > self._last_folded()).drop("batch"))
            records = records.unionByName(later)
        return self.merge(records)
