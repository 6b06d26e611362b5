"""Total orders with positions, and repeatable samples.

``number_rows`` gives every row its 1-based position in a total order without
a single-task window: rows are range-partitioned and sorted by the order, the
sorted data is checkpointed to the shared checkpoint folder (so both passes
below see the same partitions, and a lost executor recomputes nothing
upstream), per-partition row counts are added up into offsets (one small row
per partition), and each row's position is its partition's offset plus its
index inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# monotonically_increasing_id() keeps the partition index above bit 33.
_PARTITION_SHIFT = 33


def number_rows(df: DataFrame, order: list[Column], name: str = "seq",
                partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` (BIGINT) = 1-based position in ``order``.

    ``order`` must be a total order up to identical rows.
    """
    ranged = (df.repartitionByRange(partitions, *order) if partitions
              else df.repartitionByRange(*order))
    ordered = ranged.sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ordered.select(
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
        *[F.col(c) for c in df.columns])
    sizes = sorted((r["_pid"], r["n"]) for r in
                   tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    # Indexed by partition number; partitions without rows are never looked up.
    offsets, running = [0] * (sizes[-1][0] + 1 if sizes else 1), 0
    for pid, n in sizes:
        offsets[pid] = running
        running += n
    offset_of = F.get(F.lit(offsets).cast("array<bigint>"), F.col("_pid"))
    local_index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _PARTITION_SHIFT)
    return tagged.select((offset_of + local_index + 1).cast("bigint").alias(name),
                         *[F.col(c) for c in df.columns])


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, the same for the same
    seed and input whatever the partitioning.

    Each row is ranked by a 64-bit hash of the seed and the row's values, and
    the ``n`` lowest ranks are kept: a top-k in which every task keeps only
    its own ``n`` best rows before they are merged.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    ranked = df.withColumn("_sample_key", key)
    return (ranked.orderBy(F.col("_sample_key"), *[F.col(c).asc_nulls_first() for c in df.columns])
            .limit(n).drop("_sample_key"))
