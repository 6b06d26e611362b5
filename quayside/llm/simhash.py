"""Near-duplicate documents by SimHash fingerprints, found through one-wildcard segments.

Two fingerprints that differ in at most ``distance`` bits are linked.  The bits are
cut into so few segments that at least one of them differs in at most one bit.
Every segment is indexed once per bit with that bit left out, so linked fingerprints
have an index entry in common: equal entries meet in a join, and all bits are then
compared.  Equal fingerprints count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.components import connected_components
from quayside.llm.text import stored, whole_groups
from quayside.session import ship_package
from quayside.sources.tables import read_table

BITS = 64
SEED = 42
#: Shingles whose bits are counted at once.
SLICE = 2 ** 16
#: Fingerprints of one index entry that a task compares; larger entries are cut into
#: blocks, and every two blocks meet in a task.
BLOCK = 4096


def fingerprint(text: str | None, size: int = 4) -> int:
    """The SimHash of the runs of ``size`` words, repeats included, A-Z in either case alike.

    A bit is set if more than half of the runs' XXH64 values have it.  A text with
    fewer words is one run; one without words has the fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[min(size, len(words)) - 1:].tolist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, last)),
                         "<u8", len(last))
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), SLICE):
        bits = np.unpackbits(hashes[at:at + SLICE].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def _signed(value: int) -> int:
    return value - 2 ** BITS if value >= 2 ** (BITS - 1) else value


def _segments(print_: Column, distance: int) -> Column:
    """One struct per segment: its value in place, and its bits as powers of two."""
    n = distance // 2 + 1
    cuts = [BITS * i // n for i in range(n + 1)]
    return F.array(*[F.struct(
        print_.bitwiseAND(F.lit(_signed(2 ** high - 2 ** low))).alias("value"),
        F.array(*[F.lit(_signed(2 ** i)) for i in range(low, high)]).alias("bits"))
        for low, high in zip(cuts, cuts[1:])])


def _entries() -> Column:
    """The index entries of a segment: its value without one of its bits each."""
    return F.explode(F.transform("bits", lambda bit: F.xxhash64(
        bit, F.col("value").bitwiseAND(F.bitwise_not(bit)))))


def star_links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (fingerprint, hub) that connect all ``prints`` linked directly or through others.

    A fingerprint that was reached is not compared with those reached before, so a
    dense group costs little more than one comparison for each member.
    """
    left = np.unique(prints)
    members, hubs = [left[:0]], [left[:0]]
    while len(left):
        hub, left = left[0], left[1:]
        reached = [hub]
        while reached and len(left):
            near = np.bitwise_count(left ^ reached.pop()) <= distance
            if near.any():
                found, left = left[near], left[~near]
                reached.extend(found)
                members.append(found)
                hubs.append(np.full(len(found), hub))
    return np.concatenate(members), np.concatenate(hubs)


def entry_links(entry: np.ndarray, prints: np.ndarray, distance: int,
                few: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Links among the fingerprints of every index entry; ``entry`` is sorted."""
    starts = np.flatnonzero(np.append(True, entry[1:] != entry[:-1]))
    sizes = np.diff(np.append(starts, len(entry)))
    small = np.repeat(sizes <= few, sizes)
    found = []
    for apart in range(1, min(few, len(entry))):
        same = np.flatnonzero((entry[apart:] == entry[:-apart]) & small[apart:])
        a, b = prints[same + apart], prints[same]
        linked = (a != b) & (np.bitwise_count(a ^ b) <= distance)
        found.append((a[linked], b[linked]))
    found += [star_links(prints[at:at + size], distance)
              for at, size in zip(starts[sizes > few], sizes[sizes > few])]
    if not found:
        return prints[:0], prints[:0]
    members, hubs = zip(*found)
    return np.concatenate(members), np.concatenate(hubs)


def linked_fingerprints(prints: DataFrame, distance: int = 4, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``distance`` bits."""
    segments = prints.select("fingerprint", F.inline(_segments(F.col("fingerprint"), distance)))
    # An entry holds the fingerprints with one of two segment values.  Where neither
    # is frequent, one block is enough.
    frequent = (segments.groupBy("value", "bits").count().where(F.col("count") > block // 2)
                .select("count", _entries().alias("entry")))
    large = stored(frequent.groupBy("entry").agg(
        F.ceil((F.sum("count") + block // 2) / block).cast("int").alias("blocks")), "entries")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    index = (segments.select("fingerprint", _entries().alias("entry")).join(large, "entry", "left")
             .withColumn("other", F.explode(F.when(
                 F.col("blocks") > 1, F.sequence(F.lit(0), F.col("blocks") - 1))
                 .otherwise(F.array(F.lit(0)))))
             .select("fingerprint", F.when(F.col("blocks") > 1, F.xxhash64(
                 "entry", F.least(own, "other"), F.greatest(own, "other")))
                 .otherwise(F.col("entry")).alias("entry")))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "entry"):
            a, b = entry_links(batch["entry"].to_numpy(),
                               batch["fingerprint"].to_numpy().view(np.uint64), distance)
            pairs = np.unique(np.column_stack([a, b]).view(np.int64), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])],
                                             names=["a", "b"])

    return (index.repartition("entry").sortWithinPartitions("entry")
            .mapInArrow(verify, "a long, b long"))


def simhash_groups(docs: DataFrame, size: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Documents are linked if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest id reachable by links, itself included.  Null
    texts and texts without words have the fingerprint 0 and are linked like any
    other.  Repeated rows stay; a null id is never the smallest unless it is alone.
    """
    ship_package(docs.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), size) for t in batch["text"]), np.uint64,
                                len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    prints = stored(docs.select("doc_id", "text").mapInArrow(
        measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long"),
        "fingerprints")
    named = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct")
    groups = connected_components(linked_fingerprints(named, distance))
    named = (named.join(groups, F.col("fingerprint") == F.col("node"), "left")
             .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return (prints.join(named.join(least, "component").select("fingerprint", "component_id"),
                        "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def simhash_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every document, four-word runs and four bits apart at most."""
    return simhash_groups(read_table(spark, tables_dir, "documents")).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
