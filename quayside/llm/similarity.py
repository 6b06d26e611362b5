"""Exact Jaccard similarity join of documents on word shingles.

Jaccard distance is a metric, so the triangle inequality bounds the distance of
two documents from their distances to a third, the pivot.  Pivots alone do not
separate a corpus, as nearly all documents are at distance 1 from each other.
The join therefore runs in three steps:

1. Equal shingle sets count once.
2. Regions.  Shingles are dealt into classes by hash, half as many again as linked
   sets can differ in shingles, so linked sets agree in a third of all classes.
   Each set leaves out just under that many, those that most sets hold, and linked
   sets still keep one in common.  Passages that many documents share thus connect
   nothing.  Connected groups of sets with equal classes are regions; no link leaves
   one.  A region too large for a task is cut recursively: its sets are dealt into
   classes by another hash, and only those connected again stay together.
3. Inside a region, pivots far from each other span Voronoi regions.  Each set goes to its
   nearest pivot, and is copied into every region that the triangle inequality allows a
   linked set to be in.  Regions are divided again while they are large and divisible;
   each set then finds its links in its own region, so each counts once.
   A region that is too large for a task is first cut into blocks, and every two
   blocks are joined as one region.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.components import connected_components
from quayside.llm.text import mix, shingle_set, stored
from quayside.session import ship_package
from quayside.sources.tables import read_table

#: Sizes whose ratio is below this share a number of classes.
LEVEL_RATIO = 1.3
MARKS = 2 ** 20
#: Hashes tried to cut large regions before they are joined in blocks.
MAX_SEEDS = 3
#: Pivots that divide a region at a time, and sets that are joined without dividing them.
PIVOTS = 16
SMALL_REGION = 100


def class_digests(shingles: np.ndarray, percent: int,
                  seed: int = 0) -> list[tuple[int, int, np.ndarray]]:
    """(level, spare, digests) of the classes of a set, for each number of classes.

    Linked sets have sizes of which the smaller is at least ``percent`` percent of
    the larger, and differ in at most ``2 * larger * (100 - percent) /
    (100 + percent)`` shingles.  With ``margin`` more classes than one above that,
    they agree in more than ``margin`` classes.  So if all sets order classes
    alike, each can leave out its first ``margin``: the last class in which two
    sets agree is among those that both keep.  Empty classes come first and are
    left out here; ``spare`` says how many more the set can do without.
    """
    n = len(shingles)
    if not n:
        return []
    shingles = mix(shingles + np.uint64(seed))
    # The larger set of a pair decides the number of classes; this one may be the smaller.
    low = int(np.log(n) / np.log(LEVEL_RATIO) + 1e-9)
    high = int(np.log(n * 100 / percent) / np.log(LEVEL_RATIO) + 1e-9)
    out = []
    for level in range(low, high + 1):
        differ = int(2 * LEVEL_RATIO ** (level + 1) * (100 - percent) / (100 + percent) + 1e-9)
        if not differ:
            continue
        margin = 2 + differ // 2
        classes = differ + 1 + margin
        which = (shingles % np.uint64(classes)).astype(np.int64)
        order = np.argsort(which, kind="stable")
        count = np.bincount(which, minlength=classes)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles[order]))])
        ends = np.cumsum(count)
        name = mix(np.arange(classes, dtype=np.uint64) + np.uint64(level << 32))
        digest = mix(sums[ends] - sums[ends - count] + name)
        empty = np.flatnonzero(count == 0)[:margin]
        out.append((level, margin - len(empty), np.delete(digest, empty)))
    return out


class Overlaps:
    """Compares one set with all of a list, by an inverted index of their shingles."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        self._token = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
        order = np.argsort(self._token, kind="stable")
        self._holders = np.repeat(np.arange(len(sets), dtype=np.int32), self.sizes)[order]
        self._first = np.concatenate([[0], np.cumsum(np.bincount(self._token))])
        self._bounds = np.concatenate([[0], np.cumsum(self.sizes)])

    def compare(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Common and all shingles of set ``i`` with every set."""
        own = self._token[self._bounds[i]:self._bounds[i + 1]]
        common = np.bincount(np.concatenate([
            self._holders[self._first[t]:self._first[t + 1]] for t in own]), minlength=len(self.sizes))
        return common, self.sizes + self.sizes[i] - common

    def linked(self, i: int) -> np.ndarray:
        common, either = self.compare(i)
        return 100 * common >= self.percent * either


def voronoi_regions(overlaps: Overlaps, home: np.ndarray,
                    pivots: int = PIVOTS) -> list[tuple[np.ndarray, np.ndarray]]:
    """(members, which of them are at home) of the region of each pivot.

    Every set at ``home`` belongs to its nearest pivot.  By the triangle inequality a set
    linked to it is at most twice the link's distance farther from that pivot than from
    its own nearest one, so all sets within that window are copied into the region.
    """
    window = 2 * (1 - overlaps.percent / 100) + 1e-9
    distances: list[np.ndarray] = []
    pivot = int(home.argmax())
    for _ in range(pivots):
        common, either = overlaps.compare(pivot)
        distances.append(1 - common / either)
        # The next pivot is the set at home that is farthest from all so far.
        apart = np.where(home, np.min(distances, axis=0), -1)
        pivot = int(apart.argmax())
        if apart[pivot] <= window:
            break
    away = np.array(distances)
    nearest, least = away.argmin(axis=0), away.min(axis=0)
    regions = []
    for k, from_pivot in enumerate(away):
        own = home & (nearest == k)
        if own.any():
            members = np.flatnonzero(own | (from_pivot <= least + window))
            regions.append((members, own[members]))
    return regions


def join_region(sets: list[np.ndarray], percent: int, weights: np.ndarray | None = None,
                blocks: np.ndarray | None = None,
                small: int = SMALL_REGION) -> tuple[np.ndarray, np.ndarray]:
    """For each set the smallest index it is linked to, through others too,
    and the total weight of the other sets it is linked to itself.

    Sets are linked if 100 times their common shingles are at least ``percent``
    times all of theirs.  With ``blocks``, only links between different blocks
    are weighed.  Without ``weights`` fewer sets are compared, and the totals are 0.
    The sets are dealt to Voronoi regions, again and again, until a region has at most
    ``small`` sets or cannot be divided; each set finds its links in its own region.
    """
    label = np.arange(len(sets))
    total = np.zeros(len(sets), np.int64)
    todo = [(label.copy(), np.ones(len(sets), bool))]
    while todo:
        members, home = todo.pop()
        overlaps = Overlaps([sets[i] for i in members], percent)
        if len(members) > small:
            regions = voronoi_regions(overlaps, home)
            sizes = [len(inside) for inside, _ in regions]
            # Where most sets would be copied into several regions, dividing saves nothing.
            if max(sizes) <= len(members) / 2 and sum(sizes) <= 1.5 * len(members):
                todo += [(members[inside], own) for inside, own in regions]
                continue
        found, links = _join_small(overlaps, home, None if weights is None else weights[members],
                                   None if blocks is None else blocks[members])
        total[members[home]] = links[home]
        for first in np.unique(found[found != np.arange(len(found))]):
            joined = np.unique(label[members[found == first]])
            label[np.isin(label, joined)] = joined[0]
    return label, total


def _join_small(overlaps: Overlaps, home: np.ndarray, weights: np.ndarray | None,
                blocks: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """:func:`join_region` for sets that are not divided further.

    Without ``weights``, sets linked to the same pivot need no comparison, as the pivot
    connects them.  Only sets within twice its distance of another pivot are compared.
    """
    n = len(home)
    label, total = np.arange(n), np.zeros(n, np.int64)

    def link(i: int, others: np.ndarray) -> None:
        if weights is not None:
            counted = others != i if blocks is None else blocks[others] != blocks[i]
            total[i] = weights[others[counted]].sum()
        joined = np.unique(label[np.append(others, i)])
        if len(joined) > 1:
            label[np.isin(label, joined)] = joined[0]

    if weights is not None:
        for i in np.flatnonzero(home):
            link(i, np.flatnonzero(overlaps.linked(i)))
        return label, total
    cell = np.full(n, -1)
    near_set, near_pivot = [], []
    for pivot in range(n):
        if cell[pivot] >= 0:
            continue
        common, either = overlaps.compare(pivot)
        linked = 100 * common >= overlaps.percent * either
        link(pivot, np.flatnonzero(linked))
        cell[linked & (cell < 0)] = pivot
        cell[pivot] = pivot
        # Within twice the radius: 1 - common / either <= 2 * (1 - percent / 100).
        close = np.flatnonzero(100 * common >= (2 * overlaps.percent - 100) * either)
        near_set.append(close)
        near_pivot.append(np.full(len(close), pivot))
    near, other = np.concatenate(near_set), np.concatenate(near_pivot)
    for i in np.unique(near[(cell[near] != near) & (label[near] != label[other])]):
        link(i, np.flatnonzero(overlaps.linked(i)))
    return label, total


def slices(batches: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """The same rows in smaller parts, so that only few sets stand in memory."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at:at + rows].copy()


def set_name(shingles: np.ndarray) -> int:
    """A 64-bit name of a set, the same for equal sets."""
    return int(mix(shingles).sum(dtype=np.uint64).astype(np.int64))


def _equal_classes(classes: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all sets with the same class.

    Sorted rows stream through each task, so a class may have any number of sets.
    """
    def connect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, hub = None, None
        for batch in batches:
            if not len(batch):
                continue
            name, member = batch["class"].to_numpy(), batch["set_id"].to_numpy()
            starts = np.flatnonzero(np.append(True, name[1:] != name[:-1]))
            hubs = member[starts]
            if name[0] == last:
                hubs[0] = hub
            last, hub = name[-1], hubs[-1]
            hubs = np.repeat(hubs, np.diff(np.append(starts, len(name))))
            apart = hubs != member
            yield pd.DataFrame({"a": member[apart], "b": hubs[apart]}).drop_duplicates()

    return (classes.repartition("class").sortWithinPartitions("class")
            .mapInPandas(connect, "a long, b long"))


def _classes(texts: DataFrame, size: int, percent: int, seed: int) -> DataFrame:
    """(class, set_id) of the texts' sets under one hash, without the most common classes."""
    def classify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for texts in slices(batches):
            # Copies bring nothing new.
            sets = {set_name(s): s for t in texts["text"].unique() for s in [shingle_set(t, size)]}
            found = [(name, *level) for name, s in sets.items()
                     for level in class_digests(s, percent, seed)]
            if found:
                names, levels, spares, digests = zip(*found)
                lengths = [*map(len, digests)]
                yield pd.DataFrame({
                    "class": np.concatenate(digests).view(np.int64),
                    "set_id": np.repeat(np.array(names, np.int64), lengths),
                    "level": np.repeat(np.array(levels, np.int32), lengths),
                    "spare": np.repeat(np.array(spares, np.int32), lengths)})

    same = Window.partitionBy("class")
    # A class that one set alone holds connects nothing, and is the last to be left out.
    shared = (texts.select("text")
              .mapInPandas(classify, "class long, set_id long, level int, spare int")
              .withColumn("holders", F.count("*").over(same))
              .withColumn("least", F.min("set_id").over(same))
              .withColumn("most", F.max("set_id").over(same)).where("least < most")
              # Copies in other batches; the rows of a class are together already.
              .distinct())
    common_first = Window.partitionBy("set_id", "level").orderBy(F.desc("holders"), "class")
    return (shared.withColumn("place", F.row_number().over(common_first))
            .where("place > spare").select("class", "set_id"))


def _marked(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``texts`` without most rows whose text_id is not in ``wanted``, and with all others.

    The filter has at most MARKS marks, small enough to send to every task, so
    no text is moved for it.
    """
    mark = F.pmod("text_id", F.lit(MARKS))
    marks = wanted.select(F.pmod("text_id", F.lit(MARKS)).alias("_mark")).distinct()
    return texts.join(F.broadcast(marks), mark == F.col("_mark"), "left_semi")


def _find_regions(texts: DataFrame, measured: DataFrame, size: int, percent: int,
                  region_shingles: int) -> DataFrame:
    """(node, component): sets with equal classes, cut until regions fit in a task."""
    regions = stored(connected_components(_equal_classes(_classes(texts, size, percent, 0))),
                     "regions")
    sets = measured.groupBy(F.col("set_id").alias("node")).agg(
        F.max("n_shingles").alias("n"), F.min("text_id").alias("text_id"))
    for seed in range(1, MAX_SEEDS):
        sized = regions.join(sets, "node")
        large = sized.groupBy("component").agg(F.sum("n").alias("n")).where(
            F.col("n") > region_shingles).select("component")
        inside = stored(sized.join(large, "component").select("node", "component", "text_id"), "large")
        if inside.isEmpty():
            break
        again = connected_components(_equal_classes(_classes(
            _marked(texts, inside), size, percent, seed))).withColumnRenamed("component", "_again")
        # A set that is no longer connected with any other has no links.
        cut = inside.join(again, "node").select(
            "node", F.xxhash64("component", "_again").alias("component"))
        regions = stored(regions.join(large, "component", "left_anti").select("node", "component")
                         .unionByName(cut), "regions")
    return regions


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80,
                      region_shingles: int = 2_000_000, count_links: bool = True) -> DataFrame:
    """``doc_id``, ``text_id``, ``n_shingles``, ``component_id``, ``group_id`` and ``n_links``
    of every row.

    A document's set holds its distinct runs of ``size`` words, A-Z in either
    case alike; a text with fewer words is one run.  Documents are linked if
    their sets have ``percent`` percent of all their shingles in common, and
    ``component_id`` is the smallest id reachable by links.  A text without words
    is linked with nothing.  Repeated rows stay; a null id is never the smallest
    unless it is alone.  ``text_id`` hashes the text; ``group_id`` names the linked
    documents even if none has an id, and is null for a text without words.
    ``n_links`` is the number of other rows that a row is linked with itself, copies
    included; without ``count_links``, which saves comparisons, it is null.
    Sets are named by a 64-bit sum of hashes.
    """
    ship_package(docs.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), set_name(s)) for t in batch["text"].to_pylist()
                    for s in [shingle_set(t, size)]]
            lengths, names = zip(*sets) if sets else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_id"], pa.array(lengths, pa.int64()),
                 pa.array(names, pa.int64())], names=["doc_id", "text_id", "n_shingles", "set_id"])

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_id"))
    measured = stored(texts.mapInArrow(
        measure, "doc_id long, text_id long, n_shingles long, set_id long"), "shingle-sets")
    some = measured.where("n_shingles > 0")
    regions = _find_regions(texts, some, size, percent, region_shingles)
    found = _region_links(texts, some, regions, size, percent, region_shingles, count_links)
    named = some.groupBy("set_id").agg(F.min("doc_id").alias("least_id"),
                                       (F.count("*") - 1).alias("n_links"))
    if count_links:
        found = stored(found, "links")
        others = found.groupBy(F.col("a").alias("set_id")).agg(F.sum("weight").alias("weight"))
        named = named.join(others, "set_id", "left").withColumn(
            "n_links", F.col("n_links") + F.coalesce("weight", F.lit(0)))
    else:
        named = named.withColumn("n_links", F.lit(None).cast("long"))
    links = connected_components(found.select("a", "b"))
    named = (named.join(links, F.col("set_id") == F.col("node"), "left")
             .select("set_id", "least_id", "n_links",
                     F.coalesce("component", "set_id").alias("component")))
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = named.join(least, "component").select(
        "set_id", "component_id", F.col("component").alias("group_id"), "n_links")
    return (measured.join(named, "set_id", "left")
            .select("doc_id", "text_id", "n_shingles", F.when(
                F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
                .alias("component_id"), "group_id",
                    F.when(F.col("n_shingles") > 0, F.col("n_links")).otherwise(
                        F.lit(0 if count_links else None)).cast("long").alias("n_links")))


def one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document left of each group of linked ones.

    It is the one with the smallest id, of repeated rows one.  Texts without
    words are linked with nothing, so only their repeated rows go.
    """
    found = similar_documents(docs, size, percent, count_links=False)
    first = (found.where("group_id is not null").groupBy("group_id")
             .agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_id")).alias("first"))
             .select("first.doc_id", "first.text_id"))
    kept = first.unionByName(found.where("group_id is null").select("doc_id", "text_id").distinct())
    kept = kept.select(F.col("doc_id").alias("_id"), F.col("text_id").alias("_text"))
    return (docs.withColumn("_hash", F.xxhash64("text"))
            .join(kept, (F.col("_hash") == F.col("_text")) & F.col("doc_id").eqNullSafe(F.col("_id")))
            .dropDuplicates(["_hash", "_id"]).select(*docs.columns))


def _region_links(texts: DataFrame, measured: DataFrame, regions: DataFrame, size: int,
                  percent: int, region_shingles: int, count_links: bool) -> DataFrame:
    """Links (a, b) that connect all linked sets of each region.

    ``weight`` sums up to the number of documents of other sets that ``a`` is linked with.
    """
    # One document stands for all with the same set.
    members = (measured.groupBy("set_id")
               .agg(F.min(F.struct("text_id", "doc_id")).alias("first"), F.max("n_shingles").alias("n"),
                    F.count("*").alias("copies"))
               .join(regions, F.col("set_id") == F.col("node"))
               .select("component", "set_id", "first.*", "n", "copies"))
    # Half of what a task holds makes a block; two blocks meet in a task.
    weight = members.groupBy("component").agg(
        F.ceil(2 * F.sum("n") / region_shingles).cast("int").alias("blocks"))
    one_task = F.col("blocks") <= 2
    block = F.when(one_task, 0).otherwise(F.pmod(F.xxhash64("set_id"), F.col("blocks"))).cast("int")
    placed = stored(members.join(weight, "component").select(
        "component", "set_id", F.col("doc_id").alias("_id"), F.col("text_id").alias("_text"), "copies",
        block.alias("block"), F.when(one_task, F.array(F.lit(0))).otherwise(
            F.sequence(F.lit(0), F.col("blocks") - 1)).alias("others")), "members")

    def read_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(batches):
            part["shingles"] = [shingle_set(t, size).view(np.int64) for t in part.pop("text")]
            yield part

    def join(region: pd.DataFrame) -> pd.DataFrame:
        region = region.drop_duplicates("set_id").sort_values("set_id")
        names = region["set_id"].to_numpy()
        # Links inside a block are weighed where it is joined with itself.
        alone = region["low"].iloc[0] == region["high"].iloc[0]
        label, total = join_region(
            [np.asarray(s, np.int64) for s in region["shingles"]], percent,
            region["copies"].to_numpy() if count_links else None,
            None if alone else region["block"].to_numpy())
        some = (label != np.arange(len(label))) | (total > 0)
        return pd.DataFrame({"a": names[some], "b": names[label[some]], "weight": total[some]})

    # Few documents are in a region; most others are not moved for the join.
    texts = _marked(texts, placed.select(F.col("_text").alias("text_id")))
    return (texts.join(placed, (F.col("text_id") == F.col("_text"))
                       & F.col("doc_id").eqNullSafe(F.col("_id")))
            .select("component", "set_id", "copies", "block", "others", "text")
            .mapInPandas(read_sets, "component long, set_id long, copies long, block int, "
                                    "others array<int>, shingles array<long>")
            .withColumn("other", F.explode("others")).drop("others")
            .withColumn("low", F.least("block", "other"))
            .withColumn("high", F.greatest("block", "other")).drop("other")
            .groupBy("component", "low", "high").applyInPandas(join, "a long, b long, weight long"))


def similar_documents_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups and links of documents with 90% of their three-word shingles in common."""
    return similar_documents(read_table(spark, tables_dir, "documents"), size=3, percent=90).select(
        "doc_id", "n_shingles", "component_id", "n_links")
