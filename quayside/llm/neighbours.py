"""Approximate nearest neighbours by inner product, over graphs with pruned edges.

The vectors are dealt to shards.  In each shard, greedy searches over the graph
built so far propose neighbours for new vectors; pruning keeps an edge only if
no kept neighbour is much nearer to its target (``relax`` times), so edges stay
few but lead in all directions.  A beam search finds the best candidates of
every query in every shard, and the shards' candidates are merged.

Largest inner product becomes smallest distance by one more coordinate that
gives all vectors the same length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.session import ship_package
from quayside.sources.tables import read_table

#: A beam of ``BEAM`` finds 95% of the 20 best among ``SHARD_ROWS`` vectors of 64 even
#: dimensions, but only 89% among twice and 79% among four times as many.
BEAM = 128
SHARD_ROWS = 5_000


class PrunedGraph:
    """A searchable graph over the rows of ``vectors``."""

    def __init__(self, vectors: np.ndarray, degree: int = 24, beam: int = 48, relax: float = 1.2,
                 seed: int = 3):
        self.degree, self.beam, self.relax = degree, beam, relax
        lengths = (vectors.astype(np.float64) ** 2).sum(1)
        extra = np.sqrt(np.maximum(lengths.max() - lengths, 0))
        self.points = np.column_stack([vectors, extra]).astype(np.float32)
        n = len(vectors)
        self.edges = np.full((n, degree), -1, np.int64)
        # The row nearest to the middle, from which all searches start.
        self.start = int(((self.points - self.points.mean(0)) ** 2).sum(1).argmin())
        order = np.random.default_rng(seed).permutation(n)
        order = np.concatenate([[self.start], order[order != self.start]])
        done = 1
        while done < n:
            # As many new rows at once as are in the graph, so that all can find neighbours.
            batch = order[done:done + min(done, 1024)]
            near, _ = self.search(self.points[batch])
            near = np.column_stack([near, np.tile(batch[:64], (len(batch), 1))]) if done < 64 else near
            self._connect(batch, near)
            done += len(batch)

    def _distances(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Squared distance (up to the query's own length) of each query to its ``rows``."""
        points = self.points[np.maximum(rows, 0)]
        dots = np.matmul(points, queries[:, :, None])[:, :, 0]
        return np.where(rows < 0, np.inf, self.norm - 2 * dots)

    @property
    def norm(self) -> float:
        return float((self.points[0] ** 2).sum())

    def _prune(self, rows: np.ndarray, near: np.ndarray) -> np.ndarray:
        """At most ``degree`` diverse neighbours of each row out of ``near``."""
        near = np.where(near == rows[:, None], -1, near)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        own = self._distances(self.points[rows], near) + self.norm
        by_distance = np.argsort(own, axis=1, kind="stable")
        near, own = np.take_along_axis(near, by_distance, 1), np.take_along_axis(own, by_distance, 1)
        points = self.points[np.maximum(near, 0)]
        between = 2 * self.norm - 2 * np.matmul(points, points.transpose(0, 2, 1))
        alive, every = np.isfinite(own), np.arange(len(rows))
        kept = np.full((len(rows), self.degree), -1, np.int64)
        for place in range(self.degree):
            first = alive.argmax(1)
            some = alive[every, first]
            if not some.any():
                break
            kept[some, place] = near[every, first][some]
            alive &= self.relax ** 2 * between[every, first] > own
            alive[every, first] = False
        return kept

    def _connect(self, batch: np.ndarray, near: np.ndarray) -> None:
        self.edges[batch] = self._prune(batch, near)
        # The new neighbours get edges back, and are pruned again.
        source, target = np.repeat(batch, self.degree), self.edges[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by_target = np.argsort(target, kind="stable")
        source, target = source[by_target], target[by_target]
        rows, first, count = np.unique(target, return_index=True, return_counts=True)
        # In rounds of one beam, so that a popular row sees all its proposals in bounded space.
        for at in range(0, int(count.max(initial=0)), self.beam):
            more = count > at
            place = first[more, None] + at + np.arange(self.beam)
            inside = at + np.arange(self.beam) < count[more, None]
            back = np.where(inside, source[np.minimum(place, len(source) - 1)], -1)
            self.edges[rows[more]] = self._prune(
                rows[more], np.column_stack([self.edges[rows[more]], back]))

    def search(self, queries: np.ndarray, beam: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest rows found for each query, nearest first, and their distances.

        All queries advance together; each visits the nearest row of its beam
        that it has not visited yet, until none is left.  Missing rows are -1.
        """
        beam = beam or self.beam
        n, every = len(queries), np.arange(len(queries))
        rows = np.full((n, beam), -1, np.int64)
        rows[:, 0] = self.start
        far = self._distances(queries, rows)
        visited = rows < 0
        active = every
        while len(active):
            at = (~visited[active]).argmax(1)
            open_ = ~visited[active, at]
            active, at = active[open_], at[open_]
            if not len(active):
                break
            visited[active, at] = True
            next_ = self.edges[rows[active, at]]
            known = (next_[:, :, None] == rows[active][:, None, :]).any(2)
            next_ = np.where(known, -1, next_)
            all_rows = np.column_stack([rows[active], next_])
            all_far = np.column_stack([far[active], self._distances(queries[active], next_)])
            all_seen = np.column_stack([visited[active], next_ < 0])
            best = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
            rows[active] = np.take_along_axis(all_rows, best, 1)
            far[active] = np.take_along_axis(all_far, best, 1)
            visited[active] = np.take_along_axis(all_seen, best, 1)
        return rows, far


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null, not all zero, every component finite."""
    return F.coalesce(
        (F.size(vector) > 0)
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(vector, lambda x: x != 0), F.lit(False))


def _search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                  k: int, beam: int) -> Iterator[pd.DataFrame]:
    """The ``k`` best rows of one shard for every query, ties to smaller ids."""
    # Equal vectors stand in the graph once, with their ids in order.
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    distinct, which = np.unique(vectors, axis=0, return_inverse=True)
    by_vector = np.argsort(which.ravel(), kind="stable")
    first = np.searchsorted(which.ravel()[by_vector], np.arange(len(distinct) + 1))
    graph = PrunedGraph(distinct)
    for at in range(0, len(queries), 1024):
        asked = queries[at:at + 1024]
        same_length = np.column_stack([asked, np.zeros(len(asked))]).astype(np.float32)
        found, _ = graph.search(same_length, beam)
        # Of equal vectors only the k smallest ids, and the query's own, can count.
        copies = np.minimum(first[found + 1] - first[found], k + 1) * (found >= 0)
        query = np.repeat(np.arange(len(asked)), copies.sum(1))
        flat = copies.ravel()
        start = np.repeat(first[found].ravel(), flat)
        place = np.arange(flat.sum()) - np.repeat(np.cumsum(flat) - flat, flat)
        row = by_vector[start + place]
        score = np.einsum("ij,ij->i", vectors[row].astype(np.float64), asked[query].astype(np.float64))
        out = pd.DataFrame({"query_id": query_ids[at:at + 1024][query], "vec_id": ids[row],
                            "score": score})
        out = out[out["query_id"] != out["vec_id"]].sort_values(
            ["query_id", "score", "vec_id"], ascending=[True, False, True], kind="stable")
        yield out[out.groupby("query_id").cumcount() < k]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, beam: int = BEAM,
                       min_shards: int = 8, shard_rows: int = SHARD_ROWS,
                       block_rows: int = 100_000) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query.

    Both hold ``vec_id`` and ``embedding``.  Returns query_id, rank from 1,
    vec_id and the exact score, ties to the smaller vec_id; a row is no
    neighbour of the query with its id.  Rows without an id, and vectors that
    are null, zero or hold null or non-finite components, take no part; of
    rows with the same id one counts.  All vectors have the same length.

    A task holds the index of one shard, of about ``shard_rows`` vectors at most,
    and one block of about ``block_rows`` queries, however large the tables.  Larger
    tables get more shards, not larger ones, so that recall does not fall.
    """
    ship_package(vectors.sparkSession)

    def clean(df: DataFrame) -> DataFrame:
        rows = df.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & usable("embedding"))
        return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

    shards = max(min_shards, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-queries.count() // block_rows))

    def own(parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")

    def every(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    indexed = clean(vectors).withColumn("shard", own(shards)).withColumn("block", every(blocks))
    asked = clean(queries).withColumn("block", own(blocks)).withColumn("shard", every(shards))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return pd.concat(_search_shard(
            left["vec_id"].to_numpy(), np.stack(left["embedding"]),
            right["vec_id"].to_numpy(), np.stack(right["embedding"]), k, beam))

    found = (indexed.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def neighbours_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
