"""Whitening of vectors: projection on leading components, each scaled to variance 1.

The covariance is summed by Spark; only its entries, one per pair of dimensions, reach
the driver.  Its leading eigenvalues are found by spectrum slicing: the inertia of
``covariance - shift * I``, read from an LDL' factorisation, counts the eigenvalues
above a shift.  Counts isolate each eigenvalue in an interval of its own, Rayleigh
quotient iteration converges to it, and two more counts certify its number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.text import stored
from quayside.session import ship_package

#: Components with a smaller share of the variance are rounding errors.
LEAST_SHARE = 1e-12
#: Doubles from here on are not exact whole numbers.
LARGEST = 2.0 ** 53


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric ``matrix`` are greater than ``shift``.

    By Sylvester's law they are as many as the positive eigenvalues of D in
    L D L' = matrix - shift * I.  Pivots are single entries or 2 x 2 blocks, the
    largest first, so rounding errors stay small for indefinite matrices too.
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        diagonal = np.abs(rest.diagonal())
        single = int(diagonal.argmax())
        p, q = np.unravel_index(np.abs(rest).argmax(), rest.shape)
        largest = abs(rest[p, q])
        if not largest:
            break
        pivot = [single] if p == q or diagonal[single] >= 0.64 * largest else [int(p), int(q)]
        block = rest[np.ix_(pivot, pivot)]
        # A 2 x 2 pivot has a negative determinant: one eigenvalue of either sign.
        above += int(block[0, 0] > 0) if len(pivot) == 1 else 1
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(block, side.T)
        rest = (rest + rest.T) / 2
    return above


def _converge(matrix: np.ndarray, shift: float, found: np.ndarray,
              scale: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, at right angles to the ``found`` vectors."""
    size = len(matrix)
    nudge = 4 * np.finfo(float).eps * scale
    vector = np.random.default_rng(size + len(found)).normal(size=size)
    value, best = shift, np.inf
    for turn in range(30):
        vector = np.linalg.solve(matrix - (value + nudge) * np.eye(size), vector)
        for _ in range(2):
            vector = vector - found.T @ (found @ vector)
            vector = vector / np.linalg.norm(vector)
        # Two turns at the given shift bring the vector near the isolated eigenvalue's own.
        if turn:
            value = float(vector @ matrix @ vector)
            error = float(np.linalg.norm(matrix @ vector - value * vector))
            if error >= best / 2 and best < 1e-12 * scale:
                break
            best = min(best, error)
    return value, vector


def leading_components(covariance: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and their unit eigenvectors as rows.

    At most ``wanted``, and only those with a share of the variance above rounding errors.
    """
    scale = float(np.abs(covariance).sum(axis=1).max(initial=0.0))
    floor = LEAST_SHARE * float(np.trace(covariance))
    # Shifts whose counts are known, as (shift, eigenvalues above it).
    known = [(2 * scale, 0), (floor, count_above(covariance, floor) if scale > 0 else 0)]
    values, vectors = [], np.empty((0, len(covariance)))
    for number in range(1, min(wanted, known[1][1]) + 1):
        while True:
            high, over = min(k for k in known if k[1] < number)
            low, under = max(k for k in known if k[1] >= number)
            tight = high - low <= 1e-13 * scale
            if tight or (over == number - 1 and under == number):
                value, vector = _converge(covariance, (low + high) / 2, vectors, scale)
                margin = 1e-12 * scale
                # Equal eigenvalues cannot be told apart; else the counts must agree.
                if tight or (low - margin <= value <= high + margin
                             and count_above(covariance, value - margin) >= number
                             and count_above(covariance, value + margin) < number):
                    break
            middle = (low + high) / 2
            known.append((middle, count_above(covariance, middle)))
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def _rows(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _covariance(fit: DataFrame, centre: np.ndarray, rows: int,
                directions: np.ndarray | None = None) -> np.ndarray:
    """Covariance, divisor ``rows``, of the vectors or of their projections on ``directions``."""
    size = len(centre) if directions is None else directions.shape[1]
    upper = np.triu_indices(size)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            apart = _rows(batch["vector"], len(centre)) - centre
            if directions is not None:
                apart = apart @ directions
            total += apart.T @ apart
        yield pa.RecordBatch.from_arrays(
            [pa.array(upper[0]), pa.array(upper[1]), pa.array(total[upper])], names=["i", "j", "sum"])

    sums = (fit.mapInArrow(products, "i long, j long, sum double")
            .groupBy("i", "j").agg(F.sum("sum").alias("sum")).toPandas())
    found = np.zeros((size, size))
    found[sums["i"], sums["j"]] = found[sums["j"], sums["i"]] = sums["sum"] / rows
    return found


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """``vec_id``, ``n``, ``deviation``, ``identity_error`` and one row per component, with
    ``component``, ``whitened`` and ``explained``.

    ``vectors`` has ``vec_id`` and ``vector``, an array of longs.  Mean and covariance
    are those of the ``n`` different vectors, so copies have no weight.
    ``deviation`` is the exact sum of (n * entry - sum of the dimension)^2, null if it
    exceeds a long.  ``explained`` is the component's share of the variance, and
    ``identity_error`` the largest entry, signs aside, of the whitened vectors' covariance
    minus the identity.  Components are numbered from 1 by falling variance; those
    without variance are left out.  Null and empty vectors, vectors with a null and
    those whose length is not the most common one take no part; each other row has its
    result, repeated rows too.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = vectors.select("vec_id", "vector").where(
        (F.size("vector") > 0) & F.forall("vector", lambda entry: entry.isNotNull()))
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    lengths = usable.groupBy(F.size("vector").alias("size")).count()
    length = lengths.orderBy(F.desc("count"), "size").first()
    size = length["size"] if length else 1
    usable = usable.where(F.size("vector") == size)
    fit = stored(usable.select("vector").distinct(), "different-vectors")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, np.int64)
        for batch in batches:
            total += np.append(_rows(batch["vector"], size).sum(axis=0), len(batch))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1)), pa.array(total)],
                                         names=["i", "sum"])

    sums = (fit.mapInArrow(add_up, "i long, sum long").groupBy("i").agg(F.sum("sum").alias("sum"))
            .orderBy("i").toPandas()["sum"].to_numpy(np.int64))
    n, sums = (int(sums[-1]), sums[:-1]) if len(sums) else (0, np.zeros(size, np.int64))
    centre = sums / max(n, 1)
    covariance = _covariance(fit, centre, max(n, 1))
    values, axes = leading_components(covariance, components)
    directions = axes.T / np.sqrt(values)
    error = float(np.abs(_covariance(fit, centre, max(n, 1), directions)
                         - np.eye(len(values))).max(initial=0.0))

    def deviations(entries: np.ndarray) -> list[int | None]:
        largest = float(np.abs(entries - centre).max(initial=0.0)) * n
        if largest ** 2 * size < 2.0 ** 62:
            return ((n * entries - sums) ** 2).sum(axis=1).tolist()
        exact = ((n * entries.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
        return [int(e) if e < 2 ** 63 else None for e in exact]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = _rows(batch["vector"], size)
            white = (entries - centre) @ directions
            ends = np.arange(len(entries) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(deviations(entries), pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()))],
                names=["vec_id", "deviation", "white"])

    share = F.array(*map(F.lit, (values / np.trace(covariance)).tolist())).cast("array<double>")
    return (usable.mapInArrow(project, f"vec_id {id_type}, deviation long, white array<double>")
            .select("vec_id", "deviation", F.posexplode("white").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
                    "deviation", "whitened", F.get(share, F.col("place")).alias("explained"),
                    F.lit(error).alias("identity_error")))


def on_grid(vector: Column, steps: int = 64) -> Column:
    """The entries as whole numbers of 1 / ``steps``, rounded down, so that sums are exact.

    Null if an entry is null, not finite, or too large to be exact.
    """
    entries = F.transform(vector, lambda entry: entry.cast("double"))
    # NaN is greater than any number.
    fits = F.forall(entries, lambda entry: entry.isNotNull() & (F.abs(entry) * steps < LARGEST))
    return F.when(fits, F.transform(entries, lambda entry: F.floor(steps * entry)))
