"""Value distributions: equal-width histograms and Gaussian kernel densities."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import ship_package


def histogram(spark: SparkSession, df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Equal-width bins over the full range of the non-null values of ``col``.

    Bin b (1..bins) holds lo + (b-1)w <= v < lo + b w, the maximum falls in the
    last bin, and a constant column puts everything in bin 1 with width 0.
    Empty bins are listed with count 0.  The range is a scalar subquery, each
    value's bin is a JVM expression, and only per-bin counts are shuffled.
    """
    vals = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    bounds = vals.select(F.struct(F.min("v").alias("lo"), F.max("v").alias("hi"))).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    width = (hi - lo) / F.lit(bins)
    v = F.col("v")
    guess = F.when(width > 0, F.floor((v - lo) / width).cast("int") + 1).otherwise(F.lit(1))
    exact = (F.when((width > 0) & (v < lo + (guess - 1) * width), guess - 1)
             .when((width > 0) & (v >= lo + guess * width), guess + 1)
             .otherwise(guess))
    clamped = F.least(F.greatest(exact, F.lit(1)), F.lit(bins))
    counts = vals.select(clamped.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    slots = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (slots.join(counts, "bin", "left")
            .select("bin",
                    (lo + (F.col("bin") - 1) * width).alias("lower"),
                    (lo + F.col("bin") * width).alias("upper"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count")))


def _kernel_sums(grid: np.ndarray, bandwidth: float, chunk: int = 8192):
    """Per Arrow batch of (value, weight) rows: sum of weight * exp(-z^2 / 2)
    at every grid point, z = (g - value) / bandwidth."""

    def run(batches):
        acc = np.zeros(len(grid))
        for pdf in batches:
            x = pdf["v"].to_numpy(dtype=float)
            w = pdf["w"].to_numpy(dtype=float)
            for start in range(0, len(x), chunk):
                z = (grid[None, :] - x[start:start + chunk, None]) / bandwidth
                acc += (w[start:start + chunk, None] * np.exp(-0.5 * z * z)).sum(axis=0)
        yield pd.DataFrame({"point_index": np.arange(len(grid), dtype=np.int32),
                            "partial": acc})

    return run


def kernel_density(spark: SparkSession, df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of the non-null values of ``col`` on an evenly
    spaced grid from min to max, bandwidth ``stddev_samp * n^(-1/5)``.

    Values are first counted per distinct value (combined map-side), then each
    task adds its values' kernels at all grid points with numpy, and the
    per-task partial sums are added per grid point.  Work grows with the
    number of distinct values, never with pairs of rows.
    """
    ship_package(spark)
    vals = df.select(F.col(col).cast("double").alias("v")) \
        .where(F.col("v").isNotNull() & ~F.isnan("v"))
    stats = vals.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("sd"),
                     F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n, sd, lo, hi = stats["n"], stats["sd"], stats["lo"], stats["hi"]
    slots = spark.range(points).select(F.col("id").cast("int").alias("point_index"))
    if n == 0 or sd is None or sd == 0 or math.isnan(sd):
        return slots.select("point_index", F.lit(lo).cast("double").alias("point"),
                            F.lit(None).cast("double").alias("density"))
    h = sd * n ** (-0.2)
    step = (hi - lo)
    grid = np.array([lo + (k * step) / (points - 1) for k in range(points)])
    weights = vals.groupBy("v").agg(F.count(F.lit(1)).cast("double").alias("w"))
    partial = weights.mapInPandas(_kernel_sums(grid, h), "point_index int, partial double")
    sums = partial.groupBy("point_index").agg(F.sum("partial").alias("s"))
    scale = 1.0 / (n * h * math.sqrt(2.0 * math.pi))
    return (slots.join(sums, "point_index", "left")
            .select("point_index",
                    (F.lit(lo) + F.col("point_index") * F.lit(step) / F.lit(points - 1))
                    .cast("double").alias("point"),
                    (F.coalesce(F.col("s"), F.lit(0.0)) * F.lit(scale)).alias("density")))
