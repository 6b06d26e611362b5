"""Mix the sources of a corpus to target shares of words.

Each source gets a target by its weight.  A source below its target is taken
in whole epochs first; the rest of the target is filled with documents drawn
without replacement, better documents likelier (weighted sampling by
Efraimidis and Spirakis): every document gets the key ``-ln(u) / quality``
with ``u`` uniform from a hash of its id, and the smallest keys whose sizes
add up to the rest are taken.

The sum over the sorted keys never sorts a source as a whole.  Sizes are added
up per source and key bucket, the running sum over buckets names the one in
which the target is reached, and only that bucket is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.text import stored
from quayside.sources.tables import read_table

BUCKETS = 4096
SYMBOLS = "#*$%&|<>!"


def count_words(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_quality(text: Column) -> Column:
    """Quality from 0.05 to 1: the share of characters that are not symbols, squared."""
    plain = F.try_divide(F.length(F.translate(text, SYMBOLS, "")), F.length(text))
    return F.greatest(F.lit(0.05), F.coalesce(plain * plain, F.lit(0.05)))


def source_targets(totals: DataFrame, weights: tuple[float, ...], share: float,
                   max_epochs: int) -> DataFrame:
    """``totals`` (source, source_size) with ``target``, the words to take of each source.

    Sources in code-point order, null last, have the given weights in turn and
    share ``share`` times all words.  No target exceeds ``max_epochs`` times its
    source; what is cut off goes to the others by weight.  The common level is
    found in closed form: with sources sorted by cap per weight it is the
    greatest of the levels at which the sources before one are capped.  The
    windows run over one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    by_cap = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    onward = by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    before = F.coalesce(F.sum("_cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0.0))
    return (totals
            .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                (place - 1) % len(weights) + 1))
            .withColumn("_cap", F.col("source_size") * F.lit(float(max_epochs)))
            .withColumn("_all", F.sum("source_size").over(everything) * F.lit(float(share)))
            .withColumn("_level", (F.col("_all") - before) / F.sum("_weight").over(onward))
            .withColumn("target", F.least("_cap", F.col("_weight")
                                          * F.max("_level").over(everything)))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                max_epochs: int = 2, seed: int = 17) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    ``copies`` says how often the mix takes a document.  Reruns agree.  Rows
    with the same id and text share a key and are taken together; a null
    source is a source of its own; a text without words has size 0 and changes
    no sum.  Columns of these names are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "_size"), 11) + 0.5) / 2.0**53
    keyed = (docs.withColumn("_size", count_words(F.col("text")))
             .withColumn("_key", -F.log(uniform) / text_quality(F.col("text"))))
    slim = stored(keyed.select("source", "_size", "_key"), "mix-keys")
    bucket = F.floor((1 - F.exp(-F.col("_key"))) * BUCKETS)
    sums = slim.groupBy("source", bucket.alias("_bucket")).agg(F.sum("_size").alias("_sum"))
    totals = sums.groupBy("source").agg(F.sum("_sum").alias("source_size"))
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = stored(source_targets(totals, weights, share, max_epochs)
                     .withColumn("_epochs", epochs.cast("int"))
                     .withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size"))
                     .withColumnRenamed("source", "_source"), "mix-targets")
    running = Window.partitionBy("source").orderBy("_bucket")
    reached = (sums.withColumn("_before", F.sum("_sum").over(running) - F.col("_sum"))
               .join(targets, F.col("source").eqNullSafe(F.col("_source")))
               .where("_before <= _rest and _rest < _before + _sum")
               .select("_source", F.col("_bucket").alias("_last"), "_before", "_rest"))
    within = Window.partitionBy("source").orderBy("_key", "_size").rowsBetween(
        Window.unboundedPreceding, 0)
    # A document is taken if that brings the sum nearer to the target.
    bounds = (slim.join(reached, F.col("source").eqNullSafe(F.col("_source"))
                        & (bucket == F.col("_last")))
              .withColumn("_sum", F.col("_before") + F.sum("_size").over(within))
              .groupBy("_source", "_last")
              .agg(F.max(F.when(F.col("_sum") - F.col("_size") / 2 <= F.col("_rest"),
                                F.col("_key"))).alias("_bound")))
    plan = stored(targets.alias("t").join(bounds.alias("b"), F.col("t._source").eqNullSafe(
        F.col("b._source")), "left").select("t.*", "_last", "_bound"), "mix-plan")
    drawn = F.coalesce((bucket < F.col("_last")) | ((bucket == F.col("_last"))
                                                    & (F.col("_key") <= F.col("_bound"))),
                       F.lit(False))
    return (keyed.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .select(*docs.columns, F.col("_size").alias("size"), "source_size", "target",
                    (F.col("_epochs") + drawn.cast("int")).alias("copies")))


def source_mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words a mix at 150% of the corpus takes of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("copies") * F.col("size")).alias("taken"))
