"""Toxicity scores learnt from confirmed toxic examples and unlabelled text.

Confirmed examples are rarely all of the toxic texts, so the rest of a corpus
is not a set of negatives.  The classifier minimises the non-negative
positive-unlabelled risk: the loss of unlabelled texts taken as negatives,
less the share of it that the toxic ones among them (``prior``) account for,
never letting that difference fall below zero, plus the loss of the confirmed
examples.  Its features are the words a text holds, whatever their number, so
one insult counts alike in a short and in a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.text import ALPHANUMERIC, held_out, lowest_hashed, word_hashes
from quayside.session import ship_package
from quayside.sources.tables import read_table

REJECT_FROM = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the known words (sorted hashes) and the score of a text without any."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        found = np.unique(word_hashes(text, ALPHANUMERIC))
        total = self.bias
        if len(self.words) and len(found):
            at = np.minimum(np.searchsorted(self.words, found), len(self.words) - 1)
            total += self.weights[at[self.words[at] == found]].sum()
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def _surprise(count: np.ndarray, texts: int, share: np.ndarray) -> np.ndarray:
    """Likelihood-ratio statistic of words that ``count`` of ``texts`` texts hold, not ``share``."""
    def part(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
        some = seen > 0
        return 2 * seen * np.log(np.where(some, seen, 1) / np.where(some, expected, 1))

    return part(count, texts * share) + part(texts - count, texts * (1 - share))


def fit_non_negative_pu(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
                        min_lift: float = 2.0, steps: int = 600, rate: float = 0.1,
                        decay: float = 3e-5) -> ToxicityModel:
    """Fit word weights by full-batch Adam on the non-negative risk.

    ``positive`` and ``unlabelled`` hold each text's distinct word hashes.  Only
    words count that are ``min_lift`` times as frequent in confirmed examples as
    elsewhere, by more than chance brings about among so many words: the others
    would only add noise to long texts.  A few examples are thus enough for a
    word that many of them share.  Without a positive text, or without any other,
    every score is the prior.
    """
    base_rate = float(np.clip(prior, 1e-4, 1 - 1e-4))
    bias = float(np.log(base_rate / (1 - base_rate)))
    if not positive or not unlabelled:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), bias)
    texts = positive + unlabelled
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    words, column, count = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
    positive_count = np.bincount(column[row < len(positive)], minlength=len(words))
    other_share = (count - positive_count + 1) / (len(unlabelled) + 1)
    keep = positive_count / len(positive) >= min_lift * other_share
    # Rare words differ by chance: the more words there are, the more evidence each needs.
    lifted, count = positive_count[keep], count[keep]
    share = count / len(texts)
    keep[keep] = (_surprise(lifted, len(positive), share)
                  + _surprise(count - lifted, len(unlabelled), share)) >= np.log(len(words))
    row, column = row[keep[column]], (np.cumsum(keep) - 1)[column[keep[column]]]
    words = words[keep]
    n_pos, n_unl, n = len(positive), len(unlabelled), len(texts)
    is_pos = np.arange(n) < n_pos
    theta = np.append(np.zeros(len(words)), bias)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        margin = np.bincount(row, theta[:-1][column], n) + theta[-1]
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        loss_as_negative = np.logaddexp(0, margin)
        negative_risk = (loss_as_negative[~is_pos].mean()
                         - base_rate * loss_as_negative[is_pos].mean())
        as_negative = np.where(is_pos, -base_rate / n_pos, 1 / n_unl) * chance
        slope = np.where(is_pos, -base_rate / n_pos * (1 - chance), 0)
        slope = slope + as_negative if negative_risk >= 0 else -as_negative
        gradient = np.append(np.bincount(column, slope[row], len(words)), slope.sum())
        gradient[:-1] += decay * theta[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        pace = rate * (1 - step / (steps + 1))
        theta -= (pace * mean / (1 - 0.9 ** step)
                  / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8))
    return ToxicityModel(words, theta[:-1], float(theta[-1]))


def _distinct_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"positive": batch["positive"], "words": [
            np.unique(word_hashes(t, ALPHANUMERIC)).tobytes() for t in batch["text"]]})


def train_toxicity(docs: DataFrame, labels: DataFrame, max_positive: int = 3000,
                   max_unlabelled: int = 9000, prior: float | None = None) -> ToxicityModel:
    """Learn from at most ``max_positive`` texts labelled toxic and ``max_unlabelled``
    others, labels unseen, both drawn by hash; held-out documents take no part.

    ``prior`` is the toxic share of the corpus, by default that of the labels.
    Rows without an id, text or toxic label are passed over.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", "toxic").dropna()
    if prior is None:
        prior = known.agg(F.avg("toxic")).first()[0] or 0.01
    toxic = lowest_hashed(known.where("toxic = 1").select("doc_id").distinct(), max_positive)
    others = lowest_hashed(docs.where(~held_out(F.col("doc_id"))).select("doc_id").dropna(),
                           max_unlabelled)
    drawn = (toxic.withColumn("positive", F.lit(True))
             .unionByName(others.distinct().withColumn("positive", F.lit(False))))
    # Both samples are bounded by the arguments, so this side always fits.
    sample = (docs.select("doc_id", "text").dropna().join(F.broadcast(drawn), "doc_id")
              .select("positive", "text")
              .mapInPandas(_distinct_words, "positive boolean, words binary").toPandas())
    words = [np.frombuffer(w, np.uint64) for w in sample["words"]]
    return fit_non_negative_pu([w for w, p in zip(words, sample["positive"]) if p],
                               [w for w, p in zip(words, sample["positive"]) if not p], prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``REJECT_FROM`` on).

    The whole text is read; a null or empty text gets the score of a text
    without known words.  Columns of these names are replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return (docs.withColumn("score", score("text"))
            .withColumn("predicted", (F.col("score") >= REJECT_FROM).cast("int")))


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, with whether its label stayed unseen."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return (score_toxicity(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"))
