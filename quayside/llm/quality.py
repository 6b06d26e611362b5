"""Quality rules, with an isolation forest over the statistics they rest on.

Fixed rules reject very short and very repetitive documents.  Among the rest,
an isolation forest finds the anomalous ones: random splits of the statistics
separate an unusual document from good ones in few steps.  The path length
below which a document is rejected is chosen on labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.text import lowest_hashed, run_hashes, word_hashes
from quayside.session import ship_package
from quayside.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
MIN_WORDS, MAX_REPEAT_PERCENT, REPEAT_RUN = 10, 20, 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: np.ndarray, run: int = REPEAT_RUN) -> int:
    """Words inside runs of ``run`` words that occur twice or more."""
    runs = run_hashes(words, run)
    if not len(runs):
        return 0
    _, which, count = np.unique(runs, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(count[which] > 1)
    covered[starts] += 1
    np.subtract.at(covered, starts + run, 1)
    return int((np.cumsum(covered) > 0).sum())


def text_statistics(text: str | None) -> tuple[float, ...]:
    """The counts of ``COUNTS``, then the shares that the forest splits on."""
    text = text or ""
    words = word_hashes(text, fold_case=False)
    chars = len(text) - sum(map(text.count, WHITE_SPACE))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    copies = len(lines) - len(set(lines))
    repeats = repeated_words(words)
    n, some = max(1, len(words)), max(1, chars)
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    capitals = int(((raw >= 65) & (raw <= 90)).sum())
    return (len(words), chars, symbols, copies, repeats, chars / n, symbols / some,
            copies / max(1, len(lines)), repeats / n, capitals / some,
            sum(map(text.count, "!?")) / some, len(np.unique(words)) / n ** 0.9)


@dataclass(frozen=True)
class IsolationForest:
    """Complete trees of random splits: per tree and node a column, a value, a depth."""

    column: np.ndarray
    value: np.ndarray
    depth: np.ndarray
    threshold: float = 0.0

    def path_length(self, rows: np.ndarray) -> np.ndarray:
        """Mean number of splits that isolate each row; short for anomalies."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for column, value, depth in zip(self.column, self.value, self.depth):
            node = np.zeros(len(rows), np.int64)
            for _ in range(int(np.log2(len(column) + 1)) - 1):
                node = 2 * node + 1 + (rows[every, column[node]] >= value[node])
            total += depth[node]
        return total / len(self.column)


def _expected_depth(n: int) -> float:
    """Mean depth of an unsuccessful search among ``n`` rows in a random tree."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def fit_isolation_forest(rows: np.ndarray, trees: int = 200, sample: int = 256, levels: int = 9,
                         seed: int = 5) -> IsolationForest:
    """Grow ``trees`` trees of ``levels`` random splits, each on ``sample`` rows."""
    rng = np.random.default_rng(seed)
    nodes = 2 ** (levels + 1) - 1
    column = np.zeros((trees, nodes), np.int64)
    value, depth = np.zeros((trees, nodes)), np.zeros((trees, nodes))
    for tree in range(trees):
        held = {0: rows[rng.choice(len(rows), min(sample, len(rows)), replace=False)]}
        for node in range(nodes):
            own, level = held.pop(node), int(np.log2(node + 1))
            depth[tree, node] = level + _expected_depth(len(own))
            left = right = own[:0]
            low, high = (own.min(0), own.max(0)) if len(own) else (np.zeros(1), np.zeros(1))
            if (high > low).any():
                column[tree, node] = at = rng.choice(np.flatnonzero(high > low))
                value[tree, node] = rng.uniform(low[at], high[at])
                above = own[:, at] >= value[tree, node]
                left, right = own[~above], own[above]
            elif node:
                # Nothing to split: both children stand for this leaf.
                left = right = own
            if 2 * node + 2 < nodes:
                held[2 * node + 1], held[2 * node + 2] = left, right
    return IsolationForest(column, value, depth)


def calibrate(forest: IsolationForest, good: np.ndarray, bad: np.ndarray,
              good_matters: float = 20.0) -> IsolationForest:
    """Set the path length under which a document is rejected.

    Of all lengths seen it is the one with the fewest wrong verdicts, a
    rejected good share weighing ``good_matters`` times a kept bad share.
    """
    if not len(good) or not len(bad):
        return forest
    kept, junk = np.sort(forest.path_length(good)), np.sort(forest.path_length(bad))
    cuts = np.concatenate([[0.0], kept, junk])
    cost = (good_matters * np.searchsorted(kept, cuts) / len(kept)
            - np.searchsorted(junk, cuts) / len(junk))
    return IsolationForest(forest.column, forest.value, forest.depth, float(cuts[cost.argmin()]))


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 4000) -> IsolationForest | None:
    """A forest grown on good documents, calibrated on good and bad ones.

    At most ``max_rows`` labelled documents of each kind are read, drawn by
    hash, half of the good ones for each purpose.  None without good ones.
    """
    ship_package(docs.sparkSession)
    known = labels.select("doc_id", "quality").dropna().distinct()
    drawn = lowest_hashed(known.where("quality = 1"), max_rows).unionByName(
        lowest_hashed(known.where("quality = 0"), max_rows))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"quality": batch["quality"],
                                "row": [list(text_statistics(t)[len(COUNTS):]) for t in batch["text"]]})

    # The drawn ids are bounded by max_rows, so this side always fits.
    sample = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
              .select("quality", "text").mapInPandas(measure, "quality int, row array<double>")
              .toPandas())
    # In a fixed order, so that every run grows the same trees.
    good, bad = (np.array(sorted(map(tuple, sample["row"][sample["quality"] == q])))
                 for q in (1, 0))
    if not len(good):
        return None
    return calibrate(fit_isolation_forest(good[::2]), good[1::2], bad)


def judge_quality(docs: DataFrame, forest: IsolationForest | None) -> DataFrame:
    """``docs`` with the counts of ``COUNTS``, ``base_failed`` and ``kept``.

    Whole texts are measured; a null text counts as empty and fails.  Without
    a forest the fixed rules alone decide.  Columns of these names are replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(forest)
    fields = ", ".join(f"{name} long" for name in COUNTS)

    @F.pandas_udf(f"{fields}, typical boolean")
    def measure(texts: pd.Series) -> pd.DataFrame:
        rows = np.array([text_statistics(t) for t in texts], float).reshape(len(texts), -1)
        out = pd.DataFrame(rows[:, :len(COUNTS)].astype(np.int64), columns=list(COUNTS))
        model = shared.value
        out["typical"] = (True if model is None else
                          model.path_length(rows[:, len(COUNTS):]) >= model.threshold)
        return out

    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    own = [c for c in docs.columns if c not in (*COUNTS, "base_failed", "kept")]
    return (docs.withColumn("_measured", measure("text"))
            .select(*own, *[F.col(f"_measured.{c}") for c in COUNTS], "_measured.typical")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & F.col("typical")).drop("typical"))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics of every document, and whether it is good enough to keep."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    forest = train_quality(docs, read_table(spark, tables_dir, "labels"))
    return judge_quality(docs, forest).drop("text")
