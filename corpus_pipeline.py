"""Prepare a corpus for training: five stages from raw documents to token ids.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
written and read back as the next stage's ``docs``.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.mixing import mix_sources
from quayside.llm.pieces import encode_texts, read_model
from quayside.llm.secrets import redact_secrets
from quayside.llm.similarity import one_of_each_group
from quayside.llm.text import stored
from quayside.llm.toxicity import score_toxicity, train_toxicity
from quayside.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = train_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, model).where("predicted = 0").select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return one_of_each_group(docs).select(*COLUMNS)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced by a marker."""
    return redact_secrets(docs).withColumn(
        "n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return (mix_sources(docs).where("copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(*COLUMNS))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document."""
    return encode_texts(docs, read_model()).select("doc_id", "source", "tokens")


STAGES = [("toxicity", drop_toxic), ("near copies", drop_near_copies), ("secrets", hide_secrets),
          ("source mix", mix), ("encoding", encode)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
