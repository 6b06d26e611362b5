"""Every text operator on null, empty, long and repeated texts, and on empty tables.

The rows are made up; their extra columns have the names of the operators' results.
"""

from __future__ import annotations

import numpy as np
import pytest

from quayside.llm import licenses, mixing, neighbours, pieces, pseudonyms, quality, secrets, similarity
from quayside.llm.chat import chat_digests, conversation_records
from quayside.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

CLASHING = ("score", "predicted", "size", "source_size", "target", "copies", "n_words", "kept",
            "base_failed", "secrets", "licenses", "tokens", "decoded", "n_email", "text_id",
            "component_id", "group_id", "positive", "words")
SCHEMA = "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in CLASHING)
NO_WORDS = ToxicityModel(np.empty(0, np.uint64), np.empty(0), 0.0)
ROW_BY_ROW = {
    "toxicity": lambda docs: score_toxicity(docs, NO_WORDS),
    "mixing": mixing.mix_sources,
    "quality": lambda docs: quality.judge_quality(docs, None),
    "secrets": secrets.find_secrets,
    "redaction": secrets.redact_secrets,
    "licenses": licenses.find_licenses,
    "tokens": lambda docs: pieces.encode_texts(docs, pieces.read_model(), decoded=True),
    "pseudonyms": lambda docs: pseudonyms.pseudonymise_texts(docs, b"key"),
    "similarity": similarity.similar_documents,
}


@pytest.fixture(scope="module")
def docs(spark):
    texts = [(1, None, None), (2, "", "a"), (3, " \n\t ", "a"), (4, "word " * 50_000, "a"),
             (5, "x" * 100_000, "b"), (6, "same text", "b"), (6, "same text", "b"),
             (None, "same text", None), (None, None, None)]
    return spark.createDataFrame([(*t, *CLASHING) for t in texts], SCHEMA)


@pytest.mark.parametrize("name", ROW_BY_ROW)
def test_each_row_has_one_result(docs, name):
    found = ROW_BY_ROW[name](docs)
    assert len(set(found.columns)) == len(found.columns)
    rows = found.collect()
    assert sorted(str(r["doc_id"]) for r in rows) == sorted(
        str(i) for i in (1, 2, 3, 4, 5, 6, 6, None, None))
    assert ROW_BY_ROW[name](docs.limit(0)).count() == 0


def test_repeated_and_equal_texts_leave_one_document(docs):
    left = similarity.one_of_each_group(docs)
    assert left.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in left.collect()) == ["1", "2", "3", "4", "5", "6", "None"]
    assert similarity.one_of_each_group(docs.limit(0)).count() == 0


def test_models_without_training_rows(spark, docs):
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert train_toxicity(docs, none).score("anything") == pytest.approx(0.01)
    assert quality.train_quality(docs, none) is None


def test_vectors_that_cannot_be_compared_take_no_part(spark):
    # Made-up vectors; only ids 1, 2 and 5 can be compared.
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [0.5, 0.5]),
            (6, [float("nan"), 1.0]), (7, [None, 1.0]), (None, [1.0, 1.0]), (5, [0.5, 0.5])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(vectors, vectors, k=5, min_shards=2).collect()
    assert {(r["query_id"], r["rank"], r["vec_id"]) for r in found} == {
        (1, 1, 2), (1, 2, 5), (2, 1, 1), (2, 2, 5), (5, 1, 1), (5, 2, 2)}
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_digests(conversation_records(none)).count() == 0


def test_long_credentials_are_found_whole():
    # A made-up credential longer than any usual one.
    value = "kX9#vQ2!mZ7p" * 40 + "Qw8$"
    said = f"secret: {value} end"
    assert ("credential", 8, 8 + len(value)) in secrets.secret_spans(said)
    assert secrets.guess_bits("kX9#vQ2!mZ7p" * 40) < 2 * secrets.guess_bits("kX9#vQ2!mZ7p")
