"""Each stage of the corpus pipeline on what the stage before it kept.

All texts, insults and credentials are made up for the tests.
"""

from __future__ import annotations

import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from quayside.llm.pieces import read_model

TOXIC = range(1000, 1120)
SECRET = "kX9vQ2mZ7pLrT4w"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """The input of the first stage and the output of each, by name."""
    rng = random.Random(3)

    def prose(n: int) -> str:
        return " ".join(f"word{rng.randint(0, 3000)}" for _ in range(n))

    texts = {i: prose(60) for i in range(400)}
    texts |= {i: f"{prose(20)} you are a vile gribbleskunk {prose(20)}" for i in TOXIC}
    # Exact copies, near copies, one credential, texts without words.
    texts |= {2000 + i: texts[0] for i in range(5)}
    texts |= {2100 + i: f"{texts[1]} end{i}" for i in range(5)}
    texts |= {3000: f"{prose(30)} password: {SECRET} {prose(30)}", 3001: None, 3002: "", 3003: " \n"}
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in texts.items()]
    rows += [rows[7], (None, "a text without an id", None, None, None), (None,) * 5]
    folder = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i in TOXIC)) for i in texts if i < 2000],
                          "doc_id long, quality int, toxic int").write.parquet(str(folder / "labels.parquet"))
    kept = {"documents": spark.read.parquet(str(folder / "documents.parquet"))}
    docs = kept["documents"]
    for name, stage in corpus_pipeline.STAGES:
        path = str(folder / name)
        stage(spark, docs, str(folder)).write.parquet(path)
        docs = kept[name] = spark.read.parquet(path)
    return kept | {"folder": str(folder)}


def ids(docs) -> list:
    return [r["doc_id"] for r in docs.select("doc_id").collect()]


def test_all_but_the_last_keep_the_columns(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert stages[name].columns == stages["documents"].columns


def test_toxic_documents_go_and_clean_ones_stay(stages):
    left = ids(stages["toxicity"])
    assert not set(left) & set(TOXIC)
    assert sorted(map(str, left)) == sorted(str(i) for i in ids(stages["documents"]) if i not in TOXIC)


def test_one_document_of_each_group_stays(stages):
    left = ids(stages["near copies"])
    assert len([i for i in left if i == 0 or i in range(2000, 2005)]) == 1
    assert len([i for i in left if i == 1 or i in range(2100, 2105)]) == 1
    assert set(range(400)) <= set(left) and {3000, 3001, 3002, 3003, None} <= set(left)
    assert left.count(7) == 1


def test_secrets_are_hidden_and_nothing_else(stages):
    before = {(r["doc_id"], r["text"]) for r in stages["near copies"].collect()}
    after = {(r["doc_id"], r["text"]) for r in stages["secrets"].collect()}
    assert {i for i, _ in before - after} == {3000}
    (_, text), = after - before
    assert SECRET not in text and "password" not in text.split("[SECRET]")[1]
    assert stages["secrets"].where("n_chars != length(text)").count() == 0


def test_the_mix_repeats_at_most_once(stages):
    times = stages["source mix"].groupBy("doc_id", "text").count()
    assert times.agg(F.max("count")).first()[0] <= 2
    words = [sum(len((r["text"] or "").split()) for r in stages[s].collect())
             for s in ("secrets", "source mix")]
    assert words[1] == pytest.approx(1.5 * words[0], rel=0.02)


def test_tokens_are_those_of_the_library(stages):
    library = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    wanted = sorted((str(r["doc_id"]), library.encode(r["text"] or "")) for r in stages["source mix"].collect())
    assert sorted((str(r["doc_id"]), list(r["tokens"])) for r in stages["encoding"].collect()) == wanted


def test_whole_run_and_empty_tables(spark, stages, tmp_path):
    whole = corpus_pipeline.run(spark, stages["folder"])
    assert sorted(map(str, whole.collect())) == sorted(map(str, stages["encoding"].collect()))
    for name in ("documents", "labels"):
        table = spark.read.parquet(f"{stages['folder']}/{name}.parquet")
        table.limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
