"""Fingerprint groups, spelling variants and whitening against plain definitions.

All rows are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from quayside.llm import simhash, spelling, whitening


def plain_fingerprint(text: str | None, size: int = 4) -> int:
    words = [w.lower() for w in (text or "").replace("\n", " ").split(" ") if w]
    runs = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def linked(items: list, near) -> list[int]:
    """The smallest index reachable from each item through near ones."""
    label = [*range(len(items))]
    for i, a in enumerate(items):
        for j, b in enumerate(items[:i]):
            if near(a, b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def test_fingerprints_follow_their_definition():
    rng = random.Random(1)
    texts = [None, "", " \n", "One", "a b c", "A  b\nC d"] + [
        " ".join(rng.choices(["red", "Blue", "grün", "é", "x1"], k=rng.randint(1, 90))) for _ in range(60)]
    assert [simhash.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]
    long = "word and more " * (simhash.SLICE // 2)
    assert simhash.fingerprint(long) == simhash.fingerprint(long + "word")


@pytest.mark.parametrize("distance", [1, 3, 4, 5])
@pytest.mark.parametrize("block", [3, 4096])
def test_fingerprint_links_equal_comparing_all_pairs(spark, distance, block):
    rng = random.Random(distance)
    prints = {0, 2 ** 64 - 1}
    for _ in range(6):
        base = rng.getrandbits(64)
        for _ in range(25):
            value = base
            for bit in rng.choices(range(64), k=rng.randint(0, 9)):
                value ^= 1 << bit
            prints.add(value)
    prints = sorted(prints)
    label = linked(prints, lambda a, b: (a ^ b).bit_count() <= distance)
    rows = [(p - 2 ** 64 if p >= 2 ** 63 else p,) for p in prints]
    found = simhash.linked_fingerprints(
        spark.createDataFrame(rows, "fingerprint long"), distance, block).distinct().collect()
    place = {row[0]: i for i, row in enumerate(rows)}
    pairs = {(place[r["a"]], place[r["b"]]) for r in found}
    assert all((prints[a] ^ prints[b]).bit_count() <= distance or label[a] == label[b] for a, b in pairs)
    assert linked([*range(len(prints))], lambda a, b: (a, b) in pairs or (b, a) in pairs) == label


def test_groups_of_odd_documents(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    docs = spark.createDataFrame(
        [(3, long, "a"), (9, long + " more", "a"), (9, long + " more", "a"), (4, None, "a"), (2, "", "a"),
         (7, "alone here", "a"), (None, "alone here", "a"), (None, "no id at all", "a")],
        "doc_id long, text string, fingerprint string")
    found = simhash.simhash_groups(docs).collect()
    assert sorted(((r["doc_id"], r["component_id"]) for r in found), key=str) == sorted(
        [(3, 3), (9, 3), (9, 3), (4, 2), (2, 2), (7, 7), (None, 7), (None, None)], key=str)
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("group_words", [3, 20_000])
def test_spelling_variants_equal_comparing_all_words(spark, group_words):
    rng = random.Random(5)
    counts = {"".join(rng.choices("abé", k=rng.randint(1, 6))): rng.choice([2, 3, 30, 900])
              for _ in range(220)}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [("once",), (None,), ("",)]
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string"), 1, 2, group_words)
    assert {tuple(r) for r in found.collect()} == {
        (w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_very_long_words_and_no_words(spark):
    long = "x" * 50_000
    words = spark.createDataFrame([(long,)] * 20 + [(long[1:],)] * 2, "word string")
    found = {r["word"]: r["form"] for r in spelling.spelling_variants(words).collect()}
    assert found == {long: None, long[1:]: long}
    assert spelling.spelling_variants(words.limit(0)).count() == 0
    docs = spark.createDataFrame([(1, "Été, ÉTÉ x2y"), (2, None), (3, "")], "doc_id long, text string")
    assert [r["word"] for r in spelling.text_words(docs).collect()] == ["Été", "ÉtÉ", "x", "y"]


@pytest.mark.parametrize("matrix", [
    np.diag([5.0, 5, 5, 3, 3, 1, 0, 0]), np.zeros((4, 4)), np.eye(1), np.diag([1e-3, 7, 1e-3, 1e9]),
    np.cov(np.random.default_rng(0).normal(size=(40, 100)))])
def test_spectrum_slicing_finds_the_leading_eigenvalues(matrix):
    true = np.linalg.eigvalsh(matrix)[::-1]
    values, vectors = whitening.leading_components(matrix, 6)
    assert len(values) == min(6, int((true > 1e-12 * true.sum()).sum()))
    assert np.allclose(values, true[:len(values)], rtol=1e-12, atol=1e-14 * true[0])
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12 * max(true[0], 1))
    for shift in (0.5, 4.0, -1.0):
        assert whitening.count_above(matrix, shift) == int((true > shift).sum())


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(3)
    entries = rng.integers(0, 90, (200, 5)) + 1_000_000
    rows = [(i, v.tolist()) for i, v in enumerate(entries)]
    rows += [(900, rows[0][1]), (900, rows[0][1]), (901, None), (902, [1, None, 1, 1, 1]), (903, [1]),
             (904, [])]
    found = whitening.whiten(spark.createDataFrame(
        rows, "vec_id long, vector array<long>"), 3).toPandas()
    assert len(found) == 3 * 202 and set(found["n"]) == {200}
    white = found[found.vec_id < 900].pivot(index="vec_id", columns="component", values="whitened")
    assert np.allclose(np.cov(white.T, bias=True), np.eye(3), atol=1e-10)
    exact = ((200 * entries - entries.sum(axis=0)) ** 2).sum(axis=1)
    assert found[found.component == 1].set_index("vec_id")["deviation"].loc[:199].tolist() == exact.tolist()
    true = np.linalg.eigvalsh(np.cov(entries.T, bias=True))[::-1]
    assert np.allclose(found.groupby("component")["explained"].first(), true[:3] / true.sum())


def test_vectors_without_variance_have_no_components(spark):
    same = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "vec_id long, vector array<long>")
    assert whitening.whiten(same).count() == 0 and whitening.whiten(same.limit(0)).count() == 0
    far = spark.createDataFrame([(1, [0, 2 ** 40]), (2, [0, -2 ** 40])], "vec_id long, vector array<long>")
    assert {r["deviation"] for r in whitening.whiten(far).collect()} == {None}


def test_entries_on_a_grid(spark):
    rows = [([0.5, -0.01],), ([None, 1.0],), ([float("nan")],), ([float("inf")],), ([1e300],), (None,)]
    found = spark.createDataFrame(rows, "v array<double>").select(whitening.on_grid("v")).collect()
    assert [r[0] for r in found] == [[32, -1], None, None, None, None, None]
