"""Spelling variants: words one edit apart, each led back to its most frequent form.

The pairs are those that the composition of three machines accepts: the acceptor of the
vocabulary, a transducer that changes exactly one character, and the acceptor again.
The vocabulary is not held in one place.  Before its edit, a pair is in one state of both
acceptors, which stands for the characters read so far, and words are dealt by it:

* An edit of two words leaves either the first half of the shorter one as it is or the
  second.  Each word goes to the group of its own half, once for either half, and once as
  the shorter and once as the longer word.
* A group that is too large is cut again by half of the characters left open, down to
  one, so the number of different characters bounds its size.
* In every group a minimised acceptor is built of the open parts and composed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.text import stored, whole_groups
from quayside.session import ship_package

#: Letters of western European languages.
LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A frequent word is a form of its neighbour if it is so many times as frequent.
RATIO = 10
#: Words that a task composes at once.
GROUP_WORDS = 20_000


class Acceptor:
    """The minimised acceptor of sorted, distinct words, which it also numbers in order.

    Words with the same endings share the states that read them.  ``edges`` of a state
    lead from a character to the next state and the number of words that come before.
    """

    def __init__(self, words: list[str]) -> None:
        self.final: list[bool] = []
        self.edges: list[dict[str, tuple[int, int]]] = []
        self.count: list[int] = []
        self._states: dict[tuple, int] = {}
        # The open states of the last word: whether a word ends there, and its edges.
        path: list[list] = [[False, {}]]
        last = ""
        for word in words:
            same = 0
            while same < len(last) and same < len(word) and last[same] == word[same]:
                same += 1
            self._close(path, last, same)
            path += [[False, {}] for _ in range(len(word) - same)]
            path[-1][0] = True
            last = word
        self._close(path, last, 0)
        self.start = self._state(*path[0])

    def _close(self, path: list[list], last: str, keep: int) -> None:
        for at in range(len(path) - 1, keep, -1):
            path[at - 1][1][last[at - 1]] = self._state(*path.pop())

    def _state(self, final: bool, targets: dict[str, int]) -> int:
        key = (final, *targets.items())
        state = self._states.get(key)
        if state is None:
            state = self._states[key] = len(self.final)
            before, edges = int(final), {}
            for character, target in targets.items():
                edges[character] = target, before
                before += self.count[target]
            self.final.append(final)
            self.edges.append(edges)
            self.count.append(before)
        return state

    def _same_endings(self, a: int, b: int, i: int, j: int, found: list[tuple[int, int]]) -> None:
        """Numbers of the words that end alike from states ``a`` and ``b``, counted from i and j."""
        todo = [(a, b, i, j)]
        while todo:
            a, b, i, j = todo.pop()
            if a == b:
                found += [(i + k, j + k) for k in range(self.count[a])]
                continue
            if self.final[a] and self.final[b]:
                found.append((i, j))
            edges = self.edges[b]
            for character, (target, before) in self.edges[a].items():
                if character in edges:
                    other, skipped = edges[character]
                    todo.append((target, other, i + before, j + skipped))

    def one_edit_pairs(self, upto: int) -> list[tuple[int, int]]:
        """Pairs of word numbers that first differ before place ``upto``, by one edit alone."""
        found: list[tuple[int, int]] = []
        todo = [(self.start, 0, 0)]
        while todo:
            state, number, place = todo.pop()
            if place >= upto or self.count[state] < 2:
                continue
            edges = [*self.edges[state].items()]
            for k, (character, (target, before)) in enumerate(edges):
                todo.append((target, number + before, place + 1))
                # One character replaced.
                for _, (other, skipped) in edges[:k]:
                    self._same_endings(target, other, number + before, number + skipped, found)
                # This character left out: the other word goes on with another one, or ends.
                onward = self.edges[target]
                if self.final[state] and self.final[target]:
                    found.append((number, number + before))
                for following, (other, skipped) in edges:
                    if following != character and following in onward:
                        ending, extra = onward[following]
                        self._same_endings(other, ending, number + skipped,
                                           number + before + extra, found)
        return found


def _halves(open_words: DataFrame) -> DataFrame:
    """Both groups of each word: one more half of the open characters is known.

    The first ``head`` and last ``tail`` characters are known already; ``shorter`` is the
    length of the shorter word of a pair.
    """
    left = F.col("shorter") - F.col("head") - F.col("tail")
    half = F.floor(left / 2).cast("int")
    halves = F.explode(F.array(
        F.struct((F.col("head") + half).alias("head"), F.col("tail").alias("tail")),
        F.struct(F.col("head").alias("head"), (F.col("tail") + left - half).alias("tail"))))
    known = F.concat_ws(" ", "shorter", "_half.head", "_half.tail", F.left("word", F.col("_half.head")),
                        F.right("word", F.col("_half.tail")))
    return open_words.withColumn("_half", halves).select(
        "word", "n", "shorter", "_half.head", "_half.tail", known.alias("known"))


def _groups(words: DataFrame, group_words: int) -> DataFrame:
    """Words dealt so that every pair one edit apart meets in exactly one group."""
    length = F.length("word")
    groups = _halves(words.select(
        "word", "n", F.explode(F.array(length, length - 1)).alias("shorter"),
        F.lit(0).alias("head"), F.lit(0).alias("tail")))
    done = []
    while True:
        large = stored(groups.where("shorter - head - tail > 1").groupBy("known").count()
                       .where(F.col("count") > group_words).select("known"), "large-groups")
        if large.isEmpty():
            break
        done.append(groups.join(large, "known", "left_anti").select(groups.columns))
        groups = stored(_halves(groups.join(large, "known", "left_semi").drop("known")), "cut-groups")
    for part in done:
        groups = groups.unionByName(part)
    return groups


def near_words(words: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """``word``, ``n_near``, and ``near`` and ``near_n``: its neighbour of largest ``n``.

    ``words`` has distinct words and their ``n``.  Near words differ by one inserted, deleted
    or replaced character.  Ties go to the first in code-point order; words without
    near ones have no row.
    """
    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "known"):
            word, known = batch["word"].to_pylist(), batch["known"].to_pylist()
            shorter, head, tail, n = (batch[c].to_numpy() for c in ("shorter", "head", "tail", "n"))
            pairs: list[tuple[int, int]] = []
            end = 0
            while end < len(word):
                first, end = end, end + 1
                while end < len(word) and known[end] == known[first]:
                    end += 1
                if end - first < 2:
                    continue
                start, stop = int(head[first]), int(tail[first])
                parts = sorted((word[i][start:len(word[i]) - stop], i) for i in range(first, end))
                # A difference behind the open part belongs to the group of the first half.
                upto = int(shorter[first]) - start - stop + (not stop)
                pairs += [(parts[i][1], parts[j][1]) for i, j in
                          Acceptor([part for part, _ in parts]).one_edit_pairs(upto)]
            a, b = np.array(pairs, np.int64).reshape(-1, 2).T
            # Two of the longer words meet again as the shorter ones.
            longer = np.fromiter(map(len, word), np.int64, len(word)) > shorter
            once = ~(longer[a] & longer[b])
            a, b = np.concatenate([a[once], b[once]]), np.concatenate([b[once], a[once]])
            order = np.empty(len(word), np.int64)
            order[sorted(range(len(word)), key=word.__getitem__)] = np.arange(len(word))
            best = np.lexsort((order[b], -n[b], a))
            rows, at, count = np.unique(a[best], return_index=True, return_counts=True)
            near = b[best][at]
            yield pa.RecordBatch.from_arrays(
                [pa.array([word[i] for i in rows], pa.string()), pa.array(count),
                 pa.array([word[i] for i in near], pa.string()), pa.array(n[near])],
                names=["word", "n_near", "near", "near_n"])

    ship_package(words.sparkSession)
    found = (_groups(words, group_words).repartition("known").sortWithinPartitions("known")
             .mapInArrow(compose, "word string, n_near long, near string, near_n long"))
    first = F.min(F.struct(-F.col("near_n"), "near", "near_n")).alias("first")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first).select(
        "word", "n_near", "first.near", "first.near_n")


def text_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` of every run of letters, A-Z in lower case; null texts have none."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all(
        "text", F.lit(LETTERS), F.lit(0))).alias("word")).withColumn(
            "word", F.translate("word", UPPER, LOWER))


def spelling_variants(words: DataFrame, least_length: int = 7, least_count: int = 2,
                      group_words: int = GROUP_WORDS) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every different word.

    ``words`` has one row for each occurrence; shorter and rarer words and nulls are left
    out.  ``form`` is the most frequent of the ``n_near`` words one edit away, if it is
    at least ten times as frequent; ``root`` is where following the forms ends.
    """
    counted = stored(words.where(F.length("word") >= max(least_length, 1)).groupBy("word")
                     .agg(F.count("*").alias("n")).where(F.col("n") >= least_count), "words")
    is_form = F.col("near_n") >= RATIO * F.col("n")
    formed = stored(counted.join(near_words(counted, group_words), "word", "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n")), "forms")
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        # Every form is far more frequent than its word, so this ends after a few rounds.
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        roots = stored(roots.join(onward, "root", "left").select(
            "word", F.coalesce("onward", "root").alias("root"),
            F.col("onward").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
    return formed.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
