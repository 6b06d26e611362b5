"""Find secrets in texts: fixed patterns, and values that are hard to guess.

A value in a credential context (``password: ...``, ``api_key = "..."``) is a
secret if guessing it would take long.  Its guess cost is that of the cheapest
way to split it into known words, dates, repeats, keyboard walks and spans
that only brute force finds, by dynamic programming over its characters.  Known
words are those that passwords often hold, and the most frequent of the corpus.
"""

from __future__ import annotations

import re
from math import log2

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.text import stored
from quayside.session import ship_package
from quayside.sources.tables import read_table

ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                    r"([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CONTEXT = re.compile(r"(?:pass(?:word|wd|phrase)?|pwd|secret|token|api[_-]?key|credentials?|auth|bearer)"
                     r"[\"']?\x20*[:=]\x20*[\"']?([^\s\"'`,;<>(){}]{8,})",
                     re.ASCII | re.IGNORECASE)
KINDS = ("assign", "access", "hex", "credential")
REDACTED = "[SECRET]"

# Words that guessing starts with, likeliest first.
COMMON_WORDS = """password qwerty admin welcome login letmein master secret token test user root
    changeme default example sample dummy guest hello monkey dragon football baseball shadow
    sunshine princess superman batman iloveyou love summer winter spring autumn monday friday
    january october december freedom whatever computer internet server system access public
    private your this that none null true false value string insert here enter placeholder
    redacted hidden key pass pwd api auth company office home family money""".split()
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")

_WORD_BITS = {word: log2(rank + 2) for rank, word in enumerate(COMMON_WORDS)}
#: Words of the corpus that a guesser knows; shorter ones also stand in random values.
MAX_WORDS, MIN_LETTERS, MAX_LETTERS = 20_000, 4, 20
#: A value that takes ``2 ** MIN_BITS`` guesses is a secret: 8 random letters take 37.6 bits.
MIN_BITS = 37.0
_PLAIN = str.maketrans("@013457$!", "aoieastsi")
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
                   r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
_WALKS = {row[i:i + 2] for line in KEY_ROWS for row in (line, line[::-1])
          for i in range(len(line) - 1)}
#: Guesses for one more part, in bits: a guesser must also find out where parts end.
_PART_BITS = 1.0


def _brute_bits(value: str) -> float:
    """Bits of one character out of all kinds that ``value`` holds."""
    kinds = {10 if c.isdigit() else 33 if not (c.isalpha() and c.isascii()) else
             "upper" if c.isupper() else "lower" for c in value}
    return log2(sum(26 if isinstance(kind, str) else kind for kind in kinds))


def _case_bits(part: str) -> int:
    """Bits for the capitals of a part: few for usual ones, one a character for others."""
    if part == part.lower():
        return 0
    return 1 if part in (part.upper(), part.capitalize()) else len(part)


def common_words(docs: DataFrame) -> dict[str, float]:
    """Guess cost of known words: the usual ones and the most frequent ones of ``docs``.

    Text after a colon or an equals sign is not counted, as it may be a secret.
    """
    said = F.regexp_replace(F.lower("text"), r"[:=]\x20*[\"']?[^\s\"'`,;<>(){}]+", " ")
    words = docs.select(F.explode(F.split(said, r"[^\p{L}]+")).alias("word"))
    counted = stored(words.where(F.length("word").between(MIN_LETTERS, MAX_LETTERS))
                     .groupBy("word").count().where("count > 2"), "word-counts")
    # Sixteen steps for every doubling of the count: under a thousand steps in all.
    step = F.floor(16 * F.log2("count"))
    least, reached = 0, 0
    for row in sorted(counted.groupBy(step.alias("step")).agg(F.count("*").alias("words")).collect(),
                      reverse=True):
        least, reached = row["step"], reached + row["words"]
        if reached >= MAX_WORDS:
            break
    # Only words that can be among the most frequent ones leave their partitions.
    found = (counted.where(step >= least).orderBy(F.desc("count"), "word").limit(MAX_WORDS).collect())
    return {row["word"]: log2(rank + 2) for rank, row in enumerate(found)} | _WORD_BITS


def guess_bits(value: str, words: dict[str, float] = _WORD_BITS) -> float:
    """Base-2 logarithm of the guesses that the cheapest split of ``value`` needs."""
    one = _brute_bits(value) if value else 0.0
    lower = value.lower()
    plain = lower.translate(_PLAIN)
    best = [0.0] + [float("inf")] * len(value)
    walked = repeated = 0
    for end in range(1, len(value) + 1):
        best[end] = best[end - 1] + one
        for start in range(max(0, end - MAX_LETTERS), end - 2):
            bits = min(words.get(lower[start:end], 99.0), words.get(plain[start:end], 99.0) + 1)
            if bits < 99:
                capitals = _case_bits(value[start:end])
                best[end] = min(best[end], best[start] + bits + capitals + _PART_BITS)
        # Dates have 4 to 10 characters and about 44,000 values.
        for start in range(max(0, end - 10), end - 3):
            if value[start].isdigit() and _DATE.fullmatch(value, start, end):
                best[end] = min(best[end], best[start] + (7 if end - start == 4 else 15.4)
                                + _PART_BITS)
        # A walk or a repeat costs its first character and its length.  Walks of three
        # characters are too frequent in random values.
        walked = walked + 1 if lower[max(0, end - 2):end] in _WALKS else 0
        repeated = repeated + 1 if end > 1 and value[end - 1] == value[end - 2] else 0
        for run, least in ((walked, 3), (repeated, 2)):
            if run >= least:
                start = end - run - 1
                best[end] = min(best[end], best[start] + one + log2(run + 1) + _PART_BITS
                                + _case_bits(value[start:end]))
        # The same block again, as in "abcabc".
        for width in range(2, min(end // 2, 16) + 1):
            if value[end - width:end] == value[end - 2 * width:end - width]:
                best[end] = min(best[end], best[end - width] + _PART_BITS)
    return best[-1]


def secret_spans(text: str | None, min_bits: float = MIN_BITS,
                 words: dict[str, float] = _WORD_BITS) -> list[tuple[str, int, int]]:
    """All (kind, start, end) in ``text`` by start, then kind; ends are exclusive.

    ``assign``, ``access`` and ``hex`` are matches of the fixed patterns;
    ``credential`` is a value in a credential context that takes ``2 ** min_bits``
    guesses or more.
    """
    if not text:
        return []
    spans = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if ":" in text or "=" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
        spans += [(m.start(1), 3, m.end(1)) for m in CONTEXT.finditer(text)
                  if guess_bits(m[1], words) >= min_bits]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(spans)]


def find_secrets(docs: DataFrame, min_bits: float = MIN_BITS) -> DataFrame:
    """``docs`` with ``secrets``: the kind, start and end of each, in code points.

    Whole texts are searched; a null text has none.  A column of this name is
    replaced.
    """
    ship_package(docs.sparkSession)
    words = docs.sparkSession.sparkContext.broadcast(common_words(docs))

    @F.pandas_udf("array<struct<kind string, start long, end long>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b}
                           for k, a, b in secret_spans(t, min_bits, words.value)]
                          for t in texts], dtype=object)

    return docs.withColumn("secrets", spans("text"))


def redact(text: str | None, min_bits: float = MIN_BITS,
           words: dict[str, float] = _WORD_BITS) -> str | None:
    """``text`` with every stretch of overlapping secrets replaced by a marker."""
    if not text:
        return text
    out, at = [], 0
    for _, start, end in secret_spans(text, min_bits, words):
        if start >= at:
            out += [text[at:start], REDACTED]
        at = max(at, end)
    return "".join(out) + text[at:]


def redact_secrets(docs: DataFrame, min_bits: float = MIN_BITS) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced; all rows stay."""
    ship_package(docs.sparkSession)
    words = docs.sparkSession.sparkContext.broadcast(common_words(docs))

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([redact(t, min_bits, words.value) for t in texts], dtype=object)

    return docs.withColumn("text", clean("text"))


def secrets_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the fixed patterns, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of_kind(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    fixed = F.filter("secrets", lambda s: s["kind"] != "credential")
    return found.select("doc_id", *[of_kind(k).alias(f"n_{k}") for k in KINDS[:3]],
                        F.sha2(listed(fixed), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
