"""Replace personal data by keyed pseudonyms of the same format.

Card numbers, phone numbers, network addresses, dates and e-mail addresses are
checked for validity and then permuted within their own format by a Feistel
network.  The permutation depends on the key alone, so equal values stay equal
across documents, different ones stay different, and who holds the key can
reverse it.

Dates are found as year-month-day with hyphens, and with the year last after day
and month in either order.  Two-digit years and names of months are not.  Phone
numbers are found in groups of 3, 3 and 4 digits, and in any grouping after a plus
sign and country code; other national forms are not.
"""

from __future__ import annotations

import re
from collections import Counter
from datetime import date
from hashlib import blake2b
from math import isqrt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import ship_package
from quayside.sources.tables import read_table

KINDS = ("email", "card", "phone", "address", "date")
EMAIL = re.compile(r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}(?=@[A-Za-z0-9-]+\.[A-Za-z0-9])")
NUMBER = re.compile(
    r"(?P<address>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d))"
    r"|(?P<date>(?<![\w-])(?:19|20)\d\d-\d\d-\d\d(?![\w-])"
    r"|(?<![\w./-])\d\d?(?P<sep>[./-])\d\d?(?P=sep)(?:19|20)\d\d(?![\w/-]|\.\d))"
    r"|(?P<phone>(?<!\w)(?:\+\d{1,3}[ .-]?\(\d{3}\)|\+\d{1,3}[ .-]\d{3}|\(\d{3}\)|(?<![\d-])\d{3}(?=-\d{3}-))"
    r"[ .-]?\d{3}[ .-]?\d{4}(?!\w)"
    r"|(?<!\w)\+\d{1,3}(?:[ .-]?\(0\))?(?:[ .-]?(?:\(\d{2,5}\)|\d)){5,14}(?!\w))"
    r"|(?P<card>(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w]|[.-]\d))")
# The country code, by its length if no other character ends it, and a zero in brackets.
COUNTRY = re.compile(r"\+(?:\d{1,3}(?=\D)|[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
                     r"|\d{3})(?:[ .-]?\(0\))?")
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()
ROUNDS = 8


def permute(value: int, size: int, key: bytes, purpose: str, inverse: bool = False) -> int:
    """A keyed permutation of the numbers from 0 to ``size`` - 1.

    A number is split into two digits of a base that is just large enough; each
    round adds a keyed hash of one to the other.  Results outside the range are
    permuted again until one lies inside.
    """
    base = isqrt(max(size - 1, 0)) + 1
    width = (base.bit_length() + 7) // 8 + 8

    def mask(step: int, half: int) -> int:
        seed = f"{purpose}:{size}:{step}:{half}".encode()
        return int.from_bytes(blake2b(seed, key=key, digest_size=min(width, 64)).digest(), "big")

    while True:
        left, right = divmod(value, base)
        for step in reversed(range(ROUNDS)) if inverse else range(ROUNDS):
            if inverse:
                left, right = (right - mask(step, left)) % base, left
            else:
                left, right = right, (left + mask(step, right)) % base
        value = left * base + right
        if value < size:
            return value


def luhn_digit(digits: str) -> str:
    """The check digit that follows ``digits`` in a card number."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10))
                for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _fill(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in order."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in shape)


def _permute_digits(digits: str, key: bytes, purpose: str, inverse: bool) -> str:
    return str(permute(int(digits), 10 ** len(digits), key, purpose, inverse)).zfill(len(digits))


def _permute_date(value: str, key: bytes, inverse: bool) -> str | None:
    """Another date written like ``value``: same order, separators and widths."""
    parts = re.split(r"[./-]", value)
    numbers = [*map(int, parts)]
    # Day first unless only month first is a date.
    orders = [(0, 1, 2)] if len(parts[0]) == 4 else [(2, 1, 0), (2, 0, 1)]

    def day_of(order: tuple[int, ...]) -> int | None:
        try:
            return date(*[numbers[i] for i in order]).toordinal() - FIRST_DAY
        except ValueError:
            return None

    order = next((o for o in orders if day_of(o) is not None), None)
    if order is None:
        return None
    day = day_of(order)
    # Dates that would be written in another way are permuted again.
    while True:
        day = permute(day, LAST_DAY - FIRST_DAY + 1, key, "date", inverse)
        new = date.fromordinal(FIRST_DAY + day)
        fields = dict(zip(order, (new.year, new.month, new.day)))
        digits = [str(fields[i]).zfill(len(parts[i])) for i in range(3)]
        if [*map(len, digits)] == [*map(len, parts)] and (order != (2, 0, 1) or new.day > 12):
            return _fill(value, "".join(digits))


def pseudonym(kind: str, value: str, key: bytes, inverse: bool = False) -> str | None:
    """The pseudonym of ``value`` in its format, or None if it is not valid."""
    digits = "".join(filter(str.isdigit, value))
    if kind == "card":
        if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
            return None
        # The first digit names the kind of card and stays.
        body = digits[0] + _permute_digits(digits[1:-1], key, kind, inverse)
        return _fill(value, body + luhn_digit(body))
    if kind == "phone":
        if not 8 <= len(digits) <= 15:
            return None
        country = COUNTRY.match(value)
        kept = sum(map(str.isdigit, country[0])) if country else 0
        return _fill(value, digits[:kept] + _permute_digits(digits[kept:], key, kind, inverse))
    if kind == "address":
        parts = [*map(int, value.split("."))]
        if max(parts) > 255:
            return None
        changed = permute(int.from_bytes(bytes(parts), "big"), 2 ** 32, key, kind, inverse)
        return ".".join(map(str, changed.to_bytes(4, "big")))
    if kind == "date":
        return _permute_date(value, key, inverse)
    # The name in an e-mail address: letters become letters, digits digits.
    bases = [26 if c.isalpha() else 10 if c.isdigit() else 1 for c in value]
    size = number = 0
    for base, c in zip(bases, value):
        size = max(size, 1) * base
        number = number * base + (ord(c.lower()) - 97 if base == 26 else int(c) if base == 10 else 0)
    number = permute(number, size, key, kind + "".join(map(str, bases)), inverse)
    out = []
    for base, c in zip(reversed(bases), reversed(value)):
        number, place = divmod(number, base)
        letter = chr(97 + place)
        out.append(str(place) if base == 10 else c if base == 1 else
                   letter.upper() if c.isupper() else letter)
    return "".join(reversed(out))


def pseudonymise(text: str | None, key: bytes, inverse: bool = False) -> tuple[str | None, Counter]:
    """``text`` with valid personal data replaced, and how much of each kind."""
    counts: Counter = Counter()

    def replace(match: re.Match) -> str:
        kind = match.lastgroup or "email"
        new = pseudonym(kind, match[0], key, inverse)
        counts[kind] += new is not None
        return match[0] if new is None else new

    if text:
        # Names first, with the numbers in them; numbers right before an @ are left then.
        pieces, at = [], 0
        for match in EMAIL.finditer(text) if "@" in text else ():
            pieces += [NUMBER.sub(replace, text[at:match.start()]), replace(match)]
            at = match.end()
        text = "".join(pieces) + NUMBER.sub(replace, text[at:])
    return text, counts


def pseudonymise_texts(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with pseudonyms in ``text`` and ``n_<kind>`` for each kind replaced.

    Whole texts are read; a null text stays null.  Values that fail their check,
    such as card numbers with a wrong check digit, stay as they are.
    """
    ship_package(docs.sparkSession)
    fields = ", ".join(f"n_{kind} int" for kind in KINDS)

    @F.pandas_udf(f"text string, {fields}")
    def replace(texts: pd.Series) -> pd.DataFrame:
        done = [pseudonymise(t, key) for t in texts]
        return pd.DataFrame({"text": pd.Series([t for t, _ in done], dtype=object)} | {
            f"n_{kind}": pd.Series([c[kind] for _, c in done], dtype="int32") for kind in KINDS})

    counts = [f"n_{kind}" for kind in KINDS]
    own = [c for c in docs.columns if c not in ("text", *counts)]
    return docs.withColumn("_new", replace("text")).select(*own, "_new.*")


def pseudonyms_report(spark: SparkSession, tables_dir: str,
                      key: bytes = b"replace this key in production") -> DataFrame:
    """Every document with pseudonyms for the personal data in its text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonymise_texts(docs, key)
