"""Scalar column functions.

All of them build JVM-side expressions, so they stay inside whole-stage code
generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order and event time layouts found in the raw files (no time zone).
ORDER_TS_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}\z"
EVENT_TS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}\z"


def cents(col: Column | str) -> Column:
    """A two-decimal money value as whole cents (BIGINT); null stays null.

    Summing cents in 64-bit integers is exact and cheaper than decimal sums.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c * F.lit(100)).cast("bigint")


def money_sum(col: Column | str) -> Column:
    """Sum of two-decimal money values, exact to the cent, returned as DOUBLE.

    Nulls are skipped; a group with only nulls sums to null.
    """
    return (F.sum(cents(col)) / F.lit(100.0)).cast("double")


def half_up_hundredths(numerator: Column, denominator: Column) -> Column:
    """round(100 * numerator / denominator, 2) half up, as an exact count of
    hundredths of a percent (BIGINT): floor((20000 n + d) / 2d) in decimals.

    Null when the denominator is zero.
    """
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    # Integer division: a decimal quotient would be rounded before the floor.
    ratio = F.call_function("div", num * F.lit(20000) + den, den * F.lit(2))
    return F.when(den > 0, ratio.cast("bigint"))


def to_double_hundredths(hundredths: Column) -> Column:
    """Hundredths (BIGINT) as the nearest DOUBLE of the two-decimal value."""
    return (hundredths / F.lit(100.0)).cast("double")


def null_pct_text(hundredths: Column) -> Column:
    """Hundredths of a percent as text such as ``7.90%``."""
    return F.format_string("%d.%02d%%", (hundredths / 100).cast("bigint"),
                           F.pmod(hundredths, F.lit(100)))


def parse_ntz(col: Column | str, pattern: str) -> Column:
    """Parse text to TIMESTAMP_NTZ when it matches ``pattern``; anything else
    (null, other layouts, impossible dates) gives null rather than an error.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(pattern), c.try_cast("timestamp_ntz"))


def parse_order_ts(col: Column | str) -> Column:
    """Order time: ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss``."""
    return parse_ntz(col, ORDER_TS_PATTERN)


def parse_event_ts(col: Column | str) -> Column:
    """Click event time: ``yyyy-MM-dd HH:mm:ss.SSS``."""
    return parse_ntz(col, EVENT_TS_PATTERN)


def date_parts(date_col: Column | str) -> list[Column]:
    """year, month, day and quarter of a DATE, each INT."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return [
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        F.dayofmonth(d).cast("int").alias("day"),
        F.quarter(d).cast("int").alias("quarter"),
    ]


def dataset_from_file_name(file_name: Column | str) -> Column:
    """Dataset of a landed file: the name up to the first ``_day<digit>``."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, r"^(.*?)_day\d", 1)


def raw_object_key(dataset: Column, dt: Column, file_name: Column) -> Column:
    """``raw/<dataset>/dt=<yyyy-MM-dd>/<file name>``."""
    return F.concat(F.lit("raw/"), dataset, F.lit("/dt="), F.date_format(dt, "yyyy-MM-dd"),
                    F.lit("/"), file_name)


def line_total(quantity: Column | str, unit_price: Column | str) -> Column:
    """round(quantity x unit price, 2) half up, computed in decimals with the
    price taken to the cent, returned as DOUBLE."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    exact = q.cast("decimal(20,0)") * p.try_cast("decimal(18,2)")
    return F.round(exact, 2).cast("double")


def timestamp_text(base: Column | str, offset_seconds: Column | str,
                   millis: bool = False) -> Column:
    """A TIMESTAMP_NTZ moved by a number of seconds (fractions allowed) and
    printed as ``yyyy-MM-dd HH:mm:ss`` or, with ``millis``, with ``.SSS``."""
    b = F.col(base) if isinstance(base, str) else base
    s = F.col(offset_seconds) if isinstance(offset_seconds, str) else offset_seconds
    moved = b + F.make_dt_interval(secs=s.cast("decimal(18,6)"))
    return F.date_format(moved, "yyyy-MM-dd HH:mm:ss.SSS" if millis else "yyyy-MM-dd HH:mm:ss")
