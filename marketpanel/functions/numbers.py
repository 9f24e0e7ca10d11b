"""Numeric column expressions: guarded logs, bar buckets, rounding and number text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketpanel.config import BAR_SECONDS, DAY_SECONDS


def log_ratio(num: Column, den: Column) -> Column:
    """ln(num / den), NULL unless both are positive."""
    return F.when((num > 0) & (den > 0), F.ln(F.try_divide(num, den)))


def positive_log(x: Column) -> Column:
    """ln(x), NULL unless x is positive."""
    return F.when(x > 0, F.ln(x))


def bar_open(ts: Column, seconds: int = BAR_SECONDS) -> Column:
    """Open time of the UTC bar holding epoch second ``ts`` (non-negative modulus)."""
    return ts - F.pmod(ts, F.lit(seconds))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of epoch second ``ts``, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(ts / DAY_SECONDS).cast("int"))


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp, rounded down."""
    return F.floor(F.unix_micros(ts) / 1_000_000).cast("long")


def round_half_up(x: Column, digits: int) -> Column:
    """Round halves away from zero on the shortest decimal form of the double."""
    return F.round(x, digits)


def plain_decimal(x: Column) -> Column:
    """A double as plain decimal text: shortest digits that read back to the same
    double, never exponent notation, at least one digit after the point.

    Spark writes doubles like Java (``1.23456785E7``, ``1.0E-5``); the exponent
    form is rewritten by moving the point, all with string expressions.
    """
    text = x.cast("string")
    sci = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign = F.regexp_extract(text, sci, 1)
    digits = F.concat(F.regexp_extract(text, sci, 2), F.regexp_extract(text, sci, 3))
    exp = F.regexp_extract(text, sci, 4).cast("int")
    point = exp + 1
    n = F.length(digits)
    int_part = F.when(
        exp >= 0,
        F.when(n <= point, F.rpad(digits, point, "0")).otherwise(F.substring(digits, F.lit(1), point)),
    ).otherwise(F.lit("0"))
    frac_raw = F.when(exp >= 0, F.when(n <= point, F.lit("")).otherwise(F.substr(digits, point + 1))).otherwise(
        F.concat(F.repeat(F.lit("0"), -exp - 1), digits)
    )
    frac = F.regexp_replace(frac_raw, "0+$", "")
    frac = F.when(frac == "", F.lit("0")).otherwise(frac)
    rewritten = F.concat(sign, int_part, F.lit("."), frac)
    return F.when(text.rlike(sci), rewritten).otherwise(text)
