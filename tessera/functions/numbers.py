"""Validation and parsing of numbers held as text.

Raw feeds deliver numbers as text that may carry signs, spaces, decimals,
words or non-ASCII digits.  Each rule here states exactly which texts are
numbers and never raises on bad input, so the same expressions work with
ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole text is one or more ASCII digits, nothing else (not even a newline).
DIGITS_PATTERN = r"\A[0-9]+\z"
# Optionally signed run of ASCII digits.
SIGNED_DIGITS_PATTERN = r"\A[+-]?[0-9]+\z"
# Decimal number in ASCII: sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# White space removed around a lenient number: space, tab, newline, return.
NUMBER_PADDING = " \t\n\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_digits(text: Column | str) -> Column:
    """True when the text is a non-empty run of ASCII digits; false for null."""
    return F.coalesce(_col(text).rlike(DIGITS_PATTERN), F.lit(False))


def strict_int(text: Column | str) -> Column:
    """32-bit value of a plain digit string, null for anything else or overflow."""
    text = _col(text)
    return F.when(is_plain_digits(text), text.try_cast("int"))


def signed_int(text: Column | str) -> Column:
    """32-bit value of an optionally signed digit string, else null."""
    text = _col(text)
    return F.when(F.coalesce(text.rlike(SIGNED_DIGITS_PATTERN), F.lit(False)),
                  text.try_cast("int"))


def lenient_number(text: Column | str) -> Column:
    """Double value of a padded ASCII decimal number, null for anything else."""
    trimmed = F.trim(_col(text), F.lit(NUMBER_PADDING))
    return F.when(F.coalesce(trimmed.rlike(DECIMAL_PATTERN), F.lit(False)),
                  trimmed.try_cast("double"))


def checked_increment(text: Column | str) -> Column:
    """Value plus one of a plain digit string that fits 32 bits, else null."""
    return (strict_int(text).cast("long") + F.lit(1)).cast("long")


INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def checked_int32(value: Column | str, what: str = "value") -> Column:
    """A 64-bit integer column as 32 bits; raises instead of wrapping when a
    value does not fit (whatever the ANSI setting)."""
    v = _col(value)
    fits = v.between(F.lit(INT32_MIN), F.lit(INT32_MAX))
    return F.when(v.isNull() | fits, v.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} does not fit 32 bits: "), v.cast("string"))))
