"""Lenient parsing of numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts "5f", "0x1p3" and "NaN", which are not valid numbers in scraped text.
_DECIMAL_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)


def to_number(text: Column) -> Column:
    """Parse a decimal number, with optional sign and exponent, as a finite double."""
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < math.inf), value)


def is_bigint(text: Column) -> Column:
    """Check for an integer in bigint range, allowing a sign and surrounding whitespace."""
    return text.rlike(r"\A\s*+[+-]?[0-9]++\s*+\z") & F.isnotnull(
        text.try_cast("bigint")
    )


def to_grouped_number(text: Column) -> Column:
    """Like `to_number`, but allow comma separators anywhere, e.g. `2,417` or `1,23,456`."""
    return to_number(F.replace(text, F.lit(",")))


def to_whole_number(text: Column) -> Column:
    """Like `to_number`, but return a bigint: `1999.0` yields 1999 and `1999.5` yields null."""
    value = to_number(text)
    return F.when(
        (value == F.rint(value)) & (value < 2.0**63), value.try_cast("bigint")
    )


def round_half_even(value: Column, decimals: int) -> Column:
    """Round the scaled binary value half to even, matching NumPy.

    Spark's `round` and `bround` use the decimal digits, so results differ on 0.125 and 1.015.
    """
    scale = 10.0**decimals
    return F.rint(value * scale) / scale
