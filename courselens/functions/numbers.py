"""Numeric parsing and deterministic means that do not depend on summation order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, replace, rint, try_divide, when

# Validate with this pattern before casting, because Spark's cast also accepts '1d', '0x1p3' and 'nan'.
_DECIMAL = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_MILLION = 1_000_000
_LARGEST_EXACT_INTEGER = float(2**53)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, returning null for any other input."""
    value = when(text.rlike(_DECIMAL), text).try_cast("double")
    # Infinity minus infinity is NaN, so exponent overflow yields null without parsing the text again.
    return nanvl(value - (value - value), lit(None))


def parse_percentage(text: Column | str) -> Column:
    """Parse a percentage such as '62.5%' as a number on the 0-100 scale, returning null for invalid input."""
    return parse_number(replace(text, lit("%")))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient if the denominator is positive, otherwise null."""
    return when(denominator > 0, numerator / denominator)


def round_to_millionths(value: Column) -> Column:
    """Round to six decimal places using floating-point arithmetic, which is much faster than ``round``."""
    scaled = value * _MILLION
    return when(
        F.abs(scaled) < _LARGEST_EXACT_INTEGER, rint(scaled) / _MILLION
    ).otherwise(value)


def split_millionths(value: Column) -> tuple[Column, Column]:
    """Split a value with six decimal places into whole units and millionths, which can both be summed exactly."""
    units = rint(value)
    return units, rint((value - units) * _MILLION).try_cast("long")


def exact_mean(units: Column, millionths: Column, count: Column) -> Column:
    """Compute the mean, rounded to the nearest double, from the summed outputs of :func:`split_millionths`.

    A single division of two exactly representable integers is correctly rounded. Groups whose total exceeds that
    range (roughly 90 million rows or more) fall back to decimal division.
    """
    total = units * _MILLION + millionths
    decimal_total = units.try_cast("decimal(16,0)") + (
        millionths.cast("decimal(19,0)") / _MILLION
    )
    decimal_mean = try_divide(
        decimal_total.try_cast("decimal(22,6)"), count.try_cast("decimal(14,0)")
    )
    return coalesce(
        when(F.abs(total) >= _LARGEST_EXACT_INTEGER, decimal_mean.cast("double")),
        try_divide(total, count.cast("double") * _MILLION),
    )
