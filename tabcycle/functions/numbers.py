"""Numeric parsing, validation and arithmetic expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast is too permissive: it also accepts 'NaN', '90d' and hexadecimal.
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def is_finite(value: Column) -> Column:
    """Check that the value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def to_number(text: Column) -> Column:
    """Parse a decimal string as a double, allowing surrounding spaces. Invalid or non-finite values become null."""
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    # An overflow to infinity becomes NaN here. Unlike `finite`, this form lets Spark parse the text only once.
    return F.nanvl(value + value * 0, F.lit(None))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def floor_div(numerator: Column, denominator: int) -> Column:
    """Divide a non-negative count using exact integer division."""
    return F.call_function("div", numerator, F.lit(denominator))


def adjust_numeric(
    value: Column, scale: float = 1, offset: float = 0, digits: int | None = None
) -> Column:
    """Scale and offset a value, optionally rounding half to even to `digits` decimal places."""
    adjusted = value * scale + offset
    return adjusted if digits is None else F.bround(adjusted, digits)
