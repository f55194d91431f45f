"""Validation and safe casts for doubles, which in Spark can be null, infinite, or NaN (greater than any number)."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, raise_error, rint, when

_PLAIN_DECIMAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def is_finite(value: Column) -> Column:
    """Return true for finite numbers and false for null, NaN and infinite values."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def is_finite_non_negative(value: Column) -> Column:
    """Check whether a value is finite and non-negative. Never null."""
    return is_finite(value) & (value >= 0)


def whole_number(value: Column) -> Column:
    """Cast to a 64-bit integer, or return null if the cast would be lossy."""
    return when(
        (rint(value) == value) & (value >= -(2.0**63)) & (value < 2.0**63),
        value.cast("long"),
    )


def to_unit_count(value: Column) -> Column:
    """Cast to a unit count, or return null unless the value is a non-negative integer that fits in 64 bits."""
    return when(value >= 0, whole_number(value))


def plain_decimal(text: Column) -> Column:
    """Parse text such as ``-12.5`` as a double. Return null for exponents, suffixes and non-numeric text."""
    return when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))


def is_close(
    value: Column, expected: Column, abs_tol: float, rel_tol: float = 0.0
) -> Column:
    """Check whether both values are finite and differ by at most ``abs_tol + rel_tol * |expected|``. Never null."""
    within_tolerance = F.abs(value - expected) <= abs_tol + rel_tol * F.abs(expected)
    return is_finite(value) & is_finite(expected) & within_tolerance


def clip_prediction(raw: Column) -> Column:
    """Clip negative predictions to zero. A non-finite prediction fails the query."""
    non_finite_error = raise_error(
        lit("the model gave a prediction that is not finite")
    )
    return when(is_finite(raw), greatest(raw, lit(0.0))).otherwise(non_finite_error)
