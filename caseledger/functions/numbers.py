"""Numeric helpers that handle nulls, zero divisors and non-finite values in reported data."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, lit, shiftright, try_divide, when


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above every number."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def positive_or_null(value: Column) -> Column:
    """Replace zero and negative values with null."""
    return when(value > 0, value)


def zero_if_null(value: Column) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``; null if either is null or ``total`` is zero."""
    return try_divide(part, total) * 100


def median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted, non-empty array."""
    size = F.size(values)
    return (get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))) / 2
