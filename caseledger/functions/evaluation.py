"""Helpers that control how expensive or large expressions are evaluated."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, lit, transform


def evaluate_once(expression: Column) -> Column:
    """Wrap an expression in a generator so it is evaluated once per row.

    Predicate pushdown inlines a projected expression at every reference in a filter, so a JSON
    document can end up parsed several times. Filters on a generator's output are not pushed
    down. Use the result directly in ``select`` or ``withColumn``.
    """
    return explode(array(expression))


def with_value(expression: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expression)``, evaluating the expression once regardless of reference count."""
    return transform(array(expression), lambda value: func(value))[0]


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR in a balanced tree that stays shallow for thousands of them."""
    if mid := len(conditions) // 2:
        return any_of(conditions[:mid]) | any_of(conditions[mid:])
    return conditions[0] if conditions else lit(False)
