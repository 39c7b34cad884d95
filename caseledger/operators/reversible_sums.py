"""Sums that support retraction without floating-point drift.

A sum of doubles accumulates rounding error as terms are added and retracted, and one huge erroneous
value permanently absorbs the small terms. Decimals cancel exactly but have a limited range. Each
value is therefore stored as a decimal with a ``scale``, a base-10 exponent that is 0 for typical
values, and each scale is summed separately. A double remainder holds only the part below the
decimal's precision.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    floor,
    lit,
    log10,
    when,
)
from pyspark.sql.types import DataType, DecimalType

from caseledger.schemas import DOUBLE, LONG

_DIGITS_PER_SCALE = 8


def partial_sum_types(measures: Sequence[str]) -> dict[str, DataType]:
    """Map each additive column from :func:`to_sum_deltas` to the data type of its sum."""
    return {
        "row_count": LONG,
        **{f"{name}_exact": DecimalType(38, 10) for name in measures},
        **{f"{name}_remainder": DOUBLE for name in measures},
    }


def to_sum_deltas(
    df: DataFrame, key_cols: Sequence[str], measures: Mapping[str, Column], sign: Column
) -> DataFrame:
    """Convert finite, non-null measures to per-key sum deltas; a ``sign`` of -1 retracts them.

    Each row yields one delta at scale 0, plus one for every other scale its measures require.
    """
    scale = col("scale")
    measure_scales = [_scale_of(col(name)) for name in measures]
    delta_exprs = {"row_count": when(scale == 0, col("sign")).otherwise(0)}
    for name, measure_scale in zip(measures, measure_scales):
        value = when(
            measure_scale == scale, col("sign") * col(name) / F.pow(10.0, scale)
        )
        value = value.otherwise(0.0)
        exact = value.cast("decimal(28, 10)")
        delta_exprs |= {
            f"{name}_exact": exact,
            f"{name}_remainder": value - exact.cast("double"),
        }
    return (
        df.withColumns({"sign": sign, **measures})
        .withColumn("scale", explode(array_distinct(array(lit(0), *measure_scales))))
        .select(
            *key_cols,
            "scale",
            *(expr.alias(name) for name, expr in delta_exprs.items()),
        )
    )


def total(measure: str) -> Column:
    """Return an aggregate that combines a measure's partial sums, given one row per scale."""
    partial_sum = col(f"{measure}_exact").cast("double") + col(f"{measure}_remainder")
    return F.sum(partial_sum * F.pow(10.0, "scale")).alias(measure)


def _scale_of(value: Column) -> Column:
    scale_index = floor(log10(F.abs(value)) / _DIGITS_PER_SCALE) - 1
    return (
        when(F.abs(value) >= 1e18, scale_index * _DIGITS_PER_SCALE)
        .otherwise(0)
        .cast("int")
    )
