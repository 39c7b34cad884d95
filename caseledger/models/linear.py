"""Linear algebra over a few feature columns. Only moments, never rows, go to the driver."""

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_pop,
    sqrt,
    stddev_pop,
    struct,
    when,
)


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, terms)


def dot(columns: Iterable[Column], weights: Iterable[float]) -> Column:
    """Return the weighted sum of the columns."""
    return total(
        column * float(weight) for column, weight in zip(columns, weights, strict=True)
    )


def distance(left: Iterable[Column], right: Iterable[Column | float]) -> Column:
    """Return the Euclidean distance between two points."""
    return sqrt(total(F.pow(a - b, 2) for a, b in zip(left, right, strict=True)))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return (
        when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )


def standardise(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Scale features to mean 0 and population standard deviation 1; constant features become 0."""
    stats = [struct(avg(f), stddev_pop(f), F.min(f) < F.max(f)) for f in features]
    return df.withColumns(
        {
            name: (
                (col(name) - mean) / stddev
                if has_variance and stddev
                else col(name) * 0
            )
            for name, (mean, stddev, has_variance) in zip(
                features, df.agg(*stats).first()
            )
        }
    )


@dataclass(frozen=True)
class Moments:
    """The row count, means and population covariance matrix of a set of columns."""

    count: int
    means: np.ndarray
    covariance: np.ndarray

    @staticmethod
    def aggregate(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Aggregate the moments into a single row in one pass; see :meth:`from_row`."""
        pairs = zip(*np.triu_indices(len(columns)))
        return df.agg(
            F.count("*").alias("count"),
            array(*map(avg, columns)).alias("means"),
            array(*(F.min(name) < F.max(name) for name in columns)).alias("varies"),
            array(*(covar_pop(columns[i], columns[j]) for i, j in pairs)).alias(
                "upper"
            ),
        )

    @classmethod
    def from_row(cls, row: dict) -> "Moments":
        """Unpack the row from :meth:`aggregate`. A constant column gets a variance of exactly 0."""
        has_variance = np.array(row["varies"], dtype=bool)
        upper = np.zeros((len(has_variance), len(has_variance)))
        upper[np.triu_indices(len(has_variance))] = row["upper"]
        covariance = (upper + np.triu(upper, 1).T) * np.outer(
            has_variance, has_variance
        )
        return cls(row["count"], np.array(row["means"], dtype=float), covariance)
