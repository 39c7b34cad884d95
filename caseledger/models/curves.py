"""Per-location time series smoothing and curve fitting.

Spark first deduplicates the loads to one row per location and day, which bounds each group's size,
then partitions by location. Smoothing is a SQL array aggregate; the other fits are iterative, so
they run in NumPy on the executors.
"""

from collections.abc import Callable, Iterator, Sequence
from datetime import date
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    count,
    datediff,
    element_at,
    inline,
    lit,
    size,
    sort_array,
    struct,
)

from caseledger.operators.series import get_latest_observations
from caseledger.operators.vaccination import daily_vaccination_rates
from caseledger.schemas import DOUBLE, LONG, STRING, build_schema, get_field_types

CURVE_ORIGIN = date(2021, 1, 1)
MAX_PLATEAU = 150.0
GROWTH_RATE_RANGE = (0.001, 0.5)
MIDPOINT_RANGE = (-500.0, 1500.0)


def _fit_per_location(
    observations: DataFrame,
    measure: str,
    output_columns: Sequence[str],
    fit_fn: Callable[[np.ndarray], Sequence[np.ndarray]],
) -> DataFrame:
    """Apply ``fit_fn`` to each location's non-null ``measure`` values, adding ``output_columns``.

    Many series share an Arrow batch, because per-batch overhead exceeds the cost of a short fit.
    """
    daily_df = get_latest_observations(observations, [measure]).dropna(subset=measure)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_location(batches):
            series = np.split(
                table[measure].to_numpy(), _find_location_boundaries(table)
            )
            for name, arrays in zip(output_columns, zip(*map(fit_fn, series))):
                table = table.append_column(name, pa.array(np.concatenate(arrays)))
            yield from table.to_batches()

    schema = build_schema(
        **get_field_types(daily_df.schema), **dict.fromkeys(output_columns, DOUBLE)
    )
    sorted_df = daily_df.repartition("location").sortWithinPartitions(
        "location", "date"
    )
    return sorted_df.mapInArrow(fit_partition, schema)


def _rebatch_by_location(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by location so that no series spans two tables."""
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        last_start = _find_location_boundaries(table).max(initial=0)
        if last_start:
            yield table[:last_start]
        pending_batches = table[last_start:].to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _find_location_boundaries(table: pa.Table) -> np.ndarray:
    """Return the row indices at which the location changes."""
    locations = table["location"]
    return np.flatnonzero(pc.not_equal(locations[1:], locations[:-1])) + 1


def smoothed_trend(
    observations: DataFrame,
    level_gain: float = 0.3,
    trend_gain: float = 0.1,
    horizon: int = 7,
) -> DataFrame:
    """Smooth daily cases with Holt's linear method and forecast ``horizon`` reports ahead."""

    def build_state(day: Column, level: Column, trend: Column) -> Column:
        return day.withField("level", level).withField("trend", trend)

    def append_state(states: Column, day: Column) -> Column:
        prev = element_at(states, -1)
        level = level_gain * day["new_cases"] + (1 - level_gain) * (
            prev["level"] + prev["trend"]
        )
        trend = trend_gain * (level - prev["level"]) + (1 - trend_gain) * prev["trend"]
        return concat(states, array(build_state(day, level, trend)))

    first_day = col("days")[0]
    initial_states = array(build_state(first_day, first_day["new_cases"], lit(0.0)))
    initial_states = initial_states.cast(
        "array<struct<date: date, new_cases: double, level: double, trend: double>>"
    )
    states = aggregate(F.slice("days", 2, size("days")), initial_states, append_state)
    projected = (col("level") + horizon * col("trend")).alias("projected")
    return (
        get_latest_observations(observations, ["new_cases"])
        .filter(col("new_cases").isNotNull())
        .groupBy("location")
        .agg(sort_array(collect_list(struct("date", "new_cases"))).alias("days"))
        .select("location", inline(states))
        .select("location", "date", "new_cases", "level", projected)
    )


def repair_totals(observations: DataFrame, measure: str = "total_cases") -> DataFrame:
    """Make a cumulative total non-decreasing using least-squares isotonic regression."""
    return _fit_per_location(
        observations, measure, ["repaired_total"], lambda y: [_fit_isotonic(y)]
    )


def _fit_isotonic(values: np.ndarray) -> np.ndarray:
    """Fit an isotonic regression with the pool adjacent violators algorithm (PAVA)."""
    if np.all(values[1:] >= values[:-1]):
        return values
    sums, sizes = [], []
    for block_sum in values.tolist():
        block_size = 1
        while sums and sums[-1] / sizes[-1] > block_sum / block_size:
            block_sum = block_sum + sums.pop()
            block_size = block_size + sizes.pop()
        sums.append(block_sum)
        sizes.append(block_size)
    return np.repeat(np.divide(sums, sizes), sizes)


def vaccination_curves(observations: DataFrame, min_points: int = 20) -> DataFrame:
    """Fit a logistic curve to each location's vaccination rates.

    The curve is ``plateau / (1 + exp(-pace * (t - midpoint)))``, where ``pace`` is the growth rate
    and ``t`` is the number of days since :data:`CURVE_ORIGIN`.
    """
    rate = col("vaccination_rate")
    output_columns = ("plateau", "pace", "midpoint", "rmse")
    points = (
        daily_vaccination_rates(observations)
        .filter((rate > 0) & (rate <= MAX_PLATEAU))
        .select(
            "location",
            datediff("date", lit(CURVE_ORIGIN)).cast("double").alias("t"),
            rate,
        )
        .withColumn("points", count("*").over(Window.partitionBy("location")))
        .filter(col("points") >= min_points)
    )

    def fit_location(series: pa.Table) -> pa.Table:
        series = series.sort_by("t")
        fit_result = _fit_logistic(
            series["t"].to_numpy(), series["vaccination_rate"].to_numpy()
        )
        row = {"location": series["location"][0].as_py(), "points": len(series)}
        return pa.Table.from_pylist([row | dict(zip(output_columns, fit_result))])

    schema = build_schema(
        location=STRING, points=LONG, **dict.fromkeys(output_columns, DOUBLE)
    )
    return points.groupBy("location").applyInArrow(fit_location, schema)


class _Curve(NamedTuple):
    """A candidate fit. ``point`` is (log growth rate, midpoint); ``shape`` is the 0-1 sigmoid."""

    error: float
    plateau: float
    point: np.ndarray
    shape: np.ndarray


def _fit_logistic(days: np.ndarray, rates: np.ndarray) -> list[float]:
    """Return the plateau, growth rate, midpoint and RMSE of the best-fitting logistic curve.

    A slow and a steep curve can each be a local optimum, so several growth rate ranges are tried.
    """
    candidates = []
    for log_growth_rates in np.split(np.linspace(*np.log(GROWTH_RATE_RANGE), 15), 3):
        grid = np.vstack(
            [
                _build_parameter_grid(log_rate, _candidate_midpoints(log_rate, days))
                for log_rate in log_growth_rates
            ]
        )
        candidates.append(
            _refine_curve(_select_best_curve(grid, days, rates), days, rates)
        )
    best = min(candidates, key=lambda curve: curve.error)
    growth_rate = np.clip(np.exp(best.point[0]), *GROWTH_RATE_RANGE)
    return [
        float(value) for value in (best.plateau, growth_rate, best.point[1], best.error)
    ]


def _candidate_midpoints(log_growth_rate: float, days: np.ndarray) -> np.ndarray:
    """Return midpoints spanning the series plus a margin, more densely for steeper curves."""
    time_scale = np.exp(-log_growth_rate)
    low, high = np.clip(
        [days[0] - 8 * time_scale, days[-1] + 8 * time_scale], *MIDPOINT_RANGE
    )
    return np.linspace(low, high, 9 + int((high - low) / (2 * time_scale)))


def _refine_curve(best: _Curve, days: np.ndarray, rates: np.ndarray) -> _Curve:
    """Refine a fit by shrinking grid search (handles bounds) and Gauss-Newton (narrow valleys)."""
    grid_offsets = _build_parameter_grid(
        np.linspace(-0.4, 0.4, 5), np.linspace(-30, 30, 5)
    )
    step_sizes = 0.5 ** np.arange(8)[:, None]
    for _ in range(100):
        steps = np.vstack(
            [grid_offsets, step_sizes * _gauss_newton_step(best, days, rates)]
        )
        previous = best
        best = _select_best_curve(best.point + steps, days, rates)
        if best.error > previous.error - 1e-4:
            grid_offsets /= 4
        if grid_offsets.max() < 0.2:
            break
    return best


def _build_parameter_grid(
    log_growth_rates: np.ndarray | float, midpoints: np.ndarray
) -> np.ndarray:
    return np.dstack(np.meshgrid(log_growth_rates, midpoints)).reshape(-1, 2)


def _select_best_curve(
    params: np.ndarray, days: np.ndarray, rates: np.ndarray
) -> _Curve:
    """Return the lowest-RMSE candidate, solving each least-squares plateau in closed form."""
    params = np.clip(params, *np.transpose([np.log(GROWTH_RATE_RANGE), MIDPOINT_RANGE]))
    exponents = np.exp(params[:, :1]) * (params[:, 1:] - days)
    sigmoids = 1 / (1 + np.exp(np.minimum(exponents, 300)))
    plateaus = np.clip(
        sigmoids @ rates / np.square(sigmoids).sum(axis=1), 0, MAX_PLATEAU
    )
    errors = np.sqrt(np.square(plateaus[:, None] * sigmoids - rates).mean(axis=1))
    best_idx = errors.argmin()
    return _Curve(
        errors[best_idx], plateaus[best_idx], params[best_idx], sigmoids[best_idx]
    )


def _gauss_newton_step(
    curve: _Curve, days: np.ndarray, rates: np.ndarray
) -> np.ndarray:
    log_growth_rate, midpoint = curve.point
    slope = curve.plateau * curve.shape * (1 - curve.shape) * np.exp(log_growth_rate)
    plateau_is_free = curve.plateau < MAX_PLATEAU
    jacobian = np.c_[slope * (days - midpoint), -slope, curve.shape * plateau_is_free]
    return np.linalg.lstsq(jacobian, rates - curve.plateau * curve.shape, rcond=1e-10)[
        0
    ][:2]
