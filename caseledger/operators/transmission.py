"""Transmission metrics, computed from the latest loaded observation per location and date."""

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    datediff,
    element_at,
    explode,
    inline,
    lag,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    unix_date,
    when,
)

from caseledger.functions.numbers import positive_or_null
from caseledger.operators.series import (
    location_date_window,
    date_range_window,
    get_latest_observations,
)

# The gamma prior of the reproduction number: mean 5 and standard deviation 5.
_PRIOR_SHAPE = 1.0
_PRIOR_RATE = 0.2

# A day is used only if its reported preceding days cover this share of the serial interval weight.
_MIN_COVERAGE = 0.75


def spread_batches(
    observations: DataFrame, max_gap_days: int = 13, min_daily_cases: float = 5
) -> DataFrame:
    """Return daily ``cases``, distributing multi-day reports evenly over the days they cover.

    Locations that report weekly have zeros, nulls or missing rows between reports. A report after
    up to ``max_gap_days`` such days is assumed to cover them if that gives each day at least
    ``min_daily_cases``; below that, true zeros are plausible. Totals per location are preserved.
    """
    reported = col("reported")
    batch_days = col("batch.days")
    preceding_window = location_date_window().rowsBetween(Window.unboundedPreceding, -1)
    days = datediff(
        "date", F.max(when(reported != 0, col("date"))).over(preceding_window)
    )
    is_batch = days.between(2, max_gap_days + 1) & (reported >= days * min_daily_cases)
    current_batch = when(is_batch, struct("date", days.alias("days"), reported))
    next_batch = F.min("own_batch").over(date_range_window(0, max_gap_days))
    in_batch = datediff("batch.date", "date") < batch_days
    # Each row in a batch is also used to backfill the missing dates immediately before it.
    rows_needed = when(
        in_batch, datediff("date", lag("date").over(location_date_window()))
    ).otherwise(1)
    return (
        get_latest_observations(observations, ["new_cases"])
        .withColumnRenamed("new_cases", "reported")
        .withColumn("own_batch", current_batch)
        .withColumn("batch", next_batch)
        .withColumns(
            {"batch": when(in_batch, col("batch")), "rows_needed": rows_needed}
        )
        .withColumn("back", explode(sequence(lit(0), col("rows_needed") - 1)))
        .select(
            "location",
            date_sub("date", "back").alias("date"),
            when(col("back") == 0, reported).alias("reported"),
            coalesce(col("batch.reported") / batch_days, reported).alias("cases"),
            col("batch.date").alias("spread_from"),
        )
    )


def serial_interval(
    mean: float = 4.7, stddev: float = 2.9, days: int = 14
) -> list[float]:
    """Return the share of secondary cases that appear 1 to ``days`` days after the primary case.

    The weights are a gamma density evaluated at whole days. The defaults are from Nishiura et al.,
    "Serial interval of novel coronavirus (COVID-19) infections".
    """
    shape = (mean / stddev) ** 2
    scale = stddev**2 / mean
    density = [
        day ** (shape - 1) * math.exp(-day / scale) for day in range(1, days + 1)
    ]
    return [value / sum(density) for value in density]


def reproduction_numbers(
    observations: DataFrame,
    weights: list[float] | None = None,
    min_cases: float = 12,
    credible_level: float = 0.95,
) -> DataFrame:
    """Estimate the reproduction number and its credible interval over a trailing 7-day window.

    Follows Cori et al., "A new framework and software to estimate time-varying reproduction
    numbers during epidemics": a week's cases are compared with the total infectiousness of earlier
    cases, weighted by the :func:`serial_interval`. Negative counts are corrections and are treated
    as unreported. The interval reflects random variation only, not irregular reporting.
    ``reported`` is the reproduction number reported by the location.
    """
    weights = weights or serial_interval()

    def get_weight(day: Column) -> Column:
        return element_at(lit(weights), datediff("date", day["date"]))

    history = collect_list(struct("date", "new_cases")).over(
        date_range_window(-len(weights), -1)
    )
    coverage = aggregate("past", lit(0.0), lambda acc, day: acc + get_weight(day))
    infectiousness = aggregate(
        "past", lit(0.0), lambda acc, day: acc + get_weight(day) * day["new_cases"]
    )
    week_window = date_range_window(-6, 0)
    shape = col("week_cases") + _PRIOR_SHAPE
    rate = col("week_pressure") + _PRIOR_RATE
    tail_probability = (1 - credible_level) / 2
    return (
        get_latest_observations(observations, ["new_cases", "reproduction_rate"])
        .filter(col("new_cases") >= 0)
        .withColumn("past", history)
        .select(
            "*",
            inline(
                array(struct(coverage.alias("known"), infectiousness.alias("exerted")))
            ),
        )
        .filter(col("known") >= _MIN_COVERAGE)
        .withColumn("week_cases", F.sum("new_cases").over(week_window))
        .withColumn(
            "week_pressure", F.sum(col("exerted") / col("known")).over(week_window)
        )
        .filter(least("week_cases", "week_pressure") >= min_cases)
        .select(
            "location",
            "date",
            "week_cases",
            (shape / rate).alias("estimate"),
            _gamma_quantile(shape, rate, tail_probability).alias("low"),
            _gamma_quantile(shape, rate, 1 - tail_probability).alias("high"),
            col("reproduction_rate").alias("reported"),
        )
    )


def _gamma_quantile(shape: Column, rate: Column, probability: float) -> Column:
    """Approximate a gamma quantile using Wilson-Hilferty (within 0.1 percent for shape >= 12)."""
    variance = 1 / (9 * shape)
    cube_root = 1 - variance + NormalDist().inv_cdf(probability) * sqrt(variance)
    return shape / rate * F.pow(cube_root, 3)


def policy_responses(
    observations: DataFrame,
    min_step: float = 15,
    lag_days: int = 21,
    min_cases: float = 50,
) -> DataFrame:
    """Detect sharp changes in the stringency index and report case growth before and after each.

    A change starts when the index is at least ``min_step`` points above or below a value from the
    previous seven days, and continues while that holds. Each change produces one row, whose
    ``step`` is the largest such difference. Growth is the week-over-week ratio of cases for
    complete weeks, measured for the week ending the day before the change and the week ending
    ``lag_days`` after it. The result is descriptive and does not establish causation.
    """

    def sum_weekly_cases(end_offset: int) -> Column:
        window = date_range_window(end_offset - 6, end_offset)
        return when(
            count("new_cases").over(window) == 7, F.sum("new_cases").over(window)
        )

    def compute_growth(end_offset: int) -> Column:
        base = sum_weekly_cases(end_offset - 7)
        return positive_or_null(sum_weekly_cases(end_offset)) / when(
            base >= min_cases, base
        )

    stringency = col("stringency_index")
    direction = col("direction")
    direction_window = Window.partitionBy("location", "direction").orderBy(
        unix_date("date")
    )
    delta = direction * stringency - F.min(direction * stringency).over(
        direction_window.rangeBetween(-7, 0)
    )
    onset = struct("date", stringency, "growth_before", "growth_after")
    return (
        get_latest_observations(observations, ["new_cases", "stringency_index"])
        .withColumns(
            {
                "growth_before": compute_growth(-1),
                "growth_after": compute_growth(lag_days),
            }
        )
        .filter(stringency.isNotNull())
        .withColumn("direction", explode(lit([1, -1])))
        .withColumn("rise", delta)
        .withColumn(
            "calm_days", count_if(col("rise") < min_step).over(direction_window)
        )
        .filter(col("rise") >= min_step)
        .groupBy("location", "direction", "calm_days")
        .agg(F.min(onset).alias("opening"), (direction * F.max("rise")).alias("step"))
        .select("location", "step", "opening.*")
        .select("location", "date", stringency, "step", "growth_before", "growth_after")
    )
