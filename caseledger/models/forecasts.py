"""One-week-ahead forecasts, trained across all locations on the weeks before a split date.

An example is a complete Monday-to-Sunday week preceded by three complete weeks. Its features are
growth rates over those three weeks, which generalize across locations of any size.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    datediff,
    exp,
    expm1,
    greatest,
    lit,
    log1p,
    size,
    sort_array,
    when,
)

from caseledger.models.linear import clamp, dot, total
from caseledger.operators.series import (
    location_date_window,
    group_by_week,
    get_latest_observations,
)
from caseledger.workspace import materialize

DEFAULT_SPLIT_DATE = date(2021, 7, 5)

_MAX_LOG_GROWTH = 1.5
_SERIES_COLUMNS = {"cases": "new_cases", "deaths": "new_deaths"}


def death_forecasts(
    observations: DataFrame, split: date = DEFAULT_SPLIT_DATE
) -> DataFrame:
    """Return predicted and actual deaths for each example week starting on or after ``split``.

    Deaths lag cases by one to three weeks, so recent case growth is a leading indicator. Weeks
    with few deaths are mostly noise and are down-weighted in the fit.
    """
    features = [
        "deaths_growth_1",
        "deaths_growth_2",
        "cases_growth_1",
        "cases_growth_2",
    ]
    log_level = col("deaths_level_1")
    train_df, test_df = _train_test_split(weekly_examples(observations), split)
    labeled_df = train_df.withColumns(
        {
            "label": col("deaths_growth_0"),
            "weight": exp(log_level) / (exp(log_level) + 50),
        }
    )
    log_growth = _fit_linear_predictor(
        labeled_df, features, family="gaussian", weightCol="weight", regParam=0.01
    )
    predicted = greatest(expm1(log_level + log_growth), lit(0.0)).alias("predicted")
    return test_df.select(
        "location", "week_start", "deaths", "previous_deaths", predicted
    )


def surge_warnings(
    observations: DataFrame, split: date = DEFAULT_SPLIT_DATE, min_cases: float = 20
) -> DataFrame:
    """Predict the probability that cases rise by over 20% in each example week from ``split``."""
    features = ["cases_growth_1", "cases_growth_2", "cases_distortion"]
    is_surge = (col("cases") * 5 > col("previous_cases") * 6).alias("surged")
    # A backlog dump inflates the previous week's baseline, which makes a surge less likely.
    distortion = _clamp_growth(log1p("previous_cases") - col("cases_level_1"))
    examples = weekly_examples(observations).filter(col("previous_cases") >= min_cases)
    train_df, test_df = _train_test_split(
        examples.withColumn("cases_distortion", distortion), split
    )
    labeled_df = train_df.withColumn("label", is_surge.cast("double"))
    log_odds = _fit_linear_predictor(
        labeled_df, features, family="binomial", regParam=0.01, tol=1e-3
    )
    probability = (1 / (1 + exp(-log_odds))).alias("probability")
    return test_df.select("location", "week_start", is_surge, probability)


def weekly_examples(observations: DataFrame) -> DataFrame:
    """Build weekly examples with current and previous totals and features for cases and deaths.

    ``<series>_level_1`` is the log of the previous week's robust count. ``<series>_growth_<n>`` is
    the week-over-week change in log level at lag ``n``, where 0 is the current week.
    """
    weekly_df = (
        group_by_week(
            get_latest_observations(
                observations, list(_SERIES_COLUMNS.values())
            ).dropna()
        )
        .agg(
            *(
                sort_array(collect_list(daily_col)).alias(daily_col)
                for daily_col in _SERIES_COLUMNS.values()
            )
        )
        .filter(size("new_cases") == 7)
    )
    window = location_date_window("week_start")
    columns = [
        datediff("week_start", F.lag("week_start", 3).over(window)).alias("span")
    ]
    for name, daily_col in _SERIES_COLUMNS.items():
        daily_counts = [col(daily_col)[index] for index in range(7)]
        weekly_df = weekly_df.withColumns(
            {
                name: total(daily_counts),
                f"{name}_level": log1p(_robust_weekly_count(daily_counts)),
            }
        )
        levels = [F.lag(f"{name}_level", lag).over(window) for lag in range(4)]
        columns += [
            col(name),
            F.lag(name).over(window).alias(f"previous_{name}"),
            levels[1].alias(f"{name}_level_1"),
            *(
                _clamp_growth(levels[n] - levels[n + 1]).alias(f"{name}_growth_{n}")
                for n in range(3)
            ),
        ]
    return (
        weekly_df.select("location", "week_start", *columns)
        .filter(col("span") == 21)
        .drop("span")
    )


def _robust_weekly_count(sorted_counts: list[Column]) -> Column:
    """Sum a week's daily counts, replacing negative corrections and backlog dumps with the median.

    If the median is zero the location may report weekly, so no day is treated as a dump.
    """
    median = greatest(sorted_counts[3], lit(0.0))
    return total(
        when((count < 0) | ((median > 0) & (count > 3 * median + 5)), median).otherwise(
            count
        )
        for count in sorted_counts
    )


def _clamp_growth(log_growth: Column) -> Column:
    return clamp(log_growth, -_MAX_LOG_GROWTH, _MAX_LOG_GROWTH)


def _train_test_split(examples: DataFrame, split: date) -> tuple[DataFrame, DataFrame]:
    """Split into training weeks that end before ``split`` and test weeks starting on or after it."""
    examples = materialize(examples, "weeks")
    train_df = examples.filter(date_add("week_start", 6) < lit(split))
    return train_df, examples.filter(col("week_start") >= lit(split))


def _fit_linear_predictor(
    train_df: DataFrame, features: Sequence[str], **glm_params: str | float
) -> Column:
    """Fit a GLM to ``label`` and return its linear predictor, or zero if there are no examples."""
    count, min_label, max_label = train_df.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if count == 0:
        return lit(0.0)
    if min_label == max_label:
        # A constant label gives an intercept-only model. Laplace smoothing keeps log-odds finite.
        log_odds = math.copysign(math.log(count + 1), min_label - 0.5)
        return lit(log_odds if glm_params["family"] == "binomial" else min_label)
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(train_df)
    model = GeneralizedLinearRegression(**glm_params).fit(assembled_df)
    # Round so that floating-point summation order does not affect the forecasts.
    weights = model.coefficients.toArray().round(6)
    return dot(map(col, features), weights) + round(model.intercept, 6)
