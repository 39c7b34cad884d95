"""Ridge regressions across locations, solved from moments."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, log, max_by, try_divide, when

from caseledger.functions.numbers import finite_or_null, zero_if_null
from caseledger.models.linear import Moments, clamp, dot, standardise, total
from caseledger.operators import report
from caseledger.operators.series import get_latest_observations
from caseledger.workspace import materialize

MORTALITY_FEATURES = (
    "aged_65_older",
    "gdp_per_capita",
    "cardiovasc_death_rate",
    "diabetes_prevalence",
    "hospital_beds_per_thousand",
)

# All of these correlate positively with population age, so each is a proxy for a missing one.
AGE_FEATURES = (
    "median_age",
    "gdp_per_capita",
    "life_expectancy",
    "human_development_index",
)


def mortality_coefficients(
    observations: DataFrame,
    features: Sequence[str] = MORTALITY_FEATURES,
    penalty: float = 0.01,
    min_cases: float = 1000,
) -> DataFrame:
    """Regress the mortality rate on standardised features, returning one row per model term.

    The model minimises the mean squared error plus ``penalty`` times the squared weights.
    """
    examples = (
        get_latest_observations(observations, [*report.MORTALITY_INPUTS, *features])
        .filter(col("total_cases") >= min_cases)
        .select(*features, report.mortality_rate().alias("target"))
        .dropna()
    )

    def solve_ridge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for moments in (
            Moments.from_row(row) for batch in batches for row in batch.to_pylist()
        ):
            stddevs = np.sqrt(np.diag(moments.covariance)[:-1])
            scale = np.where(stddevs > 0, stddevs, 1.0)
            gram = moments.covariance[:-1, :-1] / np.outer(scale, scale)
            target_covariance = moments.covariance[:-1, -1] / scale
            weights = np.linalg.solve(
                gram + penalty * np.eye(len(scale)), target_covariance
            )
            yield pa.record_batch(
                {
                    "term": [*features, "intercept"],
                    "coefficient": [*weights, moments.means[-1]],
                    "examples": [moments.count] * (len(scale) + 1),
                }
            )

    summary = Moments.aggregate(examples, examples.columns).filter(col("count") > 0)
    return summary.mapInArrow(
        solve_ridge, "term string, coefficient double, examples long"
    )


def impute_age_share(observations: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Impute each location's share of people aged 65 or older.

    ``filled`` is the ``reported`` share, falling back to an ``estimate`` from regressing the log
    share on :data:`AGE_FEATURES`. Estimates are leave-one-out, so comparing them with the reported
    values measures the expected imputation error.
    """
    share = col("aged_65_older")
    values = {name: finite_or_null(col(name)) for name in AGE_FEATURES}
    values["gdp_per_capita"] = log(values["gdp_per_capita"])
    values["reported"] = when((share > 0) & (share <= 100), share)
    latest_non_null = [
        max_by(value, when(value.isNotNull(), col("obs_id"))).alias(name)
        for name, value in values.items()
    ]
    locations = (
        observations.dropna(subset="location").groupBy("location").agg(*latest_non_null)
    )
    row_mean = zero_if_null(
        try_divide(
            total(zero_if_null(col(name)) for name in AGE_FEATURES),
            total(col(name).isNotNull().cast("int") for name in AGE_FEATURES),
        )
    )
    examples = (
        standardise(materialize(locations, "age-profiles"), AGE_FEATURES)
        .withColumns({name: clamp(col(name), -4, 4) for name in AGE_FEATURES})
        .withColumns({name: coalesce(name, row_mean) for name in AGE_FEATURES})
        .withColumn("target", log("reported"))
    )
    summary = Moments.aggregate(
        examples.dropna(subset="target"), [*AGE_FEATURES, "target"]
    ).first()
    estimate = lit(None).cast("double")
    if summary["count"] >= 2:
        log_estimate = _leave_one_out_prediction(
            Moments.from_row(summary.asDict()), AGE_FEATURES, penalty
        )
        estimate = F.round(clamp(exp(log_estimate), 0, 100), 4)
    filled = coalesce("reported", estimate).alias("filled")
    return examples.select("location", "reported", estimate.alias("estimate"), filled)


def _leave_one_out_prediction(
    moments: Moments, features: Sequence[str], penalty: float
) -> Column:
    """Return the leave-one-out ridge prediction of ``target`` for each row.

    No refit is needed: a row's leverage is the weight of its own target in its fitted value.
    """
    scatter = moments.covariance * moments.count
    inverse = np.linalg.inv(scatter[:-1, :-1] + penalty * np.eye(len(features)))
    centred = [col(name) - float(mean) for name, mean in zip(features, moments.means)]
    fitted = dot(centred, inverse @ scatter[:-1, -1]) + float(moments.means[-1])
    leverage = (
        total(x * dot(centred, row) for x, row in zip(centred, inverse))
        + 1 / moments.count
    )
    return coalesce(try_divide(fitted - leverage * col("target"), 1 - leverage), fitted)
