from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from caseledger.operators import transmission
from caseledger.plans import indicators
from caseledger.schemas import LOADED_OBSERVATION
from tests.support import make_df, collect_rows, collect_tuples

START_DATE = date(2021, 1, 1)
ABSENT = "absent"


def make_daily_counts_df(spark, counts):
    """Build daily case counts for one location from ``START_DATE``, skipping ``ABSENT`` days."""
    rows = [
        {
            "obs_id": day,
            "location": "Alba",
            "date": START_DATE + timedelta(day),
            "new_cases": count,
        }
        for day, count in enumerate(counts)
        if count is not ABSENT
    ]
    return make_df(spark, LOADED_OBSERVATION, rows)


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ([9, 0, None, ABSENT, 40, 7], [9, 10, 10, 10, 10, 7]),
        ([9, ABSENT, ABSENT, 0, 40, 0], [9, 10, 10, 10, 10, 0]),
        ([1, 0, 0, 14], [1, 0, 0, 14]),
        ([0, None, 0, 400], [0, None, 0, 400]),
        ([9, 0, -30, 0, 20], [9, 0, -30, 10, 10]),
        ([9, *[0] * 14, 900], [9, *[0] * 14, 900]),
    ],
    ids=["silent", "absent", "too few", "first report", "correction", "too long"],
)
def test_spread_batches_returns_expected_daily_counts(spark, counts, expected):
    result_df = transmission.spread_batches(make_daily_counts_df(spark, counts))
    assert [
        cases for _, cases in collect_tuples(result_df, "date", "cases")
    ] == expected


@pytest.mark.parametrize("truth", [0.9, 1.3])
def test_estimated_interval_covers_simulated_reproduction_number(spark, truth):
    rng = np.random.default_rng(5)
    weights = transmission.serial_interval()
    counts = [400.0] * len(weights)
    for _ in range(120):
        infection_pressure = np.dot(weights, counts[::-1][: len(weights)])
        counts.append(float(rng.poisson(truth * infection_pressure)))
    estimates = pd.DataFrame(
        collect_rows(
            transmission.reproduction_numbers(make_daily_counts_df(spark, counts))
        )
    )
    simulated = estimates[estimates.date >= START_DATE + timedelta(len(weights) + 6)]
    assert simulated.estimate.median() == pytest.approx(truth, abs=0.02)
    assert ((simulated.low <= truth) & (truth <= simulated.high)).mean() >= 0.85


def test_independent_estimates_correlate_with_reported_reproduction_numbers(
    spark, data_dir
):
    estimates = pd.DataFrame(
        collect_rows(indicators.reproduction_estimates(spark, data_dir))
    ).dropna()
    assert estimates.estimate.rank().corr(estimates.reported.rank()) >= 0.7
