import math
from datetime import date

import pytest

from caseledger.operators.report import rate_report
from caseledger.plans import reports
from caseledger.schemas import REPORT_FIELDS, ROW, ROW_FIELDS
from caseledger.sources.dataset import stream
from caseledger.streaming.control import await_termination, write_folder
from tests.support import assert_same_rows, make_df, get_physical_plan, collect_tuples

BASE_ROW = {
    "date": date(2020, 3, 1),
    "total_cases": 2000,
    "total_deaths": 100,
    "people_vaccinated": 250_000,
    "population": 1_000_100,
    "median_age": 40,
    "aged_65_older": 10,
    "aged_70_older": 5,
}
RATE_COLUMNS = (
    "mortality_rate",
    "vaccination_rate",
    "death_percentage_median_age",
    "death_percentage_aged_65_older",
    "death_percentage_aged_70_older",
)


@pytest.mark.parametrize(
    ("differences", "expected"),
    [
        ({}, (5, 25, 0.025, 0.1, 0.2)),
        ({"total_cases": 0}, (None, 25, 0.025, 0.1, 0.2)),
        ({"total_cases": math.nan}, (math.nan, 25, 0.025, 0.1, 0.2)),
        ({"total_deaths": None}, (None, None, None, None, None)),
        ({"total_deaths": 0, "population": 1_000_000}, (0, 25, 0, 0, 0)),
        ({"people_vaccinated": None}, (5, None, 0.025, 0.1, 0.2)),
        ({"aged_65_older": 0}, (5, 25, 0.025, None, 0.2)),
        ({"population": 100}, (5, None, None, None, None)),
        ({"population": 50}, (5, -500_000, -500, -2000, -4000)),
    ],
)
def test_rates_match_hand_computed_values(spark, differences, expected):
    [rates] = collect_tuples(
        rate_report(make_df(spark, ROW, [BASE_ROW | differences])), *RATE_COLUMNS
    )
    assert list(rates) == [
        None if rate is None else pytest.approx(rate, rel=1e-12, nan_ok=True)
        for rate in expected
    ]


def test_report_keeps_cutoff_date_and_duplicates_but_drops_earlier_and_null_dates(
    spark,
):
    rows = [
        BASE_ROW,
        BASE_ROW,
        BASE_ROW | {"date": date(2020, 2, 29)},
        BASE_ROW | {"date": None},
    ]
    report = rate_report(make_df(spark, ROW, rows))
    assert tuple(report.columns) == REPORT_FIELDS
    assert collect_tuples(report, "date") == [(date(2020, 3, 1),)] * 2


def test_streaming_report_matches_batch_report(spark, awkward_dir, tmp_path):
    report_stream = rate_report(stream(spark, awkward_dir, "observations"))
    await_termination(
        write_folder(report_stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"), reports.rate_report(spark, awkward_dir)
    )


def test_report_prunes_columns_and_pushes_down_filter_without_shuffle_or_python_udfs(
    spark, data_dir
):
    plan = get_physical_plan(reports.rate_report(spark, data_dir))
    assert f"Output [{len(ROW_FIELDS)}]" in plan
    assert "GreaterThanOrEqual(date,2020-03-01)" in plan
    assert "Exchange" not in plan
    assert "Python" not in plan
