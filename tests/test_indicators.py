"""Test the indicators against hand-calculated expected results."""

from datetime import date

import pytest

from caseledger.operators import indicators, transmission, vaccination
from tests.support import collect_all_tuples, day_of_2021, loads, collect_tuples


def make_series(field, values_by_day, **constants):
    return [(day, {field: value, **constants}) for day, value in values_by_day.items()]


def make_vaccination_series(rates, **constants):
    return make_series(
        "people_vaccinated", rates, population=100, total_deaths=0, **constants
    )


def test_latest_rates_track_date_per_metric(spark):
    rows = [
        *make_vaccination_series({1: 25}),
        (2, {"total_cases": 8, "total_deaths": 1}),
        (3, {}),
    ]
    latest_df = indicators.latest_rates(loads(spark, *rows))
    assert collect_all_tuples(latest_df) == [
        ("Alba", day_of_2021(3), day_of_2021(2), 12.5, day_of_2021(1), 25)
    ]


def test_rates_are_interpolated_only_between_known_values(spark):
    filled_df = vaccination.interpolate_rates(
        loads(spark, *make_vaccination_series({1: None, 2: 25, 4: 50, 6: None}))
    )
    expected = [
        (day_of_2021(2), 25, False),
        (day_of_2021(3), 37.5, True),
        (day_of_2021(4), 50, False),
    ]
    assert (
        collect_tuples(filled_df, "date", "vaccination_rate", "is_filled") == expected
    )


def test_rolling_windows_count_calendar_days(spark):
    rows = make_series(
        "new_cases", {1: 99, 2: 8, 8: 4, 9: 1, 15: 3}, population=100_000
    )
    last_day_df = indicators.rolling_incidence(loads(spark, *rows)).filter(
        "day(date) = 15"
    )
    assert collect_all_tuples(last_day_df) == [
        ("Alba", day_of_2021(15), 2, None, 4, 16)
    ]


def test_weeks_start_on_monday_and_compare_only_with_previous_week(spark):
    rows = [
        *make_series("new_cases", {3: 4, 10: 7, 18: 1}),
        (4, {"new_cases": 5, "new_tests": 20}),
    ]
    weekly_df = indicators.weekly_indicators(loads(spark, *rows))
    assert collect_tuples(
        weekly_df, "week_start", "cases", "case_ratio", "positivity"
    ) == [
        (date(2020, 12, 28), 4, None, None),
        (day_of_2021(4), 12, 3, 25),
        (day_of_2021(18), 1, None, None),
    ]


def test_rollup_distinguishes_null_continent_from_grand_total(spark):
    rows = [
        (1, {"new_cases": 6}),
        (1, {"location": "Bree", "continent": "West", "new_cases": 2}),
    ]
    rollup_df = indicators.monthly_rollup(loads(spark, *rows))
    assert collect_tuples(rollup_df, "level", "continent", "cases") == [
        ("all", None, 8),
        ("continent", None, 6),
        ("continent", "West", 2),
        ("location", None, 6),
        ("location", "West", 2),
    ]


def test_continent_totals_retain_precision_after_extreme_values(spark):
    common_fields = {"continent": "West", "total_deaths": 3, "population": 50}
    rows = make_series("total_cases", {1: 1e300, 3: 5}, **common_fields)
    rows += make_series(
        "total_cases", {2: 1e19, 4: 7}, location="Bree", **common_fields
    )
    rates_df = indicators.continent_daily_rates(loads(spark, *rows))
    totals = collect_tuples(rates_df, "date", "locations", "total_cases")
    assert [row[1] for row in totals] == [1, 2, 2, 2]
    assert [row[2] for row in totals] == pytest.approx(
        [1e300, 1e300, 1e19, 12], rel=1e-14
    )


def test_mortality_ranking_requires_1000_cases_and_breaks_ties_by_name(spark):
    totals_by_location = {
        "Bree": (1000, 500),
        "Alba": (2000, 1000),
        "Cair": (999, 999),
        "Dale": (4000, 1000),
    }
    rows = [
        (1, {"location": location, "total_cases": cases, "total_deaths": deaths})
        for location, (cases, deaths) in totals_by_location.items()
    ]
    ranked_df = indicators.top_mortality(loads(spark, *rows), top=2)
    assert collect_tuples(ranked_df, "rank_no", "location") == [
        (1, "Alba"),
        (2, "Bree"),
    ]


def test_milestone_threshold_is_inclusive(spark):
    milestones_df = vaccination.find_milestones(
        loads(spark, *make_vaccination_series({1: 0, 2: 1, 5: 25, 9: 49}))
    )
    expected = [(10, 3), (25, 3), (50, None), (70, None)]
    assert collect_tuples(milestones_df, "milestone", "days_taken") == expected


def test_outbreak_wave_requires_seven_consecutive_days(spark):
    cases = dict.fromkeys(range(1, 30), 0) | {2: 5, 20: 5}
    del cases[23]
    waves_df = indicators.outbreak_waves(
        loads(spark, *make_series("new_cases", cases, population=5000))
    )
    assert collect_all_tuples(waves_df) == [
        ("Alba", day_of_2021(2), day_of_2021(8), day_of_2021(2), 5, 5, 0)
    ]


def test_case_death_lag_breaks_correlation_ties_by_shortest_lag(spark):
    cases = [1, 9, 4, 0, 0] * 4
    rows = [
        (i + 1, {"new_cases": cases[i], "new_deaths": cases[i - 2]}) for i in range(20)
    ]
    lag_df = indicators.case_death_lag(loads(spark, *rows), min_pairs=10)
    assert collect_all_tuples(lag_df) == [("Alba", 2, pytest.approx(1), 18)]


def test_bands_include_lower_bound_and_top_band_is_unbounded(spark):
    rows = make_vaccination_series({1: 49.5, 2: 50, 3: 150, 4: 50}, new_cases=8)
    rows += make_series("new_deaths", {15: 4, 16: 2, 17: 1})
    bands_df = vaccination.fatality_by_band(loads(spark, *rows))
    expected = [(40, 1, 50), (50, 1, 25), (90, 1, 12.5)]
    assert (
        collect_tuples(bands_df, "band", "location_days", "deaths_per_100_cases")
        == expected
    )


def test_hospital_beds_are_forward_filled_and_strain_starts_at_ten_percent(spark):
    hospital_fields = {
        "hosp_patients": 40,
        "population": 100_000,
        "hospital_beds_per_thousand": 4,
    }
    rows = [
        (2, hospital_fields),
        *make_series("hosp_patients", {1: 400, 3: 39, 4: 100, 5: 100, 6: -1}),
    ]
    pressure_df = indicators.hospital_pressure(loads(spark, *rows))
    assert collect_all_tuples(pressure_df) == [
        ("Alba", day_of_2021(1), 4, 3, 17.4375, 25, day_of_2021(4))
    ]


@pytest.mark.parametrize(
    ("readings", "expected"),
    [
        ({1: 10, 2: 20, 3: 30, 4: 40, 5: 50, 6: 50}, [(3, 40)]),
        ({1: 10, 8: 25}, [(8, 15)]),
        ({1: 10, 9: 90}, []),
        ({1: 10, 2: 24.9}, []),
        ({1: 10, 2: 30, 4: 10, 5: 30}, [(2, 20), (4, -20), (5, 20)]),
    ],
)
def test_policy_change_requires_fifteen_point_shift_within_a_week(
    spark, readings, expected
):
    responses_df = transmission.policy_responses(
        loads(spark, *make_series("stringency_index", readings))
    )
    assert collect_tuples(responses_df, "date", "step") == [
        (day_of_2021(day), step) for day, step in expected
    ]


def test_growth_is_measured_before_and_three_weeks_after_policy_change(spark):
    daily_cases_by_week = [10, 20, 40, 40, 10, 10]
    rows = [
        (
            day,
            {
                "new_cases": daily_cases_by_week[(day - (day > 15) - 1) // 7],
                "stringency_index": 20 * (day >= 15),
            },
        )
        for day in range(1, 40)
    ]
    responses_df = transmission.policy_responses(loads(spark, *rows))
    assert collect_all_tuples(responses_df) == [
        ("Alba", day_of_2021(15), 20, 20, 2, 0.25)
    ]
