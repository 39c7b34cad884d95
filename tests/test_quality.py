"""Tests for the data quality checks, using hand-computed expected results."""

import math
from datetime import datetime

from caseledger.operators import quality
from caseledger.operators.plausibility import audit_plausibility
from tests.support import collect_all_tuples, day_of_2021, loads, collect_tuples


def test_profile_counts_nulls_and_excludes_non_finite_values_from_min_max(spark):
    cases = [4, -2, None, math.nan, math.inf]
    rows = [
        (1, {"new_cases": n, "location": "Alba" if n == 4 else None}) for n in cases
    ]
    profile = quality.measure_profile(loads(spark, *rows)).filter(
        "measure = 'new_cases'"
    )
    assert collect_all_tuples(profile) == [(2021, "new_cases", 5, 1, 2, 1, -2, 4, 1, 1)]


def test_revisions_count_duplicates_as_one_version_and_swapped_values_as_two(spark):
    rows = [(1, {"new_cases": 5})] * 2 + [
        (2, {"new_cases": 5}),
        (2, {"new_deaths": 5}),
        (3, {}),
    ]
    revisions = quality.find_revisions(loads(spark, *rows))
    columns = ("date", "deliveries", "versions", "first_new_cases", "last_new_cases")
    assert collect_tuples(revisions, *columns) == [
        (day_of_2021(1), 2, 1, 5, 5),
        (day_of_2021(2), 2, 2, 5, None),
    ]


def test_gaps_are_bounded_by_valid_counts_and_distinguish_missing_rows_from_missing_values(
    spark,
):
    cases = {1: None, 2: 0, 3: 1, 5: math.nan, 7: 1, 9: None}
    gaps = quality.find_reporting_gaps(
        loads(spark, *((d, {"new_cases": n}) for d, n in cases.items()))
    )
    assert collect_all_tuples(gaps) == [("Alba", day_of_2021(4), day_of_2021(6), 3, 2)]


def test_cumulative_mismatch_check_tolerates_half_a_case_and_skips_gaps(spark):
    days = {
        1: (10, 1),
        2: (15, 5.5),
        3: (20, 5.6),
        5: (90, 1),
        6: (None, 1),
        7: (89, -1),
    }
    rows = [
        (day, {"total_cases": total, "new_cases": new})
        for day, (total, new) in days.items()
    ]
    findings = quality.audit_cumulative_totals(loads(spark, *rows))
    assert collect_tuples(findings, "date", "previous_date", "step", "finding") == [
        (day_of_2021(3), day_of_2021(2), 5, "mismatch"),
        (day_of_2021(7), day_of_2021(5), -1, "decrease"),
    ]


def test_per_capita_audit_applies_relative_and_absolute_tolerance(spark):
    inputs = [
        (2e6, 101),
        (2e6, 101.02),
        (2e6, 98.9),
        (2e6, math.nan),
        (0, 5),
        (None, 5),
    ]
    rows = [
        (1, {"new_cases": 200, "population": p, "new_cases_per_million": n})
        for p, n in inputs
    ]
    findings = quality.audit_per_capita(loads(spark, *rows))
    assert collect_tuples(findings, "obs_id", "measure", "expected") == [
        (1, "new_cases_per_million", 100),
        (2, "new_cases_per_million", 100),
    ]


def test_plausibility_audit_allows_boundary_values_and_counts_every_violation(spark):
    observations = loads(
        spark,
        (
            1,
            {
                "total_cases": 5,
                "total_deaths": 5,
                "stringency_index": 100,
                "population": 5,
            },
        ),
        (4, {"total_cases": 5, "total_deaths": 6}),
        (2, {"total_cases": 5, "total_deaths": 6}),
        (3, {"total_cases": 5, "total_deaths": math.inf}),
        (9, {"location": None, "population": 0, "loaded_at": datetime(2021, 1, 8)}),
        (9, {"loaded_at": datetime(2021, 1, 7, 23)}),
    )
    assert collect_all_tuples(audit_plausibility(observations)) == [
        (None, "no_population", 1, day_of_2021(9), day_of_2021(9), 4),
        ("Alba", "dated_after_its_load", 1, day_of_2021(9), day_of_2021(9), 5),
        ("Alba", "deaths_above_cases", 2, day_of_2021(2), day_of_2021(4), 2),
    ]


def test_reporting_delay_uses_earliest_load_and_treats_next_day_as_on_time(spark):
    arrivals = [(1, 20), (1, 2), (2, 2), (3, 5), (4, 13)]
    rows = [
        (day, {"loaded_at": datetime(2021, 1, load_day, 23)})
        for day, load_day in arrivals
    ]
    delays = quality.reporting_delays(loads(spark, *rows))
    assert collect_all_tuples(delays) == [("Alba", day_of_2021(1), 4, 2, 1.5, 9)]


def test_name_variants_map_to_most_frequent_spelling_with_ties_broken_by_sort_order(
    spark,
):
    composed = "Zoë"
    decomposed = "Zoe\N{COMBINING DIAERESIS}"
    names = ["alba", "alba", " ALBA", composed, decomposed, "Zoe", None]
    variants = quality.find_name_variants(
        loads(spark, *((1, {"location": name}) for name in names))
    )
    assert collect_all_tuples(variants) == [
        (" ALBA", "alba", 1, 2),
        (decomposed, decomposed, 1, 2),
        (composed, decomposed, 1, 2),
        ("alba", "alba", 2, 2),
    ]


def test_spikes_require_over_six_deviations_and_minimum_sample_size(spark):
    cases = dict.fromkeys(range(1, 16), 10) | {4: 16, 5: 17, 6: 3}
    rows = [(day, {"new_cases": count}) for day, count in cases.items()]
    spikes = quality.find_case_spikes(loads(spark, *rows))
    assert collect_tuples(spikes, "date", "local_median", "score") == [
        (day_of_2021(5), 10, 7),
        (day_of_2021(6), 10, -7),
    ]
    assert quality.find_case_spikes(loads(spark, *rows[1:])).isEmpty()
