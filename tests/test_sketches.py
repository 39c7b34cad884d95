"""Tests that estimates match exact results within each sketch's error bound."""

import math
from collections import Counter, defaultdict

from caseledger.operators import sketches
from caseledger.plans import estimates
from caseledger.plans.shared_sql import MORTALITY_RATE, SINCE_CUTOFF, VACCINATION_RATE
from tests.support import (
    collect_rows,
    run_duckdb_query,
    read_table_rows,
    collect_tuples,
)


def test_distinct_counts_are_within_five_percent(spark, dataset):
    pairs_by_period = defaultdict(list)
    for row in read_table_rows(dataset, "observations"):
        if row["location"] is not None and row["date"] is not None:
            for period in (
                f"{row['loaded_at']:%Y-%m}",
                f"{row['loaded_at']:%Y}",
                "all",
            ):
                pairs_by_period[period].append((row["location"], row["date"]))
    result = collect_rows(estimates.approx_distinct_location_days(spark, dataset))
    assert sorted(row["period"] for row in result) == sorted(pairs_by_period)
    for row in result:
        pairs = pairs_by_period[row["period"]]
        assert row["row_count"] == len(pairs)
        counts = {"location_days": len(set(pairs)), "locations": len(dict(pairs))}
        for column, exact in counts.items():
            assert abs(row[column] - exact) <= max(0.05 * exact, 2)


def test_quantile_rank_error_is_within_one_percent(spark, dataset):
    rates_sql = f"""SELECT continent, year(date) AS year, {MORTALITY_RATE} AS mortality_rate,
        {VACCINATION_RATE} AS vaccination_rate FROM observations WHERE {SINCE_CUTOFF}"""
    groups = defaultdict(list)
    for row in run_duckdb_query(dataset, rates_sql):
        for measure in ("mortality_rate", "vaccination_rate"):
            if row[measure] is not None and math.isfinite(row[measure]):
                groups[row["continent"], row["year"], measure].append(row[measure])
    result = collect_rows(estimates.approx_rate_quantiles(spark, dataset))
    assert len(result) == 5 * len(groups)
    for row in result:
        values = groups[row["continent"], row["year"], row["measure"]]
        num_below = sum(value < row["estimate"] for value in values)
        ranks = range(num_below + 1, num_below + values.count(row["estimate"]) + 1)
        assert row["n"] == len(values)
        target_rank = row["n"] * row["percentile"] / 100
        assert min(abs(rank - target_rank) for rank in ranks) <= row["n"] / 100 + 1


def test_hot_locations_include_all_above_two_percent_and_none_below_one_percent(
    spark, dataset
):
    counts, totals = Counter(), Counter()
    for row in read_table_rows(dataset, "row_changes"):
        locations = [
            image["location"] for image in (row["after"], row["before"]) if image
        ]
        for location in [location for location in locations if location is not None][
            :1
        ]:
            counts[row["ts"].year, location] += 1
            totals[row["ts"].year] += 1
    result = collect_rows(estimates.approx_hot_locations(spark, dataset))
    rows_by_key = {(row["year"], row["location"]): row for row in result}
    assert {
        key for key, count in counts.items() if count >= 0.02 * totals[key[0]]
    } <= set(rows_by_key)
    for key, row in rows_by_key.items():
        assert row["year_rows"] == totals[row["year"]]
        assert counts[key] >= 0.01 * row["year_rows"]
        assert abs(row["estimate"] - counts[key]) <= 0.01 * row["year_rows"]


def test_hot_locations_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    location_expr = "CASE WHEN id % 50 = 0 THEN 'hot' WHEN id % 110 = 1 THEN 'warm' ELSE string(id) END"
    changes = spark.range(200_000, numPartitions=7).selectExpr(
        "TIMESTAMP_NTZ '2021-01-02 00:00:00' AS ts",
        *(
            f"named_struct('location', {location_expr}) AS {image}"
            for image in ("before", "after")
        ),
    )
    [(location, estimate)] = collect_tuples(
        sketches.hot_locations(changes), "location", "estimate"
    )
    assert location == "hot"
    assert abs(estimate - 4000) <= 400
