"""Tests that validate models against brute-force solutions or by accuracy on held-out data."""

import math
from datetime import date, datetime, time, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from caseledger.models import curves, forecasts, regressions
from caseledger.models.clusters import cluster_profiles
from caseledger.models.nowcast import nowcast
from caseledger.models.peers import nearest_peers
from caseledger.models.profiles import FEATURES, location_profiles
from caseledger.operators.series import get_latest_observations
from caseledger.plans import estimates, estimates_sql
from caseledger.plans.shared_sql import DAYS_CTE
from caseledger.schemas import LOADED_OBSERVATION
from caseledger.sources.dataset import load
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_rows,
    settings,
    run_duckdb_query,
    collect_tuples,
)


def table(df):
    return pd.DataFrame(collect_rows(df))


def query_daily_data(data_dir, select_sql):
    return pd.DataFrame(run_duckdb_query(data_dir, f"WITH {DAYS_CTE} {select_sql}"))


def make_observations_df(spark, rows):
    return make_df(
        spark, LOADED_OBSERVATION, [{"obs_id": n, **row} for n, row in enumerate(rows)]
    )


def standardise(features):
    return ((features - features.mean()) / features.std(ddof=0)).where(
        pd.DataFrame(True, features.index, features.columns) & (features.nunique() > 1),
        0.0,
    )


def test_repaired_totals_match_isotonic_min_max_formula(spark, dataset):
    daily_pdf = query_daily_data(
        dataset, "SELECT * FROM days WHERE total_cases IS NOT NULL ORDER BY date"
    )
    expected = []
    for location, series in daily_pdf.groupby("location"):
        prefix_sums = np.r_[0, series.total_cases.cumsum()]
        for index, row in enumerate(series.itertuples()):
            starts = np.arange(index + 1)[:, None]
            ends = np.arange(index + 1, len(prefix_sums))
            repaired_total = (
                ((prefix_sums[ends] - prefix_sums[starts]) / (ends - starts))
                .min(axis=1)
                .max()
            )
            source_fields = {
                "location": location,
                "date": row.date,
                "total_cases": row.total_cases,
            }
            expected.append(source_fields | {"repaired_total": float(repaired_total)})
    assert_same_rows(estimates.monotone_total_repair(spark, dataset), expected)


@pytest.mark.parametrize("batch_rows", ["1", "7"])
def test_smoothing_is_independent_of_arrow_batch_size(spark, awkward_dir, batch_rows):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        smoothed = collect_rows(estimates.smoothed_case_trend(spark, awkward_dir))
    assert_same_rows(
        smoothed, run_duckdb_query(awkward_dir, estimates_sql.SMOOTHED_CASE_TREND)
    )


def compute_curve_rmse(days, rates, plateau, growth_rate, midpoint):
    curve = plateau / (1 + np.exp(np.clip(-growth_rate * (days - midpoint), -300, 300)))
    return np.sqrt(np.mean((curve - rates) ** 2, axis=-1))


def assert_near_best_curve(fit, days, rates):
    best_rmse = math.inf
    midpoints = np.arange(-500.0, 1501.0)[:, None]
    for growth_rate in np.geomspace(0.001, 0.5, 60):
        sigmoids = 1 / (
            1 + np.exp(np.clip(-growth_rate * (days - midpoints), -300, 300))
        )
        plateaus = np.clip(sigmoids @ rates / (sigmoids**2).sum(axis=1), 0, 150)[
            :, None
        ]
        best_rmse = min(
            best_rmse,
            compute_curve_rmse(days, rates, plateaus, growth_rate, midpoints).min(),
        )
    assert fit.points == len(days)
    assert (
        0 <= fit.plateau <= 150
        and 0.001 <= fit.pace <= 0.5
        and -500 <= fit.midpoint <= 1500
    )
    recomputed_rmse = compute_curve_rmse(
        days, rates, fit.plateau, fit.pace, fit.midpoint
    )
    assert fit.rmse == pytest.approx(recomputed_rmse, abs=1e-9)
    assert fit.rmse <= 1.02 * best_rmse + 0.02


def test_vaccination_curves_match_grid_search_accuracy(spark, data_dir):
    rates_pdf = query_daily_data(
        data_dir,
        """SELECT location, date - DATE '2021-01-01' AS t, vaccination_rate FROM report_days
           WHERE vaccination_rate > 0 AND vaccination_rate <= 150
           QUALIFY count(*) OVER (PARTITION BY location) >= 20""",
    )
    fits_pdf = table(estimates.vaccination_curve_fit(spark, data_dir)).set_index(
        "location"
    )
    assert sorted(fits_pdf.index) == sorted(rates_pdf.location.unique())
    for location, series in rates_pdf.groupby("location"):
        days = series.t.to_numpy()
        rates = series.vaccination_rate.to_numpy()
        assert_near_best_curve(fits_pdf.loc[location], days, rates)


def test_vaccination_curves_fit_non_logistic_series(spark):
    days = np.arange(0.0, 300.0, 10)
    rates_by_shape = {
        "flat": np.full(30, 40.0),
        "falling": 90 - days / 4,
        "step": np.where(days < 200, 0.01, 140),
        "two steps": 1 + 30.0 * (days > 30) + 60.0 * (days > 270),
        "early tail": 0.01 * np.exp(days / 40),
        "noise": np.random.default_rng(1).uniform(1, 150, 30),
    }
    rows = [
        {
            "location": name,
            "date": curves.CURVE_ORIGIN + timedelta(day),
            "people_vaccinated": rate,
        }
        | {"population": 100, "total_deaths": 0}
        for name, rates in (rates_by_shape | {"too short": np.ones(19)}).items()
        for day, rate in zip(days, rates)
    ]
    fits_pdf = table(
        curves.vaccination_curves(make_observations_df(spark, rows))
    ).set_index("location")
    assert sorted(fits_pdf.index) == sorted(rates_by_shape)
    for name, rates in rates_by_shape.items():
        assert_near_best_curve(fits_pdf.loc[name], days, rates)


def _generate_point_sets():
    rng = np.random.default_rng(5)
    samples = rng.normal(size=(900, 4))
    return {
        "a third identical, with outliers": np.r_[
            samples, np.ones((450, 4)), samples[:3] * 300
        ],
        "a third nearly identical": np.r_[samples[:200], 1 + samples[200:300] * 1e-7],
        "constant features": np.c_[np.full((40, 2), 0.1), rng.normal(size=(40, 2))],
        "few distinct": np.repeat(samples[:4], [30, 1, 1, 1], axis=0),
        "all identical": np.ones((9, 4)),
        "three": samples[:3],
        "one": samples[:1],
    }


@pytest.fixture(params=["recorded", *_generate_point_sets()])
def profiles(request, spark, data_dir):
    """Return the location profiles computed by Spark and by a pandas reference implementation."""
    if request.param == "recorded":
        observations_df = load(spark, data_dir, "observations")
    else:
        points = _generate_point_sets()[request.param]
        rows = [
            dict(zip(FEATURES, point), location=f"p{n}")
            for n, point in enumerate(points)
        ]
        invalid_rows = [
            rows[0] | {"median_age": math.nan},
            rows[0] | {"location": None},
            {"location": "bare"},
        ]
        observations_df = make_observations_df(spark, rows + invalid_rows)
    features_pdf = table(
        observations_df.select("obs_id", "location", *FEATURES)
    ).dropna()
    latest_pdf = (
        features_pdf.sort_values("obs_id").groupby("location").last()[list(FEATURES)]
    )
    return location_profiles(observations_df), standardise(latest_pdf)


def test_nearest_peers_match_brute_force_search(profiles):
    profiles_df, points = profiles
    peers_by_location = {location: [] for location in points.index}
    columns = ("location", "rank_no", "peer", "distance")
    for location, *peer in collect_tuples(nearest_peers(profiles_df), *columns):
        peers_by_location[location].append(peer)
    for location, peers in peers_by_location.items():
        distances = np.sqrt(((points - points.loc[location]) ** 2).sum(axis=1)).drop(
            location
        )
        peer_names = [name for _, name, _ in peers]
        assert [rank for rank, _, _ in peers] == list(
            range(1, len(set(peer_names)) + 1)
        )
        assert [d for _, _, d in peers] == pytest.approx(
            distances.nsmallest(5).tolist(), abs=1e-9
        )
        assert [d for _, _, d in peers] == pytest.approx(
            distances[peer_names].tolist(), abs=1e-9
        )


def test_clusters_are_converged_compact_and_deterministic(spark, profiles):
    profiles_df, points = profiles
    result_df = cluster_profiles(profiles_df)
    clusters_pdf = table(result_df).set_index("location").loc[points.index]
    assert sorted(clusters_pdf.cluster.unique()) == list(
        range(min(4, len(points.drop_duplicates())))
    )
    assert (
        clusters_pdf.cluster.groupby([points[name] for name in FEATURES])
        .nunique()
        .max()
        == 1
    )

    centroids = points.groupby(clusters_pdf.cluster).mean().to_numpy()
    centroid_distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = centroid_distances[
        range(len(clusters_pdf)), clusters_pdf.cluster
    ]
    assert clusters_pdf.distance.tolist() == pytest.approx(assigned_distances, abs=1e-9)
    assert (clusters_pdf.distance - centroid_distances.min(axis=1)).max() <= 0.05

    age_quartiles = np.array_split(
        points.sort_values(["median_age", "location"]).to_numpy(), 4
    )
    baseline_inertia = sum(
        ((group - group.mean(axis=0)) ** 2).sum()
        for group in age_quartiles
        if len(group)
    )
    assert (clusters_pdf.distance**2).sum() <= baseline_inertia + 1e-9

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_same_rows(cluster_profiles(profiles_df.repartition(3)), result_df)


def fit_ridge(features, target, penalty):
    penalty_matrix = math.sqrt(penalty * len(target)) * np.eye(features.shape[1])
    augmented_target = np.r_[target - target.mean(), np.zeros(features.shape[1])]
    coefficients = np.linalg.lstsq(
        np.r_[features.to_numpy(), penalty_matrix], augmented_target
    )[0]
    return [
        {"term": term, "coefficient": float(weight), "examples": len(target)}
        for term, weight in [
            *zip(features.columns, coefficients),
            ("intercept", target.mean()),
        ]
    ]


def test_mortality_coefficients_match_least_squares(spark, data_dir):
    feature_names = list(regressions.MORTALITY_FEATURES)
    daily_pdf = query_daily_data(
        data_dir, "SELECT * FROM report_days WHERE total_cases >= 1000"
    )
    training_pdf = daily_pdf.dropna(subset=[*feature_names, "mortality_rate"])
    expected = fit_ridge(
        standardise(training_pdf[feature_names]), training_pdf.mortality_rate, 0.01
    )
    assert_same_rows(estimates.mortality_drivers(spark, data_dir), expected)


def test_regression_handles_constant_and_collinear_features(spark):
    feature_names = list(regressions.MORTALITY_FEATURES)
    training_pdf = pd.DataFrame(
        [[n, n, 0.1, 0.1, n % 3] for n in range(7)], columns=feature_names
    )
    common_fields = {"date": date(2021, 1, 1), "total_cases": 1000}
    rows = [
        {"location": f"p{n}", "total_deaths": 10 * n * n} | common_fields | row
        for n, row in enumerate(training_pdf.to_dict("records"))
    ]
    invalid_rows = [
        rows[0] | {"location": "nan", feature_names[0]: math.nan},
        rows[0] | {"location": "few", "total_cases": 9},
    ]
    expected = fit_ridge(
        standardise(training_pdf), pd.Series(np.arange(7.0) ** 2), 0.01
    )
    assert_same_rows(
        regressions.mortality_coefficients(
            make_observations_df(spark, rows + invalid_rows)
        ),
        expected,
    )


def test_age_share_imputation_beats_mean_baseline_without_target_leakage(
    spark, data_dir
):
    imputed_pdf = table(estimates.impute_age_share(spark, data_dir)).set_index(
        "location"
    )
    reported_pdf = imputed_pdf.dropna()
    assert len(reported_pdf) >= 30 and len(reported_pdf) < len(imputed_pdf)
    assert imputed_pdf.estimate.between(0, 100).all()
    assert imputed_pdf.filled.equals(imputed_pdf.reported.fillna(imputed_pdf.estimate))
    baseline_mae = (reported_pdf.reported - reported_pdf.reported.mean()).abs().mean()
    assert (
        reported_pdf.estimate - reported_pdf.reported
    ).abs().mean() < 0.4 * baseline_mae

    location = reported_pdf.index[0]
    perturbed_df = load(spark, data_dir, "observations").withColumns(
        {
            name: when(col("location") == location, 99.0).otherwise(col(name))
            for name in ("aged_65_older", "aged_70_older")
        }
    )
    reimputed_pdf = table(regressions.impute_age_share(perturbed_df)).set_index(
        "location"
    )
    assert (reimputed_pdf.reported[location], reimputed_pdf.estimate[location]) == (
        99,
        imputed_pdf.estimate[location],
    )


def test_age_share_imputation_requires_two_reporting_locations_but_no_features(spark):
    shares = [("a", 10), ("a", 0), ("a", math.nan), ("c", 101)]
    rows = [
        {"location": location, "aged_65_older": share} for location, share in shares
    ]
    columns = ("location", "reported", "estimate", "filled")
    one_reporting_df = regressions.impute_age_share(make_observations_df(spark, rows))
    assert collect_tuples(one_reporting_df, *columns) == [
        ("a", 10, None, 10),
        ("c", None, None, None),
    ]
    rows.append({"location": "b", "aged_65_older": 40})
    two_reporting_df = regressions.impute_age_share(make_observations_df(spark, rows))
    assert collect_tuples(two_reporting_df, *columns) == [
        ("a", 10, 40, 10),
        ("b", 40, 10, 40),
        ("c", None, 20, 20),
    ]


HELD_OUT_WEEKS_SQL = f"""
WITH {DAYS_CTE}, weeks AS (
    SELECT location, date_trunc('week', date)::DATE AS week_start,
           sum(new_cases) AS cases, sum(new_deaths) AS deaths
    FROM days WHERE new_cases + new_deaths IS NOT NULL GROUP BY ALL HAVING count(*) = 7
), examples AS (
    SELECT w.*, arg_max(p.cases, p.week_start) AS previous_cases,
           arg_max(p.deaths, p.week_start) AS previous_deaths
    FROM weeks AS w JOIN weeks AS p
        ON p.location = w.location AND w.week_start - p.week_start IN (7, 14, 21)
    WHERE w.week_start >= DATE '2021-07-05' GROUP BY ALL HAVING count(*) = 3
)"""


def test_death_forecasts_beat_persistence_baseline(spark, data_dir):
    result_df = estimates.weekly_death_forecast(spark, data_dir)
    expected_sql = (
        f"{HELD_OUT_WEEKS_SQL} SELECT * EXCLUDE (cases, previous_cases) FROM examples"
    )
    assert_same_rows(
        result_df.drop("predicted"), run_duckdb_query(data_dir, expected_sql)
    )
    weekly_pdf = table(result_df)
    assert (weekly_pdf.predicted >= 0).all()
    baseline_error = (weekly_pdf.previous_deaths - weekly_pdf.deaths).abs().sum()
    assert (weekly_pdf.predicted - weekly_pdf.deaths).abs().sum() < 0.7 * baseline_error


def test_surge_warnings_rank_surges_above_other_weeks(spark, data_dir):
    result_df = estimates.case_surge_warning(spark, data_dir)
    expected_sql = f"""{HELD_OUT_WEEKS_SQL}
        SELECT location, week_start, 5 * cases > 6 * previous_cases AS surged
        FROM examples WHERE previous_cases >= 20"""
    assert_same_rows(
        result_df.drop("probability"), run_duckdb_query(data_dir, expected_sql)
    )
    weekly_pdf = table(result_df)
    surge_scores, non_surge_scores = (
        weekly_pdf.probability[weekly_pdf.surged == label].to_numpy()
        for label in (True, False)
    )
    assert weekly_pdf.probability.between(0, 1).all()
    assert (surge_scores[:, None] > non_surge_scores).mean() > 0.8


@pytest.mark.parametrize(
    ("model", "column"),
    [
        (forecasts.death_forecasts, "predicted"),
        (forecasts.surge_warnings, "probability"),
    ],
)
def test_forecasts_have_no_lookahead_leakage(spark, data_dir, model, column):
    observations_df = load(spark, data_dir, "observations")
    cutoff_week = lit(date(2021, 7, 19))
    factor = when(col("date") >= cutoff_week, 9).otherwise(1)
    perturbed_df = observations_df.withColumns(
        {name: col(name) * factor for name in ("new_cases", "new_deaths")}
    )
    original_predictions, perturbed_predictions = (
        collect_tuples(
            model(df).where(col("week_start") <= cutoff_week),
            "location",
            "week_start",
            column,
        )
        for df in (observations_df, perturbed_df)
    )
    assert original_predictions and original_predictions == perturbed_predictions


@pytest.mark.parametrize("weeks_before", [3, 40])
@pytest.mark.parametrize(
    "pattern", [[5], [0, 0, 0, 0, 0, 0, 70], [30, -400, 900, 2, 1e12, 0]]
)
def test_forecasts_stay_in_range_on_constant_weekly_and_volatile_series(
    spark, weeks_before, pattern
):
    rows = [
        {"location": "a", "date": forecasts.DEFAULT_SPLIT_DATE + timedelta(day)}
        | dict.fromkeys(("new_cases", "new_deaths"), pattern[day % len(pattern)])
        for day in range(-7 * weeks_before, 14)
    ]
    observations_df = make_observations_df(spark, rows)
    predicted = table(forecasts.death_forecasts(observations_df)).predicted
    probability = table(forecasts.surge_warnings(observations_df)).probability
    assert len(predicted) == len(probability) == 2
    assert predicted.between(0, math.inf, inclusive="left").all()
    assert probability.between(0, 1).all()


def test_nowcast_learns_revision_pattern_and_imputes_unreported_day(spark):
    as_of_date = date(2021, 6, 1)
    reporting_patterns = [
        ("revised", 1, 499),
        ("revised", 5, 999),
        ("slow", 5, 70),
        (None, 1, 3),
    ]
    rows = [
        {"location": location, "date": day, "new_cases": cases}
        | {"loaded_at": datetime.combine(day + timedelta(delay), time(5))}
        for day in (as_of_date - timedelta(age_days) for age_days in range(1, 90))
        for location, delay, cases in reporting_patterns
    ]
    nowcast_pdf = table(
        nowcast(make_observations_df(spark, rows), as_of=as_of_date)
    ).set_index(["location", "age_days"])
    assert len(nowcast_pdf) == 2 * 27
    assert (nowcast_pdf.reported["revised", 2], nowcast_pdf.reported["revised", 5]) == (
        499,
        999,
    )
    assert nowcast_pdf.expected["revised"].tolist() == pytest.approx(
        [999] * 27, rel=0.01
    )
    assert (nowcast_pdf.status["slow", 2], nowcast_pdf.expected["slow", 2]) == (
        "awaited",
        70,
    )


def test_nowcast_prediction_intervals_cover_final_counts(spark, data_dir):
    observations_df = load(spark, data_dir, "observations")
    nowcast_pdf = pd.concat(
        table(nowcast(observations_df, date(2021, month, 1))) for month in (6, 7, 8, 9)
    )
    final_pdf = query_daily_data(
        data_dir, "SELECT location, date, new_cases AS final FROM days"
    )
    final_pdf = final_pdf[final_pdf.final >= 0]
    joined_pdf = nowcast_pdf.merge(final_pdf)
    assert (nowcast_pdf.low <= nowcast_pdf.expected).all() and (
        nowcast_pdf.expected <= nowcast_pdf.high
    ).all()
    coverage = (
        joined_pdf.final.between(joined_pdf.low, joined_pdf.high)
        .groupby(joined_pdf.status)
        .mean()
    )
    assert coverage["reported"] > 0.9 and coverage["awaited"] > 0.8
    assert collect_rows(estimates.nowcast_recent_cases(spark, data_dir))


def test_nowcast_includes_rows_loaded_after_latest_observation_date(spark):
    loads = [(9, 10, 5), (9, 20, 8), (8, 20, 3)]
    rows = [
        {"location": "Alba", "date": date(2021, 1, day), "new_cases": cases}
        | {"loaded_at": datetime(2021, 1, load_day)}
        for day, load_day, cases in loads
    ]
    nowcast_df = nowcast(make_observations_df(spark, rows), max_silence=1)
    assert collect_tuples(nowcast_df, "age_days", "reported") == [
        (10, None),
        (11, 8),
        (12, 3),
    ]


def test_nowcast_beats_unadjusted_provisional_counts(spark, data_dir):
    provisional_df = load(spark, data_dir, "provisional_counts")
    final_pdf = table(get_latest_observations(provisional_df, ["new_cases"])).query(
        "new_cases >= 0"
    )
    dates = sorted(final_pdf.date)
    nowcast_pdf = pd.concat(
        table(nowcast(provisional_df, dates[len(dates) * n // 10])) for n in (5, 7)
    )
    joined_pdf = nowcast_pdf.query("status == 'reported' and reported >= 0").merge(
        final_pdf
    )
    errors = (
        joined_pdf[["expected", "reported"]]
        .sub(joined_pdf.new_cases, axis=0)
        .abs()
        .sum()
    )
    assert errors["expected"] < 0.8 * errors["reported"]
    assert joined_pdf.new_cases.between(joined_pdf.low, joined_pdf.high).mean() > 0.85


@pytest.mark.parametrize("weeks_to_learn_from", [1, 4])
def test_forecasts_learn_from_small_training_sets(spark, weeks_to_learn_from):
    start_date = forecasts.DEFAULT_SPLIT_DATE - timedelta(weeks=3 + weeks_to_learn_from)
    rows = [
        {"location": "Alba", "date": start_date + timedelta(day)}
        | dict.fromkeys(["new_cases", "new_deaths"], 10 * 2 ** (day // 7))
        for day in range(7 * (4 + weeks_to_learn_from))
    ]
    [forecast] = collect_rows(
        forecasts.death_forecasts(make_observations_df(spark, rows))
    )
    [warning] = collect_rows(
        forecasts.surge_warnings(make_observations_df(spark, rows))
    )
    assert forecast["predicted"] == pytest.approx(forecast["deaths"], rel=0.05)
    assert warning["probability"] > 0.6


def test_smoothing_does_not_use_python_udfs(spark, data_dir):
    plan = get_physical_plan(estimates.smoothed_case_trend(spark, data_dir))
    assert "Arrow" not in plan and "Python" not in plan
