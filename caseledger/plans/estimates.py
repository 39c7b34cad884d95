"""Plans for approximate aggregation, curve fitting, clustering and forecasting."""

from pyspark.sql import DataFrame, SparkSession

from caseledger.models import curves, forecasts, regressions
from caseledger.models.clusters import cluster_profiles
from caseledger.models.nowcast import nowcast
from caseledger.models.peers import nearest_peers
from caseledger.models.profiles import location_profiles
from caseledger.operators import sketches
from caseledger.operators.report import filter_since
from caseledger.sources.dataset import load
from caseledger.workspace import materialize


def approx_distinct_location_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct location-days loaded per month, year and overall from monthly sketches."""
    summaries = sketches.monthly_load_summaries(load(spark, data_dir, "observations"))
    return sketches.distinct_by_period(materialize(summaries, "monthly-summaries"))


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the report's mortality and vaccination rates by continent and year."""
    return sketches.rate_quantiles(filter_since(load(spark, data_dir, "observations")))


def approx_hot_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: locations that account for at least 2% of a year's change events."""
    return sketches.hot_locations(load(spark, data_dir, "row_changes"))


def smoothed_case_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's smoothed daily case level and a one-week projection."""
    return curves.smoothed_trend(load(spark, data_dir, "observations"))


def monotone_total_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make cumulative case totals non-decreasing with the smallest possible adjustment."""
    return curves.repair_totals(load(spark, data_dir, "observations"))


def vaccination_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid (plateau, growth rate and midpoint) to each location's vaccination rates."""
    return curves.vaccination_curves(load(spark, data_dir, "observations"))


def peer_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each location's five nearest neighbors by age, wealth and life expectancy."""
    return nearest_peers(location_profiles(load(spark, data_dir, "observations")))


def location_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into four clusters by age, wealth and life expectancy."""
    return cluster_profiles(location_profiles(load(spark, data_dir, "observations")))


def mortality_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the mortality rate on age, wealth, health and hospital capacity."""
    return regressions.mortality_coefficients(
        filter_since(load(spark, data_dir, "observations"))
    )


def weekly_death_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-week-ahead death forecasts and actual deaths for the holdout weeks."""
    return forecasts.death_forecasts(load(spark, data_dir, "observations"))


def case_surge_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case surge probabilities and actual outcomes for the holdout weeks."""
    return forecasts.surge_warnings(load(spark, data_dir, "observations"))


def impute_age_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's share of people aged 65 or older, imputing missing values."""
    return regressions.impute_age_share(load(spark, data_dir, "observations"))


def nowcast_recent_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate final values for provisional and pending case counts from the last four weeks."""
    return nowcast(load(spark, data_dir, "observations"))
