"""Surveillance indicators. Those derived from the report's rates start at its cutoff date."""

from pyspark.sql import DataFrame, SparkSession

from caseledger.operators import indicators, transmission, vaccination
from caseledger.operators.report import filter_since
from caseledger.sources.dataset import load


def latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-null mortality and vaccination rates for each location."""
    return indicators.latest_rates(filter_since(load(spark, data_dir, "observations")))


def vaccination_rate_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate sparse vaccination rates into a complete daily series."""
    return vaccination.interpolate_rates(
        filter_since(load(spark, data_dir, "observations"))
    )


def rolling_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-day rolling means of cases and deaths, and 14-day incidence per 100,000 people."""
    return indicators.rolling_incidence(load(spark, data_dir, "observations"))


def weekly_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cases, deaths, case growth, peak hospitalizations and test positivity."""
    return indicators.weekly_indicators(load(spark, data_dir, "observations"))


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly cases and deaths by location, by continent and overall."""
    return indicators.monthly_rollup(
        filter_since(load(spark, data_dir, "observations"))
    )


def continent_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pooled rates by continent and day, forward-filling locations that did not report."""
    return indicators.continent_daily_rates(
        filter_since(load(spark, data_dir, "observations"))
    )


def top_mortality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten locations with the highest mortality rate at the end of each month."""
    return indicators.top_mortality(filter_since(load(spark, data_dir, "observations")))


def vaccination_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each location first reached 10%, 25%, 50% and 70% coverage, and the days taken."""
    return vaccination.find_milestones(
        filter_since(load(spark, data_dir, "observations"))
    )


def outbreak_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect waves of sustained high incidence per location, with their peaks, cases and deaths."""
    return indicators.outbreak_waves(load(spark, data_dir, "observations"))


def case_death_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag in days from cases to deaths for each location."""
    return indicators.case_death_lag(load(spark, data_dir, "observations"))


def fatality_by_vaccination_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deaths per 100 cases by vaccination rate band, counting deaths 14 days later."""
    return vaccination.fatality_by_band(
        filter_since(load(spark, data_dir, "observations"))
    )


def hospital_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hospital bed occupancy by location and month."""
    return indicators.hospital_pressure(load(spark, data_dir, "observations"))


def spread_batched_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily cases, distributing weekly and delayed reports across the days they cover."""
    return transmission.spread_batches(load(spark, data_dir, "observations"))


def reproduction_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the reproduction number for each location and day from case counts."""
    return transmission.reproduction_numbers(load(spark, data_dir, "observations"))


def policy_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly case growth before and three weeks after each sharp change in restrictions."""
    return transmission.policy_responses(load(spark, data_dir, "observations"))
