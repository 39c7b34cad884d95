"""Data quality checks for the completeness and consistency of loaded observations."""

from pyspark.sql import DataFrame, SparkSession

from caseledger.operators import quality
from caseledger.operators.plausibility import audit_plausibility
from caseledger.sources.dataset import load


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and value range of all 51 measures by year."""
    return quality.measure_profile(load(spark, data_dir, "observations"))


def observation_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeated (location, date) keys, distinguishing exact duplicates from revisions."""
    return quality.find_revisions(load(spark, data_dir, "observations"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a location reported no case count."""
    return quality.find_reporting_gaps(load(spark, data_dir, "observations"))


def cumulative_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates where a cumulative total decreases or is inconsistent with the daily count."""
    return quality.audit_cumulative_totals(load(spark, data_dir, "observations"))


def per_capita_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-capita rates that are inconsistent with the underlying count and population."""
    return quality.audit_per_capita(load(spark, data_dir, "observations"))


def plausibility_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize plausibility rule violations per location, such as more deaths than cases."""
    return audit_plausibility(load(spark, data_dir, "observations"))


def reporting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay from observation date to first load, by location and month."""
    return quality.reporting_delays(load(spark, data_dir, "observations"))


def location_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of the same location and map each to its canonical name."""
    return quality.find_name_variants(load(spark, data_dir, "observations"))


def case_spike_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case count outliers within a centered rolling window, e.g. backlogs or corrections."""
    return quality.find_case_spikes(load(spark, data_dir, "observations"))
