"""Build the rate report. All transformations are row-wise, so batch and streaming results match."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from caseledger.defaults import REPORT_CUTOFF
from caseledger.functions import rates
from caseledger.schemas import REPORT_FIELDS

# Fields interpreted as a cohort's percentage of the population. median_age is in years, but the
# report's established definition treats it as a percentage too.
COHORTS = ("median_age", "aged_65_older", "aged_70_older")

MORTALITY_INPUTS = ("total_deaths", "total_cases")
VACCINATION_INPUTS = ("people_vaccinated", "population", "total_deaths")
RATE_INPUTS = ("total_cases", "total_deaths", "people_vaccinated", "population")


def living() -> Column:
    """Return the living population expression for an observation row."""
    return rates.living_population(col("population"), col("total_deaths"))


def mortality_rate() -> Column:
    """Return the mortality rate expression for an observation row."""
    return rates.mortality_rate(col("total_deaths"), col("total_cases"))


def vaccination_rate() -> Column:
    """Return the vaccination rate expression for an observation row."""
    return rates.vaccination_rate(col("people_vaccinated"), living())


def filter_since(observations: DataFrame, cutoff: date = REPORT_CUTOFF) -> DataFrame:
    """Keep rows dated on or after the cutoff; rows with a null date are dropped."""
    return observations.filter(col("date") >= lit(cutoff))


def with_rates(observations: DataFrame) -> DataFrame:
    """Add the living population, both rates, and each cohort's size and death percentage."""
    derived_cols = {
        "living": living(),
        "mortality_rate": mortality_rate(),
        "vaccination_rate": vaccination_rate(),
    }
    for cohort in COHORTS:
        cohort_size = rates.cohort_size(col(cohort), derived_cols["living"])
        derived_cols[f"people_{cohort}"] = cohort_size
        derived_cols[f"death_percentage_{cohort}"] = rates.cohort_death_percentage(
            col("total_deaths"), cohort_size
        )
    return observations.withColumns(derived_cols)


def select_report_columns(rates_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the columns in ``keep``, then the 15 report columns."""
    return rates_df.select(*keep, *REPORT_FIELDS)


def rate_report(
    observations: DataFrame, cutoff: date = REPORT_CUTOFF, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one report row per observation on or after the cutoff, without deduplicating."""
    return select_report_columns(with_rates(filter_since(observations, cutoff)), keep)


def cohort_sizes(observations: DataFrame, cutoff: date = REPORT_CUTOFF) -> DataFrame:
    """Return the living population and cohort sizes used to compute each report row."""
    size_cols = [f"people_{cohort}" for cohort in COHORTS]
    rates_df = with_rates(filter_since(observations, cutoff))
    return rates_df.select("obs_id", "location", "date", "living", *size_cols)
