"""Metrics for the rate report.

Results are not rounded or clamped. A null operand or zero divisor yields null, and NaN propagates.
"""

from pyspark.sql import Column

from caseledger.functions.numbers import percent


def mortality_rate(deaths: Column, cases: Column) -> Column:
    """Return deaths as a percentage of confirmed cases."""
    return percent(deaths, cases)


def living_population(population: Column, deaths: Column) -> Column:
    """Return the population minus cumulative reported deaths."""
    return population - deaths


def vaccination_rate(vaccinated: Column, living: Column) -> Column:
    """Return the vaccinated count as a percentage of the living population."""
    return percent(vaccinated, living)


def cohort_size(cohort_pct: Column, living: Column) -> Column:
    """Return the size of a cohort making up ``cohort_pct`` percent of the living population."""
    return cohort_pct / 100 * living


def cohort_death_percentage(deaths: Column, cohort: Column) -> Column:
    """Return all-age deaths as a percentage of cohort size; not an age-specific death rate."""
    return percent(deaths, cohort)
