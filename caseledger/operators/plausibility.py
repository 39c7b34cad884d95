"""Plausibility checks. The report does not clamp values, so implausible ones distort its rates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, when

from caseledger.functions.numbers import finite_or_null
from caseledger.schemas import MEASURES

# Maps each rule name to a Spark SQL predicate that is true when an observation violates it.
RULES = {
    "negative_total": "least(total_cases, total_deaths, total_tests, total_vaccinations) < 0",
    "no_population": "population <= 0",
    "deaths_above_cases": "total_deaths > total_cases",
    "deaths_above_population": "total_deaths > population",
    "vaccinated_above_population": "people_vaccinated > population",
    "vaccinated_above_doses": "people_vaccinated > total_vaccinations",
    "fully_above_vaccinated": "people_fully_vaccinated > people_vaccinated",
    "intensive_care_above_hospital": "icu_patients > hosp_patients",
    "older_cohort_larger": "aged_70_older > aged_65_older",
    "share_above_100": "greatest(aged_65_older, aged_70_older, stringency_index) > 100",
    "dated_after_its_load": "datediff(date, CAST(loaded_at AS DATE)) > 1",
}


def audit_plausibility(
    observations: DataFrame, rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Return the violation count, date range and latest ``obs_id`` per location and violated rule.

    Null and non-finite values never violate a rule. Rows with a null location form their own group.
    """
    violations = [when(expr(condition), name) for name, condition in rules.items()]
    return (
        observations.withColumns({name: finite_or_null(col(name)) for name in MEASURES})
        .select("obs_id", "location", "date", explode(array(*violations)).alias("rule"))
        .dropna(subset="rule")
        .groupBy("location", "rule")
        .agg(
            count("*").alias("loads"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.max("obs_id").alias("last_obs_id"),
        )
    )
