"""Per-location feature vectors of age, GDP per capita and life expectancy."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by

from caseledger.functions.numbers import finite_or_null
from caseledger.models.linear import standardise
from caseledger.workspace import materialize

FEATURES = ("median_age", "aged_65_older", "gdp_per_capita", "life_expectancy")


def location_profiles(observations: DataFrame) -> DataFrame:
    """Return standardised :data:`FEATURES` from each location's latest complete observation."""
    complete = observations.select(
        "obs_id",
        "location",
        *(finite_or_null(col(name)).alias(name) for name in FEATURES)
    ).dropna()
    latest = complete.groupBy("location").agg(
        *(max_by(name, "obs_id").alias(name) for name in FEATURES)
    )
    return standardise(materialize(latest, "profiles"), FEATURES)
