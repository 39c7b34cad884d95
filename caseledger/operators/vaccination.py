"""Vaccination progress and impact, from the latest loaded observation per location and date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    floor,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from caseledger.functions.numbers import percent
from caseledger.operators import report
from caseledger.operators.series import (
    location_date_window,
    date_range_window,
    get_latest_observations,
)


def daily_vaccination_rates(
    observations: DataFrame, fields: Sequence[str] = ()
) -> DataFrame:
    """Return ``vaccination_rate`` (null if unknown) and ``fields`` per location and date."""
    latest = get_latest_observations(
        observations, [*report.VACCINATION_INPUTS, *fields]
    )
    rate = report.vaccination_rate().alias("vaccination_rate")
    return latest.select("location", "date", rate, *fields)


def interpolate_rates(observations: DataFrame) -> DataFrame:
    """Linearly interpolate daily rates between each location's first and last known rate."""
    rate = col("vaccination_rate")
    step = col("step")
    days_to_next = coalesce(
        datediff(lead("date").over(location_date_window()), "date"), lit(1)
    )
    interpolated = rate + (col("next_rate") - rate) * step / col("stretch")
    return (
        daily_vaccination_rates(observations)
        .filter(rate.isNotNull())
        .withColumns(
            {
                "stretch": days_to_next,
                "next_rate": lead(rate).over(location_date_window()),
            }
        )
        .withColumn("step", explode(sequence(lit(0), col("stretch") - 1)))
        .select(
            "location",
            date_add("date", step).alias("date"),
            when(step == 0, rate).otherwise(interpolated).alias("vaccination_rate"),
            (step > 0).alias("is_filled"),
        )
    )


def find_milestones(
    observations: DataFrame, levels: Sequence[int] = (10, 25, 50, 70)
) -> DataFrame:
    """Find the first date, if any, that each location with vaccinations reached each level."""
    rate = col("vaccination_rate")
    day = col("date")
    milestones = [
        struct(
            lit(level).alias("milestone"),
            F.min(when(rate >= level, day)).alias("reached_on"),
        )
        for level in levels
    ]
    days_taken = datediff("reached_on", "started_on").alias("days_taken")
    return (
        daily_vaccination_rates(observations)
        .filter(rate > 0)
        .groupBy("location")
        .agg(F.min(day).alias("started_on"), array(*milestones).alias("reached"))
        .select("location", "started_on", inline("reached"))
        .select("location", "milestone", "started_on", "reached_on", days_taken)
    )


def fatality_by_band(
    observations: DataFrame, lag_days: int = 14, band_width: int = 10
) -> DataFrame:
    """Compute deaths ``lag_days`` later per 100 cases, grouped by the day's vaccination rate band.

    The top band also includes rates of 100 and above.
    """
    rate = col("vaccination_rate")
    band = (floor(least(rate, lit(100 - band_width)) / band_width) * band_width).cast(
        "int"
    )
    return (
        daily_vaccination_rates(observations, ["new_cases", "new_deaths"])
        .withColumn(
            "later_deaths",
            F.max("new_deaths").over(date_range_window(lag_days, lag_days)),
        )
        .filter(rate >= 0)
        .dropna(subset=["new_cases", "later_deaths"])
        .groupBy(band.alias("band"))
        .agg(
            count("*").alias("location_days"),
            count_distinct("location").alias("locations"),
            F.sum("new_cases").alias("cases"),
            F.sum("later_deaths").alias("later_deaths"),
        )
        .withColumn("deaths_per_100_cases", percent(col("later_deaths"), col("cases")))
    )
