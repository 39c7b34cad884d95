"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    substring_index,
    xxhash64,
    year,
)

from caseledger.functions.numbers import is_finite
from caseledger.operators import report
from caseledger.operators.series import drop_null_keys

# 2^14 registers: about 8 KB per sketch and a standard error below one percent.
_HLL_BITS = 14


def monthly_load_summaries(observations: DataFrame) -> DataFrame:
    """Return the row count and HLL sketches of location-days and locations per load month."""
    month = substring_index(col("loaded_at").cast("date").cast("string"), "-", 2)
    location_day_hash = xxhash64("location", "date")
    return (
        drop_null_keys(observations)
        .groupBy(month.alias("month"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(location_day_hash, _HLL_BITS).alias("location_days"),
            hll_sketch_agg(xxhash64("location"), _HLL_BITS).alias("locations"),
        )
    )


def distinct_by_period(summaries: DataFrame) -> DataFrame:
    """Merge the monthly sketches to estimate distinct counts for each month, year and ``all``."""
    periods = array("month", substring_index("month", "-", 1), lit("all"))
    estimates = [
        hll_sketch_estimate(hll_union_agg(sketch_col)).alias(sketch_col)
        for sketch_col in ("location_days", "locations")
    ]
    by_period = summaries.withColumn("period", explode(periods)).groupBy("period")
    return by_period.agg(F.sum("row_count").alias("row_count"), *estimates)


def rate_quantiles(
    observations: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of the finite mortality and vaccination rates by continent and year."""
    rates = observations.select(
        "continent",
        year("date").alias("year"),
        report.mortality_rate().alias("mortality_rate"),
        report.vaccination_rate().alias("vaccination_rate"),
    )
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("rate", fractions, math.ceil(1 / rank_error))
    percentile_map = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        rates.unpivot(["continent", "year"], None, "measure", "rate")
        .filter(is_finite(col("rate")))
        .groupBy("continent", "year", "measure")
        .agg(count("*").alias("n"), estimates.alias("estimates"))
        .select("*", explode(percentile_map).alias("percentile", "estimate"))
        .select("continent", "year", "measure", "percentile", "n", "estimate")
    )


def hot_locations(changes: DataFrame, share: float = 0.02) -> DataFrame:
    """Find the locations that account for at least ``share`` of a year's change events.

    Locations below half of ``share`` are never returned. A frequent-items sketch tracking ``m``
    items has an error of at most ``3.5 / m`` of the row count. The sketch is sized to limit that
    error to a tenth of ``share``, and the threshold is midway between ``share / 2`` and ``share``.
    """
    top_k = math.ceil(2 / share)
    max_tracked = math.ceil(35 / share)
    location = coalesce("after.location", "before.location").alias("location")
    return (
        changes.select(year("ts").alias("year"), location)
        .dropna(subset="location")
        .groupBy("year")
        .agg(
            expr(f"approx_top_k(location, {top_k}, {max_tracked})").alias("frequent"),
            count("*").alias("year_rows"),
        )
        .select("year", inline("frequent").alias("location", "estimate"), "year_rows")
        .filter(col("estimate") >= col("year_rows") * (0.75 * share))
    )
