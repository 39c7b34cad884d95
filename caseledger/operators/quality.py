"""Data quality checks for the completeness and consistency of observations."""

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    collect_list,
    count_if,
    date_add,
    date_sub,
    datediff,
    expr,
    get,
    greatest,
    inline,
    lag,
    last,
    lit,
    max_by,
    min_by,
    pandas_udf,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    year,
)

from caseledger.functions.dates import month_start
from caseledger.functions.evaluation import evaluate_once
from caseledger.functions.numbers import (
    finite_or_null,
    is_finite,
    median_of_sorted,
    positive_or_null,
)
from caseledger.operators.series import (
    location_date_window,
    date_range_window,
    get_latest_observations,
    drop_null_keys,
)
from caseledger.operators.skew import salted_lookup
from caseledger.schemas import MEASURES, OBSERVATION_FIELDS, STRING
from caseledger.workspace import materialize

CUMULATIVE_MEASURES = ("cases", "deaths", "tests", "vaccinations")

# Maps each per-capita column suffix to its population scale factor.
PER_CAPITA_SCALES = {
    "_per_hundred": 100,
    "_per_thousand": 1_000,
    "_per_million": 1_000_000,
}


def measure_profile(observations: DataFrame) -> DataFrame:
    """Profile each measure by year: null, non-finite and negative counts, and finite range."""
    raw_value = col("raw")
    finite_value = finite_or_null(raw_value)
    with_year_df = observations.withColumn("year", year("date"))
    stats_df = (
        with_year_df.select(
            "year", posexplode(array(*MEASURES)).alias("measure_no", "raw")
        )
        .groupBy("year", "measure_no")
        .agg(
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(raw_value)).alias("nulls"),
            (F.count(raw_value) - F.count(finite_value)).alias("non_finite"),
            count_if(finite_value < 0).alias("negatives"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            avg(finite_value).alias("mean_value"),
        )
    )
    coverage_df = _count_locations_per_measure(with_year_df).toDF(
        "same_year", "same_measure", "locations"
    )
    join_condition = expr("year <=> same_year AND measure_no = same_measure")
    measure = get(lit(list(MEASURES)), "measure_no").alias("measure")
    return stats_df.join(coverage_df, join_condition).select(
        "year", measure, *stats_df.columns[2:], "locations"
    )


def _count_locations_per_measure(df: DataFrame) -> DataFrame:
    """Count the locations with a finite value for each ``year`` and measure.

    Measures are exploded after the shuffle, so it moves one row per location instead of 51.
    """
    has_values = array(*(bool_or(is_finite(col(name))) for name in MEASURES))
    return (
        df.groupBy("year", "location")
        .agg(has_values.alias("has_values"))
        .select(
            "year",
            "location",
            posexplode("has_values").alias("measure_no", "has_value"),
        )
        .groupBy("year", "measure_no")
        .agg(F.count(when(col("has_value"), col("location"))))
    )


def _content_hash() -> Column:
    """Return a 128-bit hash of an observation's content, to avoid shuffling all 56 fields."""
    # xxhash64 skips nulls, so include a null indicator for each field.
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in OBSERVATION_FIELDS)
    return struct(*(expr(f"xxhash64({seed}, {hash_args})") for seed in (1, 2)))


def find_revisions(observations: DataFrame) -> DataFrame:
    """Find (location, date) keys loaded more than once and count their distinct versions.

    A single version means exact duplicates. The first and last loads show the change in case count.
    """
    boundary_fields = [
        (boundary, field)
        for field in ("new_cases", "loaded_at")
        for boundary in ("first", "last")
    ]
    agg_funcs = {"first": min_by, "last": max_by}
    versions_df = (
        drop_null_keys(observations)
        .withColumn("content", evaluate_once(_content_hash()))
        .groupBy("location", "date", "content")
        .agg(
            F.count("*").alias("deliveries"),
            F.min("obs_id").alias("first_id"),
            F.max("obs_id").alias("last_id"),
            *(
                agg_funcs[boundary](field, "obs_id").alias(f"{boundary}_{field}")
                for boundary, field in boundary_fields
            ),
        )
    )
    daily_df = versions_df.groupBy("location", "date").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count("*").alias("versions"),
        *(
            agg_funcs[boundary](f"{boundary}_{field}", f"{boundary}_id").alias(
                f"{boundary}_{field}"
            )
            for boundary, field in boundary_fields
        ),
    )
    return daily_df.where(col("deliveries") > 1)


def find_reporting_gaps(observations: DataFrame) -> DataFrame:
    """Find runs of days with no case count between two reports for a location.

    ``absent_days`` counts the days in a gap that have no observation at all.
    """
    daily_df = get_latest_observations(observations, ["new_cases"])
    reported_df = daily_df.withColumn(
        "day_no", row_number().over(location_date_window())
    ).dropna(subset="new_cases")
    previous_date = lag("date").over(location_date_window())
    gap_days = datediff("date", previous_date) - 1
    observed_days = col("day_no") - lag("day_no").over(location_date_window()) - 1
    return reported_df.select(
        "location",
        date_add(previous_date, 1).alias("gap_start"),
        date_sub("date", 1).alias("gap_end"),
        gap_days.alias("days"),
        (gap_days - observed_days).alias("absent_days"),
    ).where(col("days") > 0)


def audit_cumulative_totals(
    observations: DataFrame,
    measures: Sequence[str] = CUMULATIVE_MEASURES,
    tolerance: float = 0.5,
) -> DataFrame:
    """Flag each ``decrease`` in a cumulative total, or ``mismatch`` with the daily count."""
    preceding_window = location_date_window().rowsBetween(Window.unboundedPreceding, -1)

    def build_delta_struct(measure: str) -> Column:
        total = col(f"total_{measure}")
        return struct(
            lit(measure).alias("measure"),
            F.max(when(total.isNotNull(), col("date")))
            .over(preceding_window)
            .alias("previous_date"),
            (total - last(total, ignorenulls=True).over(preceding_window)).alias(
                "step"
            ),
            col(f"new_{measure}").alias("daily"),
        )

    delta = col("step")
    is_next_day = datediff("date", "previous_date") == 1
    is_mismatch = is_next_day & (F.abs(col("daily") - delta) > tolerance)
    fields = [
        f"{prefix}_{measure}" for measure in measures for prefix in ("total", "new")
    ]
    return (
        get_latest_observations(observations, fields)
        .withColumn("steps", array(*map(build_delta_struct, measures)))
        .select("location", "date", inline("steps"))
        .withColumn(
            "finding", when(delta < 0, "decrease").when(is_mismatch, "mismatch")
        )
        .dropna(subset="finding")
    )


def audit_per_capita(observations: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Find per-capita values that are inconsistent with their row's count and population.

    Values are published to two decimal places, so 0.01 is allowed on top of the relative tolerance.
    """
    per_capita_cols, count_cols, scale_factors = zip(
        *(
            (measure, measure.removesuffix(suffix), factor)
            for measure in MEASURES
            for suffix, factor in PER_CAPITA_SCALES.items()
            if measure.endswith(suffix) and measure.removesuffix(suffix) in MEASURES
        )
    )
    # Explode before checking to keep the generated code small enough for the JVM to compile.
    exploded_df = observations.withColumn(
        "counts", evaluate_once(array(*count_cols))
    ).select("*", posexplode(array(*per_capita_cols)).alias("measure_no", "reported"))
    count = get("counts", "measure_no")
    scale_factor = get(lit(list(scale_factors)), "measure_no")
    expected = (
        finite_or_null(count)
        / positive_or_null(finite_or_null(col("population")))
        * scale_factor
    )
    deviation = F.abs(finite_or_null(col("reported")) - expected)
    return exploded_df.where(deviation > F.abs(expected) * tolerance + 0.01).select(
        "obs_id",
        "location",
        "date",
        get(lit(list(per_capita_cols)), "measure_no").alias("measure"),
        "reported",
        expected.alias("expected"),
    )


def reporting_delays(observations: DataFrame, allowed_delay_days: int = 1) -> DataFrame:
    """Summarise the delay in days from observation date to first load, by location and month."""
    delay = col("delay")
    return (
        drop_null_keys(observations)
        .groupBy("location", "date")
        .agg(datediff(F.min("loaded_at").cast("date"), "date").alias("delay"))
        .groupBy("location", month_start(col("date")).alias("month"))
        .agg(
            F.count("*").alias("days"),
            count_if(delay > allowed_delay_days).alias("late_days"),
            F.median(delay).alias("median_delay"),
            F.max(delay).alias("longest_delay"),
        )
    )


def _normalise_names(names: pd.Series) -> pd.Series:
    return names.map(lambda name: unicodedata.normalize("NFC", name.strip(" ").lower()))


def find_name_variants(observations: DataFrame) -> DataFrame:
    """Find location spellings that differ only in case, surrounding spaces or Unicode form.

    Each maps to its group's most frequent spelling. Spark has no Unicode normalisation, so that
    step runs in a pandas UDF, once per distinct spelling.
    """
    spellings_df = (
        observations.where(col("location").isNotNull())
        .groupBy("location")
        .agg(F.count("*").alias("row_count"))
        .withColumn("folded", pandas_udf(_normalise_names, STRING)("location"))
    )
    spellings_df = materialize(spellings_df, "spellings")
    canonical_df = spellings_df.groupBy("folded").agg(
        min_by("location", struct(-col("row_count"), "location")).alias("canonical"),
        F.count("*").cast("int").alias("spellings"),
    )
    multi_spelling_df = canonical_df.where(col("spellings") > 1)
    variants_df = salted_lookup(
        spellings_df, multi_spelling_df, ["folded"], spread_by="location"
    )
    return variants_df.select("location", "canonical", "row_count", "spellings")


def find_case_spikes(
    observations: DataFrame,
    half_window_days: int = 14,
    min_days: int = 15,
    threshold: float = 6.0,
) -> DataFrame:
    """Find outliers in daily cases using a rolling median and median absolute deviation (MAD)."""
    window_cases = col("around")
    median = col("local_median")
    residual = col("new_cases") - median
    abs_deviations = sort_array(
        transform(window_cases, lambda cases: F.abs(cases - median))
    )
    return (
        get_latest_observations(observations, ["new_cases"])
        .dropna(subset="new_cases")
        .withColumn(
            "around",
            collect_list("new_cases").over(
                date_range_window(-half_window_days, half_window_days)
            ),
        )
        .where(size(window_cases) >= min_days)
        .withColumn("around", evaluate_once(sort_array(window_cases)))
        .withColumn("local_median", median_of_sorted(window_cases))
        # The score's divisor is at least 1, so drop small residuals before computing the MAD.
        .where(F.abs(residual) > threshold)
        .withColumn("deviations", evaluate_once(abs_deviations))
        .withColumn("spread", median_of_sorted(col("deviations")))
        .withColumn("score", residual / greatest("spread", lit(1.0)))
        .where(F.abs("score") > threshold)
        .drop("around", "deviations")
    )
