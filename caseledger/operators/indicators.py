"""Surveillance indicators computed from each location's latest observations.

Every operator first deduplicates its input to the last-loaded observation per location and date.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    covar_pop,
    date_format,
    date_sub,
    datediff,
    desc,
    explode,
    grouping,
    inline,
    lag,
    last,
    max_by,
    min_by,
    posexplode,
    row_number,
    size,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from caseledger.functions.dates import month_start
from caseledger.functions.numbers import zero_if_null, percent, positive_or_null
from caseledger.operators import report, reversible_sums
from caseledger.operators.series import (
    location_date_window,
    group_by_week,
    date_range_window,
    get_latest_observations,
)

_COUNT_COLUMNS = ("new_cases", "new_deaths")


def _month() -> Column:
    return month_start(col("date")).alias("month")


def latest_rates(observations: DataFrame) -> DataFrame:
    """Return each location's latest non-null mortality and vaccination rates, with their dates."""
    rates = {
        "mortality": report.mortality_rate(),
        "vaccination": report.vaccination_rate(),
    }
    agg_exprs = []
    for name, rate in rates.items():
        rate_date = when(rate.isNotNull(), col("date"))
        agg_exprs.append(F.max(rate_date).alias(f"{name}_date"))
        agg_exprs.append(max_by(rate, rate_date).alias(f"{name}_rate"))
    daily_df = get_latest_observations(observations, report.RATE_INPUTS)
    return daily_df.groupBy("location").agg(
        F.max("date").alias("last_date"), *agg_exprs
    )


def monthly_documents(observations: DataFrame) -> DataFrame:
    """Build one document per location and month, with an array of daily rates (at most 31)."""
    daily_rates = struct(
        "date",
        report.mortality_rate().alias("mortality_rate"),
        report.vaccination_rate().alias("vaccination_rate"),
    )
    monthly_df = (
        get_latest_observations(observations, report.RATE_INPUTS)
        .groupBy("location", _month())
        .agg(sort_array(collect_list(daily_rates)).alias("days"))
    )
    return monthly_df.select(
        concat_ws("|", "location", date_format("month", "yyyy-MM")).alias("doc_id"),
        "location",
        "month",
        size("days").alias("day_count"),
        "days",
    )


def rolling_incidence(observations: DataFrame) -> DataFrame:
    """Compute 7-day rolling means of cases and deaths, and 14-day incidence per 100,000 people."""
    window_7d = date_range_window(-6, 0)
    window_14d = date_range_window(-13, 0)
    incidence = (
        F.sum("new_cases").over(window_14d)
        / positive_or_null(col("population"))
        * 100_000
    )
    return get_latest_observations(
        observations, [*_COUNT_COLUMNS, "population"]
    ).select(
        "location",
        "date",
        avg("new_cases").over(window_7d).alias("cases_avg_7d"),
        avg("new_deaths").over(window_7d).alias("deaths_avg_7d"),
        count("new_cases").over(window_14d).cast("int").alias("days_reported_14d"),
        incidence.alias("incidence_14d"),
    )


def weekly_indicators(observations: DataFrame) -> DataFrame:
    """Aggregate cases, deaths, growth, hospital peaks and test positivity by location and week."""
    cases = col("new_cases")
    tests = col("new_tests")
    cases_with_tests = F.sum(when(tests.isNotNull(), cases))
    tests_with_cases = F.sum(when(cases.isNotNull(), tests))
    daily_df = get_latest_observations(
        observations, [*_COUNT_COLUMNS, "new_tests", "hosp_patients", "icu_patients"]
    )
    prev_week_window = date_range_window(-7, -7, "week_start")
    weekly_df = group_by_week(daily_df).agg(
        count("*").cast("int").alias("days"),
        F.sum(cases).alias("cases"),
        F.sum("new_deaths").alias("deaths"),
        F.max("hosp_patients").alias("peak_hospital"),
        F.max("icu_patients").alias("peak_icu"),
        percent(cases_with_tests, positive_or_null(tests_with_cases)).alias(
            "positivity"
        ),
    )
    return weekly_df.select(
        "location",
        "week_start",
        "days",
        "cases",
        "deaths",
        (col("cases") / positive_or_null(F.max("cases").over(prev_week_window))).alias(
            "case_ratio"
        ),
        "peak_hospital",
        "peak_icu",
        "positivity",
    )


def hospital_pressure(
    observations: DataFrame, occupancy_threshold: float = 10
) -> DataFrame:
    """Summarise hospital bed occupancy, as a percentage of all beds, by location and month.

    Each day's bed count is derived from the last positive population and beds-per-thousand values.
    ``strained_days`` counts the days with an occupancy of at least ``occupancy_threshold`` percent.
    """

    def forward_fill_positive(measure: str) -> Column:
        return last(positive_or_null(col(measure)), ignorenulls=True).over(
            location_date_window()
        )

    occupancy = col("occupancy")
    beds = (
        forward_fill_positive("hospital_beds_per_thousand")
        * forward_fill_positive("population")
        / 1000
    )
    return (
        get_latest_observations(
            observations, ["hosp_patients", "hospital_beds_per_thousand", "population"]
        )
        .withColumn("occupancy", percent(col("hosp_patients"), beds))
        .filter(occupancy >= 0)
        .groupBy("location", _month())
        .agg(
            count("*").cast("int").alias("days"),
            count_if(occupancy >= occupancy_threshold)
            .cast("int")
            .alias("strained_days"),
            avg(occupancy).alias("mean_occupancy"),
            F.max(occupancy).alias("peak_occupancy"),
            min_by("date", struct(-occupancy, "date")).alias("peak_date"),
        )
    )


def monthly_rollup(observations: DataFrame) -> DataFrame:
    """Roll up monthly cases and deaths to the ``location``, ``continent`` and ``all`` levels."""
    monthly_df = (
        get_latest_observations(observations, ["continent", *_COUNT_COLUMNS])
        .groupBy(_month(), "continent", "location")
        .agg(
            count("*").alias("days"),
            *(zero_if_null(F.sum(name)).alias(name) for name in _COUNT_COLUMNS),
        )
    )
    group_cols = ["month", "continent", "location"]
    level = (
        when(grouping("continent") == 1, "all")
        .when(grouping("location") == 1, "continent")
        .otherwise("location")
    )
    rollup_df = monthly_df.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(
        level.alias("level"),
        count_distinct("location").alias("locations"),
        F.sum("days").alias("days"),
        F.sum("new_cases").alias("cases"),
        F.sum("new_deaths").alias("deaths"),
    )
    fatality_rate = percent(col("deaths"), col("cases")).alias("deaths_per_100_cases")
    return rollup_df.select(
        "month",
        "level",
        "continent",
        "location",
        "locations",
        "days",
        "cases",
        "deaths",
        fatality_rate,
    )


def continent_daily_rates(observations: DataFrame) -> DataFrame:
    """Compute pooled rates per continent and date, carrying forward each location's latest values.

    To avoid copying each location to every later date, each report emits deltas that add its values
    and retract the previous ones. A running sum of the deltas gives the totals.
    """
    required_cols = ["total_cases", "total_deaths", "population"]
    measures = [*required_cols, "people_vaccinated"]
    location_window = Window.partitionBy("continent", "location").orderBy("date")
    filled_vaccinated = zero_if_null(
        last("people_vaccinated", ignorenulls=True).over(location_window)
    )
    measure_struct = struct(*measures)
    versions_df = (
        get_latest_observations(observations, ["continent", *measures])
        .dropna(subset=["continent", *required_cols])
        .withColumn("people_vaccinated", filled_vaccinated)
        .withColumn(
            "versions", array(lag(measure_struct).over(location_window), measure_struct)
        )
        .select("continent", "date", posexplode("versions").alias("is_new", "figures"))
        .dropna(subset="figures")
    )
    measure_exprs = {name: col("figures")[name] for name in measures}
    group_cols = ["continent", "date"]
    sum_cols = reversible_sums.partial_sum_types(measures)
    deltas_df = reversible_sums.to_sum_deltas(
        versions_df, group_cols, measure_exprs, 2 * col("is_new") - 1
    )

    # Every date has a delta at scale 0, so that row is used to emit the running sums of all scales.
    running_window = Window.partitionBy("continent", "scale").orderBy("date")
    matches_scale = col("step_scale") == col("scale")
    return (
        deltas_df.groupBy(*group_cols, col("scale").alias("step_scale"))
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .withColumn(
            "scales", collect_set("step_scale").over(Window.partitionBy("continent"))
        )
        .withColumn("scale", explode("scales"))
        .withColumns(
            {
                name: F.sum(when(matches_scale, col(name))).over(running_window)
                for name in sum_cols
            }
        )
        .filter(col("step_scale") == 0)
        .groupBy(*group_cols)
        .agg(
            F.sum("row_count").alias("locations"), *map(reversible_sums.total, measures)
        )
        .select(
            "continent",
            "date",
            "locations",
            *measures,
            report.mortality_rate().alias("mortality_rate"),
            report.vaccination_rate().alias("vaccination_rate"),
        )
    )


def top_mortality(
    observations: DataFrame, top: int = 10, min_cases: float = 1000
) -> DataFrame:
    """Return each month's ``top`` locations by mortality rate on their last qualifying date."""
    rank_window = Window.partitionBy("month").orderBy(
        desc("mortality_rate"), "location"
    )
    return (
        get_latest_observations(observations, report.MORTALITY_INPUTS)
        .filter((col("total_cases") >= min_cases) & col("total_deaths").isNotNull())
        .groupBy(_month(), "location")
        .agg(
            F.max("date").alias("date"),
            max_by(report.mortality_rate(), "date").alias("mortality_rate"),
        )
        .withColumn("rank_no", row_number().over(rank_window))
        .select("month", "rank_no", "location", "date", "mortality_rate")
        # Spark also applies this limit before the shuffle, so no task ranks a whole month.
        .filter(col("rank_no") <= top)
    )


def outbreak_waves(
    observations: DataFrame, people_per_case: int = 1000, min_days: int = 7
) -> DataFrame:
    """Find runs of consecutive days with a 7-day incidence of at least 1 in ``people_per_case``."""
    week_cases = col("week_cases")
    population = col("population")
    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    run_id = date_sub("date", row_number().over(location_date_window()))
    return (
        get_latest_observations(observations, [*_COUNT_COLUMNS, "population"])
        .withColumn(
            "week_cases",
            zero_if_null(F.sum("new_cases").over(date_range_window(-6, 0))),
        )
        .filter((population > 0) & (week_cases * people_per_case >= population))
        .withColumn("run", run_id)
        .groupBy("location", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            min_by("date", struct(-week_cases, "date")).alias("peak_date"),
            F.max(week_cases).alias("peak_week_cases"),
            zero_if_null(F.sum("new_cases")).alias("cases"),
            zero_if_null(F.sum("new_deaths")).alias("deaths"),
        )
        .filter(datediff("end_date", "start_date") + 1 >= min_days)
        .drop("run")
    )


def case_death_lag(
    observations: DataFrame, max_lag: int = 28, min_pairs: int = 30
) -> DataFrame:
    """Find the lag in days that maximises the correlation of cases and deaths for each location."""
    death_record = struct(
        col("date").alias("death_date"), col("new_deaths").alias("deaths")
    )
    death_records = collect_list(when(col("new_deaths").isNotNull(), death_record))
    stddev_product = stddev_pop("new_cases") * stddev_pop("deaths")
    both_vary = (F.min("new_cases") < F.max("new_cases")) & (
        F.min("deaths") < F.max("deaths")
    )
    correlations_df = (
        get_latest_observations(observations, _COUNT_COLUMNS)
        .withColumn("upcoming", death_records.over(date_range_window(0, max_lag)))
        .dropna(subset="new_cases")
        .select("location", "date", "new_cases", inline("upcoming"))
        .groupBy("location", datediff("death_date", "date").alias("lag_days"))
        .agg(
            try_divide(covar_pop("new_cases", "deaths"), stddev_product).alias(
                "correlation"
            ),
            count("*").alias("pairs"),
            both_vary.alias("both_vary"),
        )
        .filter(col("both_vary") & (col("pairs") >= min_pairs))
    )
    sort_key = struct(F.round("correlation", 9), -col("lag_days"))
    best_lag = max_by(struct("lag_days", "correlation", "pairs"), sort_key)
    return (
        correlations_df.groupBy("location")
        .agg(best_lag.alias("best"))
        .select("location", "best.*")
    )
