"""Nowcast recent case counts, adjusting for late-arriving reports and revisions.

A day's count is considered final ``horizon`` days after its date. Revision ratios between final
and earlier counts are estimated from finalized days and applied to the days still pending. For a
``reported`` day, the ratio is relative to its current count and depends on its age. For an
``awaited`` (not yet reported) day, it is relative to the trailing 7-day mean at the location's last
report and depends on the days since that report.

Ratios are estimated separately for ``steady`` weeks, which have no zero-count days. Otherwise the
zeros from locations that report weekly, or have few cases, would widen every prediction interval.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    element_at,
    exp,
    explode,
    get,
    greatest,
    lead,
    least,
    lit,
    log1p,
    max_by,
    percentile,
    posexplode,
    rint,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
)

from caseledger.functions.numbers import is_finite, zero_if_null
from caseledger.models.linear import clamp
from caseledger.operators.series import (
    location_date_window,
    date_range_window,
    drop_null_keys,
)
from caseledger.workspace import materialize

_MAX_LOG_RATIO = 20


def nowcast(
    observations: DataFrame,
    as_of: date | None = None,
    horizon: int = 28,
    coverage: float = 0.95,
    max_silence: int = 7,
) -> DataFrame:
    """Estimate each pending day's ``expected`` final count, with a ``low`` to ``high`` interval.

    Only loads up to ``as_of`` are used. It defaults to the latest load date, which includes all
    loads; pass an earlier date to backtest. A location with no report for over ``max_silence`` days
    is assumed to have stopped reporting. Negative counts are corrections and are left unchanged.
    """
    load_date = col("loaded_at").cast("date")
    is_valid = is_finite(col("new_cases")) & (load_date >= col("date"))
    valid_df = drop_null_keys(observations).filter(is_valid)
    if as_of is None:
        as_of = valid_df.agg(F.max(load_date)).first()[0]
    as_of_date = lit(as_of).cast("date")
    age = datediff(as_of_date, "date")

    histories = materialize(
        _build_revision_histories(valid_df.filter(load_date <= as_of_date), horizon),
        "report-histories",
    )
    ratios = _estimate_revision_ratios(
        histories.filter(age >= horizon), horizon, coverage, max_silence
    )
    recent_df = histories.filter(age < horizon + max_silence)
    pending_df = _get_pending_days(recent_df, as_of_date, max_silence).filter(
        age < horizon
    )
    basis = col("basis")

    def apply_ratio(ratio_col: str) -> Column:
        estimate = greatest((basis + 1) * coalesce(ratio_col, lit(1.0)) - 1, lit(0.0))
        return when(basis < 0, basis).otherwise(F.round(estimate, 2))

    # Safe to broadcast: two rows per age below the horizon, and two per reporting gap length.
    return pending_df.join(
        broadcast(ratios), ["status", "steady", "elapsed"], "left"
    ).select(
        "location",
        "date",
        age.alias("age_days"),
        "status",
        "reported",
        apply_ratio("mean").alias("expected"),
        least(apply_ratio("lower"), apply_ratio("mean")).alias("low"),
        greatest(apply_ratio("upper"), apply_ratio("mean")).alias("high"),
        zero_if_null(col("examples")).alias("examples"),
    )


def _build_revision_histories(observations: DataFrame, horizon: int) -> DataFrame:
    """Collect each location-day's counts by age up to the horizon, with trailing 7-day stats."""
    age = least(datediff(col("loaded_at").cast("date"), "date"), lit(horizon))
    week_window = date_range_window(-6, 0)
    non_negative_count = when(col("reported") >= 0, col("reported"))
    return (
        observations.groupBy("location", "date", age.alias("age"))
        .agg(max_by("new_cases", "obs_id").alias("cases"))
        .repartition("location")
        .groupBy("location", "date")
        .agg(sort_array(collect_list(struct("age", "cases"))).alias("versions"))
        .withColumn("reported", element_at("versions.cases", -1))
        .withColumn("level", avg(non_negative_count).over(week_window))
        .withColumn("steady", count_if(col("reported") == 0).over(week_window) == 0)
    )


def _build_revision_examples(finalized_df: DataFrame, horizon: int) -> DataFrame:
    """Return each version of a day's count, with the ``first`` and ``last`` age it was current."""
    versions = finalized_df.select(
        "*", posexplode("versions").alias("index", "version")
    )
    next_version_age = coalesce(get("versions.age", col("index") + 1), lit(horizon))
    return versions.select(
        lit("reported").alias("status"),
        "steady",
        col("version.age").alias("first"),
        (next_version_age - 1).alias("last"),
        col("version.cases").alias("basis"),
        "reported",
    )


def _build_missing_report_examples(
    finalized_df: DataFrame, max_silence: int
) -> DataFrame:
    """Simulate gaps by pairing each day with every report in the preceding ``max_silence`` days."""
    report = struct("date", "level", "steady")
    prior_reports = collect_list(report).over(date_range_window(-max_silence, -1))
    pairs = finalized_df.withColumn("earlier", prior_reports).withColumn(
        "earlier", explode("earlier")
    )
    gap_days = datediff("date", "earlier.date")
    return pairs.select(
        lit("awaited").alias("status"),
        "earlier.steady",
        gap_days.alias("first"),
        gap_days.alias("last"),
        col("earlier.level").alias("basis"),
        "reported",
    )


def _estimate_revision_ratios(
    finalized_df: DataFrame, horizon: int, coverage: float, max_silence: int
) -> DataFrame:
    """Estimate the mean and interval of (final + 1) / (basis + 1).

    Returns one row per ``status``, ``steady`` and ``elapsed``.
    """
    log_ratio = clamp(
        log1p("reported") - log1p("basis"), -_MAX_LOG_RATIO, _MAX_LOG_RATIO
    )
    # Pre-aggregate into a bounded histogram to avoid exploding the full history once per age.
    histogram = (
        _build_revision_examples(finalized_df, horizon)
        .unionByName(_build_missing_report_examples(finalized_df, max_silence))
        .filter(
            (col("first") <= col("last")) & (col("basis") >= 0) & (col("reported") >= 0)
        )
        .withColumn("log_ratio", rint(log_ratio * 100) / 100)
        .groupBy("status", "steady", "first", "last", "log_ratio")
        .agg(count("*").alias("days"), F.sum(sqrt(col("basis") + 1)).alias("weight"))
    )
    ratio = exp("log_ratio")
    tail_probability = (1 - coverage) / 2
    return (
        histogram.withColumn("elapsed", explode(sequence("first", "last")))
        .groupBy("status", "steady", "elapsed")
        .agg(
            (F.sum(ratio * col("weight")) / F.sum("weight")).alias("mean"),
            percentile(ratio, tail_probability, col("days")).alias("lower"),
            percentile(ratio, 1 - tail_probability, col("days")).alias("upper"),
            F.sum("days").alias("examples"),
        )
    )


def _get_pending_days(
    recent_df: DataFrame, as_of_date: Column, max_silence: int
) -> DataFrame:
    """Return recent days with reporting gaps before ``as_of_date`` filled, each with a ``basis``."""
    missing_days = (
        datediff(
            coalesce(lead("date").over(location_date_window()), as_of_date), "date"
        )
        - 1
    )
    is_reported = col("silence") == 0
    age = datediff(as_of_date, "date")
    return (
        recent_df.withColumn("missing", clamp(missing_days, 0, max_silence).cast("int"))
        .withColumn("silence", explode(sequence(lit(0), "missing")))
        .select(
            "location",
            date_add("date", "silence").alias("date"),
            when(is_reported, "reported").otherwise("awaited").alias("status"),
            "steady",
            when(is_reported, age).otherwise(col("silence")).alias("elapsed"),
            when(is_reported, col("reported")).alias("reported"),
            when(is_reported, col("reported")).otherwise(col("level")).alias("basis"),
        )
        .dropna(subset="basis")
    )
