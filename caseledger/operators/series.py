"""Daily time series per location.

Loaded observations may contain any number of rows per location and date.
:func:`get_latest_observations` partially aggregates them before its shuffle and returns at most one
row per location and date. Downstream operators can therefore partition windows by location
regardless of skew in the input.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql.functions import col, max_by, unix_date

from caseledger.functions.dates import week_start
from caseledger.functions.numbers import finite_or_null
from caseledger.schemas import MEASURES


def get_latest_observations(
    observations: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return ``fields`` from the last-loaded observation for each location and date.

    Rows with a null location or date are dropped, and non-finite measures become null.
    """
    field_exprs = {
        name: finite_or_null(col(name)) if name in MEASURES else col(name)
        for name in fields
    }
    # obs_id is unique, so all fields come from one row; scalar columns allow a hash aggregate.
    agg_exprs = [
        max_by(value, "obs_id").alias(name) for name, value in field_exprs.items()
    ]
    return drop_null_keys(observations).groupBy("location", "date").agg(*agg_exprs)


def drop_null_keys(observations: DataFrame) -> DataFrame:
    """Drop observations with a null location or date."""
    return observations.filter(col("location").isNotNull() & col("date").isNotNull())


def group_by_week(daily_df: DataFrame) -> GroupedData:
    """Group daily rows by location and ``week_start``. Weekly windows reuse the partitioning."""
    week = week_start(col("date")).alias("week_start")
    return daily_df.repartition("location").groupBy("location", week)


def location_date_window(date_col: str = "date") -> WindowSpec:
    """Return a window partitioned by location and ordered by ``date_col``."""
    return Window.partitionBy("location").orderBy(unix_date(date_col))


def date_range_window(
    start_offset: int, end_offset: int, date_col: str = "date"
) -> WindowSpec:
    """Return a per-location window between two inclusive day offsets from the row's date."""
    return location_date_window(date_col).rangeBetween(start_offset, end_offset)
