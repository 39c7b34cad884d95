"""Deduplicate rows to the latest version per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` values for each key; nulls sort lowest.

    Partial aggregation means each task shuffles only one row per key, even for hot keys.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_row = max_by(struct(*value_cols), struct(*order_cols)).alias("winner")
    return (
        df.groupBy(*key_cols)
        .agg(latest_row)
        .select(*key_cols, "winner.*")
        .select(*df.columns)
    )
