"""Date and UTC timestamp expressions, independent of the session time zone."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    hour,
    lit,
    make_dt_interval,
    substring,
    trunc,
    when,
)

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
TIME_OF_DAY_PATTERN = (
    r"[T ]\d\d?:\d\d(:\d\d([.,]\d+)?)? ?([A-Z]{1,5})?([+-]\d\d(:?\d\d)?)?"
)
_EPOCH = datetime(1970, 1, 1)

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def parse_iso_date(text: Column, allow_time: bool = False) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null for invalid input such as a bare year."""
    suffix = rf"({TIME_OF_DAY_PATTERN})?\z" if allow_time else r"\z"
    return when(
        text.rlike(_ISO_DATE_PATTERN + suffix), substring(text, 1, 10).try_cast("date")
    )


def valid_date_or_null(date_col: Column) -> Column:
    """Return the date, or null if its year is outside the ``yyyy`` range of 1 to 9999."""
    min_date, max_date = (
        lit(bound.isoformat()).cast("date") for bound in (date.min, date.max)
    )
    return when(date_col.between(min_date, max_date), date_col)


def timestamp_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, using midnight for a date."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the current UTC time as a literal, fixed at call time."""
    return timestamp_literal(datetime.now(timezone.utc).replace(tzinfo=None))


def week_start(date_col: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date_col, "week")


def month_start(date_col: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(date_col.cast("date"), "month")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the epoch."""
    seconds = (timestamp - timestamp_literal(_EPOCH)).cast("decimal(19, 6)")
    return (seconds * 1_000_000).cast("long")


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1 to 9999."""
    elapsed = expr("INTERVAL 1 MILLISECOND") * millis
    return when(millis.between(*_MILLIS_RANGE), timestamp_literal(_EPOCH) + elapsed)
