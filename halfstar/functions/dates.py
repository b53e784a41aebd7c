"""Date features derived from epoch seconds, always in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    month,
    timestamp_seconds,
    unix_seconds,
    when,
    year,
)

SECONDS_PER_DAY = 86_400

# Year indexes are offsets from this year, so 1995 has index 1.
BASE_YEAR = 1994

# The first second of the year 1 and the last second of the year 9999.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def is_valid_epoch_seconds(seconds: Column) -> Column:
    """Check whether epoch seconds fall within the years 1 to 9999."""
    return seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if out of range."""
    return when(is_valid_epoch_seconds(seconds), timestamp_seconds(seconds))


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null if out of range."""
    return when(
        is_valid_epoch_seconds(seconds),
        date_from_unix_date(floor(seconds / SECONDS_PER_DAY).cast("int")),
    )


def to_utc_date(timestamp: Column) -> Column:
    """Convert a timestamp to a UTC date."""
    return utc_date(unix_seconds(timestamp))


def time_features(seconds: Column, base_year: int = BASE_YEAR) -> dict[str, Column]:
    """Return ``year_idx`` and ``month_idx`` (month of year, 1 to 12) as a mapping for ``withColumns``."""
    date = utc_date(seconds)
    return {"year_idx": year(date) - base_year, "month_idx": month(date)}
