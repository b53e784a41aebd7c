"""Field parsers for ``::``-delimited lines. Malformed values become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, left, length, lit, split, trim, when

from halfstar.functions.stars import is_in_rating_range

SEPARATOR = "::"

# Valid field formats after trimming spaces: ASCII digits, with no sign or exponent.
ID_PATTERN = r"\A[0-9]{1,18}\z"
SECONDS_PATTERN = r"\A[0-9]{1,10}\z"
RATING_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"


def drop_carriage_return(line: Column) -> Column:
    """Strip a single trailing carriage return, if present."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_fixed(line: Column, n_fields: int) -> list[Column]:
    """Split a line into exactly ``n_fields`` strings. The last keeps any extra separators; missing fields are empty."""
    parts = split(line, SEPARATOR, n_fields)
    return [coalesce(get(parts, index), lit("")) for index in range(n_fields)]


def parse_id(field: Column) -> Column:
    """Parse a user or item id."""
    return _parse_number(field, ID_PATTERN, "bigint")


def parse_seconds(field: Column) -> Column:
    """Parse epoch seconds. Date strings and epoch milliseconds become null."""
    return _parse_number(field, SECONDS_PATTERN, "bigint")


def parse_rating(field: Column) -> Column:
    """Parse a star rating. Out-of-range values become null."""
    rating = _parse_number(field, RATING_PATTERN, "double")
    return when(is_in_rating_range(rating), rating)


def _parse_number(field: Column, pattern: str, data_type: str) -> Column:
    text = trim(field)
    return when(text.rlike(pattern), text.try_cast(data_type))
