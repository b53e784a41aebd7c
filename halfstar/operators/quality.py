"""Validation filters and data quality checks for ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnan, lit, when, zeroifnull

from halfstar.functions.dates import is_valid_epoch_seconds, time_features
from halfstar.functions.stars import RATING_STEP, is_in_rating_range
from halfstar.sources.tables import RATING_COLUMNS

# 1995-01-01 00:00 UTC. This predates the service, so any earlier timestamp indicates a clock error.
SERVICE_START = 788_918_400


def is_valid_rating(dated: bool = False) -> Column:
    """Check that no field is null, the rating is in range and, if ``dated``, ``ts`` maps to a valid date."""
    is_valid = is_in_rating_range(col("rating"))
    for name in RATING_COLUMNS:
        is_valid &= col(name).isNotNull()
    return is_valid & is_valid_epoch_seconds(col("ts")) if dated else is_valid


def valid_rows(ratings: DataFrame) -> DataFrame:
    """Return the ratings that pass validation, without deduplicating them."""
    return ratings.filter(is_valid_rating())


def invalid_rows(ratings: DataFrame, dated: bool = False) -> DataFrame:
    """Return the ratings that fail validation."""
    # Parquet statistics exclude NaN, so a pushed-down range filter alone could skip a row group containing one.
    return ratings.filter(~is_valid_rating(dated) | isnan("rating"))


def filter_dated_ratings(ratings: DataFrame) -> DataFrame:
    """Return valid ratings whose timestamp maps to a valid date, with ``year_idx`` and ``month_idx``."""
    return with_time_features(ratings.filter(is_valid_rating(dated=True)))


def with_time_features(df: DataFrame) -> DataFrame:
    """Add ``year_idx`` and ``month_idx`` from ``ts``."""
    return df.withColumns(time_features(col("ts")))


def audit_ratings(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``check_name`` and row count ``n`` for each data quality issue that would distort splits and models.

    Row-level checks are pre-aggregated by item, so the catalog is joined to only one row per item.
    """
    rating = col("rating")
    has_item = col("item_id").isNotNull()
    row_checks = {
        "rows": lit(True),
        **{f"null_{name}": col(name).isNull() for name in RATING_COLUMNS},
        "out_of_range": ~is_in_rating_range(rating),
        "off_step": is_in_rating_range(rating) & (rating % RATING_STEP != 0),
        "before_1995": col("ts") < SERVICE_START,
    }
    items = ratings.groupBy("item_id").agg(
        *(count_if(condition).alias(name) for name, condition in row_checks.items())
    )
    items = items.join(
        catalog.select("item_id", lit(True).alias("listed")), "item_id", "left"
    )
    items = items.withColumn(
        "unlisted_item", when(has_item & col("listed").isNull(), col("rows"))
    )

    distinct_rows = ratings.groupBy(*RATING_COLUMNS).agg(count("*").alias("copies"))
    duplicate_counts = distinct_rows.groupBy("user_id", "item_id").agg(
        (F.sum("copies") - count("*")).alias("repeated_row"),
        when(has_item & col("user_id").isNotNull(), F.sum("copies") - 1).alias(
            "repeated_pair"
        ),
    )
    return _aggregate_checks(items, [*row_checks, "unlisted_item"]).union(
        _aggregate_checks(duplicate_counts, ["repeated_row", "repeated_pair"])
    )


def _aggregate_checks(df: DataFrame, check_names: list[str]) -> DataFrame:
    totals = df.agg(*(zeroifnull(F.sum(name)).alias(name) for name in check_names))
    return totals.unpivot([], check_names, "check_name", "n")
