"""Rating scale constants and numeric helpers shared by the rating models."""

from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    count,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

Numbers = TypeVar("Numbers", Column, np.ndarray)

MIN_RATING = 0.5
MAX_RATING = 5.0
RATING_STEP = 0.5
LIKED_RATING = 4.0
HALF_STARS = tuple(RATING_STEP * steps for steps in range(1, 11))

# Scores are compared at this precision so that floating-point summation order cannot affect tie-breaking.
SCORE_DECIMALS = 9


def is_in_rating_range(rating: Column) -> Column:
    """Check whether a rating is between 0.5 and 5 inclusive. Returns false for NaN and null for null."""
    return rating.between(MIN_RATING, MAX_RATING)


def clip(score: Column) -> Column:
    """Clip a score to the rating range."""
    return least(greatest(score, lit(MIN_RATING)), lit(MAX_RATING))


def nearest_half_star(value: Column) -> Column:
    """Round to the nearest multiple of 0.5. Ties round down, so 3.25 becomes 3."""
    return ceil(value / RATING_STEP - 0.5) * RATING_STEP


def rounded_score_desc(score: Column) -> Column:
    """Return a descending sort key that ignores floating-point noise."""
    return F.round(score, SCORE_DECIMALS).desc()


def shrunk_mean(total: Column, n: Column, shrinkage: Column | float) -> Column:
    """Return the mean shrunk towards zero, equivalent to adding ``shrinkage`` zero-valued observations."""
    return try_divide(total, n + shrinkage)


def squared_error_delta(shift: Numbers, n: Numbers, error_sum: Numbers) -> Numbers:
    """Return the change in total squared error from subtracting ``shift`` from ``n`` errors that sum to ``error_sum``."""
    return shift * (n * shift - 2 * error_sum)


def rmse(prediction: Column, observed: Column) -> Column:
    """Aggregate the root mean squared error over rows where both values are non-null."""
    error = prediction - observed
    return sqrt(avg(error * error))


def strict_rmse(prediction: Column, observed: Column) -> Column:
    """Aggregate like :func:`rmse`, but return null if either value is null in any row."""
    return when(count(prediction - observed) == count("*"), rmse(prediction, observed))
