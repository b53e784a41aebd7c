"""Histograms that summarize a ratings dataset. Inputs are valid ratings or their per-key aggregates."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from halfstar.functions.stars import RATING_STEP
from halfstar.operators.histogram import histogram
from halfstar.operators.joins import count_by

# With fewer ratings than this, a user's mean rating is unreliable.
ACTIVE_USER_RATINGS = 100


def star_histogram(ratings: DataFrame) -> DataFrame:
    """Count the ratings in each half-star bin."""
    return histogram(
        count_by(ratings, "rating"), "rating", width=RATING_STEP, weight=col("n")
    )


def compare_star_histograms(splits: Mapping[str, DataFrame]) -> DataFrame:
    """Compute :func:`star_histogram` for each named ``split``, with each bin's ``share`` of that split."""
    return stack_histograms(
        {name: star_histogram(ratings) for name, ratings in splits.items()}, "split"
    )


def stack_histograms(histograms: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union histograms, adding their names in ``label_col`` and each bin's ``share`` of its histogram."""
    labelled = (
        bins.select(lit(name).alias(label_col), "*")
        for name, bins in histograms.items()
    )
    share = col("n") / F.sum("n").over(Window.partitionBy(label_col))
    return reduce(DataFrame.unionByName, labelled).withColumn("share", share)


def active_user_histogram(
    users: DataFrame, column: str, min_ratings: int = ACTIVE_USER_RATINGS
) -> DataFrame:
    """Compute a histogram of ``column`` in a per-user table, for users whose ``n`` is at least ``min_ratings``."""
    return histogram(users.filter(col("n") >= min_ratings), column)
