"""Histogram queries for ratings, rating counts per item and user, and model effects."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.effects import fit_effects, item_totals, with_item_effects
from halfstar.operators.distributions import (
    active_user_histogram,
    compare_star_histograms,
    star_histogram,
)
from halfstar.operators.histogram import histogram
from halfstar.operators.joins import count_by
from halfstar.operators.profile import rating_stats
from halfstar.queries import sql
from halfstar.queries.inputs import load_valid_ratings, load_valid_probe

_ITEM_COUNTS = f"SELECT n AS x FROM {sql.stats('item_id')}"
_USER_COUNTS = f"SELECT n AS x FROM {sql.stats('user_id')}"


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count for each half-star bin."""
    return star_histogram(load_valid_ratings(spark, data_dir))


RATING_DISTRIBUTION_SQL = sql.histogram(
    f"SELECT rating AS x FROM {sql.valid()}", width=0.5
)


def holdout_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the share of each half-star bin between the log (``dev``) and the probe set (``validation``)."""
    return compare_star_histograms(
        {
            "dev": load_valid_ratings(spark, data_dir),
            "validation": load_valid_probe(spark, data_dir),
        }
    )


HOLDOUT_RATING_DISTRIBUTION_SQL = f"""
SELECT 'dev' AS split, *, n / sum(n) OVER () AS share FROM ({RATING_DISTRIBUTION_SQL})
UNION ALL
SELECT 'validation', *, n / sum(n) OVER ()
FROM ({sql.histogram(f"SELECT rating AS x FROM {sql.valid('probe_ratings')}", width=0.5)})"""


def item_popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of rating counts per item."""
    return histogram(count_by(load_valid_ratings(spark, data_dir), "item_id"), "n")


ITEM_POPULARITY_HISTOGRAM_SQL = sql.histogram(_ITEM_COUNTS)


def item_popularity_log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of rating counts per item, on a log scale to show the long tail."""
    return histogram(
        count_by(load_valid_ratings(spark, data_dir), "item_id"), "n", log10=True
    )


ITEM_POPULARITY_LOG_HISTOGRAM_SQL = sql.histogram(_ITEM_COUNTS, log10=True)


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of rating counts per user."""
    return histogram(count_by(load_valid_ratings(spark, data_dir), "user_id"), "n")


USER_ACTIVITY_HISTOGRAM_SQL = sql.histogram(_USER_COUNTS)


def user_activity_log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of rating counts per user, on a log scale to show the long tail."""
    return histogram(
        count_by(load_valid_ratings(spark, data_dir), "user_id"), "n", log10=True
    )


USER_ACTIVITY_LOG_HISTOGRAM_SQL = sql.histogram(_USER_COUNTS, log10=True)


def active_user_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of mean ratings for users with at least 100 ratings."""
    return active_user_histogram(
        rating_stats(load_valid_ratings(spark, data_dir), "user_id"), "avg_rating"
    )


ACTIVE_USER_MEAN_HISTOGRAM_SQL = sql.histogram(
    f"SELECT avg_rating AS x FROM {sql.stats('user_id')} WHERE n >= 100"
)


def item_effect_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of unregularized item effects."""
    return histogram(
        with_item_effects(
            item_totals(load_valid_ratings(spark, data_dir)), shrinkage=0.0
        ),
        "b_item",
    )


ITEM_EFFECT_HISTOGRAM_SQL = sql.histogram(
    f"SELECT avg_rating - (SELECT avg(rating) FROM {sql.valid()}) AS x FROM {sql.stats('item_id')}"
)


def user_effect_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of unregularized user effects for users with at least 100 ratings."""
    model = fit_effects(load_valid_ratings(spark, data_dir), "item_user", shrinkage=0.0)
    return active_user_histogram(model.tables["user"], "b_user")


USER_EFFECT_HISTOGRAM_SQL = sql.histogram(
    f"""SELECT avg(rating - avg_rating) AS x FROM {sql.valid()} JOIN {sql.stats('item_id')} USING (item_id)
        GROUP BY user_id HAVING count(*) >= 100"""
)
