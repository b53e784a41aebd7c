"""Summary statistics for ad hoc analysis of the ratings, supplementing the exploratory report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, desc, log10

from halfstar.functions.stars import RATING_STEP
from halfstar.operators.histogram import histogram
from halfstar.operators.joins import count_by
from halfstar.operators.profile import (
    DEFAULT_TOP_K,
    TOP_ITEMS,
    item_stats,
    rating_stats,
)
from halfstar.operators.ranking import top_k, top_with_ties
from halfstar.plans.export import export_table
from halfstar.queries import sql
from halfstar.queries.inputs import catalog, load_dated_ratings, load_valid_ratings
from halfstar.sources.scratch import new_scratch_path

_ITEM_STATS = sql.stats("item_id")
_USER_STATS = sql.stats("user_id")
_MONTHS = range(1, 13)


def overall_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean of all valid ratings."""
    return rating_stats(load_valid_ratings(spark, data_dir))


OVERALL_RATING_SQL = (
    f"SELECT count(*) AS n, avg(rating) AS avg_rating FROM {sql.valid()}"
)


def user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per user."""
    return count_by(load_valid_ratings(spark, data_dir), "user_id")


USER_COUNTS_SQL = f"SELECT user_id, n FROM {_USER_STATS}"


def item_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated item's title, rating count and mean rating."""
    return item_stats(
        load_valid_ratings(spark, data_dir), catalog(spark, data_dir)
    ).drop("genres")


ITEM_MEANS_SQL = f"SELECT item_id, title, n, avg_rating FROM {_ITEM_STATS} LEFT JOIN movies USING (item_id)"


def item_log_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's rating count and its log10, a popularity feature that compresses the long tail."""
    return count_by(load_valid_ratings(spark, data_dir), "item_id").withColumn(
        "log_n", log10("n")
    )


ITEM_LOG_COUNTS_SQL = f"SELECT item_id, n, log10(n) AS log_n FROM {_ITEM_STATS}"


def yearly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating per year."""
    return rating_stats(load_dated_ratings(spark, data_dir), "year_idx")


YEARLY_RATINGS_SQL = f"SELECT year_idx, count(*) AS n, avg(rating) AS avg_rating FROM {sql.dated()} GROUP BY ALL"


def seasonal_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean rating per month of the year, aggregated across years."""
    return rating_stats(load_dated_ratings(spark, data_dir), "month_idx")


SEASONAL_RATINGS_SQL = f"SELECT month_idx, count(*) AS n, avg(rating) AS avg_rating FROM {sql.dated()} GROUP BY ALL"


def rating_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the mean rating into one row per year and one column per month; months with no ratings are null."""
    pivoted = (
        load_dated_ratings(spark, data_dir)
        .groupBy("year_idx")
        .pivot("month_idx", list(_MONTHS))
        .agg(avg("rating"))
    )
    return pivoted.toDF("year_idx", *(f"month_{month:02}" for month in _MONTHS))


RATING_CALENDAR_SQL = f"""
SELECT year_idx, {', '.join(f'avg(rating) FILTER (month_idx = {month}) AS month_{month:02}' for month in _MONTHS)}
FROM {sql.dated()} GROUP BY year_idx"""


def top_users_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five users by rating count, including ties."""
    return top_with_ties(user_counts(spark, data_dir), "n", TOP_ITEMS)


TOP_USERS_WITH_TIES_SQL = f"""
SELECT user_id, n, CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank FROM {_USER_STATS} QUALIFY rank <= 5"""


def highest_mean_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 items with the highest unregularized mean. Their low rating counts motivate shrinkage."""
    items = rating_stats(load_valid_ratings(spark, data_dir), "item_id")
    return top_k(items, DEFAULT_TOP_K, desc("avg_rating"), desc("n"), "item_id")


HIGHEST_MEAN_ITEMS_SQL = f"""
SELECT {sql.position('avg_rating DESC, n DESC, item_id')}, * FROM {_ITEM_STATS} QUALIFY position <= 20"""


def lowest_mean_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 items with the lowest unregularized mean."""
    items = rating_stats(load_valid_ratings(spark, data_dir), "item_id")
    return top_k(items, DEFAULT_TOP_K, "avg_rating", desc("n"), "item_id")


LOWEST_MEAN_ITEMS_SQL = f"SELECT {sql.position('avg_rating, n DESC, item_id')}, * FROM {_ITEM_STATS} QUALIFY position <= 20"


def item_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of mean rating per item, using half-star bins."""
    return histogram(
        rating_stats(load_valid_ratings(spark, data_dir), "item_id"),
        "avg_rating",
        width=RATING_STEP,
    )


ITEM_MEAN_HISTOGRAM_SQL = sql.histogram(
    f"SELECT avg_rating AS x FROM {_ITEM_STATS}", width=0.5
)


def user_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of mean rating per user, with no minimum rating count."""
    return histogram(
        rating_stats(load_valid_ratings(spark, data_dir), "user_id"), "avg_rating"
    )


USER_MEAN_HISTOGRAM_SQL = sql.histogram(f"SELECT avg_rating AS x FROM {_USER_STATS}")


def monthly_volume_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a log-scale histogram of rating counts per calendar month, where bad timestamps show as outliers."""
    return histogram(
        count_by(load_dated_ratings(spark, data_dir), "year_idx", "month_idx"),
        "n",
        log10=True,
    )


MONTHLY_VOLUME_HISTOGRAM_SQL = sql.histogram(
    f"SELECT count(*) AS x FROM {sql.dated()} GROUP BY year_idx, month_idx", log10=True
)


def export_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each user's rating count and mean rating as Parquet and CSV, then read the CSV files back."""
    return export_table(
        rating_stats(load_valid_ratings(spark, data_dir), "user_id"),
        new_scratch_path(spark, "user-stats"),
    )


EXPORT_USER_STATS_SQL = f"SELECT * FROM {_USER_STATS}"
