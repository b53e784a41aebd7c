"""Exploratory queries on the rating log: summary statistics, top-N lists, matrices and trends."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import profile
from halfstar.operators.distributions import ACTIVE_USER_RATINGS
from halfstar.operators.joins import count_by, filter_by_group_size, with_group_size
from halfstar.plans.export import export_matrix
from halfstar.plans.report import publish_report
from halfstar.queries import sql
from halfstar.queries.inputs import catalog, load_dated_ratings, load_valid_ratings
from halfstar.sources.scratch import new_scratch_path
from halfstar.sources.tables import RATING_COLUMNS, load

_ITEM_STATS = sql.stats("item_id")
_USER_STATS = sql.stats("user_id")


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first six valid ratings ordered by user, item and timestamp, with titles and genres."""
    return profile.preview(
        load_valid_ratings(spark, data_dir), catalog(spark, data_dir)
    )


PREVIEW_ROWS_SQL = f"""
SELECT {sql.position('user_id, item_id, ts, rating')}, user_id, item_id, rating, ts, title, genres
FROM {sql.valid()} LEFT JOIN movies USING (item_id) QUALIFY position <= 6"""


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing count, range, exact quartiles and mean per column of the log joined to the catalog."""
    return profile.summarise_log(
        load(spark, data_dir, "ratings"), catalog(spark, data_dir)
    )


COLUMN_SUMMARY_SQL = """
WITH cells AS (
    SELECT unnest(['user_id', 'item_id', 'rating', 'ts', 'title', 'genres']) AS column_name,
           nullif(unnest([user_id, item_id, rating, ts]), 'NaN') AS x,
           unnest([NULL, NULL, NULL, NULL, title, genres]) AS text
    FROM ratings LEFT JOIN movies USING (item_id))
SELECT column_name, count(*) AS n, count(*) - count(x) - count(text) AS n_missing, min(x) AS minimum,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, avg(x) AS mean, quantile_cont(x, 0.75) AS q3,
       max(x) AS maximum
FROM cells GROUP BY ALL"""


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of ratings, users, items and user-item pairs, and the rating matrix density."""
    return profile.sparsity(load_valid_ratings(spark, data_dir))


DISTINCT_COUNTS_SQL = f"""
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       count(DISTINCT (user_id, item_id)) AS n_pairs, n_pairs / nullif(n_users * n_items, 0) AS density
FROM {sql.valid()}"""


def top_items_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most-rated items, including ties for fifth place."""
    return profile.most_rated_with_ties(
        count_by(load_valid_ratings(spark, data_dir), "item_id")
    )


TOP_ITEMS_WITH_TIES_SQL = f"""
SELECT item_id, n, CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank FROM {_ITEM_STATS} QUALIFY rank <= 5"""


def user_item_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ratings of the most-rated titles by users 13 to 20 in wide format, and return them in long format."""
    top_items = top_items_with_ties(spark, data_dir)
    matrix = profile.title_matrix(
        load_valid_ratings(spark, data_dir), top_items, catalog(spark, data_dir)
    )
    return export_matrix(matrix, new_scratch_path(spark, "matrix")).cells(
        "title", "rating"
    )


USER_ITEM_MATRIX_SQL = f"""
WITH kept AS (
    SELECT user_id, title, avg(rating) AS rating
    FROM {sql.valid()} JOIN ({TOP_ITEMS_WITH_TIES_SQL}) USING (item_id) LEFT JOIN movies USING (item_id)
    WHERE user_id BETWEEN 13 AND 20 GROUP BY ALL),
cells AS (SELECT DISTINCT user_id, unnest((SELECT list(title) FROM kept)) AS title FROM kept)
SELECT c.user_id, c.title, k.rating
FROM cells c LEFT JOIN kept k ON c.user_id = k.user_id AND c.title IS NOT DISTINCT FROM k.title"""


def top_item_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's mean rating of the five most-rated items, pivoted to one column per item."""
    return profile.position_matrix(load_valid_ratings(spark, data_dir))


TOP_ITEM_MATRIX_SQL = f"""
SELECT user_id, {', '.join(f'avg(rating) FILTER (position = {rank}) AS rating_{rank}' for rank in range(1, 6))}
FROM {sql.valid()} JOIN (SELECT item_id, {sql.position('n DESC, item_id')} FROM {_ITEM_STATS}) USING (item_id)
WHERE position <= 5 GROUP BY user_id"""


def item_star_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating counts per item, pivoted to one column per half-star bin."""
    return profile.star_matrix(load_valid_ratings(spark, data_dir))


ITEM_STAR_MATRIX_SQL = f"""
SELECT item_id,
       {', '.join(f'count(*) FILTER (ceil(rating * 2 - 0.5) = {half_stars}) AS n_{5 * half_stars:02}' for half_stars in range(1, 11))},
       count(*) AS n
FROM {sql.valid()} GROUP BY item_id"""


def least_rated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 individual ratings of the least-rated items, whose means have the smallest sample sizes."""
    ratings = load_valid_ratings(spark, data_dir)
    return profile.least_rated(
        ratings, count_by(ratings, "item_id"), catalog(spark, data_dir)
    )


LEAST_RATED_ITEMS_SQL = f"""
SELECT {sql.position('n, item_id, rating')}, item_id, title, n, rating
FROM {sql.valid()} JOIN {_ITEM_STATS} USING (item_id) LEFT JOIN movies USING (item_id) QUALIFY position <= 20"""


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 users by rating count."""
    return profile.most_active(count_by(load_valid_ratings(spark, data_dir), "user_id"))


MOST_ACTIVE_USERS_SQL = f"SELECT {sql.position('n DESC, user_id')}, user_id, n FROM {_USER_STATS} QUALIFY position <= 20"


def most_rated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 items by rating count, with titles and mean ratings."""
    return profile.most_rated(
        profile.rating_stats(load_valid_ratings(spark, data_dir), "item_id"),
        catalog(spark, data_dir),
    )


MOST_RATED_ITEMS_SQL = f"""
SELECT {sql.position('n DESC, item_id')}, item_id, title, n, avg_rating
FROM {_ITEM_STATS} LEFT JOIN movies USING (item_id) QUALIFY position <= 20"""


def active_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings of users with at least 100 ratings."""
    return filter_by_group_size(
        load_valid_ratings(spark, data_dir), "user_id", ACTIVE_USER_RATINGS
    )


ACTIVE_USER_RATINGS_SQL = (
    f"SELECT * FROM {sql.valid()} QUALIFY count(*) OVER (PARTITION BY user_id) >= 100"
)


def ratings_with_item_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid rating with its item's title and rating count."""
    enriched_ratings = with_group_size(
        load_valid_ratings(spark, data_dir),
        "item_id",
        catalog(spark, data_dir).select("item_id", "title"),
    )
    return enriched_ratings.select(*RATING_COLUMNS, "title", "n")


RATINGS_WITH_ITEM_COUNT_SQL = f"""
SELECT user_id, item_id, rating, ts, title, count(*) OVER (PARTITION BY item_id) AS n
FROM {sql.valid()} LEFT JOIN movies USING (item_id)"""


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating and item counts, mean and median rating, and first and last timestamps."""
    return profile.user_profiles(load_valid_ratings(spark, data_dir))


USER_RATING_STATS_SQL = f"""
SELECT user_id, count(*) AS n, count(DISTINCT item_id) AS n_items, avg(rating) AS avg_rating,
       median(rating) AS median_rating, min(ts) AS first_ts, max(ts) AS last_ts
FROM {sql.valid()} GROUP BY user_id"""


def genre_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, distinct user and item counts, and mean rating per genre and year."""
    return profile.genre_years(
        load_dated_ratings(spark, data_dir), catalog(spark, data_dir)
    )


GENRE_YEAR_STATS_SQL = f"""
SELECT genre, year_idx, count(*) AS n, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       avg(rating) AS avg_rating
FROM {sql.dated()} LEFT JOIN {sql.ITEM_GENRES} USING (item_id) GROUP BY ALL"""


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating volume, new user and item counts, and the mean and running mean rating per month."""
    return profile.monthly_trend(load_dated_ratings(spark, data_dir))


MONTHLY_RATING_TREND_SQL = f"""
SELECT year_idx, month_idx, count(*) AS n, count(DISTINCT user_id) AS n_users,
       count(DISTINCT user_id) FILTER (ts = user_start) AS new_users,
       count(DISTINCT item_id) FILTER (ts = item_start) AS new_items,
       avg(rating) AS avg_rating, sum(sum(rating)) OVER so_far / sum(count(*)) OVER so_far AS running_avg
FROM (SELECT *, min(ts) OVER (PARTITION BY user_id) AS user_start, min(ts) OVER (PARTITION BY item_id) AS item_start
      FROM {sql.dated()})
GROUP BY year_idx, month_idx WINDOW so_far AS (ORDER BY year_idx, month_idx)"""


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all exploratory report tables and return the control totals read back from ``COUNTED_TABLES``."""
    return publish_report(
        load(spark, data_dir, "ratings"),
        catalog(spark, data_dir),
        new_scratch_path(spark, "report"),
    )


EXPLORATION_REPORT_SQL = f"""
SELECT table_name, CAST(total AS BIGINT) AS total FROM (UNPIVOT (
    SELECT (SELECT count(*) FROM {sql.valid()}) AS rating_distribution,
           (SELECT count(*) FROM {_ITEM_STATS}) AS item_popularity_histogram,
           (SELECT count(*) FROM {_ITEM_STATS}) AS item_popularity_log_histogram,
           (SELECT count(*) FROM {_USER_STATS}) AS user_activity_histogram,
           (SELECT count(*) FROM {_USER_STATS}) AS user_activity_log_histogram,
           (SELECT count(*) FROM {_USER_STATS} WHERE n >= 100) AS active_user_mean_histogram,
           (SELECT coalesce(sum(n), 0) FROM ({MOST_RATED_ITEMS_SQL})) AS most_rated_items,
           (SELECT coalesce(sum(n), 0) FROM ({MOST_ACTIVE_USERS_SQL})) AS most_active_users,
           (SELECT coalesce(sum(n), 0) FROM ({TOP_ITEMS_WITH_TIES_SQL})) AS top_items_with_ties,
           (SELECT coalesce(sum(n), 0) FROM ({LEAST_RATED_ITEMS_SQL})) AS least_rated_items)
ON COLUMNS(*) INTO NAME table_name VALUE total)"""
