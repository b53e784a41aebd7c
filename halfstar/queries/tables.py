"""Queries that validate, enrich, export and merge the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.joins import with_catalog
from halfstar.operators.profile import item_stats
from halfstar.operators.quality import audit_ratings
from halfstar.plans.export import export_table, write_partitioned_by_year
from halfstar.plans.ingest import quarantine_rejects
from halfstar.plans.merge import CurrentRatings, StoredCatalog
from halfstar.queries import sql
from halfstar.queries.inputs import catalog, load_valid_ratings
from halfstar.sources.scratch import new_scratch_path
from halfstar.sources.tables import load


def rating_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed rating lines and return them with a rejection reason, so they can be fixed upstream."""
    return quarantine_rejects(
        load(spark, data_dir, "rating_lines"), new_scratch_path(spark, "rejects")
    )


RATING_LINE_REJECTS_SQL = f"""
SELECT line_id, file_name, line, reason FROM {sql.PARSED_RATING_LINES} WHERE reason IS NOT NULL"""


def rating_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows failing each data quality check: nulls, bad values, bad timestamps, unknown items and duplicates."""
    return audit_ratings(load(spark, data_dir, "ratings"), catalog(spark, data_dir))


RATING_QUALITY_AUDIT_SQL = """
UNPIVOT (
    SELECT count(*) AS "rows",
           count(*) - count(user_id) AS null_user_id,
           count(*) - count(item_id) AS null_item_id,
           count(*) - count(rating) AS null_rating,
           count(*) - count(ts) AS null_ts,
           count(*) FILTER (rating < 0.5 OR rating > 5 OR isnan(rating)) AS out_of_range,
           count(*) FILTER (rating BETWEEN 0.5 AND 5 AND rating * 2 <> floor(rating * 2)) AS off_step,
           count(*) FILTER (ts < 788918400) AS before_1995,
           count(item_id) FILTER (item_id NOT IN (SELECT item_id FROM movies)) AS unlisted_item,
           count(*) - count(DISTINCT (user_id, item_id, rating, ts)) AS repeated_row,
           (SELECT count(*) - count(DISTINCT (user_id, item_id))
            FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL) AS repeated_pair
    FROM ratings)
ON COLUMNS(*) INTO NAME check_name VALUE n"""


def join_item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join all ratings, including invalid rows, to the catalog to add title and genres."""
    return with_catalog(load(spark, data_dir, "ratings"), catalog(spark, data_dir))


JOIN_ITEM_CATALOG_SQL = (
    "SELECT ratings.*, title, genres FROM ratings LEFT JOIN movies USING (item_id)"
)


def rating_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add timestamp, year index and month to all ratings, write them partitioned by year and read them back."""
    return write_partitioned_by_year(
        load(spark, data_dir, "ratings"), new_scratch_path(spark, "ratings-by-year")
    )


RATING_TIME_FEATURES_SQL = f"""
SELECT *, {sql.RATED_AT} AS rated_at, {sql.YEAR_IDX} AS year_idx, {sql.MONTH_IDX} AS month_idx FROM ratings"""


def export_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each rated item's rating count and mean rating as Parquet and CSV, then read the CSV files back."""
    items = item_stats(load_valid_ratings(spark, data_dir), catalog(spark, data_dir))
    return export_table(items, new_scratch_path(spark, "item-stats"))


EXPORT_ITEM_STATS_SQL = f"""
SELECT item_id, title, genres, n, avg_rating FROM {sql.stats('item_id')} LEFT JOIN movies USING (item_id)"""


def merge_feed_into_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored ratings and return the latest rating per user and item."""
    current_ratings = CurrentRatings(spark, new_scratch_path(spark, "current-ratings"))
    current_ratings.start(load(spark, data_dir, "ratings"))
    current_ratings.merge_feed(load(spark, data_dir, "rating_feed"))
    return current_ratings.read()


MERGE_FEED_INTO_RATINGS_SQL = f"""
SELECT user_id, item_id, rating, ts, source
FROM (SELECT *, 'log' AS source FROM {sql.valid()}
      UNION ALL BY NAME SELECT *, 'feed' AS source FROM {sql.valid('rating_feed')})
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, source, event_id DESC, rating DESC) = 1"""


def merge_movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw catalog lines into the stored catalog and return it with each row's change type."""
    stored_catalog = StoredCatalog(spark, new_scratch_path(spark, "catalog"))
    stored_catalog.start(catalog(spark, data_dir))
    stored_catalog.merge_lines(load(spark, data_dir, "movie_lines"))
    return stored_catalog.read()


MERGE_MOVIE_CATALOG_SQL = f"""
WITH delivered AS (
    SELECT * FROM {sql.PARSED_MOVIE_LINES} WHERE item_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY item_id))
SELECT item_id, coalesce(d.title, m.title) AS title, coalesce(d.genres, m.genres) AS genres,
       CASE WHEN m.item_id IS NULL THEN 'inserted'
            WHEN d.item_id IS NULL OR (d.title = m.title AND d.genres = m.genres) THEN 'unchanged'
            ELSE 'updated' END AS change
FROM movies m FULL JOIN delivered d USING (item_id)"""
