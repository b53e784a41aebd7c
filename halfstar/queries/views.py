"""Row-level views of the input tables: transformations used by the larger jobs, exposed as standalone queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace

from halfstar.functions.dates import epoch_to_timestamp
from halfstar.functions.fields import SEPARATOR, drop_carriage_return, split_fixed
from halfstar.operators.joins import (
    count_by,
    filter_by_group_size,
    filter_known_keys,
    null_safe_anti_join,
    with_group_size,
)
from halfstar.operators.profile import most_rated_with_ties
from halfstar.operators.quality import is_valid_rating, with_time_features
from halfstar.operators.split import TEST_KEYS
from halfstar.queries import sql
from halfstar.queries.inputs import (
    load_dated_ratings,
    load_dated_probe,
    load_valid_ratings,
    load_valid_probe,
)
from halfstar.sources.scratch import new_scratch_path
from halfstar.sources.store import publish_table
from halfstar.sources.tables import RATING_COLUMNS, load
from halfstar.sources.text import parse_catalog_lines

WHOLE_STARS = (1, 2, 3, 4, 5)
POPULAR_ITEM_RATINGS = 100


def tab_separated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the raw rating lines to tab-separated format, for tools that need a single-character delimiter."""
    return load(spark, data_dir, "rating_lines").withColumn(
        "line", replace("line", lit(SEPARATOR), lit("\t"))
    )


TAB_SEPARATED_LINES_SQL = (
    "SELECT line_id, file_name, replace(line, '::', chr(9)) AS line FROM rating_lines"
)


def rating_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw rating line into four string columns, named by position."""
    fields = split_fixed(drop_carriage_return(col("line")), len(RATING_COLUMNS))
    return (
        load(spark, data_dir, "rating_lines")
        .select("line_id", *fields)
        .toDF("line_id", *RATING_COLUMNS)
    )


RATING_LINE_FIELDS_SQL = f"""
SELECT line_id, f[1] AS user_id, coalesce(f[2], '') AS item_id, coalesce(f[3], '') AS rating,
       coalesce(array_to_string(f[4:], '::'), '') AS ts
FROM (SELECT *, {sql.FIELDS} FROM rating_lines)"""


def catalog_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw catalog line into exactly three string columns."""
    fields = split_fixed(drop_carriage_return(col("line")), 3)
    return (
        load(spark, data_dir, "movie_lines")
        .select("line_id", *fields)
        .toDF("line_id", "id_text", "title", "genres")
    )


CATALOG_LINE_FIELDS_SQL = (
    f"SELECT line_id, id_text, title, genres FROM {sql.PARSED_MOVIE_LINES}"
)


def typed_catalog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw catalog lines, casting ``item_id`` to a number, or null if it is malformed."""
    return parse_catalog_lines(load(spark, data_dir, "movie_lines")).select(
        "line_id", "item_id", "title", "genres"
    )


TYPED_CATALOG_LINES_SQL = (
    f"SELECT line_id, item_id, title, genres FROM {sql.PARSED_MOVIE_LINES}"
)


def rating_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid ratings as (user, item, rating) triples, the standard input for a recommender."""
    return load_valid_ratings(spark, data_dir).select("user_id", "item_id", "rating")


RATING_TRIPLES_SQL = f"SELECT user_id, item_id, rating FROM {sql.valid()}"


def rating_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the ``rating`` column of the valid ratings, without identifiers."""
    return load_valid_ratings(spark, data_dir).select("rating")


RATING_VALUES_SQL = f"SELECT rating FROM {sql.valid()}"


def rating_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings with ``ts`` converted to a ``rated_at`` timestamp column."""
    return load(spark, data_dir, "ratings").withColumn(
        "rated_at", epoch_to_timestamp(col("ts"))
    )


RATING_INSTANTS_SQL = f"SELECT *, {sql.RATED_AT} AS rated_at FROM ratings"


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the year index and month to each score request, for use as model lookup keys."""
    return with_time_features(load(spark, data_dir, "score_requests"))


REQUEST_FEATURES_SQL = f"SELECT * FROM {sql.with_time('score_requests')}"


def whole_star_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid ratings that have a whole-star value."""
    return load_valid_ratings(spark, data_dir).filter(col("rating").isin(*WHOLE_STARS))


WHOLE_STAR_RATINGS_SQL = f"SELECT * FROM {sql.valid()} WHERE rating = floor(rating)"


def top_item_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid ratings of the five most-rated items, including ties."""
    ratings = load_valid_ratings(spark, data_dir)
    return filter_known_keys(
        ratings, most_rated_with_ties(count_by(ratings, "item_id")), ["item_id"]
    )


TOP_ITEM_RATINGS_SQL = f"""
SELECT * FROM {sql.valid()}
WHERE item_id IN (SELECT item_id FROM {sql.stats('item_id')} QUALIFY rank() OVER (ORDER BY n DESC) <= 5)"""


def popular_item_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings of items with at least 100 valid ratings."""
    return filter_by_group_size(
        load_valid_ratings(spark, data_dir), "item_id", POPULAR_ITEM_RATINGS
    )


POPULAR_ITEM_RATINGS_SQL = (
    f"SELECT * FROM {sql.valid()} QUALIFY count(*) OVER (PARTITION BY item_id) >= 100"
)


def ratings_with_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the user's rating count to each valid rating."""
    return with_group_size(load_valid_ratings(spark, data_dir), "user_id")


RATINGS_WITH_USER_COUNT_SQL = (
    f"SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM {sql.valid()}"
)


def scorable_probe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probe rows whose item, user, year and month each appear in the ratings table."""
    return filter_known_keys(
        load_dated_probe(spark, data_dir),
        load_dated_ratings(spark, data_dir),
        TEST_KEYS,
    )


SCORABLE_PROBE_ROWS_SQL = f"""
SELECT * FROM {sql.dated('probe_ratings')}
WHERE {' AND '.join(f'{key} IN (SELECT {key} FROM {sql.dated()})' for key in TEST_KEYS)}"""


def unscorable_probe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probe rows excluded from an evaluation on known keys, including invalid rows."""
    return null_safe_anti_join(
        load(spark, data_dir, "probe_ratings"), scorable_probe_rows(spark, data_dir)
    )


UNSCORABLE_PROBE_ROWS_SQL = f"""
SELECT * FROM probe_ratings EXCEPT ALL SELECT user_id, item_id, rating, ts FROM ({SCORABLE_PROBE_ROWS_SQL})"""


def pooled_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid ratings and valid probe rows, keeping duplicates, as input for a final refit."""
    return load_valid_ratings(spark, data_dir).unionByName(
        load_valid_probe(spark, data_dir)
    )


POOLED_RATINGS_SQL = (
    f"SELECT * FROM {sql.valid()} UNION ALL SELECT * FROM {sql.valid('probe_ratings')}"
)


def ratings_by_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ratings partitioned by a ``valid`` flag and read them back."""
    flagged = load(spark, data_dir, "ratings").withColumn("valid", is_valid_rating())
    return publish_table(
        flagged, new_scratch_path(spark, "ratings-by-validity"), "ratings", ["valid"]
    )


RATINGS_BY_VALIDITY_SQL = (
    f"SELECT *, coalesce({sql.IS_VALID}, false) AS valid FROM ratings"
)
