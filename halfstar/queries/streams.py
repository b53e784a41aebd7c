"""Streaming queries, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from halfstar.models.effects import fit_effects
from halfstar.queries import sql
from halfstar.queries.inputs import catalog, load_dated_ratings, load_valid_ratings
from halfstar.sources.scratch import new_scratch_path
from halfstar.sources.tables import load_stream
from halfstar.streaming.feed import track_daily_rating_counts, track_item_stats
from halfstar.streaming.serving import (
    answer_requests,
    join_request_outcomes,
    monitor_error,
    track_users,
)


def stream_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's rating count, mean rating and latest rating timestamp from the feed."""
    feed = load_stream(spark, data_dir, "rating_feed")
    return track_item_stats(
        feed, catalog(spark, data_dir), new_scratch_path(spark, "live-items")
    ).result()


STREAM_ITEM_STATS_SQL = f"""
SELECT item_id, title, count(*) AS n, avg(rating) AS avg_rating, max(ts) AS last_ts
FROM {sql.valid(sql.EVENTS)} LEFT JOIN movies USING (item_id) GROUP BY ALL"""


def stream_daily_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed ratings per day and half-star bucket, updating past days as late events arrive."""
    return track_daily_rating_counts(
        load_stream(spark, data_dir, "rating_feed"),
        new_scratch_path(spark, "live-days"),
    ).result()


STREAM_DAILY_DISTRIBUTION_SQL = f"""
SELECT day, ceil(rating * 2 - 0.5) / 2 AS stars, count(*) AS n, count(*) FILTER ({sql.DAY_RECEIVED} > day) AS n_late
FROM (SELECT *, CAST({sql.RATED_AT} AS DATE) AS day FROM {sql.dated(sql.EVENTS)}) GROUP BY day, stars"""


def stream_user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updated user effect for every user with an event in the feed."""
    model_path = _store_model(load_valid_ratings(spark, data_dir), "item_user")
    user_effects = track_users(
        load_stream(spark, data_dir, "rating_feed"),
        model_path,
        new_scratch_path(spark, "live-users"),
    )
    return user_effects.result().filter(col("n_new") > 0)


STREAM_USER_EFFECTS_SQL = f"""
WITH together AS (SELECT * FROM {sql.valid()} UNION ALL BY NAME SELECT * FROM {sql.valid(sql.EVENTS)}),
{sql.score(sql.valid(), 'together', effects=1)}
SELECT user_id, count(*) AS n, count(event_id) AS n_new, sum(rating - mu - coalesce(b_item, 0)) / (n + 5) AS b_user
FROM scored GROUP BY user_id HAVING n_new > 0"""


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request with the saved model, skipping any effects that are missing for its keys."""
    requests = load_stream(spark, data_dir, "score_requests")
    model_path = _store_model(load_dated_ratings(spark, data_dir))
    return answer_requests(
        requests, model_path, new_scratch_path(spark, "live-answers")
    ).result()


STREAM_SCORE_REQUESTS_SQL = f"""
WITH {sql.score(sql.dated(), sql.with_time('score_requests'))}
SELECT request_id, CAST(4 - list_count([b_item, b_user, b_year, b_month]) AS INTEGER) AS n_missing,
       list_sum([mu, b_item, b_user, b_year, b_month]) AS prediction
FROM scored"""


def stream_rmse_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the saved model's coverage and RMSE per arrival date, to show when it needs refitting."""
    feed = load_stream(spark, data_dir, "rating_feed")
    return monitor_error(
        feed,
        _store_model(load_dated_ratings(spark, data_dir)),
        new_scratch_path(spark, "live-error"),
    ).result()


STREAM_RMSE_MONITOR_SQL = f"""
WITH {sql.score(sql.dated(), sql.dated(sql.EVENTS))}
SELECT {sql.DAY_RECEIVED} AS day, count(*) AS n, count(prediction) AS n_scored, {sql.rmse()} AS rmse_scored
FROM scored GROUP BY day"""


def stream_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each request to the ratings for the same user and item in the following 24 hours."""
    requests = load_stream(spark, data_dir, "score_requests")
    feed = load_stream(spark, data_dir, "rating_feed")
    return join_request_outcomes(
        requests, feed, new_scratch_path(spark, "live-outcomes")
    ).result()


STREAM_REQUEST_OUTCOMES_SQL = f"""
SELECT request_id, event_id, user_id, item_id, rating, e.ts - r.ts AS delay_seconds
FROM score_requests r JOIN {sql.valid(sql.EVENTS)} e USING (user_id, item_id)
WHERE CAST(e.ts AS HUGEINT) - r.ts BETWEEN 0 AND 86400"""


def _store_model(ratings: DataFrame, model_name: str = "all") -> str:
    model_path = new_scratch_path(ratings.sparkSession, "model")
    fit_effects(ratings, model_name).save(model_path)
    return model_path
