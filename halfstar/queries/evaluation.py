"""Evaluation queries for the additive models: accuracy, error breakdowns and statistical uncertainty."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.models import evaluation
from halfstar.models.backtest import backtest_by_year
from halfstar.models.bootstrap import rmse_interval
from halfstar.models.effects import fit_effects
from halfstar.models.tuning import errors_by_support
from halfstar.operators.joins import bounded_tasks
from halfstar.queries import sql
from halfstar.queries.inputs import (
    load_dated_ratings,
    load_dated_probe,
    load_valid_ratings,
    load_valid_probe,
)


def rmse_with_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each nested model's RMSE and scored row count on the probe set, with cold-start rows left in."""
    model = fit_effects(load_dated_ratings(spark, data_dir))
    return evaluation.nested_model_errors(
        model, load_dated_probe(spark, data_dir)
    ).drop("position")


RMSE_WITH_COVERAGE_SQL = f"""
WITH {sql.score(sql.dated(), sql.dated('probe_ratings'))}
SELECT model, count(*) AS n, count(estimate) AS n_scored, {sql.rmse('estimate')} AS rmse_scored,
       CASE WHEN n_scored = n THEN rmse_scored END AS rmse
FROM (SELECT rating, {sql.NESTED_MODELS} FROM scored) GROUP BY model"""


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean predicted and observed ratings for each half-star prediction bin."""
    return evaluation.calibration(
        fit_effects(load_dated_ratings(spark, data_dir)),
        load_dated_probe(spark, data_dir),
    )


PREDICTION_CALIBRATION_SQL = f"""
WITH {sql.score(sql.dated(), sql.dated('probe_ratings'))}
SELECT CAST(ceil(prediction * 2 - 0.5) AS BIGINT) / 2 AS stars, count(*) AS n, avg(prediction) AS avg_prediction,
       avg(rating) AS avg_rating, {sql.rmse()} AS rmse
FROM scored WHERE prediction IS NOT NULL GROUP BY stars"""


def effect_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each added effect causes a statistically significant change in probe error."""
    return evaluation.effect_significance_tests(
        fit_effects(load_dated_ratings(spark, data_dir), shrinkage=0.0),
        load_dated_probe(spark, data_dir),
    )


EFFECT_SIGNIFICANCE_SQL = f"""
WITH {sql.score(sql.dated(), sql.dated('probe_ratings'), '[0]')},
steps AS (
    SELECT unnest(['item', 'user', 'year', 'month']) AS effect, unnest([b_item, b_user, b_year, b_month]) AS b,
           rating - mu - unnest([0, b_item, b_item + b_user, b_item + b_user + b_year]) AS e
    FROM scored WHERE prediction IS NOT NULL)
SELECT effect, count(*) AS n, avg(gain) AS mean_gain, stddev_samp(gain) / sqrt(n) AS std_error,
       mean_gain / nullif(std_error, 0) AS z, coalesce(abs(z) > 1.96, false) AS significant
FROM (SELECT effect, pow(e, 2) - pow(e - b, 2) AS gain FROM steps) GROUP BY effect"""


def cold_start_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item-user model's RMSE by cold-start segment.

    Holdout sets restricted to known users and items hide this error.
    """
    model = fit_effects(load_valid_ratings(spark, data_dir), "item_user")
    return evaluation.errors_by_cold_start(model, load_valid_probe(spark, data_dir))


COLD_START_ERROR_SQL = f"""
WITH {sql.score(sql.valid(), sql.valid('probe_ratings'), effects=2)}
SELECT CASE WHEN prediction IS NOT NULL THEN 'known' WHEN b_item IS NOT NULL THEN 'new_user'
            WHEN b_user IS NOT NULL THEN 'new_item' ELSE 'both_new' END AS segment,
       count(*) AS n, {sql.rmse('mu + coalesce(b_item, 0) + coalesce(b_user, 0)')} AS rmse,
       {sql.rmse('mu')} AS rmse_mean
FROM scored GROUP BY segment"""


def error_by_item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item-user model's RMSE with and without shrinkage, bucketed by item rating count."""
    return errors_by_support(
        load_valid_ratings(spark, data_dir), load_valid_probe(spark, data_dir)
    )


ERROR_BY_ITEM_SUPPORT_SQL = f"""
WITH {sql.score(sql.valid(), sql.valid('probe_ratings'), '[0, 5]', effects=2)}
SELECT CAST(pow(10, floor(log10(i.n + 0.5))) AS BIGINT) AS support, count(*) FILTER (lam = 0) AS n,
       count(DISTINCT item_id) AS n_items,
       {sql.rmse('CASE WHEN lam = 0 THEN prediction END')} AS rmse_unshrunk,
       {sql.rmse('CASE WHEN lam = 5 THEN prediction END')} AS rmse_shrunk
FROM scored JOIN item_effect i USING (lam, item_id) WHERE prediction IS NOT NULL GROUP BY support"""


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return DCG and NDCG for each user's probe items, ranked by regularized item effect."""
    return evaluation.ranking_metrics(
        fit_effects(load_valid_ratings(spark, data_dir), "item"),
        load_valid_probe(spark, data_dir),
    )


RANKING_QUALITY_SQL = f"""
WITH {sql.score(sql.valid(), sql.valid('probe_ratings'), effects=1)},
ranked AS (
    SELECT user_id, avg(rating) AS gain,
           row_number() OVER (PARTITION BY user_id ORDER BY round(coalesce(b_item, 0), 9) DESC, item_id) AS place,
           row_number() OVER (PARTITION BY user_id ORDER BY gain DESC) AS ideal_place
    FROM scored GROUP BY user_id, item_id, b_item)
SELECT user_id, count(*) AS n_items, sum(gain / log2(place + 1)) FILTER (place <= 10) AS dcg,
       dcg / sum(gain / log2(ideal_place + 1)) FILTER (ideal_place <= 10) AS ndcg
FROM ranked GROUP BY user_id HAVING n_items >= 2"""


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the item-user model on each year of the log, training on all earlier years."""
    return backtest_by_year(load_dated_ratings(spark, data_dir))


YEARLY_BACKTEST_SQL = f"""
WITH log AS {sql.dated()},
past AS (
    SELECT *, avg(rating) OVER (PARTITION BY target) AS mu
    FROM log JOIN (SELECT DISTINCT year_idx AS target FROM log) ON year_idx < target),
means AS (SELECT target, count(*) AS n_train, any_value(mu) AS mu FROM past GROUP BY target),
items AS (SELECT target, item_id, sum(rating - mu) / (count(*) + 5) AS b_item FROM past GROUP BY ALL),
users AS (
    SELECT target, user_id, sum(rating - mu - b_item) / (count(*) + 5) AS b_user
    FROM past JOIN items USING (target, item_id) GROUP BY ALL)
SELECT year_idx, n_train, count(*) AS n, count(*) - count(b_item + b_user) AS n_cold, mu, {sql.rmse('mu')} AS rmse_mean,
       {sql.rmse('mu + coalesce(b_item, 0) + coalesce(b_user, 0)')} AS rmse
FROM (SELECT *, year_idx AS target FROM log) JOIN means USING (target)
LEFT JOIN items USING (target, item_id) LEFT JOIN users USING (target, user_id)
GROUP BY year_idx, n_train, mu"""


def rmse_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 95% bootstrap confidence interval for the item-user model's probe RMSE."""
    model = fit_effects(load_valid_ratings(spark, data_dir), "item_user")
    with bounded_tasks(spark, model.n_ratings):
        return rmse_interval(
            model.predict(load_valid_probe(spark, data_dir), unseen="drop")
        )
