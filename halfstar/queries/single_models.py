"""Queries for a single model or modelling step, for when a full model comparison or parameter sweep is not needed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, lit, stddev_pop

from halfstar.functions.arrays import literal_array
from halfstar.functions.stars import rmse, strict_rmse
from halfstar.models.effects import (
    DEFAULT_SHRINKAGE,
    fit_effects,
    item_effect,
    item_totals,
    with_item_effects,
)
from halfstar.models.evaluation import nested_model_errors
from halfstar.models.tuning import DEFAULT_GRID, item_curve
from halfstar.operators.joins import materialize_in_bounded_tasks, count_by
from halfstar.queries import sql
from halfstar.queries.inputs import (
    load_dated_ratings,
    load_dated_probe,
    load_valid_ratings,
)
from halfstar.queries.tuning import TUNE_ITEM_SQL


def _probe_error(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    """Fit an unregularized model and return its ``mu`` and its RMSE on the probe rows it can score."""
    model = fit_effects(load_dated_ratings(spark, data_dir), model_name, shrinkage=0.0)
    predictions = model.predict(load_dated_probe(spark, data_dir), unseen="drop")
    rmse_col = rmse(col("prediction"), col("rating")).alias("rmse")
    summary = predictions.agg(
        lit(model_name).alias("model"),
        model.mean.alias("mu"),
        count("*").alias("n"),
        rmse_col,
    )
    return materialize_in_bounded_tasks(summary, model.n_ratings)


def _probe_error_sql(model_name: str, n_effects: int) -> str:
    return f"""
WITH {sql.score(sql.dated(), sql.dated('probe_ratings'), '[0]', n_effects)}
SELECT '{model_name}' AS model, (SELECT mu FROM mean) AS mu, count(prediction) AS n, {sql.rmse()} AS rmse FROM scored"""


def mean_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probe RMSE of always predicting the global mean of the rating log."""
    return _probe_error(spark, data_dir, "mean")


MEAN_MODEL_ERROR_SQL = _probe_error_sql("mean", 0)


def item_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unregularized item model's RMSE on the probe rows with known items."""
    return _probe_error(spark, data_dir, "item")


ITEM_MODEL_ERROR_SQL = _probe_error_sql("item", 1)


def item_user_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unregularized item-user model's RMSE on the probe rows it can score."""
    return _probe_error(spark, data_dir, "item_user")


ITEM_USER_MODEL_ERROR_SQL = _probe_error_sql("item_user", 2)


def item_user_year_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unregularized item-user-year model's RMSE on the probe rows it can score."""
    return _probe_error(spark, data_dir, "item_user_year")


ITEM_USER_YEAR_MODEL_ERROR_SQL = _probe_error_sql("item_user_year", 3)


def full_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unregularized four-effect model's RMSE on the probe rows it can score."""
    return _probe_error(spark, data_dir, "all")


FULL_MODEL_ERROR_SQL = _probe_error_sql("all", 4)


def baseline_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline RMSE: the training error of always predicting the global mean."""
    return load_valid_ratings(spark, data_dir).agg(
        lit("mean").alias("model"), stddev_pop("rating").alias("rmse")
    )


BASELINE_ERROR_SQL = (
    f"SELECT 'mean' AS model, stddev_pop(rating) AS rmse FROM {sql.valid()}"
)


def training_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regularized item-user model's RMSE on its training data."""
    ratings = load_valid_ratings(spark, data_dir)
    model = fit_effects(ratings, "item_user")
    rmse_col = strict_rmse(col("prediction"), col("rating")).alias("rmse")
    return materialize_in_bounded_tasks(
        model.predict(ratings).agg(count("*").alias("n"), rmse_col), model.n_ratings
    )


TRAINING_ERROR_SQL = f"""
WITH {sql.fit(sql.valid(), effects=2)} SELECT count(*) AS n, sqrt(avg(e * e)) AS rmse FROM left_2"""


def overfitting_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unregularized models' training and probe RMSE in one table. The gap measures overfitting."""
    train = load_dated_ratings(spark, data_dir)
    model = fit_effects(train, shrinkage=0.0)

    def evaluate_split(split: str, ratings: DataFrame) -> DataFrame:
        metrics = nested_model_errors(model, ratings, known_only=True)
        return metrics.select(
            lit(split).alias("split"), "position", "model", "n", "rmse"
        )

    return evaluate_split("train", train).unionByName(
        evaluate_split("test", load_dated_probe(spark, data_dir))
    )


_BOTH_SPLITS = "(SELECT *, 'train' AS split FROM ratings UNION ALL SELECT *, 'test' FROM probe_ratings)"

OVERFITTING_GAP_SQL = f"""
WITH {sql.score(sql.dated(), sql.dated(_BOTH_SPLITS), '[0]')}
SELECT split, position, model, count(*) AS n, {sql.rmse('estimate')} AS rmse
FROM (SELECT split, rating, {sql.NESTED_MODELS} FROM scored WHERE prediction IS NOT NULL) GROUP BY ALL"""


def centred_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid rating with its ``deviation`` from the global mean."""
    ratings = load_valid_ratings(spark, data_dir)
    return ratings.withColumn(
        "deviation", col("rating") - ratings.agg(avg("rating")).scalar()
    )


CENTRED_RATINGS_SQL = (
    f"SELECT *, rating - avg(rating) OVER () AS deviation FROM {sql.valid()}"
)


def explained_probe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated probe rating with its four regularized effects and the resulting prediction."""
    return fit_effects(load_dated_ratings(spark, data_dir)).predict(
        load_dated_probe(spark, data_dir)
    )


EXPLAINED_PROBE_ROWS_SQL = f"""
WITH {sql.score(sql.dated(), sql.dated('probe_ratings'))} SELECT * EXCLUDE (mu, lam) FROM scored"""


def probe_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated probe rating with the regularized item model's ``error``, flagging absolute errors >= 1."""
    model = fit_effects(load_dated_ratings(spark, data_dir), "item")
    probe = load_dated_probe(spark, data_dir)
    error = col("prediction") - col("rating")
    predictions = model.predict(probe, unseen="zero")
    return predictions.select(
        *probe.columns, error.alias("error"), (F.abs(error) >= 1).alias("large_miss")
    )


PROBE_ERRORS_SQL = f"""
WITH {sql.score(sql.dated(), sql.dated('probe_ratings'), effects=1)}
SELECT * EXCLUDE (mu, lam, b_item, prediction), mu + coalesce(b_item, 0) - rating AS error,
       abs(error) >= 1 AS large_miss
FROM scored"""


def monthly_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regularized item-user model's mean residual per calendar month, showing drift it does not capture."""
    ratings = load_dated_ratings(spark, data_dir)
    model = fit_effects(ratings, "item_user")
    residuals_by_month = model.with_residuals(ratings).groupBy("year_idx", "month_idx")
    summary = residuals_by_month.agg(
        count("*").alias("n"), avg("residual").alias("avg_residual")
    )
    return materialize_in_bounded_tasks(summary, model.n_ratings)


MONTHLY_RESIDUALS_SQL = f"""
WITH {sql.fit(sql.dated(), effects=2)}
SELECT year_idx, month_idx, count(*) AS n, avg(e) AS avg_residual FROM left_2 GROUP BY ALL"""


def shrunk_item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's effect at the default shrinkage."""
    item_effects = with_item_effects(
        item_totals(load_valid_ratings(spark, data_dir)), DEFAULT_SHRINKAGE
    )
    return item_effects.select("item_id", "n", "b_item")


SHRUNK_ITEM_EFFECTS_SQL = f"WITH {sql.fit(sql.valid(), effects=1)} SELECT item_id, n, b AS b_item FROM item_effect"


def shrinkage_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean shrinkage factor ``n / (n + lam)`` across items for each grid value."""
    item_counts = count_by(load_valid_ratings(spark, data_dir), "item_id").withColumn(
        "lam", explode(literal_array(DEFAULT_GRID))
    )
    return item_counts.groupBy("lam").agg(
        avg(col("n") / (col("n") + col("lam"))).alias("kept_share")
    )


SHRINKAGE_STRENGTH_SQL = f"""
WITH {sql.fit(sql.valid(), sql.GRID, effects=1)}
SELECT lam, avg(n / (n + lam)) AS kept_share FROM item_effect GROUP BY lam"""


def item_effect_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum and standard deviation of the item effects for each grid value."""
    item_stats = with_item_effects(
        item_totals(load_valid_ratings(spark, data_dir)), shrinkage=0.0
    ).drop("b_item")
    item_stats = item_stats.withColumn("lam", explode(literal_array(DEFAULT_GRID)))
    effects_by_shrinkage = item_stats.select(
        "lam", item_effect(col("mu"), col("lam"))
    ).groupBy("lam")
    return effects_by_shrinkage.agg(
        F.min("b_item").alias("minimum"),
        F.max("b_item").alias("maximum"),
        stddev_pop("b_item").alias("spread"),
    )


ITEM_EFFECT_RANGE_SQL = f"""
WITH {sql.fit(sql.valid(), sql.GRID, effects=1)}
SELECT lam, min(b) AS minimum, max(b) AS maximum, stddev_pop(b) AS spread FROM item_effect GROUP BY lam"""


def best_item_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item model's lowest probe RMSE and the smallest shrinkage that achieves it."""
    return (
        item_curve(
            load_dated_ratings(spark, data_dir), load_dated_probe(spark, data_dir)
        )
        .filter("best")
        .select("lam", "rmse")
    )


BEST_ITEM_SHRINKAGE_SQL = f"SELECT lam, rmse FROM ({TUNE_ITEM_SQL}) WHERE best"
