"""Evaluation metrics for a fitted additive model on holdout ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    inline,
    least,
    lit,
    log2,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from halfstar.functions.catalog import release_year
from halfstar.functions.stars import (
    rounded_score_desc,
    nearest_half_star,
    rmse,
    shrunk_mean,
    strict_rmse,
)
from halfstar.models.effects import MODEL_EFFECTS, EffectsModel
from halfstar.operators.joins import materialize_in_bounded_tasks, with_catalog
from halfstar.operators.ranking import top_k_per_group
from halfstar.sources.scratch import materialize

# Critical value for a two-sided z-test at the 5% significance level.
CRITICAL_Z = 1.96

RANKING_DEPTH = 10


def nested_model_errors(
    model: EffectsModel, holdout: DataFrame, known_only: bool = False
) -> DataFrame:
    """Compute the RMSE of the mean-only baseline and after adding each effect of ``model``, in one pass.

    Returns ``position``, ``model``, ``n``, ``n_scored`` (rows that have the required effects), their
    ``rmse_scored``, and ``rmse``, which is null unless all rows were scored. With ``known_only``, rows
    missing any effect of ``model`` are dropped first, so that all models are evaluated on the same rows.
    """
    rating, metrics = col("rating"), []
    for position, (name, effects) in enumerate(
        list(MODEL_EFFECTS.items())[: len(model.tables) + 1], start=1
    ):
        prediction = model.prediction(effects)
        metrics.append(
            struct(
                lit(position).alias("position"),
                lit(name).alias("model"),
                count("*").alias("n"),
                count(prediction).alias("n_scored"),
                rmse(prediction, rating).alias("rmse_scored"),
                strict_rmse(prediction, rating).alias("rmse"),
            )
        )
    scored = model.with_effects(holdout, "inner" if known_only else "left")
    errors = scored.agg(array(*metrics).alias("figures")).select(inline("figures"))
    return materialize_in_bounded_tasks(errors, model.n_ratings)


def effect_significance_tests(model: EffectsModel, holdout: DataFrame) -> DataFrame:
    """Run a paired z-test for each effect on the reduction in per-row squared error from adding it."""
    effects, metrics = list(model.tables), []
    for i, effect in enumerate(effects):
        error_before, error_after = (
            col("rating") - model.prediction(effects[:n_effects])
            for n_effects in (i, i + 1)
        )
        gain = error_before * error_before - error_after * error_after
        std_error = try_divide(stddev_samp(gain), sqrt(count("*")))
        metrics.append(struct(lit(effect), count("*"), avg(gain), std_error))
    gains = (
        model.with_effects(holdout, "inner")
        .agg(array(*metrics).alias("figures"))
        .select(inline("figures"))
    )
    gains = materialize_in_bounded_tasks(gains, model.n_ratings)
    gains = gains.toDF("effect", "n", "mean_gain", "std_error").withColumn(
        "z", try_divide("mean_gain", "std_error")
    )
    return gains.withColumn(
        "significant", coalesce(F.abs("z") > CRITICAL_Z, lit(False))
    )


def calibration(model: EffectsModel, holdout: DataFrame) -> DataFrame:
    """Compute mean prediction, mean rating and RMSE per half-star prediction bin, including out-of-range bins."""
    prediction = col("prediction")
    rating = col("rating")
    bins = model.predict(holdout, unseen="drop").groupBy(
        nearest_half_star(prediction).alias("stars")
    )
    summary = bins.agg(
        count("*").alias("n"),
        avg(prediction).alias("avg_prediction"),
        avg(rating).alias("avg_rating"),
        rmse(prediction, rating).alias("rmse"),
    )
    return materialize_in_bounded_tasks(summary, model.n_ratings)


def errors_by_cold_start(model: EffectsModel, holdout: DataFrame) -> DataFrame:
    """Compute the RMSE of ``model`` and the mean-only baseline, segmented by whether user and item are unseen."""
    is_new_user = col("b_user").isNull()
    is_new_item = col("b_item").isNull()
    rating = col("rating")
    segment = (
        when(is_new_user & is_new_item, "both_new")
        .when(is_new_user, "new_user")
        .when(is_new_item, "new_item")
    )
    segments = model.predict(holdout, unseen="zero").groupBy(
        segment.otherwise("known").alias("segment")
    )
    errors = segments.agg(
        count("*").alias("n"),
        rmse(col("prediction"), rating).alias("rmse"),
        rmse(model.mean, rating).alias("rmse_mean"),
    )
    return materialize_in_bounded_tasks(errors, model.n_ratings)


def ranking_metrics(
    model: EffectsModel, holdout: DataFrame, k: int = RANKING_DEPTH
) -> DataFrame:
    """Compute ``dcg`` and ``ndcg`` at ``k`` for the model's ranking of each user's holdout items.

    Users with fewer than two holdout items are excluded.
    """
    gains = holdout.groupBy("user_id", "item_id").agg(avg("rating").alias("gain"))
    gains = materialize(gains.join(model.tables["item"].drop("n"), "item_id", "left"))

    def compute_dcg(output_col: str, *order_by: Column | str) -> DataFrame:
        top_k = top_k_per_group(gains, "user_id", k, *order_by)
        return top_k.groupBy("user_id").agg(
            F.sum(col("gain") / log2(col("position") + 1)).alias(output_col)
        )

    users = (
        gains.groupBy("user_id")
        .agg(count("*").alias("n_items"))
        .filter(col("n_items") >= 2)
    )
    users = users.join(
        compute_dcg("dcg", rounded_score_desc(zeroifnull("b_item")), "item_id"),
        "user_id",
    )
    users = users.join(compute_dcg("ideal", desc("gain")), "user_id")
    return users.select(
        "user_id",
        "n_items",
        "dcg",
        least(col("dcg") / col("ideal"), lit(1.0)).alias("ndcg"),
    )


def release_year_residuals(
    model: EffectsModel, ratings: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Estimate an additional effect ``b_release`` for each release year from the residuals of ``model``."""
    items = model.with_residuals(ratings).groupBy("item_id")
    items = items.agg(
        count("*").alias("n"),
        F.sum("rating").alias("total"),
        F.sum("residual").alias("left"),
    )
    by_year = with_catalog(items, catalog, ["title"]).groupBy(
        release_year(col("title")).alias("release_year")
    )
    return by_year.agg(
        F.sum("n").alias("n"),
        count("*").alias("n_items"),
        (F.sum("total") / F.sum("n")).alias("avg_rating"),
        shrunk_mean(F.sum("left"), F.sum("n"), model.shrinkage).alias("b_release"),
    )
