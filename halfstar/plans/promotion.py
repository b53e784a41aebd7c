"""Retrain the model with new ratings and promote it only if it outperforms the current model.

::

    <output>/versions/current     model trained on the log
    <output>/versions/candidate   model trained on the log and the feed
    <output>/decision             error metrics for both models, and which was selected
    <output>/model                pointer to the active model, which scoring loads

Promotion only publishes a small pointer, so an interrupted run leaves a complete model active.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    row_number,
    xxhash64,
    zeroifnull,
)

from halfstar.functions.stars import SCORE_DECIMALS, rmse
from halfstar.models.effects import EffectsModel, fit_effects
from halfstar.operators.joins import null_safe_anti_join
from halfstar.operators.quality import filter_dated_ratings
from halfstar.sources.scratch import materialize
from halfstar.sources.store import (
    Version,
    history,
    publish_if_changed,
    publish_reference,
)
from halfstar.sources.tables import RATING_COLUMNS


def refresh_and_promote(
    ratings: DataFrame, feed: DataFrame, probe: DataFrame, output: str
) -> DataFrame:
    """Fit, publish and evaluate both models, and return the promotion decision. Idempotent for the same input.

    Both models are evaluated on the ``probe`` rows that are not in the candidate's training data, using
    an effect of 0 for unseen keys. A tie keeps the current model.
    """
    spark = ratings.sparkSession
    active_model_path = f"{output}/model"
    combined_ratings = ratings.unionByName(
        materialize(feed.dropDuplicates(["event_id"]).select(*RATING_COLUMNS))
    )

    def publish_model(name: str, rows: DataFrame) -> Version:
        def fit_and_write(version: Version) -> None:
            fit_effects(filter_dated_ratings(rows)).write(version)

        return publish_if_changed(
            spark, f"{output}/versions/{name}", fit_and_write, ratings=_digest(rows)
        )

    versions = {"current": publish_model("current", ratings)}
    if not any(history(spark, active_model_path)):
        publish_reference(active_model_path, versions["current"])
    versions["candidate"] = publish_model("candidate", combined_ratings)

    def write_decision(version: Version) -> None:
        holdout = materialize(
            filter_dated_ratings(null_safe_anti_join(probe, combined_ratings))
        )
        metrics = DataFrame.union(
            *(
                _judge(name, EffectsModel.read(model_version), holdout)
                for name, model_version in versions.items()
            )
        )
        rank_window = Window.orderBy(
            F.round("rmse", SCORE_DECIMALS), col("model") != "current"
        )
        version.write(
            "errors", metrics.withColumn("in_use", row_number().over(rank_window) == 1)
        )

    model_paths = {name: version.path for name, version in versions.items()}
    decision = publish_if_changed(
        spark, f"{output}/decision", write_decision, probe=_digest(probe), **model_paths
    ).read("errors")
    publish_reference(
        active_model_path, versions[decision.filter("in_use").first().model]
    )
    return decision


def _judge(model_name: str, model: EffectsModel, holdout: DataFrame) -> DataFrame:
    metrics = model.predict(holdout, unseen="zero").agg(
        count("*").alias("n"),
        count_if(model.prediction().isNull()).alias("n_cold"),
        rmse(col("prediction"), col("rating")).alias("rmse"),
    )
    n_train = model.tables["month"].agg(zeroifnull(F.sum("n"))).scalar()
    return metrics.select(
        lit(model_name).alias("model"),
        n_train.alias("n_train"),
        model.mean.alias("mu"),
        "*",
    )


def _digest(rows: DataFrame) -> str:
    """Return an order-independent checksum of ``rows`` that is sensitive to duplicates."""
    return "{}:{}".format(
        *rows.agg(
            count("*"), F.sum(xxhash64(*rows.columns).cast("decimal(38)"))
        ).first()
    )
