"""Streaming jobs that serve a saved model: request scoring, user effect updates and error monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    sqrt,
    try_divide,
    try_subtract,
    zeroifnull,
)

from halfstar.functions.dates import SECONDS_PER_DAY, to_utc_date
from halfstar.functions.stars import shrunk_mean
from halfstar.models.effects import EffectsModel
from halfstar.operators.joins import count_by, skew_aware_join, prefilter_lookup
from halfstar.operators.quality import with_time_features
from halfstar.sources.keyed import KeyedTable
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import create_local_table
from halfstar.streaming.feed import deduplicate_events
from halfstar.streaming.sinks import StreamingTable, append_rows, upsert_batches


def answer_requests(
    requests: DataFrame, model_folder: str, output: str, interval: str | None = None
) -> StreamingTable:
    """Append a ``prediction`` for each request, treating missing effects as zero and counting them in ``n_missing``."""
    model = EffectsModel.load(requests.sparkSession, model_folder)
    n_missing = sum(
        (col(f"b_{effect}").isNull().cast("int") for effect in model.tables), lit(0)
    )
    predictions_df = model.predict(with_time_features(requests), unseen="zero")
    return append_rows(
        predictions_df.select("request_id", n_missing.alias("n_missing"), "prediction"),
        output,
        interval,
    )


def track_users(
    feed: DataFrame,
    model_folder: str,
    output: str,
    interval: str | None = None,
    partitions: int | None = None,
) -> StreamingTable:
    """Incrementally update a copy of the model's user effects, holding the global mean and item effects fixed.

    Streaming state is used only for deduplication; a user's stored values are looked up when they have new events.
    """
    model = EffectsModel.load(feed.sparkSession, model_folder)
    users_df = model.tables["user"]
    table = KeyedTable(model.spark, output, ["user_id"])
    if not table.exists():
        table.upsert(
            users_df.select(
                "user_id", "n", lit(0).cast("bigint").alias("n_new"), "b_user"
            )
        )

    def update_user_effects(events_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        residual = col("rating") - model.prediction(["item"], unseen_as_zero=True)
        items_df = prefilter_lookup(model.tables["item"], events_df, "item_id")
        history_df = prefilter_lookup(stored_df, events_df, "user_id")
        # Detect hot keys from the batch's own counts, since a new release can dominate the feed before the model has seen it.
        item_counts_df = materialize(
            count_by(events_df, "item_id").join(items_df.drop("n"), "item_id", "left")
        )
        by_user = skew_aware_join(
            events_df, item_counts_df, "item_id", events_df.count(), "left"
        ).groupBy("user_id")
        updates_df = by_user.agg(
            count("*").alias("added"), F.sum(residual).alias("left")
        ).join(history_df, "user_id", "left")
        n, n_new = (zeroifnull(name) + col("added") for name in ("n", "n_new"))
        previous_residual_sum = zeroifnull(col("b_user") * (col("n") + model.shrinkage))
        b_user = shrunk_mean(previous_residual_sum + col("left"), n, model.shrinkage)
        return updates_df.select("user_id", n, n_new, b_user).toDF(*stored_df.columns)

    return upsert_batches(
        deduplicate_events(feed), table, interval, update_user_effects, partitions
    )


def monitor_error(
    feed: DataFrame,
    model_folder: str,
    output: str,
    interval: str | None = None,
    partitions: int | None = None,
) -> StreamingTable:
    """Maintain the event count, the scored event count and the RMSE of scored events for each arrival date."""
    model = EffectsModel.load(feed.sparkSession, model_folder)
    table = KeyedTable(model.spark, output, ["day"])
    if not table.exists():
        table.upsert(
            create_local_table(
                model.spark,
                [],
                "day date, n bigint, n_scored bigint, rmse_scored double",
            )
        )

    def update_daily_metrics(events_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        error = col("prediction") - col("rating")
        lookups = {
            effect: prefilter_lookup(model.tables[effect], events_df, f"{effect}_id")
            for effect in ("item", "user")
        }
        scored_df = model.extended(**lookups).predict(with_time_features(events_df))
        event_metrics_df = scored_df.select(
            to_utc_date(col("received_at")),
            lit(1),
            error.isNotNull().cast("int"),
            error,
        )
        pooled_rmse = sqrt(
            try_divide(
                F.sum(col("n_scored") * F.pow("rmse_scored", 2)), F.sum("n_scored")
            )
        )
        return (
            stored_df.union(event_metrics_df)
            .groupBy("day")
            .agg(F.sum("n"), F.sum("n_scored"), pooled_rmse)
            .toDF(*stored_df.columns)
        )

    return upsert_batches(
        deduplicate_events(feed, dated=True),
        table,
        interval,
        update_daily_metrics,
        partitions,
    )


def join_request_outcomes(
    requests: DataFrame,
    feed: DataFrame,
    output: str,
    interval: str | None = None,
    partitions: int | None = None,
    max_delay_seconds: int = SECONDS_PER_DAY,
) -> StreamingTable:
    """Join each request to ratings for the same user and item up to ``max_delay_seconds`` later, and append the matches.

    The join key includes a time bucket, so a hot user-item pair is spread across partitions and its
    requests are compared only with events in the same or the next bucket. Either side may arrive first
    or arbitrarily late, so both are retained in state.
    """
    time_bucket = expr(f"ts div {max_delay_seconds + 1}")
    requests_df = requests.select(
        "request_id",
        "user_id",
        "item_id",
        col("ts").alias("asked"),
        explode(array(time_bucket, time_bucket + 1)).alias("slot"),
    )
    events_df = deduplicate_events(feed).select(
        "event_id", "user_id", "item_id", "rating", "ts", time_bucket.alias("slot")
    )
    delay = try_subtract("ts", "asked")
    matches_df = requests_df.join(events_df, ["user_id", "item_id", "slot"]).filter(
        delay.between(0, max_delay_seconds)
    )
    columns = [
        "request_id",
        "event_id",
        "user_id",
        "item_id",
        "rating",
        delay.alias("delay_seconds"),
    ]
    return append_rows(
        matches_df.select(*columns), output, interval, partitions=partitions
    )
