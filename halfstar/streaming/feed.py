"""Streaming jobs that maintain tables from the rating feed and from incoming rating files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from halfstar.functions.dates import utc_date, to_utc_date
from halfstar.functions.stars import nearest_half_star
from halfstar.operators.joins import prefilter_lookup, with_catalog
from halfstar.operators.quality import is_valid_rating
from halfstar.plans.ingest import OUTCOME_COLUMN, validate_rating_lines
from halfstar.sources.keyed import KeyedTable
from halfstar.sources.scratch import materialize
from halfstar.sources.text import RATINGS_PATTERN, stream_lines
from halfstar.streaming.sinks import StreamingTable, append_rows, upsert_aggregates


def deduplicate_events(feed: DataFrame, dated: bool = False) -> DataFrame:
    """Filter out invalid events and deduplicate by ``event_id``.

    No watermark is used, because events can arrive or be redelivered arbitrarily late and none may be
    dropped. The state holds one id per event, evenly distributed across partitions.
    """
    return feed.filter(is_valid_rating(dated)).dropDuplicates(["event_id"])


def ingest_rating_files(
    spark: SparkSession,
    folder: str,
    output: str,
    interval: str | None = None,
    pattern: str = RATINGS_PATTERN,
) -> StreamingTable:
    """Append each line of each new rating file to the loaded or quarantined partition of the output table."""
    return append_rows(
        validate_rating_lines(stream_lines(spark, folder, pattern)),
        output,
        interval,
        [OUTCOME_COLUMN],
    )


def track_item_stats(
    feed: DataFrame,
    catalog: DataFrame,
    output: str,
    interval: str | None = None,
    partitions: int | None = None,
) -> StreamingTable:
    """Maintain each item's title, event count, mean rating and latest timestamp. Only updated items' titles are looked up."""
    totals = deduplicate_events(feed).groupBy("item_id")
    totals = totals.agg(
        count("*").alias("n"),
        avg("rating").alias("avg_rating"),
        F.max("ts").alias("last_ts"),
    )

    def with_title(updates_df: DataFrame) -> DataFrame:
        updates_df = materialize(updates_df, catalog.sparkSession)
        titles_df = prefilter_lookup(
            catalog.select("item_id", "title"), updates_df, "item_id"
        )
        return with_catalog(updates_df, titles_df, ["title"]).select(
            "item_id", "title", "n", "avg_rating", "last_ts"
        )

    return upsert_aggregates(
        totals,
        KeyedTable(feed.sparkSession, output, ["item_id"]),
        interval,
        with_title,
        partitions,
    )


def track_daily_rating_counts(
    feed: DataFrame,
    output: str,
    interval: str | None = None,
    partitions: int | None = None,
) -> StreamingTable:
    """Maintain event counts by rating date and half-star value, including the number received on a later day."""
    keys = {"day": utc_date(col("ts")), "stars": nearest_half_star(col("rating"))}
    totals = deduplicate_events(feed, dated=True).withColumns(keys).groupBy(*keys)
    is_late = to_utc_date(col("received_at")) > col("day")
    totals = totals.agg(count("*").alias("n"), count_if(is_late).alias("n_late"))
    return upsert_aggregates(
        totals,
        KeyedTable(feed.sparkSession, output, list(keys)),
        interval,
        partitions=partitions,
    )
