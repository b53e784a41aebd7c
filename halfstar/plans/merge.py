"""Persistent tables for current ratings and the catalog, maintained by upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from halfstar.operators.quality import invalid_rows, valid_rows
from halfstar.sources.keyed import KeyedTable
from halfstar.sources.tables import RATING_COLUMNS
from halfstar.sources.text import get_latest_catalog_entries, parse_catalog_lines

_MERGE_KEYS = ["user_id", "item_id"]


class CurrentRatings:
    """Table of the latest rating for each user-item pair.

    The row with the latest ``ts`` is kept. Ties are broken by source (feed over log), then by highest
    ``event_id``, then by highest rating. Because this is a total order, merges are idempotent and
    independent of event order and batching.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._ratings = KeyedTable(spark, f"{base_dir}/ratings", _MERGE_KEYS)
        self.quarantine = KeyedTable(spark, f"{base_dir}/quarantine", ["event_id"])

    def start(self, ratings: DataFrame) -> None:
        """Initialize the table from a rating log. Does nothing if the table already exists."""
        if not self._ratings.exists():
            self._store_winners(
                valid_rows(ratings).withColumn("event_id", lit(None).cast("bigint"))
            )

    def merge_feed(self, events: DataFrame) -> None:
        """Merge valid events and quarantine invalid ones. Only user-item pairs with an event are rewritten."""
        self.quarantine.upsert(invalid_rows(events).distinct())
        valid_events = valid_rows(events).select(*RATING_COLUMNS, "event_id")
        matched_ratings = self._ratings.read().join(
            valid_events.select(*_MERGE_KEYS).distinct(), _MERGE_KEYS, "left_semi"
        )
        self._store_winners(valid_events.unionByName(matched_ratings))

    def read(self) -> DataFrame:
        """Return the current ratings with a ``source`` column (``feed`` or ``log``)."""
        source = when(col("event_id").isNull(), "log").otherwise("feed")
        return self._ratings.read().select(*RATING_COLUMNS, source.alias("source"))

    def _store_winners(self, candidates: DataFrame) -> None:
        # Log rows have a null event_id, which sorts lowest, so feed events take precedence on equal ts.
        latest_ratings = candidates.groupBy(*_MERGE_KEYS).agg(
            F.max(struct("ts", "event_id", "rating")).alias("winner")
        )
        self._ratings.upsert(latest_ratings.select(*_MERGE_KEYS, "winner.*"))


class StoredCatalog:
    """Catalog table that records the last ``change`` applied to each entry. Entries are never deleted."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._entries = KeyedTable(spark, f"{base_dir}/catalog", ["item_id"])
        self.quarantine = KeyedTable(
            spark, f"{base_dir}/quarantine", ["file_name", "line_id"]
        )

    def start(self, catalog: DataFrame) -> None:
        """Initialize the table from ``catalog``, marking all entries ``unchanged``. Does nothing if it exists."""
        if not self._entries.exists():
            self._entries.upsert(
                catalog.select(
                    "item_id", "title", "genres", lit("unchanged").alias("change")
                )
            )

    def merge_lines(self, lines: DataFrame) -> None:
        """Upsert each item's latest line if it is new or changed, and quarantine lines without an item ID."""
        parsed = parse_catalog_lines(lines)
        self.quarantine.upsert(
            parsed.filter(col("item_id").isNull()).select(*lines.columns)
        )

        existing = self.read().select(
            "item_id", struct("title", "genres").alias("stored")
        )
        joined = get_latest_catalog_entries(parsed).join(existing, "item_id", "left")
        changed_entries = joined.filter(
            ~col("stored").eqNullSafe(struct("title", "genres"))
        )
        change_type = when(col("stored").isNull(), "inserted").otherwise("updated")
        self._entries.upsert(
            changed_entries.select(
                "item_id", "title", "genres", change_type.alias("change")
            )
        )

    def read(self) -> DataFrame:
        """Return the catalog with columns ``item_id``, ``title``, ``genres`` and ``change``."""
        return self._entries.read()
