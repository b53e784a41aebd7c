"""Incremental updates of item effects without reprocessing historical ratings."""

from datetime import UTC, date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trunc

from halfstar.functions.dates import to_utc_date
from halfstar.models.effects import DEFAULT_SHRINKAGE, item_totals, with_item_effects
from halfstar.operators.quality import valid_rows
from halfstar.sources.store import current, history, publish


class IncrementalItemEffects:
    """Maintains per-item rating counts and sums, from which the global mean and item effects are derived.

    Each batch commits the updated totals together with its name and the IDs of the events it added.
    Batches are therefore atomic and idempotent, and events redelivered in any later batch are
    deduplicated. Deduplication only reads batches with overlapping event ID ranges.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def start(self, ratings: DataFrame) -> None:
        """Initialize the totals from historical ``ratings``, unless already initialized."""
        if not any(history(self._spark, self._folder)):
            with publish(self._spark, self._folder) as version:
                version.write(
                    "totals",
                    item_totals(valid_rows(ratings)).withColumn(
                        "n_new", lit(0).cast("bigint")
                    ),
                )

    def add(
        self,
        batch_name: str,
        events: DataFrame,
        id_range: tuple[int, int] | None = None,
    ) -> None:
        """Merge new, valid events into the totals, unless ``batch_name`` has already been committed.

        Passing the minimum and maximum event ID as ``id_range`` saves a scan.
        """
        committed_batches = [
            version
            for version in history(self._spark, self._folder)
            if "batch" in version.properties
        ]
        if any(
            version.properties["batch"] == batch_name for version in committed_batches
        ):
            return
        min_id, max_id = (
            id_range or events.agg(F.min("event_id"), F.max("event_id")).collect()[0]
        )
        if min_id is None:
            return
        current_totals = current(self._spark, self._folder).read("totals")
        new_events = (
            valid_rows(events).select("event_id", "item_id", "rating").distinct()
        )
        overlapping_batches = [
            version.read("events")
            for version in committed_batches
            if version.properties["first_event"] <= max_id
            and min_id <= version.properties["last_event"]
        ]
        if overlapping_batches:
            new_events = new_events.join(
                reduce(DataFrame.union, overlapping_batches), "event_id", "left_anti"
            )
        with publish(
            self._spark,
            self._folder,
            batch=batch_name,
            first_event=min_id,
            last_event=max_id,
        ) as version:
            batch_totals = item_totals(version.write("events", new_events)).withColumn(
                "n_new", col("n")
            )
            sums = (F.sum(name).alias(name) for name in ("n", "total", "n_new"))
            version.write(
                "totals",
                current_totals.unionByName(batch_totals).groupBy("item_id").agg(*sums),
            )

    def add_by_month(self, events: DataFrame) -> None:
        """Add ``events`` as one batch per arrival month. A month is reprocessed if its event count has changed."""
        month = trunc(to_utc_date(col("received_at")), "month")
        monthly_stats = (
            events.groupBy(month)
            .agg(count("*"), F.min("event_id"), F.max("event_id"))
            .collect()
        )
        for month_start, n_events, min_id, max_id in sorted(monthly_stats):
            self.add(
                f"{month_start:%Y-%m} ({n_events} events)",
                events.filter(received_in(month_start)),
                (min_id, max_id),
            )

    def read(self, shrinkage: float = DEFAULT_SHRINKAGE) -> DataFrame:
        """Return ``item_id``, ``n``, ``n_new`` (ratings added incrementally), ``mu`` and ``b_item``."""
        totals = current(self._spark, self._folder).read("totals")
        return with_item_effects(totals, shrinkage).select(
            "item_id", "n", "n_new", "mu", "b_item"
        )


def received_in(month: date) -> Column:
    """Check whether an event arrived in the given UTC month, using a range filter to allow predicate pushdown."""
    start = datetime(month.year, month.month, 1, tzinfo=UTC)
    end = (start + timedelta(days=31)).replace(day=1)
    return (col("received_at") >= start) & (col("received_at") < end)
