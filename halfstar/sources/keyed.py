"""A merge-on-read table that supports upserts without a full rewrite each time."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, min_by, struct

from halfstar.sources.store import Version, history, publish


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, stored as a full snapshot plus subsequent deltas.

    An upsert writes only its own rows, as a single version, so it is atomic and idempotent.
    After ``max_changes`` upserts the table is compacted into a new snapshot, which keeps
    reads fast. Keys must not be null.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    max_changes: int = 16

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return any(history(self.spark, self.folder))

    def upsert(self, rows: DataFrame, batch: int | None = None) -> None:
        """Insert ``rows``, replacing existing rows with the same key. Keys must be unique within ``rows``.

        Streaming callers pass the micro-batch ID as ``batch``, which is committed atomically with the rows.
        """
        n_live_versions = len(self._live_versions())
        self._write(rows, full=n_live_versions == 0, batch=batch)
        if n_live_versions >= self.max_changes:
            self._write(self.read(), full=True, batch=batch)

    def last_batch(self) -> int:
        """Return the ID of the latest upserted batch, or -1 if there is none."""
        batch_ids = (
            version.properties.get("batch")
            for version in history(self.spark, self.folder)
        )
        return next((batch_id for batch_id in batch_ids if batch_id is not None), -1)

    def read(self) -> DataFrame:
        """Return the current state of the table by merging the deltas into the latest snapshot."""
        versions = self._live_versions()
        if not versions:
            raise FileNotFoundError(f"nothing has been stored in {self.folder}")
        *deltas, snapshot_df = (version.read("rows") for version in versions)
        if not deltas:
            return snapshot_df
        changes_df = reduce(
            DataFrame.unionByName,
            (df.withColumn("_age", lit(age)) for age, df in enumerate(deltas)),
        )
        latest_df = (
            deltas[0]
            if len(deltas) == 1
            else self._youngest(changes_df, snapshot_df.columns)
        )
        return snapshot_df.join(changes_df, list(self.keys), "left_anti").unionByName(
            latest_df
        )

    def _youngest(self, changes_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return (
            changes_df.groupBy(*self.keys)
            .agg(min_by(struct(*columns), "_age").alias("row"))
            .select("row.*")
        )

    def _live_versions(self) -> list[Version]:
        """Return the versions back to and including the latest snapshot, newest first."""
        versions = []
        for version in history(self.spark, self.folder):
            versions.append(version)
            if version.properties["full"]:
                break
        return versions

    def _write(self, rows: DataFrame, full: bool, batch: int | None) -> None:
        with publish(self.spark, self.folder, full=full, batch=batch) as version:
            version.write("rows", rows)
