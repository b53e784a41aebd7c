"""Incremental sync of a directory of zip archives into tables.

Each run publishes a version, or *batch*, containing tables for only the new or modified archives,
plus a ``manifest`` that maps every archive currently in the directory to the batch holding its rows.
Readers use the latest manifest, so a modified archive's rows are replaced, a deleted archive's rows
are dropped, and an interrupted run has no effect.
"""

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit, when

from halfstar.plans.ingest import enriched_ratings, write_archive_tables
from halfstar.sources.archives import ARCHIVE_PATTERN, find_archives
from halfstar.sources.listing import FILE_METADATA_COLUMNS
from halfstar.sources.scratch import temporary_tables
from halfstar.sources.store import Version, current, history, publish

MAX_BATCHES = 32


@dataclass(frozen=True)
class SyncedArchives:
    """A snapshot of an archive directory as of one :func:`sync_archives` run."""

    version: Version

    @classmethod
    def load(cls, spark: SparkSession, output: str) -> "SyncedArchives":
        """Load the snapshot from the last completed run."""
        return cls(current(spark, output))

    def table(self, name: str) -> DataFrame:
        """Read ``ratings``, ``entries`` or ``damaged`` across batches, returning the same rows as a full reload."""
        manifest = self.version.read("manifest")
        base_path = self.version.path.rpartition("/")[0]
        batch_dfs = (
            replace(self.version, path=f"{base_path}/{batch}")
            .read(name)
            .withColumn("batch", lit(batch))
            for batch in self.version.read_values("batches")["names"]
        )
        return (
            reduce(DataFrame.union, batch_dfs)
            .join(manifest, ["file_name", "batch"], "left_semi")
            .drop("batch")
        )

    def ratings(self) -> DataFrame:
        """Return the loaded ratings, enriched with titles and genres from their source archive."""
        return enriched_ratings(self.table("ratings"))

    def changes(self) -> DataFrame:
        """Return this run's ``n_archives`` and ``n_bytes`` per ``change``: new, rewritten, unchanged or withdrawn."""
        return self.version.read("changes")


def sync_archives(
    spark: SparkSession,
    folder: str,
    output: str,
    pattern: str = ARCHIVE_PATTERN,
    max_batches: int = MAX_BATCHES,
) -> SyncedArchives:
    """Incrementally sync ``output`` with the archives under ``folder``.

    An archive is unchanged if its path, size and modification time match the manifest. Readers never open
    more than ``max_batches`` batches: beyond that, the smallest are compacted by reloading their archives.
    """
    if max_batches < 1:
        raise ValueError(f"max_batches must be at least 1, but is {max_batches}")
    previous = next(history(spark, output), None)
    with publish(spark, output) as version, temporary_tables():
        current_batch, (archives, skipped) = version.path.rpartition("/")[
            2
        ], find_archives(spark, folder, pattern)
        previous_manifest = (
            previous.read("manifest")
            if previous
            else archives.limit(0).withColumn("batch", lit(current_batch))
        )
        diff = _diff_against_manifest(archives, previous_manifest)
        batch_sizes = (
            diff.filter("change = 'unchanged'")
            .groupBy("batch")
            .agg(F.sum("length").alias("n_bytes"))
        )
        retained_batches = [
            row.batch
            for row in batch_sizes.orderBy(desc("n_bytes"), "batch").take(
                max_batches - 1
            )
        ]

        is_retained = (col("change") == "unchanged") & col("batch").isin(
            retained_batches
        )
        batch_col = (
            when(is_retained, col("batch")).otherwise(current_batch).alias("batch")
        )
        manifest = version.write(
            "manifest",
            diff.filter("change != 'withdrawn'").select(*archives.columns, batch_col),
        )
        write_archive_tables(
            version, manifest.filter(col("batch") == current_batch), skipped
        )
        agg_exprs = count("*").alias("n_archives"), F.sum(
            coalesce("length", "known_length")
        ).alias("n_bytes")
        version.write("changes", diff.groupBy("change").agg(*agg_exprs))
        version.write_values("batches", names=[*retained_batches, current_batch])
    return SyncedArchives(version)


def _diff_against_manifest(archives: DataFrame, manifest: DataFrame) -> DataFrame:
    """Full outer join ``archives`` to ``manifest``, adding each archive's ``change`` and previous ``batch``, if any."""
    previous = manifest.select(*FILE_METADATA_COLUMNS, "batch").toDF(
        "file_name", "known_length", "known_modified", "batch"
    )
    change_expr = """CASE WHEN uri IS NULL THEN 'withdrawn' WHEN batch IS NULL THEN 'new'
                WHEN length = known_length AND modified = known_modified THEN 'unchanged' ELSE 'rewritten' END"""
    return archives.join(previous, "file_name", "full").withColumn(
        "change", expr(change_expr)
    )
