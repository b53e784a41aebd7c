"""Ingestion of text files and zip archives into typed tables. Bad input is quarantined and never fails the job."""

from collections.abc import Sequence
from functools import partial
from operator import call

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, struct, substring_index, when

from halfstar.session import run_concurrently
from halfstar.sources.archives import (
    ARCHIVE_PATTERN,
    find_archives,
    list_members,
    read_member_metadata,
    unpack,
)
from halfstar.sources.scratch import temporary_tables
from halfstar.sources.store import Version, publish, publish_table
from halfstar.sources.tables import RATING_COLUMNS
from halfstar.sources.text import (
    CATALOG_FILE,
    CATALOG_PATTERN,
    RATINGS_FILE,
    RATINGS_PATTERN,
    get_latest_catalog_entries,
    parse_catalog_lines,
    parse_rating_lines,
    read_lines,
    list_skipped_files,
)

# Partitioning by this column writes both loaded and quarantined rows in one pass and one commit.
OUTCOME_COLUMN = "outcome"


def validate_rating_lines(
    lines: DataFrame,
    lineage_cols: Sequence[str] = ("file_name",),
    text_col: Column | None = None,
) -> DataFrame:
    """Return each line's ``lineage_cols``, typed fields and ``outcome``, plus raw text and ``reason`` if quarantined.

    Pass ``text_col`` if line endings have already been stripped.
    """
    is_invalid = col("reason").isNotNull()
    outcome = when(is_invalid, "quarantined").otherwise("loaded").alias(OUTCOME_COLUMN)
    raw_line = when(is_invalid, col("line")).alias("line")
    return parse_rating_lines(lines, text_col).select(
        *lineage_cols, *RATING_COLUMNS, raw_line, "reason", outcome
    )


def loaded(validated: DataFrame) -> DataFrame:
    """Return the successfully parsed ratings from the output of :func:`validate_rating_lines`."""
    return validated.filter(col(OUTCOME_COLUMN) == "loaded").select(*RATING_COLUMNS)


def quarantined(validated: DataFrame) -> DataFrame:
    """Return the rejected lines from the output of :func:`validate_rating_lines`."""
    return validated.filter(col(OUTCOME_COLUMN) == "quarantined").select(
        "file_name", "line", "reason"
    )


def summarise_files(validated: DataFrame) -> DataFrame:
    """Summarise the output of :func:`validate_rating_lines` by file.

    Returns loaded and quarantined line counts, and the mean rating and latest timestamp of the loaded lines.
    """
    is_loaded = col(OUTCOME_COLUMN) == "loaded"
    return validated.groupBy("file_name").agg(
        count_if(is_loaded).alias("n_good"),
        count_if(~is_loaded).alias("n_bad"),
        avg(when(is_loaded, col("rating"))).alias("avg_rating"),
        F.max(when(is_loaded, col("ts"))).alias("last_ts"),
    )


def ingest_ratings(
    spark: SparkSession, folder: str, output: str, pattern: str = RATINGS_PATTERN
) -> DataFrame:
    """Load the rating files under ``folder`` into the ``ratings`` table, and return its ``loaded`` partition.

    Files that do not match ``pattern`` are listed in ``skipped``.
    """
    with publish(spark, output) as version:
        version.write("skipped", list_skipped_files(spark, folder, pattern))
        return loaded(
            version.write(
                "ratings",
                validate_rating_lines(read_lines(spark, folder, pattern)),
                [OUTCOME_COLUMN],
            )
        )


def ingest_catalog(
    spark: SparkSession, folder: str, output: str, pattern: str = CATALOG_PATTERN
) -> DataFrame:
    """Load every line of the catalog files under ``folder`` into the ``catalog`` table, and return it.

    Files that do not match ``pattern`` are listed in ``skipped``.
    """
    entries = parse_catalog_lines(read_lines(spark, folder, pattern)).select(
        "item_id", "title", "genres"
    )
    with publish(spark, output) as version:
        version.write_all(
            {"catalog": entries, "skipped": list_skipped_files(spark, folder, pattern)}
        )
    return version.read("catalog")


def quarantine_rejects(lines: DataFrame, output: str) -> DataFrame:
    """Write invalid rating lines to the ``quarantine`` table, unchanged and with their rejection ``reason``."""
    rejects = parse_rating_lines(lines).filter(col("reason").isNotNull())
    return publish_table(rejects.select(*lines.columns, "reason"), output, "quarantine")


def extract_member(
    spark: SparkSession, folder: str, output: str, name: str = RATINGS_FILE
) -> DataFrame:
    """Extract members named ``name`` from the archives under ``folder`` into the ``lines`` table, and return it.

    Archives that cannot be fully read produce no lines and are listed in ``damaged`` with the reason.
    """
    with publish(spark, output) as version, temporary_tables():
        extracted = unpack(list_members(spark, folder), [name])
        version.write_all(
            {"lines": extracted.lines.drop("member_no"), "damaged": extracted.damaged}
        )
    return version.read("lines")


def ingest_archives(
    spark: SparkSession, folder: str, output: str, pattern: str = ARCHIVE_PATTERN
) -> DataFrame:
    """Load the archives under ``folder`` with :func:`write_archive_tables`, and return the loaded ratings."""
    with publish(spark, output) as version, temporary_tables():
        write_archive_tables(version, *find_archives(spark, folder, pattern))
    return enriched_ratings(version.read("ratings"))


def enriched_ratings(validated: DataFrame) -> DataFrame:
    """Return the ``loaded`` partition of the ``ratings`` table written by :func:`write_archive_tables`."""
    return validated.filter(col(OUTCOME_COLUMN) == "loaded").select(
        "file_name", *RATING_COLUMNS, "title", "genres"
    )


def write_archive_tables(
    version: Version, archives: DataFrame, skipped: DataFrame
) -> None:
    """Write ``ratings``, ``entries`` (each archive's catalog), the ``damaged`` archives and the ``skipped`` files.

    ``ratings`` holds every rating line of the readable archives, validated in the same way as plain text files,
    with its member and line number and the title and genres from that archive's last catalog entry for the item.
    """
    spark, text_col = version.spark, col("line")

    def write_catalog_and_ratings(lines: DataFrame) -> None:
        is_rating = substring_index("member", "/", -1) == RATINGS_FILE
        catalog_lines = lines.filter(~is_rating).withColumn(
            "line_id", struct("member_no", "line_no")
        )
        catalog = version.write(
            "entries",
            get_latest_catalog_entries(
                parse_catalog_lines(catalog_lines, text_col), "file_name"
            ),
        )
        validated = validate_rating_lines(
            lines.filter(is_rating), ["file_name", "member", "line_no"], text_col
        )
        version.write(
            "ratings",
            validated.join(catalog, ["file_name", "item_id"], "left"),
            [OUTCOME_COLUMN],
        )

    def load_archives() -> None:
        with temporary_tables():
            extracted = unpack(
                read_member_metadata(archives), [RATINGS_FILE, CATALOG_FILE]
            )
            run_concurrently(
                spark,
                call,
                [
                    partial(write_catalog_and_ratings, extracted.lines),
                    partial(version.write, "damaged", extracted.damaged),
                ],
            )

    run_concurrently(
        spark, call, [load_archives, partial(version.write, "skipped", skipped)]
    )
