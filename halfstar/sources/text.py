"""Readers and parsers for headerless, ``::``-delimited ratings and catalog files.

Files are selected by a case-insensitive name pattern, in which ``*`` is a wildcard.
Lines are read verbatim: a leading byte order mark (BOM, U+FEFF) is preserved in a file's first line, as it
is in an archive or a table of lines, so that validation gives the same result for every input format.

Spark's reader strips the BOM, so it has to be restored. On filesystems that Arrow supports, it is detected from
the first three bytes of each file. Elsewhere, it is inferred when the lines total three bytes less than the file size.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    col,
    concat,
    concat_ws,
    explode,
    get,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    replace,
    size,
    split,
    struct,
    trim,
    url_decode,
    when,
    xxhash64,
    zeroifnull,
)

from halfstar.functions.fields import (
    SEPARATOR,
    drop_carriage_return,
    parse_id,
    parse_rating,
    parse_seconds,
    split_fixed,
)
from halfstar.sources import files
from halfstar.sources.ranges import Storage
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import STREAM_OPTIONS

# Standard file names and patterns for the two input types.
RATINGS_FILE = "ratings.dat"
CATALOG_FILE = "movies.dat"
RATINGS_PATTERN = "ratings*.dat"
CATALOG_PATTERN = "movies*.dat"

BYTE_ORDER_MARK = "\ufeff"

# Extensions that Spark decompresses. The size of these files cannot be compared with their line lengths.
COMPRESSED_SUFFIX_REGEX = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"

# Parser for each field of a rating line, in field order.
RATING_FIELD_PARSERS = {
    "user_id": parse_id,
    "item_id": parse_id,
    "rating": parse_rating,
    "ts": parse_seconds,
}

# Split on line feeds only, so a stray carriage return stays part of its line.
_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def read_lines(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively read the files under ``folder`` that match ``pattern`` as ``file_name``, ``line_id`` and ``line``.

    The pattern may also match a directory of part files. ``file_name`` is the path relative to
    ``folder``; ``line_id`` orders lines by that path, then by their position in the file.
    """
    text_df = (
        spark.read.schema("line string")
        .options(**_READ_OPTIONS)
        .text(folder)
        .filter(_build_path_filter(spark, folder, pattern))
    )
    file_name = relative_path(spark, folder).alias("file_name")
    position = monotonically_increasing_id().alias("place")
    line_id = struct(
        file_name, col("_metadata.file_block_start").alias("block"), position
    )
    source_cols = [line_id.alias("line_id"), file_name]
    if not Storage().reaches(files.uri(spark, folder)):
        lines_df = _restore_bom_from_file_size(
            text_df.select(*source_cols, "line", "_metadata.file_size")
        )
    elif _any_file_has_bom(_filter_by_pattern(text_df, folder, pattern)):
        lines_df = text_df.select(
            *source_cols, _restore_leading_bom("line").alias("line")
        )
    else:
        return text_df.select(*source_cols, "line")
    return lines_df.union(
        _find_bom_only_files(spark, folder, pattern).select(
            *source_cols, lit(BYTE_ORDER_MARK)
        )
    )


def stream_lines(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Stream ``file_name`` and ``line`` from the files that match ``pattern`` as they arrive under ``folder``.

    Requires a filesystem that Arrow supports. A file containing only a BOM, with no line feed, is treated as empty.
    """
    text_df = spark.readStream.options(**STREAM_OPTIONS, **_READ_OPTIONS).text(folder)
    matched_df = text_df.filter(_build_path_filter(spark, folder, pattern))
    return matched_df.select(
        relative_path(spark, folder).alias("file_name"),
        _restore_leading_bom("value").alias("line"),
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list non-empty files: ``path``, ``length``, ``modificationTime`` and ``content`` (read only if selected)."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )


def list_skipped_files(spark: SparkSession, folder: str, *patterns: str) -> DataFrame:
    """Return ``file_name`` and ``length`` of the non-empty files under ``folder`` that match none of ``patterns``."""
    skipped_df = list_files(spark, folder).filter(
        ~_build_path_filter(spark, folder, *patterns)
    )
    return skipped_df.select(relative_path(spark, folder).alias("file_name"), "length")


def fingerprint(
    spark: SparkSession,
    folder: str,
    patterns: Sequence[str] = (RATINGS_PATTERN, CATALOG_PATTERN),
) -> int:
    """Return a hash that changes when a file matching any of ``patterns`` is added, removed or rewritten."""
    files_df = list_files(spark, folder).filter(
        _build_path_filter(spark, folder, *patterns)
    )
    return files_df.agg(
        zeroifnull(bit_xor(xxhash64("path", "length", "modificationTime")))
    ).collect()[0][0]


def path_matches(path: Column, *patterns: str) -> Column:
    """Check whether the file name or any directory name in ``path`` matches one of ``patterns``."""
    name_regex = "|".join(
        "[^/]*".join(map(re.escape, pattern.split("*"))) for pattern in patterns
    )
    return path.rlike(rf"(?iu)(\A|/)({name_regex})(/|\z)")


def relative_path(
    spark: SparkSession, folder: str, uri_col: str = "_metadata.file_path"
) -> Column:
    """Convert ``uri_col``, by default each row's source file, to a path relative to ``folder``."""
    depth = files.absolute_path(spark, folder).rstrip("/").count("/")
    encoded_path = regexp_extract(
        uri_col, rf"\A[^:/]+:(?://[^/]*)?(?:/[^/]+){{{depth}}}/(.*)", 1
    )
    # Escape plus signs: they are literal in a URI, but url_decode follows form encoding and turns them into spaces.
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def parse_rating_lines(lines_df: DataFrame, text: Column | None = None) -> DataFrame:
    """Parse ``line`` into four typed columns and add a rejection ``reason``, which is null for valid lines.

    The reason is the first failed check: ``blank``, ``field_count``, then the name of an invalid field.
    Pass ``text`` if line endings have already been stripped.
    """
    text = drop_carriage_return(col("line")) if text is None else text
    split_df = lines_df.withColumn(
        "_fields", split(text, SEPARATOR, len(RATING_FIELD_PARSERS) + 1)
    )
    parsed_cols = {
        name: parse(get("_fields", index))
        for index, (name, parse) in enumerate(RATING_FIELD_PARSERS.items())
    }
    reason = when(trim(text) == "", "blank").when(
        size("_fields") != len(RATING_FIELD_PARSERS), "field_count"
    )
    for name in RATING_FIELD_PARSERS:
        reason = reason.when(col(name).isNull(), name)
    # The explode blocks predicate pushdown of filters on the reason, which would otherwise split each line many times.
    return (
        split_df.withColumns(parsed_cols)
        .withColumn("reason", explode(array(reason)))
        .drop("_fields")
    )


def parse_catalog_lines(lines_df: DataFrame, text: Column | None = None) -> DataFrame:
    """Parse ``line`` into ``item_id`` (null if invalid) and the verbatim ``title`` and ``genres``.

    Pass ``text`` if line endings have already been stripped.
    """
    item_id, title, genres = split_fixed(
        drop_carriage_return(col("line")) if text is None else text, 3
    )
    return lines_df.withColumns(
        {"item_id": parse_id(item_id), "title": title, "genres": genres}
    )


def get_latest_catalog_entries(entries_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the parsed catalog entry with the highest ``line_id`` for each item within ``group_cols``."""
    by_item = entries_df.filter(col("item_id").isNotNull()).groupBy(
        *group_cols, "item_id"
    )
    latest_df = by_item.agg(max_by(struct("title", "genres"), "line_id").alias("entry"))
    return latest_df.select(*group_cols, "item_id", "entry.*")


def _build_path_filter(spark: SparkSession, folder: str, *patterns: str) -> Column:
    """Build a path-only predicate, which Spark applies during file listing, before opening any file."""
    return path_matches(relative_path(spark, folder), *patterns)


def _filter_by_pattern(df: DataFrame, folder: str, pattern: str) -> DataFrame:
    files_df = files.input_files(df).select(
        relative_path(df.sparkSession, folder, "uri").alias("file_name"), "uri"
    )
    return files_df.filter(path_matches(col("file_name"), pattern))


def _any_file_has_bom(files_df: DataFrame) -> bool:
    """Check the first three bytes of every file, so that input without BOMs can skip the per-line Python UDF."""
    return files_df.filter(_is_first_row_of_bom_file(col("uri"))).count() > 0


def _find_bom_only_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Find files containing only a BOM, for which Spark's reader returns no rows. Larger files are not opened."""
    bom = BYTE_ORDER_MARK.encode()
    is_bom_only = (col("length") == len(bom)) & (col("content") == lit(bom))
    return list_files(spark, folder).filter(
        _build_path_filter(spark, folder, pattern) & is_bom_only
    )


def _restore_bom_from_file_size(lines_df: DataFrame) -> DataFrame:
    """Prepend a BOM to the first line of each file whose ``file_size`` exceeds its total line bytes by the BOM length.

    The lines are materialized so that the aggregation and the join see the same ``line_id`` values.
    """
    materialized_df = materialize(lines_df)
    bom_length = len(BYTE_ORDER_MARK.encode())
    missing_bytes = (F.max("file_size") - F.sum(octet_length("line") + 1)).alias(
        "unexplained"
    )
    uncompressed_df = materialized_df.filter(
        ~col("file_name").rlike(COMPRESSED_SUFFIX_REGEX)
    )
    file_stats_df = uncompressed_df.groupBy("file_name").agg(
        F.min("line_id").alias("line_id"), missing_bytes
    )
    # Allow one byte less, because the last line may have no trailing line feed.
    bom_files_df = file_stats_df.filter(
        col("unexplained").isin(bom_length - 1, bom_length)
    )
    joined_df = materialized_df.join(
        materialize(bom_files_df.select("line_id", lit(BYTE_ORDER_MARK).alias("mark"))),
        "line_id",
        "left",
    )
    return joined_df.select(
        "line_id", "file_name", concat_ws("", "mark", "line").alias("line")
    )


def _restore_leading_bom(line_col: str) -> Column:
    """Return ``line_col`` of a text file scan, restoring the leading BOM that Spark's reader strips."""
    needs_bom = _is_first_row_of_bom_file(
        when(col("_metadata.file_block_start") == 0, col("_metadata.file_path"))
    )
    return concat(when(needs_bom, BYTE_ORDER_MARK).otherwise(""), line_col)


def _is_first_row_of_bom_file(uri: Column) -> Column:
    """Flag the first of a task's consecutive rows with the same ``uri``, if that file starts with a BOM."""
    bom = BYTE_ORDER_MARK.encode()

    @arrow_udf("boolean")
    def detect_bom(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        storage, previous_uri = Storage(), None
        for uris in batches:
            runs = pc.run_end_encode(uris)
            has_bom = np.zeros(len(uris), bool)
            for first_row, current_uri in zip(
                [0, *runs.run_ends.to_pylist()], runs.values.to_pylist()
            ):
                if current_uri not in (None, previous_uri):
                    with storage.open(current_uri, len(bom)) as file:
                        has_bom[first_row] = file.read(len(bom)) == bom
                previous_uri = current_uri
            yield pa.array(has_bom)

    # The result depends on the preceding rows, so Spark must not push filters below this UDF.
    return detect_bom.asNondeterministic()(uri)
