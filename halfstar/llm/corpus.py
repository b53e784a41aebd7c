"""Helpers for reading and cleaning document tables and passing their text to Python in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.sources.scratch import materialize

Item = TypeVar("Item")

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024**2

# For shuffles larger than the corpus: delete the shuffle files as soon as the result is materialized.
SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Fixed overhead added to each item's size, so that empty items still count towards the batch limit.
ITEM_OVERHEAD = 64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_key(
    df: DataFrame, key_col: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key_col`` and keep the row with the greatest ``order_col`` for each key.

    The key column is checked for duplicates first, so full rows are not shuffled if the keys are already unique.
    """
    non_null_df = df.where(col(key_col).isNotNull())
    if non_null_df.groupBy(key_col).count().where(col("count") > 1).count() == 0:
        return non_null_df
    row = col("row")
    max_row = max_by(row, struct(row[order_col], to_json(row))).alias("row")
    return materialize(
        non_null_df.select(key_col, struct("*").alias("row"))
        .groupBy(key_col)
        .agg(max_row)
        .select("row.*")
    )


def select_document_texts(docs: DataFrame, *columns: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``text`` as non-null UTF-8 bytes, and ``columns``."""
    limit_batch_bytes(docs.sparkSession)
    unique_docs = deduplicate_by_key(docs.select("doc_id", "text", *columns))
    return unique_docs.select(
        col("doc_id").cast("bigint"), to_utf8_bytes(col("text")).alias("text"), *columns
    )


def to_utf8_bytes(text: Column) -> Column:
    """Convert text to valid UTF-8 bytes, treating null as empty."""
    return make_valid_utf8(coalesce(text.cast("string"), lit(""))).cast("binary")


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Spark's default suits short rows; with documents, a worker would need hundreds of megabytes.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def total_bytes(texts: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def exclude_doc_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on id. The ids are materialized so Spark broadcasts them only if small."""
    ids = materialize(excluded.select("doc_id"))
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")


def with_text(document: Column, text: Column, columns: Iterable[str]) -> Column:
    """Replace the text in the ``document`` struct, and update ``n_chars`` if it is in ``columns``."""
    updated = document.withField("text", text)
    return (
        updated.withField("n_chars", length(text).cast("bigint"))
        if "n_chars" in columns
        else updated
    )


def compute_text_metrics(
    texts: DataFrame, metric_fn: Callable[..., tuple], schema: str, *input_cols: str
) -> DataFrame:
    """Replace ``text`` with the columns in ``schema``, computed for each row by ``metric_fn(text, *input_cols)``."""
    metric_schema = StructType.fromDDL(schema)
    output_schema = StructType([*texts.drop("text").schema, *metric_schema])
    arrow_type = pa.struct(to_arrow_schema(metric_schema))
    names = output_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metrics = pa.array(
                [
                    metric_fn(*row)
                    for row in iter_rows([batch.select(["text", *input_cols])])
                ],
                arrow_type,
            )
            yield pa.record_batch(
                [*batch.drop_columns(["text"]).columns, *metrics.flatten()], names=names
            )

    return texts.mapInArrow(process_batches, output_schema)


def repartition_and_group(df: DataFrame, n_partitions: int, *keys: str) -> GroupedData:
    """Group ``df`` by ``keys`` in ``n_partitions`` partitions, for work whose cost Spark cannot infer from data size.

    The columns are re-aliased, so the result can be cogrouped with a DataFrame of the same lineage without ambiguity.
    """
    return df.repartition(n_partitions, *keys).toDF(*df.columns).groupBy(*keys)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def make_batch_builder(schema: str) -> Callable[[Iterable[tuple]], pa.RecordBatch]:
    """Return a function, for use on executors, that converts tuples to an Arrow batch with ``schema``."""
    arrow_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))
    return lambda rows: pa.RecordBatch.from_struct_array(
        pa.array(list(rows), arrow_type)
    )


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Yield batches of consecutive ``items``, flushing each batch once its total size reaches or exceeds ``limit``."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += size_fn(item) + ITEM_OVERHEAD
        if total_size >= limit:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[tuple[tuple, ...]]:
    """Yield columnar blocks of documents with about ``block_bytes`` of text each. Text must be the second column."""
    for block in batch_by_size(
        iter_rows(batches), lambda row: len(row[1]), block_bytes
    ):
        yield tuple(zip(*block))
