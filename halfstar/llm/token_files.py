"""Parquet storage for a tokenised corpus, laid out for selective reads.

``<folder>/tokens`` has one row per document, in shards sorted by ``doc_id``. The token ids are a
dictionary-encoded list column; the other columns are mostly increasing and are delta-encoded. Row groups
and pages are small and indexed, so a filter on ``doc_id`` reads only a few pages, and a query without
``ids`` reads no token data. ``<folder>/shards`` stores each shard's offset in the global token
stream. It is written last, so it also serves as a completion marker.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit

from halfstar.llm.corpus import select_document_texts, iter_text_blocks, total_bytes
from halfstar.llm.tokens import (
    DEFAULT_TOKENIZER,
    END_ID,
    TEXT_BYTES_PER_CALL,
    DocumentEncoder,
    read_tokenizer_file,
)

# A shard is identified by the id of its first document.
METADATA_COLUMNS = ("doc_id", "shard", "start_in_shard", "n_tokens")
TOKENS_SCHEMA = ", ".join(
    [*(f"{name} bigint" for name in METADATA_COLUMNS), "ids array<int>"]
)
SHARDS_SCHEMA = (
    "shard bigint, shard_documents bigint, shard_tokens bigint, shard_start bigint"
)


@dataclass(frozen=True)
class FileLayout:
    """Shard, row group and page sizing. ``shards`` defaults to roughly one per ``shard_text_bytes`` of text."""

    shards: int | None = None
    shard_text_bytes: int = 32 * 1024**2
    row_group_bytes: int = 8 * 1024**2
    page_bytes: int = 256 * 1024
    page_rows: int = 256

    def writer_options(self) -> dict[str, str]:
        """Return Parquet writer options. The v2 writer delta-encodes integers when dictionary encoding is off."""
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": "64",
            **{
                f"parquet.enable.dictionary#{name}": "false"
                for name in METADATA_COLUMNS
            },
        }


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    layout: FileLayout = FileLayout(),
) -> None:
    """Encode every document, append ``end_id``, and write the files to a new ``folder``.

    Texts are sorted before encoding, so the tokens are written once and never shuffled. A null or empty
    text encodes to just ``end_id``. Rows with a null id are dropped and the rest are deduplicated by id.
    """
    vocabulary = read_tokenizer_file(tokenizer_path, DEFAULT_TOKENIZER)
    texts = select_document_texts(docs)
    partitioned = texts.repartitionByRange(
        layout.shards or 1 + total_bytes(texts) // layout.shard_text_bytes, "doc_id"
    )
    encoded = partitioned.sortWithinPartitions("doc_id").mapInArrow(
        lambda batches: _encode_shard(batches, DocumentEncoder(vocabulary, end_id)),
        TOKENS_SCHEMA,
    )
    encoded.write.options(**layout.writer_options()).parquet(f"{folder}/tokens")

    totals = [
        count("*").alias("shard_documents"),
        F.sum("n_tokens").alias("shard_tokens"),
    ]
    shards = _read_tokens(docs.sparkSession, folder).groupBy("shard").agg(*totals)
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - col(
        "shard_tokens"
    )
    shards.withColumn("shard_start", shard_start).write.parquet(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the document's offset in the global token stream), ``n_tokens`` and ``ids``."""
    return _with_global_offset(_read_tokens(spark, folder), _read_shards(spark, folder))


def read_token_range(
    spark: SparkSession, folder: str, first: int, stop: int
) -> DataFrame:
    """Read positions ``[first, stop)`` of the global token stream as ``doc_id``, ``start`` and ``ids``.

    The range is translated into filters on stored columns, so predicate pushdown skips row groups and pages outside it.
    """
    shard = col("shard")
    shard_start = col("shard_start")
    start_in_shard = col("start_in_shard")
    shards = _read_shards(spark, folder).filter(
        (shard_start < stop) & (shard_start + col("shard_tokens") > first)
    )
    min_shard, min_start, max_shard, max_start = shards.agg(
        F.min(shard), F.min(shard_start), F.max(shard), F.max(shard_start)
    ).first()
    tokens = _read_tokens(spark, folder).filter(lit(first < stop))
    if min_shard is not None:
        first_doc_start = (
            tokens.filter((shard == min_shard) & (start_in_shard <= first - min_start))
            .agg(F.max(start_in_shard))
            .first()[0]
            or 0
        )
        tokens = tokens.filter(
            (shard > min_shard)
            | (shard == min_shard) & (start_in_shard >= first_doc_start)
        )
        tokens = tokens.filter(
            (shard < max_shard)
            | (shard == max_shard) & (start_in_shard < stop - max_start)
        )
    slice_start = greatest("start", lit(first))
    length = least(col("start") + col("n_tokens"), lit(stop)) - slice_start
    ids = F.slice(
        "ids", (slice_start - col("start") + 1).cast("int"), length.cast("int")
    )
    return _with_global_offset(tokens, shards).select(
        "doc_id", slice_start.alias("start"), ids.alias("ids")
    )


def _read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(TOKENS_SCHEMA).parquet(f"{folder}/tokens")


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SHARDS_SCHEMA).parquet(f"{folder}/shards")


def _with_global_offset(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    start = col("shard_start") + col("start_in_shard")
    return tokens.join(shards, "shard").select(
        "doc_id", start.alias("start"), "n_tokens", "ids"
    )


def _encode_shard(
    batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder
) -> Iterator[pa.RecordBatch]:
    shard, tokens_written = None, 0
    for doc_ids, texts in iter_text_blocks(batches, TEXT_BYTES_PER_CALL):
        shard = doc_ids[0] if shard is None else shard
        ids = encoder.encode(texts)
        offsets = ids.offsets.to_numpy().astype(np.int64)
        metadata = [
            np.array(doc_ids),
            np.full(len(doc_ids), shard),
            tokens_written + offsets[:-1],
            np.diff(offsets),
        ]
        yield pa.record_batch([*metadata, ids], names=[*METADATA_COLUMNS, "ids"])
        tokens_written += offsets[-1]
