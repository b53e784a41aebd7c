"""SentencePiece encoding and decoding, with a distributed cache of distinct chunks for encoding.

A chunk is a run of whitespace markers plus the following word. If no piece in the model spans a word
and the next marker, a chunk is tokenized the same way in any context. Each block of documents is
therefore dictionary-encoded into its distinct chunks and a layout recording their positions. Chunks
are hash-partitioned into buckets, tokenized once for the whole corpus, and their token ids are joined
back to the layout. A block requests each chunk only once, regardless of its frequency.

When buckets get too large for one task, at about 70 GB of text, they are salted into sub-partitions,
each with its own cache. This keeps the work per task bounded as the corpus grows.
"""

import math
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, pmod, when, xxhash64
from sentencepiece import SentencePieceProcessor

from halfstar.llm.corpus import (
    make_batch_builder,
    select_document_texts,
    limit_batch_bytes,
    batch_by_size,
    iter_rows,
    iter_text_blocks,
    total_bytes,
)
from halfstar.llm.parcels import (
    compress_integers,
    compress_strings,
    decompress_integers,
    decompress_strings,
)
from halfstar.llm.tokens import ID_BYTES, read_tokenizer_file

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"
BLOCK_BYTES = 32 * 1024**2
CHUNKS_PER_BATCH = 200_000
MAX_CACHED_CHUNKS = 1_000_000

# Vocabulary size grows roughly with the square root of corpus size, so the bucket count scales the same way.
ROOT_BYTES_PER_BUCKET = 1024

# Each task processes as many payloads as this number of blocks produces.
BLOCKS_PER_TASK = 8

# Chunks are stored without their leading marker because the model prepends one to every input.
CHUNK_START = re.compile(rb" (?<=[^ ] )")

# Detects normalization: any whitespace, case, width or Unicode composition rule would change this text.
PROBE_TEXT = " A  ﬁ\té\nＡ  "

# Each row holds a block's layout (in LAYOUT_BUCKET), its request to one bucket, or that bucket's response.
PAYLOAD_SCHEMA = "bucket int, block bigint, parts array<binary>"
LAYOUT_BUCKET = -1


def encode_documents(
    docs: DataFrame, model_path: str | None = None, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id`` and token ``ids``, identical to encoding each full text without BOS or EOS tokens.

    If the model normalizes text or has pieces that cross markers, each text is a single chunk. Null or
    empty text has no tokens. Rows with a null id are dropped and the rest are deduplicated by id.
    """
    model = read_tokenizer_file(model_path, DEFAULT_MODEL)
    to_batch = make_batch_builder(PAYLOAD_SCHEMA)
    by_word = splits_at_markers(SentencePieceProcessor(model_proto=model))
    texts = select_document_texts(docs)
    corpus_bytes = total_bytes(texts)
    n_buckets = 1 + math.isqrt(corpus_bytes) // ROOT_BYTES_PER_BUCKET
    n_salts = 1 + corpus_bytes // (BLOCKS_PER_TASK * block_bytes * n_buckets)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, block in iter_text_blocks(batches, block_bytes):
            yield to_batch(
                _build_block_requests(
                    doc_ids, (_split_chunks(text, by_word) for text in block), n_buckets
                )
            )

    def encode_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = ChunkCache(model)
        for bucket, payloads in groupby(iter_rows(batches), itemgetter(0)):
            cache.clear()
            for _, block_id, parts in payloads:
                yield to_batch(
                    [
                        (
                            bucket,
                            block_id,
                            parts if bucket == LAYOUT_BUCKET else cache.answer(*parts),
                        )
                    ]
                )

    # Sort so that a retried task produces the same blocks.
    payloads = texts.sortWithinPartitions("doc_id").mapInArrow(
        build_requests, PAYLOAD_SCHEMA
    )
    salt = when(col("bucket") == LAYOUT_BUCKET, col("block")).otherwise(
        pmod(xxhash64("block"), n_salts)
    )
    by_bucket = payloads.repartition(
        n_buckets * n_salts, "bucket", salt
    ).sortWithinPartitions("bucket")
    responses = by_bucket.mapInArrow(encode_requests, PAYLOAD_SCHEMA)
    return responses.groupBy("block").applyInArrow(
        _reassemble_blocks, "doc_id bigint, ids array<int>"
    )


def decode_documents(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``ids`` into the ``text`` column. Null token ids are skipped and a null array decodes to empty text."""
    model = read_tokenizer_file(model_path, DEFAULT_MODEL)
    limit_batch_bytes(encoded.sparkSession)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            yield pa.array(
                [_decode(processor, ids.values) for ids in batch], pa.string()
            )

    return encoded.withColumn("text", decode("ids"))


def splits_at_markers(processor: SentencePieceProcessor) -> bool:
    """Check that normalization only marks spaces and the start of the text, and no piece has a marker after a word."""
    pieces = processor.id_to_piece(list(range(processor.vocab_size())))
    only_adds_markers = processor.normalize(
        PROBE_TEXT
    ) == SPACE_MARKER + PROBE_TEXT.replace(" ", SPACE_MARKER)
    return (
        only_adds_markers
        and SPACE_MARKER in pieces
        and not any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces)
    )


class ChunkCache(dict):
    """Per-bucket cache mapping chunks to token ids. It is cleared when full to limit task memory."""

    def __init__(self, model: bytes) -> None:
        super().__init__()
        self._processor = SentencePieceProcessor(model_proto=model)

    def __missing__(self, chunk: bytes) -> bytes:
        ids = (
            self._processor.encode(chunk)
            if chunk
            else [self._processor.piece_to_id(SPACE_MARKER)]
        )
        return self.setdefault(chunk, array("i", ids).tobytes())

    def answer(self, request: bytes) -> list[bytes]:
        """Return two compressed payloads: the token count of each requested chunk and the concatenated token ids."""
        if len(self) > MAX_CACHED_CHUNKS:
            self.clear()
        encoded_chunks = list(map(self.__getitem__, decompress_strings(request)))
        token_counts = np.fromiter(map(len, encoded_chunks), np.int32) // ID_BYTES
        return [
            compress_integers(token_counts),
            compress_integers(np.frombuffer(b"".join(encoded_chunks), np.int32)),
        ]


def _split_chunks(text: bytes, by_word: bool) -> list[bytes]:
    if not text:
        return []
    return (
        CHUNK_START.split(text.replace(SPACE_MARKER.encode(), b" "))
        if by_word
        else [text]
    )


def _build_block_requests(
    doc_ids: Sequence[int], documents: Iterable[list[bytes]], n_buckets: int
) -> Iterator[tuple]:
    """Yield a block's layout and per-bucket requests. Frequent chunks get the smallest codes, which compress best."""
    chunk_to_code = defaultdict(count().__next__)
    codes = array("i")
    chunk_counts = array("i")
    for chunks in documents:
        codes.extend(map(chunk_to_code.__getitem__, chunks))
        chunk_counts.append(len(chunks))
    by_frequency = np.argsort(-np.bincount(np.asarray(codes)), kind="stable")
    distinct_chunks = np.array(list(chunk_to_code), object)[by_frequency]
    buckets = (np.fromiter(map(crc32, distinct_chunks), np.int64) % n_buckets).astype(
        np.int32
    )
    ranks = np.argsort(by_frequency).astype(np.int32)[np.asarray(codes)]

    block_id = doc_ids[0]
    yield LAYOUT_BUCKET, block_id, [
        compress_integers(part)
        for part in (np.array(doc_ids), np.asarray(chunk_counts), ranks, buckets)
    ]
    order = np.argsort(buckets, kind="stable")
    distinct_buckets, bucket_starts = np.unique(buckets[order], return_index=True)
    for bucket, indices in zip(
        distinct_buckets.tolist(), np.split(order, bucket_starts[1:])
    ):
        yield bucket, block_id, [compress_strings(distinct_chunks[indices])]


def _reassemble_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebuild each document's token ids by joining a block's responses to its layout by position."""
    (doc_ids, *layout), *responses = (
        parts for _, _, parts in sorted(iter_rows(batches))
    )
    doc_ids = decompress_integers(doc_ids, np.int64)
    chunk_counts, codes, buckets = (
        decompress_integers(part, np.int32) for part in layout
    )
    token_counts, ids = (
        np.concatenate(
            [
                np.empty(0, np.int32),
                *(
                    decompress_integers(parts[part_index], np.int32)
                    for parts in responses
                ),
            ]
        )
        for part_index in range(2)
    )
    response_indices = np.argsort(np.argsort(buckets, kind="stable"))
    ids_by_code = pa.ListArray.from_arrays(_sizes_to_offsets(token_counts), ids).take(
        response_indices
    )

    doc_offsets = _sizes_to_offsets(chunk_counts)
    for row_indices in batch_by_size(
        range(len(doc_ids)), chunk_counts.item, CHUNKS_PER_BATCH
    ):
        batch_offsets = doc_offsets[row_indices[0] : row_indices[-1] + 2]
        chunks = ids_by_code.take(codes[batch_offsets[0] : batch_offsets[-1]])
        documents = pa.ListArray.from_arrays(
            chunks.offsets.take(batch_offsets - batch_offsets[0]), chunks.values
        )
        yield pa.record_batch(
            [doc_ids[row_indices], documents], names=["doc_id", "ids"]
        )


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], sizes.cumsum()]).astype(np.int32)


def _decode(processor: SentencePieceProcessor, ids: pa.Array | None) -> str:
    return "" if ids is None else processor.decode(ids.drop_null().to_numpy().tolist())
