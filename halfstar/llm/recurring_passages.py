"""Find passages that each document shares with an earlier one by shuffling hashes of sliding word windows.

Every window in the corpus is hashed. Each block of documents is deduplicated map-side and emits only
the first occurrence of each window, so even a passage found in a third of all documents is shuffled
at most once per block. These occurrences are hash-partitioned into buckets as compressed payloads
and deduplicated again. A task's fan-out and fan-in are limited to about ``fan_out``: a corpus with
more blocks than that is shuffled in multiple passes.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_get,
    bit_or,
    bitwise_not,
    col,
    expr,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
)
from xxhash import xxh3_64_intdigest

from halfstar.llm.corpus import make_batch_builder, iter_text_blocks, total_bytes
from halfstar.llm.parcels import compress_integers, decompress_integers

PAYLOAD_SCHEMA = "bucket bigint, lane bigint, parcel binary"
LINK_COLUMNS = ("doc_id", "alignment", "source_id", "position")

# Consecutive windows are merged within each tile of a source document, using a 64-bit mask with one bit per window.
TILE_WORDS = 64

# Sentinel bucket for payloads that hold resolved links rather than windows.
RESOLVED_BUCKET = -1

# Sentinel alignment that no pair of real positions can produce. Prevents a window from merging with its neighbours.
SINGLETON_ALIGNMENT = 2**40


@dataclass(frozen=True)
class Exchange:
    """Shuffle settings that limit how much data a task holds at a time. They do not affect results."""

    block_bytes: int = 3 * 1024**2
    fan_out: int = 8192


def find_recurring_spans(
    texts: DataFrame, window_words: int, exchange: Exchange = Exchange()
) -> DataFrame:
    """Return, for each ``doc_id``, the spans of earlier documents that it duplicates.

    A span is ``length`` words starting at offset ``first`` in a ``tile`` of ``source_id``. Every window that also
    appears in a document with a smaller id is covered by an occurrence of one of these spans.
    """
    links = _find_window_links(texts, window_words, exchange)
    by_tile = links.groupBy(
        "doc_id", "alignment", "source_id", shiftright("position", 6).alias("tile")
    )
    tile_masks = by_tile.agg(
        bit_or(expr("shiftleft(1L, int(position % 64))")).alias("windows")
    )
    window_mask = col("windows")
    run_starts = _set_bit_positions(
        window_mask.bitwiseAND(bitwise_not(shiftleft(window_mask, 1)))
    )
    run_ends = _set_bit_positions(
        window_mask.bitwiseAND(bitwise_not(shiftrightunsigned(window_mask, 1)))
    )
    runs = tile_masks.select(
        "doc_id",
        "source_id",
        "tile",
        inline(arrays_zip(run_starts, run_ends)).alias("first", "last"),
    )
    length = col("last") - col("first") + window_words
    return runs.select(
        "doc_id", "source_id", "tile", "first", length.alias("length")
    ).distinct()


def _set_bit_positions(bitmask: Column) -> Column:
    return F.filter(
        sequence(lit(0), lit(63)), lambda position: bit_get(bitmask, position) == 1
    )


def _find_window_links(
    texts: DataFrame, window_words: int, exchange: Exchange
) -> DataFrame:
    """Link each duplicate window in ``doc_id`` to its ``position`` in an earlier document, ``source_id``.

    Windows that are consecutive in both documents have the same ``alignment``.
    """
    n_blocks = 1 + total_bytes(texts) // exchange.block_bytes
    n_passes = next(
        passes for passes in count(1) if exchange.fan_out**passes >= n_blocks
    )
    radix = math.ceil(n_blocks ** (1 / n_passes))
    to_batch = make_batch_builder(PAYLOAD_SCHEMA)

    def run_first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, block in iter_text_blocks(batches, exchange.block_bytes):
            windows, partition_hashes = _hash_windows(doc_ids, block, window_words)
            yield to_batch(
                _partition_windows(
                    windows, partition_hashes % radix, radix ** (n_passes - 1)
                )
            )

    def make_intermediate_pass(pass_index: int) -> Callable[[pa.Table], pa.Table]:
        def repartition_group(group: pa.Table) -> pa.Table:
            bucket = group["bucket"][0].as_py()
            if bucket == RESOLVED_BUCKET:
                return group
            windows = _delta_decode(group, 3)
            buckets = bucket * radix + windows[0] // radix ** (pass_index - 1) % radix
            return pa.Table.from_batches(
                [
                    to_batch(
                        _partition_windows(
                            windows, buckets, radix ** (n_passes - pass_index - 1)
                        )
                    )
                ]
            )

        return repartition_group

    payloads = texts.mapInArrow(run_first_pass, PAYLOAD_SCHEMA)
    for pass_index in range(1, n_passes):
        payloads = payloads.groupBy("bucket", "lane").applyInArrow(
            make_intermediate_pass(pass_index), PAYLOAD_SCHEMA
        )
    schema = ", ".join(f"{name} bigint" for name in LINK_COLUMNS)
    return payloads.groupBy("bucket", "lane").applyInArrow(_run_final_pass, schema)


def _hash_windows(
    doc_ids: Sequence[int], texts: Sequence[bytes], window_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash, document id and tagged position of all windows as rows, plus a first-pass partition hash.

    A tagged position is ``2 * position``. Its low bit is set later if the window repeats within its own document.
    """
    hashes_by_doc = [
        np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64) for text in texts
    ]
    word_counts = np.array([len(word_hashes) for word_hashes in hashes_by_doc])
    word_hashes = np.concatenate(
        [*hashes_by_doc, np.zeros(window_words, np.uint64)]
    ).view(np.int64)
    positions = np.arange(word_counts.sum()) - np.repeat(
        word_counts.cumsum() - word_counts, word_counts
    )
    valid_starts = np.flatnonzero(
        positions + window_words <= np.repeat(word_counts, word_counts)
    )
    coefficients = np.random.default_rng(0).integers(2**63, size=(2, window_words)) | 1
    hashes, partition_hashes = (
        np.correlate(word_hashes, row)[valid_starts] for row in coefficients
    )
    return (
        np.stack(
            [
                hashes,
                np.repeat(doc_ids, word_counts)[valid_starts],
                2 * positions[valid_starts],
            ]
        ),
        partition_hashes >> 32,
    )


def _deduplicate_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of each hash's first occurrence, and links to it from duplicates in later documents.

    A first occurrence that repeats within its own document is flagged in place in ``windows`` and represents
    all of those repeats. It later becomes a single-window passage, so it matches regardless of context.
    """
    hashes, doc_ids, tagged_positions = windows
    order = np.argsort(hashes)
    ties = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_first = np.ones(len(hashes), bool)
    is_first[order[ties]] = is_first[order[ties + 1]] = False

    duplicates = np.flatnonzero(~is_first)
    duplicates = duplicates[
        np.lexsort((tagged_positions[duplicates], doc_ids[duplicates]))
    ]
    _, unique_indices, inverse = np.unique(
        hashes[duplicates], return_index=True, return_inverse=True
    )
    first_indices = duplicates[unique_indices][inverse]
    is_first[first_indices] = True
    is_cross_doc = doc_ids[duplicates] != doc_ids[first_indices]
    tagged_positions[first_indices[~is_cross_doc & (duplicates != first_indices)]] |= 1

    targets = duplicates[is_cross_doc]
    sources = first_indices[is_cross_doc]
    position = tagged_positions[sources] // 2
    alignment = np.where(
        tagged_positions[targets] % 2 == 1,
        SINGLETON_ALIGNMENT + position % 2,
        tagged_positions[targets] // 2 - position,
    )
    return is_first, np.stack([doc_ids[targets], alignment, doc_ids[sources], position])


def _partition_windows(
    windows: np.ndarray, buckets: np.ndarray, n_salts: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield a payload of the links resolved within ``windows``, then one payload of first occurrences per bucket.

    Before the final pass a bucket is too large for one task, so it is salted into ``n_salts`` groups by ``lane``.
    """
    is_first, links = _deduplicate_windows(windows)
    salt = xxh3_64_intdigest(windows.sum(axis=1).tobytes()) >> 1
    if links.size:
        yield RESOLVED_BUCKET, salt, _delta_encode(links)
    order = np.flatnonzero(is_first)
    order = order[np.argsort(buckets[order], kind="stable")]
    for indices in np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1):
        if indices.size:
            yield int(buckets[indices[0]]), salt % n_salts, _delta_encode(
                windows[:, indices]
            )


def _run_final_pass(group: pa.Table) -> pa.Table:
    links = (
        _delta_decode(group, len(LINK_COLUMNS))
        if group["bucket"][0].as_py() == RESOLVED_BUCKET
        else _deduplicate_windows(_delta_decode(group, 3))[1]
    )
    return pa.table(list(links), names=LINK_COLUMNS)


def _delta_encode(rows: np.ndarray) -> bytes:
    return compress_integers(np.diff(rows, prepend=0))


def _delta_decode(group: pa.Table, n_rows: int) -> np.ndarray:
    deltas = (
        decompress_integers(payload.as_py(), np.int64).reshape(n_rows, -1)
        for payload in group["parcel"]
    )
    return np.hstack([rows.cumsum(axis=1) for rows in deltas])
