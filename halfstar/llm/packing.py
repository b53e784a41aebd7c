"""Pack tokenised documents into training sequences using Karmarkar-Karp multiway differencing.

Documents are first split into pieces only where they exceed the sequence capacity. The pieces are
hash-partitioned into groups of bounded size, which is the only shuffle, and each group is bin-packed into
as few windows (bins) as possible. When pieces have similar lengths, even perfectly balanced windows can be
half empty. In that case the least loaded windows are split to match the free space in the others, and a
differencing step merges the two sets.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from halfstar.llm.corpus import (
    make_batch_builder,
    select_document_texts,
    iter_text_blocks,
    total_bytes,
)
from halfstar.llm.tokens import (
    DEFAULT_TOKENIZER,
    END_ID,
    ID_BYTES,
    TEXT_BYTES_PER_CALL,
    DocumentEncoder,
    read_tokenizer_file,
)

SEQUENCE_CAPACITY = 2048
DOCUMENTS_PER_GROUP = 1024
TEXT_BYTES_PER_GROUP = 8 * 1024**2
SEQUENCE_IDS_PER_GROUP = 2**28
MAX_PADDING = 0.02

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)

# A partial partition stores only its non-empty windows, as (load, window id) pairs in ascending order.
PartialPartition = list[tuple[int, int]]


class PieceSplits(NamedTuple):
    """Per-split arrays: source ``piece``, token offset within it (``skipped``), ``length`` and target ``window``."""

    piece: np.ndarray
    skipped: np.ndarray
    length: np.ndarray
    window: np.ndarray


def pack_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    tokenizer_path: str | None = None,
    end_id: int = END_ID,
    documents_per_group: int = DOCUMENTS_PER_GROUP,
    max_padding: float = MAX_PADDING,
) -> DataFrame:
    """Tokenise documents and pack them into sequences, returning one row per piece.

    The columns are ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids``, ``sequence_id`` and ``offset``.
    Every token, including the ``end_id`` appended to each document, belongs to exactly one piece. ``ids``
    holds little-endian unsigned 32-bit integers. The pieces of a sequence are contiguous from offset 0
    and total at most ``capacity`` tokens. Sequence ids are unique but not consecutive, and do not depend
    on input order or partitioning. Short documents are split only if the padding fraction of their
    group's sequences would otherwise exceed ``max_padding``.

    A null or empty text yields only the end id. Rows with a null id are dropped and ids are deduplicated.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    vocabulary = read_tokenizer_file(tokenizer_path, DEFAULT_TOKENIZER)
    to_batch = make_batch_builder(PIECE_SCHEMA)
    texts = select_document_texts(docs)
    n_groups = 1 + max(
        texts.count() // documents_per_group, total_bytes(texts) // TEXT_BYTES_PER_GROUP
    )

    def tokenise_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = DocumentEncoder(vocabulary, end_id)
        for doc_ids, block in iter_text_blocks(batches, TEXT_BYTES_PER_CALL):
            yield to_batch(_pieces(doc_ids, encoder.encode(block), capacity))

    def pack_group(group: pa.Table) -> pa.Table:
        pieces = group.drop_columns(["group"]).sort_by(
            [("doc_id", "ascending"), ("start", "ascending")]
        )
        lengths = pieces["length"].to_numpy()
        splits = compact_windows(
            lengths, assign_windows(lengths, capacity), capacity, max_padding
        )
        sequence_ids = (
            group["group"][0].as_py() * SEQUENCE_IDS_PER_GROUP + splits.window
        )
        packed = _split_pieces(pieces, splits).append_column(
            "sequence_id", [sequence_ids]
        )
        return packed.append_column("offset", [_offsets(splits.length, splits.window)])

    pieces_df = texts.mapInArrow(tokenise_and_split, PIECE_SCHEMA).withColumn(
        "group", pmod(xxhash64("doc_id", "start"), n_groups)
    )
    return pieces_df.groupBy("group").applyInArrow(
        pack_group, f"{PIECE_SCHEMA}, sequence_id bigint, offset bigint"
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence.

    The columns are ``sequence_id``, ``n_tokens``, the ``doc_ids`` and ``offsets`` of the pieces, and ``ids``.
    ``ids`` is padded to ``capacity`` unless ``n_tokens`` is a power of two, which can be batched unpadded.
    Pieces are deduplicated by sequence and offset. Empty input produces an empty result.
    """
    pieces = pieces.repartition("sequence_id").dropDuplicates(["sequence_id", "offset"])
    sorted_parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_parts
    )
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    padded_ids = rpad(
        concatenated_ids,
        padded_length * ID_BYTES,
        lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    layout_cols = [
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    ]
    return grouped.select(
        "sequence_id", "n_tokens", *layout_cols, padded_ids.alias("ids")
    )


def assign_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return the zero-based window index of each piece. Each full-length piece gets its own window.

    The other pieces are balanced across the minimum number of windows for their total length. Windows within
    ``capacity`` are final. Pieces in overflowing windows need more windows and are rebalanced in the next pass.
    """
    representatives = np.arange(len(lengths))
    pending = np.flatnonzero(lengths < capacity)
    while pending.size:
        n_windows = math.ceil(lengths[pending].sum() / capacity)
        representatives[pending] = pending[
            partition_by_differencing(lengths[pending].tolist(), n_windows)
        ]
        pending = np.flatnonzero(
            np.bincount(representatives, lengths)[representatives] > capacity
        )
    return np.unique(representatives, return_inverse=True)[1]


def compact_windows(
    lengths: np.ndarray,
    windows: np.ndarray,
    capacity: int,
    max_padding: float = MAX_PADDING,
) -> PieceSplits:
    """Repack pieces into the minimum number of windows, unless padding is already within ``max_padding``.

    Pieces from the least loaded windows are concatenated and split into segments, one to fill the free space
    in each remaining window.
    """
    loads = np.bincount(windows, lengths).astype(int)
    piece_indices = np.arange(len(lengths))
    n_windows = math.ceil(loads.sum() / capacity)
    if n_windows == len(loads) or loads.mean() >= (1 - max_padding) * capacity:
        return PieceSplits(piece_indices, np.zeros_like(lengths), lengths, windows)
    target_windows = np.argsort(loads, kind="stable")[-n_windows:]
    unmoved = piece_indices[np.isin(windows, target_windows)]
    moved = piece_indices[~np.isin(windows, target_windows)]
    piece_bounds = np.append(0, lengths[moved].cumsum())
    segment_bounds = np.append(0, (capacity - loads[target_windows]).cumsum()).clip(
        max=piece_bounds[-1]
    )

    segments = sorted(zip(np.diff(segment_bounds), range(n_windows)))
    _, merge_pairs = _merge(
        list(zip(loads[target_windows], target_windows)), segments, n_windows
    )
    segment_windows = np.array([window for _, window in sorted(merge_pairs)])

    split_points = np.union1d(piece_bounds, segment_bounds)
    piece, segment = (
        np.searchsorted(bounds, split_points[:-1], "right") - 1
        for bounds in (piece_bounds, segment_bounds)
    )
    unmoved_splits = PieceSplits(
        unmoved, np.zeros_like(unmoved), lengths[unmoved], windows[unmoved]
    )
    moved_splits = PieceSplits(
        moved[piece],
        split_points[:-1] - piece_bounds[piece],
        np.diff(split_points),
        segment_windows[segment],
    )
    return PieceSplits(*map(np.append, unmoved_splits, moved_splits))


def partition_by_differencing(lengths: Sequence[int], n_windows: int) -> list[int]:
    """Partition pieces into ``n_windows`` balanced windows with the largest differencing method.

    Each piece starts as its own partial partition, and the two most unbalanced partitions are merged
    until one remains. Returns, for each piece, the index of the representative piece of its window.
    """
    heap = [(-length, piece, [(length, piece)]) for piece, length in enumerate(lengths)]
    heapq.heapify(heap)
    merge_pairs = []
    while len(heap) > 1:
        (_, partition_id, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        merged, new_pairs = _merge(first, second, n_windows)
        merge_pairs += new_pairs
        min_load = merged[0][0] if len(merged) == n_windows else 0
        heapq.heappush(heap, (min_load - merged[-1][0], partition_id, merged))
    representatives = list(range(len(lengths)))
    for child, parent in reversed(merge_pairs):
        representatives[child] = representatives[parent]
    return representatives


def _merge(
    first: PartialPartition, second: PartialPartition, n_windows: int
) -> tuple[PartialPartition, list[tuple[int, int]]]:
    """Merge two partitions by pairing the most loaded windows of one with the least loaded of the other.

    Returns the merged partition and the ``(child, parent)`` ids of each pair of merged windows.
    """
    n_overlap = max(0, len(first) + len(second) - n_windows)
    merged = first[n_overlap:] + second[n_overlap:]
    merge_pairs = []
    for (parent_load, parent), (child_load, child) in zip(
        first[:n_overlap], reversed(second[:n_overlap])
    ):
        merged.append((parent_load + child_load, parent))
        merge_pairs.append((child, parent))
    return sorted(merged), merge_pairs


def _split_pieces(pieces: pa.Table, splits: PieceSplits) -> pa.Table:
    columns = dict(zip(pieces.column_names, pieces.take(splits.piece).columns))
    byte_starts = splits.skipped * ID_BYTES
    byte_stops = (splits.skipped + splits.length) * ID_BYTES
    ids = [
        piece_ids[start:stop]
        for piece_ids, start, stop in zip(
            columns["ids"].to_pylist(), byte_starts, byte_stops
        )
    ]
    return pa.table(
        columns
        | {
            "start": columns["start"].to_numpy() + splits.skipped,
            "length": splits.length,
            "ids": ids,
        }
    )


def _pieces(
    doc_ids: Sequence[int], encoded: pa.ListArray, capacity: int
) -> Iterator[tuple]:
    for doc_id, ids in zip(doc_ids, encoded.to_numpy(zero_copy_only=False)):
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            yield doc_id, start, len(piece), len(ids), piece.astype("<u4").tobytes()


def _offsets(lengths: np.ndarray, windows: np.ndarray) -> np.ndarray:
    loads = np.zeros_like(lengths)
    offsets = np.zeros_like(lengths)
    for piece, window in enumerate(windows):
        offsets[piece] = loads[window]
        loads[window] += lengths[piece]
    return offsets
