"""Multi-index Hamming tables (Norouzi, Punjani and Fleet, 2012), partitioned into tiles of bounded size.

Each code is split into substrings, and each substring is the key for one table. Codes that differ in
fewer bits than there are tables must share a key, and slightly more distant codes almost always do.
Within a bucket, candidates are selected by the Hamming distance between full codes. Each pair is assigned
to the first table in which it collides, so it is emitted once and needs no deduplication.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from halfstar.sources.scratch import materialize

BUCKET_ROWS = 64
MAX_KEY_BITS = 40
MAX_TABLES = 512
MIN_CODE_BITS = 128
WORD_BITS = 64
BATCH_ROWS = 4096

# The search radius is this many standard deviations above the expected distance of a pair at the threshold.
RADIUS_STDDEVS = 5

BUCKET_KEYS = ["length", "table", "key"]
PART_KEYS = ["first_part", "second_part"]
TILE_KEYS = [*BUCKET_KEYS, *PART_KEYS]


@dataclass(frozen=True)
class HammingTables:
    """An index of ``n_tables`` tables, each keyed by ``key_bits`` bits of an ``n_bits``-bit code.

    Candidate pairs differ in at most ``radius`` bits.
    """

    key_bits: int
    n_tables: int
    n_bits: int
    radius: int

    @classmethod
    def sized_for(cls, n_rows: int, flip_rate: float, miss_rate: float) -> Self:
        """Size the tables to miss about ``miss_rate`` of the pairs whose bits differ with probability ``flip_rate``.

        Key length grows with the row count to keep buckets small. At a flip rate of 0.5 or more the codes
        are uninformative, so a single bucket is used and every pair is a candidate.
        """
        if flip_rate >= 0.5:
            return cls(0, 1, WORD_BITS, WORD_BITS)

        def tables_needed(bits: int) -> int:
            return math.ceil(
                math.log(miss_rate) / math.log1p(-((1 - flip_rate) ** bits))
            )

        key_bits = min(max(1, (n_rows // BUCKET_ROWS).bit_length()), MAX_KEY_BITS)
        while key_bits > 1 and tables_needed(key_bits) > MAX_TABLES:
            key_bits -= 1
        n_tables = tables_needed(key_bits)
        n_bits = max(
            MIN_CODE_BITS, WORD_BITS * math.ceil(key_bits * n_tables / WORD_BITS)
        )
        expected_distance = flip_rate * n_bits
        return cls(
            key_bits,
            n_tables,
            n_bits,
            math.ceil(
                expected_distance + RADIUS_STDDEVS * math.sqrt(expected_distance)
            ),
        )

    def keys(self, bits: np.ndarray) -> np.ndarray:
        """Return one key per table for each row of ``bits``."""
        substrings = bits[:, : self.n_tables * self.key_bits].reshape(
            len(bits), self.n_tables, self.key_bits
        )
        return substrings @ (1 << np.arange(self.key_bits))

    def candidates(self, postings: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of candidate pairs, assigning each pair to exactly one tile.

        Each tile's postings must be contiguous.
        """
        packed = b"".join(postings["code"].to_numpy(zero_copy_only=False))
        codes = np.frombuffer(packed, np.uint8).reshape(len(postings), -1)
        left, right = _find_pairs_within_radius(
            codes, _tile_bounds(postings), self.radius
        )

        table_ids, parts, first_parts, second_parts = (
            postings[name].to_numpy() for name in ("table", "part", *PART_KEYS)
        )
        has_no_clique = postings["clique"].is_null().to_numpy(zero_copy_only=False)
        cliques = postings["clique"].fill_null(0).to_numpy()
        should_compare = (
            parts[left] + parts[right] == first_parts[left] + second_parts[left]
        )
        should_compare &= (
            has_no_clique[left]
            | has_no_clique[right]
            | (cliques[left] != cliques[right])
        )

        paired_indices = np.union1d(left, right)
        keys = np.zeros((self.n_tables, len(codes)), np.int64)
        keys[:, paired_indices] = self.keys(
            np.unpackbits(codes[paired_indices], axis=1)
        ).T
        for earlier_table, table_keys in enumerate(keys[: table_ids.max()]):
            left = left[should_compare]
            right = right[should_compare]
            should_compare = (table_ids[left] <= earlier_table) | (
                table_keys[left] != table_keys[right]
            )
        return left[should_compare], right[should_compare]


def retrieve_candidates(
    codes: DataFrame, tables: HammingTables, tile_rows: int
) -> DataFrame:
    """Return each row of ``codes`` once per tile in which it has a candidate, with the ``TILE_KEYS`` and its ``part``.

    ``codes`` must have ``vec_id``, ``length``, ``code``, ``keys`` and ``clique``. Rows of different lengths
    are never compared, and pairs within the same clique are skipped.
    """
    postings = _assign_tiles(
        codes.select("*", posexplode("keys").alias("table", "key")).drop("keys"),
        tile_rows,
    )
    return map_tiles(
        postings,
        lambda batch: batch.take(np.union1d(*tables.candidates(batch))),
        postings.schema.toNullable(),
    )


def map_tiles(
    postings: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to batches of complete tiles. Most tiles are too small to justify a separate call."""
    # Sort by the highest-cardinality column first so that most comparisons short-circuit on it.
    by_tile = postings.repartition(*TILE_KEYS).sortWithinPartitions(
        "key", *(name for name in TILE_KEYS if name != "key")
    )
    return by_tile.mapInArrow(
        lambda batches: map(func, rebatch_by_tile(batches)), schema
    )


def rebatch_by_tile(
    batches: Iterable[pa.RecordBatch], batch_rows: int = BATCH_ROWS
) -> Iterator[pa.RecordBatch]:
    """Regroup postings sorted by tile into batches of complete tiles that exceed ``batch_rows`` by at most one tile."""
    pending = []
    for chunk in (
        batch[start : start + batch_rows]
        for batch in batches
        for start in range(0, len(batch), batch_rows)
    ):
        combined = pa.concat_batches([*pending, chunk])
        if last_tile_start := _tile_bounds(combined)[-2]:
            yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending


def _tile_bounds(postings: pa.RecordBatch) -> np.ndarray:
    """Return the start offset of each tile, followed by the end offset of the last one."""
    key_changed = np.any(
        [np.diff(postings[name].to_numpy()) != 0 for name in TILE_KEYS], axis=0
    )
    return np.flatnonzero(np.r_[True, key_changed, True])


def _find_pairs_within_radius(
    codes: np.ndarray, bounds: np.ndarray, radius: int
) -> np.ndarray:
    """Return the index pairs that share a tile and are within Hamming distance ``radius``.

    All tiles are processed at once by comparing each row with the row at offset 1, then 2, and so on.
    """
    words = codes.view(np.uint64).T.copy()
    left = np.arange(len(codes))
    n_following = bounds[1:].repeat(np.diff(bounds)) - 1 - left
    pairs = [np.empty((2, 0), np.intp)]
    for offset in range(1, n_following.max() + 1):
        left = left[n_following[left] >= offset]
        differing_bits = words.take(left, axis=1) ^ words.take(left + offset, axis=1)
        matches = left[
            np.bitwise_count(differing_bits).sum(axis=0, dtype=np.uint16) <= radius
        ]
        if len(matches):
            pairs.append([matches, matches + offset])
    return np.hstack(pairs)


def _assign_tiles(postings: DataFrame, tile_rows: int) -> DataFrame:
    """Split oversized buckets into parts of about ``tile_rows``, and replicate each posting to every tile of its part.

    A bucket's largest clique is assigned to the last parts. Those parts are never paired with each other,
    so the clique's cost is linear in its size.
    """
    n, clique = col("n"), col("clique")
    clique_counts = postings.groupBy(*BUCKET_KEYS, "clique").agg(count("*").alias("n"))
    largest_clique = F.max(when(clique.isNotNull(), struct(n, clique))).alias("largest")
    oversized_buckets = (
        clique_counts.groupBy(*BUCKET_KEYS)
        .agg(F.sum(n).alias("n"), largest_clique)
        .filter(n > tile_rows)
    )
    largest_clique_size = zeroifnull("largest.n")
    bucket_splits = oversized_buckets.select(
        *BUCKET_KEYS,
        col("largest.clique").alias("settled"),
        ceil((n - largest_clique_size) / tile_rows).alias("open_parts"),
        ceil(largest_clique_size / tile_rows).alias("settled_parts"),
    )

    in_largest_clique = clique == col("settled")
    id_hash = xxhash64("vec_id")
    n_regular_parts = coalesce("open_parts", lit(1))
    n_clique_parts = zeroifnull("settled_parts")
    part = when(
        in_largest_clique, n_regular_parts + pmod(id_hash, n_clique_parts)
    ).otherwise(pmod(id_hash, n_regular_parts))
    n_partners = when(in_largest_clique, n_regular_parts).otherwise(
        n_regular_parts + n_clique_parts
    )
    with_splits = postings.join(materialize(bucket_splits), BUCKET_KEYS, "left").filter(
        n_partners > 0
    )
    replicated = with_splits.select(
        "*",
        part.alias("part"),
        explode(sequence(lit(0), n_partners - 1)).alias("partner"),
    )
    part_key_cols = [
        least("part", "partner").alias("first_part"),
        greatest("part", "partner").alias("second_part"),
    ]
    return replicated.select(*postings.columns, "part", *part_key_cols)
