"""Near-duplicate detection using SimHash and pigeonhole blocking.

Two fingerprints within Hamming distance ``d`` match exactly on at least one of any ``d + 1`` disjoint
bit blocks. Distinct fingerprints are therefore bucketed by each block and compared only within a bucket.
Oversized buckets, caused by a very large corpus or near-duplicate cluster, are split recursively by
applying the same principle to the bits that vary within the bucket. No matches are missed at any scale.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    size,
)
from xxhash import xxh64_intdigest

from halfstar.llm.corpus import (
    select_document_texts,
    compute_text_metrics,
    deduplicate_by_key,
    exclude_doc_ids,
)
from halfstar.llm.lookups import label_connected_components, look_up
from halfstar.operators.graph import label_components
from halfstar.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
BUCKET_SIZE = 2048
HASHES_PER_BATCH = 2**15


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Null, empty and blank texts have
    fingerprint zero and so form one group. Rows with a null id are dropped and the rest are
    deduplicated by id.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    fingerprint_stats = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), count("*").alias("n")
        )
    )
    labels = label_connected_components(
        find_spanning_edges(
            fingerprint_stats.select("fingerprint"), max_distance, bucket_size
        )
    )
    labelled = fingerprint_stats.join(
        labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labelled = materialize(
        labelled.withColumn("label", coalesce("label", "fingerprint"))
    )
    components = labelled.groupBy("label").agg(
        F.min("first").alias("component_id"), F.sum("n").alias("component_size")
    )
    fingerprint_components = materialize(
        look_up(labelled, components, "label", "component_size")
    )
    doc_components = look_up(fingerprints, fingerprint_components, "fingerprint", "n")
    return doc_components.select(
        "doc_id", "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns."""
    docs = deduplicate_by_key(docs)
    duplicates = find_near_duplicate_groups(docs, shingle_words, max_distance).filter(
        col("doc_id") != col("component_id")
    )
    return exclude_doc_ids(docs, duplicates)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, where a bit is set if over half of the XXH64 shingle hashes have it set.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    return compute_text_metrics(
        select_document_texts(docs),
        lambda text: (_compute_simhash(text, shingle_words),),
        "fingerprint bigint",
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct ``fingerprint`` values that preserve their connected components.

    The components are the same as for all pairs within ``max_distance``, but each bucket emits fewer
    edges than it has members, regardless of how many pairs match.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    bucket_keys = ["mask", "block"]
    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    is_oversized = (col("n") > bucket_size) & (bit_count("varying") > max_distance)

    levels = []
    members = _explode_blocks(
        fingerprints.withColumn(
            "masks", lit(_initial_block_masks(max_distance + 1)).cast("array<bigint>")
        )
    )
    while True:
        bucket_stats = members.groupBy(*bucket_keys).agg(
            count("*").alias("n"), varying_bits
        )
        oversized = materialize(
            bucket_stats.filter(is_oversized).select(
                *bucket_keys, _refine_block_masks(max_distance + 1).alias("masks")
            )
        )
        levels.append(members.join(oversized, bucket_keys, "left_anti"))
        if oversized.isEmpty():
            break
        members = materialize(
            _explode_blocks(members.join(oversized, bucket_keys)).distinct()
        )

    buckets = (
        reduce(DataFrame.unionByName, levels)
        .groupBy(*bucket_keys)
        .agg(collect_set("fingerprint").alias("members"))
    )
    candidates = buckets.filter(size("members") > 1).select("members")
    return candidates.mapInArrow(
        lambda batches: _verify_candidates(batches, max_distance), "a bigint, b bigint"
    ).distinct()


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _initial_block_masks(n_blocks: int) -> list[int]:
    masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _refine_block_masks(n_blocks: int) -> Column:
    """Assign the ``varying`` bits round-robin to ``n_blocks`` masks, each of which also includes all constant bits."""
    varying_positions = "filter(sequence(0, 63), place -> bit_get(varying, place) = 1)"
    block_positions = (
        f"filter({varying_positions}, (place, turn) -> turn % {n_blocks} = part)"
    )
    mask = f"aggregate({block_positions}, ~varying, (bits, place) -> bits | shiftleft(1L, place))"
    return expr(f"transform(sequence(0, {n_blocks - 1}), part -> {mask})")


def _explode_blocks(fingerprints: DataFrame) -> DataFrame:
    exploded = fingerprints.select("fingerprint", explode("masks").alias("mask"))
    return exploded.withColumn("block", col("fingerprint").bitwiseAND(col("mask")))


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compute pairwise Hamming distances per bucket and link each fingerprint to the smallest in its component."""
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for bucket in batch["members"].to_numpy(zero_copy_only=False):
            members = np.sort(bucket)
            bits = members.view(np.uint64)
            left, right = np.nonzero(
                np.bitwise_count(bits[:, None] ^ bits) <= max_distance
            )
            if len(left) > len(members):
                roots = members[label_components(len(members), left, right)]
                edges.append(np.stack([roots, members])[:, roots != members])
        yield pa.record_batch(list(np.hstack(edges)), names=["a", "b"])
