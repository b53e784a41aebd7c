"""Utilities to validate and sample embedding tables and convert their vectors to NumPy matrices within tasks."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    broadcast,
    col,
    lit,
    when,
    xxhash64,
)

from halfstar.llm.corpus import limit_batch_bytes, deduplicate_by_key


def select_raw_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one unvalidated ``vector`` per ``vec_id``, for tasks that then call :func:`group_valid_by_length`."""
    limit_batch_bytes(embeddings.sparkSession)
    typed = embeddings.select(
        col("vec_id").cast("bigint"), col("embedding").alias("vector")
    )
    return deduplicate_by_key(typed, "vec_id", "vector")


def select_validated_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one ``vector`` per ``vec_id``, set to null if it is all zeros or has a null or non-finite component."""
    vector = col("vector")
    min_value = array_min("vector")
    max_value = array_max("vector")
    # array_contains returns null, not false, if there is no match and the array has a null. NaN sorts above infinity.
    is_finite = ~array_contains(vector, -math.inf) & (max_value < math.inf)
    is_valid = is_finite & ((min_value != 0) | (max_value != 0))
    return select_raw_vectors(embeddings).withColumn("vector", when(is_valid, vector))


def sample_vectors(vectors: DataFrame, n_rows: int, seed: int) -> DataFrame:
    """Return a deterministic random sample of at most ``n_rows`` rows.

    Only the ids are sorted, and only the sampled ids are broadcast.
    """
    sampled_ids = (
        vectors.select("vec_id")
        .orderBy(xxhash64("vec_id", lit(seed)), "vec_id")
        .limit(n_rows)
    )
    return vectors.join(broadcast(sampled_ids), "vec_id", "left_semi")


def group_by_length(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group non-empty vectors by length, yielding each group's row indices and its vectors as a matrix."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    for length in np.unique(lengths[lengths > 0]):
        indices = np.flatnonzero(lengths == length)
        yield indices, matrix(vectors.take(indices))


def group_valid_by_length(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Like :func:`group_by_length`, but skip vectors that are all zeros or have a null or non-finite component."""
    for indices, rows in group_by_length(vectors):
        is_valid = np.isfinite(rows).all(axis=1) & rows.any(axis=1)
        if is_valid.any():
            yield indices[is_valid], rows[is_valid]


def matrix(lists: pa.Array | pa.ChunkedArray, dtype: type = float) -> np.ndarray:
    """Convert one or more equal-length lists to the rows of a matrix. Null components become NaN."""
    return (
        pc.list_flatten(lists)
        .to_numpy(zero_copy_only=False)
        .astype(dtype)
        .reshape(len(lists), -1)
    )


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Normalise each row to unit length. Rows are rescaled first to avoid overflow or underflow when squaring."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
