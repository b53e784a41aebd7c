"""Near-duplicate detection for embeddings: retrieve candidates by learned binary codes, verify by exact cosine.

Exact duplicates are first collapsed into one representative. Each distinct vector is encoded
(``binary_codes``) and indexed in Hamming tables (``hamming_tables``). Only postings that have a
candidate are joined back to their vector. Each tile emits a link count per member and just enough
edges to preserve connectivity, so the full set of pairs is never materialized.

A very large cluster of near duplicates would still have quadratic cost. However, such a cluster appears
in the training sample, and all vectors within half the threshold angle of its centroid are guaranteed
to be linked to each other. Links within such a clique are counted without pairwise comparison.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.llm.binary_codes import Quantiser, fit_quantiser, estimate_bit_flip_rate
from halfstar.llm.corpus import deduplicate_by_key
from halfstar.llm.hamming_tables import HammingTables, map_tiles, retrieve_candidates
from halfstar.llm.lookups import label_connected_components, look_up
from halfstar.llm.parcels import split_bytes
from halfstar.llm.vectors import (
    group_by_length,
    sample_vectors,
    select_raw_vectors,
    l2_normalise,
    group_valid_by_length,
)
from halfstar.operators.graph import label_components
from halfstar.sources.scratch import materialize, release, temporary_tables

MIN_COSINE = 0.95
CLIQUE_SAMPLE_ROWS = 8
MATMUL_BATCH_ROWS = 1024
ROWS_PER_BAND = 128
DIGEST_BYTES = 16

# Prevents rounding error from placing two vectors just below the threshold in the same clique.
CLIQUE_MARGIN = 1e-9

# When recall is too low, the bit flip rate is multiplied by this factor and the tables are resized.
WIDENING_FACTOR = 1.5

CODE_SCHEMA = "vec_id bigint, digest binary, length int, code binary, keys array<bigint>, centre int"
EDGE_SCHEMA = "vec_id bigint, n_found bigint, a bigint, b bigint"


@dataclass(frozen=True)
class DedupSettings:
    """Tuning parameters for the near-duplicate search.

    Codes are trained on at most ``sample_rows`` vectors, but every vector is indexed. The tables are
    sized to miss ``miss_rate`` of the pairs exactly at the threshold, and fewer of the more similar pairs.
    Recall is measured by brute force on at most ``recall_queries`` vectors, and the search is widened
    until it reaches ``min_recall``. A task compares two parts of about ``tile_rows`` rows at a time.
    """

    sample_rows: int = 4096
    miss_rate: float = 0.001
    recall_queries: int = 1024
    min_recall: float = 0.98
    tile_rows: int = 512
    seed: int = 1


@dataclass(frozen=True)
class DedupResult:
    """The duplicate ``groups``, the measured link ``recall``, and the Hamming ``tables`` used for the search."""

    groups: DataFrame
    recall: float
    tables: HammingTables


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    settings: DedupSettings = DedupSettings(),
) -> DedupResult:
    """Link ``(vec_id, embedding)`` rows whose double-precision cosine similarity is at least ``min_cosine``.

    The resulting groups have one row per vector: ``vec_id``, ``n_links`` (number of directly linked vectors),
    ``component_id`` (smallest id in its connected component) and ``kept`` (whether it has that id). Links may
    be missed, but none is below the threshold, and exact duplicates are always linked.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked. Neither
    are vectors of different lengths. Rows with a null id are ignored, and duplicate ids count once.
    """
    if not 0 < min_cosine < 1:
        raise ValueError(
            f"min_cosine must lie strictly between 0 and 1, but is {min_cosine}"
        )
    vectors = select_raw_vectors(embeddings)
    training_sample = (
        sample_vectors(vectors, settings.sample_rows, settings.seed)
        .toArrow()
        .sort_by("vec_id")
    )
    centroids, samples = {}, {}
    for _, matrix in group_valid_by_length(training_sample["vector"]):
        centroids[matrix.shape[1]], samples[matrix.shape[1]] = _find_dense_clusters(
            l2_normalise(matrix), min_cosine
        )
    flip_rate = estimate_bit_flip_rate(samples.values(), min_cosine)
    n_vectors = vectors.count()
    while True:
        tables = HammingTables.sized_for(n_vectors, flip_rate, settings.miss_rate)
        quantisers = {
            length: fit_quantiser(matrix, tables.n_bits, settings.seed)
            for length, matrix in samples.items()
        }
        encoded = materialize(
            _VectorEncoder(quantisers, centroids, tables, min_cosine).encode(vectors)
        )
        with temporary_tables() as keep:
            clustered = keep(
                materialize(
                    _cluster_distinct_vectors(
                        encoded, vectors, tables, min_cosine, settings.tile_rows
                    )
                )
            )
        recall = _measure_recall(clustered, vectors, min_cosine, settings)
        if recall >= settings.min_recall or tables.key_bits == 0:
            break
        release(encoded, clustered)
        flip_rate *= WIDENING_FACTOR

    valid = look_up(
        encoded.select("vec_id", "digest"), clustered.drop("vec_id"), "digest", "copies"
    )
    invalid = encoded.where(col("digest").isNull()).select("vec_id", lit(0), "vec_id")
    groups = valid.select("vec_id", "n_links", "component_id").union(invalid)
    return DedupResult(
        groups.withColumn("kept", col("vec_id") == col("component_id")), recall, tables
    )


def drop_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    settings: DedupSettings = DedupSettings(),
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicate_vectors` marks as kept, with all their columns."""
    deduplicated = deduplicate_by_key(embeddings, "vec_id", "embedding")
    duplicate_ids = materialize(
        find_near_duplicate_vectors(deduplicated, min_cosine, settings)
        .groups.where("NOT kept")
        .select("vec_id")
    )
    return deduplicated.join(
        duplicate_ids, deduplicated["vec_id"] == duplicate_ids["vec_id"], "left_anti"
    )


def _find_dense_clusters(
    sample: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids of dense near-duplicate clusters, and the sample with each cluster replaced by its centroid."""
    adjacency = np.vstack(
        [chunk @ sample.T >= min_cosine for chunk in np.array_split(sample, 16)]
    )
    is_unassigned = np.ones(len(sample), bool)
    centroids = [sample[:0]]
    for row in np.argsort(-adjacency.sum(axis=1), kind="stable"):
        in_cluster = adjacency[row] & is_unassigned
        if in_cluster.sum() >= CLIQUE_SAMPLE_ROWS:
            centroids.append(
                l2_normalise(sample[in_cluster].sum(axis=0, keepdims=True))
            )
            is_unassigned &= ~in_cluster
    return np.vstack(centroids), np.vstack([*centroids, sample[is_unassigned]])


@dataclass(frozen=True)
class _VectorEncoder:
    """Encodes vectors using the quantiser and clique centroids fitted for each vector length.

    Lengths absent from the training sample use random hyperplanes and have no cliques.
    """

    quantisers: dict[int, Quantiser]
    centres: dict[int, np.ndarray]
    tables: HammingTables
    min_cosine: float

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Return ``CODE_SCHEMA`` rows. Equal vectors share a digest; invalid vectors have only ``vec_id`` set."""
        schema = to_arrow_schema(StructType.fromDDL(CODE_SCHEMA))

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches):
                is_invalid = np.ones(len(batch), bool)
                for indices, matrix in group_valid_by_length(batch["vector"]):
                    is_invalid[indices] = False
                    yield pa.record_batch(
                        [batch["vec_id"].take(indices), *self._describe(matrix)],
                        schema=schema,
                    )
                if is_invalid.any():
                    yield pa.RecordBatch.from_pylist(
                        batch.select(["vec_id"]).filter(is_invalid).to_pylist(), schema
                    )

        return vectors.mapInArrow(encode_batches, CODE_SCHEMA)

    def _describe(self, matrix: np.ndarray) -> tuple[pa.Array, ...]:
        length = matrix.shape[1]
        unit_vectors = l2_normalise(matrix)
        quantiser = self.quantisers.get(length) or fit_quantiser(
            matrix[:0], self.tables.n_bits, seed=length
        )
        bits = quantiser.bits(unit_vectors)
        centroids = self.centres.get(length, matrix[:0])
        in_clique = (
            unit_vectors @ centroids.T
            >= math.sqrt((1 + self.min_cosine) / 2) + CLIQUE_MARGIN
        )
        centroid_indices = np.column_stack(
            [in_clique, np.ones(len(matrix), bool)]
        ).argmax(axis=1)
        # Adding 0.0 normalises -0.0 to +0.0 so that equal vectors hash identically.
        digests = pa.array(
            [blake2b(row, digest_size=DIGEST_BYTES).digest() for row in matrix + 0.0]
        )
        offsets = np.arange(len(matrix) + 1)
        lengths = pa.array(np.full(len(matrix), length, np.int32))
        codes = split_bytes(
            np.packbits(bits, axis=1).tobytes(), offsets * (self.tables.n_bits // 8)
        )
        keys = pa.ListArray.from_arrays(
            offsets * self.tables.n_tables, self.tables.keys(bits).ravel()
        )
        return (
            digests,
            lengths,
            codes,
            keys,
            pa.array(
                centroid_indices, pa.int32(), mask=centroid_indices == len(centroids)
            ),
        )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[start : start + MATMUL_BATCH_ROWS]
            for start in range(0, len(batch), MATMUL_BATCH_ROWS)
        )


def _cluster_distinct_vectors(
    encoded: DataFrame,
    vectors: DataFrame,
    tables: HammingTables,
    min_cosine: float,
    tile_rows: int,
) -> DataFrame:
    """Return one row per distinct vector: ``digest``, minimum ``vec_id``, ``copies``, ``n_links``, ``component_id``."""
    representative = F.min(struct(*encoded.drop("digest").columns)).alias("first")
    distinct_vectors = (
        encoded.where(col("digest").isNotNull())
        .groupBy("digest")
        .agg(representative, count("*").alias("copies"))
    )
    distinct_vectors = materialize(
        distinct_vectors.select("digest", "copies", "first.*")
    )
    # The number of cliques is bounded by the sample size, so they are safe to broadcast.
    cliques = distinct_vectors.where(col("centre").isNotNull()).groupBy(
        "length", "centre"
    )
    cliques = cliques.agg(
        F.min("vec_id").alias("clique"), F.sum("copies").alias("clique_size")
    )
    distinct_vectors = distinct_vectors.join(
        broadcast(materialize(cliques)), ["length", "centre"], "left"
    )

    def rerank_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        length_groups = group_by_length(batch["vector"])
        return pa.concat_batches(
            [
                _rerank(batch.take(indices), matrix, tables, min_cosine)
                for indices, matrix in length_groups
            ]
        )

    postings = retrieve_candidates(
        distinct_vectors.select("vec_id", "length", "code", "keys", "clique", "copies"),
        tables,
        tile_rows,
    )
    matches = materialize(
        map_tiles(
            materialize(postings).join(vectors, "vec_id"), rerank_batch, EDGE_SCHEMA
        )
    )

    components = _min_node_per_component(
        matches.select("a", "b").where(col("a") != col("b")).distinct()
    )
    with_counts = distinct_vectors.join(
        matches.groupBy("vec_id").agg(F.sum("n_found").alias("n_found")),
        "vec_id",
        "left",
    )
    n_links = (coalesce("clique_size", "copies") - 1 + zeroifnull("n_found")).alias(
        "n_links"
    )
    # Each node is the minimum id of its clique or exact-duplicate group, so a component's minimum node is its minimum id.
    with_components = with_counts.withColumn("node", coalesce("clique", "vec_id")).join(
        components, "node", "left"
    )
    return with_components.select(
        "digest",
        "vec_id",
        "copies",
        n_links,
        coalesce("least", "node").alias("component_id"),
    )


def _min_node_per_component(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to its component's minimum, ``least``. Unlinked vectors are excluded."""
    labels = label_connected_components(edges)
    components = materialize(
        labels.groupBy("label").agg(
            F.min("node").alias("least"), count("*").alias("n_nodes")
        )
    )
    return materialize(
        look_up(labels, components, "label", "n_nodes").select("node", "least")
    )


def _rerank(
    batch: pa.RecordBatch, vectors: np.ndarray, tables: HammingTables, min_cosine: float
) -> pa.RecordBatch:
    """Verify the candidates in a batch of complete tiles by exact cosine, and return one row per matched posting.

    ``n_found`` counts its matches, including their exact duplicates, and the edge ``(a, b)`` connects it to
    its component. A clique is already connected, so edges use the clique id rather than its members' ids.
    """
    left, right = tables.candidates(batch)
    is_match = _pair_cosines(l2_normalise(vectors), left, right) >= min_cosine
    left = left[is_match]
    right = right[is_match]
    copies = batch["copies"].to_numpy()
    n_found = np.bincount(left, copies[right], len(batch)) + np.bincount(
        right, copies[left], len(batch)
    )
    nodes = batch["clique"].fill_null(batch["vec_id"]).to_numpy()
    edges = {"a": nodes, "b": nodes[label_components(len(batch), left, right)]}
    return pa.record_batch(
        {"vec_id": batch["vec_id"], "n_found": n_found.astype(np.int64), **edges}
    ).filter(n_found > 0)


def _pair_cosines(
    unit_vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of each index pair, where ``left < right``.

    The pairs lie near the diagonal of the similarity matrix, so only a band of it is computed.
    """
    cosines = np.empty(len(left))
    bands = left // ROWS_PER_BAND
    for band in np.flatnonzero(np.bincount(bands)):
        start = band * ROWS_PER_BAND
        pair_indices = np.flatnonzero(bands == band)
        products = (
            unit_vectors[start : start + ROWS_PER_BAND]
            @ unit_vectors[start : right[pair_indices].max() + 1].T
        )
        cosines[pair_indices] = products[
            left[pair_indices] - start, right[pair_indices] - start
        ]
    return cosines


def _measure_recall(
    clustered: DataFrame, vectors: DataFrame, min_cosine: float, settings: DedupSettings
) -> float:
    """Return the mean link recall over a sample of distinct vectors, excluding links to their exact duplicates.

    The ground truth comes from a single brute-force scan of all vectors.
    """
    sampled = sample_vectors(
        clustered, settings.recall_queries, settings.seed + 1
    ).select("vec_id", "copies", "n_links")
    query_table = vectors.join(broadcast(sampled), "vec_id").toArrow()
    queries = {
        matrix.shape[1]: (indices, l2_normalise(matrix))
        for indices, matrix in group_by_length(query_table["vector"])
    }
    n_queries = len(query_table)

    def count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_neighbours = np.zeros(n_queries, np.int64)
        for batch in _split_batches(batches):
            for _, matrix in group_valid_by_length(batch["vector"]):
                if matrix.shape[1] in queries:
                    indices, query_vectors = queries[matrix.shape[1]]
                    n_neighbours[indices] += np.count_nonzero(
                        query_vectors @ l2_normalise(matrix).T >= min_cosine, axis=1
                    )
        yield pa.record_batch({"query": np.arange(n_queries), "n_near": n_neighbours})

    counts = vectors.select("vector").mapInArrow(
        count_neighbours, "query bigint, n_near bigint"
    )
    n_neighbours = (
        counts.groupBy("query")
        .agg(F.sum("n_near").alias("n_near"))
        .toArrow()
        .sort_by("query")["n_near"]
    )
    copies = query_table["copies"].to_numpy()
    n_true = n_neighbours.to_numpy() - copies
    n_found = query_table["n_links"].to_numpy() + 1 - copies
    return (
        float(np.mean(n_found[n_true > 0] / n_true[n_true > 0]))
        if (n_true > 0).any()
        else 1.0
    )
