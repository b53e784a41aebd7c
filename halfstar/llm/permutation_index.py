"""Approximate nearest neighbour search by cosine similarity, using a permutation index.

Similar vectors rank the pivots in a similar order. Each vector is represented by its permutation prefix
(its nearest pivots, in order) and stored in the inverted file of its nearest pivot. A query probes the
files of its own nearest pivots and ranks each entry once, by the footrule distance between the prefixes.
Posting and probe rows carry no vectors. Vectors are fetched only for shortlisted entries, once for all
queries in a task, and reranked by exact cosine similarity. Query-entry candidate pairs are never
materialized as rows.

The required probe count and shortlist margin depend on how clustered the data is, so both are tuned
automatically. Exact neighbours are computed by brute force for two query samples: a tuning sample sets
the initial values, which are then increased until a validation sample reaches the target recall.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass
from hashlib import blake2b
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    percentile,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

from halfstar.llm.corpus import repartition_and_group
from halfstar.llm.parcels import split_bytes
from halfstar.llm.vectors import (
    group_by_length,
    sample_vectors,
    select_validated_vectors,
    matrix,
    l2_normalise,
)
from halfstar.operators.ranking import top_k_per_group
from halfstar.sources.scratch import materialize, release, temporary_tables
from halfstar.sources.store import current, publish
from halfstar.sources.tables import create_local_table

N_NEIGHBOURS = 5
CELLS_PER_STEP = 2**22
DIGEST_BYTES = 16
PIVOT_TYPE = np.dtype("<u2")
UNPROBED_MARGIN = 2**30

SHARD_KEYS = ["length", "shelf"]
TILE_KEYS = [*SHARD_KEYS, "entry_part", "queue_part"]
MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"

# Each row is a query with its shortlist for one tile or, if ``listed`` is null, an entry shortlisted in that tile.
SHORTLIST_SCHEMA = "length int, shelf int, entry_part bigint, queue_part bigint, vec_id bigint, listed array<bigint>"

# An array of ids and a matrix with one vector per row.
Vectors = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class IndexSettings:
    """Configuration for building and searching the index.

    Pivots are sampled from the vectors. Their count is ``pivots_per_root`` times the square root of the
    vector count, capped at ``max_pivots``. ``recall_queries`` limits the size of both the tuning and the
    validation sample. Each task handles about ``entries_per_task`` postings and as many queries.
    """

    pivots_per_root: float = 2.0
    max_pivots: int = 16_384
    prefix_length: int = 64
    entries_per_task: int = 8_192
    target_recall: float = 0.95
    recall_queries: int = 256


@dataclass(frozen=True)
class PermutationIndex:
    """The sampled ``pivots``, keyed by vector length, and the indexed ``vectors``.

    ``vectors`` has the columns ``vec_id``, ``vector``, ``length``, ``digest`` (a content hash), ``prefix``
    (the permutation prefix, packed as ``PIVOT_TYPE``) and ``files`` (the one inverted file containing it).
    """

    pivots: Mapping[int, np.ndarray]
    vectors: DataFrame
    settings: IndexSettings

    def save(self, spark: SparkSession, folder: str) -> None:
        """Publish the index as a new version in ``folder``."""
        rows = (row for pivots in self.pivots.values() for row in enumerate(pivots))
        pivots_df = create_local_table(spark, rows, "pivot int, vector array<double>")
        with publish(spark, folder, **asdict(self.settings)) as version:
            version.write_all({"pivots": pivots_df, "vectors": self.vectors})

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the latest index version from ``folder``. Only the pivots are read into memory."""
        version = current(spark, folder)
        pivot_vectors = version.read("pivots").toArrow().sort_by("pivot")["vector"]
        pivots = {rows.shape[1]: rows for _, rows in group_by_length(pivot_vectors)}
        return cls(pivots, version.read("vectors"), IndexSettings(**version.properties))


@dataclass(frozen=True)
class SearchResult:
    """The ``neighbours`` returned by a search and their measured ``recall``.

    ``probes`` is the number of inverted files probed per query. Within each task, an entry was reranked if
    its footrule distance exceeded the query's ``k``-th smallest by at most ``margin``.
    """

    neighbours: DataFrame
    recall: float
    probes: int
    margin: int


def build_index(
    embeddings: DataFrame, settings: IndexSettings = IndexSettings()
) -> PermutationIndex:
    """Index the valid ``vec_id`` and ``embedding`` rows, with separate pivots and inverted files per vector length.

    Rows are dropped if the id is null, or if the vector is null, empty, zero or has a null or non-finite
    component. Rows are deduplicated by id.
    """
    if settings.max_pivots > np.iinfo(PIVOT_TYPE).max:
        raise ValueError(f"max_pivots must not exceed {np.iinfo(PIVOT_TYPE).max}")
    valid_df = _select_valid_vectors(embeddings)
    n_pivots = min(
        settings.max_pivots,
        math.ceil(settings.pivots_per_root * math.sqrt(embeddings.count())),
    )
    sampled = valid_df.orderBy(xxhash64("vec_id")).limit(n_pivots).toArrow()["vector"]
    pivots = {
        rows.shape[1]: np.unique(l2_normalise(rows), axis=0)
        for _, rows in group_by_length(sampled)
    }
    return PermutationIndex(
        pivots,
        materialize(_with_pivot_prefixes(valid_df, pivots, settings.prefix_length)),
        settings,
    )


def find_nearest_neighbours(
    index: PermutationIndex, queries: DataFrame, k: int = N_NEIGHBOURS
) -> SearchResult:
    """Find the approximate neighbours of each valid query among vectors of equal length with a different ``vec_id``.

    The neighbours have the columns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine
    similarity in double precision. Ties are broken by the smaller id. Each query gets ``k`` neighbours,
    or all eligible vectors if there are fewer.
    """
    with temporary_tables() as retain:
        queries = materialize(_select_valid_vectors(queries))
        tuning, validation = (
            sample_vectors(queries, index.settings.recall_queries, seed)
            for seed in (1, 2)
        )
        exact = materialize(
            find_exact_neighbours(
                index.vectors, tuning.union(validation).dropDuplicates(["vec_id"]), k
            )
        )
        ground_truth = exact.join(
            broadcast(validation.select(col("vec_id").alias("query_id"))),
            "query_id",
            "left_semi",
        )
        n_true = ground_truth.count()
        n_expected = _expected_result_count(index.vectors, queries, k)

        inverted_files = _InvertedFiles(index, k)
        probes, margin = inverted_files.effort_needed(tuning, exact)
        while True:
            neighbours = materialize(inverted_files.search(queries, probes, margin))
            n_missed = (
                n_true
                - neighbours.join(
                    broadcast(ground_truth), ["query_id", "vec_id"], "left_semi"
                ).count()
            )
            recall = 1 - n_missed / max(n_true, 1)
            is_exhaustive = (
                probes >= inverted_files.n_pivots
                and margin >= inverted_files.greatest_footrule
            )
            if (
                is_exhaustive
                or recall >= index.settings.target_recall
                and neighbours.count() == n_expected
            ):
                return SearchResult(retain(neighbours), recall, probes, margin)
            release(neighbours)
            probes, margin = (
                min(2 * probes, inverted_files.n_pivots),
                2 * margin + index.settings.prefix_length,
            )


def find_exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = N_NEIGHBOURS
) -> DataFrame:
    """Find exact neighbours by brute force in a single scan.

    ``queries`` must be small enough to collect to the driver. Both inputs need ``vec_id`` and ``vector``.
    """
    table = queries.select("vec_id", "vector").toArrow()
    queries_by_length = {
        rows.shape[1]: (table["vec_id"].to_numpy()[indices], rows)
        for indices, rows in group_by_length(table["vector"])
    }

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices, rows in group_by_length(batch["vector"]):
                if rows.shape[1] in queries_by_length:
                    yield _exact_top_k(
                        queries_by_length[rows.shape[1]],
                        (batch["vec_id"].to_numpy()[indices], rows),
                        k,
                    )

    return _top_k_per_query(
        vectors.select("vec_id", "vector").mapInArrow(scan_batches, MATCH_SCHEMA), k
    )


def footrule_distances(
    first: np.ndarray, second: np.ndarray, n_pivots: int
) -> np.ndarray:
    """Compute pairwise Spearman footrule distances between the rows of two prefix matrices.

    A pivot missing from a prefix is ranked just after its last position. With ``depth = length - rank``,
    the distance is ``length * (length + 1)`` minus twice the sum, over the pivots of one prefix, of the
    smaller of the two depths.
    """
    length = first.shape[1]
    depths = np.arange(length, 0, -1, dtype=np.min_scalar_type(length))
    depth_by_pivot = np.zeros((n_pivots, len(first)), depths.dtype)
    depth_by_pivot[first, np.arange(len(first))[:, None]] = depths
    overlap = np.zeros(
        (len(second), len(first)), np.min_scalar_type(length * (length + 1))
    )
    for pivots, depth in zip(second.T, depths):
        overlap += np.minimum(depth_by_pivot[pivots], depth)
    return length * (length + 1) - 2 * overlap.T.astype(np.int64)


class _InvertedFiles:
    """Inverted files of the postings that can reach a query's top ``k``, grouped into task-sized shards (``shelf``)."""

    def __init__(self, index: PermutationIndex, k: int) -> None:
        self._index, self._k = index, k
        # Duplicate vectors tie and ties are broken by the smaller id, so only the first k can be returned.
        # Keep one extra because a query is excluded from its own results.
        candidates = top_k_per_group(
            index.vectors.drop("vector"), "digest", k + 1, "vec_id"
        )
        self._postings = materialize(
            candidates.select(
                "vec_id", "length", "prefix", col("files")[0].alias("pivot")
            )
        )
        self._n_shelves = 1 + self._postings.count() // index.settings.entries_per_task
        self.greatest_footrule = index.settings.prefix_length * (
            index.settings.prefix_length + 1
        )
        self.n_pivots = max(
            [index.settings.prefix_length, *map(len, index.pivots.values())]
        )

    def effort_needed(self, sample: DataFrame, exact: DataFrame) -> tuple[int, int]:
        """Estimate the probe count and margin from ``sample``, allowing each a quarter of the permitted recall loss."""
        quantile = 1 - (1 - self._index.settings.target_recall) / 4

        def compute_threshold(requirements: DataFrame) -> int:
            return math.ceil(
                requirements.agg(percentile("needed", quantile)).first()[0] or 0
            )

        ground_truth = self._postings.join(broadcast(exact), "vec_id").groupBy(
            col("query_id").alias("vec_id")
        )
        ground_truth = ground_truth.agg(
            collect_list("vec_id").alias("truth"), collect_list("pivot").alias("homes")
        )
        queries = materialize(
            self._with_files(sample, self.n_pivots).join(
                broadcast(ground_truth), "vec_id"
            )
        )
        probe_ranks = transform("homes", lambda pivot: array_position("files", pivot))
        probes = max(
            1, compute_threshold(queries.select(explode(probe_ranks).alias("needed")))
        )
        queries = queries.withColumn("files", F.slice("files", 1, probes)).drop("homes")
        k, (tiles, _) = self._k, self._tiles(queries)
        return probes, compute_threshold(
            tiles.applyInArrow(
                lambda left, right: _compute_required_margins(left, right, k),
                "needed bigint",
            )
        )

    def search(self, queries: DataFrame, probes: int, margin: int) -> DataFrame:
        """Shortlist candidates for each query, rerank them and return the top ``k``."""
        k, (tiles, n_tiles) = self._k, self._tiles(self._with_files(queries, probes))
        shortlists = materialize(
            tiles.applyInArrow(
                lambda left, right: _build_shortlists(left, right, k, margin),
                SHORTLIST_SCHEMA,
            )
        )
        query_rows = shortlists.where(col("listed").isNotNull()).join(queries, "vec_id")
        entry_rows = shortlists.where(col("listed").isNull()).join(
            self._index.vectors.select("vec_id", "vector"), "vec_id"
        )
        tiles = repartition_and_group(query_rows, n_tiles, *TILE_KEYS).cogroup(
            repartition_and_group(entry_rows, n_tiles, *TILE_KEYS)
        )
        return _top_k_per_query(
            tiles.applyInArrow(
                lambda left, right: _rerank(left, right, k), MATCH_SCHEMA
            ),
            k,
        )

    def _with_files(self, queries: DataFrame, probes: int) -> DataFrame:
        with_prefixes = _with_pivot_prefixes(
            queries, self._index.pivots, self._index.settings.prefix_length, probes
        )
        return with_prefixes.select("vec_id", "length", "prefix", "files")

    def _tiles(self, queries: DataFrame) -> tuple[PandasCogroupedOps, int]:
        """Return the queries and entries cogrouped by tile, and the tile count.

        Shards with too many entries or queries for one task are salted into multiple tiles.
        """
        rows_per_task = self._index.settings.entries_per_task
        shard_col = (col("pivot") % self._n_shelves).alias("shelf")
        grouped_probes = queries.withColumn("pivot", explode("files")).groupBy(
            shard_col, *queries.drop("files").columns
        )
        shard_queries = materialize(
            grouped_probes.agg(collect_list("pivot").alias("files"))
        )
        entries = self._postings.select("*", shard_col)

        def count_splits(df: DataFrame, output_col: str) -> DataFrame:
            return df.groupBy(*SHARD_KEYS).agg(
                ceil(count("*") / rows_per_task).alias(output_col)
            )

        split_counts = materialize(
            count_splits(entries, "entry_parts").join(
                count_splits(shard_queries, "queue_parts"), SHARD_KEYS
            )
        )
        n_tiles = (
            split_counts.agg(F.sum(col("entry_parts") * col("queue_parts"))).first()[0]
            or 1
        )

        def group_by_tile(
            df: DataFrame, salt_col: str, replica_col: str
        ) -> GroupedData:
            salted = df.join(split_counts, SHARD_KEYS).withColumn(
                salt_col, pmod(xxhash64("vec_id"), f"{salt_col}s")
            )
            replicated = salted.withColumn(
                replica_col, explode(sequence(lit(0), col(f"{replica_col}s") - 1))
            )
            return repartition_and_group(
                replicated.drop("entry_parts", "queue_parts"), n_tiles, *TILE_KEYS
            )

        return (
            group_by_tile(shard_queries, "queue_part", "entry_part").cogroup(
                group_by_tile(entries, "entry_part", "queue_part")
            ),
            n_tiles,
        )


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    return select_validated_vectors(embeddings).where(col("vector").isNotNull())


def _with_pivot_prefixes(
    vectors: DataFrame,
    pivots: Mapping[int, np.ndarray],
    prefix_length: int,
    n_files: int = 1,
) -> DataFrame:
    """Append the ``length``, ``digest``, ``prefix`` and ``files`` columns.

    ``prefix`` holds the ``prefix_length`` nearest pivots and ``files`` the ``n_files`` nearest. If a vector
    length has fewer than ``prefix_length`` sampled pivots, they are padded with seeded random directions.
    """

    def rank_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = CELLS_PER_STEP // max([prefix_length, *map(len, pivots.values())])
        for chunk in (
            batch[start : start + chunk_size]
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            for indices, rows in group_by_length(chunk["vector"]):
                length = rows.shape[1]
                offsets = np.arange(len(rows) + 1)
                sampled_pivots = pivots.get(length, rows[:0])
                random_pivots = np.random.default_rng(length).standard_normal(
                    (prefix_length, length)
                )[len(sampled_pivots) :]
                nearest = np.argsort(
                    -l2_normalise(rows)
                    @ np.vstack([sampled_pivots, l2_normalise(random_pivots)]).T,
                    axis=1,
                )
                prefixes = nearest[:, :prefix_length].astype(PIVOT_TYPE)
                files = nearest[:, :n_files].astype(np.int32)
                new_columns = {
                    "length": np.full(len(rows), length, np.int32),
                    "digest": [
                        blake2b(row, digest_size=DIGEST_BYTES).digest() for row in rows
                    ],
                    "prefix": split_bytes(
                        prefixes.tobytes(), offsets * prefixes[0].nbytes
                    ),
                    "files": pa.ListArray.from_arrays(
                        offsets * files.shape[1], files.ravel()
                    ),
                }
                yield pa.record_batch(
                    {name: chunk[name].take(indices) for name in chunk.column_names}
                    | new_columns
                )

    schema = f"{vectors.schema.toNullable().toDDL()}, length int, digest binary, prefix binary, files array<int>"
    return vectors.mapInArrow(rank_pivots, schema)


def _expected_result_count(vectors: DataFrame, queries: DataFrame, k: int) -> int:
    """Return the row count of a complete result.

    A query can have fewer than ``k`` neighbours only if at most ``k`` indexed vectors share its length.
    """
    rare_lengths = (
        vectors.groupBy("length").agg(count("*").alias("n")).where(col("n") <= k)
    )
    ids_by_length = (
        vectors.join(materialize(rare_lengths), "length")
        .groupBy("length")
        .agg(collect_list("vec_id").alias("ids"))
    )
    joined = queries.select("vec_id", size("vector").alias("length")).join(
        materialize(ids_by_length), "length", "left"
    )
    n_candidates = array_size(array_remove("ids", col("vec_id")))
    return joined.agg(F.sum(coalesce(n_candidates, lit(k)))).first()[0] or 0


def _rank_by_footrule(
    queries: pa.Table, entries: pa.Table, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each query's candidate ids and their footrule distances minus the k-th smallest.

    The candidates are the entries in the files that the query probes, excluding the query itself.
    """
    entries = entries.sort_by("pivot")
    vec_ids = entries["vec_id"].to_numpy()
    prefixes = _decode_prefixes(entries)
    pivots, file_starts = np.unique(entries["pivot"], return_index=True)
    for batch in queries.combine_chunks().to_batches(
        max(1, CELLS_PER_STEP // len(entries))
    ):
        distances = np.full((len(batch), len(entries)), UNPROBED_MARGIN, np.int32)
        query_prefixes = _decode_prefixes(batch)
        probed_pivots = batch["files"].flatten().to_numpy()
        query_indices = batch["files"].value_parent_indices().to_numpy()
        n_pivots = 1 + int(max(query_prefixes.max(), prefixes.max()))
        for pivot, file_slice in zip(
            pivots, map(slice, file_starts, [*file_starts[1:], None])
        ):
            if (query_rows := query_indices[probed_pivots == pivot]).size:
                distances[query_rows, file_slice] = footrule_distances(
                    query_prefixes[query_rows], prefixes[file_slice], n_pivots
                )
        for query_id, footrules in zip(batch["vec_id"].to_numpy(), distances):
            is_candidate = (footrules != UNPROBED_MARGIN) & (vec_ids != query_id)
            footrules = footrules[is_candidate]
            yield vec_ids[is_candidate], footrules - (
                np.partition(footrules, k - 1)[k - 1]
                if len(footrules) > k
                else UNPROBED_MARGIN
            )


def _decode_prefixes(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(rows["prefix"].to_pylist()), PIVOT_TYPE).reshape(
        len(rows), -1
    )


def _compute_required_margins(queries: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Compute the minimum margin needed to shortlist each true neighbour in a probed file."""
    if not len(queries) or not len(entries):
        return pa.table({})
    rankings = zip(_rank_by_footrule(queries, entries, k), queries["truth"].to_pylist())
    margins = np.concatenate(
        [excess[np.isin(vec_ids, true_ids)] for (vec_ids, excess), true_ids in rankings]
    )
    return pa.table({"needed": margins.clip(min=0).astype(np.int64)})


def _build_shortlists(
    queries: pa.Table, entries: pa.Table, k: int, margin: int
) -> pa.Table:
    if not len(queries) or not len(entries):
        return pa.table({})
    shortlists = pa.array(
        [
            vec_ids[excess <= margin]
            for vec_ids, excess in _rank_by_footrule(queries, entries, k)
        ]
    )
    entry_rows = entries.filter(pc.is_in(entries["vec_id"], shortlists.values)).select(
        [*TILE_KEYS, "vec_id"]
    )
    query_rows = queries.select([*TILE_KEYS, "vec_id"]).append_column(
        "listed", shortlists
    )
    return pa.concat_tables([query_rows, entry_rows], promote_options="default")


def _rerank(queries: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    if not len(entries):
        return pa.table({})
    entries = entries.sort_by("vec_id")
    query_vectors, entry_vectors = (
        (table["vec_id"].to_numpy(), matrix(table["vector"]))
        for table in (queries, entries)
    )
    candidate_indices = (
        np.searchsorted(entry_vectors[0], shortlist)
        for shortlist in queries["listed"].to_numpy()
    )
    return pa.Table.from_batches(
        [_top_k_by_cosine(query_vectors, entry_vectors, candidate_indices, k)]
    )


def _exact_top_k(queries: Vectors, entries: Vectors, k: int) -> pa.RecordBatch:
    approx_scores = l2_normalise(queries[1]) @ l2_normalise(entries[1]).T
    # Take k + 1 because a query may match itself. The tolerance covers rounding error in the matrix product.
    kth = max(0, approx_scores.shape[1] - k - 1)
    is_candidate = (
        approx_scores >= np.partition(approx_scores, kth, axis=1)[:, [kth]] - 1e-9
    ) & (queries[0][:, None] != entries[0])
    return _top_k_by_cosine(queries, entries, map(np.flatnonzero, is_candidate), k)


def _top_k_by_cosine(
    queries: Vectors, entries: Vectors, candidate_indices: Iterable[np.ndarray], k: int
) -> pa.RecordBatch:
    """Return each query's top ``k`` candidates by exact cosine similarity."""
    (vec_ids, vectors), matches = entries, []
    for query_id, query, candidates in zip(*queries, candidate_indices):
        scores = _rowwise_cosines(query[None], vectors[candidates])
        top_k = np.lexsort((vec_ids[candidates], -scores))[:k]
        matches.append(
            (np.full(len(top_k), query_id), vec_ids[candidates[top_k]], scores[top_k])
        )
    return pa.record_batch(
        [np.concatenate(column) for column in zip(*matches)],
        names=["query_id", "vec_id", "score"],
    )


def _rowwise_cosines(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compute cosine similarity row by row, so that equal vectors get identical scores.

    Rows are scaled by powers of two, which prevents overflow without introducing rounding error.
    """
    a, b = (
        rows * np.ldexp(1.0, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
        for rows in (first, second)
    )
    return (a * b).sum(axis=1) / (np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1))


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    ranked = top_k_per_group(matches, "query_id", k, desc("score"), "vec_id")
    return ranked.select("query_id", col("position").alias("rank"), "vec_id", "score")
