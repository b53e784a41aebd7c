"""Top-k item retrieval for a matrix factorization model, without scoring the whole catalog.

An item's score for a user (``appeal``) is the item bias plus the dot product of their factor vectors,
which is at most the product of the vector norms. Items are sorted by that upper bound at the mean user
norm (``promise``) and split into fixed-size cells. Each user probes the cells in order, until no remaining
item could beat their k-th best score by more than a tolerance. Most users stop after the first cell;
those who have rated much of it, or have unusual preferences, continue to later cells.

The sorted items are materialized once, in blocks of cells. Each task runs all search steps for its
partition of users and their rated items, so only the final top-k results are emitted as rows.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, lit, sqrt

from halfstar.functions.arrays import dot
from halfstar.functions.runs import expand, find
from halfstar.functions.stars import clip
from halfstar.models.factors import FactorModel
from halfstar.models.recommend import RECOMMENDATIONS
from halfstar.operators.joins import (
    ROWS_PER_TASK,
    with_hash_join_hint,
    prefilter_lookup,
    repartition_across_cores,
    with_catalog,
)
from halfstar.operators.ranking import with_row_index
from halfstar.sources.blocks import (
    Batches,
    BlockFiles,
    group_into_blocks,
    in_small_batches,
)
from halfstar.sources.scratch import materialize, release

ITEMS_PER_CELL = 512
CELLS_PER_BLOCK = 64

# Users with similar vector norms form a band. Within a band, users and items are scored in small batches.
USERS_PER_BAND = 2_048
USER_BATCH_SIZE = 128
ITEM_BATCH_SIZE = 1_024

# Measured in stars. A tolerance of 0 makes the search exact.
TOLERANCE = 0.01

# Each step probes this many times as many cells as all previous steps combined.
STEP_GROWTH_FACTOR = 3

_ITEM_DTYPES = {
    "item_id": "int64",
    "b_item": "float64",
    "length": "float64",
    "item_factors": "float64",
}


@dataclass(frozen=True)
class _SearchStep:
    """The item positions a step probes, with the maximum bias, score bound and norm over this and all later steps."""

    places: range
    effect: float
    promise: float
    longest: float

    def ceiling(self, user_norms: np.ndarray, reference_norm: float) -> np.ndarray:
        """Return an upper bound on the score of any remaining item for each of ``user_norms``.

        The bound is convex in the norm, so use the chord up to ``reference_norm`` and the steepest slope beyond it.
        """
        delta = user_norms - reference_norm
        return self.promise + delta * np.where(
            delta > 0, self.longest, (self.promise - self.effect) / reference_norm
        )


def recommend_by_factors(
    model: FactorModel,
    ratings: DataFrame,
    catalog: DataFrame,
    k: int = RECOMMENDATIONS,
    tolerance: float = TOLERANCE,
    items_per_cell: int = ITEMS_PER_CELL,
) -> DataFrame:
    """Return up to ``k`` top-scoring unrated items per user, using a materialized model fitted on ``ratings``.

    No omitted item scores more than ``tolerance`` above a recommended one.
    """
    users, items = (
        model.factors[side].withColumn(
            "length", sqrt(dot(f"{side}_factors", f"{side}_factors", model.rank))
        )
        for side in ("user", "item")
    )
    n_users, mean_norm = users.agg(count("*"), avg("length")).first()
    reference_norm = mean_norm or 1.0
    items_per_block = items_per_cell * CELLS_PER_BLOCK
    items = items.withColumn("promise", col("b_item") + reference_norm * col("length"))
    items = with_row_index(items, "place", desc("promise"), "item_id")
    n_items = items.count()
    steps = _plan_steps(items, n_items, items_per_cell)
    n_blocks = max(1, math.ceil(n_items / items_per_block))
    block = expr(f"place div {items_per_block}")
    blocks = group_into_blocks(
        items.select("place", *_ITEM_DTYPES), block, n_blocks, _pack_items, _ITEM_DTYPES
    )
    files = BlockFiles.of(blocks, _ITEM_DTYPES)

    def search_partition(batches: Batches) -> Batches:
        partition_users, rated_pairs = _read_users_and_rated_pairs(batches)
        if not partition_users:
            return
        top_k = _TopKState(partition_users, rated_pairs, k)
        for step in steps:
            if not top_k.keep_open(
                step.ceiling(top_k.lengths, reference_norm) - tolerance
            ):
                break
            for item_arrays in _read_items(files, step.places, items_per_block):
                top_k.probe(*item_arrays)
        yield from in_small_batches(top_k.rows())

    # Use empty rather than null vectors: Spark takes quadratic time to convert a run of null arrays to Arrow.
    pairs = ratings.selectExpr(
        "user_id", "item_id", "CAST(array() AS array<double>) AS user_factors"
    ).dropna()
    rows = users.select("user_id", "b_user", "length", "user_factors").unionByName(
        pairs, allowMissingColumns=True
    )
    schema = (
        "user_id bigint, b_user double, position int, item_id bigint, appeal double"
    )
    top_items = materialize(
        repartition_across_cores(rows, n_users, "user_id").mapInArrow(
            search_partition, schema
        )
    )
    release(blocks)

    titles = prefilter_lookup(catalog.select("item_id", "title"), top_items, "item_id")
    with_titles = with_catalog(
        top_items, with_hash_join_hint(titles, titles.count()), ["title"]
    )
    prediction = clip(model.baseline.prediction(["user"]) + col("appeal"))
    return with_titles.select(
        "user_id", "position", "item_id", "title", prediction.alias("prediction")
    )


def _plan_steps(
    items: DataFrame, n_items: int, items_per_cell: int
) -> list[_SearchStep]:
    starts = [0]
    while starts[-1] < n_items:
        starts.append(
            min(n_items, max(items_per_cell, (STEP_GROWTH_FACTOR + 1) * starts[-1]))
        )
    step = sum(((col("place") >= start).cast("int") for start in starts[1:]), lit(0))
    maxima = (
        items.withColumn("step", step)
        .groupBy("step")
        .agg(F.max("b_item"), F.max("promise"), F.max("length"))
    )
    maxima = np.array(sorted(maxima.collect()))
    return [
        _SearchStep(range(*starts[i : i + 2]), *maxima[i:, 1:].max(axis=0))
        for i in range(len(maxima))
    ]


def _pack_items(block: int, batches: Batches) -> dict[str, np.ndarray]:
    items = pa.Table.from_batches(batches).sort_by("place")
    return {
        name: (
            _to_matrix(items[name])
            if name == "item_factors"
            else items[name].to_numpy()
        )
        for name in _ITEM_DTYPES
    }


def _read_items(
    files: BlockFiles, positions: range, items_per_block: int
) -> Iterator[Sequence[np.ndarray]]:
    """Yield the ids, biases, norms and vectors of the items at ``positions``, per block and sorted by id."""
    for block in range(
        positions.start // items_per_block, math.ceil(positions.stop / items_per_block)
    ):
        item_ids, biases, norms, vectors = files.read(block, *_ITEM_DTYPES)
        start = max(0, positions.start - block * items_per_block)
        stop = positions.stop - block * items_per_block
        order = start + np.argsort(item_ids[start:stop])
        yield item_ids[order], biases[order], norms[order], vectors.reshape(
            len(item_ids), -1
        )[order]


def _read_users_and_rated_pairs(
    batches: Batches,
) -> tuple[pa.Table | None, pa.Table | None]:
    """Read a partition's users and rated user-item pairs, periodically deduplicating the buffered pairs."""
    users, rated, n_buffered = [], [], 0
    for batch in map(pa.table, batches):
        users.append(batch.filter(batch["item_id"].is_null()))
        rated.append(batch.select(["user_id", "item_id"]).drop_null())
        n_buffered += len(batch)
        if n_buffered > 4 * ROWS_PER_TASK:
            pairs = pa.concat_tables(rated).group_by(
                ["user_id", "item_id"], use_threads=False
            )
            rated = [pairs.aggregate([]).cast(rated[0].schema)]
            n_buffered = 0
    return (pa.concat_tables(users), pa.concat_tables(rated)) if users else (None, None)


class _TopKState:
    """Tracks the running top-k unrated items for a partition's users, and which users are still searching."""

    def __init__(self, users: pa.Table, rated_pairs: pa.Table, k: int):
        self.lengths = users["length"].to_numpy()
        self._users = users.select(["user_id", "b_user"])
        self._vectors = _to_matrix(users["user_factors"])
        self._appeals = np.full((len(users), k), -np.inf)
        self._item_ids = np.zeros((len(users), k), np.int64)
        self._open = np.argsort(self.lengths)
        user_idx = pd.Index(users["user_id"].to_numpy()).get_indexer(
            rated_pairs["user_id"].to_numpy()
        )
        order = np.argsort(user_idx)
        self._rated = rated_pairs["item_id"].to_numpy()[order]
        self._offsets = np.searchsorted(user_idx[order], np.arange(len(users) + 1))

    def keep_open(self, thresholds: np.ndarray) -> int:
        """Stop searching for users whose k-th best score reaches their threshold, and return how many remain."""
        self._open = self._open[self._appeals[self._open, -1] < thresholds[self._open]]
        return len(self._open)

    def probe(
        self,
        item_ids: np.ndarray,
        biases: np.ndarray,
        norms: np.ndarray,
        vectors: np.ndarray,
    ) -> None:
        """Update the remaining users' top-k from items sorted by id, pruning by upper bound for each user batch."""
        for band in _iter_chunks(self._open, USERS_PER_BAND):
            upper_bounds = biases + self.lengths[band[-1]] * norms
            for users in _iter_chunks(
                band[np.argsort(self._appeals[band, -1])], USER_BATCH_SIZE
            ):
                rated_counts = self._offsets[users + 1] - self._offsets[users]
                user_idx = np.repeat(np.arange(len(users)), rated_counts)
                rated_ids = self._rated[expand(self._offsets[users], rated_counts)]
                for items in _iter_chunks(
                    np.flatnonzero(upper_bounds >= self._appeals[users[0], -1]),
                    ITEM_BATCH_SIZE,
                ):
                    # Unlike ``@``, einsum starts no threads that would compete with the executor's other tasks.
                    scores = np.einsum(
                        "uf,fi->ui", self._vectors[users], vectors[items].T.copy()
                    )
                    scores += biases[items]
                    matched, item_idx = find(item_ids[items], rated_ids)
                    scores[user_idx[matched], item_idx] = -np.inf
                    needs_update = scores.max(axis=1) >= self._appeals[users, -1]
                    self._merge(
                        users[needs_update], item_ids[items], scores[needs_update]
                    )

    def rows(self) -> pa.RecordBatch:
        """Return one row per user and recommended item."""
        user_idx, rank = np.nonzero(np.isfinite(self._appeals))
        user_columns = {
            name: self._users[name].to_numpy()[user_idx]
            for name in self._users.column_names
        }
        item_columns = {
            "item_id": self._item_ids[user_idx, rank],
            "appeal": self._appeals[user_idx, rank],
        }
        return pa.record_batch(
            user_columns | {"position": (rank + 1).astype(np.int32)} | item_columns
        )

    def _merge(
        self, users: np.ndarray, item_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        k = self._appeals.shape[1]
        top_idx = np.argpartition(scores, -min(k, len(item_ids)), axis=1)[:, -k:]
        item_ids = np.hstack([self._item_ids[users], item_ids[top_idx]])
        scores = np.hstack(
            [self._appeals[users], np.take_along_axis(scores, top_idx, axis=1)]
        )
        order = np.lexsort((item_ids, -scores))[:, :k]
        self._item_ids[users], self._appeals[users] = (
            np.take_along_axis(arr, order, 1) for arr in (item_ids, scores)
        )


def _iter_chunks(indexes: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (indexes[start : start + size] for start in range(0, len(indexes), size))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)
