"""K-fold cross-validation of the item-user model's shrinkage, using one shuffle for all folds.

Each user needs two sums per fold and grid value, which is far more data than their ratings. The
ratings are therefore sorted by user, and users are aggregated locally within each Arrow batch. Only a
batch's first and last user can span batches, so their partial sums are left for Spark to merge. This
also handles skew, since the sort spreads a hot user's ratings over as many partitions as needed.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when, zeroifnull

from halfstar.functions.arrays import literal_array
from halfstar.functions.stars import squared_error_delta, shrunk_mean
from halfstar.models.tuning import DEFAULT_GRID, curve_from_squares
from halfstar.operators.split import DEFAULT_SEED, assign_folds
from halfstar.sources.scratch import materialize

DEFAULT_FOLDS = 5

# Per user and fold: training and holdout row counts, their residual sums after item effects, and partial squared error.
_SUM_COLUMNS = ("train_n", "n", "train_sum", "held_sum", "squares")
_PARTIAL_SUMS_SCHEMA = "user_id bigint, fold int, step int, " + ", ".join(
    f"{name} double" for name in _SUM_COLUMNS
)


def cross_validated_curve(
    ratings: DataFrame,
    n_folds: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
    grid: Sequence[float] = DEFAULT_GRID,
) -> DataFrame:
    """Return ``lam``, ``n``, ``rmse`` and ``best`` per grid value, predicting each random fold from the others.

    Every rating is scored once. A user or item missing from the training folds gets an effect of 0.
    """
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {n_folds}")
    with_folds = assign_folds(ratings, n_folds, seed)
    item_totals = materialize(_out_of_fold_totals(with_folds, n_folds))
    means = tuple(
        item_totals.agg(
            *(try_divide(F.sum(f"total_{k}"), F.sum(f"n_{k}")) for k in range(n_folds))
        ).collect()[0]
    )

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _compute_fold_sums(batch, fold, mu, np.array(grid))
                for fold, mu in enumerate(means)
                if mu is not None
            )

    by_user = (
        with_folds.join(item_totals, "item_id")
        .drop("item_id", "ts")
        .orderBy("user_id", "ticket")
        .drop("ticket")
    )
    partials = by_user.mapInArrow(aggregate_batches, _PARTIAL_SUMS_SCHEMA)
    user_totals = partials.groupBy("user_id", "fold", "step").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    b_user = zeroifnull(
        shrunk_mean(col("train_sum"), col("train_n"), literal_array(grid)[col("step")])
    )
    sse = col("squares") + squared_error_delta(b_user, col("n"), col("held_sum"))
    return curve_from_squares(
        user_totals.select("step", col("n").cast("bigint"), sse.alias("squares")), grid
    )


def _out_of_fold_totals(with_folds: DataFrame, n_folds: int) -> DataFrame:
    """Compute each item's rating count ``n_<k>`` and sum ``total_<k>`` outside each fold ``k``."""
    agg_exprs = []
    for fold in range(n_folds):
        train_rating = when(col("fold") != fold, col("rating"))
        agg_exprs += [
            count(train_rating).alias(f"n_{fold}"),
            zeroifnull(F.sum(train_rating)).alias(f"total_{fold}"),
        ]
    return with_folds.groupBy("item_id").agg(*agg_exprs)


def _compute_fold_sums(
    batch: pa.RecordBatch, fold: int, mu: float, grid: np.ndarray
) -> pa.RecordBatch:
    """Compute ``_SUM_COLUMNS`` per grid step for the batch's first user, last user and all others combined.

    The combined rows have a null ``user_id``.
    """
    user_ids, n, total = (
        batch[name].to_numpy() for name in ("user_id", f"n_{fold}", f"total_{fold}")
    )
    deviation = batch["rating"].to_numpy() - mu
    item_sum = total - n * mu
    item_n = np.maximum(n, 1.0)
    is_holdout = batch["fold"].to_numpy() == fold
    user_idx = np.r_[0, np.cumsum(user_ids[1:] != user_ids[:-1])]
    # If the batch has a single user, pad with an empty one so that the first and last user are distinct.
    n_users = max(2, user_idx[-1] + 1)

    def aggregate_by_user(
        mask: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        group_idx = user_idx[mask]
        deviations = deviation[mask]
        item_sums = item_sum[mask]
        item_counts = item_n[mask]
        residual_sums = np.empty((len(grid), n_users))
        sse = np.empty(len(grid))
        for step, lam in enumerate(grid):
            residuals = deviations - item_sums / (item_counts + lam)
            residual_sums[step], sse[step] = (
                np.bincount(group_idx, residuals, n_users),
                np.square(residuals).sum(),
            )
        return np.bincount(group_idx, minlength=n_users), residual_sums, sse

    (train_n, train_sum, _), (holdout_n, holdout_sum, sse) = aggregate_by_user(
        ~is_holdout
    ), aggregate_by_user(is_holdout)
    sse_deltas = squared_error_delta(
        train_sum / (np.maximum(train_n, 1) + grid[:, None]), holdout_n, holdout_sum
    )

    partials = np.zeros((len(_SUM_COLUMNS), 3, len(grid)))
    for i, boundary in enumerate((0, -1)):
        partials[:4, i] = np.broadcast_arrays(
            train_n[boundary],
            holdout_n[boundary],
            train_sum[:, boundary],
            holdout_sum[:, boundary],
        )
    partials[:, 2] = np.broadcast_arrays(
        0, holdout_n[1:-1].sum(), 0, 0, sse + sse_deltas[:, 1:-1].sum(axis=1)
    )
    keys = {
        "user_id": pa.array([user_ids[0], user_ids[-1], None]).take(
            np.repeat([0, 1, 2], len(grid))
        ),
        "fold": np.full(3 * len(grid), fold, np.int32),
        "step": np.tile(np.arange(len(grid), dtype=np.int32), 3),
    }
    return pa.record_batch(
        keys | {name: values.ravel() for name, values in zip(_SUM_COLUMNS, partials)}
    )
