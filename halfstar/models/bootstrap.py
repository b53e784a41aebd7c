"""Bootstrap confidence interval for holdout RMSE.

Uses the Poisson bootstrap: each row appears a Poisson(1) number of times in each resample. Unlike
a fixed number of draws, this needs no coordination, so buckets of rows are resampled independently
and emit only two partial sums per resample.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    percentile,
    pmod,
    sqrt,
    try_divide,
    xxhash64,
    zeroifnull,
)

from halfstar.operators.joins import (
    materialize_in_bounded_tasks,
    repartition_across_cores,
)
from halfstar.operators.split import DEFAULT_SEED
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import RATING_COLUMNS

N_RESAMPLES = 1_000
CONFIDENCE = 0.95
ROWS_PER_BUCKET = 5_000


def rmse_interval(
    scored: DataFrame,
    n_resamples: int = N_RESAMPLES,
    confidence: float = CONFIDENCE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the RMSE and its percentile bootstrap interval for ratings with a ``prediction`` column.

    Returns one row with ``n``, ``rmse``, ``lower`` and ``upper``. The same seed produces the same
    resamples regardless of row order.
    """
    error = col("prediction") - col("rating")
    by_hash = scored.groupBy(xxhash64(*RATING_COLUMNS).alias("digest"))
    distinct_rows = materialize(
        by_hash.agg(count("*").alias("copies"), avg(error * error).alias("square"))
    )
    rmse = sqrt(F.sum(col("copies") * col("square")) / F.sum("copies"))
    n_distinct, n, observed_rmse = distinct_rows.agg(
        count("*"), zeroifnull(F.sum("copies")), rmse
    ).collect()[0]

    def resample_bucket(key: tuple[pa.Scalar], bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("digest")
        rng = np.random.default_rng([seed % 2**64, key[0].as_py()])
        weights = rng.poisson(
            bucket["copies"].to_numpy(), (n_resamples, bucket.num_rows)
        )
        sse = np.einsum("ij,j->i", weights, bucket["square"].to_numpy())
        return pa.table(
            {
                "resample": np.arange(n_resamples),
                "n": weights.sum(axis=1),
                "squares": sse,
            }
        )

    n_buckets = max(1, math.ceil(n_distinct / ROWS_PER_BUCKET))
    bucketed = distinct_rows.withColumn("bucket", pmod("digest", n_buckets))
    partials = repartition_across_cores(bucketed, n_distinct, "bucket").groupBy(
        "bucket"
    )
    partials = partials.applyInArrow(
        resample_bucket, "resample bigint, n bigint, squares double"
    )
    errors = partials.groupBy("resample").agg(
        sqrt(try_divide(F.sum("squares"), F.sum("n"))).alias("resampled")
    )
    tail_prob = (1 - confidence) / 2
    return materialize_in_bounded_tasks(errors, n_distinct).agg(
        lit(n).cast("bigint").alias("n"),
        lit(observed_rmse).cast("double").alias("rmse"),
        percentile("resampled", tail_prob).alias("lower"),
        percentile("resampled", 1 - tail_prob).alias("upper"),
    )
