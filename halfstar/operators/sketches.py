"""Approximate aggregations using fixed-size sketches, for datasets where exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    nanvl,
    percentile_approx,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from halfstar.operators.quantiles import QUARTILES

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

HEAVY_HITTER_SHARE = 0.005


def build_cardinality_sketches(ratings: DataFrame, *keys: str) -> DataFrame:
    """Return the row count ``n`` and mergeable HyperLogLog sketches ``users`` and ``items``, grouped by ``keys``."""
    return ratings.groupBy(*keys).agg(
        count("*").alias("n"),
        hll_sketch_agg("user_id", SKETCH_BITS).alias("users"),
        hll_sketch_agg("item_id", SKETCH_BITS).alias("items"),
    )


def estimate_cardinality(sketches: DataFrame, *keys: str) -> DataFrame:
    """Merge sketches from :func:`build_cardinality_sketches` by ``keys`` and estimate distinct users and items."""
    return sketches.groupBy(*keys).agg(
        zeroifnull(F.sum("n")).alias("n"),
        hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        hll_sketch_estimate(hll_union_agg("items")).alias("approx_items"),
    )


def estimate_quantiles(
    df: DataFrame, probabilities: Sequence[float] = QUARTILES
) -> DataFrame:
    """Return ``column_name``, ``p``, ``n`` and ``estimate`` for all columns in one scan, ignoring nulls and NaNs."""
    agg_exprs = []
    for name in df.columns:
        value = nanvl(col(name).cast("double"), lit(None))
        estimates = percentile_approx(
            value, list(probabilities), QUANTILE_ACCURACY
        ).alias("estimates")
        agg_exprs.append(
            struct(lit(name).alias("column_name"), count(value).alias("n"), estimates)
        )
    column_stats = df.agg(array(*agg_exprs).alias("summaries")).select(
        inline("summaries")
    )
    exploded = column_stats.select(
        "*", posexplode(lit(list(probabilities))).alias("place", "p")
    )
    return exploded.select(
        "column_name", "p", "n", get("estimates", "place").alias("estimate")
    )


def find_heavy_hitters(
    df: DataFrame, key: str, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the non-null ``key`` values found in at least ``min_share`` of all rows, with ``n`` and ``total``.

    A Misra-Gries summary yields at most ``2 / min_share`` candidates with no false negatives. A second
    scan counts only those, so neither pass keeps a counter for every key.
    """
    candidates = df.stat.freqItems([key], min_share / 2).collect()[0][0]
    counts = df.groupBy(when(col(key).isin(candidates), col(key)).alias(key)).agg(
        count("*").alias("n")
    )
    counts = counts.withColumn("total", F.sum("n").over(Window.partitionBy()))
    return counts.filter(col(key).isNotNull() & (col("n") / col("total") >= min_share))
