"""Lookup joins, membership filters and partitioning helpers.

Broadcast hints are only applied to tables whose size is fixed or has been counted. Other lookup tables are
materialized, so Spark broadcasts them when small and otherwise uses a shuffle join, whose skewed partitions adaptive
query execution (AQE) splits. AQE only does so once they reach hundreds of compressed megabytes, so joins against
the full ratings table are salted based on per-key row counts.
"""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from halfstar.functions.arrays import array_sql
from halfstar.session import at_least_tasks, run_concurrently
from halfstar.sources.scratch import materialize, materialize_with_metrics

HEAVY_ROWS_PER_TASK = 200_000
MAX_BROADCAST_KEYS = 1_000_000

# Target rows per join or aggregation task, rows per key before salting, and the table size not worth a shuffle.
ROWS_PER_TASK = 1_000_000
ROWS_PER_KEY_PART = 100_000
FEW_KEYS = 100_000

# Target rows per join task when a partial aggregate follows with nearly one group per row.
GROUPS_PER_TASK = 250_000

# Large salt buckets hash unevenly across tasks, so hot keys are split into this many times more buckets.
FINER_PARTS = 10

# Calendar keys, which have bounded cardinality.
PERIOD_KEYS = ("year_idx", "month_idx")


def with_catalog(
    rows: DataFrame, catalog: DataFrame, columns: Sequence[str] = ("title", "genres")
) -> DataFrame:
    """Left join catalog columns onto ``rows``. Items missing from the catalog get nulls."""
    return rows.join(catalog.select("item_id", *columns), "item_id", "left").select(
        *rows.columns, *columns
    )


def with_catalog_for_top_k(
    rows: DataFrame, catalog: DataFrame, columns: Sequence[str] = ("title", "genres")
) -> DataFrame:
    """Apply :func:`with_catalog` to a top-k result, prefiltering the catalog to its items to avoid a shuffle.

    The result is packed into a scalar subquery so that it is computed once and reused by both joins.
    """
    packed = rows.agg(collect_list(struct(*rows.columns))).scalar()
    top_k = rows.sparkSession.range(1, numPartitions=1).select(inline(packed))
    return with_catalog(
        top_k,
        broadcast(catalog.join(broadcast(top_k), "item_id", "left_semi")),
        columns,
    )


def prefilter_lookup(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter a large lookup ``table`` to the keys in ``rows``. With few keys, it is scanned but not shuffled."""
    return materialize(
        table.join(materialize(rows.select(key).distinct()), key, "left_semi")
    )


def join_before_grouping(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key`` when the result will be aggregated by the same ``key``.

    Spark would reuse the join's partitioning for that aggregate, which prevents it from splitting a hot key.
    Adding the key's hash to the join keys gives the aggregate its own shuffle.
    """
    rows, table = (side.withColumn("_hash", xxhash64(key)) for side in (rows, table))
    return rows.join(table, [key, "_hash"]).drop("_hash")


def with_hash_join_hint(table: DataFrame, n_keys: int) -> DataFrame:
    """Hint ``table`` as the build side of a hash join, so that the other side is streamed without sorting."""
    return (
        broadcast(table) if n_keys <= MAX_BROADCAST_KEYS else table.hint("shuffle_hash")
    )


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    n_rows: int,
    how: str = "inner",
    regrouped: bool = False,
) -> DataFrame:
    """Join ``table`` onto ``rows``, salting hot keys based on ``table``'s per-key row count ``n``, which is dropped.

    The task count scales with ``n_rows``. Each hot key is split into salt buckets and its ``table`` row is
    replicated to each, so task size in the join and any following partial aggregate is independent of skew.
    Set ``regrouped`` to use smaller tasks when the result will be aggregated by another key: the shuffle
    scatters that key's rows, so on large inputs a task holds nearly as many groups as rows.
    """
    if n_rows <= ROWS_PER_TASK or rows.isStreaming:
        return rows.join(table.drop("n"), key, how)
    if table.count() <= FEW_KEYS:
        return rows.join(broadcast(table.drop("n")), key, how)
    weight = math.ceil(ROWS_PER_TASK / GROUPS_PER_TASK) if regrouped else 1
    load = col("n") * weight / ROWS_PER_KEY_PART
    n_salts = when(load > 1, ceil(load * FINER_PARTS)).otherwise(1)
    hot_keys = broadcast(table.filter(n_salts > 1).select(key, n_salts.alias("_parts")))
    numeric_cols = (
        rows[i]
        for i, field in enumerate(rows.schema)
        if isinstance(field.dataType, NumericType)
    )
    salted = rows.withColumn("_part", xxhash64(key, *numeric_cols)).join(
        hot_keys, key, "left"
    )
    salted = salted.withColumn("_part", zeroifnull(pmod("_part", "_parts"))).drop(
        "_parts"
    )
    replicated = table.withColumn("_part", explode(sequence(lit(0), n_salts - 1))).drop(
        "n"
    )
    salted, replicated = (
        repartition_by_row_count(side, n_rows * weight, key, "_part")
        for side in (salted, replicated)
    )
    return salted.join(replicated.hint("shuffle_hash"), [key, "_part"], how).drop(
        "_part"
    )


def flag_known(
    rows: DataFrame,
    holdout_col: str,
    keys: Sequence[str],
    max_broadcast: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Add ``known``, true for holdout rows whose value for each of the integer ``keys`` occurs in a non-holdout row.

    Keys are checked independently and must not be null. One scan finds the holdout-only values of all keys.
    If there are at most ``max_broadcast``, they are broadcast and all rows are flagged in a second scan.
    Otherwise, only the holdout rows are joined. Year and month keys need no join.
    """
    bitmasks = {key: 1 << i for i, key in enumerate(keys)}
    by_value = rows.selectExpr(
        holdout_col, f"posexplode(array({', '.join(keys)})) AS (_place, _value)"
    ).groupBy("_value")
    unseen = by_value.agg(
        expr(
            f"bit_or(1 << _place) & ~bit_or(if({holdout_col}, 0, 1 << _place)) AS _keys"
        )
    )
    period_aggs = {
        key: expr(f"collect_set(if(_keys & {bitmasks[key]} > 0, _value, NULL))")
        for key in {*keys} & {*PERIOD_KEYS}
    }
    unseen, metrics = materialize_with_metrics(
        unseen.filter("_keys > 0"), n_values=count("*"), **period_aggs
    )

    can_broadcast = metrics["n_values"] <= max_broadcast
    period_checks = (
        f"NOT array_contains({array_sql(metrics[key], 'int')}, {key})"
        for key in sorted(period_aggs)
    )
    flagged = (rows if can_broadcast else rows.filter(holdout_col)).selectExpr(
        "*", f"{' AND '.join([holdout_col, *period_checks])} AS known"
    )
    for key in (key for key in keys if key not in period_aggs):
        joined = flagged.join(
            broadcast(unseen) if can_broadcast else unseen,
            expr(f"{key} = _value"),
            "left",
        )
        flagged = joined.selectExpr(
            *rows.columns, f"known AND zeroifnull(_keys) & {bitmasks[key]} = 0 AS known"
        )
    return (
        flagged
        if can_broadcast
        else flagged.union(rows.filter(f"NOT {holdout_col}").selectExpr("*", "false"))
    )


def filter_known_keys(
    rows: DataFrame, train: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose value for each of ``keys``, checked independently, occurs in ``train``."""
    known_values = run_concurrently(
        rows.sparkSession, materialize, [train.select(key).distinct() for key in keys]
    )
    filtered = rows
    for key, values in zip(keys, known_values):
        filtered = filtered.join(values, key, "left_semi")
    return filtered.select(*rows.columns)


def null_safe_anti_join(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Return the rows with no null-safe match in ``other``, preserving unmatched duplicates.

    ``other``, usually the much larger table, is prefiltered to candidate matches by row hash. If ``rows`` has
    many distinct hashes, a hash-only pass first finds those in both tables. ``other`` is streamed, never sorted.
    """
    digest = xxhash64(*rows.columns).alias("_digest")
    digests = materialize(rows.select(digest).distinct())
    if digests.count() > FEW_KEYS:
        digests = materialize(
            _filter_by_digest(other.select(digest), digests, FEW_KEYS).distinct()
        )
    candidates = _filter_by_digest(
        other.select(*rows.columns, digest), digests, MAX_BROADCAST_KEYS
    ).drop("_digest")
    join_conditions = [
        col(f"own.{name}").eqNullSafe(col(f"other.{name}")) for name in rows.columns
    ]
    return rows.alias("own").join(
        materialize(candidates.distinct()).alias("other"), join_conditions, "left_anti"
    )


def with_group_size(
    rows: DataFrame, key: str, details: DataFrame | None = None
) -> DataFrame:
    """Add ``n``, the number of rows with the same non-null ``key``, and any per-key columns from ``details``.

    A window function would sort each group in a single task, so the counts are aggregated and joined back.
    ``details`` is joined to the counts first, so that ``rows`` is joined only once.
    """
    group_sizes = (
        count_by(rows, key)
        if details is None
        else count_by(rows, key).join(details, key, "left")
    )
    return rows.join(materialize(group_sizes), key).select(
        *rows.columns, *group_sizes.columns[1:]
    )


def filter_by_group_size(rows: DataFrame, key: str, min_rows: int) -> DataFrame:
    """Keep the rows whose non-null ``key`` occurs at least ``min_rows`` times."""
    frequent_keys = materialize(
        count_by(rows, key).filter(col("n") >= min_rows).select(key)
    )
    return rows.join(frequent_keys, key, "left_semi").select(*rows.columns)


def count_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and return the row count as ``n``."""
    return rows.groupBy(*keys).agg(count("*").alias("n"))


def repartition_across_cores(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition about ``n_rows`` rows before compute-heavy work whose cost Spark cannot infer from the data size.

    The partition count scales with ``n_rows``, with at least one partition per core.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(cores, n_rows // HEAVY_ROWS_PER_TASK), *keys)


def repartition_by_row_count(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition about ``n_rows`` rows by ``keys`` to bound the rows per task in a later join or aggregation."""
    if n_rows <= ROWS_PER_TASK:
        return rows
    return rows.repartition(
        round_up_to_core_multiple(rows.sparkSession, n_rows / ROWS_PER_TASK), *keys
    )


def bounded_tasks(spark: SparkSession, n_rows: int) -> AbstractContextManager[None]:
    """Return a context manager that scales scan and aggregation parallelism to about ``n_rows`` rows.

    Otherwise a map task feeding a wide shuffle holds a whole input split, which is many millions of narrow rows,
    and the final aggregation runs in the same few tasks regardless of the number of groups.
    """
    if n_rows <= ROWS_PER_TASK:
        return nullcontext()
    return at_least_tasks(
        spark, round_up_to_core_multiple(spark, n_rows / ROWS_PER_TASK)
    )


def materialize_in_bounded_tasks(summary: DataFrame, n_rows: int) -> DataFrame:
    """Materialize a small ``summary`` under :func:`bounded_tasks` if its batch input of ``n_rows`` rows is large."""
    if n_rows <= ROWS_PER_TASK or summary.isStreaming:
        return summary
    with bounded_tasks(summary.sparkSession, n_rows):
        return materialize(summary)


def round_up_to_core_multiple(spark: SparkSession, n_tasks: float) -> int:
    """Round ``n_tasks`` up to a positive multiple of the core count, so that tasks divide evenly across cores."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(n_tasks / cores))


def rebalance_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Co-locate rows by ``keys``, splitting any key that is too large for one task.

    Before an aggregate with many columns, this shuffles the narrow input rows instead of a wide partial
    aggregate for nearly every row. Rebalancing on a hash of the keys preserves the aggregate's own shuffle,
    which allows Spark to split the hot keys.
    """
    return (
        rows.withColumn("_cluster", xxhash64(*keys))
        .hint("rebalance", "_cluster")
        .drop("_cluster")
    )


def _filter_by_digest(
    rows: DataFrame, digests: DataFrame, max_broadcast: int
) -> DataFrame:
    n_digests = digests.count()
    if n_digests <= max_broadcast:
        return rows.join(broadcast(digests), "_digest", "left_semi")
    n_rows = rows.count() + n_digests
    rows, digests = (
        repartition_by_row_count(side, n_rows, "_digest") for side in (rows, digests)
    )
    # The digests are distinct, so an inner join is safe. Spark would push a semi join below the repartition.
    return rows.join(digests.hint("shuffle_hash"), "_digest")
