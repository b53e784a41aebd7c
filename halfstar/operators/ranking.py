"""Top-k selection and row numbering that avoid sorting a large table in a single task."""

from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
)

from halfstar.functions.arrays import literal_array
from halfstar.sources.scratch import materialize, materialize_with_metrics

COPIES_PER_ROW = 10_000


def top_k(df: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``k`` rows by ``order_by`` with a 1-based ``position``. Each partition emits at most ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(row_number().over(Window.orderBy(*order_by)).alias("position"), "*")
    )


def top_k_per_group(
    df: DataFrame, group_col: str, k: int, *order_by: Column | str
) -> DataFrame:
    """Return each group's first ``k`` rows by ``order_by`` with a 1-based ``position``.

    Spark applies the limit before the shuffle, so a hot key shuffles at most ``k`` rows per partition.
    """
    position = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)


def top_with_ties(df: DataFrame, value_col: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``value_col``, including ties, with their ``rank``.

    Ranks are looked up in an array of the ``k`` largest values, so rows stay distributed however many tie.
    """
    top_values = (
        df.select(value_col)
        .orderBy(desc(value_col))
        .limit(k)
        .agg(sort_array(collect_list(value_col), asc=False))
    )
    rank = array_position(top_values.scalar(), col(value_col)).cast("int")
    return df.withColumn("rank", rank).filter(col("rank") > 0)


def with_row_index(df: DataFrame, index_col: str, *order_by: Column | str) -> DataFrame:
    """Add ``index_col``, a consecutive 0-based row index ordered by ``order_by``.

    Rows are range-partitioned, sorted and materialized; only each partition's first ID and size are collected.
    """
    helper_cols = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(helper_cols))
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_place"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    start_index = 0
    for partition_id, first_id, n_rows in partition_stats:
        offsets[partition_id] = start_index - first_id
        start_index += n_rows
    row_index = col("_place") + literal_array(offsets, "bigint")[col("_range")]
    return sorted_df.select(*df.columns, row_index.alias(index_col))


def with_copy_index(df: DataFrame, copies_per_row: int = COPIES_PER_ROW) -> DataFrame:
    """Add ``copy``, a 0-based index within each group of duplicate rows, making every row unique.

    Duplicates are counted rather than sorted, and the first ``copies_per_row`` are materialized directly. The rest
    of a larger group is stored as index ranges in separate files, so no single task has to explode the whole group.
    """
    return with_copy_index_and_total(df, count("*"), copies_per_row)[0]


def with_copy_index_and_total(
    df: DataFrame, total_expr: Column, copies_per_row: int = COPIES_PER_ROW
) -> tuple[DataFrame, Any]:
    """Return the result of :func:`with_copy_index` and the aggregate ``total_expr``, computed in the same pass.

    The aggregate should weight rows by the ``weight`` column.
    """
    range_start = col("_first")
    last_index = col("weight") - 1
    counts = df.groupBy(*df.columns).agg(expr("count(*) AS _n"))
    exploded = counts.selectExpr(
        "*", f"explode(sequence(0L, least(_n, {copies_per_row}) - 1)) AS copy"
    )
    exploded = exploded.selectExpr(*df.columns, "copy", "if(copy = 0, _n, 0) AS weight")
    materialized, metrics = materialize_with_metrics(
        exploded, n_large=count_if(last_index >= copies_per_row), total=total_expr
    )
    indexed = materialized.drop("weight")
    if metrics["n_large"]:
        n_partitions = df.sparkSession.sparkContext.defaultParallelism
        range_size = greatest(lit(copies_per_row), ceil(col("weight") / n_partitions))
        starts = explode(
            sequence(lit(copies_per_row).cast("bigint"), last_index, range_size)
        )
        ranges = materialized.filter(last_index >= copies_per_row).withColumn(
            "_first", starts
        )
        ranges = materialize(
            ranges.withColumn(
                "_last", least(last_index, range_start + range_size - 1)
            ).repartition(n_partitions)
        )
        indexed = indexed.union(
            ranges.select(*df.columns, explode(sequence(range_start, "_last")))
        )
    return indexed, metrics["total"]
