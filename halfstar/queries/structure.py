"""Graph queries on the user-item rating graph, and approximate aggregations for very large datasets."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.graph import connected_components, compute_k_core
from halfstar.operators.sketches import (
    build_cardinality_sketches,
    estimate_cardinality,
    estimate_quantiles,
    find_heavy_hitters,
)
from halfstar.queries import sql
from halfstar.queries.inputs import load_dated_ratings, load_valid_ratings
from halfstar.sources.scratch import new_scratch_path
from halfstar.sources.store import publish_table
from halfstar.sources.tables import load


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10-core of the rating graph, in which every user and item has at least ten neighbours."""
    return compute_k_core(load_valid_ratings(spark, data_dir))


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the rating graph. Effects are not comparable across components."""
    return connected_components(load_valid_ratings(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and items per year and overall (null year) from stored yearly sketches."""
    yearly_sketches = build_cardinality_sketches(
        load_dated_ratings(spark, data_dir), "year_idx"
    )
    stored_sketches = publish_table(
        yearly_sketches, new_scratch_path(spark, "audience"), "sketches"
    )
    return estimate_cardinality(stored_sketches, "year_idx").unionByName(
        estimate_cardinality(stored_sketches), allowMissingColumns=True
    )


def approx_column_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of all four columns of the ratings table in a single scan."""
    return estimate_quantiles(load(spark, data_dir, "ratings"))


def approx_heavy_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters, items with at least 0.5% of all ratings, without keeping a counter per item."""
    return find_heavy_hitters(
        load_valid_ratings(spark, data_dir), "item_id"
    ).withColumnRenamed("n", "approx_n")


APPROX_HEAVY_ITEMS_SQL = f"""
SELECT item_id, n AS approx_n, CAST(sum(n) OVER () AS BIGINT) AS total FROM {sql.stats('item_id')}
QUALIFY 200 * n >= total"""
