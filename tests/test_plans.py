"""Tests for the physical plans that the library relies on at scale."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, spark_partition_id

from halfstar.models.effects import fit_effects
from halfstar.operators.joins import (
    rebalance_by,
    flag_known,
    join_before_grouping,
    null_safe_anti_join,
    with_group_size,
)
from halfstar.plans.incremental import received_in
from halfstar.queries import all_queries
from halfstar.sources.tables import load
from tests.support import LARGE_TABLE_CONF, get_final_plan

ROWS = 150_000
USER_ITEM_COLUMNS = ["user_id", "item_id"]


@pytest.fixture
def hot_ratings(spark, configure):
    """Return skewed ratings where one user accounts for a third of the rows and one item for another third."""
    configure(LARGE_TABLE_CONF)
    return spark.range(ROWS, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, pmod(xxhash64(id), 5000)) AS user_id",
        "if(id % 3 = 1, 0, pmod(xxhash64(-id), 5000)) AS item_id",
        "(pmod(hash(id), 10) + 1) / 2 AS rating",
        "pmod(xxhash64(id, id), 1000000000) AS ts",
    )


@pytest.mark.parametrize(
    "job, joins",
    [
        (lambda df: with_group_size(df, "item_id"), 1),
        (lambda df: fit_effects(df, "item_user").predict(df), 2),
        (
            lambda df: flag_known(
                df.selectExpr("*", "rating > 0.5 AS held"),
                "held",
                USER_ITEM_COLUMNS,
                max_broadcast=0,
            ),
            2,
        ),
    ],
    ids=["group-size", "predict", "known-keys"],
)
def test_lookups_too_large_to_broadcast_use_skew_join(hot_ratings, capsys, job, joins):
    assert (
        get_final_plan(job(hot_ratings), capsys).count("SortMergeJoin(skew=true)")
        == joins
    )


def test_skew_join_applies_before_aggregation_on_join_key(spark, hot_ratings, capsys):
    joined_df = join_before_grouping(
        hot_ratings, spark.range(5000).toDF("user_id"), "user_id"
    )
    assert "SortMergeJoin(skew=true)" in get_final_plan(
        joined_df.groupBy("user_id").sum("ts"), capsys
    )


def test_rebalance_splits_hot_key_before_aggregation_on_same_key(hot_ratings):
    rebalanced_df = rebalance_by(hot_ratings, "user_id").withColumn(
        "task", spark_partition_id()
    )
    users_df = rebalanced_df.groupBy("user_id").agg(
        collect_set("task").alias("tasks"), F.sum("ts")
    )
    partitions_by_user = {row.user_id: set(row.tasks) for row in users_df.collect()}
    assert len(partitions_by_user[0]) > 2
    # Only users in the same shuffle partition as the hot user are split along with it.
    assert all(
        len(partitions) == 1 or partitions <= partitions_by_user[0]
        for partitions in partitions_by_user.values()
    )


def test_anti_join_of_small_table_against_large_table_avoids_shuffle(spark, capsys):
    assert "Exchange hashpartitioning" not in get_final_plan(
        null_safe_anti_join(spark.range(-5, 5), spark.range(10**7)), capsys
    )


def test_month_filter_is_pushed_down_as_range_predicate(
    spark, data_dir, capsys, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(
        load(spark, data_dir, "rating_feed").filter(received_in(date(2012, 12, 1))),
        capsys,
    )
    assert "GreaterThanOrEqual(received_at," in plan and "LessThan(received_at," in plan


@pytest.mark.parametrize(
    "name", ["preview_rows", "most_rated_items", "least_rated_items"]
)
def test_top_n_query_joins_titles_without_shuffling_large_catalog(
    spark, data_dir, capsys, configure, name
):
    configure(LARGE_TABLE_CONF)
    plan = get_final_plan(all_queries()[name](spark, data_dir), capsys)
    assert (
        "LeftSemi" in plan
        and "SortMergeJoin" not in plan
        and "ShuffledHashJoin" not in plan
    )


def test_histogram_pushes_down_validity_filter_and_reuses_exchange(
    spark, data_dir, capsys, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(
        all_queries()["user_activity_histogram"](spark, data_dir), capsys
    )
    assert "GreaterThanOrEqual(rating,0.5)" in plan
    assert "ReusedExchange" in plan


@pytest.mark.parametrize(
    "name, step",
    [
        ("preview_rows", "TakeOrderedAndProject"),
        ("most_active_users", "TakeOrderedAndProject"),
    ],
)
def test_queries_limit_early_without_cross_joins_or_python_udfs(
    spark, data_dir, capsys, name, step
):
    plan = get_final_plan(all_queries()[name](spark, data_dir), capsys)
    assert step in plan
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "Python", "InArrow")
    )
