import pytest
from pyspark.sql.functions import col, when

from halfstar.operators.sketches import (
    build_cardinality_sketches,
    estimate_cardinality,
    find_heavy_hitters,
)
from halfstar.queries.inputs import load_dated_ratings
from halfstar.queries.structure import approx_column_quartiles, approx_distinct_counts
from halfstar.sources.tables import load
from tests.support import collect_sorted_rows, to_pandas


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_approx_distinct_counts_per_year_and_overall(spark, any_dir):
    ratings_pdf = to_pandas(load_dated_ratings(spark, any_dir))
    assert collect_sorted_rows(approx_distinct_counts(spark, any_dir)) == [
        (
            year,
            len(group),
            approx_count(group.user_id.nunique()),
            approx_count(group.item_id.nunique()),
        )
        for year, group in [*ratings_pdf.groupby("year_idx"), (None, ratings_pdf)]
    ]


def test_sketches_merge_across_subset_of_years(spark):
    df = spark.range(300_000).selectExpr(
        "id % 3 AS year_idx", "id % 100000 AS user_id", "id AS item_id"
    )
    sketches_df = build_cardinality_sketches(df, "year_idx").where("year_idx > 0")
    assert collect_sorted_rows(estimate_cardinality(sketches_df)) == [
        (200_000, approx_count(100_000), approx_count(200_000))
    ]


def test_quartile_estimates_have_small_rank_error(spark, any_dir):
    ratings_pdf = to_pandas(load(spark, any_dir, "ratings"))
    estimates = collect_sorted_rows(approx_column_quartiles(spark, any_dir))
    assert len(estimates) == 12
    for column, p, n, estimate in estimates:
        values = ratings_pdf[column].dropna()
        assert n == len(values) and (values == estimate).any()
        assert (values < estimate).sum() <= (p + 0.001) * n + 1
        assert (values <= estimate).sum() >= (p - 0.001) * n - 1


def test_finds_heavy_hitter_among_many_rare_keys(spark):
    key = (
        when(col("id") % 200 == 0, -1)
        .when(col("id") % 201 == 1, -2)
        .otherwise(col("id"))
    )
    assert collect_sorted_rows(
        find_heavy_hitters(spark.range(100_000).select(key.alias("key")), "key")
    ) == [(-1, 500, 100_000)]
