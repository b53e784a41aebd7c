import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import avg, desc, spark_partition_id

from halfstar.operators.histogram import histogram
from halfstar.operators.joins import filter_by_group_size, null_safe_anti_join
from halfstar.operators.pivot import spread
from halfstar.operators.profile import summarise_columns
from halfstar.operators.quality import invalid_rows, valid_rows
from halfstar.operators.ranking import with_copy_index, with_row_index, top_with_ties
from halfstar.sources.tables import load, create_local_table
from tests.support import collect_sorted_rows, write_parquet

RNG = np.random.default_rng(0)


def make_single_column_df(spark, values, data_type="double"):
    return create_local_table(spark, [(value,) for value in values], f"x {data_type}")


@pytest.mark.parametrize(
    "values, options, edges, counts",
    [
        ([0, 1, 2, 3, 8], {"bins": 5}, [-1, 1, 3, 5, 7, 9], [2, 2, 0, 0, 1]),
        ([1, 2, 3, 4, 5, 9], {"bins": 5}, [1, 3, 5, 7, 9], [3, 2, 0, 1]),
        (
            [0, 1, 10, 10, 100, 10_000],
            {"bins": 5, "log10": True},
            10 ** np.arange(-0.5, 5),
            [1, 2, 1, 0, 1],
        ),
        (
            [3, 3.25, 4, None, math.nan, math.inf],
            {"width": 0.5},
            [2.75, 3.25, 3.75, 4.25],
            [2, 0, 1],
        ),
        ([2, 2], {}, [1.95, 2.05], [2]),
        ([None], {}, [], []),
    ],
)
def test_histogram_bins(spark, values, options, edges, counts):
    expected = [
        pytest.approx(row) for row in zip(range(len(counts)), edges, edges[1:], counts)
    ]
    assert (
        collect_sorted_rows(
            histogram(make_single_column_df(spark, values), "x", **options)
        )
        == expected
    )


def test_column_summary_interpolates_and_counts_missing_values(spark):
    rows = [(1, None, ""), (2, math.nan, None), (3, None, "a"), (4, None, "b")]
    assert collect_sorted_rows(
        summarise_columns(create_local_table(spark, rows, "a int, b double, c string"))
    ) == [
        ("a", 4, 0, 1, 1.75, 2.5, 2.5, 3.25, 4),
        ("b", 4, 4, *[None] * 6),
        ("c", 4, 1, *[None] * 6),
    ]


def test_top_n_keeps_ties_at_cutoff_with_equal_rank(spark):
    top_df = top_with_ties(
        make_single_column_df(spark, [9, 8, 8, 6, 5, 5, 4], "bigint"), "x", 5
    )
    assert collect_sorted_rows(top_df) == [
        (5, 5),
        (5, 5),
        (6, 4),
        (8, 2),
        (8, 2),
        (9, 1),
    ]


def test_row_index_is_contiguous_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert collect_sorted_rows(
        with_row_index(spark.range(1000), "place", desc("id"))
    ) == [(n, 999 - n) for n in range(1000)]


def test_large_duplicate_group_is_indexed_across_multiple_partitions(spark):
    indexed_df = with_copy_index(
        make_single_column_df(spark, [1.0] * 1001 + [2.0, None, None]),
        copies_per_row=10,
    )
    assert collect_sorted_rows(indexed_df) == [
        (1.0, index) for index in range(1001)
    ] + [(2.0, 0), (None, 0), (None, 1)]
    assert (
        indexed_df.filter("x = 1").select(spark_partition_id()).distinct().count() > 1
    )


def test_nan_among_valid_ratings_is_invalid(spark, tmp_path):
    write_parquet(
        tmp_path / "ratings.parquet", "ratings", [(1, 1, 3.0, 0), (2, 1, math.nan, 0)]
    )
    ratings_df = load(spark, str(tmp_path), "ratings")
    assert [
        collect_sorted_rows(filter_fn(ratings_df), "user_id")
        for filter_fn in (valid_rows, invalid_rows)
    ] == [[(1,)], [(2,)]]


def test_group_threshold_is_inclusive(spark):
    df = make_single_column_df(spark, [99] * 99 + [100] * 100 + [101] * 101, "int")
    assert (
        collect_sorted_rows(filter_by_group_size(df, "x", 100))
        == [(100,)] * 100 + [(101,)] * 101
    )


def test_null_safe_anti_join_matches_nulls_and_keeps_unmatched_duplicates(spark):
    df = make_single_column_df(spark, [None, math.nan, 1.0, 1.0, 2.0, 2.0])
    assert collect_sorted_rows(
        null_safe_anti_join(df, make_single_column_df(spark, [None, math.nan, 1.0]))
    ) == [(2.0,), (2.0,)]


def test_pivot_sorts_labels_and_disambiguates_column_names(spark):
    rows = [
        (1, "dr. x", 1.0),
        (1, "Dr. X", 2.0),
        (2, None, 3.0),
        (2, "", 4.0),
        (2, "USER", 5.0),
    ]
    wide_df = spread(
        create_local_table(spark, rows, "user int, title string, v double"),
        "user",
        "title",
        "v",
    ).wide()
    assert wide_df.columns == [
        "user",
        "(untitled)",
        "Dr. X",
        "USER #2",
        "dr. x #2",
        "(untitled) #2",
    ]
    assert collect_sorted_rows(wide_df) == [
        (1, None, 2.0, None, 1.0, None),
        (2, 4.0, None, 5.0, None, 3.0),
    ]


def test_pivot_requires_aggregate_for_duplicate_keys(spark):
    df = create_local_table(
        spark, [(1, "a", 1.0), (1, "a", 2.0)], "user int, title string, v double"
    )
    assert collect_sorted_rows(spread(df, "user", "title", "v", avg).wide()) == [
        (1, 1.5)
    ]
    with pytest.raises(PySparkException, match="several values"):
        spread(df, "user", "title", "v").wide().collect()
