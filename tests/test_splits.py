from fractions import Fraction
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    count,
    count_if,
    desc,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from halfstar.operators import split
from halfstar.operators.joins import flag_known
from halfstar.queries.inputs import load_valid_ratings
from halfstar.sources.tables import RATING_COLUMNS, load
from tests.brute_force import (
    KEYS,
    assert_exact_stratified_sample,
    is_holdout_eligible,
    assign_strata,
)
from tests.support import collect_sorted_rows, table, to_pandas


def test_sample_depends_on_seed_but_not_row_order(spark, awkward_dir):
    ratings_df = load_valid_ratings(spark, awkward_dir)
    baseline = collect_sorted_rows(split.flag_stratified_sample(ratings_df))
    assert (
        collect_sorted_rows(
            split.flag_stratified_sample(
                ratings_df.repartition(7).sortWithinPartitions(desc("ts"))
            )
        )
        == baseline
    )
    assert (
        collect_sorted_rows(split.flag_stratified_sample(ratings_df, seed=2))
        != baseline
    )


@pytest.mark.parametrize(
    "stars, share, expected",
    [
        (
            [step / 2 for step in range(1, 11)],
            Fraction(1, 10),
            [(0, 3, 1), (1, 2, 1), (2, 2, 1), (3, 3, 1)],
        ),
        ([1.0, 5.0], Fraction(1, 5), [(0, 1, 1), (3, 1, 1)]),
        ([4.0] * 100, 0.07, [(0, 100, 7)]),
        ([], Fraction(1, 5), []),
    ],
    ids=["each-step", "empty-strata", "one-value", "no-rows"],
)
def test_row_and_sample_counts_per_stratum(spark, stars, share, expected):
    flagged_df = split.flag_stratified_sample(
        table(spark, "ratings", [(1, 1, rating, 0) for rating in stars]), share
    )
    assert (
        collect_sorted_rows(
            flagged_df.groupBy("stratum").agg(count("*"), count_if("drawn"))
        )
        == expected
    )


def test_sample_size_is_exact_despite_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(split, "TICKET_BITS", 5)
    ratings_df = table(
        spark, "ratings", [(user_id, 1, 3.0, 0) for user_id in range(100)]
    )
    assert split.flag_stratified_sample(ratings_df).where("drawn").count() == 20


def test_cold_start_check_tests_keys_independently_in_single_pass(spark):
    train_df = table(spark, "ratings", [(1, 10, 3.0, 0), (2, 20, 3.0, 0)])
    holdout_df = table(
        spark,
        "ratings",
        [(1, 20, 3.0, 0), (1, 30, 3.0, 0), (2, 30, 3.0, 0), (3, 10, 3.0, 0)],
    )
    split_df = split.move_cold_start_to_train(
        train_df, holdout_df, ["user_id", "item_id"]
    )
    assert collect_sorted_rows(
        split_df.where("split = 'test'"), "user_id", "item_id"
    ) == [(1, 20)]
    assert collect_sorted_rows(split_df.where("moved"), "user_id", "item_id") == [
        (1, 30),
        (2, 30),
        (3, 10),
    ]


def test_sample_selects_rows_with_lowest_hash_per_stratum(spark, awkward_dir):
    flagged_df = split.flag_stratified_sample(load_valid_ratings(spark, awkward_dir))
    stratum_window = Window.partitionBy("stratum")
    copy_index = (
        row_number()
        .over(Window.partitionBy(*RATING_COLUMNS).orderBy("ts"))
        .cast("bigint")
        - 1
    )
    hashed_df = flagged_df.withColumn(
        "ticket",
        shiftrightunsigned(xxhash64(lit("1"), *RATING_COLUMNS, copy_index), 11),
    )
    is_sampled = 5 * (row_number().over(stratum_window.orderBy("ticket")) - 1) < count(
        "*"
    ).over(stratum_window)
    assert collect_sorted_rows(
        hashed_df.withColumn("drawn", is_sampled), *flagged_df.columns
    ) == collect_sorted_rows(flagged_df)


@pytest.mark.parametrize(
    "stars, n_searches",
    [
        ([0.5 + step / 250 for step in range(1000)], 2),
        ([1.0, 3.0, 3.0, 4.0, 5.0] * 9 + [3.25, 3.7], 0),
    ],
    ids=["continuous", "few between the steps"],
)
def test_exact_quantile_search_runs_only_for_quartiles_between_half_stars(
    spark, monkeypatch, stars, n_searches
):
    quantiles_spy = Mock(wraps=split.exact_quantiles)
    monkeypatch.setattr(split, "exact_quantiles", quantiles_spy)
    ratings_df = table(
        spark,
        "ratings",
        [(i % 90, i % 41, stars[i * 7919 % len(stars)], i) for i in range(1500)],
    )
    split_pdf = to_pandas(split.split_train_test_validation(ratings_df))
    dev_pdf = split_pdf[split_pdf.split != "validation"]
    assert_exact_stratified_sample(split_pdf, split_pdf.drawn_outer, Fraction(1, 10))
    assert_exact_stratified_sample(dev_pdf, dev_pdf.drawn_inner, Fraction(1, 5))
    assert (len(split_pdf), quantiles_spy.call_count) == (1500, n_searches)


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_known_key_flags_match_with_and_without_broadcast(spark, max_broadcast):
    cardinalities = dict(zip(KEYS, (60, 80, 40, 30)))
    columns = [
        f"pmod(hash(id, '{key}'), {cardinality}) AS {key}"
        for key, cardinality in cardinalities.items()
    ]
    flagged_pdf = to_pandas(
        flag_known(
            spark.range(800).selectExpr(*columns, "id > 70 AS held"),
            "held",
            KEYS,
            max_broadcast,
        )
    )
    assert (
        len(flagged_pdf) == 800
        and (
            flagged_pdf.known
            == is_holdout_eligible(flagged_pdf, flagged_pdf.held, KEYS)
        ).all()
    )


def test_folds_are_balanced_despite_large_duplicate_group(spark, awkward_dir):
    fold_fractions = to_pandas(
        split.assign_folds(load_valid_ratings(spark, awkward_dir), 5)
    ).fold.value_counts(normalize=True)
    assert fold_fractions.to_dict() == pytest.approx(
        dict.fromkeys(range(5), 0.2), abs=0.02
    )
