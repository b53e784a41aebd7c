from datetime import date

import pytest
from pyspark.sql.functions import array, col, struct
from halfstar.functions.dates import (
    MIN_EPOCH_SECONDS,
    MAX_EPOCH_SECONDS,
    time_features,
    utc_date,
)
from halfstar.functions.fields import split_fixed
from halfstar.functions.stars import nearest_half_star, rmse, strict_rmse
from halfstar.sources.tables import create_local_table


def check(spark, column_fn, data_type, expected):
    df = create_local_table(spark, [(value,) for value in expected], f"x {data_type}")
    assert dict(df.select("x", column_fn(col("x"))).collect()) == expected


def test_year_and_month_roll_over_at_utc_midnight(spark):
    expected = {
        788_918_399: (0, 12),
        788_918_400: (1, 1),
        -1: (-25, 12),
        None: (None, None),
    }
    check(spark, lambda x: struct(*time_features(x).values()), "bigint", expected)


def test_utc_date_is_null_for_out_of_range_timestamps(spark):
    in_range = {MIN_EPOCH_SECONDS: date.min, MAX_EPOCH_SECONDS: date.max}
    check(
        spark,
        utc_date,
        "bigint",
        in_range
        | dict.fromkeys([MIN_EPOCH_SECONDS - 1, MAX_EPOCH_SECONDS + 1, -(2**63)]),
    )


def test_nearest_half_star_rounds_ties_down(spark):
    check(
        spark,
        nearest_half_star,
        "double",
        {3.25: 3.0, 3.26: 3.5, 0.75: 0.5, 5.4: 5.5, -0.25: -0.5, 0.1: 0.0},
    )


def test_split_fixed_pads_and_keeps_the_remainder(spark):
    expected = {
        "a::b::c::d": ["a", "b", "c::d"],
        "a:::b": ["a", ":b", ""],
        "": ["", "", ""],
    }
    check(spark, lambda x: array(*split_fixed(x, 3)), "string", expected)


def test_strict_rmse_is_null_if_any_prediction_is_null(spark):
    df = create_local_table(
        spark, [(1.0, 4.0), (5.0, 1.0), (None, 2.0)], "p double, y double"
    )
    prediction, label = col("p"), col("y")
    assert tuple(
        df.agg(rmse(prediction, label), strict_rmse(prediction, label)).first()
    ) == (pytest.approx(12.5**0.5), None)
