import numpy as np
import pandas as pd
import pytest

from halfstar.models.bootstrap import rmse_interval
from halfstar.models.effects import EffectsModel, fit_effects
from halfstar.models.evaluation import nested_model_errors
from halfstar.models.genres import fit_genres
from halfstar.operators.quality import filter_dated_ratings
from halfstar.queries.evaluation import rmse_bootstrap_interval
from halfstar.queries.inputs import catalog, load_valid_ratings, load_valid_probe
from tests import brute_force
from tests.support import collect_sorted_rows, table, to_pandas

JAN_95 = 790128000
FEB_95 = 792806400
JAN_96 = 821664000
FEB_96 = 824342400
TRAIN = [
    (1, 10, 5.0, JAN_95),
    (1, 20, 3.0, FEB_95),
    (2, 10, 4.0, JAN_96),
    (2, 30, 1.5, FEB_96),
    (3, 10, 4.5, FEB_95),
    (3, 20, 3.0, JAN_96),
]
HOLDOUT = [(1, 30, 2.0, JAN_96), (2, 20, 2.5, FEB_95), (3, 30, 2.5, JAN_95)]


def make_dated_ratings(spark, rows):
    return filter_dated_ratings(table(spark, "ratings", rows))


@pytest.mark.parametrize(
    "shrinkage, effects, errors",
    [
        (
            0,
            {
                "item": [1, -1 / 2, -2],
                "user": [1 / 4, -1 / 4, 0],
                "year": [0, 0],
                "month": [0, 0],
            },
            [1.190238, 0.707107, 0.612372, 0.612372, 0.612372],
        ),
        (
            1,
            {
                "item": [3 / 4, -1 / 3, -1],
                "user": [7 / 36, -5 / 12, 1 / 36],
                "year": [5 / 48, -11 / 72],
                "month": [35 / 192, -7 / 36],
            },
            [1.190238, 0.481125, 0.426429, 0.381334, 0.464891],
        ),
    ],
)
def test_saved_model_matches_hand_computed_effects(
    spark, tmp_path, shrinkage, effects, errors
):
    fit_effects(make_dated_ratings(spark, TRAIN), shrinkage=shrinkage).save(
        str(tmp_path)
    )
    model = EffectsModel.load(spark, str(tmp_path))
    assert (model.mu, model.shrinkage) == (3.5, shrinkage)
    for effect, expected in effects.items():
        assert [
            bias for _, _, bias in collect_sorted_rows(model.tables[effect])
        ] == pytest.approx(expected)
    actual = collect_sorted_rows(
        nested_model_errors(model, make_dated_ratings(spark, HOLDOUT)),
        "position",
        "rmse",
    )
    assert [error for _, error in actual] == pytest.approx(errors, abs=1e-6)


def test_null_zero_and_drop_strategies_for_unseen_keys(spark):
    model = fit_effects(make_dated_ratings(spark, TRAIN), "item_user", 0)
    unseen_item_df = make_dated_ratings(spark, [(1, 99, 3.0, JAN_95)])
    actual = [
        collect_sorted_rows(model.predict(unseen_item_df, strategy), "prediction")
        for strategy in ("null", "zero", "drop")
    ]
    assert actual == [[(None,)], [(3.75,)], []]


def test_predictions_are_not_clipped(spark):
    model = fit_effects(
        make_dated_ratings(spark, [(1, 1, 5.0, 0), (2, 2, 3.0, 0), (3, 2, 1.0, 0)]),
        "item_user",
        0,
    )
    assert collect_sorted_rows(
        model.predict(make_dated_ratings(spark, [(2, 1, 5.0, 0)])), "prediction"
    ) == [(6.0,)]


def test_genre_weights_match_ridge_regression_solution(spark, awkward_dir, tmp_path):
    ratings_df = load_valid_ratings(spark, awkward_dir)
    items_df = catalog(spark, awkward_dir)
    joined_pdf = to_pandas(ratings_df.join(items_df, "item_id", "left"))
    genre_sets = [
        {genre.strip(" ") for genre in (genres or "").split("|")} - {""}
        for genres in joined_pdf.genres
    ]
    x = (
        pd.DataFrame([dict.fromkeys(genre_set, 1.0) for genre_set in genre_sets])
        .fillna(0)
        .sort_index(axis=1)
    )
    weights = np.linalg.solve(
        x.T @ x + 5 * np.eye(x.shape[1]),
        x.T @ (joined_pdf.rating - joined_pdf.rating.mean()),
    )

    model = fit_genres(ratings_df, items_df, max_error=1e-6).save(str(tmp_path))
    assert collect_sorted_rows(model.weights) == [
        (genre, x[genre].sum(), pytest.approx(weight, abs=1e-6))
        for genre, weight in zip(x, weights)
    ]
    unrated_df = table(spark, "movies", [(1, "", "Space|Unheard-of"), (2, "", None)])
    expected = {1: model.mu + weights[x.columns.get_loc("Space")], 2: model.mu}
    assert dict(model.estimate(unrated_df).collect()) == pytest.approx(expected)


@pytest.mark.parametrize("n_genres", [5, 200])
def test_genre_weights_are_within_tolerance_for_any_genre_count(spark, n_genres):
    rng = np.random.default_rng(n_genres)
    genre_mask = rng.random((600, n_genres)) < 2.5 / n_genres
    item_ids = rng.integers(600, size=5000)
    rating_values = rng.integers(1, 11, 5000) / 2
    x = genre_mask[item_ids].astype(float)
    weights = np.linalg.solve(
        x.T @ x + 5 * np.eye(n_genres), x.T @ (rating_values - rating_values.mean())
    )

    items = [
        (item, "", "|".join(map(str, np.flatnonzero(row))))
        for item, row in enumerate(genre_mask)
    ]
    ratings_df = table(
        spark,
        "ratings",
        [(0, item, rating, 0) for item, rating in zip(item_ids, rating_values)],
    )
    actual = dict(
        collect_sorted_rows(
            fit_genres(ratings_df, table(spark, "movies", items)).weights,
            "genre",
            "weight",
        )
    )
    assert actual == pytest.approx(
        {str(genre): weights[genre] for genre in np.flatnonzero(x.any(axis=0))},
        abs=1e-3,
    )


def test_bootstrap_matches_normal_approximation(spark, any_dir):
    train_pdf = to_pandas(load_valid_ratings(spark, any_dir))
    holdout_pdf = to_pandas(load_valid_probe(spark, any_dir))
    squared_errors = (
        (brute_force.predict(train_pdf, holdout_pdf, 2, 5) - holdout_pdf.rating) ** 2
    ).dropna()
    rmse = squared_errors.mean() ** 0.5
    std_error = squared_errors.std() / (2 * rmse * len(squared_errors) ** 0.5)
    bounds = (
        pytest.approx(rmse + z * std_error, abs=std_error / 2) for z in (-1.96, 1.96)
    )
    assert collect_sorted_rows(rmse_bootstrap_interval(spark, any_dir)) == [
        (len(squared_errors), pytest.approx(rmse), *bounds)
    ]


def test_bootstrap_is_deterministic_regardless_of_row_order(spark, data_dir):
    scored_df = load_valid_ratings(spark, data_dir).selectExpr(
        "*", "3.5D AS prediction"
    )
    first, second = (
        tuple(rmse_interval(df).first()) for df in (scored_df, scored_df.repartition(5))
    )
    assert first == pytest.approx(second, rel=1e-12)
