"""Tests that jobs over a full ratings log limit shuffle and per-task input size without changing their results."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import expr
from halfstar.models.effects import fit_effects
from halfstar.operators import joins
from halfstar.operators.profile import genre_years
from halfstar.sources.scratch import materialize
from tests.support import table, to_pandas
from tests.task_metrics import make_synthetic_ratings, measured

ROWS = 30_000
USER_ITEM_COLUMNS = ["user_id", "item_id"]


@pytest.fixture
def small_tasks(monkeypatch, configure):
    """Lower the size thresholds so ``ROWS`` ratings behave like a log with lookup tables too large to broadcast."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    for name, value in {
        "ROWS_PER_TASK": 2_000,
        "ROWS_PER_KEY_PART": 200,
        "FEW_KEYS": 10,
    }.items():
        monkeypatch.setattr(joins, name, value)


@pytest.fixture
def hot_log(spark):
    return make_synthetic_ratings(spark, ROWS, n_users=500, n_items=400, hot=True)


def test_effects_model_splits_hot_keys_across_tasks(
    spark, hot_log, small_tasks, tmp_path
):
    scoring_df = hot_log.union(
        table(
            spark,
            "ratings",
            [(None, 0, 3.0, -1), (0, None, 3.0, -2), (-5, -5, 3.0, -3)],
        )
    )
    with measured(spark) as metrics:
        predictions = to_pandas(
            fit_effects(hot_log, "item_user", shrinkage=0)
            .save(str(tmp_path))
            .predict(scoring_df)
        )
    assert metrics.most_rows_read < ROWS / 6

    ratings_pdf = to_pandas(hot_log)
    item_means = ratings_pdf.groupby("item_id").rating.mean()
    b_user = (
        (ratings_pdf.rating - ratings_pdf.item_id.map(item_means))
        .groupby(ratings_pdf.user_id)
        .mean()
    )
    assert sorted(predictions.ts) == list(range(-3, ROWS))
    assert np.allclose(
        predictions.b_item,
        predictions.item_id.map(item_means) - ratings_pdf.rating.mean(),
        equal_nan=True,
    )
    assert np.allclose(
        predictions.b_user, predictions.user_id.map(b_user), equal_nan=True
    )


def test_genre_years_splits_hot_item_across_tasks(spark, hot_log, small_tasks):
    dated_df = hot_log.withColumn("year_idx", expr("int(ts div 3 % 20)"))
    movies_df = table(
        spark, "movies", [(item_id, "", "Drama|Space") for item_id in range(0, 400, 2)]
    )
    with measured(spark) as metrics:
        actual = {
            (genre, year): stats
            for genre, year, *stats in genre_years(dated_df, movies_df).collect()
        }
    assert metrics.most_rows_read < ROWS / 6

    ratings_pdf, expected = to_pandas(dated_df), {}
    for genre, year in product(["Drama", "Space", None], range(20)):
        group = ratings_pdf[
            (ratings_pdf.year_idx == year)
            & (ratings_pdf.item_id % 2 == (genre is None))
        ]
        expected_stats = [
            len(group),
            group.user_id.nunique(),
            group.item_id.nunique(),
            group.rating.mean(),
        ]
        expected[genre, year] = pytest.approx(expected_stats)
    assert actual == expected
