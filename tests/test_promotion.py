from datetime import UTC, datetime

import pytest

from halfstar.models.effects import EffectsModel
from halfstar.plans import promotion
from tests.support import collect_sorted_rows, table

NOW = datetime(2013, 1, 1, tzinfo=UTC)


def run_refresh(spark, output_dir, probe_rows):
    ratings_df = table(spark, "ratings", [(1, 1, 2.0, 0)])
    feed_df = table(spark, "rating_feed", [(1, 2, 2, 4.0, 0, NOW)] * 2)
    return collect_sorted_rows(
        promotion.refresh_and_promote(
            ratings_df, feed_df, table(spark, "ratings", probe_rows), str(output_dir)
        )
    )


def test_promotion_of_better_candidate_is_atomic_and_idempotent(
    spark, tmp_path, monkeypatch
):
    probe_rows = [(9, 9, 3.5, 0), (2, 2, 4.0, 0)]

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(promotion, "_judge", raise_interrupted)
        run_refresh(spark, tmp_path, probe_rows)
    assert EffectsModel.load(spark, f"{tmp_path}/model").mu == 2

    decision = run_refresh(spark, tmp_path, probe_rows)
    assert decision == [
        ("candidate", 2, 3.0, 1, 1, 0.5, True),
        ("current", 1, 2.0, 1, 1, 1.5, False),
    ]
    assert EffectsModel.load(spark, f"{tmp_path}/model").mu == 3
    assert EffectsModel.load(spark, f"{tmp_path}/versions/current").mu == 2

    files_before_rerun = set(tmp_path.rglob("*"))
    assert (
        run_refresh(spark, tmp_path, probe_rows[::-1]),
        set(tmp_path.rglob("*")),
    ) == (decision, files_before_rerun)


@pytest.mark.parametrize(
    "probe", [[(9, 9, 2.5, 0)], []], ids=["tie", "nothing-to-judge"]
)
def test_current_model_is_kept_without_improvement(spark, tmp_path, probe):
    assert [(row[0], row[-1]) for row in run_refresh(spark, tmp_path, probe)] == [
        ("candidate", False),
        ("current", True),
    ]
    assert EffectsModel.load(spark, f"{tmp_path}/model").mu == 2
