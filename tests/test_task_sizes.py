"""Tests that the effects models scale their task count with input size, regardless of the session's parallelism."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from halfstar.queries import all_queries
from halfstar.session import TASK_COUNT_SETTINGS, at_least_tasks
from tests.support import assert_same_table
from tests.task_metrics import make_synthetic_ratings, measured
from tests.test_busy_keys import run_reference_sql

ROWS = 16_000

QUERIES = [
    "item_user_model_error",
    "cold_start_error",
    "effect_significance",
    "rmse_with_coverage",
    "prediction_calibration",
    "item_user_year_model_error",
    "full_model_error",
    "monthly_residuals",
    "training_error",
]


@pytest.fixture(scope="module")
def sparse_dir(spark, tmp_path_factory):
    """Write synthetic tables with few ratings per user and item, so per-key aggregates barely reduce the row count."""
    output_dir = tmp_path_factory.mktemp("sparse")
    row_index = col("number")
    ratings_df = make_synthetic_ratings(
        spark, 2 * ROWS, n_users=ROWS // 2, n_items=ROWS // 2
    ).withColumn("number", col("ts"))
    ratings_df = ratings_df.withColumn(
        "ts", 1_000_000_000 + pmod(xxhash64(row_index, lit(2)), 40_000_000)
    )
    tables = {
        "ratings": ratings_df.filter(row_index < ROWS).drop("number"),
        "probe_ratings": ratings_df.filter(row_index >= ROWS).drop("number"),
        "score_requests": ratings_df.filter(row_index >= ROWS).select(
            row_index.alias("request_id"), "user_id", "item_id", "ts"
        ),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), output_dir / f"{name}.parquet", row_group_size=250)
    return str(output_dir)


@pytest.fixture(autouse=True)
def too_few_tasks(monkeypatch, configure):
    """Make the session default to one task per scan and shuffle, and limit rows per task to an eighth of ``ROWS``."""
    configure(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.leafNodeDefaultParallelism": "1",
            "spark.sql.files.openCostInBytes": "1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    for name, value in {
        "ROWS_PER_TASK": ROWS // 8,
        "ROWS_PER_KEY_PART": 200,
        "FEW_KEYS": 10,
    }.items():
        monkeypatch.setattr(f"halfstar.operators.joins.{name}", value)


def get_task_count_settings(spark) -> list[str | None]:
    return [spark.conf.get(key, None) for key in TASK_COUNT_SETTINGS]


def test_overlapping_contexts_keep_task_count_and_restore_session_config(spark):
    first_context = at_least_tasks(spark, 24)
    second_context = at_least_tasks(spark, 16)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert get_task_count_settings(spark) == ["24", "24"]
    assert get_task_count_settings(spark) == [None, "1"]


def test_higher_default_is_kept_and_session_config_is_restored_on_error(spark):
    spark.conf.unset("spark.sql.shuffle.partitions")
    with pytest.raises(RuntimeError), at_least_tasks(spark, 16):
        assert get_task_count_settings(spark) == ["16", None]
        raise RuntimeError
    assert get_task_count_settings(spark) == [None, None]


@pytest.mark.parametrize("name", QUERIES)
def test_query_bounds_rows_per_task(spark, sparse_dir, name):
    with measured(spark) as metrics:
        actual = all_queries()[name](spark, sparse_dir).toArrow()
    assert max(metrics.most_rows_read, metrics.most_rows_written) < ROWS / 3
    assert_same_table(actual, run_reference_sql(name, sparse_dir))


def test_bootstrap_bounds_rows_per_task(spark, sparse_dir, monkeypatch):
    monkeypatch.setattr("halfstar.models.bootstrap.ROWS_PER_BUCKET", 200)
    with measured(spark) as metrics:
        actual = all_queries()["rmse_bootstrap_interval"](spark, sparse_dir).first()
    assert max(metrics.most_rows_read, metrics.most_rows_written) < ROWS / 3

    (expected,) = (
        row
        for row in run_reference_sql("cold_start_error", sparse_dir).to_pylist()
        if row["segment"] == "known"
    )
    assert (actual.n, actual.rmse) == pytest.approx((expected["n"], expected["rmse"]))
    assert actual.lower < actual.rmse < actual.upper
