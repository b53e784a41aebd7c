"""Test that effects model queries stay correct under skew and no task reads all rows of a hot user, item or year."""

import inspect

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, pmod, timestamp_seconds, when, xxhash64

from halfstar.queries import all_queries
from tests.support import assert_same_table, run_sql
from tests.task_metrics import make_synthetic_ratings, measured

ROWS = 30_000
NEW_ROWS = 9_000

QUERIES = [
    "stream_user_effects",
    "item_user_model_error",
    "cold_start_error",
    "overfitting_gap",
    "effect_significance",
    "item_user_year_model_error",
    "full_model_error",
    "monthly_residuals",
]


@pytest.fixture(scope="module")
def busy_dir(spark, tmp_path_factory):
    """Write skewed tables: one user and one item each have a third of the ratings, a new item two thirds of the feed."""
    data_dir = tmp_path_factory.mktemp("busy")
    row_id = col("number")
    ratings_df = make_synthetic_ratings(
        spark, ROWS + 2 * NEW_ROWS, n_users=500, n_items=400, hot=True
    ).withColumn("number", col("ts"))
    ratings_df = ratings_df.withColumn(
        "ts", 1_000_000_000 + pmod(xxhash64(row_id, lit(2)), 40_000_000)
    )
    probe_df = ratings_df.filter(row_id.between(ROWS - 20, ROWS + NEW_ROWS))
    feed_df = ratings_df.filter(row_id > ROWS + NEW_ROWS)
    feed_df = feed_df.withColumn(
        "item_id", when(row_id % 3 > 0, 400).otherwise(col("item_id"))
    )
    tables = {
        "ratings": ratings_df.filter(row_id < ROWS).drop("number"),
        "probe_ratings": probe_df.drop("number"),
        "score_requests": probe_df.select(
            row_id.alias("request_id"), "user_id", "item_id", "ts"
        ),
        "rating_feed": feed_df.withColumns(
            {"event_id": row_id, "received_at": timestamp_seconds("ts")}
        ).drop("number"),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(autouse=True)
def like_a_large_log(monkeypatch, configure):
    """Disable automatic broadcast joins and lower the thresholds so that ``ROWS`` ratings span many tasks."""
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
        monkeypatch.setattr(f"halfstar.operators.joins.{name}", value)


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    return run_sql(
        getattr(inspect.getmodule(all_queries()[name]), f"{name.upper()}_SQL"), data_dir
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_splits_hot_keys_across_tasks(spark, busy_dir, name):
    with measured(spark) as metrics:
        actual = all_queries()[name](spark, busy_dir).toArrow()
    assert metrics.most_rows_read < ROWS / 6
    assert_same_table(actual, run_reference_sql(name, busy_dir))


def test_bootstrap_splits_hot_keys_across_tasks(spark, busy_dir, monkeypatch):
    monkeypatch.setattr("halfstar.models.bootstrap.ROWS_PER_BUCKET", 200)
    with measured(spark) as metrics:
        actual = all_queries()["rmse_bootstrap_interval"](spark, busy_dir).first()
    assert metrics.most_rows_read < ROWS / 6

    (expected,) = run_reference_sql("cold_start_error", busy_dir).to_pylist()
    assert (actual.n, actual.rmse) == pytest.approx((expected["n"], expected["rmse"]))
    assert actual.lower < actual.rmse < actual.upper
