"""Test that per-task row counts stay bounded when fitting models with year and month effects."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from halfstar.operators import joins
from halfstar.queries import all_queries
from tests.support import assert_same_table
from tests.task_metrics import TaskMetrics, make_synthetic_ratings, measured
from tests.test_busy_keys import run_reference_sql

ROWS_PER_TASK = 2_000
PROBE_ROWS = 1_000


@pytest.fixture
def tasks_of(spark, tmp_path, monkeypatch, configure):
    """Return a function that measures a query on synthetic ratings spanning many tasks and checks it against its SQL."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for name, value in {
        "ROWS_PER_TASK": ROWS_PER_TASK,
        "ROWS_PER_KEY_PART": 200,
        "FEW_KEYS": 10,
    }.items():
        monkeypatch.setattr(joins, name, value)

    def measure_query(
        query_name: str, n_rows: int, n_users: int, n_items: int
    ) -> TaskMetrics:
        ratings = make_synthetic_ratings(spark, n_rows + PROBE_ROWS, n_users, n_items)
        ratings = ratings.withColumn(
            "ts", 1_000_000_000 + pmod(xxhash64("ts", lit(2)), 40_000_000)
        ).toArrow()
        for name, table in {
            "ratings": ratings[:n_rows],
            "probe_ratings": ratings[n_rows:],
        }.items():
            pq.write_table(table, tmp_path / f"{name}.parquet", row_group_size=250)
        with measured(spark) as metrics:
            actual = all_queries()[query_name](spark, str(tmp_path)).toArrow()
        assert_same_table(actual, run_reference_sql(query_name, str(tmp_path)))
        return metrics

    return measure_query


def test_user_aggregates_per_lookup_task_are_bounded(tasks_of, monkeypatch):
    monkeypatch.setattr(joins, "GROUPS_PER_TASK", 500)
    metrics = tasks_of(
        "item_user_year_model_error", n_rows=16_000, n_users=8_000, n_items=4_000
    )
    assert 0 < metrics.most_rows_between_shuffles < 1.5 * joins.GROUPS_PER_TASK


def test_hot_key_splits_are_balanced_across_tasks(tasks_of):
    metrics = tasks_of("full_model_error", n_rows=96_000, n_users=24, n_items=24)
    assert metrics.most_rows_read < 1.5 * ROWS_PER_TASK
