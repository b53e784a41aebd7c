"""Tests for streaming jobs with incremental, out-of-order input, a restart between runs and a replayed batch."""

import os
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from halfstar.models.effects import fit_effects
from halfstar.plans.ingest import summarise_files, loaded, quarantined
from halfstar.queries import streams
from halfstar.queries.inputs import catalog, load_dated_ratings, load_valid_ratings
from halfstar.sources.keyed import KeyedTable
from halfstar.sources.tables import load_stream
from halfstar.streaming import sinks
from halfstar.streaming.feed import (
    track_daily_rating_counts,
    track_item_stats,
    ingest_rating_files,
)
from halfstar.streaming.serving import (
    answer_requests,
    join_request_outcomes,
    monitor_error,
    track_users,
)
from tests.awkward_data import (
    RATING_LINES,
    make_edge_case_feed,
    make_edge_case_requests,
)
from tests.support import (
    LARGE_TABLE_CONF,
    assert_matches_sql,
    get_final_plan,
    collect_sorted_rows,
    write_lines,
    write_parquet,
)


def delete_last_commit(output_dir: str) -> None:
    """Delete the last checkpoint commit to simulate a crash after a batch is written but before it is committed."""
    commits_dir = Path(output_dir, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        path.unlink()


@pytest.fixture(scope="module")
def model_folder(spark, awkward_dir, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model"))
    fit_effects(load_dated_ratings(spark, awkward_dir)).save(model_dir)
    return model_dir


@pytest.fixture
def run_in_pieces(spark, tmp_path):
    """Run ``job(feed, requests, output_dir)`` twice, assert that its state is in RocksDB, and return its result."""

    def run(job):
        input_dir = tmp_path / "in"
        output_dir = str(tmp_path / "out")
        batches = [
            (make_edge_case_feed()[10:320], make_edge_case_requests()[::2]),
            (make_edge_case_feed()[::-1], make_edge_case_requests()[1::2]),
        ]
        for index, (events, requests) in enumerate(batches):
            if index:
                delete_last_commit(output_dir)
            write_parquet(
                input_dir / "rating_feed.parquet" / f"{index}.parquet",
                "rating_feed",
                events,
            )
            write_parquet(
                input_dir / "score_requests.parquet" / f"{index}.parquet",
                "score_requests",
                requests,
            )
            sources = (
                load_stream(spark, str(input_dir), name)
                for name in ("rating_feed", "score_requests")
            )
            stream = job(*sources, output_dir)
            result_df = stream.result()
            assert all(
                "rocksdbGetCount" in state.customMetrics
                for state in stream.query.lastProgress.stateOperators
            )
        return result_df

    return run


def test_item_stats(spark, awkward_dir, run_in_pieces):
    result_df = run_in_pieces(
        lambda feed, _, output_dir: track_item_stats(
            feed, catalog(spark, awkward_dir), output_dir
        )
    )
    assert_matches_sql(result_df, streams.STREAM_ITEM_STATS_SQL, awkward_dir)


def test_daily_distribution(awkward_dir, run_in_pieces):
    result_df = run_in_pieces(
        lambda feed, _, output_dir: track_daily_rating_counts(feed, output_dir)
    )
    assert_matches_sql(result_df, streams.STREAM_DAILY_DISTRIBUTION_SQL, awkward_dir)


def test_user_effects(spark, awkward_dir, run_in_pieces, tmp_path):
    model = fit_effects(load_valid_ratings(spark, awkward_dir), "item_user").save(
        str(tmp_path / "model")
    )
    result_df = run_in_pieces(
        lambda feed, _, output_dir: track_users(
            feed, str(tmp_path / "model"), output_dir
        )
    )
    assert_matches_sql(
        result_df.filter("n_new > 0"), streams.STREAM_USER_EFFECTS_SQL, awkward_dir
    )
    assert result_df.count() == model.tables["user"].count() + 1


def test_request_scoring(awkward_dir, run_in_pieces, model_folder):
    result_df = run_in_pieces(
        lambda _, requests, output_dir: answer_requests(
            requests, model_folder, output_dir
        )
    )
    assert_matches_sql(result_df, streams.STREAM_SCORE_REQUESTS_SQL, awkward_dir)


def test_error_monitor(awkward_dir, run_in_pieces, model_folder):
    result_df = run_in_pieces(
        lambda feed, _, output_dir: monitor_error(feed, model_folder, output_dir)
    )
    assert_matches_sql(result_df, streams.STREAM_RMSE_MONITOR_SQL, awkward_dir)


@pytest.mark.parametrize("job", [track_users, monitor_error])
def test_hot_item_uses_skew_join_when_effects_are_too_large_to_broadcast(
    spark, tmp_path, model_folder, configure, monkeypatch, capsys, job
):
    columns = [
        "id % 400 AS user_id",
        "if(id % 3 = 0, 1, id % 150) AS item_id",
        "0.5 + 4 * rand(1) AS rating",
    ]
    ids_df = spark.range(90_000, numPartitions=8)
    events_df = ids_df.selectExpr(
        "id AS event_id", *columns, "id AS ts", "now() AS received_at"
    )
    events_df.write.parquet(f"{tmp_path}/rating_feed.parquet")
    plans, original_upsert = [], KeyedTable.upsert

    def explain_and_upsert(keyed_table, df, **options):
        plans.append(get_final_plan(df, capsys))
        original_upsert(keyed_table, df, **options)

    monkeypatch.setattr(KeyedTable, "upsert", explain_and_upsert)
    configure(LARGE_TABLE_CONF)
    job(
        load_stream(spark, str(tmp_path), "rating_feed"),
        model_folder,
        f"{tmp_path}/out",
    ).result()
    assert "SortMergeJoin(skew=true) [item_id" in plans[-1]


def test_request_outcome_join_is_independent_of_arrival_order(
    awkward_dir, run_in_pieces
):
    result_df = run_in_pieces(
        lambda feed, requests, output_dir: join_request_outcomes(
            requests, feed, output_dir
        )
    )
    assert_matches_sql(result_df, streams.STREAM_REQUEST_OUTCOMES_SQL, awkward_dir)


def test_rating_files_are_ingested_exactly_once_regardless_of_age(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    write_lines(input_dir / "b" / "ratings.dat", RATING_LINES)
    write_lines(input_dir / "b" / "notes.txt", ["1::1::1::1"])
    ingest_rating_files(spark, str(input_dir), output_dir).result()
    delete_last_commit(output_dir)
    write_lines(input_dir / "a" / "ratings.dat", ["1::2::3::x"])
    os.utime(input_dir / "a" / "ratings.dat", (10**9, 10**9))
    validated_df = ingest_rating_files(spark, str(input_dir), output_dir).result()

    n_invalid = len(RATING_LINES) - 4
    assert collect_sorted_rows(summarise_files(validated_df)) == [
        ("a/ratings.dat", 0, 1, None, None),
        ("b/ratings.dat", 4, n_invalid, 3.8125, 10**10 - 1),
    ]
    assert (loaded(validated_df).count(), quarantined(validated_df).count()) == (
        4,
        n_invalid + 1,
    )


def test_item_stats_uses_configured_state_partitions_and_never_shuffles_catalog(
    spark, awkward_dir, tmp_path, capsys
):
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        plans.append(capsys.readouterr().out)
        original_write(writer, path)

    large_catalog_df = spark.range(3 * 10**6).selectExpr(
        "id AS item_id", "string(id) AS title"
    )
    with patch.object(DataFrameWriter, "parquet", explain_and_write):
        stream = track_item_stats(
            load_stream(spark, awkward_dir, "rating_feed"),
            large_catalog_df,
            str(tmp_path),
            partitions=3,
        )
        assert all(row.title == str(row.item_id) for row in stream.result().collect())
    assert stream.query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 3
    assert spark.conf.get(sinks.PARTITIONS_SETTING) == "4"
    (catalog_plan,) = [plan for plan in plans if "Range (0, 3000000" in plan]
    assert "Exchange hashpartitioning" not in catalog_plan


def test_cluster_state_partitions_do_not_depend_on_initial_core_count(
    spark, configure, monkeypatch
):
    configure({sinks.PARTITIONS_SETTING: "7"})
    monkeypatch.setattr(sinks, "is_local", lambda session: False)
    assert sinks.resolve_state_partitions(spark, None) == 7
    spark.conf.unset(sinks.PARTITIONS_SETTING)
    assert sinks.resolve_state_partitions(spark, None) == sinks.CLUSTER_STATE_PARTITIONS
