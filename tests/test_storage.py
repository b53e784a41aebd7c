from pathlib import Path
from types import SimpleNamespace

import pytest

from halfstar.plans.export import export_table, write_partitioned_by_year
from halfstar.sources.keyed import KeyedTable
from halfstar.sources.scratch import (
    materialize,
    release,
    get_shared_folder,
    temporary_tables,
)
from halfstar.sources.store import current, publish, publish_if_changed, publish_table
from halfstar.sources.tables import create_local_table
from tests.awkward_data import TITLES
from tests.support import collect_sorted_rows, table


def test_interrupted_publish_keeps_previous_version_current(spark, tmp_path):
    publish_table(spark.range(2), str(tmp_path), "numbers")
    with pytest.raises(InterruptedError), publish(spark, str(tmp_path)) as version:
        version.write("numbers", spark.range(5))
        raise InterruptedError
    assert current(spark, str(tmp_path)).read("numbers").count() == 2
    publish_table(spark.range(3), str(tmp_path), "numbers")
    assert current(spark, str(tmp_path)).read("numbers").count() == 3


def test_current_raises_without_committed_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        current(spark, str(tmp_path))


def test_stage_is_rebuilt_only_when_inputs_change(spark, tmp_path):
    built_versions = []
    for seed in (1, 1, 2):
        publish_if_changed(spark, str(tmp_path), built_versions.append, seed=seed)
    assert [version.properties for version in built_versions] == [
        {"seed": 1},
        {"seed": 2},
    ]


def test_upserts_keep_latest_row_across_compactions(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=3)
    expected = {}
    for updates in ({1: "a", 2: "b"}, {2: None, 3: "c"}, {3: "d"}, {}, {1: "e"}):
        keyed_table.upsert(
            create_local_table(spark, updates.items(), "key int, value string")
        )
        expected |= updates
        assert collect_sorted_rows(keyed_table.read()) == sorted(expected.items())


def test_csv_export_preserves_special_characters_and_distinguishes_null_from_empty(
    spark, tmp_path
):
    rows = [
        (index, title, title, None if title is None else index / 7)
        for index, title in enumerate(TITLES)
    ]
    exported_df = export_table(
        create_local_table(spark, rows, "id bigint, a string, b string, x double"),
        str(tmp_path),
    )
    assert collect_sorted_rows(exported_df) == rows


def test_ratings_write_is_partitioned_by_year_and_idempotent(spark, tmp_path):
    ratings_df = table(
        spark, "ratings", [(1, 1, 3.0, 790128000), (1, 1, 3.0, -1), (1, 1, 3.0, None)]
    )
    write_partitioned_by_year(ratings_df, str(tmp_path))
    assert write_partitioned_by_year(ratings_df, str(tmp_path)).count() == 3
    partition_dirs = {
        path.name
        for path in Path(current(spark, str(tmp_path)).path, "ratings").glob(
            "year_idx=*"
        )
    }
    assert partition_dirs == {
        "year_idx=1",
        "year_idx=-25",
        "year_idx=__HIVE_DEFAULT_PARTITION__",
    }


def test_scratch_tables_are_written_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    published_df = publish_table(spark.range(1), str(tmp_path), "numbers")
    with temporary_tables() as retain:
        dropped_df = materialize(spark.range(2))
        retained_df = retain(materialize(spark.range(3)))
    release(published_df)
    assert not any(
        Path(uri.removeprefix("file:")).exists() for uri in dropped_df.inputFiles()
    )
    assert (published_df.count(), retained_df.count()) == (1, 3)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
