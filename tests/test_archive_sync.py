"""Test incremental sync of tables from a directory of archives. All data and corrupt archives here are synthetic."""

import pytest

from halfstar.plans import archive_sync
from halfstar.plans.archive_sync import SyncedArchives, sync_archives
from halfstar.plans.ingest import ingest_archives
from halfstar.sources.store import current
from tests.support import collect_sorted_rows
from tests.test_archives import make_zip


def make_export_archive(user_id: int, n_ratings: int = 1) -> bytes:
    lines = "".join(f"{user_id}::1::4::{ts}\n" for ts in range(n_ratings))
    return make_zip(
        {
            "ratings.dat": f"{lines}bad line".encode(),
            "movies.dat": b"1::Edition %d::Drama" % user_id,
        }
    )


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "in").mkdir()
    return tmp_path / "in"


def test_sync_loads_only_changed_archives_and_matches_full_load(
    spark, folder, tmp_path
):
    for name, content in {
        "same": make_export_archive(1),
        "redone": make_export_archive(2),
        "gone": make_export_archive(3),
        "cut": make_export_archive(4)[:40],
    }.items():
        (folder / f"{name}.zip").write_bytes(content)
    before = sync_archives(spark, str(folder), f"{tmp_path}/out")
    for name, content in {
        "redone": make_export_archive(5, 3),
        "cut": make_export_archive(4),
        "new": make_export_archive(6),
        "bad": b"",
    }.items():
        (folder / f"{name}.zip").write_bytes(content)
    (folder / "gone.zip").unlink()
    after = sync_archives(spark, str(folder), f"{tmp_path}/out")

    changes = dict(collect_sorted_rows(after.changes(), "change", "n_archives"))
    assert changes == {"new": 2, "rewritten": 2, "unchanged": 1, "withdrawn": 1}
    assert collect_sorted_rows(after.version.read("entries"), "file_name") == [
        ("cut.zip",),
        ("new.zip",),
        ("redone.zip",),
    ]
    full_load_df = ingest_archives(spark, str(folder), f"{tmp_path}/fresh")
    assert collect_sorted_rows(after.ratings()) == collect_sorted_rows(full_load_df)
    for name in ("ratings", "entries", "damaged"):
        assert (
            collect_sorted_rows(after.table(name))
            == collect_sorted_rows(current(spark, f"{tmp_path}/fresh").read(name))
            != []
        )
    assert collect_sorted_rows(before.ratings(), "user_id") == [(1,), (2,), (3,)]


def test_interrupted_sync_commits_nothing_and_next_sync_compacts_small_batches(
    spark, folder, tmp_path, monkeypatch
):
    def add_archive_and_sync(user_id, n_ratings):
        (folder / f"{user_id}.zip").write_bytes(make_export_archive(user_id, n_ratings))
        return sync_archives(spark, str(folder), f"{tmp_path}/out", max_batches=2)

    def raise_interrupted(*_):
        raise InterruptedError

    add_archive_and_sync(1, 200)
    add_archive_and_sync(2, 1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(archive_sync, "write_archive_tables", raise_interrupted)
        add_archive_and_sync(3, 1)
    assert SyncedArchives.load(spark, f"{tmp_path}/out").ratings().count() == 201

    synced = add_archive_and_sync(4, 1)
    assert (
        collect_sorted_rows(synced.version.read("manifest"), "batch")
        == [("v000001",)] + [("v000004",)] * 3
    )
    assert collect_sorted_rows(synced.ratings().groupBy("user_id").count()) == [
        (1, 200),
        (2, 1),
        (3, 1),
        (4, 1),
    ]
