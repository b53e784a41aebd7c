"""Tests for text file ingestion and its consistency with line tables and archives. All input lines are synthetic."""

import zipfile
from uuid import uuid4

import pytest

from halfstar.plans.ingest import (
    ingest_archives,
    ingest_catalog,
    ingest_ratings,
    loaded,
    quarantined,
    quarantine_rejects,
)
from halfstar.plans.merge import StoredCatalog
from halfstar.sources.ranges import Storage
from halfstar.sources.store import current
from halfstar.sources.text import (
    CATALOG_FILE,
    get_latest_catalog_entries,
    parse_catalog_lines,
    read_lines,
)
from halfstar.streaming.feed import ingest_rating_files
from tests.awkward_data import CATALOG_LINES, RATING_LINES
from tests.support import get_final_plan, collect_sorted_rows, table, write_lines


def test_every_rating_line_is_loaded_or_quarantined_once(spark, tmp_path):
    input_dir = tmp_path / "in put"
    output_dir = str(tmp_path / "out")
    write_lines(input_dir / "drop 1+1%" / "ratings.dat", RATING_LINES)
    write_lines(input_dir / "drop 1+1%" / "movies.dat", CATALOG_LINES)
    ingest_ratings(spark, str(input_dir), output_dir)
    ratings_df = ingest_ratings(spark, str(input_dir), output_dir)

    assert collect_sorted_rows(ratings_df) == [(1, 10, 5.0, 790128000)] * 2 + [
        (7, 10, 0.5, 0),
        (10**18 - 1, 1, 4.75, 10**10 - 1),
    ]
    rejected_df = quarantined(current(spark, output_dir).read("ratings"))
    expected = [("drop 1+1%/ratings.dat", line) for line in sorted(RATING_LINES[4:])]
    assert collect_sorted_rows(rejected_df, "file_name", "line") == expected
    reason_by_line = dict(collect_sorted_rows(rejected_df, "line", "reason"))
    lines = [
        "  \r",
        "1::2::3::4::",
        "1234567890123456789::2::3::4",
        "1:::2::3::4",
        "1::2::4d::4",
        "1::2::3::4\r\r",
    ]
    assert [reason_by_line[line] for line in lines] == [
        "blank",
        "field_count",
        "user_id",
        "item_id",
        "rating",
        "ts",
    ]


def test_files_with_nonstandard_names_are_loaded_or_reported_as_skipped(
    spark, tmp_path
):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    for user_id, file_name in enumerate(
        [
            "ratings.dat",
            "ratings-0002.dat",
            "a/Ratings.DAT",
            "old_ratings.dat",
            "r+1.txt",
        ]
    ):
        write_lines(input_dir / file_name, [f"{user_id}::1::3::0"])
    assert collect_sorted_rows(
        ingest_ratings(spark, str(input_dir), output_dir), "user_id"
    ) == [(0,), (1,), (2,)]
    assert collect_sorted_rows(current(spark, output_dir).read("skipped")) == [
        ("old_ratings.dat", 11),
        ("r+1.txt", 11),
    ]
    assert collect_sorted_rows(
        ingest_ratings(spark, str(input_dir), output_dir, pattern="r+*.txt"), "user_id"
    ) == [(4,)]


def test_all_source_types_reject_lines_starting_with_bom(spark, tmp_path):
    lines = ["\ufeff1::2::3::4", "\ufeff5::2::3::4", "6::2::3::4", "\ufeff", ""]
    write_lines(tmp_path / "in" / "ratings.dat", lines)
    with zipfile.ZipFile(tmp_path / "in" / "same.zip", "w") as archive:
        archive.write(tmp_path / "in" / "ratings.dat", "ratings.dat")
    expected = [
        ("", "blank"),
        ("\ufeff", "field_count"),
        (lines[0], "user_id"),
        (lines[1], "user_id"),
    ]

    ingest_ratings(spark, f"{tmp_path}/in", f"{tmp_path}/files")
    ingest_archives(spark, f"{tmp_path}/in", f"{tmp_path}/archives")
    batch_dfs = [
        current(spark, f"{tmp_path}/{subdir}").read("ratings")
        for subdir in ("files", "archives")
    ]
    for validated_df in [
        *batch_dfs,
        ingest_rating_files(spark, f"{tmp_path}/in", f"{tmp_path}/stream").result(),
    ]:
        assert collect_sorted_rows(loaded(validated_df)) == [(6, 2, 3.0, 4)]
        assert (
            collect_sorted_rows(quarantined(validated_df), "line", "reason") == expected
        )
    lines_df = table(
        spark,
        "rating_lines",
        [(line_id, "ratings.dat", line) for line_id, line in enumerate(lines)],
    )
    assert (
        collect_sorted_rows(
            quarantine_rejects(lines_df, f"{tmp_path}/rejects"), "line", "reason"
        )
        == expected
    )


def test_catalog_line_with_bom_has_null_id_in_file_and_table(spark, tmp_path):
    lines = ["\ufeff1::Marked::", "2::Plain::"]
    write_lines(tmp_path / "in" / "movies.dat", lines)
    entries_df = ingest_catalog(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert collect_sorted_rows(entries_df) == [(2, "Plain", ""), (None, "Marked", "")]
    catalog = StoredCatalog(spark, f"{tmp_path}/merged")
    catalog.start(table(spark, "movies", []))
    catalog.merge_lines(
        table(
            spark,
            "movie_lines",
            [(line_id, "movies.dat", line) for line_id, line in enumerate(lines)],
        )
    )
    assert collect_sorted_rows(catalog.read(), "item_id") == [(2,)]


@pytest.fixture
def behind_hadoop(spark, tmp_path):
    """Mount ``tmp_path`` under a custom URI scheme that Hadoop can open but Arrow cannot."""
    host = f"store{uuid4().hex}"
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set(
        "fs.mounted.impl", "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme"
    )
    hadoop_conf.set(f"fs.viewfs.mounttable.{host}.link./data", tmp_path.as_uri())
    assert not Storage().reaches(f"mounted://{host}/data")
    return f"mounted://{host}/data"


@pytest.mark.parametrize(
    ("split_bytes", "store"),
    [("2", "tmp_path"), ("1m", "tmp_path"), ("1m", "behind_hadoop")],
    ids=["files in many tasks", "many files in a task", "without Arrow"],
)
def test_bom_is_restored_only_on_first_line_of_its_file(
    spark, tmp_path, configure, request, split_bytes, store
):
    split_conf = {
        "maxPartitionBytes": split_bytes,
        "openCostInBytes": "0",
        "minPartitionNum": "1",
    }
    configure({f"spark.sql.files.{key}": value for key, value in split_conf.items()})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    contents = [
        "\ufeffa\na\na\na\n",
        "b\n\ufeffb",
        "\ufeff\ufeffc\nc",
        "\ufeff\n\n",
        "d",
        "\ufeff",
        "",
        "eee",
    ]
    for index, content in enumerate(contents):
        (tmp_path / f"é %20+{index}.dat").write_text(content)
    rows = (
        read_lines(spark, str(request.getfixturevalue(store)), "*.dat")
        .orderBy("line_id")
        .collect()
    )
    assert [row.line for row in rows] == [
        line for content in contents for line in content.splitlines()
    ]


def test_validation_results_match_on_hadoop_only_filesystem(
    spark, tmp_path, behind_hadoop, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "8k"})
    write_lines(tmp_path / "in" / "plain" / "ratings.dat", RATING_LINES)
    write_lines(
        tmp_path / "in" / "marked" / "ratings.dat",
        ["\ufeff1::2::3::4", *["5::2::3::4"] * 2_000],
    )
    (tmp_path / "in" / "ratings-latin.dat").write_bytes(b"8::2::3::4\n\xf6\xdf\xff\n")
    (tmp_path / "in" / "ratings-mark.dat").write_text("\ufeff")
    (tmp_path / "in" / "notes.txt").write_text("\ufeff")
    ingest_ratings(spark, f"{tmp_path}/in", f"{tmp_path}/probed")
    ingest_ratings(spark, f"{behind_hadoop}/in", f"{tmp_path}/counted")

    local_df, hadoop_df = (
        current(spark, f"{tmp_path}/{subdir}").read("ratings")
        for subdir in ("probed", "counted")
    )
    assert (
        collect_sorted_rows(hadoop_df) == collect_sorted_rows(local_df)
        and hadoop_df.count() == len(RATING_LINES) + 2_004
    )
    bom_rows = [
        row
        for row in collect_sorted_rows(quarantined(hadoop_df))
        if row[1] in ("\ufeff", "\ufeff1::2::3::4")
    ]
    assert ("marked/ratings.dat", "\ufeff1::2::3::4", "user_id") in bom_rows
    assert ("ratings-mark.dat", "\ufeff", "field_count") in bom_rows


def test_files_without_bom_are_read_without_python_udfs(spark, tmp_path, capsys):
    write_lines(tmp_path / "ratings.dat", ["1::2::3::4", "\ufeffnot the first line"])
    write_lines(tmp_path / "other.txt", ["\ufeffnot a matching file"])
    assert "Python" not in get_final_plan(
        read_lines(spark, str(tmp_path), "*.dat"), capsys
    )


def test_catalog_lines_are_kept_verbatim(spark, tmp_path):
    write_lines(tmp_path / "in" / "movies.dat", CATALOG_LINES)
    assert collect_sorted_rows(
        ingest_catalog(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    ) == [
        (1, "Dr. `X` (1999)", "Drama|Comedy"),
        (3, "", "drama"),
        (20, '"Beta", The (1996)', "Action"),
        (30, "Gamma: Part II (1997)", "Drama::extra"),
        (40, ":Delta again ", " "),
        (40, "Delta (1998)", ""),
        (9001, "", ""),
        (None, "", ""),
        (None, "", ""),
        (None, "Bad", "Drama"),
    ]


def test_catalog_deduplication_keeps_last_line_across_files_and_splits(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    write_lines(
        tmp_path / "a" / "movies.dat",
        [f"{item_id}::early {n}::" for n in range(200) for item_id in (1, 2)],
    )
    write_lines(tmp_path / "b" / "movies.dat", ["2::late::"])
    entries_df = get_latest_catalog_entries(
        parse_catalog_lines(read_lines(spark, str(tmp_path), CATALOG_FILE))
    )
    assert collect_sorted_rows(entries_df, "item_id", "title") == [
        (1, "early 199"),
        (2, "late"),
    ]
