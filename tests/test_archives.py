"""Test zip archive ingestion. All data and corrupt archives here are synthetic."""

import io
import random
import zipfile

import pytest
from pyspark.errors import PythonException

from halfstar.plans.ingest import extract_member, ingest_archives
from halfstar.sources import archives
from halfstar.sources.archives import BLOCK_BYTES, list_members, unpack
from halfstar.sources.ranges import BUFFER_BYTES, _RangedFile
from halfstar.sources.scratch import materialize
from halfstar.sources.store import current
from tests.support import collect_sorted_rows

COMPRESSION_METHODS = [
    zipfile.ZIP_STORED,
    zipfile.ZIP_DEFLATED,
    zipfile.ZIP_BZIP2,
    zipfile.ZIP_LZMA,
]


def make_zip(members: dict[str, bytes], compression=zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


@pytest.fixture
def downloads(tmp_path):
    valid_zip = make_zip(
        {
            "x/ratings.dat": b"1::10::5::7\r\n\n2::20::3.5::8\n3::10::4::9\r",
            "x/old_ratings.dat": b"9::9::1::9\n",
            "x/Ratings.dat": b"9::9::1::9\n",
            "x/movies.dat": b"10::Old::Drama\r\n10::Gr\xf6\xdfe::Comedy\r\n",
        }
    )
    uncompressed_zip = make_zip(
        {"ratings.dat": b"4::10::1::9\n", "notes.txt": b"hello"}, zipfile.ZIP_STORED
    )
    contents = {
        "sound.zip": valid_zip,
        "plain.zip": uncompressed_zip,
        "no-member.zip": make_zip({"movies.dat": b"20::Elsewhere::Drama\n"}),
        "empty-member.zip": make_zip({"ratings.dat": b""}),
        "checksum.zip": uncompressed_zip.replace(b"hello", b"jello"),
        "cut.zip": valid_zip[:-30],
        "text.zip": b"not a zip",
        "empty.zip": b"",
    }
    (tmp_path / "in").mkdir()
    for name, content in contents.items():
        (tmp_path / "in" / name).write_bytes(content)
    return str(tmp_path / "in")


CORRUPT_ARCHIVES = [("checksum.zip",), ("cut.zip",), ("empty.zip",), ("text.zip",)]


def test_extract_member_numbers_lines_and_reports_corrupt_archives(
    spark, downloads, tmp_path
):
    assert collect_sorted_rows(
        extract_member(spark, downloads, str(tmp_path / "out"))
    ) == [
        ("plain.zip", "ratings.dat", 1, "4::10::1::9"),
        ("sound.zip", "x/ratings.dat", 1, "1::10::5::7"),
        ("sound.zip", "x/ratings.dat", 2, ""),
        ("sound.zip", "x/ratings.dat", 3, "2::20::3.5::8"),
        ("sound.zip", "x/ratings.dat", 4, "3::10::4::9\r"),
    ]
    assert (
        collect_sorted_rows(
            current(spark, str(tmp_path / "out")).read("damaged"), "file_name"
        )
        == CORRUPT_ARCHIVES
    )


def test_ratings_are_joined_to_titles_from_same_archive(spark, downloads, tmp_path):
    assert collect_sorted_rows(
        ingest_archives(spark, downloads, str(tmp_path / "out"))
    ) == [
        ("plain.zip", 4, 10, 1.0, 9, None, None),
        ("sound.zip", 1, 10, 5.0, 7, "Gr��e", "Comedy"),
        ("sound.zip", 2, 20, 3.5, 8, None, None),
    ]
    version = current(spark, str(tmp_path / "out"))
    quarantined_df = version.read("ratings").filter("outcome = 'quarantined'")
    assert collect_sorted_rows(quarantined_df, "line_no", "reason") == [
        (2, "blank"),
        (4, "ts"),
    ]
    assert collect_sorted_rows(version.read("damaged"), "file_name") == CORRUPT_ARCHIVES


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_members_with_duplicate_paths_are_all_read(spark, tmp_path):
    (tmp_path / "in").mkdir()
    with zipfile.ZipFile(tmp_path / "in" / "TWICE.ZIP", "w") as archive:
        archive.writestr("ratings.dat", "a\nb")
        archive.writestr("ratings.dat", "a")
    lines_df = extract_member(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert collect_sorted_rows(lines_df, "line_no", "line") == [
        (1, "a"),
        (1, "a"),
        (2, "b"),
    ]


def test_lines_are_not_split_at_chunk_boundaries(spark, tmp_path):
    lines = [f"{number}::é" * 30 for number in range(1, 12_001)]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "big.zip").write_bytes(
        make_zip({"ratings.dat": "\r\n".join(lines).encode()})
    )
    lines_df = extract_member(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert collect_sorted_rows(lines_df, "line_no", "line") == list(
        enumerate(lines, start=1)
    )


def test_reads_all_lines_from_archive_larger_than_4gb(spark, tmp_path):
    with open(tmp_path / "huge.zip", "wb") as file:
        # The zip format allows arbitrary data before the first member; a sparse region there uses no disk space.
        file.seek(5 * 1024**3)
        with zipfile.ZipFile(file, "w") as archive:
            archive.writestr("a/ratings.dat", "one\ntwo")
            archive.writestr("b/ratings.dat", "three\n", zipfile.ZIP_DEFLATED)
    unpacked = unpack(list_members(spark, str(tmp_path)), ["ratings.dat"])
    assert collect_sorted_rows(unpacked.lines, "member_no", "line_no", "line") == [
        (0, 1, "one"),
        (0, 2, "two"),
        (1, 1, "three"),
    ]
    assert unpacked.damaged.isEmpty()


def test_members_are_distributed_across_tasks_and_bad_checksum_rejects_archive(
    spark, tmp_path
):
    members = {f"é {part}/ratings.dat": b"%d\n" % part * 50 for part in range(40)} | {
        "notes.txt": b"hello"
    }
    (tmp_path / "sound.zip").write_bytes(make_zip(members, zipfile.ZIP_STORED))
    (tmp_path / "bad é+%20.zip").write_bytes(
        make_zip(members, zipfile.ZIP_STORED).replace(b"hello", b"jello")
    )
    unpacked = unpack(
        list_members(spark, str(tmp_path)), ["ratings.dat"], task_bytes=100
    )
    expected = [
        ("sound.zip", f"é {part}/ratings.dat", part, n, str(part))
        for part in range(40)
        for n in range(1, 51)
    ]
    assert collect_sorted_rows(unpacked.lines) == sorted(expected)
    assert collect_sorted_rows(unpacked.damaged) == [
        ("bad é+%20.zip", "Bad CRC-32 for file 'notes.txt'")
    ]
    assert (
        len(set(unpacked.lines.inputFiles()) - set(unpacked.damaged.inputFiles())) > 4
    )


def test_corruption_detection_matches_zipfile_on_random_bit_flips(spark, tmp_path):
    rng = random.Random(1)
    expected_lines = []
    expected_corrupt = []
    for number in range(800):
        members = {
            "x/ratings.dat": b"1::2::3::4\n" * 3,
            "x/": b"",
            "notes.txt": b"hello",
        }
        name, content = f"{number:03}.zip", bytearray(
            make_zip(members, COMPRESSION_METHODS[number % 4])
        )
        content[rng.randrange(len(content))] ^= 1 << rng.randrange(8)
        (tmp_path / name).write_bytes(content)
        try:
            with zipfile.ZipFile(tmp_path / name) as archive:
                extracted = [
                    (member.filename, archive.read(member))
                    for member in archive.infolist()
                ]
        except archives.CORRUPT_ARCHIVE_ERRORS:
            expected_corrupt.append((name,))
        else:
            ratings_contents = (
                data
                for path, data in extracted
                if path.rpartition("/")[2] == "ratings.dat"
            )
            expected_lines += [
                (name, line)
                for data in ratings_contents
                for line in data.decode().splitlines()
            ]
    unpacked = unpack(list_members(spark, str(tmp_path)), ["ratings.dat"])
    assert (
        collect_sorted_rows(unpacked.damaged, "file_name") == expected_corrupt
        and 200 < len(expected_corrupt) < 600
    )
    assert collect_sorted_rows(unpacked.lines, "file_name", "line") == expected_lines


def test_listing_reads_only_central_directory_and_members_are_streamed(
    tmp_path, monkeypatch
):
    read_sizes = []
    original_readinto = _RangedFile.readinto

    def spy_readinto(file, buffer):
        read_sizes.append(original_readinto(file, buffer))
        return read_sizes[-1]

    monkeypatch.setattr(_RangedFile, "readinto", spy_readinto)
    text = b"1::2::3::4\n" * 400_000
    (tmp_path / "a.zip").write_bytes(
        make_zip(
            {"other.bin": bytes(len(text)), "ratings.dat": text}, zipfile.ZIP_STORED
        )
    )
    _, member = archives._list_archive_members(
        [{"uri": (tmp_path / "a.zip").as_uri(), "damage": None}]
    )
    assert sum(read_sizes) < 1_000
    blocks = list(archives._read_members([member], ["ratings.dat"]))
    assert (
        max(read_sizes) <= BUFFER_BYTES
        and len(text) < sum(read_sizes) < len(text) + 2_000
    )
    assert max(len(block["text"]) for block in blocks) < BLOCK_BYTES + 20


def test_inaccessible_file_fails_job_instead_of_being_marked_corrupt(spark, tmp_path):
    (tmp_path / "a.zip").write_bytes(make_zip({"ratings.dat": b"line"}))
    members_df = materialize(list_members(spark, str(tmp_path)))
    (tmp_path / "a.zip").unlink()
    with pytest.raises(PythonException, match="cannot open"):
        unpack(members_df, ["ratings.dat"])


def test_empty_directory_returns_no_rows(spark, tmp_path):
    (tmp_path / "in").mkdir()
    assert (
        collect_sorted_rows(ingest_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out"))
        == []
    )
