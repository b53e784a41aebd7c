"""Test splitting large uncompressed zip members across tasks. All data and corruption here are synthetic."""

import io
import struct
import zipfile
import zlib
from functools import reduce
from operator import xor

from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.sources import archives
from halfstar.sources.archives import list_members, unpack
from halfstar.sources.checksums import crc_share
from tests.support import collect_sorted_rows
from tests.test_archives import make_zip

BYTE_FRAGMENTS = [
    b"\n",
    b"\r",
    b"\r\n",
    b"a",
    "é".encode(),
    "\ufeff".encode(),
    b"\xff",
    b"1::2::3::4",
]


def reference_split_lines(content: bytes) -> list[str]:
    *terminated_lines, remainder = content.decode(errors="replace").split("\n")
    return [line.removesuffix("\r") for line in terminated_lines] + [remainder] * bool(
        remainder
    )


@settings(deadline=None)
@given(st.binary(), st.binary(), st.integers(0, 100_000))
def test_partial_crcs_combine_into_full_checksum(first, second, padding):
    second += bytes(padding)
    assert crc_share(zlib.crc32(first), len(second)) ^ crc_share(
        zlib.crc32(second), 0
    ) == zlib.crc32(first + second)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(BYTE_FRAGMENTS), min_size=1).map(b"".join),
    st.integers(1, 12),
)
def test_each_line_is_read_exactly_once_for_any_slice_size(content, slice_bytes):
    file = io.BytesIO(
        make_zip({"ratings.dat": content, "next.txt": b"not\nthis"}, zipfile.ZIP_STORED)
    )
    member = archives._read_zip_directory(file)[0]
    size = len(content)
    slices = (
        {"start": start, "stop": min(start + slice_bytes, size)}
        for start in range(0, size, slice_bytes)
    )
    rows = [
        row
        for bounds in slices
        for row in archives._read_member_blocks(file, member | bounds, ["ratings.dat"])
    ]
    assert [
        line for row in rows if "text" in row for line in row["text"].split("\n")
    ] == reference_split_lines(content)
    assert sum(row.get("n_lines", 0) for row in rows) == len(
        reference_split_lines(content)
    )
    assert reduce(xor, (row.get("crc_share", 0) for row in rows)) == 0


def test_line_numbers_continue_across_slices_and_corrupt_byte_rejects_archive(
    spark, tmp_path
):
    lines = [f"{number}::é::3::4\r\n".encode() for number in range(9_000)]
    content = b"".join([*lines[:5_000], b"long" * 25_000, *lines[5_000:], b"unended"])
    members = {
        "a/ratings.dat": content,
        "notes.txt": b"x" * 50_000 + b"hello",
        "b/ratings.dat": b"short\n",
    }
    valid_zip = make_zip(members, zipfile.ZIP_STORED)
    size_fields = struct.pack("<II", len(content), len(content))
    contents = {
        "sound.zip": valid_zip,
        "deflated.zip": make_zip(members),
        "bad-line.zip": valid_zip.replace(b"7777::", b"7778::"),
        "bad-note.zip": valid_zip.replace(b"hello", b"jello"),
        "boastful.zip": valid_zip.replace(
            size_fields, struct.pack("<II", 2**31, 2**31)
        ),
    }
    for name, archive in contents.items():
        (tmp_path / name).write_bytes(archive)
    members_df = list_members(spark, str(tmp_path))
    unpacked = unpack(
        members_df, ["ratings.dat"], task_bytes=100_000, slice_bytes=40_000
    )

    assert collect_sorted_rows(
        unpacked.lines, "file_name", "member", "line_no", "line"
    ) == [
        (name, member, line_no, line)
        for name in ("deflated.zip", "sound.zip")
        for member in ("a/ratings.dat", "b/ratings.dat")
        for line_no, line in enumerate(reference_split_lines(members[member]), 1)
    ]
    assert collect_sorted_rows(unpacked.damaged) == [
        ("bad-line.zip", "Bad CRC-32 for file 'a/ratings.dat'"),
        ("bad-note.zip", "Bad CRC-32 for file 'notes.txt'"),
        ("boastful.zip", "'a/ratings.dat' overlaps what follows it"),
    ]
    n_slices = dict(
        collect_sorted_rows(
            archives._split_into_slices(members_df, 40_000)
            .filter("member_no = 0")
            .groupBy("file_name")
            .count()
        )
    )
    assert [
        n_slices[name] for name in ("sound.zip", "deflated.zip", "boastful.zip")
    ] == [7, 1, 1]
