"""Read lines of text from zip archives of any size.

No task loads a whole archive. Tasks list the files, read only the central directory of each and emit one row
per member. Those rows are partitioned by position in the file, and a second stage streams just their byte
ranges, decompressing each member once and verifying its checksum as it is read. A large uncompressed member
is split into slices across tasks, whose checksums and line counts are aggregated afterwards.

A corrupt member invalidates its whole archive, but another task may already have read the other members. So
the text is first materialized in small blocks, and returned only for archives with no reported errors. The
materialized blocks also let all cores split and parse a huge member, which only one core could decompress.
"""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    explode_outer,
    floor,
    format_string,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    split,
    when,
    zeroifnull,
)

from halfstar.sources.checksums import crc_share
from halfstar.sources.listing import flat_map, list_files_recursive
from halfstar.sources.ranges import Storage
from halfstar.sources.scratch import materialize, materialize_with_metrics, release
from halfstar.sources.text import path_matches

ARCHIVE_PATTERN = "*.zip"
TASK_BYTES = 64 * 1024**2
BLOCK_BYTES = 16 * 1024

MEMBER_SCHEMA = (
    "file_name string, uri string, member_no int, member string, size bigint, packed_size bigint, method int, "
    "crc bigint, offset bigint, end bigint, stored_name string, work_before bigint, damage string"
)

# Each row is a text block, an error (`damage`), or the totals of the slice that begins at `start`.
BLOCK_SCHEMA = (
    "file_name string, member_no int, member string, start bigint, lines_before bigint, text string, damage string, "
    "n_lines bigint, crc_share bigint"
)
SLICE_KEYS = ["file_name", "member_no", "start"]

# The zip local file header that precedes each member: signature, flags, name length and extra field length.
LOCAL_HEADER = "<4s2xH18xHH"
LOCAL_HEADER_BYTES = struct.calcsize(LOCAL_HEADER)
LOCAL_SIGNATURE = b"PK\x03\x04"
UTF8_NAME_FLAG = 0x800

# Flag bits for encryption, patched data and strong encryption.
UNREADABLE_FLAGS = 0x1 | 0x20 | 0x40

# Exceptions the standard library raises on truncated, corrupt or unsupported archives.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


@dataclass(frozen=True)
class UnpackedArchives:
    """The result of unpacking a set of archives.

    ``lines`` has ``file_name``, ``member`` (its path in the archive), ``member_no`` (its index in the archive),
    ``line_no`` (1-based) and ``line``, with LF or CR LF stripped and invalid UTF-8 replaced by U+FFFD.
    ``damaged`` has the ``file_name`` of each rejected archive, and the first error found in it as ``damage``.
    """

    lines: DataFrame
    damaged: DataFrame


def find_archives(
    spark: SparkSession, folder: str, pattern: str = ARCHIVE_PATTERN
) -> tuple[DataFrame, DataFrame]:
    """List ``folder`` once and return the files matching ``pattern``, and ``file_name`` and ``length`` of the rest.

    An empty file counts as an archive if its name matches, and is otherwise dropped.
    """
    files_df = list_files_recursive(spark, folder)
    is_archive = path_matches(col("file_name"), pattern)
    return files_df.filter(is_archive), files_df.filter(
        ~is_archive & (col("length") > 0)
    ).select("file_name", "length")


def list_members(
    spark: SparkSession, folder: str, pattern: str = ARCHIVE_PATTERN
) -> DataFrame:
    """Run :func:`read_member_metadata` on the archives under ``folder``."""
    return read_member_metadata(find_archives(spark, folder, pattern)[0])


def read_member_metadata(archives: DataFrame) -> DataFrame:
    """Return one ``MEMBER_SCHEMA`` row per member of ``archives`` (``file_name``, ``uri``).

    Only central directories are read. A file whose directory is unreadable, including an empty file,
    produces a single row with the error in ``damage``.
    """
    spark = archives.sparkSession
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )
    return flat_map(
        archives.select("file_name", "uri").repartition(n_tasks, "uri"),
        _list_archive_members,
        MEMBER_SCHEMA,
    )


def unpack(
    members_df: DataFrame,
    member_names: Collection[str],
    task_bytes: int = TASK_BYTES,
    slice_bytes: int = TASK_BYTES,
) -> UnpackedArchives:
    """Verify all members, and read the lines of those whose base name is in ``member_names``.

    Adjacent members are grouped into one task up to ``task_bytes``, and an uncompressed member is
    read in slices of ``slice_bytes``. A storage error fails the task, so that an outage is never
    mistaken for corruption.
    """
    work_bytes = least("size", col("stop") - col("start"), lit(task_bytes))
    splits_df, metrics = materialize_with_metrics(
        _split_into_slices(members_df, slice_bytes),
        work=F.sum(work_bytes),
        slices=count("start"),
    )
    n_tasks = max(
        members_df.sparkSession.sparkContext.defaultParallelism,
        (metrics["work"] or 0) // task_bytes,
    )
    bucket = floor((col("work_before") + zeroifnull("start")) / task_bytes)
    partitioned_df = splits_df.repartition(
        n_tasks, "file_name", bucket
    ).sortWithinPartitions("file_name", "offset", "start")
    extracted_df = materialize(
        flat_map(
            partitioned_df, lambda rows: _read_members(rows, member_names), BLOCK_SCHEMA
        )
    )
    release(splits_df)

    blocks_df = extracted_df.filter(col("text").isNotNull())
    errors_df = extracted_df.select("file_name", "member_no", "damage")
    if metrics["slices"]:
        slices_df = extracted_df.filter(col("crc_share").isNotNull())
        blocks_df = _with_member_line_offsets(blocks_df, slices_df)
        errors_df = errors_df.union(_find_checksum_mismatches(slices_df))
    errors_df = errors_df.filter(col("damage").isNotNull()).groupBy("file_name")
    corrupt_df = materialize(
        errors_df.agg(min_by("damage", zeroifnull("member_no")).alias("damage"))
    )
    lines_df = blocks_df.join(corrupt_df, "file_name", "left_anti").select(
        "*", posexplode(split("text", "\n"))
    )
    line_no = (col("lines_before") + col("pos") + 1).alias("line_no")
    return UnpackedArchives(
        lines_df.select(
            "file_name", "member", "member_no", line_no, col("col").alias("line")
        ),
        corrupt_df,
    )


def _split_into_slices(members_df: DataFrame, slice_bytes: int) -> DataFrame:
    """Explode each large uncompressed member into one row per slice. Other members get null ``start`` and ``stop``.

    A member's declared size must fit its byte range, so a corrupt directory cannot generate unbounded slices.
    """
    size = col("size")
    start = col("start")
    step = lit(slice_bytes)
    is_uncompressed = (col("method") == zipfile.ZIP_STORED) & (
        col("packed_size") == size
    )
    is_large = (size > step) & (size <= col("end") - col("offset"))
    starts = explode_outer(
        when(is_uncompressed & is_large, sequence(lit(0), size - 1, step))
    )
    return members_df.withColumn("start", starts).withColumn(
        "stop", start + least(step, size - start)
    )


def _with_member_line_offsets(blocks_df: DataFrame, slices_df: DataFrame) -> DataFrame:
    """Make ``lines_before`` relative to the member instead of the slice. Only the per-slice totals are sorted."""
    running_total = F.sum("n_lines").over(
        Window.partitionBy("file_name", "member_no").orderBy("start")
    )
    offsets_df = materialize(
        slices_df.select(*SLICE_KEYS, (running_total - col("n_lines")).alias("shift"))
    )
    return blocks_df.join(offsets_df, SLICE_KEYS, "left").withColumn(
        "lines_before", col("lines_before") + zeroifnull("shift")
    )


def _find_checksum_mismatches(slices_df: DataFrame) -> DataFrame:
    """Return an error row for each sliced member that fails its CRC-32 check.

    The first slice's ``crc_share`` includes the expected checksum, so a valid member's values XOR to zero.
    """
    checksums_df = slices_df.groupBy("file_name", "member_no", "member").agg(
        bit_xor("crc_share").alias("left")
    )
    error_message = format_string("Bad CRC-32 for file '%s'", "member").alias("damage")
    return checksums_df.filter(col("left") != 0).select(
        "file_name", "member_no", error_message
    )


def _list_archive_members(archives: Iterator[dict]) -> Iterator[dict]:
    storage = Storage()
    for archive in archives:
        try:
            with storage.open(archive["uri"]) as file:
                entries = _read_zip_directory(file)
        except CORRUPT_ARCHIVE_ERRORS as error:
            entries = [{"size": 0, "damage": _describe(error)}]
        yield from (archive | entry for entry in entries)


def _read_zip_directory(file: BinaryIO) -> list[dict]:
    archive = zipfile.ZipFile(file)
    members = sorted(
        enumerate(archive.infolist()), key=lambda entry: entry[1].header_offset
    )
    end_offsets = [
        *(member.header_offset for _, member in members[1:]),
        archive.start_dir,
    ]
    entries, cumulative_bytes = [], 0
    for (member_no, member), end in zip(members, end_offsets):
        if member.flag_bits & UNREADABLE_FLAGS:
            raise zipfile.BadZipFile(f"{member.filename!r} is encrypted or a patch")
        offsets = {
            "offset": member.header_offset,
            "end": min(end, archive.start_dir),
            "work_before": cumulative_bytes,
        }
        extent = offsets | {
            "packed_size": member.compress_size,
            "size": member.file_size,
        }
        if not all(0 <= value < 2**63 for value in extent.values()):
            raise zipfile.BadZipFile(
                f"{member.filename!r} has an impossible place or size"
            )
        header_fields = {
            "method": member.compress_type,
            "crc": member.CRC,
            "stored_name": member.orig_filename,
        }
        entries.append(
            {
                "member_no": member_no,
                "member": member.filename,
                **extent,
                **header_fields,
            }
        )
        cumulative_bytes += member.file_size
    return entries


def _read_members(
    members: Iterator[dict], member_names: Collection[str]
) -> Iterator[dict]:
    storage = Storage()
    for uri, archive_members in groupby(members, itemgetter("uri")):
        with storage.open(uri) as file:
            for member in archive_members:
                try:
                    yield from (
                        [member]
                        if member["damage"]
                        else _read_member_blocks(file, member, member_names)
                    )
                except CORRUPT_ARCHIVE_ERRORS as error:
                    yield member | {"damage": _describe(error)}
                    break


def _read_member_blocks(
    file: BinaryIO, member: dict, member_names: Collection[str]
) -> Iterator[dict]:
    """Read a member or slice in full for its checksum. If it is in ``member_names``, yield blocks of whole lines."""
    _seek_to_member_data(file, member)
    read_fn = _read_full_member if member.get("start") is None else _read_slice
    return read_fn(file, member, member["member"].rpartition("/")[2] in member_names)


def _read_full_member(file: BinaryIO, member: dict, is_wanted: bool) -> Iterator[dict]:
    zip_info = zipfile.ZipInfo(member["stored_name"])
    n_lines = 0
    zip_info.compress_type, zip_info.CRC = member["method"], member["crc"]
    zip_info.compress_size, zip_info.file_size = member["packed_size"], member["size"]
    with zipfile.ZipExtFile(file, "r", zip_info) as stream:
        while data := stream.read(BLOCK_BYTES):
            if is_wanted:
                text = _decode_lines(data + stream.readline())
                yield member | {"lines_before": n_lines, "text": text}
                n_lines += text.count("\n") + 1


def _read_slice(file: BinaryIO, member: dict, is_wanted: bool) -> Iterator[dict]:
    """Yield the lines that start in a slice, even if they end past it, then its line count and CRC contribution."""
    start = member["start"]
    stop = member["stop"]
    size = member["size"]
    file.seek(max(start - 1, 0), io.SEEK_CUR)
    starts_mid_line = start and file.read(1) != b"\n"
    partial_line = file.readline(stop - start) if starts_mid_line and is_wanted else b""
    position = start + len(partial_line)
    crc = zlib.crc32(partial_line)
    n_lines = 0
    while position < stop:
        if not (data := file.read(min(BLOCK_BYTES, stop - position))):
            raise EOFError(f"{member['member']!r} is cut short")
        position = position + len(data)
        crc = zlib.crc32(data, crc)
        if is_wanted:
            line_remainder = (
                b"" if data.endswith(b"\n") else file.readline(size - position)
            )
            position, crc = position + len(line_remainder), zlib.crc32(
                line_remainder[: stop - position], crc
            )
            text = _decode_lines(data + line_remainder)
            yield member | {"lines_before": n_lines, "text": text}
            n_lines += text.count("\n") + 1
    yield member | {
        "n_lines": n_lines,
        "crc_share": crc_share(crc, size - stop) ^ (0 if start else member["crc"]),
    }


def _decode_lines(data: bytes) -> str:
    return data.decode(errors="replace").replace("\r\n", "\n").removesuffix("\n")


def _seek_to_member_data(file: BinaryIO, member: dict) -> None:
    """Seek to a member's first data byte. Using its metadata row avoids rereading the central directory per task."""
    file.seek(member["offset"])
    signature, flags, name_length, extra_length = struct.unpack(
        LOCAL_HEADER, file.read(LOCAL_HEADER_BYTES)
    )
    name = file.read(name_length).decode("utf-8" if flags & UTF8_NAME_FLAG else "cp437")
    if signature != LOCAL_SIGNATURE or name != member["stored_name"]:
        raise zipfile.BadZipFile(
            f"{member['member']!r} is not where the directory says"
        )
    # Reject overlapping members, which could expand a small file without bound (a zip bomb).
    if file.seek(extra_length, io.SEEK_CUR) + member["packed_size"] > member["end"]:
        raise zipfile.BadZipFile(f"{member['member']!r} overlaps what follows it")


def _describe(error: Exception) -> str:
    return str(error) or type(error).__name__
