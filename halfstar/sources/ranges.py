"""Byte-range file reads from inside a task.

Spark gives a task either a whole binary file or decoded lines. When neither is suitable, the task opens
the file directly through Arrow, which supports local and mounted disks, HDFS and common object stores,
and takes its credentials from the executor's environment.
"""

import io
from collections.abc import Sequence
from typing import BinaryIO
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileInfo, FileSelector, FileSystem

BUFFER_BYTES = 256 * 1024

# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class StorageError(Exception):
    """A storage failure, which does not imply a corrupt file. It must fail the task so that Spark retries it."""


class Storage:
    """Lists folders and opens files, reusing one connection per file system."""

    def __init__(self) -> None:
        self._roots: dict[str, tuple[FileSystem, str]] = {}

    def reaches(self, uri: str) -> bool:
        """Return whether Arrow has a working client for the file system of ``uri``."""
        try:
            self._locate(uri)
        except (OSError, pa.ArrowException):
            return False
        return True

    def open(self, uri: str, buffer_bytes: int = BUFFER_BYTES) -> BinaryIO:
        """Open a seekable stream that fetches data on demand, at least ``buffer_bytes`` at a time."""
        try:
            fs, path = self._locate(uri)
            file = _RangedFile(fs.open_input_file(path), uri)
        except (OSError, pa.ArrowException) as error:
            raise StorageError(f"cannot open {uri}: {error}") from error
        return io.BufferedReader(file, buffer_bytes)

    def read_columns(self, uri: str, columns: Sequence[str]) -> pa.Table:
        """Read ``columns`` from a Parquet file, single-threaded to avoid competing with the executor's other tasks."""
        try:
            fs, path = self._locate(uri)
            with fs.open_input_file(path) as file:
                return pq.ParquetFile(file).read(columns, use_threads=False)
        except (OSError, pa.ArrowException) as error:
            raise StorageError(f"cannot read {uri}: {error}") from error

    def list(self, uri: str) -> Sequence[FileInfo]:
        """List the direct children of a folder."""
        try:
            fs, path = self._locate(uri)
            return fs.get_file_info(FileSelector(path))
        except (OSError, pa.ArrowException) as error:
            raise StorageError(f"cannot list {uri}: {error}") from error

    def _locate(self, uri: str) -> tuple[FileSystem, str]:
        scheme, authority, path, *_ = urlsplit(uri)
        root = f"{ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        if root not in self._roots:
            self._roots[root] = FileSystem.from_uri(root)
        fs, prefix = self._roots[root]
        return fs, prefix.rstrip("/") + unquote(path)


class _RangedFile(io.RawIOBase):
    """A raw stream that issues one range request per read. Seeks do no I/O, and reads past EOF return no data."""

    def __init__(self, file: pa.NativeFile, uri: str) -> None:
        self._file = file
        self._uri = uri
        self._size = file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
                whence
            ]
        )
        if position < 0:
            raise OSError("an offset lies before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        n_bytes = min(len(buffer), self._size - self._position)
        if n_bytes <= 0:
            return 0
        try:
            data = self._file.read_at(n_bytes, self._position)
        except (OSError, pa.ArrowException) as error:
            raise StorageError(f"cannot read {self._uri}: {error}") from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def close(self) -> None:
        self._file.close()
        super().close()
