"""Compress many small values into a single binary value to reduce shuffle size.

A shuffled row costs dozens of bytes, whereas a value in a compressed blob costs one or two.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import ArrayLike

# This byte never occurs in UTF-8.
TERMINATOR = b"\xff"


def compress_integers(values: np.ndarray) -> bytes:
    """Compress integers, first grouping their bytes by significance so that high-order bytes form long runs."""
    byte_planes = (
        np.ascontiguousarray(values)
        .reshape(-1)
        .view(np.uint8)
        .reshape(-1, values.itemsize)
        .T
    )
    return zstandard.compress(byte_planes.tobytes(), 1)


def decompress_integers(compressed: bytes, dtype: type) -> np.ndarray:
    """Decompress the output of ``compress_integers`` into a flat array."""
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.ascontiguousarray(byte_planes.T).reshape(-1).view(dtype)


def compress_strings(strings: Iterable[bytes]) -> bytes:
    """Compress UTF-8 strings."""
    return zstandard.compress(TERMINATOR.join([*strings, b""]))


def decompress_strings(compressed: bytes) -> list[bytes]:
    """Decompress the output of ``compress_strings``."""
    return zstandard.decompress(compressed).split(TERMINATOR)[:-1]


def sizes_to_offsets(sizes: ArrayLike) -> np.ndarray:
    """Return the start offsets of contiguous slices with the given ``sizes``, followed by the final end offset."""
    return np.append(np.int32(0), np.cumsum(sizes, dtype=np.int32))


def split_bytes(data: bytes | pa.Buffer, offsets: np.ndarray) -> pa.BinaryArray:
    """Return zero-copy slices of ``data`` between consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
