"""Compute the CRC-32 of a stream from slices read by different tasks.

CRC-32 is linear: the checksum of a stream is the XOR of its slices' checksums, each shifted by the
number of bytes that follow it. So slices can be read in any order and combined with an aggregation.
"""

# The CRC-32 polynomial and the polynomial 1, in reflected bit order (lowest power in the highest bit).
CRC32_POLYNOMIAL = 0xEDB88320
GF2_ONE = 1 << 31


def crc_share(crc: int, bytes_after: int) -> int:
    """Return a slice's contribution to the stream's CRC-32, given its ``crc`` and the number of bytes after it."""
    factor = GF2_ONE >> 8
    for bit in range(bytes_after.bit_length()):
        if bytes_after >> bit & 1:
            crc = _gf2_multiply(crc, factor)
        factor = _gf2_multiply(factor, factor)
    return crc


def _gf2_multiply(left: int, right: int) -> int:
    product = 0
    for power in range(32):
        if left & GF2_ONE >> power:
            product ^= right
        right = right >> 1 ^ (CRC32_POLYNOMIAL if right & 1 else 0)
    return product
