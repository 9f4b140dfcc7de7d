"""Golomb-Rice coding (Golomb coding with a power-of-two divisor) for sorted integers.

Each delta between consecutive values is split into a fixed-width remainder and a unary-coded quotient. For random
values this takes about log2(mean delta) + 1.5 bits per value. All remainders are stored before all quotients, so
NumPy can decode both with vectorized operations.
"""

import struct

import numpy as np

# The number of values, followed by the remainder width in bits.
_HEADER_FORMAT = "<IB"


def encode(sorted_values: np.ndarray) -> bytes:
    """Encode ascending integers from 0 to 2 ** 63 - 1. Duplicates are allowed."""
    deltas = np.diff(sorted_values, prepend=0)
    bit_width = max(0, (int(deltas.sum()) // max(1, len(deltas))).bit_length() - 1)
    remainders = (deltas[:, None] >> np.arange(bit_width) & 1).astype(np.uint8)
    unary_lengths = (deltas >> bit_width) + 1
    quotients = np.zeros(unary_lengths.sum(), np.uint8)
    quotients[unary_lengths.cumsum() - 1] = 1
    return (
        struct.pack(_HEADER_FORMAT, len(deltas), bit_width)
        + np.packbits(np.append(remainders, quotients)).tobytes()
    )


def decode(encoded: bytes) -> np.ndarray:
    """Decode the output of `encode` back into the original integers."""
    count, bit_width = struct.unpack_from(_HEADER_FORMAT, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    remainders = bits[: count * bit_width].reshape(count, bit_width) @ (
        1 << np.arange(bit_width)
    )
    quotient_sums = np.flatnonzero(bits[count * bit_width :]) - np.arange(count)
    return (quotient_sums << bit_width) + remainders.cumsum()
