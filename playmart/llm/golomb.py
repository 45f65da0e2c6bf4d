"""Golomb-Rice coding of sorted hashes, using about log2(range / count) + 1.5 bits per value."""

from __future__ import annotations

import struct

import numpy as np

# Header fields: value count and remainder width in bits.
_HEADER_FORMAT = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty array of ascending, non-negative values as Golomb-Rice coded deltas.

    Each delta is divided by a power of two near the mean delta. All remainders are written first,
    in binary, followed by all quotients, in unary. This layout allows `decode` to be vectorized.
    """
    deltas = np.diff(values, prepend=0)
    width = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
    delta_bytes = deltas.astype("<i8").view(np.uint8).reshape(-1, 8)
    remainders = np.unpackbits(delta_bytes, axis=1, bitorder="little")[:, :width]
    stop_positions = np.cumsum((deltas >> width) + 1) - 1
    quotients = np.zeros(stop_positions[-1] + 1, np.uint8)
    quotients[stop_positions] = 1
    bits = np.packbits(np.concatenate([remainders.ravel(), quotients]))
    return struct.pack(_HEADER_FORMAT, len(values), width) + bits.tobytes()


def decode(encoded: bytes) -> np.ndarray:
    count, width = struct.unpack_from(_HEADER_FORMAT, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    padded_bits = np.zeros((count, 64), np.uint8)
    padded_bits[:, :width] = bits[: count * width].reshape(count, width)
    remainders = np.packbits(padded_bits, axis=1, bitorder="little").view("<i8").ravel()
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum((quotients << width) + remainders)
