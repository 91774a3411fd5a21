"""Elias-Fano encoding of sorted integers: about 2 + log2(max / count) bits per value, with random access.

The binary layout is little-endian throughout: the count (32 bits) and the low-part bit width (8 bits); the
select index, which stores the position of every 256th set bit (32 bits each); the bit-packed low parts; and
the high-part bit vector, in which value `i` sets the bit at its high part plus `i`.
"""

import struct
from collections.abc import Sequence

import numpy as np

SELECT_STEP = 256
_HEADER = "<IB"


def _pack_bits(bits: np.ndarray) -> bytes:
    return np.packbits(bits, axis=None, bitorder="little").tobytes()


def _unpack_bits(data: bytes, count: int | None = None) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, np.uint8), count=count, bitorder="little")


def encode_sorted(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of unsigned 64-bit integers."""
    values, count = np.asarray(values, np.uint64), len(values)
    if (values[1:] < values[:-1]).any():
        raise ValueError("The numbers must be in ascending order.")
    width = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
    low_bits = (values[:, None] >> np.arange(width, dtype=np.uint64)) & 1
    high_positions = (values >> width).astype(np.int64) + np.arange(count)
    index = high_positions[::SELECT_STEP].astype("<u4").tobytes()
    return (
        struct.pack(_HEADER, count, width)
        + index
        + _pack_bits(low_bits > 0)
        + _pack_bits(np.bincount(high_positions) > 0)
    )


class EliasFano(Sequence):
    """Random-access view of the output of `encode_sorted`. A lookup decodes only the requested value."""

    def __init__(self, encoded: bytes):
        self._count, self._width = struct.unpack_from(_HEADER, encoded)
        self._index = np.frombuffer(
            encoded, "<u4", -(-self._count // SELECT_STEP), struct.calcsize(_HEADER)
        )
        lows_offset = struct.calcsize(_HEADER) + self._index.nbytes
        highs_offset = lows_offset + (self._count * self._width + 7) // 8
        self._lows = encoded[lows_offset:highs_offset]
        self._highs = encoded[highs_offset:]

    def __len__(self) -> int:
        return self._count

    def _select(self, rank: int) -> int:
        """Return the position of the set bit with this rank, scanning 64-bit words from the preceding index entry."""
        position = int(self._index[rank // SELECT_STEP])
        remaining = rank % SELECT_STEP
        while remaining >= (word := self._bits(self._highs, position, 64)).bit_count():
            position = position + 64
            remaining = remaining - word.bit_count()
        for _ in range(remaining):
            word &= word - 1
        return position + (word & -word).bit_length() - 1

    @staticmethod
    def _bits(data: bytes, position: int, count: int) -> int:
        return int.from_bytes(
            data[position // 8 : position // 8 + 9], "little"
        ) >> position % 8 & ((1 << count) - 1)

    def __getitem__(self, rank: int) -> int:
        if not 0 <= rank < self._count:
            raise IndexError(rank)
        return (self._select(rank) - rank) << self._width | self._bits(
            self._lows, rank * self._width, self._width
        )

    def to_array(self) -> np.ndarray:
        """Decode all values into a NumPy array."""
        highs = (
            np.flatnonzero(_unpack_bits(self._highs)) - np.arange(self._count)
        ).astype(np.uint64)
        low_bits = _unpack_bits(self._lows, self._count * self._width).reshape(
            self._count, self._width
        )
        return highs << self._width | (
            low_bits << np.arange(self._width, dtype=np.uint64)
        ).sum(axis=1)
