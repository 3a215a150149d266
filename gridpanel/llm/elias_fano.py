"""Elias-Fano encoding: ``n`` sorted integers up to ``u`` in about ``2 + log2(u / n)`` bits each.

Each value's low bits are stored verbatim. Its high bits are stored in unary: value ``i`` sets bit
``high + i`` of a shared bit vector. `EliasFano.select` locates that bit using a rank directory with
one 32-bit count per 512 bits, which allows random access without decoding other values.
"""

import struct
from dataclasses import dataclass

import numpy as np

_BLOCK_BYTES = 64

# Header fields: value count, low bits per value, and number of high-bit blocks.
_HEADER = struct.Struct("<IBI")

_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_BYTE_POPCOUNT = _BYTE_BITS.sum(axis=1, dtype=np.int16)
_SET_BIT_POSITIONS = np.argsort(1 - _BYTE_BITS, axis=1, kind="stable")


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence of fewer than 2**32 unsigned 64-bit integers. Duplicates are allowed."""

    count: int
    low_width: int
    ones_before: np.ndarray
    high_blocks: np.ndarray
    low_bytes: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of integers."""
        values = np.asarray(values).astype("<u8")
        if (values[1:] < values[:-1]).any():
            raise ValueError("Elias-Fano coding needs ascending numbers")
        count = len(values)
        max_value = int(values.max(initial=0))
        low_width = max((max_value // max(count, 1)).bit_length() - 1, 0)

        bits = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
        )
        n_blocks = ((max_value >> low_width) + count) // (8 * _BLOCK_BYTES) + 1
        unary = np.zeros((n_blocks, 8 * _BLOCK_BYTES), bool)
        unary.flat[(values >> low_width).astype(np.int64) + np.arange(count)] = True
        popcounts = unary.sum(axis=1)
        return cls(
            count,
            low_width,
            (popcounts.cumsum() - popcounts).astype("<u4"),
            np.packbits(unary, axis=1, bitorder="little"),
            np.packbits(bits[:, :low_width], bitorder="little"),
        )

    def select(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at ``indexes``. Each costs one directory lookup and one block scan."""
        indexes = np.asarray(indexes, np.int64)
        if ((indexes < 0) | (indexes >= self.count)).any():
            raise IndexError(f"the sequence has {self.count} numbers")
        block = (
            np.searchsorted(self.ones_before, indexes.astype("<u4"), side="right") - 1
        )
        rank = indexes - self.ones_before[block]
        popcounts = _BYTE_POPCOUNT[self.high_blocks[block]]
        skipped = popcounts.cumsum(axis=1, dtype=np.int16) <= rank[:, None]
        byte = skipped.sum(axis=1)
        bit = _SET_BIT_POSITIONS[
            self.high_blocks[block, byte], rank - (popcounts * skipped).sum(axis=1)
        ]
        high = (block * _BLOCK_BYTES + byte) * 8 + bit - indexes

        values = high.astype(np.uint64) << self.low_width
        for shift in range(self.low_width):
            offset = indexes * self.low_width + shift
            values |= (
                _BYTE_BITS[self.low_bytes[offset >> 3], offset & 7].astype(np.uint64)
                << shift
            )
        return values

    def to_bytes(self) -> bytes:
        """Serialise the header, rank directory, high bits and low bits, in that order."""
        header = _HEADER.pack(self.count, self.low_width, len(self.high_blocks))
        parts = (self.ones_before, self.high_blocks, self.low_bytes)
        return header + b"".join(part.tobytes() for part in parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        """Deserialise the output of `to_bytes` as a zero-copy view."""
        count, low_width, n_blocks = _HEADER.unpack_from(data)
        body = np.frombuffer(data, np.uint8, offset=_HEADER.size)
        directory, high, low = np.split(
            body, [4 * n_blocks, (4 + _BLOCK_BYTES) * n_blocks]
        )
        return cls(
            count,
            low_width,
            directory.view("<u4"),
            high.reshape(n_blocks, _BLOCK_BYTES),
            low,
        )
