"""Elias-Fano coding of sorted integers: about 2 + log2(range / count) bits each.

The low bits of every number are stored as they are. The high bits are stored in unary, as one
long bit string in which the i-th set bit stands at (high part + i), so the i-th number is found
by selecting the i-th set bit, without decoding those before it.
"""

from __future__ import annotations

import numpy as np

#: Bytes of the unary part covered by one entry of the select directory.
BLOCK = 64


class EliasFano:
    """A read-only sequence over the bytes that ``encode`` made."""

    def __init__(self, data: bytes | memoryview):
        self.count, self.low_bits, high_size = (int(x) for x in np.frombuffer(data, "<u8", 3))
        low_size = -(-self.count * self.low_bits // 8)
        self.low = np.frombuffer(data, np.uint8, low_size, 24)
        self.high = np.frombuffer(data, np.uint8, high_size, 24 + low_size)
        self.size = 24 + low_size + high_size
        ones = np.bitwise_count(self.high)
        self.before = np.concatenate([[0], np.cumsum(np.add.reduceat(ones, np.arange(0, high_size, BLOCK), dtype=np.int64))]) \
            if high_size else np.zeros(1, np.int64)

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        """``values``: unsigned 64-bit integers in ascending order, repeats allowed."""
        values = np.asarray(values, np.uint64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // n).bit_length() - 1) if n else 0
        bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        unary = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        unary[places] = 1
        high = np.packbits(unary, bitorder="little")
        return (np.array([n, low_bits, len(high)], "<u8").tobytes()
                + np.packbits(bits[:, :low_bits], bitorder="little").tobytes() + high.tobytes())

    def select(self, i: int) -> int:
        """The i-th number."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        block = int(np.searchsorted(self.before, i, "right")) - 1
        bits = np.unpackbits(self.high[block * BLOCK:(block + 1) * BLOCK], bitorder="little")
        place = block * BLOCK * 8 + int(np.flatnonzero(bits)[i - self.before[block]])
        first = i * self.low_bits
        held = int.from_bytes(self.low[first // 8:(first + self.low_bits + 7) // 8].tobytes(), "little")
        return (place - i << self.low_bits) | (held >> first % 8 & (1 << self.low_bits) - 1)

    def all(self) -> np.ndarray:
        """All numbers, decoded at once."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.count)
        bits = np.zeros((self.count, 64), np.uint8)
        bits[:, :self.low_bits] = np.unpackbits(
            self.low, count=self.count * self.low_bits, bitorder="little").reshape(self.count, self.low_bits)
        low = np.packbits(bits, axis=1, bitorder="little").view("<u8").reshape(-1)
        return (high.astype(np.uint64) << np.uint64(self.low_bits)) | low
