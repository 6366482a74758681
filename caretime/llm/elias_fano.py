"""Elias-Fano encoding of sorted integers, with random access.

Each value takes about ``2 + log2(largest / count)`` bits. Its low bits are stored verbatim. For the
high part, value ``n`` sets bit ``high + n`` of a bit vector, so finding the n-th set bit (select)
recovers it. The position of every 256th set bit is sampled, so a select scans only from the nearest
sample.

Layout, little-endian: count (4 bytes), low width (1 byte), the samples and the vector's length
(4 bytes each), the low bits, the bit vector.
"""

import struct

import numpy as np

_HEADER = struct.Struct("<IB")
_BLOCK = 256


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of unsigned 64-bit integers."""
    values = np.asarray(values, np.uint64)
    mean_gap = int(values[-1]) // len(values) if len(values) else 0
    width = max(mean_gap.bit_length() - 1, 0)
    low = (values[:, None] >> np.arange(width, dtype=np.uint64) & 1).astype(bool)
    positions = (values >> np.uint64(width)).astype(np.int64) + np.arange(len(values))
    high = np.zeros(positions.max(initial=0) + 1, bool)
    high[positions] = True
    samples = np.append(positions[::_BLOCK], len(high)).astype("<u4")
    packed = (np.packbits(bits, bitorder="little").tobytes() for bits in (low, high))
    return b"".join([_HEADER.pack(len(values), width), samples.tobytes(), *packed])


class EliasFano:
    """A view of an encoded sequence that decodes blocks on demand."""

    def __init__(self, encoded: bytes | memoryview):
        self._count, self._width = _HEADER.unpack_from(encoded)
        self._samples = np.frombuffer(
            encoded, "<u4", -(-self._count // _BLOCK) + 1, _HEADER.size
        )
        bits = np.frombuffer(
            encoded, np.uint8, offset=_HEADER.size + self._samples.nbytes
        )
        self._low, self._high = np.split(bits, [-(-self._count * self._width // 8)])

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        if not 0 <= index < self._count:
            raise IndexError(index)
        return int(self._block(index // _BLOCK)[index % _BLOCK])

    def to_array(self) -> np.ndarray:
        blocks = map(self._block, range(len(self._samples) - 1))
        return np.concatenate([np.empty(0, np.uint64), *blocks])

    def _block(self, block_index: int) -> np.ndarray:
        begin, end = self._samples[block_index : block_index + 2].tolist()
        positions = begin + np.flatnonzero(_unpack_bits(self._high, begin, end))
        offset = block_index * _BLOCK
        count = len(positions)
        high = (positions - np.arange(offset, offset + count)).astype(np.uint64)
        low = _unpack_bits(
            self._low, offset * self._width, (offset + count) * self._width
        )
        powers = np.uint64(1) << np.arange(self._width, dtype=np.uint64)
        return high << np.uint64(self._width) | low.reshape(count, self._width) @ powers


def _unpack_bits(packed: np.ndarray, begin: int, end: int) -> np.ndarray:
    bits = np.unpackbits(packed[begin // 8 : -(-end // 8)], bitorder="little")
    return bits[begin % 8 : begin % 8 + end - begin]
