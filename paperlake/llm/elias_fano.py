"""Elias-Fano coding of a non-decreasing sequence of integers.

Each value is split into ``low`` bits, stored as they are, and the rest, stored as gaps in unary: value ``i`` with the high
part ``h`` sets bit ``h + i``. That takes about two bits and the low bits for each value, whatever the size of
the largest. The place of every 64th set bit is kept too, so one value is found without reading the others.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np

_HEADER = struct.Struct("<qqB")
_EVERY = 64


class EliasFano:
    def __init__(self, count: int, base: int, low: int, lows: np.ndarray, high: np.ndarray, marks: np.ndarray):
        self.count, self.base, self.low, self.lows, self.high, self.marks = count, base, low, lows, high, marks

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        if not len(values):
            return cls(0, 0, 0, *(np.zeros(0, t) for t in (np.uint8, np.uint8, np.uint32)))
        if (np.diff(values) < 0).any():
            raise ValueError("the values decrease")
        base = int(values[0])
        rest = (values - base).astype(np.uint64)
        low = max(0, (int(rest[-1]) // len(rest)).bit_length() - 1)
        bits = (rest[:, None] >> np.arange(low, dtype=np.uint64)) & np.uint64(1)
        places = (rest >> np.uint64(low)).astype(np.int64) + np.arange(len(rest))
        high = np.zeros(int(places[-1]) + 1, np.uint8)
        high[places] = 1
        return cls(len(rest), base, low, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"), np.packbits(high, bitorder="little"), places[::_EVERY].astype(np.uint32))

    def to_bytes(self) -> bytes:
        return _HEADER.pack(self.count, self.base, self.low) + self.marks.astype("<u4").tobytes() + self.lows.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, base, low = _HEADER.unpack_from(data)
        marks = np.frombuffer(data, "<u4", -(-count // _EVERY), _HEADER.size)
        at = _HEADER.size + 4 * len(marks)
        lows = np.frombuffer(data, np.uint8, -(-count * low // 8), at)
        return cls(count, base, low, lows, np.frombuffer(data, np.uint8, offset=at + len(lows)), marks)

    def _lows(self, first: int, last: int) -> np.ndarray:
        """The low bits of the values from ``first`` to before ``last``."""
        begin = first * self.low
        bits = np.unpackbits(self.lows[begin // 8:-(-last * self.low // 8)], bitorder="little")[begin % 8:]
        bits = bits[:(last - first) * self.low].reshape(last - first, self.low).astype(np.int64)
        return (bits << np.arange(self.low)).sum(axis=1)

    def select(self, i: int) -> int:
        """Value ``i``, read from the marked place before it."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        mark = int(self.marks[i // _EVERY])
        last = int(self.marks[i // _EVERY + 1]) if i // _EVERY + 1 < len(self.marks) else 8 * len(self.high)
        bits = np.unpackbits(self.high[mark // 8:last // 8 + 1], bitorder="little")
        place = np.flatnonzero(bits[mark % 8:])[i % _EVERY] + mark
        return self.base + (int(place - i) << self.low) + int(self._lows(i, i + 1)[0])

    def __iter__(self) -> Iterator[int]:
        """All values in order, read from one marked place to the next."""
        for first in range(0, self.count, _EVERY):
            last, mark = min(self.count, first + _EVERY), int(self.marks[first // _EVERY])
            end = int(self.marks[first // _EVERY + 1]) if last < self.count else 8 * len(self.high)
            places = np.flatnonzero(np.unpackbits(self.high[mark // 8:end // 8 + 1], bitorder="little")[mark % 8:])[:last - first] + mark
            yield from (self.base + ((places - np.arange(first, last)) << self.low) + self._lows(first, last)).tolist()

    def values(self) -> np.ndarray:
        if not self.count:
            return np.zeros(0, np.int64)
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.count]
        return self.base + ((places - np.arange(self.count)) << self.low) + self._lows(0, self.count)
