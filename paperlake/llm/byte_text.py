"""Whole columns of text handled as one byte buffer, with NumPy instead of a loop over words.

Arrow keeps a text column as one run of UTF-8 bytes and the offsets of its rows. The functions here find
and hash the words of many texts at once in that run. A word is a longest run of bytes other than blank,
tab, newline, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 19

BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True

# All of ASCII but digits and letters; other characters are parts of words.
PUNCTUATION = np.array([code < 128 and not chr(code).isalnum() for code in range(256)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_POSITIONS = 4096
_RANDOM = np.random.default_rng(20240607)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODES[BLANK] = 0
_POSITION_CODES = _RANDOM.integers(1, 2**63, _POSITIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit over the whole result."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def buffer_of(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows (one more than rows); null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(data: np.ndarray, offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Runs of whole rows with about ``size`` bytes each (one row at least), so that temporary arrays stay small."""
    rows, first = len(offsets) - 1, 0
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield slice(first, last), data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


@dataclass
class Words:
    """The words of some texts, in order: 64-bit hashes, first bytes, and each text's first word (one more than texts)."""

    codes: np.ndarray
    starts: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1, dtype=np.int32), self.counts)


def run_codes(data: np.ndarray, starts: np.ndarray, byte_codes: np.ndarray = _BYTE_CODES) -> np.ndarray:
    """A 64-bit hash of each run of bytes from one start to the next; bytes whose code is 0 add nothing."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data), dtype=np.int64) - np.repeat(starts, lengths)
    codes = byte_codes[data[starts[0]:]]
    if lengths.max() > _POSITIONS:
        codes = codes * (_POSITION_CODES[place % _POSITIONS] + (place // _POSITIONS).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C16))
    else:
        codes = codes * _POSITION_CODES[place]
    return mixed(np.add.reduceat(codes, starts - starts[0]))


def words_of(data: np.ndarray, offsets: np.ndarray, blank: np.ndarray = BLANK) -> Words:
    """The words of every text; pass ``LOWER[data]`` to compare without regard to the case of A-Z, and ``PUNCTUATION`` for words of letters and digits."""
    solid = ~blank[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] = solid[inner]
    starts = np.flatnonzero(begins)
    return Words(run_codes(data, starts, np.where(blank, 0, _BYTE_CODES)), starts, np.searchsorted(starts, offsets))
