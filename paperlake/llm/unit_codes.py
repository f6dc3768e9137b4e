"""Token ids of many texts, with each distinct word given to the encoder once.

Tokenizers of the byte-level kind never join a character before a run of white space with the run itself, so
a text may be cut there and its parts encoded apart: the ids of the text are those of its parts, end to end.
A part here is a run of white space and the word after it. A corpus repeats most of them, so a worker keeps
the ids of parts it has seen and only sends new ones to the encoder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

from paperlake.llm.byte_text import BLANK, chunks, run_codes

# Beyond this many remembered parts a worker starts afresh, which bounds its memory and changes no result.
REMEMBERED_PARTS = 500_000

_CODES = np.random.default_rng(20240608).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# Last bytes of white space outside ASCII, and the bytes before them: no cut is made after these pairs.
_WIDE_BLANK_END = np.isin(np.arange(256), [*range(0x80, 0x8B), 0x85, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
_WIDE_BLANK_LEAD = np.isin(np.arange(256), [0xC2, 0x80, 0x81, 0x9A])
# Control characters that some patterns count as white space.
_DOUBTFUL = np.isin(np.arange(256), range(0x1C, 0x20))


def part_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where parts begin: at the first byte of each text and at white space that follows a word."""
    begins = BLANK[data]
    before = data[:-1]
    begins[1:] &= ~(BLANK[before] | _DOUBTFUL[before])
    wide = _WIDE_BLANK_END[before]
    wide[1:] &= _WIDE_BLANK_LEAD[before[:-1]]
    begins[1:] &= ~wide
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(begins)


def gathered(flat: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The runs ``flat[begin:begin + length]`` end to end."""
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.arange(total) + np.repeat(begin - (ends - length), length)]


class CodeTable:
    """Numbers codes in the order in which they are added, in a table of twice their number with open addressing."""

    def __init__(self, most: int):
        slots = 1 << (2 * most - 1).bit_length()
        self.most, self.mask = most, np.uint64(slots - 1)
        self.codes, self.numbers, self.count = np.zeros(slots, np.uint64), np.zeros(slots, np.int32), 0

    def find(self, codes: np.ndarray) -> np.ndarray:
        """The number of each code, or -1."""
        found, open_ = np.full(len(codes), -1, np.int64), np.arange(len(codes))
        codes = np.maximum(codes, np.uint64(1))  # 0 marks a free slot
        place = codes & self.mask
        while len(open_):
            there = self.codes[place]
            hit = there == codes
            found[open_[hit]] = self.numbers[place[hit]]
            on = ~hit & (there != 0)
            open_, codes, place = open_[on], codes[on], (place[on] + np.uint64(1)) & self.mask
        return found

    def add(self, codes: np.ndarray) -> None:
        """Adds codes that are new and differ from each other."""
        numbers = np.arange(self.count, self.count + len(codes), dtype=np.int32)
        self.count += len(codes)
        codes = np.maximum(codes, np.uint64(1))
        place = codes & self.mask
        while len(codes):
            free = self.codes[place] == 0
            self.codes[place[free]] = codes[free]
            won = free & (self.codes[place] == codes)
            self.numbers[place[won]] = numbers[won]
            codes, numbers, place = codes[~won], numbers[~won], (place[~won] + np.uint64(1)) & self.mask


class PartEncoder:
    """``encode`` takes a list of strings and returns the ids of each; parts are told apart by 64-bit hashes."""

    def __init__(self, encode: Callable[[list[str]], list], remembered: int = REMEMBERED_PARTS):
        self.encode, self.remembered = encode, remembered
        self._forget()

    def _forget(self, room: int = 0) -> None:
        self.known = CodeTable(max(self.remembered, room))
        self.flat = np.zeros(1 << 16, np.uint32)
        self.begin = np.zeros(1 << 16, np.int64)
        self.length = np.zeros(1 << 16, np.int32)
        self.used = 0

    def _learn(self, codes: np.ndarray, parts: list[str]) -> None:
        ids = self.encode(parts)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        new = np.concatenate([np.asarray(x, np.uint32) for x in ids]) if isinstance(ids[0], np.ndarray) else \
            np.fromiter((i for x in ids for i in x), np.uint32, int(lengths.sum()))
        first, last = self.known.count, self.known.count + len(ids)
        while last > len(self.begin):
            self.begin, self.length = (np.concatenate([x, np.zeros_like(x)]) for x in (self.begin, self.length))
        while self.used + len(new) > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        self.length[first:last] = lengths
        self.begin[first:last] = self.used + np.cumsum(lengths) - lengths
        self.flat[self.used:self.used + len(new)] = new
        self.used += len(new)
        self.known.add(codes)

    def encoded(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """For each chunk of texts: its rows, their ids end to end, and where each row's ids begin (one more than rows)."""
        for rows, part, cuts in chunks(data, offsets):
            starts = part_starts(part, cuts) if len(part) else np.zeros(0, np.int64)
            inverse, distinct = pd.factorize(run_codes(part, starts, _CODES))
            if self.known.count + len(distinct) > self.known.most:
                self._forget(len(distinct))
            at = np.zeros(len(distinct), np.int64)
            at[inverse[::-1]] = np.arange(len(inverse))[::-1]
            new = np.flatnonzero(self.known.find(distinct) < 0)
            if len(new):
                text, ends = part.tobytes(), np.append(starts[1:], len(part))
                where = at[new]
                self._learn(distinct[new], [text[a:b].decode() for a, b in zip(starts[where].tolist(), ends[where].tolist())])
            place = self.known.find(distinct)[inverse]
            length = self.length[place].astype(np.int64)
            before = np.concatenate([[0], np.cumsum(length)])
            yield rows, gathered(self.flat, self.begin[place], length), before[np.searchsorted(starts, cuts)]
