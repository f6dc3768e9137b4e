"""Finds licences in texts: their names, and passages of licence texts even where words were changed, left out or put in.

All licence texts and names go into one generalised suffix automaton over words. Reading a document through it tells after every word how long
a run of words up to there also stands in a licence text, and where. Long runs that follow one another in a document as in a licence text are
chained into spans, and a span that covers enough of the licence text is reported.

Any run of two words or more consists of neighbours that also stand next to each other in a licence text, so the automaton only
reads stretches of such neighbours, which NumPy finds for whole batches of texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.llm.byte_text import LOWER, PUNCTUATION, buffer_of, chunks, words_of

# Licences by name, and the label that each name gives.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# The fewest words of a run that counts for a span; all words of a shorter licence text.
LEAST_RUN = 5
# Words that may lie between two runs of a span, in the document and in the licence text.
LARGEST_GAP = 12
# The share of a licence text that a span must cover.
LEAST_SHARE = 0.6

_SPANS = "array<struct<label: string, first_word: long, last_word: long, share: double>>"
_MENTIONS = "array<struct<label: string, word: long>>"


def licence_texts(folder: str | None = None) -> dict[str, str]:
    """Licence texts by label, from the files ``<label>.txt`` of a folder; without one, those that come with this module."""
    folder = folder or os.path.join(os.path.dirname(os.path.abspath(__file__)), "licences")
    found = {}
    for name in sorted(os.listdir(folder)):
        if name.endswith(".txt"):
            with open(os.path.join(folder, name), encoding="utf-8") as file:
                found[name.removesuffix(".txt")] = file.read()
    return found


def word_codes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, as for documents."""
    data, offsets = buffer_of(pa.array([text], pa.string()))
    return words_of(LOWER[data], offsets, PUNCTUATION).codes


class SuffixAutomaton:
    """All runs of some sequences; each state stands for runs that end at the same places of them."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, link: int, after: dict[int, int]) -> int:
        self.next.append(after)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, state: int, word: int) -> int:
        """The state after ``word`` that holds no run longer than those of ``state`` and the word."""
        after = self.next[state][word]
        if self.length[after] == self.length[state] + 1:
            return after
        copy = self._state(self.length[state] + 1, self.link[after], dict(self.next[after]))
        self.link[after] = copy
        while state >= 0 and self.next[state].get(word) == after:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
            else:
                new, state = self._state(self.length[last] + 1, 0, {}), last
                while state >= 0 and word not in self.next[state]:
                    self.next[state][word] = new
                    state = self.link[state]
                if state >= 0:
                    self.link[new] = self._split(state, word)
                last = new

    def step(self, state: int, length: int, word: int) -> tuple[int, int]:
        """State and length of the longest run that ends with ``word``."""
        while state and word not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        after = self.next[state].get(word)
        return (0, 0) if after is None else (after, length + 1)


class LicenceIndex:
    """The automaton of licence texts and names, with the places where the runs of each state end."""

    def __init__(self, texts: dict[str, str], names: dict[str, str]):
        texts = {label: word_codes(text) for label, text in texts.items()}
        names = {name: (word_codes(name), label) for name, label in names.items()}
        if any(len(codes) < 2 for codes in [*texts.values(), *[codes for codes, _ in names.values()]]):
            raise ValueError("licence texts and names need two words or more")
        self.codes = np.unique(np.concatenate([np.zeros(0, np.uint64), *texts.values(), *[codes for codes, _ in names.values()]]))
        self.labels, self.sizes = list(texts), [len(codes) for codes in texts.values()]
        self.least = [min(LEAST_RUN, size) for size in self.sizes]
        self.automaton = SuffixAutomaton()
        self.pairs = np.zeros((len(self.codes) + 1, len(self.codes) + 1), bool)
        sequences = [np.searchsorted(self.codes, codes).tolist() for codes in [*texts.values(), *[codes for codes, _ in names.values()]]]
        for words in sequences:
            self.automaton.add(words)
            self.pairs[words[:-1], words[1:]] = True
        # Where in each text the runs of each state end, as numbers of words up to there.
        ends: dict[int, dict[int, list[int]]] = {}
        for text, words in enumerate(sequences[:len(texts)]):
            for end, state in enumerate(self._path(words), 1):
                while state > 0:
                    ends.setdefault(state, {}).setdefault(text, []).append(end)
                    state = self.automaton.link[state]
        named: dict[int, list[tuple[str, int]]] = {}
        for words, (_, label) in zip(sequences[len(texts):], names.values()):
            named.setdefault(self._path(words)[-1], []).append((label, len(words)))
        # For each state the texts that hold the end of its runs, with the longest one they hold and its places, and the names that may end there.
        self.texts: list[list[tuple[int, int, list[int]]]] = []
        self.names: list[list[tuple[str, int]]] = []
        for state in range(len(self.automaton.link)):
            held, names_here = {}, []
            while state > 0:
                for text, places in ends.get(state, {}).items():
                    if self.automaton.length[state] >= self.least[text]:
                        held.setdefault(text, (text, self.automaton.length[state], places))
                names_here += named.get(state, [])
                state = self.automaton.link[state]
            self.texts.append(list(held.values()))
            self.names.append(names_here)

    def _path(self, words: list[int]) -> list[int]:
        state, path = 0, []
        for word in words:
            state = self.automaton.next[state][word]
            path.append(state)
        return path

    def stretches(self, codes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Known words (others are the number of known ones), and first and last place of each stretch of known neighbours."""
        if not len(self.codes) or not len(codes):
            return np.zeros(len(codes), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        words = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        words = np.where(self.codes[words] == codes, words, len(self.codes))
        near = np.concatenate([[False], self.pairs[words[:-1], words[1:]] & (rows[:-1] == rows[1:]), [False]])
        edge = np.diff(near.astype(np.int8))
        return words, np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)

    def read(self, words: list[int], first: int, mentions: list[tuple[str, int]], runs: dict[int, list[tuple[int, int, int]]]) -> None:
        """Reads a stretch that begins at word ``first`` of a document: adds label and first word of names to ``mentions``, and to
        ``runs`` for each licence text the runs that it holds and that can't be longer: their end here, their end there, and their length."""
        state = length = 0
        open_: dict[int, tuple[int, list[int]]] = {}
        for place, word in enumerate(words, first):
            state, length = self.automaton.step(state, length, word)
            for label, size in self.names[state]:
                if size <= length:
                    mentions.append((label, place - size + 1))
            if open_ or self.texts[state]:
                now = {text: (min(length, longest), places) for text, longest, places in self.texts[state] if length >= self.least[text]}
                for text, (had, places) in open_.items():
                    if text not in now or now[text][0] <= had:
                        runs.setdefault(text, []).extend((place, there, had) for there in places)
                open_ = now
        for text, (had, places) in open_.items():
            runs.setdefault(text, []).extend((first + len(words), there, had) for there in places)

    def spans(self, runs: dict[int, list[tuple[int, int, int]]]) -> list[tuple[str, int, int, float]]:
        """Label, first and last word and covered share of the licence texts in the ``runs`` of a document.

        A chain ends with each run: it goes on from the earlier run that lets it cover most. Of chains that overlap, the fuller one stays.
        """
        found = []
        for text, own in runs.items():
            chains: list[tuple[int, int]] = []
            kept: list[tuple[int, int, int]] = []
            oldest = 0
            for i, (end, there, length) in enumerate(own):
                covered, first = length, end - length
                while own[oldest][0] < end - length - LARGEST_GAP:
                    oldest += 1
                for j in range(oldest, i):
                    more = min(end - own[j][0], there - own[j][1], length)
                    if more > 0 and there - length - own[j][1] <= LARGEST_GAP and chains[j][0] + more > covered:
                        covered, first = chains[j][0] + more, chains[j][1]
                chains.append((covered, first))
                if covered >= LEAST_SHARE * self.sizes[text]:
                    if not kept or first >= kept[-1][1]:
                        kept.append((first, end, covered))
                    elif covered > kept[-1][2]:
                        kept[-1] = first, end, covered
            found += [(first, end - 1, self.labels[text], covered / self.sizes[text]) for first, end, covered in kept]
        return [(label, first, last, share) for first, last, label, share in sorted(found)]


def scan_licences(docs: DataFrame, texts: dict[str, str] | None = None, names: dict[str, str] | None = None) -> DataFrame:
    """doc_id, n_words, mentions (label, word) and spans (label, first_word, last_word, share) of ``docs`` (doc_id, text).

    Words are runs of letters, digits and characters beyond ASCII, after lower-casing A-Z, and are counted from 0. ``mentions`` are all
    places where the words of a name of ``names`` stand in a row. ``spans`` are passages that cover at least ``LEAST_SHARE`` of a licence
    text of ``texts``. A null text is empty; rows stay as they are, with null or repeated ids too, and other columns are ignored.
    """
    index = LicenceIndex(licence_texts() if texts is None else texts, NAMES if names is None else names)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in chunks(*buffer_of(batch.column("text"))):
                found = words_of(LOWER[data], offsets, PUNCTUATION)
                rows = found.rows
                words, begins, ends = index.stretches(found.codes, rows)
                mentions, runs = [[] for _ in found.counts], [{} for _ in found.counts]
                for begin, end, row, before in zip(begins.tolist(), ends.tolist(), rows[begins].tolist(), (begins - found.first[rows[begins]]).tolist()):
                    index.read(words[begin:end + 1].tolist(), before, mentions[row], runs[row])
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[part.start:part.stop], pa.array(found.counts.astype(np.int64)),
                    pa.array([[{"label": label, "word": word} for label, word in own] for own in mentions], pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
                    pa.array([[dict(zip(("label", "first_word", "last_word", "share"), span)) for span in index.spans(own)] for own in runs],
                             pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("share", pa.float64())]))),
                ], ["doc_id", "n_words", "mentions", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, f"doc_id long, n_words long, mentions {_MENTIONS}, spans {_SPANS}")
