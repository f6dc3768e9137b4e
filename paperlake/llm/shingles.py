"""Sets of word shingles, for many texts at once."""

from __future__ import annotations

import numpy as np

from paperlake.llm.byte_text import LOWER, chunks, mixed, words_of

SHINGLE_WORDS = 5


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as ascending 64-bit hashes end to end, and each text's first one (one more than texts).

    A-Z count as a-z. A text with fewer words than a shingle has one, its whole sequence; one without words has none.
    """
    factors = np.random.default_rng(20240609).integers(1, 2**63, words + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    found, sizes = [np.zeros(0, np.uint64)], []
    for _, part, cuts in chunks(data, offsets):
        own = words_of(LOWER[part], cuts)
        counts = own.counts
        take = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
        ends = np.cumsum(take)
        at = np.arange(ends[-1]) + np.repeat(own.first[:-1] - (ends - take), take)
        length = np.repeat(np.minimum(counts, words), take)
        codes = length.astype(np.uint64) * factors[words]
        for i in range(words):
            use = length > i
            if use.all():
                codes += own.codes[at + i] * factors[i]
            else:
                codes[use] += own.codes[at[use] + i] * factors[i]
        codes = mixed(codes)
        for begin, end in zip((ends - take).tolist(), ends.tolist()):
            codes[begin:end].sort()
        new = np.ones(len(codes), bool)
        new[1:] = codes[1:] != codes[:-1]
        new[(ends - take)[take > 0]] = True
        found.append(codes[new])
        sizes.append(np.bincount(np.repeat(np.arange(len(take)), take)[new], minlength=len(take)))
    return np.concatenate(found), np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *sizes]))]).astype(np.int64)
