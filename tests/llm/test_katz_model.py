"""The language model against a plain count over all pairs of words."""

import math
import re
from collections import Counter, defaultdict

import pytest

from paperlake.llm.katz_model import GIVEN_UP, RARE, discounts, score_documents

END = "\n"


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [END]


class PlainKatz:
    def __init__(self, texts):
        self.words, self.after = Counter(), defaultdict(Counter)
        for text in texts:
            before = END
            for word in tokens(text):
                self.words[word] += 1
                self.after[before][word] += 1
                before = word
        self.total, self.size = self.words.total(), self.words.total() + len(self.words) + 1
        times = Counter(n for pairs in self.after.values() for n in pairs.values())
        self.discounts = discounts([times[r] for r in range(1, RARE + 2)])

    def single(self, word):
        return (self.words[word] + 1) / self.size

    def kept(self, n):
        return n * self.discounts[n - 1] if n <= RARE else n - GIVEN_UP

    def pair(self, before, word):
        pairs = self.after.get(before)
        if not pairs:
            return self.single(word)
        if word in pairs:
            return self.kept(pairs[word]) / pairs.total()
        left = 1 - sum(map(self.kept, pairs.values())) / pairs.total()
        return left / (1 - sum(map(self.single, pairs))) * self.single(word)

    def score(self, text):
        own = tokens(text)
        return sum(math.log10(self.pair(a, b)) for a, b in zip([END, *own], own))


@pytest.fixture(scope="module")
def texts():
    import random

    random.seed(4)
    words = ["the", "The", "of", "and", *(f"w{i}" for i in range(60))]
    made = [" ".join(random.choices(words, weights=[30, 5, 20, 10, *([1] * 60)], k=random.randint(0, 80))) for _ in range(120)]
    return made + [made[3], "", "  ", None, "only here", "new words the only", "x" * 5000 + " the of"]


@pytest.mark.parametrize("place_words", [700, 10**6])
def test_matches_plain_counts(spark, texts, place_words):
    rows = [(i if i != 7 else None, text, i % 7 != 2 if i != 9 else None, "other") for i, text in enumerate(texts)]
    found = {row.doc_id: row for row in score_documents(spark.createDataFrame(rows, "doc_id long, text string, learn boolean, place string"), place_words).collect()}
    assert len(found) == len(rows)
    model = PlainKatz([text for _, text, learn, _ in rows if learn])
    for doc_id, text, learn, _ in rows:
        row, own = found[doc_id], tokens(text)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (not learn, len(own), model.total)
        assert row.n_known == sum(word in model.words for word in own)
        assert row.base_score == pytest.approx(sum(math.log10(model.single(word)) for word in own), abs=1e-9)
        assert row.score == pytest.approx(model.score(text), abs=1e-8)


def test_probabilities_after_each_context_sum_to_one(texts):
    model = PlainKatz(texts)
    for before in [*model.after, "never seen"]:
        assert sum(model.pair(before, word) for word in [*model.words, "unknown"]) == pytest.approx(1)


def test_empty_table_and_nothing_learned(spark):
    schema = "doc_id long, text string, learn boolean"
    assert score_documents(spark.createDataFrame([], schema)).count() == 0
    row = score_documents(spark.createDataFrame([(1, "a b", False)], schema)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0, 0)
