"""Search quality on judged questions, against a plain ranking of all papers. Texts, vectors and judgements are made up for the test."""

import datetime as dt
import math
import re
from collections import Counter

import numpy as np
import pytest

from paperlake.operators import judged as JU

WORDS = "graph walk ring prime wave heat group random the of".split()


@pytest.fixture(scope="module")
def world():
    random = np.random.default_rng(21)
    text = lambda n: " ".join(random.choice(WORDS, n, p=[0.05] * 8 + [0.3, 0.3]))
    papers = {f"p{i:02}": (text(random.integers(3, 12)), random.normal(size=5).round(1)) for i in range(60)}
    for copy, of in (("p07", "p41"), ("p12", "p41"), ("p55", "p03")):
        papers[copy] = papers[of]
    papers["p20"] = ("", papers["p20"][1])
    papers["p21"] = ("... !", papers["p21"][1])
    questions = {i: (text(4) if i else "unknown words", random.normal(size=5).round(1)) for i in range(12)}
    relevant = {(q, f"p{int(n):02}") for q in questions for n in random.integers(0, 60, random.integers(1, 14))} | {(0, "p20"), (3, "p21"), (4, "p07"), (4, "p41")}
    return papers, questions, relevant


def plain_weights(texts, fitted):
    terms = {name: Counter(re.findall(r"\w\w+", text.lower())) for name, text in texts.items()}
    df = Counter(term for text in fitted for term in set(re.findall(r"\w\w+", text.lower())))
    found = {}
    for name, own in terms.items():
        raw = {t: n * (math.log((1 + len(fitted)) / (1 + df[t])) + 1) for t, n in own.items() if t in df}
        size = math.sqrt(sum(w * w for w in raw.values()))
        found[name] = {t: w / size for t, w in raw.items()}
    return found


def plain_ranks(papers, relevant, score):
    ranks = {}
    for question, name in relevant:
        order = sorted(papers, key=lambda other: (-round(score(question, other), 6), other))
        ranks[question, name] = order.index(name) + 1
    return ranks


def tables(spark, world):
    papers, questions, relevant = world
    return (spark.createDataFrame([(name, text, vector.tolist()) for name, (text, vector) in papers.items()], "id string, abstract string, embedding array<double>").repartition(3),
            spark.createDataFrame([(q, text, vector.tolist()) for q, (text, vector) in questions.items()], "query_id bigint, question string, embedding array<double>"),
            spark.createDataFrame(sorted(relevant), "query_id bigint, id string"))


def test_latest_judgement_counts(spark):
    day = lambda n: dt.datetime(2024, 8, n)
    rows = [(1, "a", True, day(1)), (1, "a", False, day(2)), (1, "b", False, day(1)), (1, "b", True, day(2)), (1, "b", True, day(2)), (2, "a", True, day(1))]
    found = JU.relevant_papers(spark.createDataFrame(rows, "query_id bigint, id string, relevant boolean, judged_at timestamp"))
    assert sorted(map(tuple, found.collect())) == [(1, "b"), (2, "a")]


def test_quality_of_several_relevant_papers(spark):
    ranks = [(1, "m", 2), (1, "m", 5), (1, "m", 30)] + [(2, "m", r) for r in range(1, 13)] + [(3, "m", 11)]
    quality = JU.quality_by_question(spark.createDataFrame(ranks, "query_id bigint, method string, rank bigint"))
    rows = {row.query_id: row for row in quality.collect()}
    gain = lambda *ranks: sum(1 / math.log2(r + 1) for r in ranks)
    assert (rows[1].relevant, rows[1].first_rank) == (3, 2) and rows[1].recall_10 == pytest.approx(2 / 3) and rows[1].ndcg_10 == pytest.approx(gain(2, 5) / gain(1, 2, 3))
    assert rows[2].recall_10 == pytest.approx(10 / 12) and rows[2].ndcg_10 == pytest.approx(1)
    assert (rows[3].first_rank, rows[3].recall_10, rows[3].ndcg_10) == (11, 0, 0)
    means = JU.quality_by_method(quality).first()
    assert means.questions == 3 and means.mrr == pytest.approx((1 / 2 + 1 + 1 / 11) / 3)
