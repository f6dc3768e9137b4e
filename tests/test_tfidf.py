"""TF-IDF weights and self-retrieval ranks against a brute-force Python computation."""

import math
import os
import re
from collections import Counter

import pytest

from paperlake.plans import curation, evaluation


def brute_force(papers):
    """Weights and own-abstract ranks computed directly from the definitions."""
    tok = re.compile(r"\w\w+")
    ids = [p["id"] for p in papers]
    ab = {p["id"]: Counter(tok.findall((p["abstract"] or "").lower())) for p in papers}
    ti = {p["id"]: Counter(tok.findall((p["title"] or "").lower())) for p in papers}
    total, df = Counter(), Counter()
    for c in ab.values():
        total.update(c)
        df.update(set(c))
    vocab = sorted(total, key=lambda t: (-total[t], t))[:50000]
    n = len(papers)
    idf = {t: math.log((1 + n) / (1 + df[t])) + 1 for t in vocab}

    def vec(c):
        raw = {t: k * idf[t] for t, k in c.items() if t in idf}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        return {t: v / norm for t, v in raw.items()} if norm > 0 else {}

    va, vt = {i: vec(ab[i]) for i in ids}, {i: vec(ti[i]) for i in ids}

    def score(a, b):
        return round(sum(w * b[t] for t, w in a.items() if t in b), 6)

    ranks = {}
    for i in ids:
        s = {j: score(vt[i], va[j]) for j in ids}
        own = s[i]
        ranks[i] = 1 + sum(1 for j in ids if j != i and (s[j] > own or (s[j] == own and j < i)))
    return va, vt, ranks, len(vocab)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_tfidf_matches_brute_force(spark, data_root, scale):
    root = os.path.join(data_root, scale)
    papers = [r.asDict() for r in curation.curated_latest(spark, root).select("id", "title", "abstract").collect()]
    va, vt, ranks, terms = brute_force(papers)
    got = {(r["id"], r["field"], r["term"]): r["weight"]
           for r in evaluation.tfidf_vectors(spark, root).collect()}
    want = {(i, "abstract", t): w for i, v in va.items() for t, w in v.items()}
    want.update({(i, "title", t): w for i, v in vt.items() for t, w in v.items()})
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
    row = evaluation.tfidf_retrieval_scores(spark, root).first()
    assert row["terms"] == terms
    assert row["queries"] == len(papers)
    mrr = sum(1 / r for r in ranks.values()) / len(ranks)
    assert abs(row["mrr"] - mrr) < 1e-9
    assert abs(row["recall_10"] - sum(r <= 10 for r in ranks.values()) / len(ranks)) < 1e-9
