"""The encoder comparison agrees with the single-model evaluation jobs on the same papers."""

import os

import pytest

from paperlake.functions.encoders import HashingEncoder
from paperlake.plans import evaluation as EV


@pytest.fixture(scope="module")
def table(spark, data_root):
    root = os.path.join(data_root, "odd")
    return root, {r["model"]: r for r in EV.compare_encoders(spark, root, encoders=[HashingEncoder(32)],
                                                              restarts=2).collect()}


def test_one_row_per_model(table):
    _, rows = table
    assert sorted(rows) == ["given", "hashing", "tfidf"]
    assert rows["hashing"]["dim"] == 32 and rows["given"]["time_s"] == 0.0
    for r in rows.values():
        assert 0.0 <= r["recall_1"] <= r["mrr"] <= 1.0
        assert r["recall_1"] <= r["recall_10"] <= 1.0
        assert 0.0 <= r["overlap"] <= 1.0
        assert r["v_measure"] == r["nmi"]


def test_given_row_matches_single_jobs(spark, table):
    root, rows = table
    given = rows["given"]
    # Every id of the odd tables with an abstract vector also has a title vector,
    # so the comparison papers are the papers the single jobs score.
    metrics = EV.retrieval_metrics(spark, root).first()
    overlap = EV.neighbour_category_overlap(spark, root).first()
    for m in ("mrr", "recall_1", "recall_10", "ndcg_10"):
        assert given[m] == pytest.approx(metrics[m])
    assert given["overlap"] == pytest.approx(overlap["overlap"])
    assert given["dim"] == 384


def test_tfidf_dim_is_vocabulary(spark, table):
    root, rows = table
    papers = EV.comparison_papers(spark, root)
    _, vocab, _ = EV._tfidf(spark, papers.select("id", "title", "abstract"))
    assert rows["tfidf"]["dim"] == vocab.count()
