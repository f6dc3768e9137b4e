"""Approximate search against a brute-force search over small built vectors, and its recall on stored vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from paperlake.operators import ann as ANN
from paperlake.operators import knn as KNN


def clustered(rng, n, dim, centres, noise):
    labels = rng.integers(0, len(centres), n)
    x = centres[labels] + noise * rng.standard_normal((n, dim))
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def brute_force(queries, index, k):
    """Top k per query by rounded double dot product, ties by id."""
    out = {}
    for qid, qv in queries:
        scored = sorted(((round(float(np.dot(qv, xv)), 6), xid) for xid, xv in index), key=lambda t: (-t[0], t[1]))
        out[qid] = [(xid, s) for s, xid in scored[:k]]
    return out


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(7)
    dim = 16
    centres = rng.standard_normal((6, dim))
    xs = clustered(rng, 400, dim, centres, 0.6).astype(np.float32)
    qs = clustered(rng, 60, dim, centres, 0.6).astype(np.float32)
    index = [(f"p{i:04d}", xs[i].astype(np.float64)) for i in range(len(xs))]
    # Odd rows: an exact copy of another vector under a new id (a score tie), and a null vector.
    index.append(("p9999", index[3][1]))
    queries = [(f"q{i:03d}", qs[i].astype(np.float64)) for i in range(len(qs))]
    rows_x = [(i, [float(v) for v in vec]) for i, vec in index] + [("pnull", None)]
    rows_q = [(i, [float(v) for v in vec]) for i, vec in queries] + [("qnull", None)]
    schema_x = "id string, embedding array<float>"
    schema_q = "query_id string, embedding array<float>"
    dfx = spark.createDataFrame(rows_x, schema_x)
    dfq = spark.createDataFrame(rows_q, schema_q)
    # Vectors as Spark stores them (float32), so the brute force sees the same numbers.
    index32 = [(i, np.asarray(np.float32(v), dtype=np.float64)) for i, v in index]
    queries32 = [(i, np.asarray(np.float32(v), dtype=np.float64)) for i, v in queries]
    return dfq, dfx, queries32, index32


def as_lists(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["id"], r["score"]))
    return out


def test_probing_every_cell_is_exact(spark, vectors):
    dfq, dfx, queries, index = vectors
    got = as_lists(ANN.ann_join(dfq, dfx, 5, num_candidates=10 ** 9, n_cells=7))
    want = brute_force(queries, index, 5)
    assert got == want


def test_recall_within_budget_and_exact_scores(spark, vectors):
    dfq, dfx, queries, index = vectors
    k = 5
    got = as_lists(ANN.ann_join(dfq, dfx, k, num_candidates=100))
    want = brute_force(queries, index, k)
    exact_score = {(q, x): round(float(np.dot(qv, xv)), 6) for q, qv in queries for x, xv in index}
    recall = []
    for qid, rows in want.items():
        returned = got.get(qid, [])
        assert len({x for x, _ in returned}) == len(returned) <= k
        for x, s in returned:
            assert s == exact_score[(qid, x)]
        recall.append(len({x for x, _ in rows} & {x for x, _ in returned}) / len(rows))
    assert np.mean(recall) >= 0.9
    assert "qnull" not in got


def test_hot_cell_is_split_into_blocks(spark, vectors):
    dfq, dfx, queries, index = vectors
    # One cell holding every row, cut into many small blocks, still gives the exact answer.
    got = as_lists(ANN.ann_join(dfq, dfx, 3, n_cells=1, query_block_rows=7, index_block_rows=50))
    assert got == brute_force(queries, index, 3)


def test_recall_measure(spark):
    exact = spark.createDataFrame([("a", 1, "x", 1.0), ("a", 2, "y", 0.5), ("b", 1, "x", 0.9)],
                                  "query_id string, rank int, id string, score double")
    approx = spark.createDataFrame([("a", 1, "x", 1.0), ("b", 1, "z", 0.8)],
                                   "query_id string, rank int, id string, score double")
    row = ANN.recall_at_k(approx, exact).first()
    assert row["queries"] == 2 and row["recall"] == pytest.approx(0.25)


def test_chunked_scoring_is_exact(spark, vectors, monkeypatch):
    from paperlake.operators import knn as KNN

    dfq, dfx, queries, index = vectors
    # Score a few query rows at a time, so every task works through many chunks.
    monkeypatch.setattr(ANN, "SCORE_CHUNK_ROWS", 7)
    monkeypatch.setattr(KNN, "SCORE_CHUNK_ROWS", 7)
    want = brute_force(queries, index, 4)
    assert as_lists(ANN.ann_join(dfq, dfx, 4, num_candidates=10 ** 9, n_cells=3)) == want
    assert as_lists(KNN.knn_join(dfq, dfx, 4)) == as_lists(KNN.knn_join(dfq, dfx, 4, in_place_rows=0)) == want


def test_recall_on_stored_vectors(spark, data_root):
    import os

    from paperlake.operators.knn import knn_join
    from paperlake.plans import evaluation as EV

    root = os.path.join(data_root, "sf0.1")
    abstracts = EV.abstract_vectors(spark, root)
    titles = EV.materialize(spark, EV.latest_paper_vectors(spark, root).filter("field = 'title'")
                            .select(F.col("id").alias("query_id"), "embedding"))
    exact = knn_join(titles, abstracts, 10)
    approx = EV.approximate_search(spark, root)
    assert ANN.recall_at_k(approx, exact).first()["recall"] >= 0.9


def test_budgeted_answers_search_bounded_questions_exactly(spark, data_root):
    import os

    from paperlake.plans import answers

    root = os.path.join(data_root, "odd")
    exact = answers.answer_prompts(spark, root).select("query_id", "source_ids")
    full = answers.answer_prompts(spark, root, num_candidates=10 ** 9).select("query_id", "source_ids")
    assert sorted(exact.collect()) == sorted(full.collect())


def test_empty_query_sides_give_empty_results(spark, vectors):
    import datetime as dt

    from paperlake.operators import search as S
    from paperlake.operators.knn import knn_join

    _, dfx, _, _ = vectors
    none = spark.createDataFrame([], "query_id string, embedding array<float>")
    assert knn_join(none, dfx, 3).count() == 0
    assert ANN.ann_join(none, dfx, 3, num_candidates=50).count() == 0
    index = dfx.filter("embedding is not null").withColumn("submitted", F.lit(dt.date(2024, 1, 1))) \
        .withColumn("year", F.lit(2024))
    q = spark.createDataFrame([("q1", [1.0] + [0.0] * 15)], "query_id string, embedding array<float>")
    all_bounded = q.withColumn("since", F.lit(dt.date(2023, 1, 1)))
    none_bounded = q.withColumn("since", F.lit(None).cast("date"))
    assert S.semantic_search(all_bounded, index, 3, since_col="since").count() == 3
    assert S.semantic_search(none_bounded, index, 3, since_col="since").count() == 3


def test_exact_search_ignores_partitioning(spark, vectors):
    from paperlake.operators.knn import knn_join

    dfq, dfx, _, _ = vectors
    blocks = {"query_block_rows": 16, "index_block_rows": 64, "in_place_rows": 0}
    one = as_lists(knn_join(dfq.repartition(1), dfx.repartition(1), 4, **blocks))
    many = as_lists(knn_join(dfq.repartition(7), dfx.repartition(5), 4, **blocks))
    in_place = as_lists(knn_join(dfq.repartition(7), dfx.repartition(5), 4))
    assert one == many == in_place


def test_two_levels_of_cells(spark, vectors):
    dfq, dfx, queries, index = vectors
    # With room for all rows, the answer is exact; with a budget, most of it is found.
    assert as_lists(ANN.ann_join(dfq, dfx, 5, num_candidates=10 ** 9, n_cells=30, flat_cells=8)) == brute_force(queries, index, 5)
    got, want = as_lists(ANN.ann_join(dfq, dfx, 5, num_candidates=100, n_cells=30, flat_cells=8)), brute_force(queries, index, 5)
    assert np.mean([len({x for x, _ in want[q]} & {x for x, _ in got[q]}) / 5 for q in want]) >= 0.9


def test_recall_of_two_levels_on_stored_vectors(spark, data_root):
    from paperlake.operators.knn import knn_join
    from paperlake.plans import evaluation as EV

    root = f"{data_root}/sf0.1"
    abstracts = EV.abstract_vectors(spark, root)
    titles = EV.materialize(spark, EV.latest_paper_vectors(spark, root).filter("field = 'title'").select(F.col("id").alias("query_id"), "embedding"))
    found = ANN.ann_join(titles, abstracts, 10, num_candidates=300, flat_cells=2)
    assert ANN.recall_at_k(found, knn_join(titles, abstracts, 10)).first()["recall"] >= 0.9


def test_cells_grow_slower_than_the_index_and_neighbours_within_one_group_are_found(spark):
    # Made-up vectors of one dense group, whose neighbours small cells would cut apart.
    assert ANN.default_cells(400_000, 200) <= 2 * ANN.default_cells(100_000, 200) < 100
    rows = spark.range(3000).selectExpr("id", "transform(sequence(1, 24), i -> cast(if(i = 1, 2, 0) + pmod(xxhash64(id, i), 2001) / 1000 - 1 as float)) embedding")
    rows = rows.localCheckpoint()
    queries = rows.where("id % 10 = 0").withColumnRenamed("id", "query_id")
    found = ANN.recall_at_k(ANN.ann_join(queries, rows, 10), KNN.knn_join(queries, rows, 10)).first()
    assert found["queries"] == 300 and found["recall"] > 0.7


def test_vectors_of_questions_are_not_sent_to_every_task(spark, vectors):
    def nodes(node):
        yield node
        for i in range(node.children().size()):
            yield from nodes(node.children().apply(i))

    dfq, dfx, _, _ = vectors
    plan = ANN.ann_join(dfq.localCheckpoint(), dfx, 4, n_cells=3)._jdf.queryExecution().executedPlan().initialPlan()
    sent = [node.output().toString() for node in nodes(plan) if node.nodeName() == "BroadcastExchange"]
    assert sent and not [columns for columns in sent if "embedding" in columns or "_xv" in columns]
