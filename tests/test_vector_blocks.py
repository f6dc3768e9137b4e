"""Blocks of vectors that are compared with each other, on made-up vectors."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from paperlake.functions.vectors import round6
from paperlake.operators import knn as KNN


def block(vectors, names, **more):
    return KNN._in_order(pd.DataFrame({"id": names, "vec": list(vectors), **more}))


@pytest.fixture(scope="module")
def sides():
    random = np.random.default_rng(5)
    unit = lambda x: (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)
    index = unit(random.normal(size=(9000, 32)))
    index[100:400] = index[50]  # copies tie
    return np.concatenate([index[:60], unit(random.normal(size=(1940, 32)))]), index


def test_best_rows_are_exact_in_little_memory(sides):
    queries, index = sides
    names = np.array([f"p{i:05d}" for i in range(len(index))], object)
    asked, rows = block(queries, names[:len(queries)]), block(index, names)
    tracemalloc.start()
    of_query, of_index, scores = KNN.best_of_block(asked, rows, 5, exclude_self=True)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6
    exact = round6(queries.astype(float) @ index.T.astype(float))
    np.fill_diagonal(exact, -np.inf)
    best = np.argsort(-exact, axis=1, kind="stable")[:, :5]
    assert of_query.tolist() == np.repeat(np.arange(len(queries)), 5).tolist()
    assert of_index.tolist() == best.ravel().tolist()
    assert np.allclose(scores, np.take_along_axis(exact, best, 1).ravel(), atol=1e-9)


def test_rows_ahead_are_counted_exactly(sides):
    queries, index = sides
    exact = round6(queries.astype(float) @ index.T.astype(float))
    own = np.arange(len(queries)) * 4
    score = exact[np.arange(len(queries)), own]
    found = KNN.rows_ahead(block(queries, np.arange(len(queries)), target=own, own_score=score), block(index, np.arange(len(index))))
    ahead = (exact > score[:, None]) | ((exact == score[:, None]) & (np.arange(len(index))[None, :] < own[:, None]))
    assert found.tolist() == ahead.sum(axis=1).tolist()


def test_many_queries_meet_stored_blocks_without_a_shuffle(spark):
    rows = spark.range(50).selectExpr("cast(id as string) id", "array(cast(sin(id) as float), cast(cos(id) as float)) embedding")
    found = KNN.knn_join(rows, rows, 2, query_id="id", out_index="other", in_place_rows=0, query_block_rows=20, index_block_rows=10)
    plan = found._jdf.queryExecution().toString()
    assert "CartesianProduct" in plan and "CoGroup" not in plan and found.count() == 100


def test_a_search_with_bounds_scores_only_rows_within_them_and_passes_on_only_better_ones(sides):
    queries, index = sides
    scored = []

    class Counted(KNN.Block):
        def rough_scores(self, index, order=None):
            scores = super().rough_scores(index, order)
            return lambda part, most: scored.append(len(self.rough[part]) * most) or scores(part, most)

    names, days, bounds = np.arange(len(index)), np.arange(len(index)) % 1000, np.arange(len(queries)) % 1000 + 0.5
    days, bounds = days.astype(float), bounds.copy()
    days[7], bounds[3] = np.nan, np.nan
    asked = KNN._in_order(pd.DataFrame({"id": names[:len(queries)], "vec": list(queries), "day": bounds}), Counted)
    find, rows = KNN.best_search(3, bounded=True)(asked), block(index, names, day=days)
    first, again = find(rows).to_pandas(), find(block(-index[:500], names[:500], day=days[:500])).to_pandas()
    exact = round6(queries.astype(float) @ index.T.astype(float))
    exact[~(days[None, :] >= bounds[:, None]) & ~np.isnan(bounds)[:, None]] = -np.inf
    best = np.argsort(-exact, axis=1, kind="stable")[:, :3]
    assert first["_x"].tolist() == [i for row, places in zip(exact, best) for i in places if row[i] > -np.inf]
    assert scored[0] and sum(scored[:len(scored) // 2]) < 0.7 * exact.size
    assert len(again) < len(queries)
