"""Whitening against NumPy's own eigenvalues, and its exact sums against Python integers."""

import numpy as np
import pytest

from paperlake.llm.whitening import leading_components, whiten


def matrices():
    random = np.random.default_rng(5)
    turned, _ = np.linalg.qr(random.normal(size=(40, 40)))
    yield "spread", turned @ np.diag(np.arange(1.0, 41)) @ turned.T
    yield "equal values", turned @ np.diag([9.0] * 5 + [4.0] * 20 + [0.0] * 15) @ turned.T
    yield "close values", turned @ np.diag(1 + 1e-9 * np.arange(40)) @ turned.T
    yield "diagonal", np.diag([3.0, 1.0, 3.0, 2.0])
    yield "unit", np.eye(6)
    yield "zero", np.zeros((3, 3))
    yield "one", np.array([[2.5]])
    yield "blocks", np.kron(np.eye(3), np.array([[2.0, 1.0], [1.0, 2.0]]))


@pytest.mark.parametrize("name, matrix", list(matrices()))
def test_leading_components(name, matrix):
    values, vectors = leading_components(matrix, 16)
    size = max(np.abs(matrix).max(), 1)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:16], atol=1e-13 * size * len(matrix))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13 * size * len(matrix))


def test_whitened_vectors(spark):
    random = np.random.default_rng(6)
    vectors = (random.normal(size=(400, 6)) * [1, 2, 3, 1, 1, 0]).astype(np.float32)
    vectors[100:300] = vectors[0]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(5, vectors[7].tolist(), 1), (None, vectors[8].tolist(), 1)]
    odd = [(900, None, 1), (901, [None] * 6, 1), (902, [float("nan")] + [0.0] * 5, 1), (903, [float("inf")] * 6, 1), (904, [], 1), (905, [1.0], 1), (906, [3e38] * 6, 1)]
    found = whiten(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, n int").repartition(4)).collect()
    # The last entry never varies, so there are five components.
    assert len(found) == 5 * len(rows) and {row.component for row in found} == {1, 2, 3, 4, 5}
    x = np.floor(vectors.astype(np.float64) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, components = np.linalg.eigh(np.cov(fit.T, bias=True))
    for row in found:
        assert row.n == n and row.identity_error < 1e-9
        assert row.explained == pytest.approx(values[-row.component] / values.sum(), rel=1e-9)
        if row.vec_id not in (None, 5):
            assert row.deviation == sum((n * int(a) - int(s))**2 for a, s in zip(x[row.vec_id], sums))
            assert abs(row.whitened) == pytest.approx(abs((x[row.vec_id] - sums / n) @ components[:, -row.component]) / values[-row.component]**0.5, abs=1e-6)


def test_nothing_to_whiten(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whiten(spark.createDataFrame(rows, schema)).count() == 0
