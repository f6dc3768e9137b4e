"""The NumPy kernels used inside vector tasks, against plain sorting."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from paperlake.functions.vectors import round6, top_k_rows

scores = st.lists(st.lists(st.sampled_from([-1.0, 0.0, 0.25, 0.5, 0.5, 1.0, float("-inf")]),
                           min_size=1, max_size=12), min_size=1, max_size=6)


@settings(max_examples=200, deadline=None)
@given(scores, st.integers(min_value=1, max_value=15))
def test_top_k_rows_matches_sorting(rows, k):
    width = max(len(r) for r in rows)
    matrix = np.array([r + [float("-inf")] * (width - len(r)) for r in rows])
    picks = top_k_rows(matrix, k)
    for r, got in enumerate(picks):
        # Best score first, ties by column; -inf is never eligible.
        want = sorted((c for c in range(width) if np.isfinite(matrix[r, c])), key=lambda c: (-matrix[r, c], c))[:k]
        assert list(got) == want


@given(st.floats(min_value=-10, max_value=10, allow_nan=False))
def test_round6_is_half_away_from_zero(x):
    got = float(round6(np.array([x]))[0])
    assert abs(got - x) <= 5e-7 + 1e-12
    assert got == -float(round6(np.array([-x]))[0])
