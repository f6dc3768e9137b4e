"""NumPy kernels used inside Spark tasks for vector scoring."""

from __future__ import annotations

import numpy as np
import pandas as pd


def round6(a: np.ndarray) -> np.ndarray:
    """Round to 6 decimals, halves away from zero (as SQL ROUND does on doubles)."""
    return np.sign(a) * np.floor(np.abs(a) * 1e6 + 0.5) / 1e6


def stack(vectors, dim: int | None = None) -> np.ndarray:
    """A column of float arrays as a float64 matrix (scores are computed in double)."""
    values = list(vectors)
    if not values:
        return np.zeros((0, dim or 0), dtype=np.float64)
    return np.vstack([np.asarray(v, dtype=np.float64) for v in values])


def top_k_rows(scores: np.ndarray, k: int) -> list[np.ndarray]:
    """Per row, column indices of the k best scores, ordered by score desc then column.

    Columns must already be in id order, so the column index breaks ties by
    id. Entries equal to -inf are not eligible.
    """
    out = []
    n_cols = scores.shape[1]
    if n_cols == 0:
        return [np.zeros(0, dtype=np.int64) for _ in range(scores.shape[0])]
    kk = min(k, n_cols)
    kth = np.partition(scores, n_cols - kk, axis=1)[:, n_cols - kk]
    for r in range(scores.shape[0]):
        row = scores[r]
        cand = np.nonzero((row >= kth[r]) & np.isfinite(row))[0]
        order = np.lexsort((cand, -row[cand]))[:kk]
        out.append(cand[order])
    return out


_EMPTY_DTYPES = {"string": object, "bigint": "int64", "int": "int32", "double": "float64", "float": "float32"}


def empty_frame(schema) -> pd.DataFrame:
    """A zero-row pandas frame whose columns have the dtypes of a Spark struct schema,
    for kernels that have nothing to return for a group."""
    return pd.DataFrame({f.name: pd.Series([], dtype=_EMPTY_DTYPES.get(f.dataType.simpleString(), object))
                         for f in schema.fields})
