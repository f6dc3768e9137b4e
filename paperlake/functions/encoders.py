"""Text encoders and the Arrow-batched embedding step.

An encoder is any picklable object with ``dim`` and ``encode(list[str]) ->
numpy.ndarray`` returning unit-length rows. :class:`HashingEncoder` is a
deterministic stand-in for a sentence model: it tests the data flow, not
semantic quality. A real model is passed in the same way.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, FloatType

_TOKEN_RE = re.compile(r"\w+", re.UNICODE)


class HashingEncoder:
    """Signed feature hashing of lower-cased word tokens, L2-normalised.

    A token's bucket is the first 8 hex digits of its MD5 modulo ``dim``; its
    sign is the parity of the next 8 digits. Empty text gives the zero vector.
    """

    name = "hashing"

    def __init__(self, dim: int = 64):
        self.dim = dim

    def _token_slot(self, token: str) -> tuple[int, float]:
        digest = hashlib.md5(token.encode("utf-8")).hexdigest()
        return int(digest[:8], 16) % self.dim, (1.0 if int(digest[8:16], 16) % 2 == 0 else -1.0)

    def encode(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float64)
        cache: dict[str, tuple[int, float]] = {}
        for row, text in enumerate(texts):
            for token in _TOKEN_RE.findall((text or "").lower()):
                slot = cache.get(token)
                if slot is None:
                    slot = cache[token] = self._token_slot(token)
                out[row, slot[0]] += slot[1]
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        np.divide(out, norms, out=out, where=norms > 0)
        return out.astype(np.float32)


def embed(text_col, encoder, batch_size: int = 64) -> Column:
    """Encoder output for a text column as ``array<float>``, in Arrow batches.

    The encoder is shipped to the Python workers with the function; the batch
    size bounds how many texts one ``encode`` call sees.
    """

    @pandas_udf(ArrayType(FloatType()))
    def _embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = texts.fillna("").tolist()
            parts = [encoder.encode(values[i:i + batch_size]) for i in range(0, len(values), batch_size)]
            matrix = np.vstack(parts) if parts else np.zeros((0, encoder.dim), dtype=np.float32)
            yield pd.Series(list(matrix))

    return _embed(F.col(text_col) if isinstance(text_col, str) else text_col)
