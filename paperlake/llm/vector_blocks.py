"""Nearest vectors by largest inner product, as a join of vector blocks.

Queries and candidates are dealt into blocks, and each pair of blocks is one task. The task first multiplies 8-bit copies of the
vectors, tile by tile. Rounding moves an inner product by at most a bound that follows from the lengths of the rounding
errors, so a candidate whose upper bound lies below the k-th best lower bound is out. The rest are computed again in double
precision from the original vectors, and the best of all blocks are merged by heaps. The result is exact.
"""

from __future__ import annotations

import heapq
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
_TILE = 1024
_PAIRS = 1 << 18


class Rounded:
    """Vectors as whole numbers from -127 to 127 times a scale for each, with the lengths that bound the rounding error.

    The whole numbers are held as floats wide enough to sum their products exactly, as matrix products are fastest on them.
    """

    def __init__(self, vectors: np.ndarray):
        exact = vectors.astype(np.float64)
        self.scale = np.abs(exact).max(axis=1) / 127
        whole = np.rint(exact / self.scale[:, None]).astype(np.int8)
        self.whole = whole.astype(np.float32 if vectors.shape[1] * 127 * 127 < 1 << 24 else np.float64)
        back = whole * self.scale[:, None]
        self.error = np.linalg.norm(exact - back, axis=1)
        self.length = np.linalg.norm(exact, axis=1)
        self.rounded_length = np.linalg.norm(back, axis=1)


def block_best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its k best vectors of the block: (row of the query, id, inner product), best first, ties to the smaller id."""
    left, exact = Rounded(queries), queries.astype(np.float64)
    best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    least = np.full(len(queries), -np.inf)
    for first in range(0, len(vectors), _TILE):
        tile = vectors[first:first + _TILE]
        own, right, wide = ids[first:first + _TILE], Rounded(tile), tile.astype(np.float64)
        near = (left.whole @ right.whole.T) * left.scale[:, None] * right.scale
        # A hair more than the bound covers the rounding of these sums themselves.
        bound = (left.error[:, None] * right.rounded_length + left.length[:, None] * right.error) * (1 + 1e-6) + 1e-12 * left.length[:, None] * right.length
        other = query_ids[:, None] != own
        if tile.shape[0] > k:
            low = np.where(other, near - bound, -np.inf)
            least = np.maximum(least, np.partition(low, -k, axis=1)[:, -k])
        row, column = np.nonzero(other & (near + bound >= least[:, None]))
        for start in range(0, len(row), _PAIRS):
            r, c = row[start:start + _PAIRS], column[start:start + _PAIRS]
            score = np.einsum("ij,ij->i", exact[r], wide[c])
            use = score >= least[r]
            r, i, s = (np.concatenate(x) for x in zip(best, (r[use], own[c[use]], score[use])))
            order = np.lexsort((i, -s, r))
            r, i, s = r[order], i[order], s[order]
            begins = np.searchsorted(r, np.arange(len(queries) + 1))
            top = np.arange(len(r)) - begins[r] < k
            best = r[top], i[top], s[top]
            full = np.flatnonzero(np.diff(begins) >= k)
            least[full] = np.maximum(least[full], s[begins[full] + k - 1])
    return best


def usable(vector: Column) -> Column:
    """True for a vector of finite components, not all of them zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(table: pa.Table) -> np.ndarray:
    rows = table["vector"].combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def nearest_vectors(queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k candidates with the largest inner product for each query.

    Both inputs have vec_id and embedding; other columns are ignored. A query's own vec_id is no candidate for it. Rows with a null
    vec_id, and vectors that are null, empty, zero or not finite, take no part; vectors of different lengths never meet.
    A query id that comes twice is answered once, with the smaller vector; repeated candidates count as often as they come.
    Fewer candidates than k give fewer rows, none give none.
    """
    clean = lambda rows: rows.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")).where(F.col("id").isNotNull() & usable(F.col("vector")))
    asked = clean(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    rows = clean(candidates)
    across, down = (max(1, -(-x.count() // block_rows)) for x in (asked, rows))

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    length = F.size("vector").alias("length")
    left = asked.select("id", "vector", length, F.pmod(F.xxhash64("id"), F.lit(across)).cast("int").alias("across"), every(down).alias("down"))
    right = rows.select("id", "vector", length, F.pmod(F.monotonically_increasing_id(), F.lit(down)).cast("int").alias("down")).withColumn("across", every(across))

    def search(asked: pa.Table, rows: pa.Table) -> pa.Table:
        if not asked.num_rows or not rows.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "best": pa.array([], pa.list_(pa.struct([("score", pa.float64()), ("vec_id", pa.int64())])))})
        names = asked["id"].to_numpy()
        row, ids, score = block_best(names, _matrix(asked), rows["id"].to_numpy(), _matrix(rows), k)
        begins = np.searchsorted(row, np.arange(len(names) + 1))
        pairs = pa.StructArray.from_arrays([pa.array(score), pa.array(ids)], ["score", "vec_id"])
        return pa.table({"query_id": names, "best": pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pairs)})

    @F.arrow_udf("array<struct<score: double, vec_id: bigint>>")
    def merged(lists: pa.Array) -> pa.Array:
        order = lambda x: (-x["score"], x["vec_id"])
        return pa.array([list(islice(heapq.merge(*blocks, key=order), k)) for blocks in lists.to_pylist()], pa.list_(pa.struct([("score", pa.float64()), ("vec_id", pa.int64())])))

    keys = ["length", "across", "down"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, best array<struct<score: double, vec_id: bigint>>")
    best = found.groupBy("query_id").agg(F.collect_list("best").alias("lists")).select("query_id", F.posexplode(merged("lists")).alias("place", "hit"))
    return best.select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score")
