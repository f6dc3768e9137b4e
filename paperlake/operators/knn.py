"""Exact k-nearest-neighbour joins by blocked matrix products.

A few queries are sent to the partitions of the index, which never moves.

For more queries, both sides are packed into hash blocks of bounded size, once each, and every query block
meets every index block in a join that reads the stored blocks and shuffles none. A task holds one pair of
blocks at a time and goes through several index blocks for the same queries. It finds the rows that may be
among the best with a matrix product in single precision, scores only those in double precision, and passes on
those that the index blocks before did not already beat. A final ``row_number`` window merges these lists;
vectors never reach it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from paperlake.functions.vectors import round6, stack
from paperlake.session import checkpointed

# Query rows scored at once inside a task of the approximate search.
SCORE_CHUNK_ROWS = 1024
# Scores that a task holds at a time: 8 MB in single precision, which stay in the cache.
SCORES_HELD = 1 << 21
# Pairs of vectors that are scored in double precision at a time.
EXACT_PAIRS = 4096
# Tasks that many blocks are dealt to at least.
PAIR_TASKS = 512
# Up to this many query rows are sent to the index instead of meeting it in blocks.
IN_PLACE_ROWS = 2048


def block_count(df: DataFrame, rows_per_block: int) -> int:
    return max(1, math.ceil(df.count() / rows_per_block))


class Block:
    """Rows of one side (id, vector and maybe more) in the order of their ids."""

    # Whether a rough score of 0 is exact, as for vectors that have no term in common.
    zero_is_exact = False

    def __init__(self, rows: pa.StructArray):
        self.ids = rows.field("id")
        self.rows = rows
        self.read()

    def read(self) -> None:
        vectors = self.rows.field("vec")
        self.exact = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(self), -1) if len(self) else np.zeros((0, 0))
        self.rough = self.exact.astype(np.float32, copy=False)
        self.longest = float(np.sqrt(np.einsum("ij,ij->i", self.rough, self.rough).max(initial=0.0)))
        self.width = self.rough.shape[1]

    def rough_scores(self, index: Block, order: np.ndarray | None = None) -> Callable[[slice | np.ndarray, int], np.ndarray]:
        """A function that scores some of these rows against the first rows of the index, taken in ``order``, in single precision."""
        columns = index.rough.T if order is None else index.rough[order].T
        return lambda part, most: self.rough[part] @ columns[:, :most]

    def exact_scores(self, index: Block, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", self.exact[rows].astype(np.float64), index.exact[columns].astype(np.float64))

    def numbers(self, name: str) -> np.ndarray:
        return self.rows.field(name).to_numpy(zero_copy_only=False).astype(np.float64)

    def __len__(self) -> int:
        return len(self.ids)


def _slack(queries: Block, index: Block) -> float:
    """More than a rough score differs from the exact one, which is rounded to 6 decimals."""
    return 2e-6 + (queries.width + 8) * 1.2e-7 * queries.longest * index.longest


def _exact_scores(queries: Block, index: Block, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    scores = np.empty(len(rows))
    for start in range(0, len(rows), EXACT_PAIRS):
        part = slice(start, start + EXACT_PAIRS)
        scores[part] = queries.exact_scores(index, rows[part], columns[part])
    return round6(scores)


def _same_ids(queries: Block, index: Block) -> tuple[np.ndarray, np.ndarray]:
    """For each query the first and last place of its own id in the index, which are equal if it isn't there."""
    codes = pd.factorize(np.concatenate([index.ids.to_numpy(zero_copy_only=False), queries.ids.to_numpy(zero_copy_only=False)]), use_na_sentinel=False)[0]
    # Codes rise with the index, whose ids are in order.
    own, asked = codes[:len(index)], codes[len(index):]
    return np.searchsorted(own, asked), np.searchsorted(own, asked, "right")


def _least_of_best(rough: np.ndarray, k: int) -> np.ndarray:
    """For each row a score that k others reach: the k-th best of the best of disjoint groups."""
    width = max(1, rough.shape[1] // (16 * k))
    groups = rough.shape[1] // width
    if groups < k:
        return np.full(len(rough), -np.inf, np.float32)
    best = rough[:, :width * groups].reshape(len(rough), width, groups).max(axis=1)
    return np.partition(best, groups - k, axis=1)[:, groups - k]


def best_of_block(queries: Block, index: Block, k: int, exclude_self: bool = False, bounded: bool = False,
                  least: np.ndarray | None = None, chunk_rows: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, index row, score) of the k best index rows of each query, ties to the smaller id.

    Rows that score less than ``least`` of their query are left out. ``chunk_rows`` queries are scored at a time.
    """
    slack = np.float32(_slack(queries, index) * 2)
    first, last = _same_ids(queries, index) if exclude_self else (None, None)
    turns, order, eligible = np.arange(len(queries)), None, np.full(len(queries), len(index))
    if bounded:
        # From the latest day on, the rows that a query may find come first. Queries without a bound may find all, and others none without a day.
        days, bounds = np.nan_to_num(index.numbers("day"), nan=-np.inf), np.nan_to_num(queries.numbers("day"), nan=-np.inf)
        order, turns = np.argsort(-days, kind="stable"), np.argsort(-bounds, kind="stable")
        eligible = np.searchsorted(-days[order], -bounds, "right")
    places = np.arange(len(index)) if order is None else np.argsort(order)
    scores_of = queries.rough_scores(index, order) if bounded else queries.rough_scores(index)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    step = chunk_rows or max(1, SCORES_HELD // max(1, len(index)))
    for start in range(0, len(queries), step):
        asked = turns[start:start + step]
        most = int(eligible[asked].max())
        if not most:
            continue
        rough = scores_of(asked if bounded else slice(start, start + step), most)
        if bounded:
            fewest = int(eligible[asked].min())
            rough[:, fewest:][np.arange(fewest, most)[None, :] >= eligible[asked, None]] = -np.inf
        if exclude_self:
            for row in np.flatnonzero(last[asked] > first[asked]):
                own = places[first[asked[row]]:last[asked[row]]]
                rough[row, own[own < most]] = -np.inf
        lowest = np.full(len(asked), np.finfo(np.float32).min) if least is None else np.maximum(least[asked].astype(np.float32) - slack, np.finfo(np.float32).min)
        able = rough >= lowest[:, None]
        if np.count_nonzero(able) > 4 * k * len(asked):
            able = rough >= np.maximum(lowest, _least_of_best(rough, k) - slack)[:, None]
        rows, columns = np.divmod(np.flatnonzero(able), most)
        rows, columns = asked[rows], columns if order is None else order[columns]
        scores = _exact_scores(queries, index, rows, columns)
        best = np.lexsort((columns, -scores, rows))
        if least is not None:
            best = best[scores[best] >= least[rows[best]]]
        # The place of a pair among those of its query is its distance from the first.
        best = best[np.arange(len(best)) - np.searchsorted(rows[best], rows[best]) < k]
        found.append((rows[best], columns[best], scores[best]))
    rows, columns, scores = (np.concatenate(part) for part in zip(*found))
    by_query = np.argsort(rows, kind="stable")
    return rows[by_query], columns[by_query], scores[by_query]


def rows_ahead(queries: Block, index: Block) -> np.ndarray:
    """How many index rows each query ranks ahead of its ``target``, to which it gives ``own_score``."""
    counts = np.zeros(len(queries), np.int64)
    slack, own = _slack(queries, index), queries.numbers("own_score")
    names, targets = index.ids.to_numpy(zero_copy_only=False), queries.rows.field("target").to_numpy(zero_copy_only=False)
    place, after = np.searchsorted(names, targets), np.searchsorted(names, targets, "right")
    scores_of = queries.rough_scores(index)
    step = max(1, SCORES_HELD // max(1, len(index)))
    for start in range(0, len(queries), step):
        part = slice(start, start + step)
        rough = scores_of(part, len(index))
        above = rough > (own[part, None] + slack).astype(np.float32)
        near = (rough >= (own[part, None] - slack).astype(np.float32)) & ~above
        counts[part] = [np.count_nonzero(row) for row in above]
        if queries.zero_is_exact:
            for row in np.flatnonzero(own[part] <= slack):
                nothing = rough[row] == 0
                near[row] &= ~nothing
                counts[start + row] += np.count_nonzero(nothing[:place[start + row]]) if own[start + row] == 0 else 0
        rows, columns = np.divmod(np.flatnonzero(near), max(1, len(index)))
        rows += start
        scores = _exact_scores(queries, index, rows, columns)
        ahead = (scores > own[rows]) & ((columns < place[rows]) | (columns >= after[rows])) | (scores == own[rows]) & (columns < place[rows])
        counts += np.bincount(rows[ahead], minlength=len(counts))
    return counts


def _in_order(rows, block: type[Block] = Block) -> Block:
    found = pa.table(rows).combine_chunks().to_batches()[0].to_struct_array()
    return block(found.take(pc.sort_indices(found.field("id"))))


def _packed(side: DataFrame, blocks: int, partitions: int) -> DataFrame:
    """The rows of each block as one array in the order of their ids, stored."""
    dealt = side.withColumn("_block", F.pmod(F.xxhash64("id"), F.lit(blocks))).repartition(partitions, "_block")
    return checkpointed(dealt.groupBy("_block").agg(F.array_sort(F.collect_list(F.struct(*side.columns))).alias("rows")))


def meet(queries: DataFrame, index: DataFrame, search: Callable[[Block], Callable[[Block], pa.RecordBatch]], schema: str,
         query_block_rows: int, index_block_rows: int, in_place_rows: int, block: type[Block] = Block) -> DataFrame:
    """What is found for all queries in each part of the index; both have the columns ``id`` and those that ``block`` reads.

    ``search`` takes some queries and returns a function, which is called with one part of the index after another.
    """
    sent = queries.limit(in_place_rows + 1).toArrow() if in_place_rows else None
    if sent is not None and len(sent) <= in_place_rows:
        def look(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            find = search(_in_order(sent, block)) if len(sent) else None
            for part in parts:
                if len(part) and find:
                    yield find(_in_order(part, block))

        return index.mapInArrow(look, schema)

    def pairs(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = find = None
        for part in parts:
            for asked_no, asked, rows in zip(part.column(0).to_pylist(), part.column(1), part.column(2)):
                if asked_no != number:
                    number, find = asked_no, search(block(asked.values))
                yield find(block(rows.values))

    asked_blocks, blocks = block_count(queries, query_block_rows), block_count(index, index_block_rows)
    asked = _packed(queries, asked_blocks, asked_blocks).withColumnsRenamed({"rows": "asked", "_block": "number"})
    # Tasks take as many index blocks for the same queries as leave enough tasks.
    rows = _packed(index, blocks, min(blocks, math.ceil(PAIR_TASKS / asked_blocks))).select("rows")
    return asked.crossJoin(rows.hint("shuffle_replicate_nl")).mapInArrow(pairs, schema)


def best_search(k: int, exclude_self: bool = False, bounded: bool = False, chunk_rows: int | None = None) -> Callable[[Block], Callable[[Block], pa.RecordBatch]]:
    """For ``meet``: (_q, _x, score) of rows that are among the k best of a query as far as its search has come."""
    def search(asked: Block) -> Callable[[Block], pa.RecordBatch]:
        best = np.full((len(asked), k), -np.inf)

        def find(rows: Block) -> pa.RecordBatch:
            of_query, of_index, scores = best_of_block(asked, rows, k, exclude_self, bounded, best[:, 0], chunk_rows)
            new = np.full(best.shape, -np.inf)
            new[of_query, np.arange(len(of_query)) - np.searchsorted(of_query, of_query)] = scores
            best[:] = np.sort(np.concatenate([best, new], axis=1), axis=1)[:, k:]
            return pa.RecordBatch.from_arrays([asked.ids.take(pa.array(of_query)), rows.ids.take(pa.array(of_index)), pa.array(scores)], ["_q", "_x", "score"])

        return find

    return search


def ahead_search(asked: Block) -> Callable[[Block], pa.RecordBatch]:
    """For ``meet``: (_q, ahead) of each query in a part of the index."""
    return lambda rows: pa.RecordBatch.from_arrays([asked.ids, pa.array(rows_ahead(asked, rows))], ["_q", "ahead"])


def knn_join(queries: DataFrame, index: DataFrame, k: int, *, query_id: str = "query_id",
             query_vec: str = "embedding", index_id: str = "id", index_vec: str = "embedding",
             out_query: str | None = None, out_index: str = "id", exclude_self: bool = False,
             since_col: str | None = None, index_date_col: str | None = None,
             query_block_rows: int = 8192, index_block_rows: int = 8192,
             in_place_rows: int = IN_PLACE_ROWS) -> DataFrame:
    """For each query, its k best index rows: (query, rank, id, score).

    score is the dot product of the unit vectors in double, rounded to 6
    decimals; ranking is score descending, then id ascending. With
    ``exclude_self`` an index row with the query's own id is skipped. With
    ``since_col``, only index rows whose ``index_date_col`` is on or after the
    query's bound are eligible, before the cut to k; both may also be numbers. Up to ``in_place_rows``
    queries are searched for where the index lies.
    """
    out_query = out_query or query_id
    # Dates travel as day numbers, which hold any year; a null stays apart from every day.
    def day(df: DataFrame, name: str):
        number = F.col(name) if dict(df.dtypes)[name] in ("bigint", "int", "double") else F.unix_date(F.col(name).cast("date"))
        return number.cast("double").alias("day")

    q = queries.filter(F.col(query_vec).isNotNull()).select(
        F.col(query_id).alias("id"), F.col(query_vec).alias("vec"), *([day(queries, since_col)] if since_col else []))
    x = index.filter(F.col(index_vec).isNotNull()).select(
        F.col(index_id).alias("id"), F.col(index_vec).alias("vec"), *([day(index, index_date_col)] if index_date_col else []))

    schema = f"_q {q.schema['id'].dataType.simpleString()}, _x {x.schema['id'].dataType.simpleString()}, score double"
    partial = meet(q, x, best_search(k, exclude_self, bool(since_col)), schema, query_block_rows, index_block_rows, in_place_rows)
    w = Window.partitionBy("_q").orderBy(F.col("score").desc(), F.col("_x").asc())
    ranked = partial.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(F.col("_q").alias(out_query), F.col("rank").cast("int").alias("rank"),
                         F.col("_x").alias(out_index), "score")


def ranks_of_own(queries: DataFrame, index: DataFrame, own: DataFrame, *, key: str = "id", target: str = "id",
                 vec: str = "embedding", query_block_rows: int = 8192, index_block_rows: int = 8192,
                 in_place_rows: int = IN_PLACE_ROWS) -> DataFrame:
    """Untruncated rank of each query's own index row: (key, rank, score).

    ``target`` is the id of that row and ``own`` holds (key, own_score). rank =
    1 + index rows ahead of the own row (higher score, or equal score and
    smaller id); the own row never counts. Up to ``in_place_rows`` queries are
    sent to the index, where each partition counts for all of them; more meet
    it in blocks. The partial counts are summed.
    """
    q = queries.join(own.select(key, "own_score"), key).select(F.col(key).alias("id"), F.col(vec).alias("vec"), F.col(target).alias("target"), "own_score")
    x = index.select("id", F.col(vec).alias("vec"))

    partial = meet(q, x, ahead_search, f"_q {q.schema['id'].dataType.simpleString()}, ahead bigint", query_block_rows, index_block_rows, in_place_rows)
    counts = partial.groupBy("_q").agg(F.sum("ahead").alias("ahead"))
    return (counts.join(own.select(F.col(key).alias("_q"), "own_score"), "_q")
            .select(F.col("_q").alias(key), (F.col("ahead") + 1).cast("bigint").alias("rank"),
                    F.col("own_score").alias("score")))


def pair_scores(left: DataFrame, right: DataFrame, key: str = "id", vec: str = "embedding",
                out: str = "own_score") -> DataFrame:
    """Score of each key's own pair (left row and right row with the same key)."""
    from pyspark.sql.functions import pandas_udf

    @pandas_udf(DoubleType())
    def _dot(a: pd.Series, b: pd.Series) -> pd.Series:
        if len(a) == 0:
            return pd.Series([], dtype=np.float64)
        prod = np.einsum("ij,ij->i", stack(a), stack(b))
        return pd.Series(round6(prod))

    joined = left.select(key, F.col(vec).alias("_a")).join(right.select(key, F.col(vec).alias("_b")), key)
    return joined.select(key, _dot("_a", "_b").alias(out))
