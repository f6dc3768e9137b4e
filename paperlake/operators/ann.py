"""Approximate nearest-neighbour search over an inverted file of k-means cells.

The index vectors are clustered with MLlib k-means into cells, whose number grows with
the square root of the index. Each query ranks the cells by the distance of their centres and
probes them nearest first until the probed cells hold at least
``num_candidates`` index rows and as many as three cells on average. Only probed (query, cell) pairs are scored: roughly
at first, and exactly where a row may be among the best.

Scoring reuses the blocked layout of the exact join, per cell: a cell with
many members is cut into index blocks and a cell probed by many queries into
query blocks, so a hot cell spreads over many tasks instead of landing in
one. Each (cell, query block, index block) group is scored in one task with
a matrix product and keeps its k best per query; a window merges the partial
lists. Scores are exact (double, rounded to 6 decimals) and ties break by
id, so probing every cell gives exactly the exact result.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, IntegerType, StructField, StructType

from paperlake.functions.vectors import empty_frame, stack
from paperlake.operators import cell_tree as CT
from paperlake.operators.knn import SCORE_CHUNK_ROWS, _in_order, best_of_block
from paperlake.session import checkpointed

# Up to this many cells have their centres in one matrix that every probing
# task holds; more are kept in two levels.
MAX_CELLS = 4096
MAX_CENTRE_BYTES = 64 * 1024 * 1024
# A query looks at as many rows as this many cells hold on average, since its neighbours may lie across a border.
PROBED_CELLS = 3


def default_candidates(k: int) -> int:
    """Candidate budget of a top-k search: at least 100, else 20 per wanted row."""
    return max(100, 20 * k)


def default_cells(rows: int, num_candidates: int) -> int:
    """About the square root of the number of cells that would hold half the budget each.

    Training and probing then grow with the index times the square root of it. Smaller cells would cut the neighbours of a query
    apart, the more so the closer together a larger index lies.
    """
    return max(1, math.ceil(math.sqrt(2 * rows / num_candidates)))


def train_cells(index: DataFrame, n_cells: int, *, vec: str = "embedding", seed: int = 42,
                max_iter: int = 20) -> np.ndarray:
    """Cell centres (n_cells x dim) from MLlib k-means over the index vectors.

    One cell needs no training: any centre puts every row in it.
    """
    if n_cells < 2:
        dim = index.select(F.size(vec).alias("d")).first()["d"]
        return np.zeros((1, dim), dtype=np.float64)
    data = index.select(array_to_vector(vec).alias("features"))
    model = KMeans(k=n_cells, seed=seed, maxIter=max_iter, initMode="k-means||").fit(data)
    centres = np.asarray([np.asarray(c, dtype=np.float64) for c in model.clusterCenters()])
    if centres.nbytes > MAX_CENTRE_BYTES:
        raise ValueError(f"{len(centres)} cell centres take {centres.nbytes} bytes; use fewer cells")
    return centres


def _nearest_cells(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Per row of ``x``, cell numbers ordered by squared distance, ties by cell number."""
    d = (x * x).sum(axis=1)[:, None] - 2.0 * x @ centres.T + (centres * centres).sum(axis=1)[None, :]
    return np.argsort(d, axis=1, kind="stable")


def assign_cells(index: DataFrame, centres: np.ndarray, *, vec: str = "embedding") -> DataFrame:
    """The index with ``cell``, its nearest centre."""
    from pyspark.sql.functions import pandas_udf

    @pandas_udf(IntegerType())
    def nearest(vectors: pd.Series) -> pd.Series:
        if len(vectors) == 0:
            return pd.Series([], dtype=np.int32)
        return pd.Series(CT.distances(stack(vectors), centres).argmin(axis=1).astype(np.int32))

    return index.withColumn("cell", nearest(F.col(vec)))


def probe_cells(queries: DataFrame, centres: np.ndarray, cell_sizes: np.ndarray, num_candidates: int,
                *, query_id: str = "query_id", vec: str = "embedding") -> DataFrame:
    """(query, cell, probe, vector) for the nearest cells of each query that together hold
    at least ``num_candidates`` index rows (all cells if the index is smaller)."""
    id_type = queries.schema[query_id].dataType
    schema = StructType([StructField(query_id, id_type), StructField("cell", IntegerType()),
                         StructField("probe", IntegerType()), StructField(vec, ArrayType(FloatType()))])
    sizes = np.asarray(cell_sizes, dtype=np.int64)

    def probe(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            order = _nearest_cells(stack(pdf[vec]), centres)
            covered = np.cumsum(sizes[order], axis=1)
            # Number of cells until the budget is met (every cell if it never is).
            reached = covered >= num_candidates
            take = np.where(reached.any(axis=1), reached.argmax(axis=1) + 1, order.shape[1])
            rows = np.repeat(np.arange(len(pdf)), take)
            probes = np.concatenate([np.arange(t) for t in take]).astype(np.int32)
            yield pd.DataFrame({
                query_id: pdf[query_id].to_numpy()[rows],
                "cell": order[rows, probes].astype(np.int32),
                "probe": probes,
                vec: pdf[vec].to_numpy()[rows],
            })

    return queries.select(query_id, vec).mapInPandas(probe, schema)


def _cell_blocks(probes: DataFrame, cells: DataFrame, query_block_rows: int, index_block_rows: int) -> DataFrame:
    """Per cell, how many query blocks and index blocks it is cut into (one row per cell)."""
    probed = probes.groupBy("cell").agg(F.count(F.lit(1)).alias("_nq"))
    members = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("_nx"))
    return (probed.join(members, "cell")
            .select("cell",
                    F.greatest(F.lit(1), F.ceil(F.col("_nq") / query_block_rows)).cast("int").alias("_qblocks"),
                    F.greatest(F.lit(1), F.ceil(F.col("_nx") / index_block_rows)).cast("int").alias("_xblocks")))


def ann_join(queries: DataFrame, index: DataFrame, k: int, *, num_candidates: int | None = None,
             n_cells: int | None = None, centres: np.ndarray | None = None, query_id: str = "query_id",
             index_id: str = "id", vec: str = "embedding", seed: int = 42,
             query_block_rows: int = 8192, index_block_rows: int = 8192, flat_cells: int = MAX_CELLS) -> DataFrame:
    """Approximate top-k per query: (query_id, rank, id, score), ranked by score desc, id asc.

    ``queries`` and ``index`` should be stored (checkpointed) inputs, since
    both are scanned more than once. ``centres`` skips training and uses the
    given cells. More than ``flat_cells`` cells are kept in two levels.
    """
    num_candidates = num_candidates or default_candidates(k)
    q = queries.select(query_id, vec).filter(F.col(vec).isNotNull())
    x = index.select(F.col(index_id).alias("_x"), F.col(vec).alias("_xv")).filter(F.col("_xv").isNotNull())
    two_levels = False
    if centres is None:
        rows = x.count()
        if rows == 0:
            return _empty(queries.sparkSession, q.schema[query_id].dataType, index.schema[index_id].dataType,
                          query_id, index_id)
        n_cells = min(n_cells or default_cells(rows, num_candidates), rows)
        two_levels = n_cells > flat_cells
        centres = train_cells(x.withColumnRenamed("_xv", vec), CT.parts_for(n_cells, flat_cells) if two_levels else n_cells,
                              vec=vec, seed=seed)
    # The cell of every index row is computed once and stored, as both the
    # cell sizes and the scoring read it.
    cells = checkpointed(assign_cells(x, centres, vec="_xv"))
    # One count per cell (at most MAX_CELLS rows) sizes the probing budget.
    counted = {r["cell"]: r["n"] for r in cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).collect()}
    sizes = np.asarray([counted.get(c, 0) for c in range(len(centres))], dtype=np.int64)
    wide = num_candidates * CT.WIDER if two_levels else max(num_candidates, math.ceil(PROBED_CELLS * sizes.sum() / len(sizes)))
    probes = checkpointed(probe_cells(q, centres, sizes, wide, query_id=query_id, vec=vec))
    if two_levels:
        cells, placed = CT.plant_cells(cells.withColumnRenamed("cell", "part"), n_cells, seed)
        near = CT.probe_tree(probes.withColumnRenamed("cell", "part"), placed, num_candidates, query_id, vec)
        probes = checkpointed(near.join(q, query_id))
    # One small row per cell goes to all tasks. Left to its estimates, Spark may send the vectors of all questions instead.
    blocks = F.broadcast(_cell_blocks(probes, cells, query_block_rows, index_block_rows))

    lhs = (probes.join(blocks, "cell")
           .withColumn("_qb", F.pmod(F.xxhash64(query_id), F.col("_qblocks")).cast("int"))
           .withColumn("_xb", F.explode(F.sequence(F.lit(0), F.col("_xblocks") - 1)))
           .select("cell", "_qb", "_xb", query_id, vec))
    rhs = (cells.join(blocks, "cell")
           .withColumn("_xb", F.pmod(F.xxhash64("_x"), F.col("_xblocks")).cast("int"))
           .withColumn("_qb", F.explode(F.sequence(F.lit(0), F.col("_qblocks") - 1)))
           .select("cell", "_qb", "_xb", "_x", "_xv"))

    q_type = q.schema[query_id].dataType
    x_type = x.schema["_x"].dataType
    schema = StructType([StructField("_q", q_type), StructField("_x", x_type), StructField("score", DoubleType())])

    def kernel(qdf: pd.DataFrame, xdf: pd.DataFrame) -> pd.DataFrame:
        if qdf.empty or xdf.empty:
            return empty_frame(schema)
        asked = _in_order(pd.DataFrame({"id": qdf[query_id], "vec": qdf[vec]}))
        rows = _in_order(pd.DataFrame({"id": xdf["_x"], "vec": xdf["_xv"]}))
        of_query, of_index, scores = best_of_block(asked, rows, k, chunk_rows=SCORE_CHUNK_ROWS)
        return pd.DataFrame({"_q": asked.ids.take(pa.array(of_query)).to_pandas(), "_x": rows.ids.take(pa.array(of_index)).to_pandas(), "score": scores})

    partial = (lhs.groupBy("cell", "_qb", "_xb")
               .cogroup(rhs.groupBy("cell", "_qb", "_xb"))
               .applyInPandas(kernel, schema))
    w = Window.partitionBy("_q").orderBy(F.col("score").desc(), F.col("_x").asc())
    ranked = partial.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select(F.col("_q").alias(query_id), F.col("rank").cast("int").alias("rank"),
                         F.col("_x").alias(index_id), "score")


def _empty(spark, q_type, x_type, query_id: str, index_id: str) -> DataFrame:
    schema = StructType([StructField(query_id, q_type), StructField("rank", IntegerType()),
                         StructField(index_id, x_type), StructField("score", DoubleType())])
    return spark.createDataFrame([], schema)


def recall_at_k(approximate: DataFrame, exact: DataFrame, *, query_id: str = "query_id",
                index_id: str = "id") -> DataFrame:
    """Mean share of each query's exact top-k ids that the approximate result returns."""
    truth = exact.select(query_id, index_id)
    found = truth.join(approximate.select(query_id, index_id, F.lit(1).alias("_hit")),
                       [query_id, index_id], "left")
    per_query = found.groupBy(query_id).agg(F.avg(F.coalesce("_hit", F.lit(0))).alias("_r"))
    return per_query.agg(F.count(F.lit(1)).alias("queries"), F.avg("_r").alias("recall"))
