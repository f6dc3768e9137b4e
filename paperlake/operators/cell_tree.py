"""Cells in two levels, for indexes that need more of them than one table of centres may hold.

The index is first cut into about the square root of as many parts as cells are wanted, whose centres every task can hold. Each part
then gets cells of its own, placed by k-means over a bounded sample of its rows for each cell. Rows and queries only meet the centres of
their own part, so neither the number of cells nor that of their centres has an upper bound.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlake.functions.vectors import stack
from paperlake.session import checkpointed

# Rows for each cell from which its centre is placed, and how often centres move.
TRAINING_ROWS, ROUNDS = 32, 10
# A query looks at parts with this many times the rows it may score.
WIDER = 8
# Rows of a part that one task takes.
BLOCK_ROWS = 65536


def distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances up to what all centres have in common for a row."""
    return (centres * centres).sum(axis=1)[None, :] - 2.0 * x @ centres.T


def place_centres(x: np.ndarray, count: int, seed: int) -> np.ndarray:
    """At most ``count`` centres for the rows of ``x`` by Lloyd's method; a centre that loses all its rows stays where it was."""
    different = np.unique(x, axis=0)
    centres = different[np.sort(np.random.default_rng(seed).permutation(len(different))[:count])]
    for _ in range(ROUNDS):
        own = distances(x, centres).argmin(axis=1)
        counts = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def _by_part(rows: DataFrame, centres: DataFrame, key: str, kernel: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Runs ``kernel`` on the rows of each part, in blocks, with the centres of that part. There is one size for each part."""
    blocks = F.broadcast(rows.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("_blocks")))
    dealt = rows.join(blocks, "part").withColumn("_block", F.pmod(F.xxhash64(key), F.col("_blocks")).cast("int")).drop("_blocks")
    copied = centres.join(blocks, "part").withColumn("_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).drop("_blocks")
    return dealt.groupBy("part", "_block").cogroup(copied.groupBy("part", "_block")).applyInPandas(kernel, schema)


def plant_cells(parted: DataFrame, n_cells: int, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Cells for an index (part, _x, _xv): its rows with their cell, and (part, cell, centre, n) of each cell that has rows."""
    sizes = parted.groupBy("part").agg(F.count(F.lit(1)).alias("_n"))
    total = parted.count()
    wanted = sizes.select("part", "_n", F.greatest(F.lit(1), F.round(F.col("_n") * n_cells / max(1, total))).cast("int").alias("_cells"))
    drawn = parted.join(F.broadcast(wanted), "part").where(F.pmod(F.xxhash64(F.lit(seed), "_x"), F.col("_n")) < F.col("_cells") * TRAINING_ROWS)

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_x")
        centres = place_centres(stack(rows["_xv"]), int(rows["_cells"].iloc[0]), seed)
        return pd.DataFrame({"part": key[0], "cell": (int(key[0]) << 32) + np.arange(len(centres)), "centre": list(centres)})

    centres = checkpointed(drawn.groupBy("part").applyInPandas(place, "part int, cell bigint, centre array<double>"))
    x_type = parted.schema["_x"].dataType.simpleString()

    def assign(rows: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        # A part whose few rows were all left out of the sample is one cell.
        near = own["cell"].to_numpy()[distances(stack(rows["_xv"]), stack(own["centre"])).argmin(axis=1)] if len(own) and len(rows) else [int(p) << 32 for p in rows["part"]]
        return pd.DataFrame({"_x": rows["_x"], "_xv": rows["_xv"], "part": rows["part"], "cell": near})

    members = checkpointed(_by_part(parted, centres, "_x", assign, f"_x {x_type}, _xv array<float>, part int, cell bigint"))
    counts = members.groupBy("part", "cell").agg(F.count(F.lit(1)).alias("n"), F.first("_xv").cast("array<double>").alias("_one"))
    placed = counts.join(centres.drop("part"), "cell", "left").select("part", "cell", F.coalesce("centre", "_one").alias("centre"), "n")
    return members.drop("part"), checkpointed(placed)


def probe_tree(near: DataFrame, cells: DataFrame, num_candidates: int, query_id: str, vec: str) -> DataFrame:
    """(query, cell) for the cells nearest to each query that together hold ``num_candidates`` rows.

    ``near`` (query, part, vector) are the parts that each query looks at, and ``cells`` (part, cell, centre, n) theirs.
    """
    q_type = near.schema[query_id].dataType.simpleString()

    def look(queries: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(own):
            cell, sizes, centres = own["cell"].to_numpy(), own["n"].to_numpy(), stack(own["centre"])
            for start in range(0, len(queries), 1024):
                part = queries.iloc[start:start + 1024]
                away = distances(stack(part[vec]), centres)
                order = np.argsort(away, axis=1, kind="stable")
                before = np.cumsum(sizes[order], axis=1) - sizes[order]
                rows, places = np.nonzero(before < num_candidates)
                which = order[rows, places]
                found.append(pd.DataFrame({query_id: part[query_id].to_numpy()[rows], "cell": cell[which], "_away": away[rows, which], "_size": sizes[which]}))
        return pd.concat(found) if found else pd.DataFrame({query_id: queries[query_id].iloc[:0], "cell": np.zeros(0, np.int64), "_away": np.zeros(0), "_size": np.zeros(0, np.int64)})

    looked = _by_part(near.select("part", query_id, vec), cells, query_id, look, f"{query_id} {q_type}, cell bigint, _away double, _size bigint")
    nearer = Window.partitionBy(query_id).orderBy("_away", "cell").rowsBetween(Window.unboundedPreceding, -1)
    return looked.withColumn("_before", F.coalesce(F.sum("_size").over(nearer), F.lit(0))).where(F.col("_before") < num_candidates).select(query_id, "cell")


def parts_for(n_cells: int, most: int) -> int:
    return min(most, math.ceil(math.sqrt(n_cells)))
