"""An overview of papers: topics by k-means, named by the terms that set them apart, with their papers from the most typical on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlake.functions.vectors import round6, stack
from paperlake.operators.clustering import kmeans

NAMING_TERMS = 5


def topics_of(vectors: DataFrame, k: int, restarts: int = 3, seed: int = 42) -> DataFrame:
    """(id, topic) of ``vectors`` (id, embedding): k topics from 0 on, or as many as there are different vectors."""
    different = vectors.select("embedding").distinct().limit(k).count()
    return kmeans(vectors, different, restarts, seed).select("id", F.col("cluster").alias("topic"))


def typical_first(vectors: DataFrame, topics: DataFrame) -> DataFrame:
    """(id, topic, place): each topic's papers by distance to its mean (6 decimals), then id.

    Papers are ranked within thousandths of distance, after all that are nearer, so a large topic is sorted in many parts.
    """
    assigned = vectors.select("id", "embedding").join(topics, "id")
    place = assigned.select("topic", F.posexplode("embedding").alias("i", "value")).groupBy("topic", "i").agg(F.avg("value").alias("value"))
    means = place.groupBy("topic").agg(F.transform(F.array_sort(F.collect_list(F.struct("i", "value"))), lambda s: s["value"]).alias("mean"))

    @F.pandas_udf("double")
    def away(x: pd.Series, mean: pd.Series) -> pd.Series:
        return pd.Series(round6(((stack(x) - stack(mean)) ** 2).sum(axis=1) ** 0.5)) if len(x) else pd.Series([], dtype=float)

    rows = assigned.join(F.broadcast(means), "topic").select("id", "topic", away("embedding", "mean").alias("away"))
    rows = rows.withColumn("part", F.floor(F.col("away") * 1000))
    earlier = Window.partitionBy("topic").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("topic", "part").count().select("topic", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("topic", "part").orderBy("away", "id"))
    return rows.withColumn("own", own).join(parts, ["topic", "part"]).select("id", "topic", (F.col("before") + F.col("own")).alias("place"))


def naming_terms(weights: DataFrame, topics: DataFrame, n: int = NAMING_TERMS) -> DataFrame:
    """(topic, terms): the terms whose mean weight in a topic exceeds that over all papers most.

    ``weights`` (id, term, weight) hold the terms of each paper; a missing one weighs nothing.
    """
    sizes = topics.groupBy("topic").agg(F.count(F.lit(1)).alias("papers"))
    used = weights.join(topics, "id").groupBy("topic", "term").agg(F.sum("weight").alias("own"))
    every = used.groupBy("term").agg(F.sum("own").alias("all"))
    apart = F.round(F.col("own") / F.col("papers") - F.col("all") / F.lit(topics.count()), 6)
    ranked = used.join(every, "term").join(F.broadcast(sizes), "topic").select("topic", "term", apart.alias("apart"))
    best = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("apart"), "term"))).where(F.col("rank") <= n)
    return best.groupBy("topic").agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "term"))), lambda s: s["term"]).alias("terms"))
