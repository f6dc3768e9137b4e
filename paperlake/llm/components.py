"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.session import scratch_path


def components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node that it reaches) for every node in ``links`` (a, b).

    In each round every node links its neighbours and itself to the smallest of them, which makes long paths collapse, until
    only stars around the smallest nodes are left. Each round is written to the shared folder, so no lineage grows.
    """
    spark = links.sparkSession

    def stored(rows: DataFrame) -> tuple[DataFrame, tuple]:
        path = scratch_path(spark, "links")
        rows.write.parquet(path)
        rows = spark.read.parquet(path)
        return rows, tuple(rows.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.lit(0))).first())

    links, state = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select("node", F.least("node", "least").alias("least"))
        moved = both.join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        links, new = stored(moved.union(least.select("node", "least")).where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
        if new == state:
            break
        state = new
    stars = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    return stars.union(links.select("b", "b").distinct())
