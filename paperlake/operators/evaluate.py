"""Embedding evaluation: neighbours, self-retrieval ranks and metrics, category overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.functions.text import whitespace_tokens
from paperlake.operators.curate import latest_per_id
from paperlake.operators.knn import knn_join, pair_scores, ranks_of_own
from paperlake.schemas import TARGET_CATEGORIES


def latest_vectors(vectors: DataFrame) -> DataFrame:
    """One row per (id, field): the latest indexed_at wins; ``versions`` counts the rows."""
    row = F.struct("embedding", "indexed_at")
    return (vectors.groupBy("id", "field")
            .agg(F.max_by(row, F.col("indexed_at")).alias("_r"), F.count(F.lit(1)).alias("versions"))
            .select("id", "field", "_r.embedding", "_r.indexed_at", "versions"))


def field_vectors(latest: DataFrame, field: str) -> DataFrame:
    return latest.filter(F.col("field") == field).select("id", "embedding")


def nearest_neighbours(abstracts: DataFrame, k: int = 10, **block_args) -> DataFrame:
    """Each paper's k most similar other papers: (id, rank, neighbour_id, score)."""
    return knn_join(abstracts, abstracts, k, query_id="id", out_query="id", out_index="neighbour_id",
                    exclude_self=True, **block_args)


def relevant_ranks(titles: DataFrame, abstracts: DataFrame, **block_args) -> DataFrame:
    """Untruncated rank of each paper's own abstract when its title queries all abstracts."""
    own = pair_scores(titles, abstracts)
    return ranks_of_own(titles, abstracts, own, **block_args)


def retrieval_metrics(ranks: DataFrame, rank_col: str = "rank") -> DataFrame:
    """MRR (untruncated), recall at 1 and 10, nDCG at 10, over one relevant item per query."""
    r = F.col(rank_col).cast("double")
    return ranks.agg(
        F.count(F.lit(1)).alias("queries"),
        F.avg(1.0 / r).alias("mrr"),
        F.avg(F.when(r <= 1, 1.0).otherwise(0.0)).alias("recall_1"),
        F.avg(F.when(r <= 10, 1.0).otherwise(0.0)).alias("recall_10"),
        F.avg(F.when(r <= 10, 1.0 / F.log2(r + 1)).otherwise(0.0)).alias("ndcg_10"),
    )


def paper_categories(raw: DataFrame) -> DataFrame:
    """Category tokens per id from its row with the latest valid update_date."""
    latest = latest_per_id(raw.select("id", "title", "abstract", "categories", "update_date"))
    return latest.select("id", whitespace_tokens("categories").alias("cats"), "title")


def paper_texts(raw: DataFrame) -> DataFrame:
    """Title, abstract and category tokens per id from its row with the latest valid update_date."""
    latest = latest_per_id(raw.select("id", "title", "abstract", "categories", "update_date"))
    return latest.select("id", "title", "abstract", whitespace_tokens("categories").alias("cats"))


def primary_label(cats="cats", targets=TARGET_CATEGORIES):
    """First of the category tokens that is a target, else 'other'."""
    wanted = F.array(*[F.lit(t) for t in targets])
    cats = F.col(cats) if isinstance(cats, str) else cats
    first = F.get(F.filter(cats, lambda c: F.array_contains(wanted, c)), 0)
    return F.coalesce(first, F.lit("other"))


def primary_categories(raw: DataFrame, targets=TARGET_CATEGORIES) -> DataFrame:
    """First own category that is a target, else 'other'."""
    return paper_categories(raw).select("id", primary_label("cats", targets).alias("primary"))


def neighbour_category_overlap(neighbours: DataFrame, abstracts: DataFrame, categories: DataFrame,
                               k: int = 10) -> DataFrame:
    """Mean share of each paper's k nearest others that share a category, always divided by k."""
    cats = categories.select("id", "cats")
    pairs = (neighbours.join(cats, "id", "left")
             .join(cats.select(F.col("id").alias("neighbour_id"), F.col("cats").alias("n_cats")),
                   "neighbour_id", "left"))
    hits = (pairs.groupBy("id")
            .agg(F.count_if(F.coalesce(F.arrays_overlap("cats", "n_cats"), F.lit(False))).alias("hits")))
    per_paper = abstracts.select("id").join(hits, "id", "left")
    share = F.coalesce(F.col("hits"), F.lit(0)) / F.lit(float(k))
    return per_paper.agg(F.lit(k).alias("k"), F.count(F.lit(1)).alias("papers"), F.avg(share).alias("overlap"))


def hash_sample(df: DataFrame, n: int, seed: int = 42, key: str = "id") -> DataFrame:
    """Exactly min(n, rows) rows, chosen by a hash of seed and key alone.

    The order key depends only on the id and the seed, so the sample does not
    change with partitioning or file order; the top-n is taken per partition
    and merged, never sorting the whole table.
    """
    order = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key)))
    return df.withColumn("_h", order).orderBy("_h", key).limit(n).drop("_h")


def spot_check(abstracts: DataFrame, titles_by_id: DataFrame, probes: int = 5, k: int = 3,
               seed: int = 42) -> DataFrame:
    """The k nearest other papers for a few sampled papers, with their titles."""
    probe = hash_sample(abstracts.select("id", "embedding"), probes, seed)
    hits = knn_join(probe, abstracts, k, query_id="id", out_query="id", out_index="neighbour_id",
                    exclude_self=True)
    names = titles_by_id.select(F.col("id").alias("neighbour_id"), F.col("title").alias("neighbour_title"))
    return hits.join(names, "neighbour_id", "left").select("id", "rank", "neighbour_id", "score",
                                                           "neighbour_title")
