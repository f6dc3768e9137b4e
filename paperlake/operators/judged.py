"""Search quality on questions with readers' judgements, where a question may have several relevant papers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.operators.knn import ranks_of_own
from paperlake.operators.statements import pair_score
from paperlake.operators.tfidf import fit_vocabulary, keyword_ranks, term_counts, tfidf_weights
from paperlake.session import checkpointed

TOP = 10


def relevant_papers(judgements: DataFrame) -> DataFrame:
    """(query_id, id) of the papers whose latest judgement for a question says relevant; of several at the same moment, any that does."""
    latest = judgements.groupBy("query_id", "id").agg(F.max(F.struct("judged_at", "relevant")).alias("last"))
    return latest.where("last.relevant").select("query_id", "id")


def vector_ranks(questions: DataFrame, papers: DataFrame, relevant: DataFrame) -> DataFrame:
    """Rank of each relevant paper (query_id, id) among all ``papers`` (id, embedding) for its question (query_id, embedding)."""
    asked = relevant.join(questions.select("query_id", "embedding"), "query_id")
    pairs = checkpointed(asked.select(F.monotonically_increasing_id().alias("pair"), "query_id", "id", "embedding"))
    own = pairs.join(papers.select("id", F.col("embedding").alias("_v")), "id").select("pair", pair_score("embedding", "_v").alias("own_score"))
    return ranks_of_own(pairs, papers, checkpointed(own), key="pair").join(pairs, "pair").select("query_id", "id", "rank", "score")


def question_keyword_ranks(questions: DataFrame, papers: DataFrame, relevant: DataFrame, max_features: int = 50000) -> DataFrame:
    """As :func:`vector_ranks`, by TF-IDF weights of ``questions`` (query_id, question) fitted on the abstracts of ``papers`` (id, abstract)."""
    counts = checkpointed(term_counts(papers, ("abstract",)))
    vocabulary = checkpointed(fit_vocabulary(counts, papers.count(), max_features))
    asked = questions.select(F.col("query_id").cast("string").alias("id"), "question")
    weights = tfidf_weights(term_counts(asked, ("question",)), vocabulary).select(F.col("id").cast("bigint").alias("query_id"), "term_no", "weight")
    return keyword_ranks(weights, checkpointed(tfidf_weights(counts, vocabulary).select("id", "term_no", "weight")), papers, relevant)


def quality_by_question(ranks: DataFrame) -> DataFrame:
    """query_id, method, relevant, first_rank, recall_10 and ndcg_10 from the ranks (query_id, method, rank) of all relevant papers.

    The gain of the top ten is divided by the largest one possible with as many relevant papers.
    """
    gain = lambda rank: 1 / math.log2(rank + 1)
    best = F.array(*[F.lit(sum(gain(r) for r in range(1, n + 1))) for n in range(1, TOP + 1)])
    high = F.col("rank") <= TOP
    found = ranks.groupBy("query_id", "method").agg(
        F.count(F.lit(1)).alias("relevant"), F.min("rank").alias("first_rank"), F.count_if(high).alias("n"),
        F.sum(F.when(high, 1 / F.log2(F.col("rank") + 1)).otherwise(0.0)).alias("gain"))
    return found.select("query_id", "method", "relevant", "first_rank", (F.col("n") / F.col("relevant")).alias("recall_10"),
                        (F.col("gain") / F.element_at(best, F.least("relevant", F.lit(TOP)).cast("int"))).alias("ndcg_10"))


def quality_by_method(quality: DataFrame) -> DataFrame:
    """Questions measured and mean quality of each method."""
    return quality.groupBy("method").agg(F.count(F.lit(1)).alias("questions"), F.avg(1 / F.col("first_rank")).alias("mrr"),
                                         F.avg("recall_10").alias("recall_10"), F.avg("ndcg_10").alias("ndcg_10"))
