"""Index building and semantic search jobs.

The encoder is a parameter; by default a deterministic hashing stand-in is
used, which exercises the data flow without a model download.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.functions.encoders import HashingEncoder
from paperlake.operators import ann as ANN
from paperlake.operators import index_update as IU
from paperlake.operators import search as S
from paperlake.plans.curation import curated_latest
from paperlake.plans.evaluation import materialize
from paperlake.session import scratch_path
from paperlake.tables import read_table

DEFAULT_ENCODER = HashingEncoder(64)


def build_paper_index(spark: SparkSession, root: str, encoder=DEFAULT_ENCODER,
                      path: str | None = None) -> DataFrame:
    """Embed every curated paper (one row per id), write the index partitioned by year,
    and return it as read back from storage."""
    rows = S.index_rows(curated_latest(spark, root), encoder)
    path = path or scratch_path(spark, "paper-index")
    S.write_index(rows, path)
    stored = spark.read.parquet(path)
    return stored.select(*S.INDEX_COLUMNS)


def paper_index(spark: SparkSession, root: str, encoder=DEFAULT_ENCODER, stored: str | None = None) -> DataFrame:
    """The index stored at ``stored`` by an earlier :func:`build_paper_index`, or a new one."""
    if stored is None:
        return build_paper_index(spark, root, encoder)
    return spark.read.parquet(stored).select(*S.INDEX_COLUMNS)


def update_index_from_dump(spark: SparkSession, root: str, index_path: str, out_path: str | None = None, encoder=DEFAULT_ENCODER) -> DataFrame:
    """What changed between the index stored at ``index_path`` and the papers of the dump: (id, change, title).

    The index as it is now goes to the new folder ``out_path``, so searches can go on in the old one until it is complete. Only new
    and revised texts are embedded, and papers of the live topic stay.
    """
    stored = spark.read.parquet(index_path)
    papers = materialize(spark, S.index_fields(curated_latest(spark, root)))
    changes = materialize(spark, IU.index_changes(stored, papers))
    S.write_index(IU.updated_index(stored, papers, changes, encoder), out_path or scratch_path(spark, "updated-index"), "error")
    return changes


def questions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "questions")


def question_vectors(spark: SparkSession, root: str, encoder=DEFAULT_ENCODER) -> DataFrame:
    qs = questions(spark, root).select("query_id", "question", "since")
    return materialize(spark, S.question_vectors(qs, encoder))


def semantic_search(spark: SparkSession, root: str, k: int = 5, encoder=DEFAULT_ENCODER, index_path: str | None = None) -> DataFrame:
    """The k nearest papers for every question in the question log."""
    index = paper_index(spark, root, encoder, index_path)
    return S.semantic_search(question_vectors(spark, root, encoder), index, k)


def semantic_search_since(spark: SparkSession, root: str, k: int = 5, encoder=DEFAULT_ENCODER, index_path: str | None = None) -> DataFrame:
    """Nearest papers restricted to those submitted on or after each question's bound."""
    index = paper_index(spark, root, encoder, index_path)
    return S.semantic_search(question_vectors(spark, root, encoder), index, k, since_col="since")


def nearest_papers(query_vectors: DataFrame, index: DataFrame, k: int, num_candidates: int | None = None,
                   since_col: str | None = None) -> DataFrame:
    """Top-k papers per question: exact by default, or approximate within a candidate budget.

    The exact search defines the result; with ``num_candidates`` only the
    index cells nearest each question are scored (scores stay exact).
    Questions with a date bound always use the exact search over the papers
    from their bound on, where the bound applies before the cut.
    """
    if num_candidates is None:
        return S.semantic_search(query_vectors, index, k, since_col=since_col)
    if since_col is None:
        return ANN.ann_join(query_vectors, index.select("id", "embedding"), k, num_candidates=num_candidates)
    bounded = query_vectors.filter(F.col(since_col).isNotNull())
    unbounded = query_vectors.filter(F.col(since_col).isNull()).drop(since_col)
    return (S.semantic_search(bounded, index, k, since_col=since_col)
            .unionByName(ANN.ann_join(unbounded, index.select("id", "embedding"), k, num_candidates=num_candidates)))


def approximate_semantic_search(spark: SparkSession, root: str, k: int = 5, num_candidates: int | None = None,
                                encoder=DEFAULT_ENCODER, index_path: str | None = None) -> DataFrame:
    """The k nearest papers for every question, searching only the index cells nearest to it.

    The candidate budget defaults to max(100, 20k) papers per question; the
    scores of returned papers are exact, only papers outside the probed cells
    can be missed.
    """
    index = materialize(spark, paper_index(spark, root, encoder, index_path).select("id", "embedding"))
    return ANN.ann_join(question_vectors(spark, root, encoder), index, k, num_candidates=num_candidates)
