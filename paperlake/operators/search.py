"""The search index and nearest-paper search for whole tables of questions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.functions.dates import parse_ymd
from paperlake.functions.encoders import embed
from paperlake.functions.text import document_text, whitespace_tokens
from paperlake.operators.knn import knn_join

INDEX_COLUMNS = ("id", "title", "authors", "categories", "abstract", "submitted", "update_date", "year",
                 "embedding")


def with_embeddings(rows: DataFrame, encoder) -> DataFrame:
    """``rows`` of the index with the embedding of 'title. abstract'."""
    return rows.withColumn("embedding", embed(document_text("title", "abstract"), encoder))


def index_rows(papers: DataFrame, encoder) -> DataFrame:
    """Index rows for papers with one row per id, with their embedding."""
    rows = with_embeddings(index_fields(papers), encoder)
    return rows.select(*INDEX_COLUMNS, *[c for c in rows.columns if c == "origin"])


def index_fields(papers: DataFrame) -> DataFrame:
    """What the index holds of papers with one row per id but for the embedding: category list, dates and year.

    ``submitted`` may be a date or a yyyy-MM-dd string; ``update_date`` is parsed
    and becomes null when invalid.
    """
    submitted = F.col("submitted")
    if dict(papers.dtypes)["submitted"] == "string":
        submitted = parse_ymd("submitted")
    extra = [c for c in papers.columns if c == "origin"]
    return papers.select(
        "id", "title", "authors",
        whitespace_tokens("categories").alias("categories"),
        "abstract",
        submitted.alias("submitted"),
        parse_ymd("update_date").alias("update_date"),
        F.year(submitted).cast("int").alias("year"),
        *extra,
    )


def write_index(index: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store the index as Parquet partitioned by year, so date-bounded search prunes files.

    Rows of a year are brought together first, in as many files as their size needs.
    """
    index.hint("rebalance", "year").write.mode(mode).partitionBy("year").parquet(path)


def questions_with_text(questions: DataFrame, text_col: str = "question") -> DataFrame:
    """Questions whose text is neither null nor blank."""
    usable = questions.filter(F.col(text_col).isNotNull() & (F.trim(F.col(text_col)) != ""))
    return usable.filter(F.regexp_replace(F.col(text_col), r"(?U)\s+", "") != "")


def question_vectors(questions: DataFrame, encoder, text_col: str = "question") -> DataFrame:
    """Questions with non-blank text, embedded as given (no trimming or case change)."""
    return questions_with_text(questions, text_col).withColumn("embedding", embed(F.col(text_col), encoder))


def semantic_search(query_vectors: DataFrame, index: DataFrame, k: int = 5, since_col: str | None = None,
                    **block_args) -> DataFrame:
    """The k index papers nearest to each question: (query_id, rank, id, score).

    With ``since_col`` a question only sees papers submitted on or after its
    bound; the bound applies before the cut, so k eligible papers always fill
    k rows. Questions with a bound search only papers from the earliest
    bound on, a filter on the index's year partitions and submission date,
    so old partitions are never read for them.
    """
    def search(queries, papers, since):
        return knn_join(queries, papers, k, query_id="query_id", out_query="query_id", out_index="id",
                        since_col=since, index_date_col="submitted" if since else None, **block_args)

    if not since_col:
        return search(query_vectors, index, None)
    bounded = query_vectors.filter(F.col(since_col).isNotNull())
    unbounded = query_vectors.filter(F.col(since_col).isNull())
    earliest = bounded.agg(F.min(since_col).alias("lo")).first()["lo"]
    recent = index
    if earliest is not None:
        recent = index.filter(F.col("submitted") >= F.lit(earliest))
        if "year" in index.columns:
            recent = recent.filter(F.col("year") >= F.lit(earliest.year))
    return search(bounded, recent, since_col).unionByName(search(unbounded, index, None))
