"""Reading the corpus tables of one folder, each a Parquet file named after the table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from paperlake.session import prepare_session

TABLES = (
    "raw_papers", "paper_messages", "feed_pages", "poll_state", "citation_lookups",
    "paper_authors", "author_profiles", "source_bundles", "works", "questions", "paper_vectors",
    "work_replies", "question_vectors", "judgements",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table; column pruning and filters reach the Parquet scan. Prepares the session for the jobs."""
    prepare_session(spark)
    return spark.read.parquet(table_path(root, name))
