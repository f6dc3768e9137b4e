"""Author lists of papers and profiles of authors, from the tables so far and the replies of a lookup service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AUTHORS = "id string, authors array<struct<author_id:string,name:string>>"
PROFILES = "author_id string, name string, affiliations array<string>, h_index int, paper_count int, citation_count bigint"


def _answers(replies: DataFrame, kind: str, key: str) -> DataFrame:
    """(key, value): the latest answer for each key, with a null value if the service doesn't know it. Broken bodies answer nothing."""
    value = F.from_json("reply", kind)
    usable = replies.where("status = 'ok'").withColumn("value", value).where("reply is null or value is not null")
    latest = F.max_by(F.struct("value"), F.struct("fetched_at", "reply")).alias("last")
    return usable.groupBy(F.col("lookup_key").alias(key)).agg(latest).select(key, "last.value")


def author_lists(replies: DataFrame) -> DataFrame:
    """Rows of the author list table from ``replies``: JSON lists of authors with authorId and name. An unknown paper has an empty list."""
    found = _answers(replies, "array<struct<authorId:string,name:string>>", "id")
    author = lambda a: F.struct(a["authorId"].alias("author_id"), a["name"].alias("name"))
    return found.select("id", F.coalesce(F.transform("value", author), F.array().cast("array<struct<author_id:string,name:string>>")).alias("authors"))


def profiles(replies: DataFrame) -> DataFrame:
    """Rows of the profile table from ``replies``: JSON objects. An unknown author has a profile of nulls."""
    found = _answers(replies, "name string, affiliations array<string>, hIndex int, paperCount int, citationCount bigint", "author_id")
    return found.select("author_id", "value.name", "value.affiliations", F.col("value.hIndex").alias("h_index"),
                        F.col("value.paperCount").alias("paper_count"), F.col("value.citationCount").alias("citation_count"))


def _missing(kind: str, key: str, papers: Column) -> list[Column]:
    return [F.lit(kind).alias("kind"), F.col(key).alias("key"), papers.cast("bigint").alias("papers")]


def missing_lists(papers: DataFrame, lists: DataFrame) -> DataFrame:
    """(kind, key, papers) for each of ``papers`` (id, distinct) without a row in ``lists``; an empty list is an answer."""
    return papers.join(lists.select("id"), "id", "left_anti").select(*_missing("authors", "id", F.lit(1)))


def missing_profiles(papers: DataFrame, edges: DataFrame, known: DataFrame) -> DataFrame:
    """(kind, key, papers) for each author of ``papers`` without a row in ``known``, with the number of papers they are on."""
    own = edges.join(papers.select("id"), "id", "left_semi").select("id", "author_id").distinct()
    counts = own.groupBy("author_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(known.select("author_id"), "author_id", "left_anti").select(*_missing("profile", "author_id", F.col("n")))
