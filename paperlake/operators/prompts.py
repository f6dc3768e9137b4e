"""Grounded prompts: a question with its numbered source papers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def answer_prompts(hits: DataFrame, papers: DataFrame, questions: DataFrame) -> DataFrame:
    """One prompt per question with at least one hit; sources numbered by rank.

    ``hits`` are (query_id, rank, id); ``papers`` carry title, authors,
    categories (array), submitted and abstract.
    """
    block = F.format_string(
        "[%d] %s\nAuthors: %s\nCategories: %s\nSubmitted: %s\nAbstract: %s",
        F.col("rank"), F.coalesce("title", F.lit("")), F.coalesce("authors", F.lit("")),
        F.array_join(F.coalesce(F.col("categories"), F.array().cast("array<string>")), " "),
        F.coalesce(F.date_format("submitted", "yyyy-MM-dd"), F.lit("unknown")),
        F.coalesce("abstract", F.lit("")))
    rows = (hits.select("query_id", "rank", "id")
            .join(papers.select("id", "title", "authors", "categories", "submitted", "abstract"), "id")
            .select("query_id", "rank", "id", block.alias("block")))
    grouped = rows.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "block"))).alias("_s"))
    prompt = F.concat_ws(
        "\n\n",
        F.concat(F.lit("Question: "), F.col("question")),
        F.lit("Sources:"),
        F.array_join(F.transform("_s", lambda s: s["block"]), "\n\n"),
        F.lit("Answer the question using only these sources and cite them by their numbers, "
              "for example [1]. If the sources do not answer it, say so."),
    )
    return (grouped.join(questions.select("query_id", "question"), "query_id")
            .select("query_id", F.transform("_s", lambda s: s["id"]).alias("source_ids"), prompt.alias("prompt")))


def traced_answers(answers: DataFrame) -> DataFrame:
    """``answers`` (query_id, source_ids, reply) with the sources that each reply names: sources, unknown and status.

    A reply names sources by whole numbers in square brackets after its last 'Sources:', several of them apart by commas. ``sources`` are the
    papers at these places and ``unknown`` the numbers without one. status is 'unknown' if there are any, else 'traced' or, without a source,
    'untraced'.
    """
    listed = F.when(F.col("reply").rlike("(?i)sources:"), F.regexp_extract("reply", r"(?is)^.*sources:(.*)$", 1)).otherwise("")
    groups = F.regexp_extract_all(F.coalesce(listed, F.lit("")), F.lit(r"\[\s*(\d+(?:\s*,\s*\d+)*)\s*\]"), 1)
    numbers = F.transform(F.flatten(F.transform(groups, lambda g: F.split(g, r"\s*,\s*"))), lambda n: n.try_cast("bigint"))
    named = answers.withColumn("_named", F.array_sort(F.array_distinct(F.filter(numbers, lambda n: n.isNotNull()))))
    known = lambda n: (n >= 1) & (n <= F.size("source_ids"))
    sources = F.transform(F.filter("_named", known), lambda n: F.get("source_ids", (n - 1).cast("int")))
    unknown = F.filter("_named", lambda n: ~known(n))
    status = F.when(F.size("unknown") > 0, "unknown").when(F.size("sources") > 0, "traced").otherwise("untraced")
    return named.withColumns({"sources": sources, "unknown": unknown}).withColumn("status", status).drop("_named")
