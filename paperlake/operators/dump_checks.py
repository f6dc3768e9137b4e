"""Checks of the raw metadata dump before it is curated: empty fields, duplicates and strange categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperlake.functions.text import collapse_ws, strip_ws, whitespace_tokens
from paperlake.operators.curate import submission_time
from paperlake.schemas import TARGET_CATEGORIES

EXAMPLES = 5


def _blank(name: str) -> Column:
    return strip_ws(F.coalesce(F.col(name), F.lit(""))) == ""


def row_issues(targets=TARGET_CATEGORIES) -> dict[str, Column]:
    """Issues that a row shows by itself."""
    tokens = whitespace_tokens("categories")
    any_case = F.exists(tokens, lambda t: F.lower(t).isin([name.lower() for name in targets]))
    return {
        "no_title": _blank("title"),
        "no_abstract": _blank("abstract"),
        "no_authors": _blank("authors"),
        "no_categories": _blank("categories"),
        "no_date": submission_time()[0].isNull(),
        "misspelt_category": any_case & ~F.exists(tokens, lambda t: t.isin(list(targets))),
    }


def corpus_quality(raw: DataFrame, targets=TARGET_CATEGORIES, examples: int = EXAMPLES) -> DataFrame:
    """issue, rows, papers and examples (the smallest ids) for every kind of issue, also for those that nothing has.

    A row is an issue's if its own fields show it, if its id stands on several rows (``repeated_id``) that differ
    (``conflicting_id``), or if another id has the same title but for case and white space (``shared_title``).
    Whole rows are compared by digest, and counts are summed up for each id before anything is ranked.
    """
    checks = row_issues(targets)
    content = F.sha2(F.to_json(F.struct(*raw.columns), {"ignoreNullFields": "false"}), 256)
    per_id = raw.select("id", content.alias("content"), *[check.alias(name) for name, check in checks.items()]).groupBy("id").agg(
        F.count("*").alias("repeated_id"), F.min("content").alias("least"), F.max("content").alias("most"),
        *[F.count_if(name).alias(name) for name in checks],
    )
    several = F.when(F.col("repeated_id") > 1, F.col("repeated_id")).otherwise(0)
    differing = F.when(F.col("least") != F.col("most"), F.col("repeated_id")).otherwise(0)
    counts = {**{name: F.col(name) for name in checks}, "repeated_id": several, "conflicting_id": differing}
    found = per_id.select("id", F.explode(F.array(*[F.struct(F.lit(name).alias("issue"), n.cast("long").alias("n")) for name, n in counts.items()])).alias("found"))

    titles = raw.select("id", F.lower(collapse_ws("title")).alias("key")).where("key != ''").groupBy("key", "id").agg(F.count("*").alias("n"))
    shared = titles.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last")
    sharing = titles.join(shared, "key", "left_semi").groupBy("id").agg(F.sum("n").alias("n"))

    per_issue = found.select("found.issue", "id", "found.n").unionByName(sharing.select(F.lit("shared_title").alias("issue"), "id", "n"))
    per_issue = per_issue.where("n > 0")
    sums = per_issue.groupBy("issue").agg(F.sum("n").alias("rows"), F.count("*").alias("papers"))
    place = F.row_number().over(Window.partitionBy("issue").orderBy("id"))
    smallest = per_issue.withColumn("place", place).where(F.col("place") <= examples).groupBy("issue").agg(F.array_sort(F.collect_list("id")).alias("examples"))
    issues = raw.sparkSession.createDataFrame([(name,) for name in (*counts, "shared_title")], "issue string")
    none = F.lit(0).cast("long")
    return issues.join(sums, "issue", "left").join(smallest, "issue", "left").select(
        "issue", F.coalesce("rows", none).alias("rows"), F.coalesce("papers", none).alias("papers"),
        F.coalesce("examples", F.array().cast("array<string>")).alias("examples"),
    )
