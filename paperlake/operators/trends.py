"""Trend reports over the KPI papers: category-year counts, top authors, keyword trends.

The KPI selection is computed once and shared; each report is one
aggregation with a partial aggregate before its shuffle, and no report
collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.functions.dates import parse_ymd
from paperlake.functions.latex import decode_latex_col
from paperlake.functions.text import (
    category_list, matched_targets, search_text, split_authors, whitespace_tokens,
)
from paperlake.schemas import TARGET_CATEGORIES
from paperlake.sources.messages import first_per_id, valid_papers

# Tracked keyword phrases of the keyword trend report.
DEFAULT_KEYWORDS = (
    "Markov chain", "martingale", "branching process", "random walk", "random graph",
    "graph coloring", "hypothesis testing", "linear programming", "convex optimization",
)


def kpi_papers(messages: DataFrame, targets=TARGET_CATEGORIES, topic: str = "replay", columns=None) -> DataFrame:
    """Valid topic messages, first copy per id, with a parseable year and a target category.

    ``columns`` names the paper fields wanted besides id, categories and submitted; others then stay out of the shuffle by id.
    """
    papers = valid_papers(messages, topic)
    papers = first_per_id(papers if columns is None else papers.select("seq", "id", "categories", "submitted", *columns))
    date = parse_ymd("submitted")
    return (papers.withColumn("date", date)
            .filter(F.col("date").isNotNull() & (F.size(matched_targets("categories", targets)) > 0))
            .withColumn("year", F.year("date")))


def analysis_columns(kpi: DataFrame) -> DataFrame:
    """Date, year, de-duplicated category list and lower-cased search text per paper."""
    return kpi.select(
        "id", "date", F.col("year").cast("int").alias("year"),
        category_list("categories").alias("category_list"),
        search_text("title", "abstract").alias("text"),
    )


def check_categories(categories, configured=TARGET_CATEGORIES) -> tuple[str, ...]:
    """The selected categories, rejecting any outside the configured targets."""
    selected = tuple(categories) if categories is not None else tuple(configured)
    unknown = [c for c in selected if c not in configured]
    if unknown:
        raise ValueError(f"categories outside the configured targets: {unknown}")
    return selected


def report_suffix(selected, configured=TARGET_CATEGORIES) -> str:
    """'' for the full set, else '_CO_OC'-style, in argument order."""
    if set(selected) == set(configured):
        return ""
    return "".join("_" + c.split(".")[-1] for c in selected)


def category_year_counts(kpi: DataFrame, categories=None, configured=TARGET_CATEGORIES) -> DataFrame:
    """(category, year, count): a cross-listed paper counts once in each selected category."""
    selected = check_categories(categories, configured)
    cats = F.explode(matched_targets("categories", selected)).alias("category")
    return (kpi.select(cats, F.col("year").cast("int").alias("year"))
            .groupBy("category", "year").agg(F.count(F.lit(1)).alias("count")))


def author_counts(kpi: DataFrame) -> DataFrame:
    """(author, count) per exact author piece."""
    return (kpi.select(F.explode(split_authors("authors")).alias("author"))
            .groupBy("author").agg(F.count(F.lit(1)).alias("count")))


def top_authors(kpi: DataFrame, n: int = 20) -> DataFrame:
    """The n most frequent author pieces (ties by name), decoded only after the cut.

    The sort-and-limit becomes a per-partition top-n and a merge of n rows per
    partition, so only n rows reach the Python decoding step.
    """
    top = author_counts(kpi).orderBy(F.col("count").desc(), F.col("author").asc()).limit(n)
    return top.select(decode_latex_col("author").alias("author"), "count")


def author_name_variants(raw: DataFrame) -> DataFrame:
    """Author spellings grouped by their decoded form, with distinct papers per form.

    Decoding runs once per distinct spelling, giving a spelling-to-name
    table. Papers are then counted from distinct (name, id) pairs, so no
    row ever holds the paper list of an author, however many papers the
    most prolific author has; the join on spelling is left to adaptive
    skew handling.
    """
    pieces = raw.select("id", F.explode(split_authors("authors")).alias("spelling"))
    names = pieces.select("spelling").distinct().withColumn("name", decode_latex_col("spelling"))
    spellings = names.groupBy("name").agg(F.array_sort(F.collect_set("spelling")).alias("spellings"))
    papers = (pieces.join(names, "spelling").select("name", "id").distinct()
              .groupBy("name").agg(F.count(F.lit(1)).alias("papers")))
    return spellings.join(papers, "name").select("name", "spellings", "papers")


def keyword_tags(kpi: DataFrame, keywords=DEFAULT_KEYWORDS) -> DataFrame:
    """One row per paper and keyword it contains (case-insensitive substring, no word boundary)."""
    text = search_text("title", "abstract")
    words = F.array(*[F.lit(k) for k in keywords])
    hits = F.filter(words, lambda k: F.contains(text, F.lower(k)))
    return kpi.select("id", F.explode(hits).alias("keyword"), F.col("year").cast("int").alias("year"))


def keyword_trends(tags: DataFrame, counts: DataFrame, keywords=DEFAULT_KEYWORDS,
                   min_reliable: int = 5) -> DataFrame:
    """Per (keyword, year): tagged papers, mean non-null citation count (2 decimals), reliable flag.

    The mean is rounded half to even on the exact ratio of integer sum and
    count, so it does not depend on floating-point summation order.
    """
    joined = tags.join(counts.select("id", "citation_count"), "id", "left")
    agg = joined.groupBy("keyword", "year").agg(
        F.count(F.lit(1)).alias("paper_count"),
        F.sum("citation_count").alias("_sum"),
        F.count("citation_count").alias("_n"),
    )
    # Half-to-even rounding of _sum / _n to 2 decimals on integers: quotient and remainder.
    scaled = F.col("_sum") * F.lit(100)
    q = F.expr("(_sum * 100) div _n")
    r = scaled - q * F.col("_n")
    rounded = (F.when(2 * r > F.col("_n"), q + 1)
               .when((2 * r == F.col("_n")) & (q % 2 == 1), q + 1)
               .otherwise(q))
    avg = F.when(F.col("_n") > 0, rounded.cast("double") / F.lit(100.0))
    return agg.select(
        "keyword", F.col("year").cast("int").alias("year"), "paper_count",
        avg.alias("avg_citations"),
        (F.col("paper_count") >= F.lit(min_reliable)).alias("reliable"),
    )


__all__ = [
    "DEFAULT_KEYWORDS", "kpi_papers", "analysis_columns", "category_year_counts", "top_authors",
    "author_name_variants", "keyword_tags", "keyword_trends", "check_categories", "report_suffix",
    "whitespace_tokens",
]
