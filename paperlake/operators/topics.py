"""Growing topics, found from the phrases that papers themselves use."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_PAPERS = 5

# Two words with white space between them, from every word on, so that phrases overlap.
PHRASE = r"(?U)(?<!\p{L})(?=(\p{L}+\s+\p{L}+))"


def words(text: Column) -> Column:
    """Runs of letters, lower-cased."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\p{L}+"), 0), F.lower)


def phrases(text: Column) -> Column:
    """Neighbouring words with only white space between them, lower-cased and joined by a blank."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PHRASE), 1)
    return F.transform(found, lambda p: F.lower(F.regexp_replace(p, r"(?U)\s+", " ")))


def growing_topics(papers: DataFrame, citations: DataFrame, as_of: dt.date, least_papers: int = LEAST_PAPERS) -> DataFrame:
    """phrase, recent, earlier, growth and citation_ratio for phrases in at least ``least_papers`` recent papers.

    ``papers`` has id, title, abstract and submitted, one row for each id; ``citations`` has id and citation_count. Recent papers
    are from the 12 months before ``as_of``, earlier ones from the 12 months before those. A phrase counts once for each
    paper, and not at all if one of its words occurs in over half of all papers. ``growth`` compares the phrase's share of recent
    papers with its share of earlier ones, and ``citation_ratio`` the mean citations of its recent papers with those of all.
    """
    end = F.lit(as_of)
    recent = (F.col("submitted") >= F.add_months(end, -12)) & (F.col("submitted") < end)
    earlier = (F.col("submitted") >= F.add_months(end, -24)) & (F.col("submitted") < F.add_months(end, -12))
    dated = papers.select("id", "title", "abstract", F.coalesce(recent, F.lit(False)).alias("recent"), F.coalesce(earlier, F.lit(False)).alias("earlier"))
    counted = dated.join(citations.select("id", "citation_count"), "id", "left")
    recent_citations = F.when(F.col("recent"), F.col("citation_count"))
    every = counted.agg(F.count("*").alias("papers"), F.count_if("recent").alias("recent"), F.count_if("earlier").alias("earlier"), F.avg(recent_citations).alias("citations")).first()

    # A paper of n different words can make n of them common at most, so there are fewer than twice the mean of n.
    common = dated.select(F.explode(F.array_distinct(F.concat(words(F.col("title")), words(F.col("abstract"))))).alias("word"))
    common = F.broadcast(common.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") * 2 > every.papers).select("word"))
    used = counted.where("recent or earlier").select("recent", "earlier", "citation_count", F.explode(F.array_distinct(F.concat(phrases(F.col("title")), phrases(F.col("abstract"))))).alias("phrase"))
    sums = used.groupBy("phrase").agg(F.count_if("recent").alias("recent"), F.count_if("earlier").alias("earlier"), F.avg(recent_citations).alias("citations"))
    for place in (0, 1):
        sums = sums.join(common, F.split("phrase", " ")[place] == common["word"], "left_anti")
    share = lambda n, total: (F.col(n) + 1) / F.lit(total + 1)
    ratio = F.col("citations") / F.nullif(F.lit(every.citations).cast("double"), F.lit(0.0))
    return sums.where(F.col("recent") >= least_papers).select(
        "phrase", "recent", "earlier", (share("recent", every.recent) / share("earlier", every.earlier)).alias("growth"), ratio.alias("citation_ratio"))
