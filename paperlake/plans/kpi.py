"""Trend report jobs over the replay topic and the citation lookup log."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.functions.text import whitespace_tokens
from paperlake.operators import citations as CI
from paperlake.operators import enrich as EN
from paperlake.operators import trends as T
from paperlake.operators.corpus import topic_reconciliation as _topic_reconciliation
from paperlake.operators.corpus import unified_corpus as _unified_corpus
from paperlake.operators.curate import DEFAULT_AS_OF
from paperlake.operators.topics import growing_topics as _growing_topics
from paperlake.plans.curation import curated_latest, curated_papers, raw_papers
from paperlake.schemas import TARGET_CATEGORIES
from paperlake.session import checkpointed, scratch_path
from paperlake.sources import messages as M
from paperlake.sources.reports import read_report, write_report
from paperlake.tables import read_table


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "paper_messages")


def lookups(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "citation_lookups")


def decode_paper_messages(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Every message decoded to paper fields, invalid values flagged.

    Invalid messages are also written, with their raw bytes, to a quarantine
    table (``quarantine_path``), so no bad value is lost.
    """
    M.quarantine(messages(spark, root)).write.mode("overwrite").parquet(
        quarantine_path or scratch_path(spark, "message-quarantine"))
    return M.decode_messages(messages(spark, root))


def paper_message_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Invalid messages with their raw bytes."""
    return M.quarantine(messages(spark, root))


def encode_paper_messages(spark: SparkSession, root: str) -> DataFrame:
    """Curated papers as one JSON message each, for the paper topic."""
    return M.encode_messages(curated_papers(spark, root))


def topic_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Message, validity, id and ordering counts per topic."""
    return _topic_reconciliation(messages(spark, root))


def unified_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Curated base and live papers, one row per id, with origin."""
    return _unified_corpus(raw_papers(spark, root), messages(spark, root))


def kpi_papers(spark: SparkSession, root: str, targets=TARGET_CATEGORIES, columns=None) -> DataFrame:
    return T.kpi_papers(messages(spark, root), targets, columns=columns)


def analysis_columns(spark: SparkSession, root: str) -> DataFrame:
    """KPI papers with date, year, category list and search text."""
    return T.analysis_columns(kpi_papers(spark, root))


def category_year_counts(spark: SparkSession, root: str, categories=None, out_dir: str | None = None) -> DataFrame:
    """Papers per target category and year, written as one CSV report with a header.

    A category subset narrows the paper selection and suffixes the report
    name (``_CO_OC``), so the full report is kept beside it. Returns the
    report as written.
    """
    selected = T.check_categories(categories)
    suffix = T.report_suffix(selected)
    out_dir = out_dir or scratch_path(spark, "category-year-report")
    counts = T.category_year_counts(kpi_papers(spark, root, selected, ()), selected)
    write_report(counts, out_dir, "category_year_counts", suffix, ["category", "year"])
    return read_report(spark, out_dir, "category_year_counts", suffix, "category string, year int, count bigint")


def top_authors(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The n most frequent author names."""
    return T.top_authors(kpi_papers(spark, root, columns=("authors",)), n)


def keyword_tags(spark: SparkSession, root: str) -> DataFrame:
    """KPI papers tagged with the tracked keyword phrases they contain."""
    return T.keyword_tags(kpi_papers(spark, root, columns=("title", "abstract")))


def citation_lookup_state(spark: SparkSession, root: str) -> DataFrame:
    """Current status and count per looked-up id."""
    return CI.citation_lookup_state(lookups(spark, root))


def keyword_trends(spark: SparkSession, root: str, keywords=T.DEFAULT_KEYWORDS,
                   min_reliable: int = 5) -> DataFrame:
    """Per keyword and year: papers, mean citations, reliability."""
    tags = T.keyword_tags(kpi_papers(spark, root, columns=("title", "abstract")), keywords)
    return T.keyword_trends(tags, citation_lookup_state(spark, root), keywords, min_reliable)


def growing_topics(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF.date(), least_papers: int = 5) -> DataFrame:
    """Phrases of the curated papers that are used more than a year before, with how well cited their papers are."""
    papers = checkpointed(curated_latest(spark, root).select("id", "title", "abstract", "submitted"))
    return _growing_topics(papers, citation_lookup_state(spark, root), as_of, least_papers)


def papers_with_citations(spark: SparkSession, root: str) -> DataFrame:
    """KPI papers with their citation count (null kept) and a ranking count."""
    kpi = kpi_papers(spark, root, columns=()).select("id", F.col("year").cast("int").alias("year"))
    return CI.with_citations(kpi, citation_lookup_state(spark, root))


def citations_for_age(spark: SparkSession, root: str, days: int = 90) -> DataFrame:
    """How well each paper is cited among those of its category submitted around the same time."""
    papers = curated_latest(spark, root).select("id", whitespace_tokens("categories").alias("categories"), "submitted")
    return CI.citations_for_age(papers, citation_lookup_state(spark, root), days)


def pending_citation_ids(spark: SparkSession, root: str) -> DataFrame:
    """Curated ids whose citation count still has to be fetched."""
    return CI.pending_citation_ids(curated_papers(spark, root), lookups(spark, root))


def author_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Author spellings grouped by decoded name."""
    return T.author_name_variants(raw_papers(spark, root))


def kpi_report(spark: SparkSession, root: str, categories=None, out_dir: str | None = None,
               keywords=T.DEFAULT_KEYWORDS, n_authors: int = 20) -> DataFrame:
    """The three trend reports from one shared selection, written as CSV files.

    The selection is persisted as a narrow projection, so the topic is decoded
    once for all three reports. Returns the reports as one long table
    (report, label, year, count, avg_citations, reliable) read back from the files.
    """
    selected = T.check_categories(categories)
    suffix = T.report_suffix(selected)
    out_dir = out_dir or scratch_path(spark, "kpi-report")
    # The selection is narrowed once, so all three reports see the same papers.
    base = (kpi_papers(spark, root, selected, ("authors", "title", "abstract"))
            .select("id", "year", "categories", "authors", "title", "abstract")
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        cat_year = T.category_year_counts(base, selected)
        authors = T.top_authors(base, n_authors)
        tags = T.keyword_tags(base, keywords)
        trends = T.keyword_trends(tags, CI.citation_lookup_state(lookups(spark, root)), keywords)
        write_report(cat_year, out_dir, "category_year_counts", suffix, ["category", "year"])
        write_report(authors, out_dir, "top_authors", suffix, [F.col("count").desc(), "author"])
        order = F.array_position(F.array(*[F.lit(k) for k in keywords]), F.col("keyword"))
        write_report(trends.withColumn("_o", order), out_dir, "keyword_trends", suffix,
                     ["_o", "year"])
    finally:
        base.unpersist()
    report = lambda name, schema: read_report(spark, out_dir, name, suffix, schema)
    cy = report("category_year_counts", "category string, year int, count bigint")
    ta = report("top_authors", "author string, count bigint")
    kt = report("keyword_trends", "keyword string, year int, paper_count bigint, avg_citations double, reliable boolean")
    null_d = F.lit(None).cast("double")
    null_b = F.lit(None).cast("boolean")
    return (cy.select(F.lit("category_year_counts").alias("report"), F.col("category").alias("label"),
                      "year", "count", null_d.alias("avg_citations"), null_b.alias("reliable"))
            .unionByName(ta.select(F.lit("top_authors").alias("report"), F.col("author").alias("label"),
                                   F.lit(None).cast("int").alias("year"), "count",
                                   null_d.alias("avg_citations"), null_b.alias("reliable")))
            .unionByName(kt.select(F.lit("keyword_trends").alias("report"), F.col("keyword").alias("label"),
                                   "year", F.col("paper_count").alias("count"), "avg_citations",
                                   "reliable")))


def backfill_citation_counts(spark: SparkSession, root: str, client, log_path: str | None = None,
                             **fetch_args) -> DataFrame:
    """Look up citation counts of curated ids still pending and append the replies.

    The given lookup log is read-only input; replies go to ``log_path``, a
    folder that later runs reuse, so a rerun only asks for ids that are
    still pending across both. Returns the whole log: given rows and every
    appended reply, in the lookup log's columns.
    """
    log_path = log_path or scratch_path(spark, "citation-replies")
    given = lookups(spark, root).select("id", "citation_count", "status", "fetched_at")
    log = given.unionByName(EN.read_replies(spark, log_path))
    pending = CI.pending_citation_ids(curated_papers(spark, root), log)
    appended = EN.backfill(pending, client, log_path, **fetch_args)
    return given.unionByName(appended)


def kpi_report_subset(spark: SparkSession, root: str, categories=("math.CO", "math.OC"),
                      out_dir: str | None = None) -> DataFrame:
    """The three trend reports for a subset of the target categories, written under a
    suffixed name (for example ``_CO_OC``) so the full report is kept beside it.

    Every report sees only papers listed in a selected category, which is how
    a shift of topics between fields shows (probability keywords fall when
    only combinatorics and optimisation are selected).
    """
    return kpi_report(spark, root, categories=categories, out_dir=out_dir)
