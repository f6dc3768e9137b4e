"""The whole way from the metadata dump to the trend reports: curate, publish, land, report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paperlake.functions.dates import parse_ymd
from paperlake.functions.latex import decode_latex_col
from paperlake.operators import trends as T
from paperlake.operators.curate import latest_per_id
from paperlake.plans.curation import curated_papers
from paperlake.plans.kpi import citation_lookup_state
from paperlake.session import checkpointed, scratch_path
from paperlake.sources.messages import publish
from paperlake.sources.reports import read_report, write_report
from paperlake.streaming import topic as TP

REPORT = "position int, name string, year int, papers bigint, avg_citations double, reliable boolean"


def _numbered(rows: DataFrame, *order) -> DataFrame:
    """``rows`` of a report, which are few, with their place in it and the columns of all reports."""
    placed = rows.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return placed.withColumns({"avg_citations": F.lit(None).cast("double"), "reliable": F.lit(None).cast("boolean")} if "reliable" not in rows.columns else {})


def trend_reports(papers: DataFrame, citations: DataFrame, keywords=T.DEFAULT_KEYWORDS, n_authors: int = 20) -> dict[str, DataFrame]:
    """The three trend reports over ``papers`` (one row per id, with date and year), each in the columns of ``REPORT``."""
    counts = _numbered(T.category_year_counts(papers).withColumnsRenamed({"category": "name", "count": "papers"}), "name", "year")
    order = [F.desc("papers"), F.asc("name")]
    authors = _numbered(T.author_counts(papers).withColumnsRenamed({"author": "name", "count": "papers"}).orderBy(*order).limit(n_authors), *order)
    trends = T.keyword_trends(T.keyword_tags(papers, keywords), citations, keywords).withColumnsRenamed({"keyword": "name", "paper_count": "papers"})
    place = F.array_position(F.array(*[F.lit(k) for k in keywords]), F.col("name"))
    reports = {"category_year": counts, "top_authors": authors.withColumns({"name": decode_latex_col("name"), "year": F.lit(None).cast("int")}),
               "keyword_trends": _numbered(trends, place, "year")}
    columns = [field.split()[0] for field in REPORT.split(", ")]
    return {name: report.select(*columns) for name, report in reports.items()}


def refresh_trend_reports(spark: SparkSession, root: str, topic_path: str | None = None, landing_root: str | None = None,
                          report_dir: str | None = None) -> DataFrame:
    """Curates the dump, publishes each row to the replay topic, lands the whole topic, and writes the three trend reports from that landing.

    A landing counts only once it holds every message of the topic. With the paths of an earlier run, the topic grows and is landed anew, and
    as each paper counts once, the reports stay the same for the same dump. Returns the reports as written: report, position, name, year,
    papers, avg_citations, reliable.
    """
    topic_path, landing_root = topic_path or scratch_path(spark, "replay-topic"), landing_root or scratch_path(spark, "landings")
    report_dir = report_dir or scratch_path(spark, "trend-reports")
    published = publish(curated_papers(spark, root), topic_path, "replay")
    messages = spark.read.parquet(topic_path).where("topic = 'replay'").count()
    run = TP.land_topic(spark, topic_path, landing_root, expected=messages)
    landed = TP.landing_counts(spark, run).select(F.lit(published).alias("published"), F.lit(messages).alias("messages"), (F.col("consumed") - F.col("invalid")).alias("landed"), "invalid")
    write_report(landed, report_dir, "reconciliation")
    papers = latest_per_id(TP.landed_papers(spark, TP.current_landing(spark, landing_root))).withColumn("date", parse_ymd("submitted"))
    papers = checkpointed(papers.withColumn("year", F.year("date")))
    written = []
    for name, report in trend_reports(papers, citation_lookup_state(spark, root)).items():
        write_report(report, report_dir, name, order=["position"])
        written.append(read_report(spark, report_dir, name, schema=REPORT).select(F.lit(name).alias("report"), "*"))
    return reduce(DataFrame.unionByName, written)
