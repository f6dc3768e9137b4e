"""Question-log jobs: routing, trend lookups, grounded answers, and the mixed router."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.functions.models import KeywordRouterModel, TemplateModel, generate
from paperlake.functions.text import whitespace_tokens
from paperlake.operators import prompts as P
from paperlake.operators import questions as Q
from paperlake.operators import experts as X
from paperlake.operators import search as S
from paperlake.operators.trends import DEFAULT_KEYWORDS
from paperlake.plans import kpi
from paperlake.plans.curation import curated_latest
from paperlake.plans.evaluation import latest_paper_vectors, materialize
from paperlake.plans.search import DEFAULT_ENCODER, paper_index, nearest_papers, questions
from paperlake.plans.statements import StatementSearch
from paperlake.session import scratch_path
from paperlake.sources.reports import write_report
from paperlake.tables import read_table

SOURCES_PER_ANSWER = 5


def classify_questions(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based route per logged question (theorem, advisor, trend or null)."""
    return Q.classify_questions(questions(spark, root))


def classify_fallback(spark: SparkSession, root: str, model=None, routes_path: str | None = None) -> DataFrame:
    """Routes by rules, with only unlabelled questions sent to the passed-in model.

    The routes are written once to ``routes_path`` and returned as stored, so
    the model is asked once per question however often the result is read.
    """
    routes = Q.classify_with_fallback(questions(spark, root), model or KeywordRouterModel())
    path = routes_path or scratch_path(spark, "question-routes")
    routes.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def trend_lookup_for_questions(spark: SparkSession, root: str) -> DataFrame:
    """Keyword-trend rows for the tracked keywords each trend question names (or all)."""
    labelled = questions(spark, root).withColumn("route", Q.rule_route("question"))
    trend_qs = labelled.filter(F.col("route") == "trend")
    return Q.trend_lookup(trend_qs, kpi.keyword_trends(spark, root), DEFAULT_KEYWORDS)


def _answer_prompts(spark: SparkSession, qs: DataFrame, index: DataFrame, encoder,
                    num_candidates: int | None = None) -> DataFrame:
    vectors = materialize(spark, S.question_vectors(qs, encoder))
    hits = nearest_papers(vectors, index, SOURCES_PER_ANSWER, num_candidates, since_col="since")
    return P.answer_prompts(hits, index, qs)


def answer_prompts(spark: SparkSession, root: str, encoder=DEFAULT_ENCODER,
                   num_candidates: int | None = None, index_path: str | None = None) -> DataFrame:
    """One grounded prompt per question from its five nearest eligible papers.

    ``num_candidates`` (max(100, 20k) in the original search) makes the search
    of questions without a date bound approximate.
    """
    index = paper_index(spark, root, encoder, index_path)
    qs = questions(spark, root).select("query_id", "question", "since")
    return _answer_prompts(spark, qs, index, encoder, num_candidates)


def answer_questions(spark: SparkSession, root: str, encoder=DEFAULT_ENCODER, model=None,
                     answers_path: str | None = None, num_candidates: int | None = None,
                     index_path: str | None = None) -> DataFrame:
    """Grounded answers: five sources per question, a prompt, and the model's reply.

    The answers are written once to ``answers_path`` and returned as stored,
    so later actions never call the model again.
    """
    prompts = answer_prompts(spark, root, encoder, num_candidates, index_path)
    answers = prompts.select("query_id", "source_ids", generate("prompt", model or TemplateModel()).alias("answer"))
    path = answers_path or scratch_path(spark, "answers")
    answers.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def trace_answers(spark: SparkSession, root: str, answer, k: int = 5, report_dir: str | None = None) -> DataFrame:
    """Every answer with the papers it names as its sources: query_id, source_ids, reply, sources, unknown, status.

    Questions and papers are compared by their stored vectors. ``answer`` takes a question's id and its prompt, which asks for a list of
    sources, and returns the reply. The number of answers per status is written as the report ``answer_status``.
    """
    vectors = latest_paper_vectors(spark, root).where("field = 'abstract'").select("id", "embedding")
    index = materialize(spark, curated_latest(spark, root).withColumn("categories", whitespace_tokens("categories")).join(vectors, "id"))
    asked = S.questions_with_text(questions(spark, root)).select("query_id", "question", "since").join(read_table(spark, root, "question_vectors"), "query_id")
    asked = materialize(spark, asked)
    prompts = P.answer_prompts(S.semantic_search(asked, index, k, since_col="since"), index, asked)
    prompts = prompts.withColumn("prompt", F.concat("prompt", F.lit("\n\nEnd with a line 'Sources:' that lists the numbers of the sources you relied on, for example 'Sources: [1], [3]'.")))

    @F.pandas_udf("string")
    def reply(query_ids: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series([answer(query_id, text) for query_id, text in zip(query_ids, texts)], dtype=object)

    replies = materialize(spark, prompts.select("query_id", "source_ids", reply("query_id", "prompt").alias("reply")))
    traced = P.traced_answers(replies)
    write_report(traced.groupBy("status").count(), report_dir or scratch_path(spark, "answer-status"), "answer_status", order=["status"])
    return traced


def answer_mixed(spark: SparkSession, root: str, encoder=DEFAULT_ENCODER, model=None,
                 router=None, index_path: str | None = None) -> DataFrame:
    """Route every question by its label and collect (query_id, route, answer).

    rag questions get a grounded answer, advisor questions an expert
    recommendation (their interests, else the question, as the query),
    theorem questions a statement answer and trend questions a summary of
    their keyword-trend rows. Each route runs as one job over its own subset.
    """
    model = model or TemplateModel()
    all_qs = questions(spark, root)
    routes = materialize(spark, Q.classify_with_fallback(all_qs, router or KeywordRouterModel()))
    qs = all_qs.join(routes.filter(F.col("route").isNotNull()), "query_id")
    index = paper_index(spark, root, encoder, index_path)

    rag_qs = qs.filter(F.col("route") == "rag").select("query_id", "question", "since")
    rag = (_answer_prompts(spark, rag_qs, index, encoder)
           .select("query_id", F.lit("rag").alias("route"), generate("prompt", model).alias("answer")))

    adv = qs.filter(F.col("route") == "advisor")
    interest_text = F.array_join("interests", " and ")
    adv_qs = adv.select("query_id", F.when(F.coalesce(F.exists("interests", lambda i: F.trim(i) != ""), F.lit(False)),
                                           interest_text).otherwise(F.col("question")).alias("question"))
    adv_vectors = materialize(spark, S.question_vectors(adv_qs, encoder))
    hits = S.semantic_search(adv_vectors, index, 50)
    edges = X.paper_author_edges(read_table(spark, root, "paper_authors"))
    stats = X.author_hit_stats(X.hit_authors(hits, edges), kpi.citation_lookup_state(spark, root))
    profiles = read_table(spark, root, "author_profiles")
    shortlist = X.expert_shortlist(X.rank_experts(stats), profiles)
    advisor = (X.expert_prompts(shortlist, adv_qs)
               .select("query_id", F.lit("advisor").alias("route"), generate("prompt", model).alias("answer")))

    thm_qs = qs.filter(F.col("route") == "theorem").select("query_id", "question", "since")
    search = StatementSearch(spark, root, encoder, index=index, asked=thm_qs)
    theorem = (search.prompts(read_table(spark, root, "works"))
               .select("query_id", F.lit("theorem").alias("route"), generate("prompt", model).alias("answer")))

    trend_qs = qs.filter(F.col("route") == "trend").select("query_id", "question")
    lines = Q.trend_lookup(trend_qs, kpi.keyword_trends(spark, root), DEFAULT_KEYWORDS).select(
        "query_id", "keyword", "year",
        F.format_string("%s %d: %d papers, mean citations %s%s", F.col("keyword"), F.col("year"),
                        F.col("paper_count"), F.coalesce(F.col("avg_citations").cast("string"), F.lit("n/a")),
                        F.when(F.col("reliable"), F.lit("")).otherwise(F.lit(" (few papers)"))).alias("line"))
    trend = (lines.groupBy("query_id")
             .agg(F.array_sort(F.collect_list(F.struct("keyword", "year", "line"))).alias("_l"))
             .select("query_id", F.lit("trend").alias("route"),
                     F.array_join(F.transform("_l", lambda s: s["line"]), "\n").alias("answer")))

    result = rag.unionByName(advisor).unionByName(theorem).unionByName(trend)
    path = scratch_path(spark, "mixed-answers")
    result.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
