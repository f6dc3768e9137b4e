"""Routing logged questions to the answer, expert, statement or trend job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.functions.models import generate

# Routing rules, tried in this order; the first group with a matching pattern wins.
DEFAULT_RULES = (
    ("theorem", (r"\btheorem\b", r"\bprove[sd]?\b", r"\bproof\b", r"\blemma\b", r"\bproposition\b",
                 r"\bcorollary\b")),
    ("advisor", (r"\badvisor\b", r"\bsupervisor\b", r"\bresearchers?\b", r"who (works|studies|is working)",
                 r"\bcollaborat", r"\bphd\b")),
    ("trend", (r"\btrend", r"how many papers", r"\bgrowth\b", r"growing", r"over the years", r"over time",
               r"\bpopular(ity)?\b")),
)

# Labels a model reply may name, in the order they are looked for; the first is the default.
REPLY_LABELS = ("rag", "theorem", "advisor", "trend")


def rule_route(question_col="question", rules=DEFAULT_RULES):
    """The first rule group whose pattern occurs in the lower-cased question; null otherwise."""
    text = F.lower(F.col(question_col))
    expr = None
    for route, patterns in rules:
        cond = text.rlike("(?U)(" + "|".join(patterns) + ")")
        expr = F.when(cond, F.lit(route)) if expr is None else expr.when(cond, F.lit(route))
    return F.when(F.coalesce(F.col(question_col), F.lit("")) != "", expr)


def classify_questions(questions: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """(query_id, route) for every question; unmatched, null or empty questions get null."""
    return questions.select("query_id", rule_route("question", rules).alias("route"))


def route_prompt(question_col="question"):
    return F.concat(F.lit("Classify the question as one of: rag, theorem, advisor, trend. "
                          "Reply with the label only.\nQuestion: "), F.col(question_col))


def reply_label(reply_col="reply", labels=REPLY_LABELS):
    """The first label (in list order) that occurs in the reply, else the first label."""
    text = F.lower(F.col(reply_col))
    expr = None
    for label in labels:
        cond = F.contains(text, F.lit(label))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.coalesce(expr, F.lit(labels[0]))


def classify_with_fallback(questions: DataFrame, model, rules=DEFAULT_RULES) -> DataFrame:
    """Rules first; only questions they leave unlabelled (and non-empty) go to the model.

    Returns (query_id, route, reason): reason is 'rule', 'model' or 'empty'.
    """
    labelled = questions.select("query_id", "question", rule_route("question", rules).alias("route"))
    by_rule = (labelled.filter(F.col("route").isNotNull())
               .select("query_id", "route", F.lit("rule").alias("reason")))
    pending = labelled.filter(F.col("route").isNull())
    empty = F.coalesce(F.col("question"), F.lit("")) == ""
    blank = pending.filter(empty).select("query_id", F.lit(None).cast("string").alias("route"),
                                         F.lit("empty").alias("reason"))
    asked = (pending.filter(~empty)
             .select("query_id", generate(route_prompt("question"), model).alias("reply"))
             .select("query_id", reply_label("reply").alias("route"), F.lit("model").alias("reason")))
    return by_rule.unionByName(asked).unionByName(blank)


def matched_keywords(question_col="question", keywords=()):
    """Tracked keywords named in the question (case-insensitive substring), or all of them."""
    words = F.array(*[F.lit(k) for k in keywords])
    text = F.lower(F.coalesce(F.col(question_col), F.lit("")))
    hits = F.filter(words, lambda k: F.contains(text, F.lower(k)))
    return F.when(F.size(hits) > 0, hits).otherwise(words)


def trend_lookup(trend_questions: DataFrame, trends: DataFrame, keywords) -> DataFrame:
    """One row per trend question and keyword-trend row of the keywords it names (or all).

    The trend table has one row per keyword and year, so it is broadcast.
    """
    asked = trend_questions.select("query_id", F.explode(matched_keywords("question", keywords)).alias("keyword"))
    return (asked.join(F.broadcast(trends), "keyword")
            .select("query_id", "keyword", "year", "paper_count", "avg_citations", "reliable"))
