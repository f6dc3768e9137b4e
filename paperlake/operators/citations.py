"""Citation counts: resolving the lookup log, attaching counts, and what is left to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlake.schemas import TARGET_CATEGORIES
from paperlake.session import checkpointed


def citation_lookup_state(lookups: DataFrame) -> DataFrame:
    """One row per id: current status, count of the latest ok reply, attempts, last fetch.

    Status is 'ok' if any attempt succeeded, else 'not_found' if any says so,
    else 'failed'. One aggregation by id with a partial aggregate per partition.
    """
    ok = F.col("status") == "ok"
    state = lookups.groupBy("id").agg(
        F.count_if(ok).alias("_ok"),
        F.count_if(F.col("status") == "not_found").alias("_nf"),
        F.max_by(F.when(ok, F.col("citation_count")),
                 F.when(ok, F.struct("fetched_at", "citation_count"))).alias("_count"),
        F.count(F.lit(1)).alias("attempts"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    status = (F.when(F.col("_ok") > 0, F.lit("ok"))
              .when(F.col("_nf") > 0, F.lit("not_found"))
              .otherwise(F.lit("failed")))
    return state.select(
        "id", status.alias("status"),
        F.when(F.col("_ok") > 0, F.col("_count")).alias("citation_count"),
        "attempts", "last_fetched_at",
    )


def with_citations(papers: DataFrame, state: DataFrame) -> DataFrame:
    """Left join of one state row per id: papers never fan out, missing counts stay null.

    ``for_ranking`` replaces a missing count by 0, as expert ranking needs.
    """
    counts = state.select("id", "citation_count")
    return (papers.join(counts, "id", "left")
            .withColumn("for_ranking", F.coalesce(F.col("citation_count"), F.lit(0).cast("bigint"))))


def pending_citation_ids(paper_ids: DataFrame, lookups: DataFrame) -> DataFrame:
    """Ids still to fetch: never looked up, or every attempt failed (with the failure count)."""
    ids = paper_ids.select("id").distinct()
    per_id = lookups.groupBy("id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("status") == "failed").alias("_failed"),
    )
    joined = ids.join(per_id, "id", "left")
    pending = joined.filter(F.col("_rows").isNull() | (F.col("_rows") == F.col("_failed")))
    return pending.select(
        "id",
        F.when(F.col("_rows").isNull(), F.lit("never")).otherwise(F.lit("failed")).alias("reason"),
        F.coalesce(F.col("_failed"), F.lit(0)).cast("bigint").alias("failures"),
    )


def citations_for_age(papers: DataFrame, counts: DataFrame, days: int = 90, targets=TARGET_CATEGORIES) -> DataFrame:
    """How each paper's citations compare with those of its peers: (id, category, submitted, citations, peers, share).

    Peers are the other papers of a target category submitted at most ``days`` before or after it; ``share`` is the part of them with fewer
    citations, equal ones counting half. ``papers`` are (id, categories, submitted) and ``counts`` (id, citation_count).

    Papers are first counted by category, day and citations. Each count is handed to all days it is near to, where one running sum ranks all
    counts of a day, so no paper ever meets another one.
    """
    category = F.explode(F.array_intersect("categories", F.array(*[F.lit(t) for t in targets]))).alias("category")
    cited = papers.join(counts.select("id", F.col("citation_count").alias("citations")).where("citations is not null"), "id")
    listed = checkpointed(cited.select("id", category, "submitted", "citations"))
    cells = listed.groupBy("category", "submitted", "citations").agg(F.count(F.lit(1)).alias("n"))
    near = F.sequence(F.date_sub("submitted", days), F.date_add("submitted", days))
    around = cells.select("category", F.explode(near).alias("submitted"), "citations", "n")
    around = around.join(cells.select("category", "submitted").distinct(), ["category", "submitted"], "left_semi")
    around = around.groupBy("category", "submitted", "citations").agg(F.sum("n").alias("n"))
    day = Window.partitionBy("category", "submitted")
    upto = day.orderBy("citations").rowsBetween(Window.unboundedPreceding, 0)
    ranked = around.select("category", "submitted", "citations", (F.sum("n").over(day) - 1).alias("peers"), (F.sum("n").over(upto) - F.col("n")).alias("fewer"), "n")
    beaten = F.col("fewer") + (F.col("n") - 1) / 2
    return listed.join(ranked, ["category", "submitted", "citations"]).select(
        "id", "category", "submitted", "citations", "peers", F.when(F.col("peers") > 0, beaten / F.col("peers")).alias("share"))
