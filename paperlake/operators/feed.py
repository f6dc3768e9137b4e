"""Incremental feed polling: high-water marks, cutoffs, new entries and merged polls.

A mark is per category, so it is not Spark's single watermark. Marks only
move up (``greatest``), which makes the cutoff of every poll a running
maximum over earlier polls: all polls are processed in one declarative job,
with no loop on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlake.functions.dates import ts_lit
from paperlake.functions.text import whitespace_tokens
from paperlake.schemas import TARGET_CATEGORIES

ENTRY_COLUMNS = ("id", "category", "title", "authors", "categories", "abstract", "published", "update_date")
DEFAULT_POLL_AS_OF = dt.datetime(2024, 7, 1, 6, 0)


def with_poll_date(entries: DataFrame) -> DataFrame:
    """A poll is every page fetched on the same UTC date."""
    return entries.withColumn("poll_date", F.to_date("fetched_at"))


def _category_order(targets):
    return F.array_position(F.array(*[F.lit(t) for t in targets]), F.col("category"))


def merge_polls(entries: DataFrame, targets=TARGET_CATEGORIES) -> DataFrame:
    """One row per (poll_date, id): the copy from the last category in target order wins,
    then the larger page_id, then the later entry in the page; ``copies`` counts them."""
    dated = entries if "poll_date" in entries.columns else with_poll_date(entries)
    row = F.struct(*ENTRY_COLUMNS)
    order = F.struct(_category_order(targets).alias("c"), F.col("page_id"), F.col("entry_no"))
    merged = dated.groupBy("poll_date", "id").agg(F.max_by(row, order).alias("_r"),
                                                  F.count(F.lit(1)).alias("copies"))
    return merged.select("poll_date", *[F.col(f"_r.{c}").alias(c) for c in ENTRY_COLUMNS], "copies")


def read_marks(state: DataFrame) -> DataFrame:
    """Current mark per category from the append-only state: the largest non-null mark."""
    return (state.filter(F.col("high_water").isNotNull())
            .groupBy("category").agg(F.max("high_water").alias("high_water"), F.max("saved_at").alias("saved_at")))


def corpus_marks(papers: DataFrame, targets=TARGET_CATEGORIES) -> DataFrame:
    """Per target category: UTC midnight of the latest submission date, and that day's greatest id."""
    wanted = F.array(*[F.lit(t) for t in targets])
    cats = papers.select("id", "submitted",
                         F.explode(F.array_distinct(F.filter(whitespace_tokens("categories"),
                                                             lambda c: F.array_contains(wanted, c))))
                         .alias("category"))
    best = cats.filter(F.col("submitted").isNotNull()).groupBy("category").agg(
        F.max_by("id", F.struct("submitted", "id")).alias("latest_id"),
        F.max("submitted").alias("_d"))
    return best.select("category", F.col("_d").cast("timestamp").alias("high_water"), "latest_id")


def resolve_cutoffs(spark, state_marks: DataFrame, corpus: DataFrame, targets=TARGET_CATEGORIES,
                    as_of: dt.datetime = DEFAULT_POLL_AS_OF, since_hours: float | None = None) -> DataFrame:
    """Cutoff per target category: override, else saved mark, else corpus mark, else none."""
    cats = spark.createDataFrame([(t,) for t in targets], "category string")
    if since_hours is not None:
        cutoff = ts_lit(as_of - dt.timedelta(hours=since_hours))
        return cats.select("category", cutoff.alias("cutoff"), F.lit("override").alias("source"))
    joined = (cats.join(F.broadcast(state_marks.select("category", F.col("high_water").alias("_s"))),
                        "category", "left")
              .join(F.broadcast(corpus.select("category", F.col("high_water").alias("_c"))), "category", "left"))
    source = (F.when(F.col("_s").isNotNull(), F.lit("state"))
              .when(F.col("_c").isNotNull(), F.lit("corpus")).otherwise(F.lit("none")))
    return joined.select("category", F.coalesce("_s", "_c").alias("cutoff"), source.alias("source"))


def poll_cutoffs(entries: DataFrame, initial: DataFrame) -> DataFrame:
    """(poll_date, category, cutoff, new_mark) for every poll, in time order.

    The cutoff of a poll is the greatest of the initial cutoff and every
    published time parsed on that category's pages in earlier polls; the new
    mark also includes the poll's own entries. The per-poll table has one row
    per category and poll, so its window is small.
    """
    dated = entries if "poll_date" in entries.columns else with_poll_date(entries)
    per_poll = dated.groupBy("category", "poll_date").agg(F.max("published").alias("_latest"))
    before = Window.partitionBy("category").orderBy("poll_date").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("category").orderBy("poll_date").rowsBetween(Window.unboundedPreceding, 0)
    marks = per_poll.select("category", "poll_date",
                            F.max("_latest").over(before).alias("_prev"), F.max("_latest").over(upto).alias("_now"))
    joined = marks.join(F.broadcast(initial.select("category", "cutoff")), "category")
    return joined.select("poll_date", "category",
                         F.greatest("cutoff", "_prev").alias("cutoff"),
                         F.greatest("cutoff", "_now").alias("new_mark"))


def new_entries(entries: DataFrame, cutoffs: DataFrame, targets=TARGET_CATEGORIES) -> DataFrame:
    """Entries published strictly after their page category's cutoff in that poll, merged per id."""
    dated = entries if "poll_date" in entries.columns else with_poll_date(entries)
    eligible = (dated.join(cutoffs.select("poll_date", "category", "cutoff"), ["poll_date", "category"])
                .filter(F.col("published") > F.col("cutoff")))
    return merge_polls(eligible, targets).drop("copies")


def final_marks(cutoffs: DataFrame, initial: DataFrame) -> DataFrame:
    """Mark per target category after the last poll; categories without entries keep theirs."""
    last = cutoffs.groupBy("category").agg(F.max("new_mark").alias("_m"))
    return (initial.join(last, "category", "left")
            .select("category", F.greatest("cutoff", "_m").alias("high_water")))
