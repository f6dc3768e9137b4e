"""Live feed jobs: parse landed poll pages, select new entries per poll, advance the marks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.operators import feed as FD
from paperlake.plans.curation import curated_papers
from paperlake.plans.evaluation import materialize
from paperlake.session import scratch_path
from paperlake.sources import feeds as FS
from paperlake.sources.messages import publish
from paperlake.tables import read_table

DEFAULT_POLL_DATE = dt.date(2024, 7, 1)


def _parsed(spark: SparkSession, root: str, poll_date: dt.date | None = None) -> DataFrame:
    """The landed pages, parsed once; with ``poll_date`` only those of that poll."""
    pages = read_table(spark, root, "feed_pages")
    if poll_date is not None:
        pages = pages.filter(F.to_date("fetched_at") == F.lit(poll_date))
    return materialize(spark, FS.parse_pages(pages))


def parse_feed_pages(spark: SparkSession, root: str, counts_path: str | None = None) -> DataFrame:
    """One paper row per entry of every well-formed landed page.

    The pages rejected as broken and the entries dropped for a missing id or
    published time are counted and written to ``counts_path``.
    """
    parsed = _parsed(spark, root)
    FS.parse_counts(parsed).write.mode("overwrite").parquet(counts_path or scratch_path(spark, "feed-parse-counts"))
    return FS.feed_entries(parsed).drop("entry_no")


def feed_parse_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pages rejected as broken and entries dropped for a missing id or published time."""
    return FS.parse_counts(_parsed(spark, root))


def merge_category_feeds(spark: SparkSession, root: str) -> DataFrame:
    """One row per poll and paper id; the last category's copy wins."""
    return FD.merge_polls(FS.feed_entries(_parsed(spark, root)))


def read_poll_marks(spark: SparkSession, root: str) -> DataFrame:
    """Current saved mark per category; marks never move back."""
    return FD.read_marks(read_table(spark, root, "poll_state"))


def category_high_water_marks(spark: SparkSession, root: str) -> DataFrame:
    """Marks bootstrapped from the curated corpus."""
    return FD.corpus_marks(curated_papers(spark, root))


def resolve_poll_cutoffs(spark: SparkSession, root: str, as_of: dt.datetime = FD.DEFAULT_POLL_AS_OF,
                         since_hours: float | None = None) -> DataFrame:
    """Cutoff per target category and where it came from."""
    return FD.resolve_cutoffs(spark, read_poll_marks(spark, root), category_high_water_marks(spark, root),
                              as_of=as_of, since_hours=since_hours)


def publish_live_messages(spark: SparkSession, emitted: DataFrame, topic_path: str, topic: str = "live") -> None:
    """Append emitted feed rows to a topic landing as (seq, topic, ts, value) messages.

    Messages go in poll and publication order; ``seq`` continues after the
    largest offset already in the landing, so consumers that keep the first
    copy per id see the order in which entries were published.
    """
    ordered = emitted.orderBy("poll_date", "published", "id")
    papers = (ordered.withColumn("submitted", F.to_date("published"))
              .withColumn("update_date", F.date_format("update_date", "yyyy-MM-dd")))
    publish(papers, topic_path, topic)


def _one_poll(spark: SparkSession, root: str, poll_date: dt.date, cutoffs: DataFrame):
    entries = FD.with_poll_date(FS.feed_entries(_parsed(spark, root, poll_date)))
    per_poll = cutoffs.select(F.lit(poll_date).alias("poll_date"), "category", "cutoff")
    emitted = FD.new_entries(entries, per_poll).drop("poll_date")
    latest = entries.groupBy("category").agg(F.max("published").alias("_latest"))
    marks = (cutoffs.join(latest, "category", "left")
             .select("category", F.greatest("cutoff", "_latest").alias("high_water")))
    return emitted, marks


def select_new_feed_entries(spark: SparkSession, root: str, poll_date: dt.date = DEFAULT_POLL_DATE,
                            topic_path: str | None = None, state_path: str | None = None) -> DataFrame:
    """Entries of one poll published after their category's cutoff, merged per id.

    The entries are delivered to the live topic first and the new marks are
    saved to the poll state only afterwards (see :func:`deliver_poll`).
    """
    emitted = deliver_poll(spark, root, topic_path or scratch_path(spark, "live-topic"),
                           state_path or scratch_path(spark, "poll-state"), poll_date)
    return emitted.drop("poll_date")


def deliver_poll(spark: SparkSession, root: str, topic_path: str, state_path: str,
                 poll_date: dt.date = DEFAULT_POLL_DATE) -> DataFrame:
    """Publish one poll's new entries as messages, then save the new marks.

    The marks are appended only after the messages are written, so a failure
    in between re-emits entries (absorbed downstream by the upsert) instead of
    losing them.
    """
    emitted, marks = _one_poll(spark, root, poll_date, resolve_poll_cutoffs(spark, root))
    emitted = materialize(spark, emitted.withColumn("poll_date", F.lit(poll_date)))
    publish_live_messages(spark, emitted, topic_path)
    marks.withColumn("saved_at", F.current_timestamp()).write.mode("append").parquet(state_path)
    return emitted


def live_feed_update(spark: SparkSession, root: str, topic_path: str | None = None,
                     state_path: str | None = None, counts_path: str | None = None) -> DataFrame:
    """Every landed poll in time order: new entries per poll, published as messages,
    with the final marks appended to the poll state afterwards and the entries
    fetched and emitted per poll and category written to ``counts_path``."""
    entries = materialize(spark, FD.with_poll_date(FS.feed_entries(_parsed(spark, root))))
    initial = resolve_poll_cutoffs(spark, root)
    cutoffs = materialize(spark, FD.poll_cutoffs(entries, initial))
    emitted = materialize(spark, FD.new_entries(entries, cutoffs))
    publish_live_messages(spark, emitted, topic_path or scratch_path(spark, "live-topic"))
    _feed_counts(entries, emitted).write.mode("overwrite").parquet(counts_path or scratch_path(spark, "feed-counts"))
    (FD.final_marks(cutoffs, initial).filter(F.col("high_water").isNotNull())
     .withColumn("saved_at", F.current_timestamp())
     .write.mode("append").parquet(state_path or scratch_path(spark, "poll-state")))
    return emitted.select("poll_date", *FD.ENTRY_COLUMNS)


def _feed_counts(entries: DataFrame, emitted: DataFrame) -> DataFrame:
    fetched = entries.groupBy("poll_date", "category").agg(F.count(F.lit(1)).alias("fetched"))
    sent = emitted.groupBy("poll_date", "category").agg(F.count(F.lit(1)).alias("emitted"))
    return (fetched.join(sent, ["poll_date", "category"], "left")
            .select("poll_date", "category", "fetched", F.coalesce("emitted", F.lit(0)).alias("emitted")))
