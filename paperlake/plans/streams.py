"""Streaming jobs over the paper topic table, each run from the earliest message until caught up.

Each call uses a fresh work folder below the checkpoint folder; the
functions in :mod:`paperlake.streaming` take an explicit folder to resume a
long-lived stream instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.operators import search as S
from paperlake.plans import feed
from paperlake.plans.evaluation import materialize
from paperlake.plans.search import DEFAULT_ENCODER, build_paper_index, question_vectors, questions
from paperlake.session import scratch_path
from paperlake.streaming import alerts as AL
from paperlake.streaming import feed as FDS
from paperlake.streaming import index as IX
from paperlake.streaming import topic as TP
from paperlake.tables import table_path


def dedup_live_stream(spark: SparkSession, root: str) -> DataFrame:
    """First message per paper id of the live topic, read as a stream."""
    return TP.dedup_live_stream(spark, table_path(root, "paper_messages"), scratch_path(spark, "dedup-live"))


def category_year_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Category-year counts maintained incrementally from the replay topic."""
    return TP.category_year_counts_stream(spark, table_path(root, "paper_messages"),
                                          scratch_path(spark, "category-year-stream"))


def land_replay_topic(spark: SparkSession, root: str) -> DataFrame:
    """The replay topic landed as paper rows, redeliveries included."""
    run_dir = TP.land_topic(spark, table_path(root, "paper_messages"), scratch_path(spark, "landed-replay"))
    return TP.landed_papers(spark, run_dir)


def live_index(spark: SparkSession, root: str, encoder=DEFAULT_ENCODER) -> DataFrame:
    """The base index with the papers of the live topic, in all columns that searches take."""
    base = build_paper_index(spark, root, encoder)
    work_dir = scratch_path(spark, "live-consumer")
    IX.consume_live(spark, table_path(root, "paper_messages"), work_dir, encoder)
    return IX.current_index(spark, base, work_dir)


def consume_live_updates(spark: SparkSession, root: str, encoder=DEFAULT_ENCODER) -> DataFrame:
    """The search index after consuming the live topic: live papers upserted into the base index."""
    return live_index(spark, root, encoder).drop("update_date")


def store_live_index(spark: SparkSession, root: str, path: str, encoder=DEFAULT_ENCODER) -> None:
    """Stores the index with the live papers in it, for searches to come."""
    S.write_index(live_index(spark, root, encoder), path, "error")


def search_stored_index(spark: SparkSession, root: str, k: int = 5, encoder=DEFAULT_ENCODER, index_path: str | None = None) -> DataFrame:
    """The k papers nearest to each question, with their stored columns, from an index stored by :func:`store_live_index`.

    Only questions are embedded, and the index isn't changed. Without ``index_path`` an index is stored first. A question with a
    date bound sees only papers submitted from then on.
    """
    if index_path is None:
        index_path = scratch_path(spark, "live-index")
        store_live_index(spark, root, index_path, encoder)
    index = spark.read.parquet(index_path)
    hits = S.semantic_search(question_vectors(spark, root, encoder), index, k, since_col="since")
    return hits.join(index.select("id", "title", "authors", "categories", "submitted", "origin"), "id").select(
        "query_id", "rank", "id", "score", "title", "authors", "categories", "submitted", "origin")


def alert_on_new_papers(spark: SparkSession, root: str, k: int = 5, encoder=DEFAULT_ENCODER, work_dir: str | None = None) -> DataFrame:
    """Every new paper of the live topic that was among the k nearest to a logged question when it arrived.

    ``work_dir`` keeps the state of the watch; a later run with the same folder goes on where the last one stopped.
    """
    base = build_paper_index(spark, root, encoder)
    asked = S.question_vectors(questions(spark, root).select("query_id", "question", "since", "asked_at"), encoder)
    work_dir = work_dir or scratch_path(spark, "question-watch")
    AL.watch_topic(spark, table_path(root, "paper_messages"), work_dir, encoder, base, materialize(spark, asked.drop("question")), k)
    return AL.alerts(spark, work_dir)


def land_replay_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages consumed and messages dropped as invalid by one landing of the replay topic."""
    run_dir = TP.land_topic(spark, table_path(root, "paper_messages"), scratch_path(spark, "landed-replay"))
    return TP.landing_counts(spark, run_dir)


def live_feed_stream(spark: SparkSession, root: str) -> DataFrame:
    """The live feed update run as a stream over the landed pages.

    Starts from the resolved cutoffs (saved marks, else corpus marks) and
    keeps its own marks between micro-batches; over pages landed one poll
    per batch it emits what the batch update emits.
    """
    initial = feed.resolve_poll_cutoffs(spark, root)
    return FDS.feed_update_stream(spark, table_path(root, "feed_pages"), scratch_path(spark, "feed-stream"), initial)


def live_index_provenance(spark: SparkSession, root: str, encoder=DEFAULT_ENCODER) -> DataFrame:
    """One row per live paper the index consumer embedded: id, message offset and time, title,
    and the micro-batch that indexed it, so every live row in the index can be traced to its message."""
    work_dir = scratch_path(spark, "live-consumer")
    IX.consume_live(spark, table_path(root, "paper_messages"), work_dir, encoder)
    log = IX.provenance_log(spark, work_dir)
    if log is None:
        return spark.createDataFrame([], "id string, seq bigint, ts timestamp, title string, indexed_batch int")
    return log.select("id", "seq", "ts", "title", F.col("indexed_batch").cast("int").alias("indexed_batch"))


def live_update_run(spark: SparkSession, root: str, encoder=DEFAULT_ENCODER) -> DataFrame:
    """One scheduled live update: select new entries from every landed poll, publish them
    to a live topic, then consume that topic into the search index.

    Returns the index after the run; entries published by the poll are
    searchable when it ends, and consuming the same topic again adds nothing.
    """
    topic_path = scratch_path(spark, "live-topic")
    feed.live_feed_update(spark, root, topic_path=topic_path, state_path=scratch_path(spark, "poll-state"))
    base = build_paper_index(spark, root, encoder)
    work_dir = scratch_path(spark, "live-consumer")
    IX.consume_live(spark, topic_path, work_dir, encoder)
    return IX.current_index(spark, base, work_dir).drop("update_date")
