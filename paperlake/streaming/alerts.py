"""Standing questions over the live topic: each new paper is reported to the questions it is among the best hits of.

A question keeps the k best papers it has seen so far, and the last of them is the bar that a new paper must pass. New papers are few at a
time, so they are sent to the questions; the index is only searched for questions without hits yet, and for those that lose one because
its paper is revised. Papers count in the order of their offsets, also within a micro-batch, so borders between batches don't matter.

Hits and alerts are stored by batch. A batch that runs again starts from the hits before it and writes the same alerts to the same place.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.functions.vectors import round6, stack
from paperlake.operators.search import semantic_search
from paperlake.session import checkpointed
from paperlake.streaming.index import IndexUpserts, current_index
from paperlake.streaming.topic import _batches, _write_batch, read_topic_stream, run_available

# New papers that are sent to the questions at a time.
ARRIVALS = 4096
# Questions that a task compares with them at once.
QUESTION_ROWS = 1024

_HIT = "struct<score: double, id: string>"
_ALERT = "struct<id: string, rank: int, score: double>"


def ranked_arrivals(hits: list[tuple[float, str]], leaving: dict[int, tuple[float, str]], arriving: dict[int, tuple[float, str]],
                    k: int) -> tuple[list[tuple[int, int]], list[tuple[float, str]]]:
    """The arrivals that rank within k when they come, as (number, rank), and the k best papers after all of them.

    Papers are (-score, id), so smaller is better. ``hits`` are the best of those that stay throughout; the paper ``leaving[n]`` is there
    until arrival n replaces it.
    """
    present, found = sorted([*hits, *leaving.values()]), []
    for number in sorted({*leaving, *arriving}):
        if number in leaving:
            present.pop(bisect_left(present, leaving[number]))
        if number in arriving:
            rank = bisect_left(present, arriving[number]) + 1
            if rank <= k:
                found.append((number, rank))
            insort(present, arriving[number])
    return found, present[:k]


def meet_arrivals(watched: DataFrame, arrivals: pd.DataFrame, replaced: pd.DataFrame, k: int) -> DataFrame:
    """query_id, hits and alerts (id, rank, score) of ``watched`` (query_id, embedding, since, hits) after ``arrivals``.

    ``arrivals`` (id, submitted, embedding) come in order, ``replaced`` (the same columns) are the rows with their ids so far, and ``hits``
    are the k best papers without either.
    """
    new, ids = len(arrivals), [*arrivals["id"], *replaced["id"]]
    number = {name: n for n, name in enumerate(arrivals["id"])}
    vectors = stack([*arrivals["embedding"], *replaced["embedding"]]).T
    # Days since 1970 in double precision; a paper without a date never meets a bound.
    days = np.array([*arrivals["submitted"], *replaced["submitted"]], np.float64)

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), QUESTION_ROWS):
                part = batch.iloc[start:start + QUESTION_ROWS]
                scores = round6(stack(part["embedding"]) @ vectors)
                since = part["since"].to_numpy(np.float64)[:, None]
                known = [[(-hit["score"], hit["id"]) for hit in hits] for hits in part["hits"]]
                bar = np.array([-hits[-1][0] if len(hits) == k else -np.inf for hits in known])
                passing = (scores >= bar[:, None]) & (np.isnan(since) | (days >= since))
                alerts = [[] for _ in known]
                for row in np.flatnonzero(passing.any(axis=1)).tolist():
                    own = {n: (-scores[row, n], ids[n]) for n in np.flatnonzero(passing[row]).tolist()}
                    leaving = {number[paper[1]]: paper for n, paper in own.items() if n >= new}
                    found, known[row] = ranked_arrivals(known[row], leaving, {n: paper for n, paper in own.items() if n < new}, k)
                    alerts[row] = [{"id": ids[n], "rank": rank, "score": scores[row, n]} for n, rank in found]
                yield pd.DataFrame({"query_id": part["query_id"], "hits": [[{"score": -score, "id": name} for score, name in hits] for hits in known], "alerts": alerts})

    sent = watched.withColumn("since", F.unix_date("since").cast("double"))
    return sent.select("query_id", "embedding", "since", "hits").mapInPandas(meet, f"query_id {watched.schema['query_id'].dataType.simpleString()}, hits array<{_HIT}>, alerts array<{_ALERT}>")


class QuestionWatch(IndexUpserts):
    """foreachBatch step: brings the index up to date and reports new papers to ``questions`` (query_id, embedding, since, asked_at).

    Offsets rise from batch to batch, as a topic delivers them; an id that an earlier batch brought isn't reported again. Questions that are
    new since the last run are answered from the index first, so they only hear of papers that come after it.
    """

    def __init__(self, work_dir: str, encoder, base_index: DataFrame, questions: DataFrame, k: int = 5, topic: str = "live"):
        super().__init__(work_dir, encoder, topic)
        self.work_dir, self.base, self.questions, self.k = work_dir, base_index, questions, k
        self.hits, self.alerts = os.path.join(work_dir, "hits"), os.path.join(work_dir, "alerts")

    def _arrivals(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The batch's papers that no earlier batch brought, with offset and time, numbered by ``part`` in runs of at most ``ARRIVALS``."""
        updates = spark.read.parquet(os.path.join(self.updates, f"batch_id={batch_id}"))
        times = spark.read.parquet(os.path.join(self.provenance, f"batch_id={batch_id}")).select("id", "ts")
        earlier = self.first.ids.before(batch_id, updates)
        updates = updates if earlier is None else updates.join(earlier.select("id"), "id", "left_anti")
        new = checkpointed(updates.join(times, "id").select("id", "title", "seq", "ts", F.unix_date("submitted").cast("double").alias("submitted"), "embedding"))
        runs = -(-new.count() // ARRIVALS)
        borders = new.approxQuantile("seq", [i / runs for i in range(1, runs)], 0.0) if runs > 1 else []
        return new.withColumn("part", sum([(F.col("seq") > border).cast("int") for border in borders], F.lit(0)))

    def _known_hits(self, spark: SparkSession, batch_id: int) -> DataFrame:
        if batch_id:
            return spark.read.parquet(os.path.join(self.hits, f"batch_id={batch_id - 1}"))
        return spark.createDataFrame([], f"query_id {self.questions.schema['query_id'].dataType.simpleString()}, hits array<{_HIT}>")

    def _watched(self, known: DataFrame, papers: DataFrame, gone: DataFrame) -> DataFrame:
        """The questions with their k best papers of ``papers``; only those without hits, or with one in ``gone`` (id), are searched for."""
        losing = known.select("query_id", F.explode("hits.id").alias("id")).join(F.broadcast(gone), "id", "left_semi").select("query_id")
        kept = known.join(losing.distinct(), "query_id", "left_anti")
        asked = self.questions.select("query_id", "embedding", "since")
        found = semantic_search(checkpointed(asked.join(kept, "query_id", "left_anti")), papers, self.k, since_col="since")
        searched = found.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("rank", "score", "id"))).alias("r"))
        searched = searched.select("query_id", F.transform("r", lambda r: F.struct(r["score"].alias("score"), r["id"].alias("id"))).alias("hits"))
        best = kept.unionByName(searched)
        return asked.join(best, "query_id", "left").withColumn("hits", F.coalesce("hits", F.array().cast(f"array<{_HIT}>")))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        super().__call__(batch, batch_id)
        spark = batch.sparkSession
        arrivals, known = self._arrivals(spark, batch_id), self._known_hits(spark, batch_id)
        index = current_index(spark, self.base, self.work_dir, before=batch_id)
        parts = [row.part for row in arrivals.select("part").distinct().orderBy("part").collect()]
        for part in parts:
            came = arrivals.filter(F.col("part") <= part)
            own = arrivals.filter(F.col("part") == part)
            # Papers that stay while these arrive: the index and earlier arrivals, but for those that are replaced now.
            before = index.select("id", "submitted", "year", "embedding").join(came.filter(F.col("part") < part).select("id"), "id", "left_anti")
            dated = arrivals.filter(F.col("part") < part).withColumn("submitted", F.date_from_unix_date(F.col("submitted").cast("int")))
            before = before.unionByName(dated.select("id", "submitted", F.year("submitted").alias("year"), "embedding"))
            names = checkpointed(own.select("id"))
            watched = self._watched(known, before.join(F.broadcast(names), "id", "left_anti"), names)
            new = own.orderBy("seq").toArrow().to_pandas()
            old = before.join(F.broadcast(names), "id", "left_semi").select("id", F.unix_date("submitted").cast("double").alias("submitted"), "embedding").toArrow().to_pandas()
            known = checkpointed(meet_arrivals(watched, new, old, self.k))
            alerts = known.select("query_id", F.inline("alerts")).join(F.broadcast(own.select("id", "seq", "ts", "title")), "id")
            alerts = alerts.join(self.questions.select("query_id", "asked_at"), "query_id").filter("asked_at <= ts")
            _write_batch(alerts.select("query_id", "id", "seq", "ts", "title", "rank", "score"), os.path.join(self.alerts, f"part={part}"), batch_id)
            known = known.select("query_id", "hits")
        _write_batch(known, self.hits, batch_id)


def watch_topic(spark: SparkSession, topic_path: str, work_dir: str, encoder, base_index: DataFrame, questions: DataFrame, k: int = 5,
                max_files_per_trigger: int | None = None) -> None:
    """Reports all papers available now to the questions; a later run with the same folder goes on from there."""
    stream = read_topic_stream(spark, topic_path, max_files_per_trigger=max_files_per_trigger)
    run_available(stream, QuestionWatch(work_dir, encoder, base_index, questions, k), os.path.join(work_dir, "checkpoint"))


def alerts(spark: SparkSession, work_dir: str) -> DataFrame:
    """query_id, id, seq, ts, title, rank and score of every report so far."""
    found = _batches(spark, os.path.join(work_dir, "alerts"))
    if found is None:
        return spark.createDataFrame([], "query_id bigint, id string, seq bigint, ts timestamp, title string, rank int, score double")
    return found.select("query_id", "id", "seq", "ts", "title", "rank", "score")
