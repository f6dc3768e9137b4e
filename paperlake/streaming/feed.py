"""The live feed update as a stream over landed poll pages.

Each category has a high-water mark, the newest published time seen so far, and a poll brings the entries published strictly after the
mark before it. A mark is per category, which Spark's single watermark cannot express, and it never expires. Marks come from the newest
time of each category and poll, which are few rows; entries only join the cutoffs that follow from them.

Entries of one poll that reach the same paper id through several categories are merged per micro-batch (the last category wins); emitted
rows, their topic messages and the marks are written to the batch's own folder. A batch that runs again starts from the marks before it.

All pages of one poll must arrive in the same micro-batch (land one file per poll), as a poll's cutoff is the mark before the poll.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.operators import feed as FD
from paperlake.session import checkpointed
from paperlake.sources import feeds as FS
from paperlake.sources.messages import topic_messages
from paperlake.streaming.topic import _batches, _write_batch, read_topic_stream, run_available


class PollBatch:
    """foreachBatch step: find a batch's new entries, merge them per poll and id, publish them, record the marks.

    ``initial`` holds (category, cutoff) per target category, which counts until a category has a mark of its own.
    """

    def __init__(self, work_dir: str, initial: DataFrame):
        self.initial = initial
        self.emitted = os.path.join(work_dir, "emitted")
        self.topic = os.path.join(work_dir, "topic")
        self.marks = os.path.join(work_dir, "marks")

    def _marks_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        saved = _batches(spark, self.marks)
        if saved is None:
            return self.initial
        newest = saved.filter(F.col("batch_id") < batch_id).groupBy("category").agg(F.max("high_water").alias("_mark"))
        return self.initial.join(newest, "category", "left").select("category", F.coalesce("_mark", "cutoff").alias("cutoff"))

    def __call__(self, pages: DataFrame, batch_id: int) -> None:
        spark = pages.sparkSession
        entries = FD.with_poll_date(FS.feed_entries(FS.parse_pages(pages))).persist()
        try:
            cutoffs = checkpointed(FD.poll_cutoffs(entries, self._marks_before(spark, batch_id)))
            emitted = FD.new_entries(entries, cutoffs).select("poll_date", *FD.ENTRY_COLUMNS).persist()
            _write_batch(emitted, self.emitted, batch_id)
            published = _batches(spark, self.topic, exclude=batch_id)
            last = (published.agg(F.max("seq")).first()[0] if published is not None else None) or 0
            papers = (emitted.orderBy("poll_date", "published", "id")
                      .withColumn("submitted", F.to_date("published"))
                      .withColumn("update_date", F.date_format("update_date", "yyyy-MM-dd")))
            _write_batch(topic_messages(papers, last + 1, "live"), self.topic, batch_id)
            # Marks last: a failure before this point re-emits instead of losing entries.
            marks = cutoffs.groupBy("category").agg(F.max("new_mark").alias("high_water")).filter("high_water is not null")
            _write_batch(marks.withColumn("saved_at", F.current_timestamp()), self.marks, batch_id)
            emitted.unpersist()
        finally:
            entries.unpersist()


def feed_update_stream(spark: SparkSession, pages_path: str, work_dir: str, initial: DataFrame,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every landed page not seen by earlier runs; returns every row emitted so far.

    ``initial`` holds (category, cutoff) per target category, used the first
    time a category is seen; restarts on the same ``work_dir`` continue from
    the marks stored there.
    """
    pages = read_topic_stream(spark, pages_path, max_files_per_trigger=max_files_per_trigger)
    run_available(pages, PollBatch(work_dir, checkpointed(initial.select("category", "cutoff"))), os.path.join(work_dir, "checkpoint"))
    emitted = _batches(spark, os.path.join(work_dir, "emitted"))
    if emitted is None:
        return spark.createDataFrame([], "poll_date date, id string, category string, title string, "
                                         "authors string, categories string, abstract string, "
                                         "published timestamp, update_date date")
    return emitted.select("poll_date", *FD.ENTRY_COLUMNS)
