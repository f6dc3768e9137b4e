"""Keeping the search index current from the live topic without rebuilding it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.operators.corpus import upsert
from paperlake.operators.search import index_rows
from paperlake.sources.messages import first_per_id
from paperlake.streaming.topic import FirstCopies, _batches, _write_batch, read_topic_stream, run_available

LIVE_INDEX_COLUMNS = ("id", "title", "authors", "categories", "abstract", "submitted", "update_date", "year",
                      "embedding", "origin")


class IndexUpserts:
    """foreachBatch step: embed each new live paper (first copy per id) and record it.

    A copy with a smaller offset that arrives later is recorded too; readers take the smallest.

    The batch's index rows go to their own ``batch_id`` folder of the update
    table and, with the message offset, to the provenance log; the base index
    is never rewritten.
    """

    def __init__(self, work_dir: str, encoder, topic: str = "live"):
        self.first = FirstCopies(os.path.join(work_dir, "first-copies"), topic)
        self.updates = os.path.join(work_dir, "index-updates")
        self.provenance = os.path.join(work_dir, "provenance")
        self.encoder = encoder

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        new = self.first.new_rows(batch, batch_id).persist()
        try:
            rows = index_rows(new.drop("seq", "topic", "ts"), self.encoder).withColumn("origin", F.lit("live"))
            rows = rows.select(*LIVE_INDEX_COLUMNS).join(new.select("id", "seq"), "id").persist()
            _write_batch(rows, self.updates, batch_id)
            _write_batch(rows.join(new.select("id", "ts"), "id")
                         .select("id", "seq", "ts", "title", F.lit(batch_id).alias("indexed_batch")),
                         self.provenance, batch_id)
            _write_batch(new, self.first.log_path, batch_id)
            rows.unpersist()
        finally:
            new.unpersist()


def consume_live(spark: SparkSession, topic_path: str, work_dir: str, encoder,
                 max_files_per_trigger: int | None = None) -> None:
    """Run the live consumer over everything available now (restartable on its checkpoint)."""
    stream = read_topic_stream(spark, topic_path, max_files_per_trigger=max_files_per_trigger)
    run_available(stream, IndexUpserts(work_dir, encoder), os.path.join(work_dir, "checkpoint"))


def current_index(spark: SparkSession, base_index: DataFrame, work_dir: str, before: int | None = None) -> DataFrame:
    """The searchable index: base rows replaced or extended by the live updates, or by those of batches ``before`` one."""
    if "update_date" not in base_index.columns:
        base_index = base_index.withColumn("update_date", F.lit(None).cast("date"))
    base = base_index.withColumn("origin", F.lit("base")).select(*LIVE_INDEX_COLUMNS)
    updates = _batches(spark, os.path.join(work_dir, "index-updates"))
    if updates is None:
        return base
    if before is not None:
        updates = updates.filter(F.col("batch_id") < before)
    return upsert(base, first_per_id(updates).select(*LIVE_INDEX_COLUMNS))


def provenance_log(spark: SparkSession, work_dir: str) -> DataFrame | None:
    """One row per indexed live paper, for the message that counts."""
    log = _batches(spark, os.path.join(work_dir, "provenance"))
    return None if log is None else first_per_id(log)
