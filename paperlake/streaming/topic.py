"""Structured Streaming over the paper topic.

Exact first-copy semantics never expire, so state is kept as tables, not in
the state store: every micro-batch writes its own ``batch_id=N`` folder with
``foreachBatch``. A retried batch overwrites only its own folder and leaves
itself out of the "already seen" lookup, so redelivery changes nothing, and a
restart on the same checkpoint reads only unread input.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paperlake.functions.dates import parse_ymd
from paperlake.operators.trends import category_year_counts
from paperlake.schemas import TARGET_CATEGORIES
from paperlake.session import prepare_session
from paperlake.functions.text import matched_targets
from paperlake.sources.messages import decode_messages, first_per_id

# Batches between two snapshots of the ids seen so far, and the files each is spread over.
SNAPSHOT_EVERY, SNAPSHOT_BUCKETS = 32, 64


def stream_source_path(path: str) -> str:
    """A directory as is; a single file as a one-file glob, since file streams need one of both."""
    if os.path.isdir(path) or any(ch in path for ch in "*?["):
        return path
    head, tail = os.path.split(path.rstrip("/"))
    return os.path.join(head, f"{tail[:-1]}[{tail[-1]}]")


def read_topic_stream(spark: SparkSession, path: str, schema: StructType | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic's Parquet files as a stream (files are taken in arrival order)."""
    prepare_session(spark)
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(path))


def _batches(spark: SparkSession, folder: str, exclude: int | None = None) -> DataFrame | None:
    """Rows of all batch folders (but ``exclude``), or None before the first batch."""
    try:
        df = spark.read.parquet(folder)
    except AnalysisException:
        return None
    if "batch_id" not in df.columns:
        return None
    return df if exclude is None else df.filter(F.col("batch_id") != exclude)


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(folder, f"batch_id={batch_id}"))


class SeenIds:
    """The ids in a log of first copies, with their smallest offset, at a cost that doesn't grow with the number of batches.

    Every so many batches their ids are merged into a snapshot, a table in buckets by id. A batch reads the buckets that its own ids fall into,
    and the few batches since the snapshot. The batch that a snapshot is due in writes it, so later ones find it complete.
    """

    def __init__(self, log_path: str, every: int = SNAPSHOT_EVERY, buckets: int = SNAPSHOT_BUCKETS):
        self.log_path, self.every = log_path, every
        self.bucket = F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")

    def _logged(self, spark: SparkSession, first: int, last: int) -> DataFrame | None:
        """(id, seq) of the batches from ``first`` to before ``last``; other folders stay unread."""
        if first >= last:
            return None
        names = ",".join(map(str, range(first, last)))
        try:
            return spark.read.parquet(os.path.join(self.log_path, f"batch_id={{{names}}}")).select("id", "seq")
        except AnalysisException:
            return None

    def _snapshot(self, spark: SparkSession, upto: int, due: bool) -> DataFrame | None:
        """(id, seq, bucket) of all batches before ``upto``, written anew if it is ``due`` or missing."""
        if not upto:
            return None
        path = os.path.join(f"{self.log_path}-ids", f"upto={upto}")
        if not due:
            try:
                return spark.read.parquet(path)
            except AnalysisException:
                pass
        before = self._snapshot(spark, upto - self.every, False)
        parts = [p.select("id", "seq") for p in (before, self._logged(spark, upto - self.every, upto)) if p is not None]
        if not parts:
            return None
        ids = reduce(DataFrame.unionByName, parts).groupBy("id").agg(F.min("seq").alias("seq"))
        ids.withColumn("bucket", self.bucket).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        return spark.read.parquet(path)

    def before(self, batch_id: int, ids: DataFrame) -> DataFrame | None:
        """(id, seq) from earlier batches for all of ``ids`` (id) that they hold, among others; None before the first batch."""
        spark, last = ids.sparkSession, batch_id // self.every * self.every
        snapshot = self._snapshot(spark, last, batch_id == last)
        if snapshot is not None:
            touched = [row.bucket for row in ids.select(self.bucket.alias("bucket")).distinct().collect()]
            snapshot = snapshot.filter(F.col("bucket").isin(touched)).select("id", "seq")
        parts = [p for p in (snapshot, self._logged(spark, last, batch_id)) if p is not None]
        return reduce(DataFrame.unionByName, parts) if parts else None


class FirstCopies:
    """foreachBatch step: keep each id's first valid message of a topic.

    Within a batch the smallest seq wins. With ``replace_later`` a message is
    also kept when earlier batches only hold the id with a larger seq (the
    result then takes the smallest seq per id); without it any id already in
    the log is skipped, which is what counting and indexing need.
    """

    def __init__(self, log_path: str, topic: str, replace_later: bool = True):
        self.log_path = log_path
        self.topic = topic
        self.replace_later = replace_later
        self.ids = SeenIds(log_path)

    def new_rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        valid = decode_messages(batch.filter(F.col("topic") == self.topic)).filter(F.col("error").isNull())
        firsts = first_per_id(valid.drop("error"))
        seen = self.ids.before(batch_id, firsts)
        if seen is not None and not self.replace_later:
            firsts = firsts.join(seen.select("id"), "id", "left_anti")
        elif seen is not None:
            earlier = seen.groupBy("id").agg(F.min("seq").alias("_seen_seq"))
            firsts = (firsts.join(earlier, "id", "left")
                      .filter(F.col("_seen_seq").isNull() | (F.col("seq") < F.col("_seen_seq")))
                      .drop("_seen_seq"))
        return firsts

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        _write_batch(self.new_rows(batch, batch_id), self.log_path, batch_id)


def first_copies(spark: SparkSession, log_path: str) -> DataFrame:
    """The kept messages: per id the smallest seq in the log."""
    log = _batches(spark, log_path)
    if log is None:
        return spark.createDataFrame([], "seq bigint, id string, title string, authors string, categories string, "
                                         "abstract string, submitted string, update_date string")
    return first_per_id(log.drop("batch_id", "topic", "ts")).select(
        "seq", "id", "title", "authors", "categories", "abstract", "submitted", "update_date")


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now through ``handler`` and stop."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def dedup_live_stream(spark: SparkSession, topic_path: str, work_dir: str, topic: str = "live",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """First message per paper id of a topic, across micro-batches and restarts."""
    log_path = os.path.join(work_dir, "first-copies")
    stream = read_topic_stream(spark, topic_path, max_files_per_trigger=max_files_per_trigger)
    run_available(stream, FirstCopies(log_path, topic), os.path.join(work_dir, "checkpoint"))
    return first_copies(spark, log_path)


class CategoryYearDeltas:
    """foreachBatch step: count each paper id once, at its first valid message."""

    def __init__(self, work_dir: str, topic: str = "replay", targets=TARGET_CATEGORIES):
        self.seen = FirstCopies(os.path.join(work_dir, "seen"), topic)
        self.deltas = os.path.join(work_dir, "deltas")
        self.targets = targets

    def _counts(self, papers: DataFrame) -> DataFrame:
        dated = (papers.withColumn("date", parse_ymd("submitted"))
                 .filter(F.col("date").isNotNull() & (F.size(matched_targets("categories", self.targets)) > 0))
                 .withColumn("year", F.year("date")))
        return category_year_counts(dated, self.targets, self.targets)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        new = self.seen.new_rows(batch, batch_id).persist()
        try:
            counts = self._counts(new)
            known = self.seen.ids.before(batch_id, new)
            if known is not None and not new.join(known, "id", "left_semi").isEmpty():
                seen = _batches(batch.sparkSession, self.seen.log_path, exclude=batch_id)
                # A smaller offset that comes late replaces the message counted before it.
                replaced = self._counts(first_per_id(seen.join(new.select("id"), "id", "left_semi")))
                counts = (counts.unionByName(replaced.withColumn("count", -F.col("count")))
                          .groupBy("category", "year").agg(F.sum("count").alias("count")))
            _write_batch(counts, self.deltas, batch_id)
            _write_batch(new, self.seen.log_path, batch_id)
        finally:
            new.unpersist()


def category_year_counts_stream(spark: SparkSession, topic_path: str, work_dir: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Category-year counts maintained batch by batch; the result sums the batch deltas."""
    stream = read_topic_stream(spark, topic_path, max_files_per_trigger=max_files_per_trigger)
    run_available(stream, CategoryYearDeltas(work_dir), os.path.join(work_dir, "checkpoint"))
    deltas = _batches(spark, os.path.join(work_dir, "deltas"))
    if deltas is None:
        return spark.createDataFrame([], "category string, year int, count bigint")
    return (deltas.groupBy("category", "year").agg(F.sum("count").cast("bigint").alias("count"))
            .filter(F.col("count") > 0))


class LandPapers:
    """foreachBatch step: every valid message as a paper row (no dedup), with counts."""

    def __init__(self, out_dir: str, topic: str = "replay"):
        self.out_dir = out_dir
        self.topic = topic
        self.counts = os.path.join(out_dir, "_counts")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(batch.filter(F.col("topic") == self.topic)).persist()
        try:
            papers = decoded.filter(F.col("error").isNull()).select(
                "id", "title", "authors", "categories", "abstract", "submitted", "update_date")
            (papers.write.mode("overwrite").option("ignoreNullFields", "false")
             .json(os.path.join(self.out_dir, "papers", f"batch_id={batch_id}")))
            counts = decoded.agg(F.count(F.lit(1)).alias("consumed"),
                                 F.count_if(F.col("error").isNotNull()).alias("invalid"))
            _write_batch(counts, self.counts, batch_id)
        finally:
            decoded.unpersist()


def land_topic(spark: SparkSession, topic_path: str, out_root: str, topic: str = "replay",
               max_files_per_trigger: int | None = None, expected: int | None = None) -> str:
    """Land a whole topic from the earliest message into a new run folder and stop when caught up.

    Each run starts from the earliest offset with its own checkpoint and
    writes a new ``run-*`` folder. Once complete, it is recorded as the current
    landing (:func:`current_landing`); earlier folders are left alone. With
    ``expected``, a landing of fewer messages raises an error instead.
    """
    run_dir = os.path.join(out_root, f"run-{uuid.uuid4().hex[:12]}")
    stream = read_topic_stream(spark, topic_path, max_files_per_trigger=max_files_per_trigger)
    run_available(stream, LandPapers(run_dir, topic), os.path.join(run_dir, "_checkpoint"))
    if expected is not None:
        consumed = landing_counts(spark, run_dir).first()["consumed"]
        if consumed < expected:
            raise RuntimeError(f"{run_dir} holds {consumed} of {expected} messages")
    done = spark.range(1).select(F.lit(run_dir).alias("run"), F.current_timestamp().alias("landed_at"))
    done.write.mode("append").parquet(os.path.join(out_root, "landings"))
    return run_dir


def current_landing(spark: SparkSession, out_root: str) -> str | None:
    """The folder of the last complete landing below ``out_root``, or None before the first."""
    try:
        landings = spark.read.parquet(os.path.join(out_root, "landings"))
    except AnalysisException:
        return None
    return landings.agg(F.max_by("run", "landed_at")).first()[0]


def landed_papers(spark: SparkSession, run_dir: str) -> DataFrame:
    schema = ("id string, title string, authors string, categories string, abstract string, "
              "submitted string, update_date string")
    try:
        landed = spark.read.schema(schema).json(os.path.join(run_dir, "papers"))
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return landed.select(
        "id", "title", "authors", "categories", "abstract", "submitted", "update_date")


def landing_counts(spark: SparkSession, run_dir: str) -> DataFrame:
    counts = _batches(spark, os.path.join(run_dir, "_counts"))
    if counts is None:
        return spark.createDataFrame([(0, 0)], "consumed bigint, invalid bigint")
    return counts.agg(F.sum("consumed").cast("bigint").alias("consumed"),
                      F.sum("invalid").cast("bigint").alias("invalid"))
