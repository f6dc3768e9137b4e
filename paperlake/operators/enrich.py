"""Resumable batched lookups against an external service, appended to a reply log.

The keys still to look up are found by an anti-join against the log, so a
rerun asks only for keys that were never answered or whose every attempt
failed. Keys are spread over a fixed number of partitions, which caps how
many calls run at once; each task sends its keys in batches and retries a
throttled batch with a growing wait. Replies are written to the log before
anything reads them, so a recomputed task can never send a second reply
into a result that was already used.
"""

from __future__ import annotations

import datetime as dt
import time

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPLY_SCHEMA = "id string, citation_count bigint, status string, fetched_at timestamp"


class RetryableError(Exception):
    """The service asked to slow down (HTTP 429) or the call failed in transit."""


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def lookup_with_retry(client, keys: list[str], max_tries: int = 5, wait_s: float = 5.0, sleep=time.sleep):
    """Replies aligned with ``keys`` (None: unknown key), or None when every try failed.

    A retryable error waits ``wait_s x attempt`` before the next try; any
    other error gives up at once.
    """
    for attempt in range(1, max_tries + 1):
        try:
            replies = list(client.lookup(keys))
        except RetryableError:
            if attempt < max_tries:
                sleep(wait_s * attempt)
            continue
        except Exception:  # a broken reply or client bug fails this batch only
            return None
        if len(replies) != len(keys):
            return None
        return replies
    return None


def fetch_in_batches(keys: DataFrame, client, *, key: str = "id", batch_size: int = 500, concurrency: int = 4,
                     max_tries: int = 5, wait_s: float = 5.0, pause_s: float = 3.0, sleep=time.sleep,
                     now=_utc_now) -> DataFrame:
    """One reply row per key: (id, citation_count, status, fetched_at).

    status is 'ok' with a count, 'not_found' for a key the service does not
    know, or 'failed' (null count) when the batch could not be fetched.
    ``client`` needs ``lookup(list[str]) -> list[int | None]`` and must be
    picklable; ``concurrency`` is the number of tasks calling it at once, and
    each task pauses ``pause_s`` between its batches, so the service sees at
    most ``concurrency / pause_s`` batches per second.
    """

    def run(batches):
        sent = 0
        for pdf in batches:
            ids = pdf[key].tolist()
            for start in range(0, len(ids), batch_size):
                chunk = ids[start:start + batch_size]
                if sent and pause_s > 0:
                    sleep(pause_s)
                sent += 1
                replies = lookup_with_retry(client, chunk, max_tries, wait_s, sleep)
                stamp = now()
                if replies is None:
                    counts, status = [None] * len(chunk), ["failed"] * len(chunk)
                else:
                    counts = [None if r is None else int(r) for r in replies]
                    status = ["not_found" if r is None else "ok" for r in replies]
                yield pd.DataFrame({"id": chunk, "citation_count": pd.array(counts, dtype="Int64"),
                                    "status": status, "fetched_at": [stamp] * len(chunk)})

    spread = keys.select(F.col(key).cast("string").alias(key)).repartition(concurrency)
    return spread.mapInPandas(run, REPLY_SCHEMA)


def read_replies(spark, log_path: str) -> DataFrame:
    """Every reply appended to the log folder so far (none before the first run)."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(REPLY_SCHEMA).parquet(log_path)
    except AnalysisException:
        return spark.createDataFrame([], REPLY_SCHEMA)


def backfill(pending: DataFrame, client, log_path: str, **fetch_args) -> DataFrame:
    """Fetch replies for the pending ids and append them to the log folder.

    Returns every reply in the folder, as stored, this run's included.
    """
    replies = fetch_in_batches(pending.select("id"), client, **fetch_args)
    replies.write.mode("append").parquet(log_path)
    return read_replies(pending.sparkSession, log_path)
