"""Lookups of single keys at an external service, with every attempt kept in a log.

The service answers one key at a time with a JSON body. A wave of keys is asked for and its replies are appended to the log before the next
wave starts, so a run that is interrupted loses one wave at most, and the next run asks only for what is still open. Keys of a wave are
spread over a fixed number of tasks, which bounds how many calls run at once.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.operators.enrich import RetryableError, _utc_now
from paperlake.session import checkpointed

REPLIES = "lookup_key string, status string, reply string, fetched_at timestamp"
# Keys asked for between two appends to the log.
WAVE_KEYS = 20_000


def ask(fetch: Callable[[str], str | None], key: str, tries: int, wait_s: float, sleep=time.sleep, now=_utc_now) -> list[tuple]:
    """All attempts for one key: 'throttled' until the service answers ('ok') or the call breaks ('failed'), at most ``tries``."""
    attempts = []
    for attempt in range(1, tries + 1):
        try:
            reply, status = fetch(key), "ok"
        except RetryableError:
            reply, status = None, "throttled"
        except Exception:  # a call that breaks is logged and leaves the key open
            reply, status = None, "failed"
        attempts.append((key, status, reply, now()))
        if status != "throttled":
            break
        if attempt < tries:
            sleep(wait_s * attempt)
    return attempts


def ask_all(keys: DataFrame, fetch: Callable[[str], str | None], *, tries: int = 3, wait_s: float = 5.0, pause_s: float = 1.0,
            concurrency: int = 4) -> DataFrame:
    """A row for every attempt (lookup_key, status, reply, fetched_at) to look up ``keys`` (lookup_key).

    ``fetch`` takes a key, returns a JSON body and raises :class:`RetryableError` when throttled. It is sent to the tasks, and each
    of them pauses ``pause_s`` between keys.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            attempts = []
            for place, key in enumerate(batch["lookup_key"]):
                if place and pause_s:
                    time.sleep(pause_s)
                attempts += ask(fetch, key, tries, wait_s)
            yield pd.DataFrame(attempts, columns=["lookup_key", "status", "reply", "fetched_at"])

    return keys.select("lookup_key").repartition(concurrency).mapInPandas(run, REPLIES)


def read_log(spark: SparkSession, path: str, schema: str = REPLIES) -> DataFrame:
    """Everything appended to a folder so far; no rows before the first append."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def ask_in_waves(keys: DataFrame, fetch: Callable[[str], str | None], log_path: str, wave_keys: int | None = None, **how) -> None:
    """Looks up all ``keys`` (lookup_key) and appends every attempt to the log, wave by wave."""
    waves = F.lit(max(1, -(-keys.count() // (wave_keys or WAVE_KEYS))))
    dealt = checkpointed(keys.select("lookup_key", F.pmod(F.xxhash64("lookup_key"), waves).alias("wave")))
    for row in dealt.select("wave").distinct().orderBy("wave").collect():
        ask_all(dealt.where(F.col("wave") == row.wave), fetch, **how).write.mode("append").parquet(log_path)
