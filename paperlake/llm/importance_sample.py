"""Draws the documents that look most like a target collection, by importance resampling over hashed features.

A feature is a run of one or more consecutive words, and features fall into buckets by their CRC-32. What a bucket gains is the logarithm of
its share of the target's features over its share of the corpus's. A document's weight is the mean gain of its features, read from one
array, and seeded Gumbel noise turns the largest sums of both into a draw without replacement that favours large weights.

The last document drawn is found without sorting the corpus: random keys split the rows that may still hold it into parts, which are
counted exactly, until its own key is among the random ones. Only the rows up to it are sorted and ranked.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperlake.llm.byte_text import LOWER, PUNCTUATION, buffer_of, chunks, words_of
from paperlake.session import scratch_path

# Random keys that split the remaining rows at a time.
PIVOTS = 16
# Bytes of a word that are hashed for all words at once; the rest of longer words is hashed word by word.
_SHARED_BYTES = 24


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


_CRC = _crc_table()


def _step(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    return _CRC[(state ^ values) & np.uint32(255)] ^ (state >> np.uint32(8))


def _continued(state: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 registers after the given runs of bytes, all runs a byte further at a time."""
    state, open_ = state.copy(), np.flatnonzero(lengths)
    for place in range(_SHARED_BYTES):
        if not len(open_):
            return state
        state[open_] = _step(state[open_], data[starts[open_] + place])
        open_ = open_[lengths[open_] > place + 1]
    for i in open_.tolist():
        rest = data[starts[i] + _SHARED_BYTES:starts[i] + lengths[i]]
        state[i] = zlib.crc32(rest, int(state[i]) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
    return state


def features_of(data: np.ndarray, offsets: np.ndarray, buckets: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text of every feature, and the number of words of each text."""
    data = LOWER[data]
    words = words_of(data, offsets, PUNCTUATION)
    if not len(words.starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), words.counts
    lengths = np.add.reduceat(~PUNCTUATION[data], words.starts, dtype=np.int64)
    rows, begin = words.rows, np.arange(len(words.starts))
    state = _continued(np.full(len(begin), 0xFFFFFFFF, np.uint32), data, words.starts, lengths)
    found, owners = [~state], [rows]
    for more in range(1, longest):
        whole = begin + more < words.first[rows[begin] + 1]
        begin, state = begin[whole], _step(state[whole], np.uint32(0x20))
        state = _continued(state, data, words.starts[begin + more], lengths[begin + more])
        found.append(~state)
        owners.append(rows[begin])
    return np.concatenate(found).astype(np.int64) % buckets, np.concatenate(owners), words.counts


def feature_counts(texts: DataFrame, buckets: int, longest: int = 1) -> np.ndarray:
    """How many features of all ``texts`` (text) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, data, offsets in chunks(*buffer_of(batch.column("text"))):
                total += np.bincount(features_of(data, offsets, buckets, longest)[0], minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": some, "n": total[some]})

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(buckets, np.int64)
    for row in found:
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the natural logarithm of each bucket's share of the target over its share of the corpus, one feature more in each bucket."""
    of_corpus, of_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * of_corpus / ((s + 1.0) * of_target))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weighed(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """doc_id, n_words, n_features and weight of each of ``docs`` (doc_id, text); without features the weight is 0."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in chunks(*buffer_of(batch.column("text"))):
                bucket, owner, n_words = features_of(data, offsets, len(gains), longest)
                n = np.bincount(owner, minlength=len(n_words))
                total = np.zeros(len(n_words), np.int64)
                np.add.at(total, owner, gains[bucket])
                names = batch.column("doc_id")[rows.start:rows.stop]
                yield pa.RecordBatch.from_arrays([names, pa.array(n_words.astype(np.int64)), pa.array(n), pa.array(total // np.maximum(n, 1))], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise from the SHA-256 of seed and id; a null id is an empty one."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def _parts(keys: list[np.ndarray], pivots: list[tuple]) -> np.ndarray:
    """The part of each key among rising pivots: 0 below the first, 1 at it, 2 between it and the second one, and so on."""
    part = np.zeros(len(keys[0]), np.int64)
    for pivot in pivots:
        above, same = np.zeros(len(part), bool), np.ones(len(part), bool)
        for values, value in zip(keys, pivot):
            above |= same & (values > value)
            same &= values == value
        part += 2 * above + same
    return part


def up_to(columns: list[str], key: tuple) -> Column:
    """Whether a row's key, a tuple of the given columns, is ``key`` or comes before it."""
    column, value = F.col(columns[0]), F.lit(key[0])
    return column <= value if len(key) == 1 else (column < value) | ((column == value) & up_to(columns[1:], key[1:]))


def kth_key(rows: DataFrame, columns: list[str], k: int, seed: int = 0) -> tuple | None:
    """The k-th smallest key (from 1) of ``rows``, a tuple of the given long columns without nulls; None if there are fewer rows.

    Random keys of the remaining rows cut them into parts below, at and between these keys. The counts say in which part
    the k-th key lies, and only that part remains. The expected number of rounds grows with the logarithm of the rows.
    """
    left, turn = rows.select(*columns), 0
    while True:
        drawn = left.orderBy(F.xxhash64(F.lit(seed + turn), *columns)).limit(PIVOTS).collect()
        pivots = sorted({tuple(row) for row in drawn})

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(2 * len(pivots) + 1, np.int64)
            for batch in batches:
                total += np.bincount(_parts([np.asarray(column) for column in batch.columns], pivots), minlength=len(total))
            yield pa.RecordBatch.from_pydict({"part": np.arange(len(total)), "n": total})

        counts = {row.part: row.n for row in left.mapInArrow(count, "part long, n long").groupBy("part").agg(F.sum("n").alias("n")).collect()}
        for part in range(2 * len(pivots) + 1):
            if k <= counts.get(part, 0):
                break
            k -= counts.get(part, 0)
        else:
            return None
        if part % 2:
            return pivots[part // 2]
        if part:
            left = left.where(~up_to(columns, pivots[part // 2 - 1]))
        if part // 2 < len(pivots):
            left = left.where(up_to(columns, pivots[part // 2]))
        turn += 1


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with their rank by falling score, then doc_id and row. Scores are whole thousandths of logarithms, so there are well under
    a hundred thousand different ones, whatever the number of rows: each is sorted on its own, after as many rows as have a larger one."""
    scores = rows.groupBy("score").count().select(F.col("score").alias("s"), (F.sum("count").over(Window.orderBy(F.desc("score"))) - F.col("count")).alias("before"))
    own = F.row_number().over(Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id"), "row"))
    return rows.withColumn("own", own).join(F.broadcast(scores), F.col("score") == F.col("s")).withColumn("rank", F.col("before") + F.col("own")).drop("own", "s", "before")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, buckets: int = 10_000, longest: int = 1, seed: int = 2024) -> DataFrame:
    """doc_id, n_features, weight, score and rank of each of ``docs`` (doc_id, text); the rank is null unless the document is drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn, rounded down: those with the largest scores, ties to the
    smaller doc_id, null ids last, and of rows with the same id one after the other. A null text has no words. ``target`` (text) may be
    empty; other columns are ignored.
    """
    gains = bucket_gains(feature_counts(docs, buckets, longest), feature_counts(target, buckets, longest))
    path = scratch_path(docs.sparkSession, "document-weights")
    scored = weighed(docs, gains, longest).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    # Smaller keys are drawn first.
    scored.withColumns({"down": -F.col("score"), "id": F.coalesce("doc_id", F.lit(2**63 - 1)), "row": F.monotonically_increasing_id()}).write.parquet(path)
    scored = docs.sparkSession.read.parquet(path)
    able = scored.where(F.col("n_words") >= least_words)
    k = percent * able.count() // 100
    key = ["down", "id", "row"]
    last = kth_key(able, key, k, seed) if k else None
    columns = ["doc_id", "n_features", "weight", "score"]
    if last is None:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    drawn = (F.col("n_words") >= least_words) & up_to(key, last)
    return scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")).unionByName(_ranked(scored.where(drawn)).select(*columns, "rank"))
