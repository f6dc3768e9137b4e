"""Joins documents whose sets of word shingles are alike (Jaccard), without comparing all pairs.

Two sets that are alike share many shingles, so they share one among the first few of each, whatever the order in which all shingles are
ranked. Two orders are used, one within the other:

1. By hash. The first half or so of each document's shingles is dealt into buckets by shingle. A bucket knows how many documents
   hold each one, and so which are shared at all.
2. Rarest first. Of its shared shingles, a document keeps as many of the rarest as it takes to share one with any partner. If too few
   are shared, it has no partner and is out.

Each shingle kept names a meeting place, the same for all documents that hold it; copies of one text mostly agree on a single place. Only
there are whole sets compared. A place with many documents is cut into blocks, and each pair of blocks is a task. What a task returns are
not pairs but links that connect what belongs together, so a group of a thousand copies gives a thousand rows. No link is lost: the
prefixes are as long as the threshold demands, and shortened hashes can only add comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.llm.byte_text import buffer_of, mixed
from paperlake.llm.components import components
from paperlake.llm.shingles import SHINGLE_WORDS, shingle_sets
from paperlake.session import scratch_path

PERCENT = 75
# Shingles of all documents that one comparing task holds.
BLOCK_SHINGLES = 2_000_000
# Bytes of text for each bucket of the first order and each task of an exchange, so that neither grows with the corpus.
BUCKET_BYTES = 16 << 20

_PACKED = pa.schema([("place", pa.int64()), ("chunk", pa.int64()), ("docs", pa.binary()), ("counts", pa.binary()), ("keys", pa.binary()), ("shingles", pa.binary())])
_PACKED_SQL = "place long, chunk long, docs binary, counts binary, keys binary, shingles binary"
_SETS = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("low", pa.int64()), ("high", pa.int64()), ("places", pa.list_(pa.int64()))])
_SETS_SQL = "doc_id long, n_shingles long, low long, high long, places array<long>"


def least_overlap(n: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that a set of ``n`` shares at least with any partner."""
    return -(-n * percent // 100)


def spare(n: np.ndarray) -> np.ndarray:
    """How many shared shingles the first prefix is made to hold."""
    return -(-n // 4)


def _ranges(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - (ends - length), length)


def _deal(places: int, percent: int, words: int):
    """First order: packs the first shingles of each document by bucket, and the documents themselves into a row of their own."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(batches):
            if not batch.num_rows:
                continue
            chunk = (part << 32) + number
            codes, first = shingle_sets(*buffer_of(batch.column("text")), words)
            n = np.diff(first)
            spread = mixed(codes ^ np.uint64(0x5851F42D4C957F2D))
            some = np.flatnonzero(n)
            low, high, key = (np.zeros(len(n), np.uint64) for _ in range(3))
            if len(some):
                low[some], high[some] = np.add.reduceat(codes, first[some]), np.add.reduceat(spread, first[some])
                key[some] = np.minimum.reduceat(spread >> np.uint64(32), first[some])
            names = batch.column("doc_id")
            unnamed = np.asarray(names.is_null())
            about = np.stack([np.asarray(names.fill_null(0), np.int64), unnamed, n, low.view(np.int64), high.view(np.int64)])
            prefix = np.where(unnamed, 0, n - least_overlap(n, percent) + spare(n))
            tokens = spread[_ranges(first[:-1], prefix)]
            docs = np.repeat(np.arange(len(n), dtype=np.uint32), prefix)
            bucket = ((tokens >> np.uint64(32)) % np.uint64(places)).astype(np.min_scalar_type(places))
            order = np.argsort(bucket, kind="stable")
            tokens, docs, cuts = tokens[order].astype(np.uint32), docs[order], np.searchsorted(bucket[order], np.arange(places + 1))
            rows = [(places + chunk, chunk, b"", b"", about.tobytes(), b"")]
            for place in np.flatnonzero(np.diff(cuts)).tolist():
                own = docs[cuts[place]:cuts[place + 1]]
                begins = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
                holders = own[begins]
                rows.append((place, chunk, holders.tobytes(), np.diff(np.append(begins, len(own))).astype(np.uint32).tobytes(), key[holders].astype(np.uint32).tobytes(), tokens[cuts[place]:cuts[place + 1]].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PACKED)], schema=_PACKED)

    return deal


def _share(table: pa.Table) -> pa.Table:
    """Within a bucket: keeps the shingles that several documents hold, each with its rank in the second order and its meeting place."""
    rows = table.to_pylist()
    if not rows[0]["docs"]:
        return table
    numbers = lambda name: [np.frombuffer(row[name], np.uint32) for row in rows]
    docs, counts, keys, shingles = map(numbers, ("docs", "counts", "keys", "shingles"))
    everything = np.concatenate(shingles)
    holder_key = np.concatenate([np.repeat(k, c) for k, c in zip(keys, counts)])
    order = np.argsort(everything)
    begins = np.flatnonzero(np.append(True, np.diff(everything[order]) != 0))
    held = np.diff(np.append(begins, len(order)))
    meet = np.minimum.reduceat(holder_key[order], begins)
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.repeat(np.arange(len(begins)), held)
    # Rarest first by powers of two, then by hash. Documents keep all shingles of an equal rank, so ties lose nothing.
    rank = (np.log2(held).astype(np.uint32) << np.uint32(26)) | (mixed(everything[order][begins].astype(np.uint64)) >> np.uint64(38)).astype(np.uint32)
    out, start = [], 0
    for row, own_docs, own_counts, own in zip(rows, docs, counts, shingles):
        of = inverse[start:start + len(own)]
        start += len(own)
        shared = held[of] > 1
        if shared.any():
            of = of[shared]
            out.append((row["place"], row["chunk"], np.repeat(own_docs, own_counts)[shared].tobytes(), b"", meet[of].tobytes(), rank[of].tobytes()))
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*out) if out else [[]] * 6, _PACKED)], schema=_PACKED)


def _choose(percent: int):
    """Second order: of each document's shared shingles takes the rarest that it needs, and returns their meeting places."""

    def choose(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        about = next(np.frombuffer(row["keys"], np.int64).reshape(5, -1) for row in rows if not row["docs"])
        names, unnamed, n, low, high = about
        docs, meet, rank = (np.concatenate([np.zeros(0, np.uint32), *(np.frombuffer(row[name], np.uint32) for row in rows if row["docs"])]) for name in ("docs", "keys", "shingles"))
        order = np.lexsort((rank, docs))
        docs, meet, rank = docs[order], meet[order], rank[order]
        first = np.searchsorted(docs, np.arange(len(n) + 1))
        # The smallest partner's prefix holds this many shingles of both.
        least = spare(least_overlap(n, percent))
        keep = np.maximum(0, np.diff(first) - least + 1)
        last = np.where(keep > 0, rank[np.minimum(first[:-1] + np.maximum(keep, 1) - 1, max(0, len(rank) - 1))] if len(rank) else 0, 0)
        use = (keep[docs] > 0) & (rank <= last[docs])
        pairs = np.unique(docs[use].astype(np.uint64) << np.uint64(32) | meet[use].astype(np.uint64))
        cuts = np.searchsorted(pairs >> np.uint64(32), np.arange(len(n) + 1))
        places = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array((pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)))
        return pa.table([pa.array(names, mask=unnamed.astype(bool)), pa.array(n), pa.array(low), pa.array(high), places], schema=_SETS)

    return choose


def linked(codes: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """For each set the number of another that it is connected with, over links between any of the sets; itself if there is none.

    Sets are taken up one after the other, those with the commonest shingles first. Each is compared with all that aren't yet
    connected to any other, by counting how often these stand in the lists of its shingles.
    """
    n, total = np.diff(first), len(first) - 1
    owner = np.repeat(np.arange(total), n)
    order = np.argsort(codes, kind="stable")
    begins = np.flatnonzero(np.append(True, codes[order][1:] != codes[order][:-1]))
    held = np.diff(np.append(begins, len(order)))
    token = np.empty(len(order), np.int64)
    token[order] = np.repeat(np.arange(len(begins)), held)
    common = held[token] > 1
    weight = np.bincount(owner, np.where(common, held[token], 0), total)
    token, of = token[common], owner[common]
    own = np.searchsorted(of, np.arange(total + 1))
    root, open_ = np.arange(total), np.ones(total, bool)
    waiting: list[int] = []
    by_weight = iter(np.argsort(-weight, kind="stable").tolist())
    lists, starts, listed = None, None, 0
    while True:
        if lists is None or open_.sum() * 2 < listed:
            live = open_[of]
            by_token = np.argsort(token[live], kind="stable")
            lists, starts, listed = of[live][by_token], np.searchsorted(token[live][by_token], np.arange(len(begins) + 1)), int(open_.sum())
        if waiting:
            x = waiting.pop()
        else:
            x = next((i for i in by_weight if open_[i]), None)
            if x is None:
                return root
            open_[x] = False
        if not len(lists):
            continue
        mine = token[own[x]:own[x + 1]]
        both = np.bincount(lists[_ranges(starts[mine], starts[mine + 1] - starts[mine])], minlength=total)
        found = np.flatnonzero(open_ & (both > 0) & (100 * both >= percent * (n[x] + n - both)))
        root[found], open_[found] = root[x], False
        if not open_.any():
            return root
        waiting += found.tolist()


def document_components(docs: DataFrame, percent: int = PERCENT, words: int = SHINGLE_WORDS, block_shingles: int = BLOCK_SHINGLES,
                        bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs`` (doc_id, text).

    Documents link when 100 times the shingles they share is at least ``percent`` times those they have together.
    ``component_id`` is the smallest doc_id that a document reaches over links. Null, empty and blank texts have no
    shingles and link with nothing. Rows without a doc_id get none either. Rows that share a doc_id count as one
    document with several texts. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    places = max(1, -(-size // bucket_bytes))
    dealt = texts.mapInArrow(_deal(places, percent, words), _PACKED_SQL)
    shared = dealt.repartition(places, "place").groupBy("place").applyInArrow(_share, _PACKED_SQL)
    sets = shared.repartition(places, "chunk").groupBy("chunk").applyInArrow(_choose(percent), _SETS_SQL)
    path = scratch_path(spark, "shingle-sets")
    sets.write.parquet(path)
    sets = spark.read.schema(_SETS_SQL).parquet(path)

    # Equal sets are one from here on: the smallest document stands for them.
    same = sets.where("n_shingles > 0 and doc_id is not null").groupBy("low", "high", "n_shingles").agg(F.min_by(F.struct("doc_id", "places"), "doc_id").alias("one"))
    meeting = same.select("one.doc_id", "n_shingles", F.explode("one.places").alias("place"))
    crowds = meeting.groupBy("place").agg(F.count("*").alias("n"), F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks")).where("n > 1").select("place", "blocks")
    invited = meeting.select("doc_id", "place").join(crowds, "place").groupBy("doc_id").agg(F.collect_list(F.struct("place", "blocks")).alias("at"))
    present = texts.join(invited, "doc_id").select("doc_id", "text", F.explode("at").alias("at")).select("doc_id", "text", "at.*")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    present = present.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    present = present.select("doc_id", "text", "place", F.least(block, "other").alias("left"), F.greatest(block, "other").alias("right"))

    def compare(table: pa.Table) -> pa.Table:
        names = table["doc_id"].to_numpy()
        root = linked(*shingle_sets(*buffer_of(table["text"]), words), percent)
        found = root != np.arange(len(root))
        return pa.table({"a": names[found], "b": names[root[found]]})

    links = components(present.repartition(places, "place", "left", "right").groupBy("place", "left", "right").applyInArrow(compare, "a long, b long"))
    one = same.select("low", "high", "n_shingles", F.col("one.doc_id").alias("node")).join(links, "node", "left")
    one = one.select("low", "high", "n_shingles", F.coalesce("component", "node").alias("component"))
    joined = sets.drop("places").join(one, ["low", "high", "n_shingles"], "left")
    return joined.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, percent: int = PERCENT, words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``docs`` that stand for their component (those with its smallest doc_id), with all columns; rows without an id stay."""
    others = document_components(docs, percent, words).where("doc_id != component_id").select(F.col("doc_id").alias("_other")).distinct()
    return docs.join(others, docs["doc_id"] == others["_other"], "left_anti")
