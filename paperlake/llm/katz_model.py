"""A word-pair language model with Katz backoff, learned from and applied to a whole corpus in one exchange of its words.

A word that follows another as often as ``c`` times has the probability ``d(c) * c / c(context)``, where the Good-Turing discount ``d``
takes a little from what was seen rarely. What is taken goes to the words not seen after this context, in proportion to their own
probability, ``(c + 1) / (N + V + 1)``; a context never seen leaves that alone. The backoff weight makes the words after each
context, one unknown word included, sum to exactly one. Counts above five give up half an occurrence, so that every context has something left
for the unseen.

The words of each batch of documents are dealt into places by word, packed as arrays. A place counts all pairs that end in its words and adds up
what it can say about each document. What it can't say is the weight of a context after which a word is new: pairs with a context are spread
over places, so their sums are gathered by context in a table, from which the new pairs take their weights. Very common words
are counted beforehand and dealt by pair, so no place gets more than its share.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.llm.byte_text import LOWER, buffer_of, chunks, mixed, words_of
from paperlake.session import scratch_path

# Words with a larger share of all are counted beforehand; there are at most a few thousand of them.
COMMON_SHARE = 1 / 4096
# Counts up to this one have Good-Turing discounts.
RARE = 5
# Words of the corpus for each place and each task of an exchange, so that neither grows with it.
PLACE_WORDS = 2_500_000
GIVEN_UP = 0.5

_END = np.uint64(0x9D39247E33776D41)
_SPREAD = np.uint64(0x2545F4914F6CDD1D)
_ROW = pa.schema([("kind", pa.string()), ("place", pa.int64()), ("data", pa.binary())])
_ROW_SQL = "kind string, place long, data binary"
_SCORES = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])
_SCORES_SQL = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays as one compressed value; the first bytes of all items come first, then the second, which packs closer."""
    split = [(x.dtype.str, np.ascontiguousarray(x.view(np.uint8).reshape(-1, x.itemsize).T).tobytes()) for x in map(np.ascontiguousarray, arrays)]
    return zstandard.compress(pickle.dumps(split), 1)


def unpack(data: bytes) -> list[np.ndarray]:
    out = []
    for kind, raw in pickle.loads(zstandard.decompress(data)):
        size = np.dtype(kind).itemsize
        out.append(np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(size, -1).T).view(kind).ravel())
    return out


def _narrow(values: np.ndarray) -> np.ndarray:
    """The values in as few bytes as the largest needs."""
    return values.astype(np.min_scalar_type(int(values.max()) if len(values) else 0))


def _table(rows: list[tuple]) -> pa.Table:
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 3, _ROW)], schema=_ROW)


def tokens_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words and ends of a batch of texts, the word before each (an end before the first), and where each text begins (one more than texts)."""
    found, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, part, cuts in chunks(*buffer_of(batch.column("text"))):
        words = words_of(LOWER[part], cuts)
        own = np.full(len(words.codes) + len(cuts) - 1, _END)
        is_word = np.ones(len(own), bool)
        is_word[words.first[1:] + np.arange(len(cuts) - 1)] = False
        own[is_word] = words.codes
        found.append(own)
        counts.append(words.counts + 1)
    tokens = np.concatenate(found)
    return tokens, np.concatenate([[_END], tokens[:-1]]).astype(np.uint64), np.concatenate([[0], np.cumsum(np.concatenate(counts))])


def common_words(docs: DataFrame, share: float = COMMON_SHARE) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes (ascending) and exact counts of the words with more than about ``share`` of all in ``docs`` (text), and the number of all words."""

    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = np.unique(tokens_of(batch)[0], return_counts=True)
            use = counts >= share / 4 * counts.sum()
            yield pa.RecordBatch.from_arrays([pa.array(np.append(words[use].view(np.int64), 0)), pa.array(np.append(counts[use], counts.sum()))], ["word", "n"])

    # Hash 0 carries the number of all words. A batch leaves out a quarter of the share at most.
    sums = docs.mapInArrow(often, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    sums.write.parquet(path := scratch_path(docs.sparkSession, "often"))
    sums = docs.sparkSession.read.parquet(path)
    total = sums.where("word = 0").agg(F.sum("n")).first()[0] or 0
    words = np.sort(np.array([row.word for row in sums.where((F.col("word") != 0) & (F.col("n") > 0.75 * share * total)).collect()], np.int64).view(np.uint64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(words) + 1, np.int64)
        for batch in batches:
            counts += np.bincount(_place_in(words, tokens_of(batch)[0]), minlength=len(words) + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(words))), pa.array(counts[:-1])], ["i", "n"])

    exact = np.zeros(len(words), np.int64)
    for row in docs.mapInArrow(count, "i long, n long").groupBy("i").agg(F.sum("n").alias("n")).collect():
        exact[row.i] = row.n
    return words, exact, total


def _place_in(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The index of each value in ``known`` (ascending), or its length where it isn't there."""
    if not len(known):
        return np.zeros(len(values), np.int64)
    at = np.searchsorted(known, values)
    return np.where(known[np.minimum(at, len(known) - 1)] == values, at, len(known))


def _deal(places: int, common: np.ndarray):
    """Packs the words of each batch of documents by place."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(batches):
            if not batch.num_rows:
                continue
            chunk = (part << 32) + number
            words, before, first = tokens_of(batch)
            learn = np.asarray(batch.column("learn").fill_null(False).to_numpy(zero_copy_only=False), bool)
            names = batch.column("doc_id")
            rows = [("about", places + chunk, pack(np.array([chunk]), np.asarray(names.fill_null(0), np.int64), np.asarray(names.is_null()).astype(np.uint8), learn.astype(np.uint8), np.diff(first)))]
            docs = np.repeat(np.arange(len(learn), dtype=np.uint32) * 2 + learn, np.diff(first))
            often = _place_in(common, words) < len(common)
            spread = np.where(often, mixed(words ^ before * _SPREAD), words)
            place = _narrow((spread >> np.uint64(32)) % np.uint64(places))
            del spread, often
            order = np.argsort(place, kind="stable")
            cuts = np.searchsorted(place[order], np.arange(places + 1))
            for i in np.flatnonzero(np.diff(cuts)).tolist():
                own = order[cuts[i]:cuts[i + 1]]
                word, at = np.unique(words[own], return_inverse=True)
                context, of = np.unique(before[own], return_inverse=True)
                holders, begins = np.unique(docs[own], return_index=True)
                rows.append(("words", i, pack(np.array([chunk]), _narrow(holders), _narrow(np.diff(np.append(begins, len(own)))), word, _narrow(at), context, _narrow(of))))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ROW)], schema=_ROW)

    return deal


def _count(places: int, common: np.ndarray, common_counts: np.ndarray):
    """Within a place: counts words and pairs, and returns what they say about documents, contexts and the corpus."""
    def numbered(rows: list[list[np.ndarray]], at: int) -> tuple[np.ndarray, np.ndarray]:
        """The distinct hashes in column ``at``, and for each token the number of its own, which the next column tells for each row."""
        distinct, index = np.unique(np.concatenate([row[at] for row in rows]), return_inverse=True)
        steps = np.cumsum([0] + [len(row[at]) for row in rows])
        return distinct, np.concatenate([index[step:][row[at + 1]] for step, row in zip(steps, rows)])

    def count(table: pa.Table) -> pa.Table:
        if table["kind"][0].as_py() == "about":
            about = table["data"][0].as_py()
            return _table([("about", int(unpack(about)[0][0]), about)])
        rows = [unpack(data) for data in table["data"].to_pylist()]
        distinct, word = numbered(rows, 3)
        contexts, context = numbered(rows, 5)
        common_context = _place_in(common, contexts)
        context_place = (contexts % np.uint64(places)).astype(np.int64)
        runs = np.concatenate([row[2].astype(np.int64) for row in rows])
        holders = np.concatenate([row[1].astype(np.int64) for row in rows])
        learn = np.repeat(holders % 2, runs)

        words = np.bincount(word, learn, len(distinct)).astype(np.int64)
        at = _place_in(common, distinct)
        often = at < len(common)
        words[often] = common_counts[at[often]]
        keys = word * len(contexts) + context
        order = np.argsort(keys)
        begins = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
        pairs = np.add.reduceat(learn[order], begins)
        seen = np.empty(len(order), np.int64)
        seen[order] = np.repeat(pairs, np.diff(np.append(begins, len(order))))

        # For documents: sums over their words here. The size of the corpus and the discounts come in later.
        own = words[word]
        base = np.log10(own + 1.0)
        main = np.where(seen > 0, np.log10(np.where(seen > RARE, seen - GIVEN_UP, np.maximum(seen, 1))), base) - np.log10(np.maximum(own, 1))
        run_begins = np.cumsum(runs) - runs
        sums = [np.add.reduceat(base, run_begins), np.add.reduceat(main, run_begins), np.add.reduceat((own > 0).astype(np.int64), run_begins)]
        sums += [np.add.reduceat((seen == r).astype(np.int64), run_begins) for r in range(RARE + 1)]
        run = np.repeat(np.arange(len(runs)), runs)
        new = np.flatnonzero(seen == 0)
        known = common_context[context[new]]
        out, cuts = [], np.cumsum([0] + [len(row[1]) for row in rows])
        for row, a, b in zip(rows, cuts, cuts[1:]):
            mine = new[slice(*np.searchsorted(run[new], [a, b]))]
            of = known[slice(*np.searchsorted(run[new], [a, b]))]
            use = of < len(common)
            out.append(("documents", int(row[0][0]), pack(holders[a:b] // 2 if b > a else holders[:0], *[s[a:b].astype(np.float64) for s in sums[:2]], *[_narrow(s[a:b]) for s in sums[2:]], _narrow(run[mine][use] - a), _narrow(of[use]))))

        # New pairs with other contexts wait for the context's weight.
        new, known = new[known == len(common)], None
        chunk = np.repeat([int(row[0][0]) for row in rows], np.diff(cuts))[run[new]]
        where = context_place[context[new]]
        by = np.argsort(where, kind="stable")
        ends = np.searchsorted(where[by], np.arange(places + 1))
        for i in np.flatnonzero(np.diff(ends)).tolist():
            part = new[by[ends[i]:ends[i + 1]]]
            out.append(("new", i, pack(chunk[by[ends[i]:ends[i + 1]]], _narrow(holders[run[part]] // 2), contexts[context[part]])))

        # For contexts: how many words followed so and so often, and what these words' own counts add up to.
        real = pairs > 0
        first = order[begins[real]]
        after, inverse = np.unique(context[first], return_inverse=True)
        rank = np.minimum(pairs[real], RARE + 1) - 1
        times = np.bincount(inverse * (RARE + 1) + rank, minlength=len(after) * (RARE + 1)).reshape(-1, RARE + 1)
        mass = np.bincount(inverse, words[word[first]] + 1.0, len(after)).astype(np.int64)
        where = context_place[after]
        by = np.argsort(where, kind="stable")
        ends = np.searchsorted(where[by], np.arange(places + 1))
        for i in np.flatnonzero(np.diff(ends)).tolist():
            part = by[ends[i]:ends[i + 1]]
            out.append(("contexts", i, pack(contexts[after[part]], _narrow(times[part].ravel()), mass[part])))
        totals = [int(learn.sum()), int(((words > 0) & ~often).sum()), *(int((pairs == r).sum()) for r in range(1, RARE + 2))]
        out.append(("totals", 0, pack(np.array(totals))))
        return _table(out)

    return count


def discounts(times: list[int]) -> np.ndarray:
    """The Good-Turing discount of counts 1 to RARE, from how many pairs were seen once, twice and so on up to RARE + 1.

    Where these are too few or too uneven for an estimate between 0 and 1, a count gives up half an occurrence like larger ones.
    """
    found = []
    top = (RARE + 1) * times[RARE] / times[0] if times[0] else 1
    for r in range(1, RARE + 1):
        plain = (r + 1) * times[r] / (r * times[r - 1]) if times[r - 1] else 0
        value = (plain - top) / (1 - top) if top < 1 else 0
        found.append(value if 0 < value < 1 else 1 - GIVEN_UP / r)
    return np.array(found)


def score_documents(docs: DataFrame, place_words: int = PLACE_WORDS) -> DataFrame:
    """Learns from the rows of ``docs`` (doc_id, text, learn) marked ``learn`` and scores every row.

    Returns doc_id, held_out (not learned from), n_tokens (words and one end), n_known (those that occur in what was learned), train_tokens,
    base_score (log10 probability by single words) and score (by the model). A-Z count as a-z. A null text is empty and
    has only its end; a null ``learn`` is false. Repeated rows count and are scored as often as they come. With nothing learned, both scores are 0.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("learn", F.lit(False)).alias("learn"))
    common, common_counts, total = common_words(docs.where("learn").select("text"))
    places = max(1, -(-total // place_words))
    path = scratch_path(spark, "word-pairs")
    dealt = docs.mapInArrow(_deal(places, common), _ROW_SQL)
    dealt.repartition(places, "place").groupBy("place").applyInArrow(_count(places, common, common_counts), _ROW_SQL).write.partitionBy("kind").parquet(path)
    kind = lambda *names: spark.read.schema("place long, data binary, kind string").parquet(path).where(F.col("kind").isin(*names)).select("kind", "place", "data")

    totals = np.zeros(RARE + 3, np.int64)
    for row in kind("totals").toLocalIterator():
        totals += unpack(row["data"])[0]
    size = float(totals[0] + totals[1] + len(common) + 1)
    learned, discount = int(totals[0]), discounts(totals[2:].tolist())
    given = np.append(np.arange(1, RARE + 1) * (1 - discount), GIVEN_UP)

    def weigh(table: pa.Table) -> pa.Table:
        parts = [unpack(data) for data in table["data"].to_pylist()]
        contexts, index = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        left = np.bincount(index, np.concatenate([p[1].reshape(-1, RARE + 1) @ given for p in parts]))
        mass = np.bincount(index, np.concatenate([p[2] for p in parts]).astype(np.float64))
        return _table([("weights", table["place"][0].as_py(), pack(contexts, np.log10(left / (1 - mass / size))))])

    weights_path = scratch_path(spark, "context-weights")
    kind("contexts").groupBy("place").applyInArrow(weigh, _ROW_SQL).write.parquet(weights_path)
    weights = spark.read.schema(_ROW_SQL).parquet(weights_path)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("data").to_pylist():
                contexts, found = unpack(data)
                at = _place_in(contexts, common)
                use = np.flatnonzero(at < len(contexts))
                yield pa.RecordBatch.from_arrays([pa.array(use), pa.array(found[at[use]])], ["i", "weight"])

    common_weights = np.zeros(len(common))
    for row in weights.mapInArrow(pick, "i long, weight double").collect():
        common_weights[row.i] = row.weight

    def resolve(new: pa.Table, table: pa.Table) -> pa.Table:
        if not new.num_rows or not table.num_rows:
            return _table([])
        contexts, found = unpack(table["data"][0].as_py())
        chunk, doc, context = (np.concatenate(x) for x in zip(*(unpack(data) for data in new["data"].to_pylist())))
        at = _place_in(contexts, context)
        value = np.append(found, 0.0)[at]
        order = np.lexsort((doc, chunk))
        chunk, doc, value = chunk[order], doc[order].astype(np.int64), value[order]
        begins = np.flatnonzero(np.append(True, (chunk[1:] != chunk[:-1]) | (doc[1:] != doc[:-1])))
        sums, doc, chunk = np.add.reduceat(value, begins), doc[begins], chunk[begins]
        cuts = np.append(np.flatnonzero(np.append(True, chunk[1:] != chunk[:-1])), len(chunk)).tolist()
        return _table([("backoff", int(chunk[a]), pack(_narrow(doc[a:b]), sums[a:b])) for a, b in zip(cuts, cuts[1:])])

    backoff = kind("new").groupBy("place").cogroup(weights.groupBy("place")).applyInArrow(resolve, _ROW_SQL)
    logs = np.log10(discount)

    def finish(table: pa.Table) -> pa.Table:
        parts = [(kind, unpack(data)) for kind, data in zip(table["kind"].to_pylist(), table["data"].to_pylist())]
        names, unnamed, learn, n = next(p[1:] for kind, p in parts if kind == "about")
        base, main, known = np.zeros(len(n)), np.zeros(len(n)), np.zeros(len(n), np.int64)
        for kind, p in parts:
            if kind == "documents":
                doc, own_base, own_main, own_known, new, *seen, run, common_at = p
                base[doc] += own_base
                known[doc] += own_known
                main[doc] += own_main - new * math.log10(size) + sum(count * log for count, log in zip(seen, logs))
                np.add.at(main, doc[run], common_weights[common_at])
            elif kind == "backoff":
                main[p[0]] += p[1]
        return pa.table([pa.array(names, mask=unnamed.astype(bool)), pa.array(learn == 0), pa.array(n), pa.array(known), pa.array(np.full(len(n), learned)), pa.array(base - n * math.log10(size)), pa.array(main)], schema=_SCORES)

    return kind("about", "documents").unionByName(backoff).groupBy("place").applyInArrow(finish, _SCORES_SQL)
