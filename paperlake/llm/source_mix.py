"""Mixes documents of several sources to target weights, repeating them where a source is short.

Documents are summed up by membership pattern: the set of sources that a document counts for. A min-cost flow routes the words
of each pattern to the sources' quotas. Every further copy of a pattern's words costs more than the one before, so repeats are
spread evenly and come last. The flow gives each pattern a number of words, which whole passes over its documents and
a seeded choice for the last pass then fill: in seeded order, every document that still fits. Only sums for each pattern and source reach the planner.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SHARES = (5, 2, 1)
MOST_COPIES = 3
_SPANS = "array<struct<after: long, before: long, gap: long>>"


def word_count(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: dict, shares: tuple = SHARES, most_copies: int = MOST_COPIES) -> dict:
    """Words to take of each source: all words, shared by weight.

    Sources take the weights in turn, by code point with null last. One that would exceed ``most_copies`` times its size stops
    there, and its excess is shared again among the rest.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: shares[i % len(shares)] for i, name in enumerate(names)}
    found, left, rest = {}, set(names), float(sum(sizes.values()))
    while left:
        whole = sum(weights[name] for name in left)
        full = {name for name in left if rest * weights[name] / whole > most_copies * sizes[name]}
        if not full:
            found.update({name: rest * weights[name] / whole for name in left})
            break
        found.update({name: float(most_copies * sizes[name]) for name in full})
        rest -= sum(found[name] for name in full)
        left -= full
    return found


def routed_words(patterns: dict[tuple, int], quotas: dict, most_copies: int = MOST_COPIES) -> dict[tuple, int]:
    """Words to take of each pattern, by successive cheapest paths from the patterns' copies to the sources' quotas.

    ``patterns`` maps a tuple of sources to the words of its documents. Copy ``c`` costs ``c`` squared a word.
    """
    arcs: list[list] = []  # to, capacity, cost; the arc back stands beside each
    out = defaultdict(list)

    def connect(a, b, capacity: int, cost: int) -> None:
        for x, y, c, price in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out[x].append(len(arcs))
            arcs.append([y, c, price])

    for pattern, words in patterns.items():
        for copy in range(most_copies):
            connect("from", ("pattern", pattern), words, copy * copy)
        for source in pattern:
            connect(("pattern", pattern), ("source", source), most_copies * words, 0)
    for source, quota in quotas.items():
        connect(("source", source), "to", round(quota), 0)
    while True:
        cost, by, queue = defaultdict(lambda: math.inf, {"from": 0}), {}, deque(["from"])
        while queue:
            node = queue.popleft()
            for arc in out[node]:
                to, capacity, price = arcs[arc]
                if capacity > 0 and cost[node] + price < cost[to]:
                    cost[to], by[to] = cost[node] + price, arc
                    queue.append(to)
        if "to" not in by:
            break
        path, node = [], "to"
        while node != "from":
            path.append(by[node])
            node = arcs[by[node] ^ 1][0]
        step = min(arcs[arc][1] for arc in path)
        for arc in path:
            arcs[arc][1] -= step
            arcs[arc ^ 1][1] += step
    taken = dict.fromkeys(patterns, 0)
    for arc in out["from"]:
        taken[arcs[arc][0][1]] += arcs[arc ^ 1][1]
    return taken


def _lot(doc_id: Column, size: Column, seed: int) -> Column:
    """A document's place in the seeded order of its pattern; rows equal in id and size share one and are chosen together."""
    return F.xxhash64(F.lit(seed), doc_id.cast("string"), size)


def _within(spans: Column, lot: Column, size: Column) -> Column:
    """Whether a document is in one of the spans: between two lots (null: open) and no larger than the gap was there."""
    return F.exists(spans, lambda x: F.coalesce(lot > x["after"], F.lit(True)) & F.coalesce(lot < x["before"], F.lit(True)) & (size <= x["gap"]))


def _with_pattern(docs: DataFrame, rows: list[tuple], columns: str) -> DataFrame:
    """``docs`` of the patterns in ``rows``, with the further ``columns`` of these rows."""
    table = docs.sparkSession.createDataFrame(rows, f"own array<string>, {columns}")
    return docs.join(F.broadcast(table), docs["pattern"].eqNullSafe(table["own"])).drop("own")


def _last_pass(docs: DataFrame, rest: dict[tuple, int]) -> tuple[dict[tuple, list], dict[tuple, int]]:
    """Fills ``rest`` words of each pattern from ``docs`` (pattern, size, lot): the spans of documents to take, and one lot more.

    Documents are taken in seeded order up to the first that doesn't fit. Behind it the sum goes on over those no larger
    than the gap that is left, until none fits. One more document is taken where that comes closer to ``rest``.
    """
    spans, gaps, open_ = defaultdict(list), dict(rest), dict.fromkeys(rest)
    bucket = F.shiftright("lot", 48)
    while open_:
        left = _with_pattern(docs, [(list(p), after, gaps[p]) for p, after in open_.items()], "after long, gap long")
        left = left.where("size <= gap and (after is null or lot > after)")
        # First the bucket of lots where the gap is full, then the place there.
        sums = left.groupBy("pattern", "gap", bucket.alias("bucket")).agg(F.sum("size").alias("n"))
        sums = sums.withColumn("upto", F.sum("n").over(Window.partitionBy("pattern").orderBy("bucket")))
        end = F.min(F.when(F.col("upto") > F.col("gap"), F.struct("bucket", (F.col("upto") - F.col("n")).alias("before"))))
        found = {tuple(row.pattern): row for row in sums.groupBy("pattern").agg(end.alias("end"), F.sum("n").alias("n")).collect()}
        ends = [(list(p), row.end.bucket, row.end.before) for p, row in found.items() if row.end]
        stops = {}
        if ends:
            near = _with_pattern(left, ends, "last long, before long").where(bucket == F.col("last"))
            near = near.withColumn("upto", F.col("before") + F.sum("size").over(Window.partitionBy("pattern").orderBy("lot")))
            fits = F.col("upto") <= F.col("gap")
            stop = near.groupBy("pattern").agg(F.min(F.when(~fits, F.col("lot"))).alias("lot"), F.coalesce(F.max(F.when(fits, F.col("upto"))), F.min("before")).alias("n"))
            stops = {tuple(row.pattern): row for row in stop.collect()}
        following = {}
        for p, after in open_.items():
            if p in found:
                stop = stops.get(p)
                spans[p].append((after, stop.lot if stop else None, gaps[p]))
                gaps[p] -= stop.n if stop else found[p].n
                if stop and gaps[p]:
                    following[p] = stop.lot
        open_ = following

    short = [(list(p), gap, spans[p]) for p, gap in gaps.items() if gap]
    if not short:
        return spans, {}
    over = _with_pattern(docs, short, f"gap long, spans {_SPANS}").where(F.col("size") < 2 * F.col("gap")).where(~_within(F.col("spans"), F.col("lot"), F.col("size")))
    lots = over.groupBy("pattern", "gap", "lot").agg(F.sum("size").alias("size")).where("size < 2 * gap")
    return spans, {tuple(row.pattern): row.lot for row in lots.groupBy("pattern").agg(F.min_by("lot", F.struct("size", "lot")).alias("lot")).collect()}


class Mix:
    """A mix planned over ``docs`` (doc_id, size, sources), where ``sources`` is the array of sources a row counts for.

    ``copies`` tells how often any of these rows is taken, without a shuffle. Rows without words are taken as often as their
    pattern's whole passes say. ``sizes`` and ``targets`` hold the words of each source and its target. An empty
    table gives an empty mix. The number of patterns must fit the driver; it follows from the sources, not from the documents.
    """

    def __init__(self, docs: DataFrame, seed: int = 0, shares: tuple = SHARES, most_copies: int = MOST_COPIES):
        self.seed, spark = seed, docs.sparkSession
        docs = docs.select(F.array_sort(F.array_distinct("sources")).alias("pattern"), F.col("size"), _lot(F.col("doc_id"), F.col("size"), seed).alias("lot"))
        words = {tuple(row.pattern): row.n for row in docs.groupBy("pattern").agg(F.sum("size").alias("n")).collect()}
        self.sizes = defaultdict(int)
        for pattern, n in words.items():
            for source in pattern:
                self.sizes[source] += n
        # A document of several sources fills only one quota, so the quotas share the words that there are.
        self.targets = targets(self.sizes, shares, most_copies)
        taken = routed_words(words, self.targets, most_copies)
        rest = {p: taken[p] % n for p, n in words.items() if n and taken[p] % n}
        spans, nearest = _last_pass(docs.where("size > 0"), rest) if rest else ({}, {})
        rows = [(list(p), taken[p] // n if n else 1, spans.get(p, []), nearest.get(p)) for p, n in words.items()]
        self.plan = spark.createDataFrame(rows, f"pattern array<string>, passes long, spans {_SPANS}, nearest long")

    def copies(self, docs: DataFrame) -> DataFrame:
        """``docs`` (doc_id, size, sources and others) with ``copies``, how often the mix takes each row."""
        plan = self.plan.select(*[F.col(c).alias(f"_mix_{c}") for c in self.plan.columns])
        lot = _lot(docs["doc_id"], docs["size"], self.seed)
        more = (_within(F.col("_mix_spans"), lot, docs["size"]) | (lot == F.col("_mix_nearest"))) & (docs["size"] > 0)
        joined = docs.join(F.broadcast(plan), F.array_sort(F.array_distinct(docs["sources"])).eqNullSafe(F.col("_mix_pattern")))
        return joined.withColumn("copies", F.col("_mix_passes") + F.coalesce(more, F.lit(False)).cast("long")).drop(*plan.columns)

    def source_table(self, spark) -> DataFrame:
        """source, source_size and target, a row for each source."""
        return spark.createDataFrame([(s, self.sizes[s], self.targets[s]) for s in self.sizes], "source string, source_size long, target double")
