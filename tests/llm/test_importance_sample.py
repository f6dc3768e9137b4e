"""Importance resampling against plain Python."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from paperlake.llm.importance_sample import kth_key, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 50 for run in runs]


def plain_sample(docs, target, percent, least, longest):
    known = [(doc_id, *features(text, longest)) for doc_id, text in docs]
    corpus, wanted = Counter(b for _, _, own in known for b in own), Counter(b for text in target for b in features(text, longest)[1])
    s, t = corpus.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 50) / ((corpus[b] + 1) * (t + 50)))) for b in range(50)]
    rows = []
    for doc_id, n, own in known:
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        drawn = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((n >= least, doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))))
    able = sorted((row[1:] for row in rows if row[0]), key=lambda row: (-row[3], row[0] is None, row[0] or 0))
    ranks = {}
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        ranks.setdefault(row, []).append(rank)
    found = []
    for _, *row in rows:
        own = ranks.get(tuple(row)) if _ else None
        found.append((*row, own.pop(0) if own else None))
    return found


def test_sample_matches_plain_python(spark):
    random = np.random.default_rng(3)
    vocabulary = ["Ab", "ab", "ñandú", "x9", "state-of", "of", "the", "THE", "a" * 70, "日本", "Émile", "b" * 24, "c" * 25, "it's"]
    docs = [(i, " ".join(random.choice(vocabulary, random.integers(0, 40))) + random.choice(["", ".", "\n"])) for i in range(300)]
    docs += [(7, docs[7][1]), (7, docs[7][1]), (None, docs[8][1]), (400, None), (401, ""), (402, "--- ..."), (403, "the " * 60_000)]
    target = ["the state of ñandú", None, "", "日本 the 日本 x9"]
    table = spark.createDataFrame([(*row, "clash") for row in docs], "doc_id long, text string, score string").repartition(5)
    for longest in (1, 3):
        found = resample(table, spark.createDataFrame([(t,) for t in target], "text string"), 30, 5, 50, longest, 7)
        assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        by_text = lambda row: tuple((v is None, v or 0) for v in row)
        assert sorted(map(tuple, found.collect()), key=by_text) == sorted(plain_sample(docs, target, 30, 5, longest), key=by_text)


def test_nothing_to_draw(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample(none, none.select("text")).count() == 0
    assert [row["rank"] for row in resample(spark.createDataFrame([(1, "too short")], "doc_id long, text string"), none.select("text")).collect()] == [None]


def test_kth_key(spark):
    random = np.random.default_rng(4)
    rows = [(int(a), int(b)) for a, b in random.integers(0, 12, (500, 2))]
    table = spark.createDataFrame(rows, "a long, b long").repartition(3)
    for k in (1, 2, 77, 250, 499, 500):
        assert kth_key(table, ["a", "b"], k) == sorted(rows)[k - 1]
    assert kth_key(table, ["a", "b"], 501) is None
