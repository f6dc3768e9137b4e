"""Checks of the metadata dump, growing topics and searches of a stored index, against hand-made rows and plain Python."""

import datetime as dt
import os
import re
from collections import Counter

from paperlake.operators.dump_checks import corpus_quality
from paperlake.operators.topics import growing_topics
from paperlake.plans import kpi, streams
from paperlake.schemas import RAW_PAPER
from paperlake.session import scratch_path


def raw(spark, *rows):
    """Papers made up for the test; a row names only what differs from a sound one."""
    sound = {"submitter": "s", "authors": "A", "categories": "math.PR", "abstract": "x", "update_date": "2024-01-01", "versions": []}
    names = spark.createDataFrame([], RAW_PAPER).columns
    return spark.createDataFrame([tuple({**sound, "title": row["id"], **row}[n] for n in names) for row in rows], RAW_PAPER)


def test_every_issue_is_counted(spark):
    found = {r.issue: (r.rows, r.papers, r.examples) for r in corpus_quality(raw(
        spark,
        {"id": "a", "title": " \n"}, {"id": "b", "abstract": None}, {"id": "c", "authors": ""},
        {"id": "d", "categories": None}, {"id": "e", "update_date": "2024-13-01"},
        {"id": "f"}, {"id": "f"}, {"id": "g"}, {"id": "g", "title": "new"}, {"id": "g"},
        {"id": "h", "title": "On  Walks"}, {"id": "i", "title": " on\nwalks "}, {"id": "i", "title": "ON WALKS"},
        {"id": "j", "categories": "MATH.pr cs.XX"}, {"id": "k", "categories": "MATH.PR math.PR"},
    )).collect()}
    assert found == {
        "no_title": (1, 1, ["a"]), "no_abstract": (1, 1, ["b"]), "no_authors": (1, 1, ["c"]), "no_categories": (1, 1, ["d"]), "no_date": (1, 1, ["e"]),
        "repeated_id": (7, 3, ["f", "g", "i"]), "conflicting_id": (5, 2, ["g", "i"]), "shared_title": (3, 2, ["h", "i"]), "misspelt_category": (1, 1, ["j"]),
    }


def test_no_papers_give_every_issue_without_rows(spark):
    rows = corpus_quality(raw(spark)).collect()
    assert len(rows) == 9 and all((r.rows, r.papers, r.examples) == (0, 0, []) for r in rows)


def test_a_growing_phrase(spark):
    rows = [(f"n{i}", "Random\n walks", f"the the {'Graph' if i else 'tree'}-minor, random walks", dt.date(2024, 1, i + 1), 2 * i) for i in range(3)]
    rows += [("o1", "random walks", "the end", dt.date(2023, 6, 30), 9), ("o2", None, "the", dt.date(2024, 7, 1), 9)]
    rows += [(f"p{i}", "the", None, None, None) for i in range(3)]
    papers = spark.createDataFrame(rows, "id string, title string, abstract string, submitted date, citation_count long")
    found = growing_topics(papers, papers, dt.date(2024, 7, 1), least_papers=2).collect()
    assert [(r.phrase, r.recent, r.earlier, r.growth, r.citation_ratio) for r in found] == [("random walks", 3, 1, 1.0, 1.0)]


def test_growing_topics_match_plain_counts(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    from paperlake.plans.curation import curated_latest

    papers = curated_latest(spark, root).select("title", "abstract", "submitted").collect()
    texts = [[(t or "").replace("\0", " ") for t in (p.title, p.abstract)] for p in papers]
    word = r"[^\W\d_]+"
    frequent = Counter(w for t in texts for w in {w.lower() for x in t for w in re.findall(word, x)})
    recent = Counter()
    for p, t in zip(papers, texts):
        if dt.date(2023, 7, 1) <= p.submitted < dt.date(2024, 7, 1):
            recent.update({" ".join(m.lower().split()) for x in t for m in re.findall(rf"(?<![^\W\d_])(?=({word}\s+{word}))", x)})
    expected = {p: n for p, n in recent.items() if n >= 5 and all(2 * frequent[w] <= len(papers) for w in p.split())}
    assert expected and {r.phrase: r.recent for r in kpi.growing_topics(spark, root).collect()} == expected


def test_searches_share_a_stored_index(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    path = scratch_path(spark, "shared-index")
    streams.store_live_index(spark, root, path)
    first, second = (sorted(streams.search_stored_index(spark, root, index_path=path).collect(), key=lambda r: (r.query_id, r.rank)) for _ in range(2))
    assert first == second and {r.origin for r in first} == {"base", "live"}
    bounds = {r.query_id: r.since for r in spark.read.parquet(os.path.join(root, "questions.parquet")).collect()}
    assert all(bounds[r.query_id] is None or r.submitted >= bounds[r.query_id] for r in first)
