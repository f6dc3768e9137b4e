"""Missing author lists and profiles. All authors and replies are made up for the test."""

import datetime as dt
import json

from paperlake.operators import author_data as AD
from paperlake.operators import lookups as LU

DAY = lambda n: dt.datetime(2024, 7, n)


def test_replies_become_rows_of_the_tables(spark):
    replies = [
        ("p", "ok", json.dumps([{"authorId": "1", "name": "A"}]), DAY(1)), ("p", "ok", json.dumps([{"authorId": "2", "name": "B"}, {"authorId": None, "name": "C"}]), DAY(2)),
        ("unknown", "ok", None, DAY(1)), ("gone", "ok", "[]", DAY(1)), ("gone", "ok", None, DAY(3)), ("broken", "ok", "[{", DAY(1)), ("down", "failed", None, DAY(1)), ("slow", "throttled", None, DAY(1)),
    ]
    lists = {row.id: [tuple(a) for a in row.authors] for row in AD.author_lists(spark.createDataFrame(replies, LU.REPLIES)).collect()}
    assert lists == {"p": [("2", "B"), (None, "C")], "unknown": [], "gone": []}
    replies = [("1", "ok", json.dumps({"name": "A", "affiliations": ["X"], "hIndex": 3, "paperCount": 5, "citationCount": 7}), DAY(1)), ("2", "ok", None, DAY(1))]
    rows = AD.profiles(spark.createDataFrame(replies, LU.REPLIES))
    assert {row[0]: tuple(row)[1:] for row in rows.collect()} == {"1": ("A", ["X"], 3, 5, 7), "2": (None,) * 5}


def test_what_is_missing(spark):
    papers = spark.createDataFrame([("p",), ("q",), ("r",), ("s",)], "id string")
    lists = spark.createDataFrame([("p", []), ("q", []), ("other", [])], AD.AUTHORS)
    edges = spark.createDataFrame([("p", "1"), ("p", "1"), ("q", "1"), ("q", "2"), ("other", "3")], "id string, author_id string")
    known = spark.createDataFrame([("2",)], "author_id string")
    assert {tuple(row) for row in AD.missing_lists(papers, lists).collect()} == {("authors", "r", 1), ("authors", "s", 1)}
    assert [tuple(row) for row in AD.missing_profiles(papers, edges, known).collect()] == [("profile", "1", 2)]


def authors(paper_id):
    return None if paper_id.endswith("7") else json.dumps([{"authorId": f"new-{paper_id}", "name": "Someone New"}])


def profile(author_id):
    if author_id.endswith("3"):
        raise ConnectionError
    return json.dumps({"name": author_id})
