"""Cited works: their states from log and cache, and lookups that keep every attempt. All works and replies are made up for the test."""

import datetime as dt
import json

from paperlake.operators import cited_works as CW
from paperlake.operators import lookups as LU
from paperlake.operators.enrich import RetryableError

DAY = lambda n: dt.datetime(2024, 7, n)


def body(*works):
    return json.dumps({"total": len(works), "data": list(works)})


def test_states_and_latest_answers(spark):
    work = lambda title, **more: {"title": title, "year": 2001, "externalIds": {"DOI": "10.1/x", "CorpusId": 12}, **more}
    replies = [
        ("twice", "ok", body(work("Old")), DAY(1)), ("twice", "ok", body(work("New", year=None), work("Second")), DAY(3)), ("twice", "ok", body(), DAY(5)),
        ("twice", "failed", None, DAY(6)), ("none", "ok", '{"total": 0}', DAY(1)), ("none", "ok", '{"data": null}', DAY(2)), ("cut", "ok", '{"data": [{"ti', DAY(1)),
        ("list", "ok", "[1]", DAY(1)), ("slow", "throttled", None, DAY(1)), ("slow", "throttled", None, DAY(1)), ("untitled", "ok", body({"title": None, "year": 3}), DAY(1)),
        ("cached", "throttled", None, DAY(1)), ("both", "ok", body(work("From the log")), DAY(1)), ("unasked", "ok", body(work("Nobody cites it")), DAY(1)),
    ]
    works = [("cached", "Cached", None, 1999, {"DOI": "10.1/c"}), ("both", "Cached too", None, 1998, None), ("blank", None, None, None, None), ("blank", None, None, None, None)]
    keys = [(key, 1) for key in ("twice", "none", "cut", "list", "slow", "untitled", "cached", "both", "blank", "new")]
    states = CW.work_states(spark.createDataFrame(keys, "lookup_key string, papers bigint"), spark.createDataFrame(replies, LU.REPLIES), spark.createDataFrame(works, CW.WORKS))
    assert states.columns == ["lookup_key", "papers", "attempts", "state", "title", "year", "external_ids"]
    ids = {"DOI": "10.1/x", "CorpusId": "12"}
    assert {row[0]: tuple(row)[2:] for row in states.collect()} == {
        "twice": (4, "found", "New", None, ids), "none": (2, "not_found", None, None, None), "cut": (1, "failed", None, None, None), "list": (1, "failed", None, None, None),
        "slow": (2, "failed", None, None, None), "untitled": (1, "not_found", None, None, None), "cached": (1, "found", "Cached", 1999, {"DOI": "10.1/c"}),
        "both": (1, "found", "From the log", 2001, ids), "blank": (0, "not_found", None, None, None), "new": (0, "never", None, None, None),
    }
    added = CW.new_works(spark.createDataFrame(replies, LU.REPLIES), spark.createDataFrame(works, CW.WORKS))
    assert sorted(row.lookup_key for row in added.collect()) == ["twice", "unasked"]


def test_keys_are_cut_and_papers_counted_once(spark):
    long = "x" * 299
    rows = [("p", 1, [long + "ab", long + "ac"]), ("p", 2, [long + "a"]), ("q", 1, [long + "ad", "short"]), ("r", 1, [])]
    keys = CW.cited_keys(spark.createDataFrame(rows, "id string, block_no int, citations array<string>"))
    assert {tuple(row) for row in keys.collect()} == {(long + "a", 2), ("short", 1)}


def test_attempts_of_one_key():
    waits, calls = [], []

    def fetch(key):
        calls.append(key)
        if key == "broken":
            raise ValueError
        if key == "busy" or len(calls) < 3:
            raise RetryableError
        return "{}"

    statuses = lambda key: [attempt[1] for attempt in LU.ask(fetch, key, 3, 2.0, waits.append, lambda: DAY(1))]
    assert statuses("good") == ["throttled", "throttled", "ok"] and waits == [2.0, 4.0]
    assert statuses("broken") == ["failed"]
    assert statuses("busy") == ["throttled"] * 3 and waits == [2.0, 4.0] * 2


def test_interrupted_lookups_go_on(spark, tmp_path):
    log = str(tmp_path / "log")
    keys = spark.createDataFrame([(f"k{i}",) for i in range(40)], "lookup_key string")
    assert LU.read_log(spark, log).count() == 0

    def fetch(key):
        if key == "k7":
            raise ConnectionError
        return body({"title": key})

    LU.ask_in_waves(keys, fetch, log, wave_keys=10, pause_s=0, concurrency=2)
    found = LU.read_log(spark, log)
    assert found.count() == 40 and [row.lookup_key for row in found.where("status = 'failed'").collect()] == ["k7"]
    LU.ask_in_waves(keys.limit(0), fetch, log)
    assert LU.read_log(spark, log).count() == 40


def search_stand_in(citation):
    return body({"title": citation[:20], "year": 2000})
