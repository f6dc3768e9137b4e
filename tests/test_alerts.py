"""Standing questions over the live topic, against a plain walk through all messages in order."""

import datetime as dt
import json

import numpy as np
import pytest

from paperlake.functions.encoders import HashingEncoder
from paperlake.functions.vectors import round6
from paperlake.operators.search import index_rows, question_vectors
from paperlake.streaming import alerts as AL

ENCODER = HashingEncoder(16)
WORDS = "graph walk random ring prime wave heat group".split()
SCHEMA = "id string, title string, authors string, categories string, abstract string, submitted date, update_date string"


def paper(random, name):
    day = None if random.random() < 0.1 else dt.date(2024, 1, 1) + dt.timedelta(days=int(random.integers(0, 200)))
    return (name, " ".join(random.choice(WORDS, 3)), "A. Author", "math.PR", " ".join(random.choice(WORDS, 6)), day, None)


@pytest.fixture(scope="module")
def world(spark):
    """A base index, questions and live messages made up for the test: some revise base papers, some come twice, one is broken."""
    random = np.random.default_rng(11)
    base = [paper(random, f"p{i:03}") for i in range(40)]
    live = [paper(random, name) for name in [f"p{i:03}" for i in random.permutation(40)[:15]] + [f"q{i:03}" for i in range(45)]]
    random.shuffle(live)
    start = dt.datetime(2024, 7, 1)
    messages, seq = [], 0
    for row in live:
        for _ in range(1 + int(random.random() < 0.2)):
            seq += int(random.integers(1, 4))
            fields = dict(zip(SCHEMA.replace(" string", "").replace(" date", "").split(", "), row))
            messages.append((seq, "live", start + dt.timedelta(hours=int(random.integers(0, 50))), json.dumps(fields, default=str).encode()))
    messages.append((seq + 1, "live", start, b"{broken"))
    questions = [(i, " ".join(random.choice(WORDS, 2)), dt.date(2024, 4, 1) if i % 3 == 0 else None, start + dt.timedelta(hours=int(random.integers(-9, 40)))) for i in range(25)]
    questions += [(100, " ", None, start), (101, None, None, start), (102, questions[1][1], None, start - dt.timedelta(days=1))]
    return base, messages, questions


def walk(base, messages, questions, k):
    """Searches the whole index for every question at every new paper."""
    vector = lambda text: ENCODER.encode([text])[0].astype(np.float64)
    index = {row[0]: (vector(f"{row[1]}. {row[4]}"), row[5]) for row in base}
    found, seen = set(), set()
    for seq, _, ts, value in messages:
        try:
            row = json.loads(value)
        except ValueError:
            continue
        if row["id"] in seen:
            continue
        seen.add(row["id"])
        index[row["id"]] = vector(f"{row['title']}. {row['abstract']}"), row["submitted"] and dt.date.fromisoformat(row["submitted"])
        for query_id, text, since, asked_at in questions:
            if not (text or "").strip() or asked_at > ts:
                continue
            asked = vector(text)
            ranked = sorted((-float(round6(np.array([asked @ v]))[0]), name) for name, (v, day) in index.items() if since is None or (day and day >= since))[:k]
            for rank, (score, name) in enumerate(ranked, 1):
                if name == row["id"]:
                    found.add((query_id, name, seq, ts, row["title"], rank, round(-score, 6)))
    return found


def write_topic(spark, rows, path):
    spark.createDataFrame(rows, "seq bigint, topic string, ts timestamp, value binary").coalesce(1).write.mode("append").parquet(path)


def test_alerts_match_a_walk_through_the_topic(spark, world, tmp_path, monkeypatch):
    base, messages, questions = world
    index = index_rows(spark.createDataFrame(base, SCHEMA), ENCODER)
    asked = question_vectors(spark.createDataFrame(questions, "query_id bigint, question string, since date, asked_at timestamp"), ENCODER)
    expected = walk(base, messages, questions, 3)
    assert len(expected) > 30
    found = lambda work: {(*row[:6], round(row.score, 6)) for row in AL.alerts(spark, work).collect()}

    topic, work = str(tmp_path / "whole"), str(tmp_path / "work-whole")
    write_topic(spark, messages, topic)
    AL.watch_topic(spark, topic, work, ENCODER, index, asked, 3)
    assert found(work) == expected

    # In several runs with redelivered messages, and few papers sent at a time, the reports are the same.
    monkeypatch.setattr(AL, "ARRIVALS", 20)
    topic, work, last = str(tmp_path / "parts"), str(tmp_path / "work-parts"), messages[-1][0]
    cuts = [0, 10, len(messages)]
    for a, b in zip(cuts, cuts[1:]):
        again = [(last + 1000 + a + i, *row[1:]) for i, row in enumerate(messages[max(0, a - 5):a])]
        write_topic(spark, messages[a:b] + again, topic)
        AL.watch_topic(spark, topic, work, ENCODER, index, asked, 3)
    assert found(work) == expected
    assert AL.alerts(spark, work).count() == len(expected)


def test_a_batch_that_runs_again_repeats_nothing(spark, world, tmp_path):
    base, messages, questions = world
    index = index_rows(spark.createDataFrame(base, SCHEMA), ENCODER)
    asked = question_vectors(spark.createDataFrame(questions, "query_id bigint, question string, since date, asked_at timestamp"), ENCODER)
    batches = [spark.createDataFrame(part, "seq bigint, topic string, ts timestamp, value binary") for part in (messages[:30], messages[30:])]
    watch = AL.QuestionWatch(str(tmp_path), ENCODER, index, asked, 3)
    for number, batch in [(0, batches[0]), (0, batches[0]), (1, batches[1]), (1, batches[1])]:
        watch(batch, number)
    assert {(row.query_id, row.id, row["rank"]) for row in AL.alerts(spark, str(tmp_path)).collect()} == {(q, name, rank) for q, name, _, _, _, rank, _ in walk(base, messages, questions, 3)}
    assert AL.alerts(spark, str(tmp_path)).count() == len(walk(base, messages, questions, 3))
