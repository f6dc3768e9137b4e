"""An index brought up to date, and answers traced to their sources. Papers and replies are made up for the test."""

import datetime as dt

import numpy as np

from paperlake.operators import index_update as IU
from paperlake.operators import search as S
from paperlake.operators.prompts import traced_answers

SCHEMA = "id string, title string, authors string, categories string, abstract string, submitted date, update_date string"


class CountingEncoder:
    """Marks what it embeds, to tell new vectors from kept ones."""

    dim = 2

    def __init__(self, mark):
        self.mark = mark

    def encode(self, texts):
        return np.array([[self.mark, len(text)] for text in texts], np.float32)


def test_only_new_texts_are_embedded(spark, tmp_path):
    day = dt.date(2024, 1, 1)
    row = lambda name, title="T", abstract="A", authors="X", update="2024-01-02": (name, title, authors, "math.PR", abstract, day, update)
    before = [row("same"), row("gone"), row("revised"), row("shorter", abstract="AB"), row("updated", update=None), row("null", title=None)]
    after = [row("same"), row("revised", title="New"), row("shorter", abstract=None), row("updated"), row("null", title=None), row("added"), row("now in dump")]
    papers = lambda rows: spark.createDataFrame(rows, SCHEMA)
    base = S.index_rows(papers(before), CountingEncoder(1)).selectExpr("*", "'base' as origin")
    live = S.index_rows(papers([row("live only"), row("now in dump", title="Live")]), CountingEncoder(5)).selectExpr("*", "'live' as origin")
    S.write_index(base.unionByName(live), str(tmp_path / "old"))
    stored, fields = spark.read.parquet(str(tmp_path / "old")), S.index_fields(papers(after))
    changes = IU.index_changes(stored, fields)
    assert {row.id: row.change for row in changes.collect()} == {
        "same": "same", "gone": "removed", "revised": "revised", "shorter": "revised", "updated": "updated", "null": "same", "added": "added", "live only": "same", "now in dump": "revised"}
    assert {row.title for row in changes.where("id in ('gone', 'revised')").collect()} == {"T", "New"}
    S.write_index(IU.updated_index(stored, fields, changes, CountingEncoder(2)), str(tmp_path / "new"))
    index = spark.read.parquet(str(tmp_path / "new"))
    assert {row.id: int(row.embedding[0]) for row in index.collect()} == {"same": 1, "revised": 2, "shorter": 2, "updated": 1, "null": 1, "added": 2, "live only": 5, "now in dump": 2}
    assert {row.change for row in IU.index_changes(index, fields).collect()} == {"same"}
    whole = S.index_rows(papers(after), CountingEncoder(1)).drop("embedding")
    assert sorted(map(str, index.where("origin = 'base'").select(*whole.columns).collect())) == sorted(map(str, whole.collect()))


def test_traced_sources(spark):
    cases = {
        "Text [4]. Sources: [2], [1], [2]": (["a", "b"], [], "traced"), "sources: [1, 3]\nSOURCES: [3]": (["c"], [], "traced"), "Sources: [ 1 ,3 ]": (["a", "c"], [], "traced"),
        "Sources: [0], [9], [1]": (["a"], [0, 9], "unknown"), "No answer [1].": ([], [], "untraced"), "Sources: none [x] [1.5] 2": ([], [], "untraced"), None: ([], [], "untraced"), "": ([], [], "untraced"),
    }
    rows = [(i, ["a", "b", "c"], reply) for i, reply in enumerate(cases)]
    found = traced_answers(spark.createDataFrame(rows, "query_id bigint, source_ids array<string>, reply string"))
    assert found.columns == ["query_id", "source_ids", "reply", "sources", "unknown", "status"]
    assert {row.reply: (row.sources, row.unknown, row.status) for row in found.collect()} == cases
