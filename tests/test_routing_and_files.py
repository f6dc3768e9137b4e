"""Question routing with a model fallback, and the JSON-lines curation run."""

import json
import os

from paperlake.operators import questions as Q
from paperlake.plans import curation


class EchoReplies:
    """A made-up model for the test: replies with a fixed text per question and counts prompts."""

    replies = {"What is new in percolation?": "average", "Explain this": "It is a theorem", "Hmm": "no idea"}

    def generate(self, prompts):
        out = []
        for p in prompts:
            question = p.rsplit("Question: ", 1)[-1]
            out.append(self.replies[question])
        return out


def test_only_unlabelled_questions_reach_the_model(spark):
    qs = spark.createDataFrame([(1, "Prove the lemma"), (2, "What is new in percolation?"), (3, "Explain this"),
                                (4, "Hmm"), (5, ""), (6, None)], "query_id bigint, question string")
    got = {r["query_id"]: (r["route"], r["reason"]) for r in Q.classify_with_fallback(qs, EchoReplies()).collect()}
    # "average" contains "rag", and rag is looked for first; no label at all falls back to rag.
    assert got == {1: ("theorem", "rule"), 2: ("rag", "model"), 3: ("theorem", "model"), 4: ("rag", "model"),
                   5: (None, "empty"), 6: (None, "empty")}


def test_curation_run_reads_dirty_lines_and_counts(spark, tmp_path):
    dump = tmp_path / "dump.jsonl"
    # Made-up dump lines: two papers in scope, one out of scope, one without a date, one broken line.
    lines = [
        {"id": "2401.00001", "title": " A\n  title ", "authors": "A. Author", "categories": "math.PR",
         "abstract": "Text", "update_date": "2024-01-05", "versions": [{"created": "Mon, 1 Jan 2024 10:00:00 GMT"}]},
        {"id": "2402.00002", "title": "B", "authors": None, "categories": "math.CO cs.DM", "abstract": None,
         "update_date": "2024-02-01", "versions": []},
        {"id": "2403.00003", "title": "C", "authors": "C", "categories": "hep-th", "abstract": "x",
         "update_date": "2024-03-01", "versions": []},
        {"id": "2404.00004", "title": "D", "authors": "D", "categories": "math.ST", "abstract": "x",
         "update_date": None, "versions": None},
    ]
    dump.write_text("\n".join(json.dumps(x) for x in lines) + "\n\n{\"id\": \n", encoding="utf-8")
    out = str(tmp_path / "curated")
    counts = curation.curate_dump(spark, str(dump), out)
    assert counts == {"rows_read": 4, "no_date": 1, "kept": 2}
    written = [json.loads(line) for name in sorted(os.listdir(out)) if name.endswith(".json")
               for line in open(os.path.join(out, name), encoding="utf-8")]
    by_id = {r["id"]: r for r in written}
    assert sorted(by_id) == ["2401.00001", "2402.00002"]
    assert by_id["2401.00001"]["title"] == "A   title"
    assert by_id["2402.00002"]["abstract"] == "" and by_id["2402.00002"]["authors"] is None
    assert "authors" in by_id["2402.00002"]
