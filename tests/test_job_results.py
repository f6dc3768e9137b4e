"""Results of the feed, statement and answer jobs on small inputs made up for the test, worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paperlake.operators import feed as FD
from paperlake.plans import answers
from paperlake.sources import feeds as FS

PAGE = """<?xml version="1.0"?><a:feed xmlns:a="http://www.w3.org/2005/Atom">
<a:entry><a:id>http://papers.example/abs/{id}</a:id><a:published>2024-07-01T22:30:00-05:00</a:published><a:updated>2024-07-03T00:00:00Z</a:updated>
<a:title> Walks &amp; {title}
  again </a:title><a:summary>
 On p &lt; 1. </a:summary><a:author><a:name>A. One</a:name></a:author><a:author><a:name></a:name></a:author><a:author><a:name>B. Two</a:name></a:author>
<a:category term="math.PR"/><a:category term="math.CO"/></a:entry>
<a:entry><a:id>http://papers.example/abs/2407.1v1</a:id><a:title>No time</a:title></a:entry></a:feed>"""


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, category string, fetched_at timestamp, xml string")


def test_feed_entries(spark):
    fetched = dt.datetime(2024, 7, 2, 6)
    parsed = FS.parse_pages(pages(spark, [(1, "math.PR", fetched, PAGE.format(id="math/0601001v12", title="graphs")), (2, "math.PR", fetched, PAGE[:300]), (3, "math.PR", fetched, None)]))
    [row] = FS.feed_entries(parsed).collect()
    assert (row.id, row.title, row.authors, row.categories, row.abstract) == ("0601001", "Walks & graphs   again", "A. One, B. Two", "math.PR math.CO", "On p < 1.")
    assert (row.published, row.submitted, row.update_date) == (dt.datetime(2024, 7, 2, 3, 30), dt.date(2024, 7, 2), dt.date(2024, 7, 3))
    assert tuple(FS.parse_counts(parsed).first()) == (3, 2, 2, 1)


def test_last_category_wins_a_merged_poll(spark):
    first, second = dt.datetime(2024, 7, 1, 6), dt.datetime(2024, 7, 8, 6)
    rows = [(4, "math.ST", first, "2407.1v1", "st, later page"), (3, "math.ST", first, "2407.1v1", "st"), (9, "math.PR", first, "2407.1v1", "pr"), (5, "math.PR", second, "2407.1v2", "next poll"), (6, "math.OC", first, "2407.2v1", "oc")]
    merged = FD.merge_polls(FS.feed_entries(FS.parse_pages(pages(spark, [(page, category, at, PAGE.format(id=name, title=title)) for page, category, at, name, title in rows]))))
    assert {(str(row.poll_date), row.id, row.category, row.title.removeprefix("Walks & ").removesuffix("   again"), row.copies) for row in merged.collect()} == {
        ("2024-07-01", "2407.1", "math.ST", "st, later page", 3), ("2024-07-08", "2407.1", "math.PR", "next poll", 1), ("2024-07-01", "2407.2", "math.OC", "oc", 1)}


@pytest.fixture(scope="module")
def blocks(spark):
    rows = [("near", 1, "theorem", [1.0, 0.0]), ("near", 2, "proof", [0.6, 0.8]), ("far", 1, "lemma", [1.0, 0.0]), ("far", 2, "thm", [0.0, 1.0]), ("unasked", 1, "thm", [1.0, 0.0])]
    return spark.createDataFrame(rows, "id string, block_no int, kind string, embedding array<double>")


class EchoModel:
    def generate(self, prompts):
        return [f"reply to {len(prompt)}" for prompt in prompts]


def test_mixed_answers_follow_the_routes(spark, data_root):
    root = f"{data_root}/sf0.01"
    mixed = answers.answer_mixed(spark, root, model=EchoModel())
    routes = {row.query_id: row.route for row in answers.classify_fallback(spark, root).collect()}
    rows = mixed.collect()
    assert len(rows) == len({row.query_id for row in rows}) and {row.route for row in rows} >= {"rag", "theorem", "trend"}
    assert all(routes[row.query_id] == row.route and row.answer for row in rows)
    assert mixed.filter(F.col("route") == "theorem").count() <= sum(route == "theorem" for route in routes.values())
