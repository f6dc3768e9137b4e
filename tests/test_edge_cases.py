"""Edge cases of the paper pipeline, one small built input each."""

import datetime as dt
import gzip
import io
import json
import math
import tarfile

import pytest
from pyspark.sql import functions as F

from paperlake.functions.latex import decode_latex
from paperlake.functions.text import canonical_id, clean_text, matched_targets, split_authors
from paperlake.operators import curate as C
from paperlake.operators import evaluate as E
from paperlake.operators import feed as FD
from paperlake.operators import questions as Q
from paperlake.operators import trends as T
from paperlake.operators.knn import knn_join
from paperlake.schemas import TARGET_CATEGORIES
from paperlake.sources.reports import read_jsonl

RAW = ("id string, title string, authors string, categories string, abstract string, update_date string, "
       "versions array<struct<created:string>>")


def one(df, col):
    return [r[col] for r in df.collect()]


def test_jsonl_skips_blank_and_cut_lines(spark, tmp_path):
    path = tmp_path / "dump.jsonl"
    path.write_text('{"id": "2401.00001", "title": "T"}\n\n{"id":\n', encoding="utf-8")
    df = read_jsonl(spark, str(path), spark.createDataFrame([], RAW).schema)
    assert one(df, "id") == ["2401.00001"]


def test_category_tokens_are_whole_and_case_sensitive(spark):
    df = spark.createDataFrame([("a", "cs.LG math.PR"), ("b", "math.PRX"), ("c", None)], "id string, categories string")
    kept = df.filter(F.size(matched_targets("categories", TARGET_CATEGORIES)) > 0)
    assert one(kept, "id") == ["a"]


def test_submission_time_from_version_else_update_date(spark):
    raw = spark.createDataFrame(
        [("a", None, None, None, None, None, [("Tue, 2 Jan 2024 10:00:00 GMT",)]),
         ("b", None, None, None, None, "2024-03-01", []),
         ("c", None, None, None, None, "2024-13-01", [("not a date",)])], RAW)
    got = {r["id"]: r["submitted"] for r in C.submission_dates(raw).collect()}
    assert got["a"].date() == dt.date(2024, 1, 2)
    assert got["b"].date() == dt.date(2024, 3, 1)
    assert got["c"] is None


def test_look_back_from_leap_day(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 2, 28),), (dt.datetime(2025, 2, 27),)], "submitted timestamp")
    kept = C.filter_recent(df, as_of=dt.datetime(2028, 2, 29), years=3)
    assert one(kept, "submitted") == [dt.datetime(2025, 2, 28)]


def test_clean_text_keeps_inner_spaces(spark):
    df = spark.createDataFrame([(" a\n  b\n",), (None,)], "t string")
    assert one(df.select(clean_text("t").alias("c")), "c") == ["a   b", ""]


def test_keyword_match_has_no_word_boundary(spark):
    kpi = spark.createDataFrame([("a", 2023, "Nonlinear Programming", "")], "id string, year int, title string, abstract string")
    assert one(T.keyword_tags(kpi, ("linear programming",)), "keyword") == ["linear programming"]


def test_cross_listed_paper_counts_in_each_target(spark):
    kpi = spark.createDataFrame([("a", "math.PR math.CO cs.DM", 2023)], "id string, categories string, year int")
    got = sorted((r["category"], r["count"]) for r in T.category_year_counts(kpi).collect())
    assert got == [("math.CO", 1), ("math.PR", 1)]


def test_author_split_and_name_decoding(spark):
    df = spark.createDataFrame([("A, B, and C",), ("A and B",)], "a string")
    assert [list(x) for x in one(df.select(split_authors("a").alias("s")), "s")] == [["A", "B", "and C"], ["A", "B"]]
    assert decode_latex("Klav\\v{z}ar") == "Klavžar"


def test_mean_skips_missing_counts_and_reliability_counts_papers(spark):
    tags = spark.createDataFrame([(f"p{i}", "k", 2023) for i in range(5)], "id string, keyword string, year int")
    counts = spark.createDataFrame([("p0", 1), ("p1", 2), ("p2", None)], "id string, citation_count bigint")
    row = T.keyword_trends(tags, counts, ("k",)).first()
    assert (row["paper_count"], row["avg_citations"], row["reliable"]) == (5, 1.5, True)


def test_mark_is_strict_and_moves_up(spark):
    t = dt.datetime
    entries = spark.createDataFrame(
        [(f"e{h}", "math.PR", t(2024, 7, 1, h), dt.date(2024, 7, 1), 1, i) for i, h in enumerate((9, 10, 11))],
        "id string, category string, published timestamp, poll_date date, page_id bigint, entry_no int")
    entries = entries.select("*", *[F.lit(None).cast("string").alias(c) for c in
                                    ("title", "authors", "categories", "abstract")],
                             F.lit(None).cast("date").alias("update_date"))
    initial = spark.createDataFrame([("math.PR", t(2024, 7, 1, 10)), ("math.ST", None)], "category string, cutoff timestamp")
    cutoffs = FD.poll_cutoffs(entries, initial)
    assert one(FD.new_entries(entries, cutoffs), "id") == ["e11"]
    marks = {r["category"]: r["high_water"] for r in FD.final_marks(cutoffs, initial).collect()}
    assert marks == {"math.PR": t(2024, 7, 1, 11), "math.ST": None}


def test_without_any_cutoff_nothing_is_emitted_but_a_mark_is_kept(spark):
    entries = spark.createDataFrame(
        [("e1", "math.PR", dt.datetime(2024, 7, 1, 9), dt.date(2024, 7, 1), 1, 0)],
        "id string, category string, published timestamp, poll_date date, page_id bigint, entry_no int")
    entries = entries.select("*", *[F.lit(None).cast("string").alias(c) for c in
                                    ("title", "authors", "categories", "abstract")],
                             F.lit(None).cast("date").alias("update_date"))
    initial = spark.createDataFrame([("math.PR", None)], "category string, cutoff timestamp")
    cutoffs = FD.poll_cutoffs(entries, initial)
    assert FD.new_entries(entries, cutoffs).count() == 0
    assert one(FD.final_marks(cutoffs, initial), "high_water") == [dt.datetime(2024, 7, 1, 9)]


def test_feed_ids_lose_version_and_old_style_prefix(spark):
    df = spark.createDataFrame([("http://host/abs/2401.00001v2",), ("http://host/abs/math/0601001v1",)], "u string")
    assert one(df.select(canonical_id("u").alias("i")), "i") == ["2401.00001", "0601001"]


def test_date_bound_applies_before_the_cut(spark):
    index = spark.createDataFrame(
        [("old", [1.0, 0.0], dt.date(2020, 1, 1)), ("b", [0.6, 0.8], dt.date(2024, 1, 1)),
         ("a", [0.6, 0.8], dt.date(2024, 1, 1)), ("c", [0.0, 1.0], dt.date(2024, 1, 1))],
        "id string, embedding array<float>, submitted date")
    queries = spark.createDataFrame([(1, [1.0, 0.0], dt.date(2023, 1, 1))], "query_id bigint, embedding array<float>, since date")
    hits = knn_join(queries, index, 2, since_col="since", index_date_col="submitted")
    assert [r["id"] for r in sorted(hits.collect(), key=lambda r: r["rank"])] == ["a", "b"]


def _tar_gz(files):
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tar:
        for name, text in files:
            data = text.encode("utf-8")
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    return buf.getvalue()


def test_question_rules_first_match_wins(spark):
    qs = spark.createDataFrame([(1, "Which researcher proved it?"), (2, "Who studies trends?"),
                                (3, "growing trees"), (4, "recent theorems")], "query_id bigint, question string")
    got = {r["query_id"]: r["route"] for r in Q.classify_questions(qs).collect()}
    assert got == {1: "theorem", 2: "advisor", 3: "trend", 4: None}


def test_retrieval_metrics_from_ranks(spark):
    ranks = spark.createDataFrame([(1,), (3,), (20,)], "rank bigint")
    row = E.retrieval_metrics(ranks).first()
    assert row["mrr"] == pytest.approx((1 + 1 / 3 + 1 / 20) / 3)
    assert row["recall_1"] == pytest.approx(1 / 3) and row["recall_10"] == pytest.approx(2 / 3)
    assert row["ndcg_10"] == pytest.approx((1 + 1 / math.log2(4)) / 3)


def test_overlap_divides_by_k_and_excludes_self(spark):
    vecs = spark.createDataFrame([(f"p{i}", [1.0, float(i)]) for i in range(3)], "id string, embedding array<float>")
    cats = spark.createDataFrame([(f"p{i}", ["math.PR"]) for i in range(3)], "id string, cats array<string>")
    neighbours = E.nearest_neighbours(vecs, 10)
    row = E.neighbour_category_overlap(neighbours, vecs, cats, 10).first()
    assert row["overlap"] == pytest.approx(0.2)


def test_sample_is_whole_when_small_and_ignores_partitioning(spark):
    df = spark.createDataFrame([(f"p{i}",) for i in range(30)], "id string")
    assert E.hash_sample(df, 100).count() == 30
    a = sorted(one(E.hash_sample(df.repartition(1), 7), "id"))
    b = sorted(one(E.hash_sample(df.repartition(5), 7), "id"))
    assert a == b and len(a) == 7


def test_messages_reject_non_objects_and_bad_bytes(spark):
    rows = [(1, "replay", dt.datetime(2024, 7, 1), bytearray(json.dumps({"id": "x"}).encode())),
            (2, "replay", dt.datetime(2024, 7, 1), bytearray(b"[1, 2]")),
            (3, "replay", dt.datetime(2024, 7, 1), bytearray(b"\xff")),
            (4, "replay", dt.datetime(2024, 7, 1), bytearray(json.dumps({"id": None}).encode()))]
    from paperlake.sources.messages import decode_messages

    df = spark.createDataFrame(rows, "seq bigint, topic string, ts timestamp, value binary")
    got = {r["seq"]: r["error"] for r in decode_messages(df).collect()}
    assert got == {1: None, 2: "invalid", 3: "invalid", 4: "invalid"}
