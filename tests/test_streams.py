"""Topic streams: restarts read only new files, redelivery changes nothing, results equal the batch rule."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from paperlake.functions.encoders import HashingEncoder
from paperlake.operators import trends as T
from paperlake.sources.messages import first_per_id, valid_papers
from paperlake.streaming import index as IX
from paperlake.streaming import topic as TP

SCHEMA = "seq bigint, topic string, ts timestamp, value binary"
T0 = dt.datetime(2024, 7, 1)


def paper(pid, title, cats="math.PR", submitted="2023-05-01"):
    # Made-up paper fields for the test.
    return {"id": pid, "title": title, "authors": "A. Author", "categories": cats,
            "abstract": f"About {title}.", "submitted": submitted, "update_date": None}


def message(seq, topic, body):
    value = body if isinstance(body, bytes) else json.dumps(body).encode("utf-8")
    return (seq, topic, T0 + dt.timedelta(minutes=seq), bytearray(value))


def deliver(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


FIRST = [
    message(1, "live", paper("2407.00001", "Random walks")),
    message(2, "live", paper("2407.00002", "Percolation", "math.CO math.PR")),
    message(3, "replay", paper("2301.00001", "Old result", "math.ST", "2023-01-02")),
    message(4, "live", b"{\"id\": "),                               # cut-off JSON
    message(5, "live", paper("2407.00001", "Random walks, revised")),  # later copy loses
]
SECOND = [
    message(6, "live", b"\xff\xfe"),                                # invalid UTF-8
    message(7, "live", paper("2407.00003", "Branching", "math.OC")),
    message(8, "replay", paper("2301.00001", "Old result")),        # replay redelivery
    message(9, "replay", paper("2301.00002", "Graph limits", "math.CO math.PR", "2022-12-31")),
]


@pytest.fixture()
def topic(spark, tmp_path):
    folder = str(tmp_path / "topic")
    deliver(spark, folder, FIRST)
    return folder


def batch_first_live(spark, folder):
    return first_per_id(valid_papers(spark.read.parquet(folder), "live")).drop("topic", "ts")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_dedup_restart_and_redelivery(spark, topic, tmp_path):
    work = str(tmp_path / "dedup")
    first = TP.dedup_live_stream(spark, topic, work, max_files_per_trigger=1)
    assert {r["id"]: r["title"] for r in first.collect()} == {"2407.00001": "Random walks", "2407.00002": "Percolation"}
    deliver(spark, topic, SECOND)
    # The same bytes again under later offsets: a redelivered batch.
    deliver(spark, topic, [message(m[0] + 100, m[1], bytes(m[3])) for m in FIRST])
    again = TP.dedup_live_stream(spark, topic, work, max_files_per_trigger=1)
    assert rows(again) == rows(batch_first_live(spark, topic))
    assert sorted(r["id"] for r in again.collect()) == ["2407.00001", "2407.00002", "2407.00003"]
    # Nothing new: a rerun on the same checkpoint changes nothing.
    assert rows(TP.dedup_live_stream(spark, topic, work)) == rows(again)


def test_category_year_counts_do_not_recount(spark, topic, tmp_path):
    work = str(tmp_path / "counts")
    TP.category_year_counts_stream(spark, topic, work)
    deliver(spark, topic, SECOND)
    counts = TP.category_year_counts_stream(spark, topic, work, max_files_per_trigger=1)
    got = {(r["category"], r["year"]): r["count"] for r in counts.collect()}
    assert got == {("math.ST", 2023): 1, ("math.CO", 2022): 1, ("math.PR", 2022): 1}
    kpi = T.kpi_papers(spark.read.parquet(topic))
    batch = {(r["category"], r["year"]): r["count"] for r in T.category_year_counts(kpi).collect()}
    assert got == batch


def test_landing_overwrites_and_counts(spark, topic, tmp_path):
    out = str(tmp_path / "landed")
    TP.land_topic(spark, topic, out)
    deliver(spark, topic, SECOND)
    run = TP.land_topic(spark, topic, out, max_files_per_trigger=1)
    landed = TP.landed_papers(spark, run)
    # A new run starts from the earliest message: both replay copies of 2301.00001 are there once each.
    assert sorted(r["id"] for r in landed.collect()) == ["2301.00001", "2301.00001", "2301.00002"]
    counts = TP.landing_counts(spark, run).first()
    assert (counts["consumed"], counts["invalid"]) == (3, 0)


def test_live_index_upsert_and_provenance(spark, topic, tmp_path):
    work = str(tmp_path / "consumer")
    encoder = HashingEncoder(16)
    base = spark.createDataFrame(
        [("2407.00002", "Old percolation", "B. Author", ["math.PR"], "x", dt.date(2024, 6, 1), 2024,
          [0.0] * 16, "base"),
         ("2301.00009", "Untouched", "C. Author", ["math.ST"], "y", dt.date(2023, 1, 1), 2023, [0.0] * 16, "base")],
        "id string, title string, authors string, categories array<string>, abstract string, submitted date, "
        "year int, embedding array<float>, origin string")
    IX.consume_live(spark, topic, work, encoder)
    deliver(spark, topic, SECOND)
    IX.consume_live(spark, topic, work, encoder, max_files_per_trigger=1)
    IX.consume_live(spark, topic, work, encoder)
    index = IX.current_index(spark, base, work)
    got = {r["id"]: (r["title"], r["origin"]) for r in index.collect()}
    assert got == {"2407.00001": ("Random walks", "live"), "2407.00002": ("Percolation", "live"),
                   "2407.00003": ("Branching", "live"), "2301.00009": ("Untouched", "base")}
    log = IX.provenance_log(spark, work)
    assert sorted(r["id"] for r in log.collect()) == ["2407.00001", "2407.00002", "2407.00003"]


def test_feed_stream_matches_batch_update_and_redelivery_adds_nothing(spark, data_root, tmp_path):
    from paperlake.plans import feed
    from paperlake.streaming import feed as FDS

    root = os.path.join(data_root, "sf0.01")
    pages = spark.read.parquet(os.path.join(root, "feed_pages.parquet"))
    landing = str(tmp_path / "pages")
    polls = sorted(r["d"] for r in pages.select(F.to_date("fetched_at").alias("d")).distinct().collect())
    stamp = 1_700_000_000

    def land(tag):
        nonlocal stamp
        for d in polls:
            folder = str(tmp_path / "staging" / f"{tag}-{d}")
            pages.filter(F.to_date("fetched_at") == F.lit(d)).coalesce(1).write.parquet(folder)
            for name in os.listdir(folder):
                stamp += 10
                os.utime(os.path.join(folder, name), (stamp, stamp))
            for name in os.listdir(folder):
                if name.endswith(".parquet"):
                    os.replace(os.path.join(folder, name), os.path.join(landing, f"{tag}-{d}-{name}"))

    # Pages are written aside and moved in one file per poll, oldest first, as a lander would.
    os.makedirs(landing)
    land("first")
    work = str(tmp_path / "feed-stream")
    initial = feed.resolve_poll_cutoffs(spark, root)
    streamed = FDS.feed_update_stream(spark, landing, work, initial, max_files_per_trigger=1)
    batch = feed.live_feed_update(spark, root)
    assert rows(streamed) == rows(batch)
    assert streamed.count() > 0
    land("again")
    again = FDS.feed_update_stream(spark, landing, work, initial, max_files_per_trigger=1)
    assert rows(again) == rows(streamed)


def test_published_feed_entries_reach_the_index(spark, data_root, tmp_path):
    from paperlake.plans import feed
    from paperlake.plans.search import build_paper_index

    root = os.path.join(data_root, "sf0.01")
    topic = str(tmp_path / "live-topic")
    emitted = feed.live_feed_update(spark, root, topic_path=topic, state_path=str(tmp_path / "state"))
    published = spark.read.parquet(topic)
    assert published.columns == ["seq", "topic", "ts", "value"]
    assert published.count() == emitted.count() and published.select("seq").distinct().count() == emitted.count()
    work = str(tmp_path / "consumer")
    encoder = HashingEncoder(16)
    IX.consume_live(spark, topic, work, encoder)
    index = IX.current_index(spark, build_paper_index(spark, root, encoder), work)
    live = {r["id"] for r in index.filter(F.col("origin") == "live").collect()}
    assert live == {r["id"] for r in emitted.collect()}
    IX.consume_live(spark, topic, work, encoder)
    assert rows(IX.current_index(spark, build_paper_index(spark, root, encoder), work).drop("embedding")) == \
        rows(index.drop("embedding"))


def test_marks_advance_poll_by_poll_within_a_batch(spark):
    from paperlake.operators import feed as FD

    day, t = lambda n: dt.date(2024, 7, n), lambda d, h=0, month=7: dt.datetime(2024, month, d, h)
    # Made-up entries of two polls, arriving together, for a category with a cutoff and one without.
    rows = [(day(8), "c", t(7, 12)), (day(8), "d", t(5)), (day(1), "a", t(1, 9)), (day(1), "b", t(30, month=6))]
    columns = "poll_date date, id string, published timestamp, category string, page_id bigint, entry_no int, title string, authors string, categories string, abstract string, update_date date"
    entries = lambda rows: spark.createDataFrame([(*row, category, 1, i, None, None, None, None, None) for category in ("math.PR", "math.ST") for i, row in enumerate(rows)], columns)
    initial = spark.createDataFrame([("math.PR", t(30, 12, 6)), ("math.ST", None)], "category string, cutoff timestamp")
    cutoffs = FD.poll_cutoffs(entries(rows), initial)
    found = {(row.id, row.category) for category in ("math.PR", "math.ST") for row in FD.new_entries(entries(rows).filter(F.col("category") == category), cutoffs).collect()}
    # The first poll of math.PR emits a; its mark then lets c and d through. Without a cutoff the first poll only leaves a mark.
    assert found == {("a", "math.PR"), ("c", "math.PR"), ("d", "math.PR"), ("c", "math.ST"), ("d", "math.ST")}
    marks = cutoffs.groupBy("category").agg(F.max("new_mark").alias("cutoff"))
    assert {row.cutoff for row in marks.collect()} == {t(7, 12)}
    # A later batch starts from the saved marks.
    later = entries([(day(15), name, published) for name, (_, _, published) in zip("efgh", rows)])
    assert FD.new_entries(later, FD.poll_cutoffs(later, marks)).count() == 0


def test_files_read_per_batch_stay_level(spark, tmp_path):
    log = TP.FirstCopies(str(tmp_path / "log"), "live")
    log.ids = TP.SeenIds(str(tmp_path / "log"), every=4, buckets=5)
    read = []
    for number in range(14):
        # Each batch brings a new paper and one that came before.
        rows = [message(10 * number + 1, "live", paper(f"p{number}", "New")), message(10 * number + 2, "live", paper(f"p{number // 2}", "Again"))]
        batch = spark.createDataFrame(rows, SCHEMA)
        log(batch, number)
        assert [row.id for row in spark.read.parquet(str(tmp_path / "log" / f"batch_id={number}")).collect()] == [f"p{number}"]
        known = log.ids.before(number, spark.createDataFrame([(f"p{number}",)], "id string"))
        read.append(len(known.inputFiles()) if known is not None else 0)
    assert max(read) <= 4 * 4 + 5 and TP.first_copies(spark, str(tmp_path / "log")).count() == 14
    # A batch that runs again finds the same.
    log(batch, 13)
    assert TP.first_copies(spark, str(tmp_path / "log")).count() == 14
