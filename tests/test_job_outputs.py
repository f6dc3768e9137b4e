"""Jobs leave their side outputs behind: reports, quarantine, counts, topic messages and marks."""

import os

from pyspark.sql import functions as F

from paperlake.plans import curation, feed, kpi


def test_category_year_report_is_one_csv_with_header(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.01")
    out = str(tmp_path / "reports")
    full = kpi.category_year_counts(spark, root, out_dir=out)
    subset = kpi.category_year_counts(spark, root, categories=("math.CO", "math.OC"), out_dir=out)
    for name, df in (("category_year_counts", full), ("category_year_counts_CO_OC", subset)):
        files = [f for f in os.listdir(os.path.join(out, name)) if f.endswith(".csv")]
        assert len(files) == 1
        with open(os.path.join(out, name, files[0]), encoding="utf-8") as fh:
            assert fh.readline().strip() == "category,year,count"
        assert df.count() > 0
    assert {r["category"] for r in subset.collect()} <= {"math.CO", "math.OC"}


def test_invalid_messages_are_quarantined_with_their_bytes(spark, data_root, tmp_path):
    root = os.path.join(data_root, "odd")
    path = str(tmp_path / "quarantine")
    decoded = kpi.decode_paper_messages(spark, root, quarantine_path=path)
    kept = spark.read.parquet(path)
    assert kept.count() == decoded.filter(F.col("error").isNotNull()).count() > 0
    assert kept.filter(F.col("value").isNull()).count() == 0


def test_curation_writes_counts_beside_the_file(spark, data_root, tmp_path):
    root = os.path.join(data_root, "odd")
    out = str(tmp_path / "curated")
    papers = curation.curate_recent_papers(spark, root, out_path=out)
    counts = spark.read.json(curation.counts_path(out)).first()
    raw = spark.read.parquet(os.path.join(root, "raw_papers.parquet")).count()
    assert counts["rows_read"] == raw and counts["kept"] == papers.count()


def test_feed_jobs_write_counts_topic_and_marks(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.01")
    parse_counts = str(tmp_path / "parse-counts")
    feed.parse_feed_pages(spark, root, counts_path=parse_counts)
    row = spark.read.parquet(parse_counts).first()
    assert row["pages"] == spark.read.parquet(os.path.join(root, "feed_pages.parquet")).count()
    topic, state, counts = (str(tmp_path / n) for n in ("topic", "state", "counts"))
    emitted = feed.live_feed_update(spark, root, topic_path=topic, state_path=state, counts_path=counts)
    per_cat = spark.read.parquet(counts)
    assert per_cat.agg(F.sum("emitted")).first()[0] == emitted.count()
    assert spark.read.parquet(state).filter(F.col("high_water").isNull()).count() == 0
    one_topic, one_state = str(tmp_path / "one-topic"), str(tmp_path / "one-state")
    polled = feed.select_new_feed_entries(spark, root, topic_path=one_topic, state_path=one_state)
    assert spark.read.parquet(one_topic).count() == polled.count()
    assert spark.read.parquet(one_state).count() > 0
