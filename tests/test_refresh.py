"""From the dump to the trend reports and back again."""

import pytest
from pyspark.sql import functions as F

from paperlake.operators import trends as T
from paperlake.plans import curation, kpi, refresh
from paperlake.sources.reports import read_report, write_report
from paperlake.streaming import topic as TP


def test_a_second_run_gives_the_same_reports(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.01"
    paths = [str(tmp_path / name) for name in ("topic", "landings", "reports")]
    first = refresh.refresh_trend_reports(spark, root, *paths).collect()
    assert refresh.refresh_trend_reports(spark, root, *paths).collect() == first
    assert first and {row.report for row in first} == {"category_year", "top_authors", "keyword_trends"}
    for name in ("category_year", "top_authors", "keyword_trends"):
        assert [row.position for row in first if row.report == name] == list(range(1, 1 + sum(row.report == name for row in first)))

    papers = curation.curated_latest(spark, root).withColumn("year", F.year("submitted"))
    counts = {(row.category, row.year, row["count"]) for row in T.category_year_counts(papers).collect()}
    assert {(row.name, row.year, row.papers) for row in first if row.report == "category_year"} == counts
    assert [(row.name, row.papers) for row in first if row.report == "top_authors"] == [tuple(row) for row in T.top_authors(papers).collect()]
    trends = T.keyword_trends(T.keyword_tags(papers), kpi.citation_lookup_state(spark, root))
    assert {tuple(row)[2:] for row in first if row.report == "keyword_trends"} == {tuple(row) for row in trends.collect()}

    curated = curation.curated_papers(spark, root).count()
    counted = read_report(spark, paths[2], "reconciliation").first()
    assert tuple(counted) == (curated, 2 * curated, 2 * curated, 0)


def test_unfinished_landings_are_not_read(spark, data_root, tmp_path):
    topic, landings = f"{data_root}/odd/paper_messages.parquet", str(tmp_path / "landings")
    whole = TP.land_topic(spark, topic, landings)
    with pytest.raises(RuntimeError):
        TP.land_topic(spark, topic, landings, expected=10**9)
    assert TP.current_landing(spark, landings) == whole


def test_reports_keep_any_name(spark, tmp_path):
    names = ['Ann\nLee', 'O"Hara', 'back\\', '\\"', 'a,b', "Ø"]
    write_report(spark.createDataFrame([(name, 1) for name in names], "author string, count bigint"), str(tmp_path), "authors")
    assert sorted(row.author for row in read_report(spark, str(tmp_path), "authors", schema="author string, count bigint").collect()) == sorted(names)
