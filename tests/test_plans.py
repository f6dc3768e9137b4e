"""Physical plans: the trend path stays in the JVM, scans each table once, and reads only what it needs."""

import os
import re

import pytest

from paperlake.plans import curation, kpi

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def root(data_root):
    return os.path.join(data_root, "sf0.001")


def test_keyword_trends_has_no_python_stage_and_one_scan_per_table(spark, root):
    plan = plan_text(kpi.keyword_trends(spark, root))
    assert not [n for n in PYTHON_NODES if n in plan], plan
    assert len(re.findall(r"FileScan parquet [^\n]*paper_messages\.parquet", plan)) == 1, plan
    assert len(re.findall(r"FileScan parquet [^\n]*citation_lookups\.parquet", plan)) == 1, plan


def test_topic_filter_reaches_the_scan(spark, root):
    plan = plan_text(kpi.kpi_papers(spark, root))
    scan = [line for line in plan.splitlines() if "paper_messages.parquet" in line][0]
    assert "EqualTo(topic,replay)" in scan, scan


def test_curation_reads_only_needed_columns(spark, root):
    plan = plan_text(curation.curated_papers(spark, root))
    scan = [line for line in plan.splitlines() if "raw_papers.parquet" in line][0]
    columns = [c.split("#")[0] for c in re.search(r"FileScan parquet \[([^\]]*)\]", scan).group(1).split(",")]
    assert "submitter" not in columns and "id" in columns, columns
    assert not [n for n in PYTHON_NODES if n in plan], plan


def test_date_bounded_search_prunes_old_partitions(spark, root):
    import datetime as dt

    from pyspark.sql import functions as F

    from paperlake.operators import search as S
    from paperlake.plans import search

    index = search.build_paper_index(spark, root)
    queries = (search.question_vectors(spark, root)
               .withColumn("since", F.lit(dt.date(2023, 3, 1))))
    plan = plan_text(S.semantic_search(queries, index, 5, since_col="since"))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "year" in line]
    assert any("PartitionFilters: [isnotnull(year" in line and ">= 2023" in line for line in scans), scans


def test_nearest_neighbour_merge_limits_before_the_shuffle(spark):
    from paperlake.operators.knn import knn_join

    q = spark.createDataFrame([(1, [1.0, 0.0])], "query_id bigint, embedding array<float>")
    x = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 1.0])], "id string, embedding array<float>")
    plan = plan_text(knn_join(q, x, 1))
    limits = [line for line in plan.splitlines() if "WindowGroupLimit" in line]
    assert any(line.rstrip().endswith("Partial") for line in limits), plan
    assert any(line.rstrip().endswith("Final") for line in limits), plan
