"""Trend reports for a category subset: one narrowed selection feeds all three reports."""

import os

import pytest
from pyspark.sql import functions as F

from paperlake.operators import trends as T
from paperlake.plans import kpi


def test_subset_report_uses_only_selected_papers(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.01")
    out = str(tmp_path / "reports")
    subset = kpi.kpi_report_subset(spark, root, out_dir=out)
    assert os.path.isdir(os.path.join(out, "top_authors_CO_OC"))
    selected = T.kpi_papers(kpi.messages(spark, root), ("math.CO", "math.OC"))
    want_authors = {(r["author"], r["count"]) for r in T.top_authors(selected, 20).collect()}
    got_authors = {(r["label"], r["count"]) for r in subset.filter(F.col("report") == "top_authors").collect()}
    assert got_authors == want_authors
    cats = {r["label"] for r in subset.filter(F.col("report") == "category_year_counts").collect()}
    assert cats <= {"math.CO", "math.OC"}
    trends = subset.filter(F.col("report") == "keyword_trends").agg(F.sum("count")).first()[0] or 0
    full = kpi.kpi_report(spark, root, out_dir=str(tmp_path / "full"))
    assert trends <= (full.filter(F.col("report") == "keyword_trends").agg(F.sum("count")).first()[0] or 0)


def test_unknown_category_is_rejected(spark, data_root):
    with pytest.raises(ValueError):
        kpi.kpi_report(spark, os.path.join(data_root, "odd"), categories=("math.AG",))
