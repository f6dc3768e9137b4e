"""Odd but valid forms of what the jobs read: archives, bibliographies, messages, times and names."""

import datetime as dt
import gzip
import io
import tarfile
import time

from pyspark.sql import functions as F

from paperlake.functions.dates import parse_rfc2822
from paperlake.functions.latex import decode_latex
from paperlake.operators.knn import knn_join
from paperlake.operators.trends import report_suffix
from paperlake.sources.feeds import iso_time
from paperlake.sources.messages import decode_messages
from paperlake.sources.reports import read_report, write_report


def archive(files):
    out = io.BytesIO()
    with tarfile.open(fileobj=out, mode="w") as tar:
        for name, text in files:
            info = tarfile.TarInfo(name)
            info.size = len(text)
            tar.addfile(info, io.BytesIO(text))
    return out.getvalue()


def test_messages_hold_one_object_and_nothing_else(spark):
    texts = ['{"id":"a"}', ' {"id":"b","id":"c"} ', '{"id":"a"} trailing', '{"id":"a"}{"id":"b"}', '{"id":"a"},"x":1', '{"id":"a"},{"id":"b"}', '["a"]', '{"id":1}', ""]
    rows = spark.createDataFrame([(i, "t", None, t.encode()) for i, t in enumerate(texts)], "seq long, topic string, ts timestamp, value binary")
    from paperlake.session import prepare_session
    prepare_session(spark)
    assert [r.error is None for r in decode_messages(rows).orderBy("seq").collect()] == [True, True] + [False] * 7


def test_times(spark):
    row = spark.range(1).select(
        parse_rfc2822(F.lit("Tue, 2 Jan 2024 10:00 GMT")).cast("string").alias("a"), parse_rfc2822(F.lit("2 Jan 2024 10:00:05 -0500")).cast("string").alias("b"),
        iso_time(F.lit("12:30")).alias("c"), iso_time(F.lit("2024-07-01T10:00:00Z")).cast("string").alias("d")).first()
    assert tuple(row) == ("2024-01-02 10:00:00", "2024-01-02 15:00:05", None, "2024-07-01 10:00:00")


def test_accent_on_dotless_i():
    assert decode_latex(r"Garc\'{\i}a") == "García"
    assert decode_latex(r"\i") == "ı"


def test_date_bounds_far_from_today(spark):
    far = dt.date(9999, 12, 31)
    questions = spark.createDataFrame([(1, [1.0, 0.0], far), (2, [1.0, 0.0], None), (3, [1.0, 0.0], dt.date(1500, 1, 1))], "query_id long, embedding array<double>, since date")
    index = spark.createDataFrame([("a", [1.0, 0.0], dt.date(2024, 1, 1))], "id string, embedding array<double>, submitted date")
    hits = knn_join(questions, index, 1, since_col="since", index_date_col="submitted").filter("score > -1").collect()
    assert sorted(row.query_id for row in hits) == [2, 3]


def test_reports_keep_line_breaks_and_names(spark, tmp_path):
    write_report(spark.createDataFrame([("A\nB", 1), ("C", 2)], "author string, n int"), str(tmp_path), "r", order=["n"])
    assert [tuple(r) for r in read_report(spark, str(tmp_path), "r", schema="author string, n int").collect()] == [("A\nB", 1), ("C", 2)]
    assert report_suffix(("math.B", "math.A"), ("math.A", "math.B")) == ""
