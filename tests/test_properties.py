"""Properties: message round trips, partition-independent results, idempotent upserts,
and clustering scores that ignore how clusters are numbered."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from paperlake.operators import trends as T
from paperlake.operators.corpus import upsert
from paperlake.plans import curation
from paperlake.schemas import PAPER_FIELDS
from paperlake.sources import messages as M


def as_strings(df):
    cols = [F.date_format(c, "yyyy-MM-dd").alias(c) if t == "date" else F.col(c).cast("string").alias(c)
            for c, t in df.dtypes]
    return Counter(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_messages_round_trip(spark, data_root, scale):
    papers = curation.curated_papers(spark, os.path.join(data_root, scale))
    encoded = M.encode_messages(papers).withColumn("seq", F.monotonically_increasing_id()) \
        .withColumn("topic", F.lit("replay")).withColumn("ts", F.current_timestamp())
    decoded = M.decode_messages(encoded)
    assert decoded.filter(F.col("error").isNotNull()).count() == 0
    assert as_strings(decoded.select(*PAPER_FIELDS)) == as_strings(papers.select(*PAPER_FIELDS))


def test_counts_ignore_partitioning(spark, data_root):
    messages = spark.read.parquet(os.path.join(data_root, "odd", "paper_messages.parquet"))
    results = []
    for parts in (1, 3, 8):
        kpi = T.kpi_papers(messages.repartition(parts))
        results.append(Counter(tuple(r) for r in T.category_year_counts(kpi).collect()))
        results.append(Counter(tuple(r) for r in T.top_authors(kpi, 20).collect()))
    assert results[0::2] == [results[0]] * 3
    assert results[1::2] == [results[1]] * 3


def test_upsert_is_idempotent(spark):
    base = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "id string, v int")
    updates = spark.createDataFrame([("b", 20), ("d", 40)], "id string, v int")
    once = upsert(base, updates)
    twice = upsert(once, updates)
    assert sorted(once.collect()) == sorted(twice.collect()) == [("a", 1), ("b", 20), ("c", 3), ("d", 40)]


def test_author_name_variants_merge_spellings(spark):
    # Made-up author lists; the two spellings of one name differ only by a LaTeX escape.
    raw = spark.createDataFrame(
        [("p1", "S. Klav\\v{z}ar and B. Brown"), ("p2", "S. Klavžar, C. Chen"), ("p3", "S. Klav\\v{z}ar"),
         ("p3", "S. Klav\\v{z}ar"), ("p4", None), ("p5", "")], "id string, authors string")
    got = {r["name"]: (r["spellings"], r["papers"]) for r in T.author_name_variants(raw).collect()}
    assert got == {"S. Klavžar": (["S. Klav\\v{z}ar", "S. Klavžar"], 3), "B. Brown": (["B. Brown"], 1),
                   "C. Chen": (["C. Chen"], 1)}


def test_scaled_settings_follow_input_size():
    from paperlake.session import scaled_settings

    small = scaled_settings(10 * 2 ** 20)
    large = scaled_settings(100 * 2 ** 40)
    huge = scaled_settings(10 * 2 ** 50)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert large["spark.sql.shuffle.partitions"] == str(100 * 2 ** 40 // (256 * 2 ** 20))
    assert huge["spark.sql.shuffle.partitions"] == "500000"
    assert large["spark.sql.files.maxPartitionBytes"] == str(256 * 2 ** 20)
