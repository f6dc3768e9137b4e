"""Curation jobs: raw metadata dump to the curated paper file, and its audit.

Each job takes a SparkSession and the folder holding the corpus tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.operators import curate as C
from paperlake.operators.dump_checks import corpus_quality
from paperlake.schemas import RAW_PAPER, TARGET_CATEGORIES
from paperlake.sources.reports import read_jsonl, write_jsonl
from paperlake.session import scratch_path
from paperlake.tables import read_table, table_path


def raw_papers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_papers")


def submission_dates(spark: SparkSession, root: str) -> DataFrame:
    """Submission time of every raw row, from its first version or its update date."""
    return C.submission_dates(raw_papers(spark, root))


def filter_target_categories(spark: SparkSession, root: str, targets=TARGET_CATEGORIES) -> DataFrame:
    """Raw rows listed in at least one target category."""
    return C.filter_target_categories(raw_papers(spark, root), targets)


def filter_recent_papers(spark: SparkSession, root: str, as_of: dt.datetime = C.DEFAULT_AS_OF,
                         years: int = C.DEFAULT_YEARS) -> DataFrame:
    """Raw rows submitted within ``years`` before ``as_of`` (no upper bound)."""
    return C.filter_recent_papers(raw_papers(spark, root), as_of, years)


def curated_papers(spark: SparkSession, root: str, **params) -> DataFrame:
    return C.curate(raw_papers(spark, root), **params)


def curated_latest(spark: SparkSession, root: str, **params) -> DataFrame:
    """Curated papers with one row per id (a later revision replaces an earlier row)."""
    return C.latest_per_id(curated_papers(spark, root, **params))


CURATED_PAPER = ("id string, title string, authors string, categories string, abstract string, "
                 "submitted date, update_date string")


def curate_recent_papers(spark: SparkSession, root: str, out_path: str | None = None, **params) -> DataFrame:
    """The curated paper file: target categories, last three years, cleaned text.

    The raw table is read with the declared raw schema; the curated rows are
    written as UTF-8 JSON lines with explicit nulls (overwriting ``out_path``)
    and the run's counts (rows read, kept, without a usable date) as one JSON
    line beside them. Returns the file as written.
    """
    out_path = out_path or scratch_path(spark, "curated-papers")
    raw = spark.read.schema(RAW_PAPER).parquet(table_path(root, "raw_papers"))
    counts = _write_curated(spark, raw, out_path, **params)
    write_jsonl(spark.createDataFrame([counts], "rows_read bigint, kept bigint, no_date bigint"),
                counts_path(out_path))
    return spark.read.schema(CURATED_PAPER).json(out_path)


def counts_path(out_path: str) -> str:
    """Where a curation run's counts are written, beside its output folder."""
    return out_path.rstrip("/") + "_counts"


def curation_audit_counts(spark: SparkSession, root: str, **params) -> DataFrame:
    """Rows read, in targets, without a date, too old, kept and distinct kept ids."""
    return C.curation_audit(raw_papers(spark, root), **params)


def corpus_quality_report(spark: SparkSession, root: str, targets=TARGET_CATEGORIES) -> DataFrame:
    """Empty fields, duplicates and strange categories in the whole dump, with ids to look at."""
    return corpus_quality(raw_papers(spark, root), targets)


def _write_curated(spark: SparkSession, raw: DataFrame, out_path: str, **params) -> dict:
    """Curate ``raw`` into JSON lines at ``out_path`` (overwriting, explicit nulls); the run's
    counts come from one observed pass during the write, not from extra scans."""
    from pyspark.sql import Observation

    flagged = C._with_curation_flags(raw, params.get("targets", TARGET_CATEGORIES),
                                     params.get("as_of", C.DEFAULT_AS_OF),
                                     params.get("years", C.DEFAULT_YEARS))
    obs = Observation("curation")
    observed = flagged.observe(
        obs,
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("_in_targets") & F.col("_recent")).alias("kept"),
        F.count_if(F.col("_submitted").isNull()).alias("no_date"),
    )
    kept = C.curate(observed.drop("_in_targets", "_submitted", "_recent"), **params)
    write_jsonl(kept, out_path, "overwrite")
    return {k: int(v) for k, v in obs.get.items()}


def curate_dump(spark: SparkSession, dump_path: str, out_path: str, **params) -> dict:
    """Read a JSON-lines dump with the declared schema, write the curated JSON lines
    (overwriting, explicit nulls) and return the run's counts."""
    return _write_curated(spark, read_jsonl(spark, dump_path, RAW_PAPER), out_path, **params)
