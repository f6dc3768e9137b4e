"""Curation of the raw metadata dump into the paper file.

Everything here is a narrow projection or filter: one scan, no shuffle,
except :func:`latest_per_id`, which aggregates by id with map-side combine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.functions.dates import midnight, parse_rfc2822, parse_ymd, ts_lit, years_before
from paperlake.functions.text import clean_text, matched_targets
from paperlake.schemas import TARGET_CATEGORIES

DEFAULT_AS_OF = dt.datetime(2024, 7, 1)
DEFAULT_YEARS = 3


def submission_time(versions_col="versions", update_col="update_date"):
    """(submitted, source) columns: first version's RFC 2822 time, else update_date midnight."""
    first_created = F.get(F.col(versions_col), 0).getField("created")
    from_version = parse_rfc2822(first_created)
    from_update = midnight(parse_ymd(update_col))
    submitted = F.coalesce(from_version, from_update)
    source = (F.when(from_version.isNotNull(), F.lit("version"))
              .when(from_update.isNotNull(), F.lit("update_date")))
    return submitted, source


def submission_dates(raw: DataFrame) -> DataFrame:
    """One row per raw row: id, submitted timestamp and where it came from."""
    submitted, source = submission_time()
    return raw.select("id", submitted.alias("submitted"), source.alias("source"))


def filter_target_categories(raw: DataFrame, targets=TARGET_CATEGORIES) -> DataFrame:
    """Rows with at least one whitespace token equal to a target; ``matched`` lists them."""
    return (raw.select("id", "categories", matched_targets("categories", targets).alias("matched"))
            .filter(F.size("matched") > 0))


def cutoff_time(as_of: dt.datetime = DEFAULT_AS_OF, years: int = DEFAULT_YEARS) -> dt.datetime:
    return years_before(as_of, years)


def filter_recent(df: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, years: int = DEFAULT_YEARS,
                  col: str = "submitted") -> DataFrame:
    """Rows submitted at or after ``as_of`` minus ``years``; null drops, no upper bound."""
    return df.filter(F.col(col) >= ts_lit(cutoff_time(as_of, years)))


def filter_recent_papers(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                         years: int = DEFAULT_YEARS) -> DataFrame:
    return filter_recent(submission_dates(raw).select("id", "submitted"), as_of, years)


def _with_curation_flags(raw: DataFrame, targets, as_of, years) -> DataFrame:
    submitted, _ = submission_time()
    return raw.select(
        "*",
        (F.size(matched_targets("categories", targets)) > 0).alias("_in_targets"),
        submitted.alias("_submitted"),
    ).withColumn("_recent", F.col("_submitted") >= ts_lit(cutoff_time(as_of, years)))


def curate(raw: DataFrame, targets=TARGET_CATEGORIES, as_of: dt.datetime = DEFAULT_AS_OF,
           years: int = DEFAULT_YEARS) -> DataFrame:
    """The seven-column paper rows kept by target categories and the look-back window.

    Repeated input rows stay repeated; ``submitted`` is the UTC date.
    """
    flagged = _with_curation_flags(raw, targets, as_of, years)
    return (flagged.filter(F.col("_in_targets") & F.col("_recent"))
            .select(
                "id",
                clean_text("title").alias("title"),
                "authors",
                "categories",
                clean_text("abstract").alias("abstract"),
                F.to_date("_submitted").alias("submitted"),
                "update_date",
            ))


def curation_audit(raw: DataFrame, targets=TARGET_CATEGORIES, as_of: dt.datetime = DEFAULT_AS_OF,
                   years: int = DEFAULT_YEARS) -> DataFrame:
    """One row of audit counts for a curation run, in a single pass over the dump."""
    flagged = _with_curation_flags(raw, targets, as_of, years)
    kept = F.col("_in_targets") & F.col("_recent")
    return flagged.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("_in_targets")).alias("in_targets"),
        F.count_if(F.col("_in_targets") & F.col("_submitted").isNull()).alias("no_date"),
        F.count_if(F.col("_in_targets") & ~F.col("_recent")).alias("too_old"),
        F.count_if(kept).alias("kept"),
        F.count_distinct(F.when(kept, F.col("id"))).alias("distinct_kept_ids"),
    )


def latest_per_id(papers: DataFrame, update_col: str = "update_date") -> DataFrame:
    """One row per id: the latest valid update_date wins, then the greatest title, then abstract.

    Invalid or null dates count as oldest. A partial aggregate per partition
    keeps the shuffle to one row per id and partition.
    """
    # Nulls sort first inside a struct, so invalid dates and missing text lose;
    # the other columns come last, which makes the choice deterministic.
    rest = [c for c in papers.columns if c not in ("id", "title", "abstract")]
    best = F.max(F.struct(parse_ymd(update_col).alias("_date"), "title", "abstract", *rest)).alias("_row")
    return papers.groupBy("id").agg(best).select("id", "_row.*").select(*papers.columns)
