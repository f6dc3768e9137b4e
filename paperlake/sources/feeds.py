"""Landed Atom feed pages: one paper row per entry.

Namespace resolution by URI and strict well-formedness need a real XML
parser, so each page is parsed by ElementTree in a vectorised pandas UDF that
returns raw entry fields only. Ids, text cleaning and time parsing are then
Spark expressions.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from paperlake.functions.text import canonical_id, clean_text

ATOM = "{http://www.w3.org/2005/Atom}"

_RAW_ENTRY = StructType([
    StructField("id", StringType()),
    StructField("title", StringType()),
    StructField("summary", StringType()),
    StructField("published", StringType()),
    StructField("updated", StringType()),
    StructField("authors", ArrayType(StringType())),
    StructField("terms", ArrayType(StringType())),
])
_PAGE = StructType([StructField("ok", BooleanType()), StructField("entries", ArrayType(_RAW_ENTRY))])


def page_entries(xml: str | None) -> tuple[bool, list[dict]]:
    """(well_formed, raw entries) of one Atom page; entries are direct children of the feed."""
    if xml is None:
        return (False, [])
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return (False, [])
    out = []
    for entry in root.findall(f"{ATOM}entry"):
        out.append({
            "id": entry.findtext(f"{ATOM}id"),
            "title": entry.findtext(f"{ATOM}title"),
            "summary": entry.findtext(f"{ATOM}summary"),
            "published": entry.findtext(f"{ATOM}published"),
            "updated": entry.findtext(f"{ATOM}updated"),
            "authors": [a.findtext(f"{ATOM}name") or "" for a in entry.findall(f"{ATOM}author")],
            "terms": [c.get("term") for c in entry.findall(f"{ATOM}category") if c.get("term")],
        })
    return (True, out)


@pandas_udf(_PAGE)
def _parse_pages(pages: pd.Series) -> pd.DataFrame:
    parsed = [page_entries(x) for x in pages]
    return pd.DataFrame({"ok": [p[0] for p in parsed], "entries": [p[1] for p in parsed]})


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``ok`` (well-formed) and their raw ``entries``."""
    return pages.select("page_id", "category", "fetched_at", _parse_pages("xml").alias("_p")) \
        .select("page_id", "category", "fetched_at", "_p.ok", "_p.entries")


def iso_time(c):
    """ISO 8601 text (with Z or an offset) to a UTC timestamp; anything else gives null, a time without a date too."""
    text = F.trim(c)
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}"), F.try_to_timestamp(text))


def feed_entries(parsed: DataFrame) -> DataFrame:
    """One paper row per entry with a non-empty id and a published time, in any page.

    ``entry_no`` is the entry's position in its page.
    """
    rows = parsed.filter("ok").select("page_id", "category", "fetched_at",
                                      F.posexplode("entries").alias("entry_no", "e"))
    published = iso_time(F.col("e.published"))
    updated = iso_time(F.col("e.updated"))
    out = rows.select(
        "page_id", "category", "fetched_at", "entry_no",
        canonical_id(F.coalesce(F.col("e.id"), F.lit(""))).alias("id"),
        clean_text(F.col("e.title")).alias("title"),
        F.array_join(F.filter("e.authors", lambda a: a != ""), ", ").alias("authors"),
        F.array_join("e.terms", " ").alias("categories"),
        clean_text(F.col("e.summary")).alias("abstract"),
        published.alias("published"),
        F.to_date(published).alias("submitted"),
        F.to_date(updated).alias("update_date"),
    )
    return out.filter((F.col("id") != "") & F.col("published").isNotNull())


def parse_counts(parsed: DataFrame) -> DataFrame:
    """Pages read and rejected as broken, entries read and dropped for a missing id or time."""
    def dropped(e):
        return (canonical_id(F.coalesce(e["id"], F.lit(""))) == "") | iso_time(e["published"]).isNull()

    per_page = parsed.select(
        "ok",
        F.when(F.col("ok"), F.size("entries")).otherwise(0).alias("n"),
        F.when(F.col("ok"), F.size(F.filter("entries", dropped))).otherwise(0).alias("d"),
    )
    return per_page.agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(~F.col("ok")).alias("rejected_pages"),
        F.sum("n").cast("bigint").alias("entries"),
        F.sum("d").cast("bigint").alias("dropped_entries"),
    )
