"""Which cited works are known, from the replies of a lookup service and a cache of earlier finds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The service and the cache know a citation by its first characters.
KEY_CHARS = 300
WORKS = "lookup_key string, title string, abstract string, year int, external_ids map<string,string>"


def cited_keys(block_citations: DataFrame) -> DataFrame:
    """(lookup_key, papers): every citation of ``block_citations`` (id, citations), and how many papers have a block with it."""
    cited = block_citations.select("id", F.explode("citations").alias("citation"))
    pairs = cited.select("id", F.substring("citation", 1, KEY_CHARS).alias("lookup_key")).distinct()
    return pairs.groupBy("lookup_key").agg(F.count(F.lit(1)).alias("papers"))


def answers(replies: DataFrame) -> DataFrame:
    """The answers in ``replies`` (lookup_key, status, reply, fetched_at): JSON objects, each with the first work it lists, or null.

    Columns: lookup_key, fetched_at, work (title, abstract, year, external_ids). A work without a title is none.
    """
    body = F.col("body")
    part = lambda name, kind: F.try_variant_get(body, f"$.data[0].{name}", kind)
    parsed = replies.where("status = 'ok'").select("lookup_key", "fetched_at", F.try_parse_json("reply").alias("body"))
    objects = parsed.where(F.schema_of_variant(body).startswith("OBJECT"))
    work = F.struct(part("title", "string").alias("title"), part("abstract", "string").alias("abstract"), part("year", "int").alias("year"),
                    part("externalIds", "map<string,string>").alias("external_ids"))
    return objects.select("lookup_key", "fetched_at", F.when(part("title", "string").isNotNull(), work).alias("work"))


def latest_works(replies: DataFrame) -> DataFrame:
    """(lookup_key, work): the work of each key's latest answer with one; null if no answer has."""
    work = F.col("work")
    # Maps have no order, so the text of the work settles which of two answers of the same moment counts.
    order = F.when(work.isNotNull(), F.struct("fetched_at", F.to_json(work)))
    return answers(replies).groupBy("lookup_key").agg(F.max_by(work, order).alias("work"))


def work_states(keys: DataFrame, replies: DataFrame, works: DataFrame) -> DataFrame:
    """What is known of each of ``keys`` (lookup_key, papers): lookup_key, papers, attempts, state, title, year, external_ids.

    state is 'found' if an answer or the cache ``works`` has a work with a title, 'not_found' if either knows of none, 'failed' if the key was
    only asked for in vain, and 'never' otherwise. The latest answer goes before the cache. ``works`` may hold a key several times.
    """
    tried = replies.groupBy("lookup_key").agg(F.count(F.lit(1)).alias("attempts"))
    answered = latest_works(replies).withColumn("answered", F.lit(True))
    row = F.struct("title", "year", "external_ids")
    cached = works.groupBy("lookup_key").agg(F.max_by(row, F.when(F.col("title").isNotNull(), F.struct("title", "year"))).alias("cached"), F.lit(True).alias("listed"))
    known = keys.join(tried, "lookup_key", "left").join(answered, "lookup_key", "left").join(cached, "lookup_key", "left")
    state = (F.when(F.col("work").isNotNull() | F.col("cached.title").isNotNull(), "found").when(F.col("answered") | F.col("listed"), "not_found")
             .when(F.col("attempts") > 0, "failed").otherwise("never"))
    best = lambda name: F.when(F.col("work").isNotNull(), F.col(f"work.{name}")).otherwise(F.col(f"cached.{name}")).alias(name)
    return known.select("lookup_key", "papers", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"), state.alias("state"),
                        best("title"), best("year"), best("external_ids"))


def new_works(replies: DataFrame, works: DataFrame) -> DataFrame:
    """Works found in ``replies`` whose key the cache ``works`` doesn't hold yet, as rows of the cache."""
    found = latest_works(replies).where("work is not null").select("lookup_key", "work.*")
    return found.join(works.select("lookup_key"), "lookup_key", "left_anti")
