"""Bringing a stored index up to date with a new metadata dump, without embedding a text twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlake.operators.search import with_embeddings

TEXTS = ("title", "abstract")
OTHERS = ("authors", "categories", "submitted", "update_date")


def _digest(columns: tuple[str, ...]) -> Column:
    """Tells whether any of the columns differ; null differs from every value but null."""
    return F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)


def index_changes(stored: DataFrame, papers: DataFrame) -> DataFrame:
    """(id, change, title) for every paper of the ``stored`` index or the new ``papers`` (index rows without embeddings).

    change is 'added', 'removed', 'revised' (title or abstract differ), 'updated' (only other fields do) or 'same'. Papers of the live topic
    that aren't among the new ones stay as they are. Both sides meet by digests, so texts aren't shuffled for the comparison.
    """
    row = lambda df, prefix: df.select("id", *[F.col(c).alias(f"{prefix}_{c}") for c in ("texts", "others", "title")], *(["live"] if prefix == "old" else []))
    digests = {"texts": _digest(TEXTS), "others": _digest(OTHERS)}
    live = F.col("origin") == "live" if "origin" in stored.columns else F.lit(False)
    both = row(stored.withColumns({**digests, "live": live}), "old").join(row(papers.withColumns(digests), "new"), "id", "full")
    change = (F.when(F.col("old_texts").isNull(), "added").when(F.col("new_texts").isNull(), F.when(F.col("live"), "same").otherwise("removed"))
              .when(F.col("old_texts") != F.col("new_texts"), "revised").when(F.col("old_others") != F.col("new_others"), "updated").otherwise("same"))
    return both.select("id", change.alias("change"), F.when(F.col("new_texts").isNull(), F.col("old_title")).otherwise(F.col("new_title")).alias("title"))


def updated_index(stored: DataFrame, papers: DataFrame, changes: DataFrame, encoder) -> DataFrame:
    """The index after ``changes``: only added and revised papers are embedded, the others keep their vector, and removed ones go."""
    of = lambda *kinds: changes.where(F.col("change").isin(*kinds)).select("id")
    embedded = with_embeddings(papers.join(of("added", "revised"), "id", "left_semi"), encoder)
    kept = papers.join(of("same", "updated"), "id", "left_semi").join(stored.select("id", "embedding"), "id")
    base = embedded.unionByName(kept).withColumn("origin", F.lit("base"))
    if "origin" not in stored.columns:
        return base
    return base.unionByName(stored.where("origin = 'live'").join(papers.select("id"), "id", "left_anti").select(*base.columns))
