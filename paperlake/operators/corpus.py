"""Topic bookkeeping and the unified paper table (curated base plus live papers)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlake.functions.dates import parse_ymd
from paperlake.operators.curate import curate, latest_per_id
from paperlake.sources.messages import decode_messages, first_per_id, valid_papers


def prior_max(df: DataFrame, part: str, order: str, value: str, block_size: int = 1 << 20):
    """``df`` with ``_prior_max``: the largest ``value`` among rows of the same ``part``
    with a smaller ``order``.

    A window over a whole topic would put the topic in one task. Instead rows
    are cut into blocks of ``order`` values: a small table of block maxima
    gives the prefix over earlier blocks, and the window runs within a block.
    """
    blocked = df.withColumn("_block", F.floor(F.col(order) / F.lit(block_size)))
    block_max = blocked.groupBy(part, "_block").agg(F.max(value).alias("_bmax"))
    earlier = Window.partitionBy(part).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select(part, "_block", F.max("_bmax").over(earlier).alias("_before"))
    within = Window.partitionBy(part, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (blocked.join(prefix, [part, "_block"], "left")
            .withColumn("_prior_max", F.greatest(F.col("_before"), F.max(value).over(within)))
            .drop("_block", "_before"))


def topic_reconciliation(messages: DataFrame) -> DataFrame:
    """Per topic: messages, valid, invalid, distinct ids, redeliveries, late rows, time span."""
    decoded = decode_messages(messages)
    flagged = prior_max(decoded, "topic", "seq", "ts")
    late = F.coalesce(F.col("ts") < F.col("_prior_max"), F.lit(False))
    valid = F.col("error").isNull()
    out = flagged.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(valid).alias("valid"),
        F.count_distinct(F.when(valid, F.col("id"))).alias("distinct_ids"),
        F.count_if(late).alias("out_of_order"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return out.select(
        "topic", "messages", "valid", (F.col("messages") - F.col("valid")).alias("invalid"),
        "distinct_ids", (F.col("valid") - F.col("distinct_ids")).alias("repeated"),
        "out_of_order", "first_ts", "last_ts",
    )


def live_papers(messages: DataFrame, topic: str = "live") -> DataFrame:
    """First valid message per id of the live topic, with ``submitted`` as a date."""
    live = first_per_id(valid_papers(messages, topic))
    return live.withColumn("submitted", parse_ymd("submitted"))


def upsert(base: DataFrame, updates: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``updates`` replace rows of ``base`` with the same key; the rest are kept."""
    return base.join(updates.select(key), key, "left_anti").unionByName(updates)


def unified_corpus(raw: DataFrame, messages: DataFrame, **curate_args) -> DataFrame:
    """One row per id from the curated base and the live topic, live rows winning."""
    cols = ["id", "title", "authors", "categories", "abstract", "submitted", "update_date"]
    base = latest_per_id(curate(raw, **curate_args)).select(*cols).withColumn("origin", F.lit("base"))
    live = live_papers(messages).select(*cols).withColumn("origin", F.lit("live"))
    return upsert(base, live)
